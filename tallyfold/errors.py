"""Exceptions raised by jobs."""


class ConfigError(ValueError):
    """Invalid configuration or arguments. Raised before any data is modified."""


class DataError(RuntimeError):
    """The data violates a validation rule that the job is configured to enforce."""
