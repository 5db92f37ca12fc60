"""Batch jobs. Each is a function that takes ``(spark, data_dir, ...)`` and returns its result.

Jobs that write tables accept ``out_dir``. If it is omitted, they write to a temporary directory
scoped to the Spark application, giving a full dry run with no lasting side effects.
"""
