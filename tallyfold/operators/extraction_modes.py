"""Extraction modes for source tables: full snapshots or paginated date windows."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column

from tallyfold.config import require_config_keys
from tallyfold.errors import ConfigError
from tallyfold.functions.dates import parse_date, utc_day

FULL_SNAPSHOT = "full_snapshot"

_WINDOW_MODES = ("transaction_date_window", "updated_since_window")

# Maps each source date field to its parsed document column and date conversion function.
_DATE_FIELDS = {
    "TxnDate": ("txn_date", parse_date),
    "DueDate": ("due_date", parse_date),
    "MetaData.CreateTime": ("meta_data.create_time", utc_day),
    "MetaData.LastUpdatedTime": ("meta_data.last_updated_time", utc_day),
}


@dataclass(frozen=True)
class ExtractionPlan:
    """Extraction settings for one table. Window modes filter on the source's ``date_field``."""

    entity: str
    mode: str
    date_field: str | None = None
    page_size: int = 1000

    def __post_init__(self) -> None:
        if self.mode not in (FULL_SNAPSHOT, *_WINDOW_MODES):
            raise ConfigError(
                f"{self.entity} has the unknown extraction mode {self.mode!r}"
            )
        if self.mode != FULL_SNAPSHOT and self.date_field not in _DATE_FIELDS:
            raise ConfigError(
                f"{self.entity} has the unknown date field {self.date_field!r}"
            )
        if self.page_size < 1:
            raise ConfigError(f"{self.entity} needs a page size of at least 1")

    def document_day(self) -> Column:
        """Return the date used to assign a parsed document to an extraction window."""
        column, to_date = _DATE_FIELDS[self.date_field]
        return to_date(column)


def build_extraction_plans(
    config: Mapping[str, Mapping[str, Any]],
) -> list[ExtractionPlan]:
    """Build a validated extraction plan for each configured table."""
    require_config_keys(
        config, {entity: {"mode": True} for entity in config}, "the extraction setting"
    )
    return [ExtractionPlan(entity, **settings) for entity, settings in config.items()]
