"""Business and source system settings used by the jobs."""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, fields, replace
from importlib import resources
from typing import Any

from tallyfold.errors import ConfigError

# Required keys. A nested mapping requires a nested object; any other value requires only the key.
ConfigSchema = Mapping[str, Any]


@dataclass(frozen=True)
class Settings:
    """Settings loaded from ``defaults.json``, with optional per-deployment overrides.

    Attributes:
        fiscal_start_month: First month of the fiscal year, which is named for the year it ends in.
        fiscal_years: Fiscal years that report loads plan, read and overwrite.
        home_currency: Currency of the gold tables.
        quoted_currency: Currency whose price is quoted in the exchange rate table.
        report_datasets: Report types stored in bronze.
        no_id_columns: Report columns that have no matching ``<name>_id`` column in silver.
        keep_unspecified_accounts: Load postings under "Not Specified" instead of dropping them.
        keep_twin_postings: Keep exact duplicate postings instead of deduplicating them.
        column_synonyms: Maps each gold column to its source report columns, in priority order.
        source_name: Ingestion log source whose loads advance the high-water marks.
        slicing: Maps each dataset to its work slice grain and, for a custom grain, its ranges.
        document_shape: Required keys for every fetched document.
        extraction: Maps each entity to its extraction mode, date field and page size.
        fact_entities: Maps each entity to the source of its line accounts and the sign of its
            lines in the profit and loss statement. An entity may also define its own ``columns``.
        fact_columns: Maps each fact table column to its flattened source field.
        mart_entities: Maps each entity to its side of the sales and spending mart, and its sign.
        dimension_entities: Snapshot entities published as dimension tables.
        ledger_contract: Maps each ledger column to its declared type and whether it is required.
        revenue_accounts: Inclusive range of account numbers that count as a location's revenue.
        purchase_types: Ledger transaction types whose counterparty is a vendor.
        operation_labels: Operation labels that can appear in a line's class text.
        required_groups: Maps each mapping type to the groups it must define.
        merge_buckets: Minimum number of company buckets for a new upsert table. More buckets reduce
            the data a merge reads and rewrites. The count is fixed when the table is created.
        max_files_per_batch: Maximum number of input files per micro-batch, unless that would
            exceed ``max_report_batches``.
        max_report_batches: Maximum number of batches for a full load of a report file store.
            Each batch reads all previously stored keys, so larger stores use larger batches.
    """

    fiscal_start_month: int
    fiscal_years: Sequence[int]
    home_currency: str
    quoted_currency: str
    report_datasets: Sequence[str]
    no_id_columns: Sequence[str]
    keep_unspecified_accounts: bool
    keep_twin_postings: bool
    column_synonyms: Mapping[str, Sequence[str]]
    source_name: str
    slicing: Mapping[str, Mapping[str, Any]]
    document_shape: ConfigSchema
    extraction: Mapping[str, Mapping[str, Any]]
    fact_entities: Mapping[str, Mapping[str, Any]]
    fact_columns: Mapping[str, str]
    mart_entities: Mapping[str, Mapping[str, Any]]
    dimension_entities: Sequence[str]
    ledger_contract: Mapping[str, Mapping[str, Any]]
    revenue_accounts: Sequence[int]
    purchase_types: Sequence[str]
    operation_labels: Sequence[str]
    required_groups: Mapping[str, Sequence[str]]
    merge_buckets: int
    max_files_per_batch: int
    max_report_batches: int

    def override(self, **overrides: Any) -> "Settings":
        """Return a copy with the given settings replaced. Unknown names raise ``ConfigError``."""
        unknown = sorted(overrides.keys() - {field.name for field in fields(self)})
        if unknown:
            raise ConfigError(f"unknown settings: {', '.join(unknown)}")
        return replace(self, **overrides)


DEFAULTS = Settings(
    **json.loads((resources.files("tallyfold") / "defaults.json").read_bytes())
)


def require_config_keys(
    config: Mapping[str, Any], schema: ConfigSchema, label: str
) -> None:
    """Raise a single ``ConfigError`` listing the dotted path of every missing required key."""
    missing = list(_find_missing_paths(config, schema))
    if missing:
        raise ConfigError(f"{label} lacks: {', '.join(missing)}")


def _find_missing_paths(
    config: Any, schema: ConfigSchema, prefix: str = ""
) -> Iterator[str]:
    section = config if isinstance(config, Mapping) else {}
    for key, subschema in schema.items():
        if isinstance(subschema, Mapping) and subschema:
            yield from _find_missing_paths(
                section.get(key), subschema, f"{prefix}{key}."
            )
        elif key not in section:
            yield prefix + key
