"""Validate reports before refreshing silver, so a partial year never overwrites a complete one."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.config import DEFAULTS, Settings
from tallyfold.errors import ConfigError, DataError
from tallyfold.functions.columns import alias_columns, first_match, build_struct
from tallyfold.functions.money import parse_amount, total
from tallyfold.operators.joins import skew_safe_join
from tallyfold.operators.periods import get_quarters_in_scope
from tallyfold.operators.report_silver import FlatReports
from tallyfold.operators.report_tree import SLICE_KEYS
from tallyfold.plans.books import InputTables
from tallyfold.plans.ingestion.landing import import_reports, land_reports
from tallyfold.plans.reports.silver import Refresh, check_reports, write_silver
from tallyfold.registry import job
from tallyfold.sources.tables import publish_table, union_by_name
from tallyfold.workspace import materialize, create_scratch_folder

_VALIDATION_KEYS = ["dataset", "corp", "fiscal_year"]


@job
def guarded_silver_refresh(
    spark: SparkSession,
    data_dir: str,
    config: Mapping[str, Any] | None = None,
    strict: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Overwrite only the company-years whose quarters are all present and valid.

    Writes ``blocking_slices`` under the store root and returns each company-year's status with its
    silver totals after the refresh.

    Args:
        config: See :meth:`Refresh.configured`. If omitted, silver tables are built from
            ``report_files`` in a scratch folder, then ``report_pulls`` is landed in its bronze store.
        strict: Raise before writing any output if a slice is missing or invalid.
    """
    inputs = InputTables(spark, data_dir, settings)
    refresh = (
        _build_sample_refresh(inputs)
        if config is None
        else Refresh.configured(inputs, config)
    )
    if any(table.mode != "overwrite" for table in refresh.tables.values()):
        raise ConfigError(
            "a guarded refresh replaces rows, so write.mode must be overwrite"
        )
    settings = refresh.books.settings
    flat_reports = check_reports(refresh.store, refresh.slices(), settings)
    required_slices = materialize(_get_required_slices(refresh, flat_reports))
    blocking_slices = required_slices.dropna(subset="reason")
    if strict and (
        sample := blocking_slices.select("path", "reason")
        .distinct()
        .orderBy("path")
        .take(10)
    ):
        raise DataError(
            "slices block the refresh: " + ", ".join(map(" is ".join, sample))
        )
    publish_table(blocking_slices, f"{refresh.store.root}/blocking_slices")

    def count_with_reason(reason: str) -> Column:
        return F.count_if(F.col("reason") == reason).cast("int")

    status = F.when(F.count("reason") == 0, "replaced").otherwise("held")
    statuses = required_slices.groupBy(*_VALIDATION_KEYS).agg(
        *alias_columns(
            status=status,
            n_missing=count_with_reason("missing"),
            n_unsound=count_with_reason("unsound"),
        )
    )
    silver_dfs = []
    for dataset, table in refresh.tables.items():
        valid_keys = statuses.filter(
            (F.col("dataset") == dataset) & (F.col("status") == "replaced")
        )
        valid_keys = valid_keys.select("corp", "fiscal_year")
        reports = flat_reports.of_dataset(dataset)
        rows = reports.silver(settings.fiscal_start_month, settings.keep_twin_postings)
        rows = materialize(skew_safe_join(rows, valid_keys, valid_keys.columns, "semi"))
        table.reload_companies(rows, settings.fiscal_years, clear=valid_keys)
        silver_dfs.append(
            table.read(spark).select(
                *alias_columns(dataset=dataset), *_VALIDATION_KEYS[1:], "amount"
            )
        )
    aggregations = alias_columns(
        n_rows=F.count("*"), amount=total(parse_amount("amount"))
    )
    return statuses.join(
        union_by_name(silver_dfs).groupBy(*_VALIDATION_KEYS).agg(*aggregations),
        _VALIDATION_KEYS,
        "left",
    ).fillna(0)


def _get_required_slices(refresh: Refresh, flat_reports: FlatReports) -> DataFrame:
    """Return one row per fiscal year and required slice, with a ``reason`` for blocking slices."""
    settings = refresh.books.settings
    required_quarters = (
        build_struct(fiscal_year=year, quarter=quarter)
        for year in set(settings.fiscal_years)
        for quarter in get_quarters_in_scope([year], settings.fiscal_start_month)
    )
    reason = first_match([(F.isnull("sound"), "missing"), (~F.col("sound"), "unsound")])
    return (
        refresh.slices()
        .join(flat_reports.files().select(*SLICE_KEYS, "sound"), SLICE_KEYS, "left")
        .select("*", F.inline(F.array(*required_quarters)))
        .filter("quarter = period_start")
        .select(
            *("dataset", "fiscal_year", "period_start"),
            *alias_columns(
                corp=F.col("company"), path=refresh.store.path(), reason=reason
            ),
        )
    )


def _build_sample_refresh(inputs: InputTables) -> Refresh:
    datasets = inputs.settings.report_datasets
    config = {
        "companies": None,
        "fiscal_years": inputs.settings.fiscal_years,
        "folders": {
            "root": f"{create_scratch_folder(inputs.spark, 'trial')}/lake",
            "bronze": {dataset: f"bronze/{dataset}" for dataset in datasets},
            "silver": {dataset: f"silver/{dataset}" for dataset in datasets},
        },
        "write": {"format": "parquet", "mode": "overwrite"},
    }
    refresh = Refresh.configured(inputs, config)
    import_reports(inputs.table("report_files"), refresh.store)
    flat_reports = check_reports(refresh.store, refresh.slices(), inputs.settings)
    for dataset, table in refresh.tables.items():
        write_silver(flat_reports.of_dataset(dataset), table, inputs.settings)
    land_reports(inputs.payloads("report_pulls"), refresh.store)
    return refresh
