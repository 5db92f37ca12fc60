"""Reload parts of a silver table that already holds history, and read across its loads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.config import DEFAULTS, Settings
from tallyfold.functions.columns import alias_columns
from tallyfold.functions.money import parse_amount, total
from tallyfold.operators.joins import skew_safe_join
from tallyfold.operators.ledger import deduplicate_lines
from tallyfold.operators.periods import with_fiscal_year
from tallyfold.operators.profiling import count_completeness
from tallyfold.operators.report_pulls import (
    filter_pulls_newer_than_files,
    get_latest_valid_pulls,
)
from tallyfold.operators.report_silver import FlatReports, source_name
from tallyfold.operators.report_tree import SLICE_KEYS
from tallyfold.plans.books import InputTables
from tallyfold.plans.reports.silver import materialize_flat_reports, load_silver
from tallyfold.registry import job
from tallyfold.session import pack_small_files
from tallyfold.sources.bronze import ReportStore
from tallyfold.sources.silver import PostingTable
from tallyfold.sources.tables import read_table_with_merged_schema, overwrite_partitions
from tallyfold.workspace import (
    materialize,
    resolve_output_folder,
    initialize_folder_once,
)

_COMPANY_YEAR_KEYS = ["corp", "fiscal_year"]


@job
def silver_scoped_reload(
    spark: SparkSession,
    data_dir: str,
    store: ReportStore | None = None,
    out_dir: str | None = None,
    strict: bool = False,
    require_all: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Reload the in-scope fiscal years of the historical ledger, leaving other years unchanged.

    Writes ``silver/pl_history`` and reads it back to return totals per company and year.
    """
    inputs = InputTables(spark, data_dir, settings)
    table = PostingTable(f"{resolve_output_folder(spark, out_dir)}/silver/pl_history")
    _initialize_history(inputs, table)
    load_silver(inputs, "pl", store, table, strict, require_all)
    return _compute_history_totals(spark, table)


@job
def tenant_scoped_reload(
    spark: SparkSession,
    data_dir: str,
    fiscal_year: int = 2025,
    companies_where: str = "currency = 'USD'",
    store: ReportStore | None = None,
    out_dir: str | None = None,
    strict: bool = False,
    require_all: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Reload one fiscal year for selected companies, leaving other companies and years unchanged.

    Writes ``silver/pl_history_by_company`` and reads it back to return its totals.

    Args:
        companies_where: SQL predicate that selects which connected companies to reload.
    """
    inputs = InputTables(spark, data_dir, settings.override(fiscal_years=[fiscal_year]))
    selected_companies = inputs.connected_companies().filter(companies_where)
    path = f"{resolve_output_folder(spark, out_dir)}/silver/pl_history_by_company"
    table = PostingTable(path, by_company=True)
    _initialize_history(inputs, table)
    load_silver(inputs, "pl", store, table, strict, require_all, selected_companies)
    return _compute_history_totals(spark, table)


def backfill_silver(
    files: DataFrame,
    pulls: DataFrame,
    table: PostingTable,
    settings: Settings = DEFAULTS,
) -> None:
    """Rebuild silver for companies with a valid pull newer than the stored file for its slice.

    All their in-scope years are rebuilt, because a quarterly report can contain postings of any
    date and postings are deduplicated across files. A year with no remaining rows is cleared.
    """
    latest_pulls = materialize(
        get_latest_valid_pulls(filter_pulls_newer_than_files(pulls, files))
    )
    companies = latest_pulls.select("company").distinct()
    unchanged = skew_safe_join(files, companies, ["company"], "semi").join(
        latest_pulls, SLICE_KEYS, "anti"
    )
    updated = pulls.join(latest_pulls, "pull_id", "semi")
    reports = unchanged.select(*SLICE_KEYS, "payload").union(
        updated.select(*SLICE_KEYS, "payload")
    )
    rows = _build_silver_rows(reports, settings)
    table.reload_companies(rows, settings.fiscal_years, clear=companies.toDF("corp"))


@job
def report_repull_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill silver with corrections from re-fetched quarters and return totals before and after.

    Writes ``silver/pl_by_company``, which is initialized from the stored files on the first run.
    """
    inputs = InputTables(spark, data_dir, settings)
    files = inputs.reports_in_scope("report_files", "pl")
    table = PostingTable(
        f"{resolve_output_folder(spark, out_dir)}/silver/pl_by_company", by_company=True
    )
    years = settings.fiscal_years
    initialize_folder_once(
        spark,
        table.path,
        lambda: table.reload(_build_silver_rows(files, settings), years),
    )

    def compute_totals(suffix: str) -> DataFrame:
        aggregations = {
            f"rows_{suffix}": F.count("*"),
            f"amount_{suffix}": total(parse_amount("amount")),
        }
        return _aggregate_by_company_year(
            table.read_known(spark), alias_columns(**aggregations)
        )

    totals_before = compute_totals("before")
    backfill_silver(
        files, inputs.reports_in_scope("report_pulls", "pl"), table, settings
    )
    return (
        totals_before.join(compute_totals("after"), _COMPANY_YEAR_KEYS, "full")
        .select(
            *_COMPANY_YEAR_KEYS,
            "rows_before",
            "rows_after",
            "amount_before",
            "amount_after",
        )
        .fillna(0)
    )


@job
def drifted_silver_union(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each year's general ledgers with their own schema, then read all with schema merging.

    Writes ``silver/gl_loads`` and returns the per-load completeness of each merged column.
    """
    path = f"{resolve_output_folder(spark, out_dir)}/silver/gl_loads"
    files = (
        InputTables(spark, data_dir).payloads("report_files").filter("dataset = 'gl'")
    )
    files = files.withColumn("load_year", F.year("period_start"))
    flat_reports = materialize_flat_reports(files, settings, "load_year")
    # Each load has its own schema, so it must be written separately.
    for (year,) in (
        flat_reports.files()
        .filter("n_leaves > 0")
        .select("load_year")
        .distinct()
        .collect()
    ):
        year_reports = FlatReports(
            flat_reports.rows.filter(F.col("load_year") == year),
            flat_reports.no_id_columns,
        )
        overwrite_partitions(
            year_reports.wide().withColumn("load_year", F.lit(year)),
            path,
            ["load_year"],
        )

    combined = read_table_with_merged_schema(spark, path, "corp string, load_year int")
    columns = {
        source_name(name): name for name in combined.columns if name != "load_year"
    }
    return count_completeness(combined, ["load_year"], columns)


def _build_silver_rows(reports: DataFrame, settings: Settings) -> DataFrame:
    flat_reports = materialize_flat_reports(reports, settings)
    return flat_reports.silver(settings.fiscal_start_month, settings.keep_twin_postings)


def _initialize_history(inputs: InputTables, table: PostingTable) -> None:
    dated_lines = with_fiscal_year(
        inputs.table("ledger_lines"), inputs.settings.fiscal_start_month
    )
    lines = deduplicate_lines(dated_lines).filter("is_valid_date")
    initialize_folder_once(inputs.spark, table.path, lambda: table.write(lines))


def _compute_history_totals(spark: SparkSession, table: PostingTable) -> DataFrame:
    aggregations = alias_columns(
        n_rows=F.count("*"),
        n_old=F.count("line_id"),
        amount=total(parse_amount("amount")),
    )
    return _aggregate_by_company_year(
        table.read_known(spark, "line_id bigint"), aggregations
    )


def _aggregate_by_company_year(df: DataFrame, aggregations: list[Column]) -> DataFrame:
    with pack_small_files(df.sparkSession):
        return materialize(df.groupBy(*_COMPANY_YEAR_KEYS).agg(*aggregations))
