"""Plan load inputs, detect missing slices, and find resume points for interrupted loads."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfold.config import DEFAULTS, Settings
from tallyfold.functions.columns import alias_columns, map_values, build_struct
from tallyfold.functions.dates import fiscal_year, parse_date
from tallyfold.functions.paths import (
    fiscal_year_partition_path,
    month_file,
    quarter_file,
)
from tallyfold.operators import periods
from tallyfold.operators.extraction_modes import FULL_SNAPSHOT, build_extraction_plans
from tallyfold.operators.joins import skew_safe_join
from tallyfold.operators.load_log import FEED, failing_slices, last_successes, succeeded
from tallyfold.operators.ordering import with_sequence_columns
from tallyfold.operators.report_tree import SLICE_KEYS
from tallyfold.operators.versions import DOCUMENT_KEYS, LAST_UPDATED_COLUMN
from tallyfold.plans.books import InputTables
from tallyfold.registry import job
from tallyfold.sources.tables import publish_table
from tallyfold.workspace import resolve_output_folder


@job
def period_spine(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2026, 5, 15),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List each company's quarters and their bronze paths for the fiscal years in scope.

    Quarters starting after ``as_of`` are excluded. The system clock is never read, so the plan
    is reproducible.
    """
    inputs = InputTables(spark, data_dir, settings)
    return periods.explode_quarters(
        inputs.connected_companies(), inputs.quarters(as_of)
    ).select(
        "company",
        "period_start",
        periods.period_end(F.col("period_start"), "quarter").alias("period_end"),
        quarter_file("company", "period_start").alias("path"),
    )


@job
def period_spine_grain(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = (2025, 2026),
    fiscal_start_month: int = 10,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Split calendar years into slices per company, at each dataset's configured grain.

    Each slice includes its bronze input file and silver output directory.
    """

    def build_dataset_periods(
        dataset: str, grain: str, ranges: Sequence[Sequence[str]] = ()
    ) -> Column:
        if grain == "custom":
            dataset_periods = periods.custom_periods(ranges)
        else:
            dataset_periods = periods.calendar_periods(grain, years)
        return build_struct(
            dataset=dataset, period_grain=grain, periods=dataset_periods
        )

    datasets = F.array(
        *(
            build_dataset_periods(dataset, **config)
            for dataset, config in settings.slicing.items()
        )
    )
    year = fiscal_year("period_start", fiscal_start_month)
    return (
        InputTables(spark, data_dir)
        .connected_companies()
        .select("company", F.inline(datasets))
        .select("company", "dataset", F.inline("periods"), "period_grain")
        .withColumns(
            {
                "fiscal_year": year,
                "in_path": F.concat_ws(
                    "/", "dataset", month_file("company", "period_start")
                ),
                "out_path": F.concat_ws(
                    "/", "dataset", fiscal_year_partition_path("company", year)
                ),
            }
        )
    )


@job
def missing_slices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List missing report files that would make a reload overwrite a year with partial data.

    A quarter that spans the fiscal year end is listed under both fiscal years.
    """
    inputs = InputTables(spark, data_dir, settings)
    quarters_by_year = {
        year: periods.get_fiscal_year_quarters(year, settings.fiscal_start_month)
        for year in settings.fiscal_years
    }
    matching_years = [
        F.when(F.col("period_start").isin(quarters), year)
        for year, quarters in quarters_by_year.items()
    ]
    company_year_window = Window.partitionBy("company", "dataset", "fiscal_year")
    return (
        inputs.planned_slices()
        .join(inputs.table("report_files"), SLICE_KEYS, "anti")
        .withColumn("fiscal_year", F.explode(F.array_compact(F.array(*matching_years))))
        .select(
            "company",
            "dataset",
            "fiscal_year",
            "period_start",
            quarter_file("company", "period_start").alias("path"),
            F.count("*").over(company_year_window).cast("int").alias("n_missing"),
        )
    )


@job
def stale_report_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored reports to refetch because documents in their quarter changed after the fetch.

    A document counts toward every quarter it has ever been dated in, so moving it to another
    quarter also makes the original quarter stale.
    """
    inputs = InputTables(spark, data_dir)
    versions = inputs.table("txn_documents")
    quarter = F.trunc(parse_date("txn_date"), "quarter").alias("period_start")
    latest_changes = versions.groupBy(*DOCUMENT_KEYS).agg(
        F.max(LAST_UPDATED_COLUMN).alias("changed_at")
    )
    document_quarters = (
        versions.select(*DOCUMENT_KEYS, quarter)
        .distinct()
        .join(latest_changes, DOCUMENT_KEYS)
    )
    return (
        skew_safe_join(
            document_quarters,
            inputs.table("report_files"),
            ["company", "period_start"],
            "inner",
        )
        .filter("changed_at > fetched_at")
        .groupBy("file_id", *SLICE_KEYS, "fetched_at")
        .agg(*alias_columns(n_documents=F.count("*"), last_change=F.max("changed_at")))
    )


@job
def extraction_window_plan(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = (2025, 2026),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Assign each object a quarterly window and page based on its entity's extraction mode.

    Documents are paginated by id within each window. Dimensions are fetched in full, as page 1.
    """
    inputs = InputTables(spark, data_dir, settings)
    plans = build_extraction_plans(settings.extraction)
    windowed_plans = [plan for plan in plans if plan.mode != FULL_SNAPSHOT]
    snapshot_entities = [plan.entity for plan in plans if plan.mode == FULL_SNAPSHOT]
    document_date = map_values(
        "entity", {plan.entity: plan.document_day() for plan in windowed_plans}
    ).cast("date")
    page_size = map_values(
        "entity", {plan.entity: plan.page_size for plan in windowed_plans}
    )

    documents = (
        inputs.current_documents(*(plan.entity for plan in windowed_plans))
        .select(*DOCUMENT_KEYS, F.trunc(document_date, "quarter").alias("window_start"))
        .filter(F.year("window_start").isin(*years))
    )
    paged_documents = with_sequence_columns(
        documents, ["company", "entity", "window_start"], "id"
    ).select(
        *documents.columns,
        F.ceil(F.col("position") / page_size).cast("int").alias("page_no"),
    )
    objects = inputs.current_objects().filter(F.col("entity").isin(snapshot_entities))
    mode = map_values("entity", {plan.entity: plan.mode for plan in plans})
    return paged_documents.union(
        objects.select(*DOCUMENT_KEYS, F.lit(None), F.lit(1))
    ).select(*DOCUMENT_KEYS, mode.alias("extraction_mode"), "window_start", "page_no")


@job
def high_water_marks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the last successful load per company, source and dataset, and count later failures.

    Failed and unfinished attempts never advance a high-water mark. Writes ``marks``.
    """
    load_log = InputTables(spark, data_dir).table("load_log")
    watermarks = last_successes(load_log)
    failure_counts = (
        skew_safe_join(
            load_log.filter(~succeeded()), watermarks.drop("attempt_id"), FEED
        )
        .filter(
            F.isnull("last_success") | (F.col("started_at") > F.col("last_success"))
        )
        .groupBy(*FEED)
        .agg(*alias_columns(n_failed_since=F.count_distinct("attempt_id")))
    )
    feed_state = watermarks.join(failure_counts, FEED, "left").fillna(
        {"n_failed_since": 0}
    )
    return publish_table(feed_state, f"{resolve_output_folder(spark, out_dir)}/marks")


@job
def failed_slice_retry_plan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the slices to retry after a partial failure. Writes ``retry_tasks``."""
    tasks = failing_slices(InputTables(spark, data_dir).table("load_log"))
    return publish_table(tasks, f"{resolve_output_folder(spark, out_dir)}/retry_tasks")
