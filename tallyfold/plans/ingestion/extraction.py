"""Extract pending data from the accounting API and land it in bronze."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.config import DEFAULTS, Settings
from tallyfold.errors import ConfigError
from tallyfold.functions.columns import alias_columns, map_values, build_struct
from tallyfold.functions.dates import utc_day
from tallyfold.operators.extraction_modes import (
    FULL_SNAPSHOT,
    ExtractionPlan,
    build_extraction_plans,
)
from tallyfold.operators.joins import skew_safe_join
from tallyfold.operators.load_log import RATE_LIMITED, succeeded
from tallyfold.operators.mappings import CONFLICT, UNMAPPED, with_mapped_group
from tallyfold.operators.pages import (
    parse_pages,
    explode_raw_documents,
    parse_dimension_objects,
)
from tallyfold.operators.periods import periods_between
from tallyfold.plans.books import InputTables
from tallyfold.plans.ingestion.landing import STORED, land_pages, land_reports
from tallyfold.registry import job
from tallyfold.sources.bronze import ReportStore, write_snapshots
from tallyfold.sources.service import ApiClient, fetch_responses, refresh_tokens
from tallyfold.sources.tables import read_table, union_by_name
from tallyfold.workspace import materialize, resolve_output_folder

_TASK_KEYS = ["company", "dataset", "slice_start"]
_HTTP_ERRORS = {401: "token expired", 429: RATE_LIMITED}


def resolve_entity_configs(settings: Settings) -> dict:
    """Return each entity's extraction config, falling back to the fact or dimension default."""
    incremental_config = {
        "mode": "updated_since_window",
        "date_field": "MetaData.LastUpdatedTime",
        "page_size": 100,
    }
    fact_defaults = dict.fromkeys(settings.fact_entities, incremental_config)
    dimension_defaults = dict.fromkeys(
        settings.dimension_entities, {"mode": "full_snapshot"}
    )
    return {**fact_defaults, **dimension_defaults, **settings.extraction}


@job
def api_bronze_extraction(
    spark: SparkSession,
    data_dir: str,
    service: ApiClient,
    first_day: date,
    as_of: date,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fetch all connected companies' reports, transaction pages and snapshots into bronze.

    Each quarter or month from ``first_day`` to ``as_of`` remains due until a load that started
    after the period ended succeeds. The same applies to the daily snapshot. All tokens are
    refreshed before the first request. Failures are isolated per company.

    Writes ``bronze/reports``, ``bronze/pages`` and ``bronze/snapshots``, appends every attempt to
    ``load_log``, and returns the outcome of each.
    """
    inputs = InputTables(spark, data_dir, settings)
    output_root = resolve_output_folder(spark, out_dir)
    load_log = inputs.table("load_log")
    load_log = load_log.union(
        read_table(spark, f"{output_root}/load_log", load_log.schema)
    )
    due_tasks = _get_due_tasks(inputs, load_log, first_day, as_of)
    tasks = materialize(
        skew_safe_join(due_tasks, _authenticate_companies(inputs, service), ["company"])
    )
    responses = fetch_responses(
        tasks.filter(F.isnull("error")).drop("error"), service
    ).withColumn("answer_id", F.xxhash64(*_TASK_KEYS, "page_no", "fetched_at"))

    outcomes = union_by_name(
        [
            _land_reports(
                responses.filter("kind = 'report'"), f"{output_root}/bronze/reports"
            ),
            _land_pages(
                responses.filter("kind = 'pages'"), f"{output_root}/bronze/pages"
            ),
            _land_snapshots(
                responses.filter("kind = 'snapshot'"), f"{output_root}/bronze/snapshots"
            ),
        ]
    )
    attempts = materialize(
        _build_attempt_log(tasks, responses.join(outcomes, "answer_id"), settings)
    )
    attempts.to(load_log.schema).write.parquet(f"{output_root}/load_log", mode="append")
    return attempts.select(
        *_TASK_KEYS, "kind", "status", "error", "n_requests", "row_count"
    )


def _authenticate_companies(inputs: InputTables, service: ApiClient) -> DataFrame:
    """Refresh tokens and return each company with the ``error`` blocking its extraction, if any."""
    companies = inputs.connected_companies()
    members = inputs.table("contract_members")
    company_workspaces = with_mapped_group(
        companies.select("company"), members, "workspace", "company", "workspace"
    )
    has_invalid_workspace = F.col("workspace").isin(UNMAPPED, CONFLICT)
    rejected = company_workspaces.filter(has_invalid_workspace).withColumn(
        "error", F.lit("not in exactly one workspace")
    )
    refresh_results = refresh_tokens(
        company_workspaces.filter(~has_invalid_workspace), service
    )
    return rejected.unionByName(refresh_results).drop("workspace")


def _get_due_tasks(
    inputs: InputTables, load_log: DataFrame, first_day: date, as_of: date
) -> DataFrame:
    if first_day > as_of:
        raise ConfigError(f"first_day {first_day} lies after as_of {as_of}")
    settings = inputs.settings
    plans = build_extraction_plans(resolve_entity_configs(settings))
    company_tasks = F.concat(
        *(
            _build_report_tasks(dataset, first_day, as_of)
            for dataset in settings.report_datasets
        ),
        *(_build_entity_tasks(plan, first_day, as_of) for plan in plans),
    )
    last_successful_loads = (
        load_log.filter(succeeded() & (F.col("source") == settings.source_name))
        .groupBy(*_TASK_KEYS)
        .agg(utc_day(F.max("started_at")).alias("loaded_on"))
    )
    return (
        inputs.connected_companies()
        .select("company", F.inline(company_tasks))
        .join(last_successful_loads, _TASK_KEYS, "left")
        .filter(F.isnull("loaded_on") | (F.col("loaded_on") <= F.col("slice_end")))
        .drop("loaded_on")
    )


def _build_task(
    kind: str,
    dataset: str,
    period: Column,
    resource: Column | str,
    query: Column | str | None = None,
    page_size: int | None = None,
) -> Column:
    return build_struct(
        kind=kind,
        dataset=dataset,
        slice_start=period["period_start"],
        slice_end=period["period_end"],
        resource=resource,
        query=F.lit(query).cast("string"),
        page_size=F.lit(page_size).cast("int"),
    )


def _build_report_tasks(dataset: str, first_day: date, as_of: date) -> Column:
    def build_quarter_task(period: Column) -> Column:
        resource_template = f"reports/{dataset}?start_date=%s&end_date=%s"
        date_bounds = (
            period[field].cast("string") for field in ("period_start", "period_end")
        )
        return _build_task(
            "report", dataset, period, F.format_string(resource_template, *date_bounds)
        )

    return F.transform(periods_between("quarter", first_day, as_of), build_quarter_task)


def _build_entity_tasks(plan: ExtractionPlan, first_day: date, as_of: date) -> Column:
    base_query = f"SELECT * FROM {plan.entity}"
    if plan.mode == FULL_SNAPSHOT:
        snapshot_period = build_struct(period_start=as_of, period_end=as_of)
        return F.array(
            _build_task(
                "snapshot",
                plan.entity,
                snapshot_period,
                "query",
                base_query,
                plan.page_size,
            )
        )

    def build_month_task(period: Column) -> Column:
        query_template = (
            f"{base_query} WHERE {plan.date_field} >= '%s' AND {plan.date_field} < '%s'"
        )
        date_bounds = (period["period_start"], F.date_add(period["period_end"], 1))
        query = F.format_string(
            query_template, *(bound.cast("string") for bound in date_bounds)
        )
        return _build_task("pages", plan.entity, period, "query", query, plan.page_size)

    return F.transform(periods_between("month", first_day, as_of), build_month_task)


def _land_reports(responses: DataFrame, root: str) -> DataFrame:
    pull_columns = {"pull_id": F.col("answer_id"), "period_start": F.col("slice_start")}
    landed = land_reports(
        responses.withColumns(pull_columns), ReportStore(root, partitioned=True)
    )
    return landed.select(
        "answer_id", F.nullif("outcome", F.lit(STORED)).alias("problem")
    )


def _land_pages(responses: DataFrame, root: str) -> DataFrame:
    column_renames = {
        "dataset": "entity",
        "slice_start": "window_start",
        "page_size": "max_results",
    }
    pages = responses.withColumn("page_id", F.col("answer_id")).withColumnsRenamed(
        column_renames
    )
    return land_pages(pages, root).select("answer_id", "problem", "n_documents")


def _land_snapshots(responses: DataFrame, root: str) -> DataFrame:
    """Write only complete snapshots, since a partial one would make objects appear deleted."""
    pages = parse_pages(responses.withColumn("entity", F.col("dataset")))
    page_results = materialize(
        pages.select(*_TASK_KEYS, "started_at", "answer_id", "problem", "n_documents")
    )
    complete_snapshots = (
        page_results.groupBy(*_TASK_KEYS)
        .agg(
            *alias_columns(
                extracted_at=F.min("started_at"), n_problems=F.count("problem")
            )
        )
        .filter("n_problems = 0")
    )
    objects = parse_dimension_objects(
        explode_raw_documents(
            skew_safe_join(pages, complete_snapshots, _TASK_KEYS, "inner")
        )
    )
    write_snapshots(materialize(objects.dropna(subset="id")), root)
    return page_results.select("answer_id", "problem", "n_documents")


def _build_attempt_log(
    tasks: DataFrame, checked_responses: DataFrame, settings: Settings
) -> DataFrame:
    """Build one row per task with the load log's columns."""
    timeout_error = F.when(F.isnull("http_status"), "timed out")
    results = checked_responses.groupBy(*_TASK_KEYS).agg(
        *alias_columns(
            n_requests=F.count("*"),
            started_at=F.min("started_at"),
            loaded_at=F.max("fetched_at"),
            row_count=F.sum("n_documents"),
            problem=F.max(
                F.coalesce(
                    timeout_error, map_values("http_status", _HTTP_ERRORS), "problem"
                )
            ),
        )
    )
    error = F.coalesce("error", "problem")
    started_at = F.coalesce("started_at", F.current_timestamp())
    return tasks.join(results, _TASK_KEYS, "left").withColumns(
        {
            "attempt_id": F.xxhash64(*_TASK_KEYS, started_at),
            "source": F.lit(settings.source_name),
            "started_at": started_at,
            "status": F.when(F.isnull(error), "success").otherwise("failure"),
            "error": error,
            "n_requests": F.coalesce("n_requests", F.lit(0)),
        }
    )
