"""Read raw transaction pages and validate them before schema enforcement."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.config import DEFAULTS, Settings
from tallyfold.functions.columns import alias_columns, build_struct
from tallyfold.functions.variants import Json
from tallyfold.operators.pages import (
    extract_field_paths,
    parse_pages,
    compute_pull_progress,
    explode_raw_documents,
    find_schema_violations,
    parse_document_fields,
)
from tallyfold.operators.versions import LAST_UPDATED_COLUMN
from tallyfold.plans.books import InputTables
from tallyfold.plans.ingestion.landing import STORED, land_pages, page_log
from tallyfold.registry import job
from tallyfold.sources.bronze import read_pages
from tallyfold.sources.tables import publish_table
from tallyfold.workspace import (
    materialize,
    create_scratch_folder,
    resolve_output_folder,
)


@job
def entity_page_scan(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[date] = (date(2026, 11, 1), date(2026, 12, 1)),
    bronze_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Read the given months of a bronze page store into one typed row per document.

    Without ``bronze_dir``, those months' pages are first landed in a scratch directory. Writes
    ``unreadable_pages``, which lists pages rejected on landing or corrupted afterwards.
    """
    month_starts = [month.replace(day=1) for month in months]
    month_filter = (
        F.trunc("window_start", "month").isin(month_starts) if months else F.lit(True)
    )
    if months:
        # Add a range filter for predicate pushdown; the truncated month cannot be pushed down.
        month_filter &= F.col("window_start").between(
            min(month_starts), F.last_day(F.lit(max(month_starts)))
        )
    if bronze_dir is None:
        bronze_dir = f"{create_scratch_folder(spark, 'bronze')}/pages"
        land_pages(
            InputTables(spark, data_dir).payloads("entity_pages").filter(month_filter),
            bronze_dir,
        )
    pages = parse_pages(read_pages(spark, bronze_dir, months))
    parsed_rows = materialize(
        parse_document_fields(explode_raw_documents(pages, with_page_rows=True)).select(
            "page_id",
            "position",
            "company",
            "entity",
            "id",
            "doc_number",
            "txn_date",
            F.col("vendor_ref.value").alias("vendor_id"),
            "total_amt",
            F.col(LAST_UPDATED_COLUMN).alias("last_updated"),
            F.array_size(Json(F.col("raw"))["Line"].outline()).alias("n_lines"),
            "problem",
        )
    )
    rejected_pages = page_log(spark, bronze_dir).filter(
        month_filter & (F.col("outcome") != STORED)
    )
    corrupt_pages = parsed_rows.filter(F.isnotnull("problem")).select(
        "page_id", "company", "entity", "problem"
    )
    publish_table(
        corrupt_pages.union(
            rejected_pages.select("page_id", "company", "entity", "outcome")
        ),
        f"{resolve_output_folder(spark, out_dir)}/unreadable_pages",
    )
    return parsed_rows.filter("position >= 0").drop("problem")


@job
def page_shape_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List unreadable pages (at position -1) and the required keys missing from each document."""
    pages = parse_pages(InputTables(spark, data_dir).payloads("entity_pages"))
    error_path = F.when(
        F.col("problem").isin("missing", "not_object"), "QueryResponse"
    ).otherwise("")
    violations = F.when(
        F.isnull("problem"),
        find_schema_violations(Json(F.col("raw")), settings.document_shape),
    ).otherwise(F.array(build_struct(path=error_path, problem=F.col("problem"))))
    raw_rows = explode_raw_documents(pages, with_page_rows=True)
    return raw_rows.select("page_id", "position", F.inline(violations))


@job
def page_completeness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each paginated pull is complete and, if not, which page to resume from."""
    return compute_pull_progress(
        parse_pages(InputTables(spark, data_dir).payloads("entity_pages"))
    )


@job
def entity_field_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field in the fetched documents, reporting its coverage and JSON types."""
    documents = explode_raw_documents(
        parse_pages(InputTables(spark, data_dir).payloads("entity_pages"))
    )
    # Sorting makes a path's occurrences adjacent, so only the first in each document is counted.
    field_occurrences = documents.select(
        "entity",
        "company",
        "window_start",
        F.array_distinct(F.sort_array(extract_field_paths(F.col("raw")))).alias(
            "field"
        ),
    ).select(
        "entity",
        "company",
        "window_start",
        F.inline(
            F.arrays_zip(
                "field", F.array_prepend("field.path", F.lit(None)).alias("before")
            )
        ),
    )
    return (
        field_occurrences.filter(F.isnotnull("field"))
        .groupBy("entity", "field.path")
        .agg(
            *alias_columns(
                n_documents=F.count_if(
                    ~F.col("before").eqNullSafe(F.col("field.path"))
                ),
                n_companies=F.count_distinct("company"),
                first_window=F.min("window_start"),
                json_types=F.array_join(
                    F.sort_array(F.collect_set("field.json_type")), ","
                ),
            )
        )
    )
