"""Ingest full pulls by transaction date window, rebuild documents, and detect deletions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.config import DEFAULTS, Settings
from tallyfold.functions.columns import alias_columns, first_match
from tallyfold.functions.paths import folder_name
from tallyfold.operators.joins import skew_safe_join
from tallyfold.operators.pages import (
    parse_pages,
    compute_pull_progress,
    explode_raw_documents,
    validate_documents,
    parse_document_fields,
)
from tallyfold.operators.versions import (
    DOCUMENT_KEYS,
    LAST_UPDATED_COLUMN,
    get_latest_records,
)
from tallyfold.operators.window_pulls import (
    PAGE_ORDER,
    WINDOW_KEYS,
    WINDOW_PULL_KEYS,
    get_latest_readable_pages,
    find_missing_documents,
)
from tallyfold.plans.books import InputTables
from tallyfold.plans.ingestion.landing import STORED
from tallyfold.registry import job
from tallyfold.session import disable_variant_shredding
from tallyfold.sources.files import read_files, write_files
from tallyfold.sources.silver import to_document_rows
from tallyfold.sources.tables import publish_table, read_table, union_by_name
from tallyfold.workspace import materialize, resolve_output_folder

_PULL_SCHEMA = "company string, entity string, window_start date, window_end date, pulled_at timestamp"
_PULL_LOG_SCHEMA = (
    f"{_PULL_SCHEMA}, n_pages bigint, n_documents bigint, path string, outcome string"
)
_PAGE_LOG_SCHEMA = (
    f"{_PULL_SCHEMA}, page_no int, page_id bigint, fetched_at timestamp, path string"
)


def read_window_pages(spark: SparkSession, root: str) -> DataFrame:
    """Return the current pages of a window store, with their pull metadata and ``path``."""
    page_log = read_table(spark, f"{root}.pages", _PAGE_LOG_SCHEMA)
    latest_pulls = page_log.groupBy(*WINDOW_KEYS).agg(
        F.max("pulled_at").alias("pulled_at")
    )
    return get_latest_records(
        skew_safe_join(page_log, latest_pulls, WINDOW_PULL_KEYS, "semi"),
        [*WINDOW_KEYS, "page_no"],
        PAGE_ORDER,
    )


def land_window_pulls(pages: DataFrame, root: str) -> None:
    """Overwrite each window with its latest complete pull, unless a newer pull is already stored.

    Raw pages are written to ``entity=<e>/company=<c>/window=<start>_<end>/<page_no>.json``. If the
    new pull has fewer pages, the stale page files are truncated. Every pull's outcome is logged to
    ``<root>.log``. Files are written before the logs, so a failed run is safe to retry.
    """
    spark = pages.sparkSession
    parsed_pages = materialize(parse_pages(pages).drop("payload", "listed"))
    stored_pages = read_window_pages(spark, root)
    pulls = materialize(compute_pull_progress(parsed_pages, WINDOW_PULL_KEYS))
    candidates = union_by_name([pulls.filter("complete"), stored_pages])
    latest_pull_times = candidates.groupBy(*WINDOW_KEYS).agg(
        F.max("pulled_at").alias("newest")
    )
    outcome = first_match(
        [
            (~F.col("complete"), "incomplete"),
            (F.col("pulled_at") < F.col("newest"), "superseded"),
        ]
    ).otherwise(STORED)
    pulls = pulls.join(latest_pull_times, WINDOW_KEYS, "left").withColumns(
        {"outcome": outcome, "path": F.when(outcome == STORED, _window_folder())}
    )

    accepted_pulls = pulls.filter(F.col("outcome") == STORED).select(
        *WINDOW_PULL_KEYS, "n_pages"
    )
    new_pages = pages.join(
        skew_safe_join(
            get_latest_readable_pages(parsed_pages),
            accepted_pulls,
            WINDOW_PULL_KEYS,
            "semi",
        ),
        "page_id",
        "semi",
    )
    stale_pages = skew_safe_join(
        stored_pages, accepted_pulls.drop("pulled_at"), WINDOW_KEYS, "inner"
    ).filter("page_no > n_pages")
    files = union_by_name([new_pages, stale_pages.select(*WINDOW_KEYS, "page_no")])
    page_path = F.format_string("%s/%d.json", _window_folder(), "page_no")
    written = write_files(files.withColumn("path", page_path), root)
    _append_new_entries(
        written.dropna(subset="page_id"), f"{root}.pages", _PAGE_LOG_SCHEMA
    )
    _append_new_entries(pulls, f"{root}.log", _PULL_LOG_SCHEMA)


@job
def window_pull_rebuild(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Land complete window pulls in ``bronze/windows`` and rebuild documents from all stored pages.

    Writes ``silver/window_documents`` and returns the documents read back from it. Documents with
    no id and pages corrupted after ingestion go to ``quarantine/window_documents``.
    """
    output_root = resolve_output_folder(spark, out_dir)
    bronze_root = f"{output_root}/bronze/windows"
    land_window_pulls(
        InputTables(spark, data_dir).payloads("window_pages"), bronze_root
    )

    files = read_files(materialize(read_window_pages(spark, bronze_root)), bronze_root)
    stored_pages = files.withColumn("payload", F.col("content").cast("string")).drop(
        "content"
    )
    # Nested columns are costly to materialize, so keep documents as variants until deduplicated.
    version_order = ["updated", "pulled_at", "page_id", "position"]
    validated = validate_documents(stored_pages, keep_raw=True).withColumn(
        "updated", F.col(LAST_UPDATED_COLUMN)
    )
    with disable_variant_shredding(spark):
        rows = materialize(
            validated.select(
                *DOCUMENT_KEYS, *version_order, "reason", "original", "raw"
            )
        )
    invalid_rows = rows.filter("id IS NULL AND reason IS NOT NULL")
    quarantined = invalid_rows.select("page_id", "position", "reason", "original")
    publish_table(quarantined, f"{output_root}/quarantine/window_documents")

    latest = parse_document_fields(
        get_latest_records(rows.dropna(subset="id"), DOCUMENT_KEYS, version_order).drop(
            "id"
        )
    )
    documents = to_document_rows(
        latest.withColumn("extracted_at", F.col("pulled_at")), settings
    )
    return publish_table(
        documents, f"{output_root}/silver/window_documents", ["fiscal_year"]
    ).select(
        *DOCUMENT_KEYS,
        "page_id",
        *alias_columns(
            pulled_at=F.col("extracted_at"), last_updated=F.col(LAST_UPDATED_COLUMN)
        ),
        *("doc_number", "txn_date", "fiscal_year", "total_amt"),
        F.coalesce(F.array_size("line.id"), F.lit(0)).alias("n_lines"),
    )


@job
def deleted_document_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents missing from a later full pull that covers their transaction date.

    Incremental pulls never report deletions, and incomplete pulls cannot confirm them. See
    :func:`find_missing_documents`. No data is modified.
    """
    inputs = InputTables(spark, data_dir)
    parsed_pages = parse_pages(inputs.payloads("window_pages"))
    exploded = explode_raw_documents(parsed_pages, with_page_rows=True)
    rows = materialize(
        parse_document_fields(exploded).select(*exploded.drop("raw").columns, "id")
    )
    current = inputs.current_documents().select(
        *DOCUMENT_KEYS, "txn_date", "total_amt", "extracted_at"
    )
    missing = find_missing_documents(
        current, rows.filter("position < 0"), rows.filter("position >= 0")
    )
    return missing.drop("extracted_at")


def _window_folder() -> Column:
    date_bounds = (
        F.col(name).cast("string") for name in ("window_start", "window_end")
    )
    partition_values = folder_name("entity"), folder_name("company")
    return F.format_string(
        "entity=%s/company=%s/window=%s_%s", *partition_values, *date_bounds
    )


def _append_new_entries(entries: DataFrame, path: str, schema: str) -> None:
    log = read_table(entries.sparkSession, path, schema)
    entries.to(log.schema).subtract(log).write.parquet(path, mode="append")
