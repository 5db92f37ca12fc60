"""Incrementally update documents and their totals from replayed and out-of-order versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.config import DEFAULTS, Settings
from tallyfold.functions.columns import alias_columns
from tallyfold.functions.dates import month_key, parse_date, utc_day
from tallyfold.functions.money import total
from tallyfold.operators.pages import validate_documents
from tallyfold.operators.versions import DOCUMENT_KEYS, LAST_UPDATED_COLUMN
from tallyfold.plans.books import InputTables
from tallyfold.registry import job
from tallyfold.sources.keyed_table import BUCKET, KeyedTable
from tallyfold.sources.silver import to_document_rows, get_document_table
from tallyfold.sources.tables import (
    rebalance_for_write,
    read_table,
    overwrite_partitions,
)
from tallyfold.streaming.runner import BatchLog, drain, table_stream
from tallyfold.workspace import materialize, resolve_output_folder

_MONTH_KEYS = ["company", "entity", "year_month_key"]
_TOTALS_SCHEMA = """company string, entity string, year_month_key string, n_documents bigint,
    amount decimal(28,2)"""


@job
def txn_stream_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert incoming versions into ``silver/streamed_documents`` and return its current state.

    Full documents are stored, and an older version never overwrites a newer one.
    """
    inputs = InputTables(spark, data_dir, settings)
    output_root = resolve_output_folder(spark, out_dir)
    table = get_document_table(
        spark, f"{output_root}/silver/streamed_documents", settings
    )
    state_dir = f"{output_root}/state/txn_stream_upsert"
    versions_df = to_document_rows(
        table_stream(inputs, "txn_documents", state_dir), settings
    )
    drain(versions_df, state_dir, lambda batch_df, _: table.merge(batch_df))
    return table.read().select(
        *DOCUMENT_KEYS,
        "delivery_id",
        F.col(LAST_UPDATED_COLUMN).alias("last_updated"),
        "doc_number",
        "txn_date",
        "total_amt",
        F.coalesce(F.array_size("line.id"), F.lit(0)).alias("n_lines"),
        "fiscal_year",
    )


@job
def txn_stream_monthly_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update monthly document totals, retracting the previous contribution of edited documents.

    A narrow state table stores each document's current contribution. When a batch rewrites one of
    its buckets, the matching bucket of ``gold/monthly_totals`` is recomputed, so no delta can be
    applied twice.
    """
    inputs = InputTables(spark, data_dir, settings)
    output_root = resolve_output_folder(spark, out_dir)
    state_dir = f"{output_root}/state/txn_stream_monthly_totals"
    totals_path = f"{output_root}/gold/monthly_totals"
    versions_df = table_stream(inputs, "txn_documents", state_dir).select(
        *DOCUMENT_KEYS,
        "delivery_id",
        "total_amt",
        *alias_columns(
            last_updated=F.col(LAST_UPDATED_COLUMN),
            year_month_key=month_key(parse_date("txn_date")),
        ),
    )
    contributions = KeyedTable(
        spark,
        f"{state_dir}/contributions",
        versions_df.schema,
        keys=DOCUMENT_KEYS,
        version=["last_updated", "delivery_id"],
        min_buckets=settings.merge_buckets,
    )

    def recompute_totals(rewritten_df: DataFrame) -> None:
        totals_df = rewritten_df.groupBy(*_MONTH_KEYS, BUCKET).agg(
            *alias_columns(n_documents=F.count("id"), amount=total("total_amt"))
        )
        overwrite_partitions(
            rebalance_for_write(totals_df, [BUCKET]), totals_path, [BUCKET]
        )

    drain(
        versions_df,
        state_dir,
        lambda batch_df, _: contributions.merge(batch_df, recompute_totals),
    )
    return (
        read_table(spark, totals_path, _TOTALS_SCHEMA)
        .groupBy(*_MONTH_KEYS)
        .agg(*alias_columns(n_documents=F.sum("n_documents"), amount=total("amount")))
    )


@job
def page_stream_dedup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Parse incoming pages and append deduplicated document versions to ``silver/version_log``.

    Unparseable pages and documents missing an ID or update time go to ``quarantine/pages``.
    """
    inputs = InputTables(spark, data_dir, settings)
    output_root = resolve_output_folder(spark, out_dir)
    state_dir = f"{output_root}/state/page_stream_dedup"
    log = BatchLog(f"{output_root}/silver/version_log", ["update_year"])
    documents_df = (
        validate_documents(table_stream(inputs, "entity_pages", state_dir))
        .filter("reason IS NOT NULL OR position >= 0")
        .withColumn("last_updated", F.col(LAST_UPDATED_COLUMN))
        .withColumn("update_year", F.year(utc_day("last_updated")))
        .drop("problem", "n_documents", "http_status", "max_results")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        invalid_df = batch_df.dropna(subset="reason")
        quarantine_df = invalid_df.select("page_id", "position", "reason", "original")
        BatchLog(f"{output_root}/quarantine/pages").append(quarantine_df, batch_id)
        valid_df = batch_df.filter(F.isnull("reason")).drop("reason", "original")
        log.append(
            log.first_sightings(valid_df, [*DOCUMENT_KEYS, "last_updated"], batch_id),
            batch_id,
        )

    drain(documents_df, state_dir, process_batch)
    projected_df = documents_df.select(
        *DOCUMENT_KEYS, "last_updated", "page_id", "total_amt"
    )
    return read_table(spark, log.path, projected_df.schema)
