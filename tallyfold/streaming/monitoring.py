"""Monitor ingestion health from the load log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.config import DEFAULTS, Settings
from tallyfold.functions.columns import alias_columns
from tallyfold.functions.dates import utc_day
from tallyfold.operators.joins import skew_safe_join
from tallyfold.operators.load_log import RATE_LIMITED, succeeded
from tallyfold.plans.books import InputTables
from tallyfold.registry import job
from tallyfold.sources.keyed_table import KeyedTable
from tallyfold.sources.tables import (
    build_partition_filter,
    collect_partitions,
    read_table,
)
from tallyfold.streaming.runner import BatchLog, drain, table_stream
from tallyfold.workspace import resolve_output_folder

_FEED_DAY_KEYS = ["source", "dataset", "day"]


@job
def load_health_stream(
    spark: SparkSession,
    data_dir: str,
    min_failures: int = 3,
    tolerated_one_in: int = 5,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update ``load_health`` with daily attempts, failures, row counts and durations per dataset.

    ``alert`` is set when a day has at least ``min_failures`` failed attempts and its failure rate
    exceeds ``1 / tolerated_one_in``.
    """
    inputs = InputTables(spark, data_dir, settings)
    output_root = resolve_output_folder(spark, out_dir)
    state_dir = f"{output_root}/state/load_health_stream"
    attempts_df = (
        table_stream(inputs, "load_log", state_dir)
        .withColumn("day", utc_day("started_at"))
        .withColumn("year", F.year("day"))
    )
    log = BatchLog(f"{state_dir}/attempts", ["year"])
    log_schema = attempts_df.withColumn("batch_id", F.lit(0)).schema
    # A day's attempt count increases with every update, so it serves as the version column.
    table = KeyedTable(
        spark,
        f"{output_root}/load_health",
        _compute_daily_health(attempts_df, min_failures, tolerated_one_in).schema,
        keys=_FEED_DAY_KEYS,
        version=["n_attempts"],
        partition_by=["year"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        log.append(log.first_sightings(batch_df, ["attempt_id"], batch_id), batch_id)
        log_df = read_table(batch_df.sparkSession, log.path, log_schema)
        new_attempts_df = log_df.filter(F.col("batch_id") == batch_id)
        pruned_df = log_df.filter(
            build_partition_filter(
                ["year"], collect_partitions(new_attempts_df, ["year"])
            )
        )
        affected_df = skew_safe_join(
            pruned_df,
            new_attempts_df.select(*_FEED_DAY_KEYS).distinct(),
            _FEED_DAY_KEYS,
            "semi",
        )
        table.merge(_compute_daily_health(affected_df, min_failures, tolerated_one_in))

    drain(attempts_df, state_dir, process_batch)
    return table.read().drop("year")


def _compute_daily_health(
    attempts_df: DataFrame, min_failures: int, tolerated_one_in: int
) -> DataFrame:
    duration_seconds = F.floor(
        (F.unix_micros("loaded_at") - F.unix_micros("started_at")) / 1_000_000
    )
    n_attempts = F.count("*")
    n_failed = F.count_if(~succeeded())
    return attempts_df.groupBy(*_FEED_DAY_KEYS).agg(
        *alias_columns(
            n_attempts=n_attempts,
            n_failed=n_failed,
            n_rate_limited=F.count_if(F.col("error") == RATE_LIMITED),
            rows_loaded=F.coalesce(
                F.sum(F.when(succeeded(), F.col("row_count"))), F.lit(0)
            ),
            max_seconds=F.max(duration_seconds),
            alert=(n_failed >= min_failures)
            & (n_failed * tolerated_one_in > n_attempts),
            year=F.year("day"),
        )
    )
