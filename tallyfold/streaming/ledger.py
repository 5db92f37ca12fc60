"""Incrementally allocate incoming ledger lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.config import DEFAULTS, Settings
from tallyfold.functions.columns import alias_columns
from tallyfold.functions.money import total
from tallyfold.operators.allocation import SPLIT
from tallyfold.operators.herd import LOCATION_MONTH_KEYS, allocate_to_operations
from tallyfold.operators.ledger import with_typed_columns
from tallyfold.plans.books import InputTables
from tallyfold.plans.ledger.allocations import allocation_weights
from tallyfold.registry import job
from tallyfold.sources.tables import read_table
from tallyfold.streaming.runner import BatchLog, drain, table_stream
from tallyfold.workspace import resolve_output_folder

_SPLIT_SCHEMA = """record_type string, location string, year_month_key string,
    operation_mode string, amount decimal(18,2)"""


@job
def ledger_stream_allocation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Allocate each new ledger line using the stored herd weights, and aggregate the splits.

    A line's original, split and offset rows are appended together to ``streamed_allocations``.
    Lines are deduplicated by ``line_id``, regardless of how late the duplicates arrive.
    """
    inputs = InputTables(spark, data_dir, settings)
    output_root = resolve_output_folder(spark, out_dir)
    state_dir = f"{output_root}/state/ledger_stream_allocation"
    log = BatchLog(f"{output_root}/streamed_allocations", ["fiscal_year"])
    weights_df = allocation_weights(spark, data_dir, output_root)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_lines_df = inputs.labelled(
            log.first_sightings(batch_df, ["line_id"], batch_id)
        )
        log.append(allocate_to_operations(new_lines_df, weights_df), batch_id)

    stream_df = table_stream(inputs, "ledger_lines", state_dir)
    drain(
        with_typed_columns(stream_df, settings.fiscal_start_month),
        state_dir,
        process_batch,
    )
    amount = F.col("amount")
    return (
        read_table(spark, log.path, _SPLIT_SCHEMA)
        .filter(F.col("record_type") == SPLIT)
        .groupBy(*LOCATION_MONTH_KEYS, "operation_mode")
        .agg(
            *alias_columns(
                n_lines=F.count("*"),
                credits=total(amount, amount > 0),
                debits=total(amount, amount < 0),
            )
        )
    )
