"""Skew-safe ``row_number``, ``lag`` and ``lead`` for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.functions.columns import alias_columns
from tallyfold.operators.joins import get_max_group_size
from tallyfold.workspace import materialize

_CHUNK_GROUP_KEYS = ["_chunk", "_group"]


def with_sequence_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    extra_columns: Sequence[str] = (),
    max_task_rows: int = 200_000,
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group, and its ``previous`` and ``next`` row.

    Equivalent to ``row_number``, ``lag`` and ``lead``, but avoids sorting a large group in a single
    task. If any group exceeds ``max_task_rows``, the rows are range-partitioned into chunks that
    are processed independently, then adjusted for groups that span chunk boundaries.

    Args:
        order_by: Sort column, which must be unique within a group. Nulls sort first.
        extra_columns: Columns to include with ``order_by`` in ``previous`` and ``next``.
    """
    row_struct = F.struct(order_by, *extra_columns)
    if get_max_group_size(df, keys) <= max_task_rows:
        return _sequence_with_window(df, keys, order_by, row_struct)

    # Materialize because range boundaries are sampled and would change on recomputation.
    chunks = materialize(
        df.repartitionByRange(*keys, order_by).withColumn(
            "_chunk", F.spark_partition_id()
        )
    ).withColumn("_group", F.struct(*keys))
    return (
        _sequence_with_window(chunks, ["_chunk", *keys], order_by, row_struct)
        .join(
            F.broadcast(_get_chunk_boundaries(chunks, row_struct)),
            _CHUNK_GROUP_KEYS,
            "left",
        )
        .select(
            *df.columns,
            *alias_columns(
                position=F.col("position") + F.coalesce("_rows_before", F.lit(0)),
                previous=F.coalesce("previous", "_item_before"),
                next=F.coalesce("next", "_item_after"),
            ),
        )
    )


def _sequence_with_window(
    df: DataFrame, keys: Sequence[str], order_by: str, row_struct: Column
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(order_by)
    return df.select(
        "*",
        *alias_columns(
            position=F.row_number().over(window).cast("bigint"),
            previous=F.lag(row_struct).over(window),
            next=F.lead(row_struct).over(window),
        ),
    )


def _get_chunk_boundaries(chunks: DataFrame, row_struct: Column) -> DataFrame:
    """Return the row offset and adjacent rows for the first and last group of each chunk.

    The result has at most two rows per chunk.
    """
    boundary_groups = chunks.groupBy("_chunk").agg(
        F.explode(F.array(F.min("_group"), F.max("_group"))).alias("_group")
    )
    boundary_stats = (
        chunks.join(F.broadcast(boundary_groups), _CHUNK_GROUP_KEYS, "semi")
        .groupBy(*_CHUNK_GROUP_KEYS)
        .agg(
            *alias_columns(
                n_rows=F.count("*"), first=F.min(row_struct), last=F.max(row_struct)
            )
        )
    )
    group_window = Window.partitionBy("_group").orderBy("_chunk")
    return boundary_stats.select(
        *_CHUNK_GROUP_KEYS,
        *alias_columns(
            _rows_before=F.sum("n_rows").over(group_window) - F.col("n_rows"),
            _item_before=F.lag("last").over(group_window),
            _item_after=F.lead("first").over(group_window),
        ),
    )
