"""Join helpers for data with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` of unknown size without sending a hot key to a single task.

    Spark broadcasts the lookup table if its measured size is small, and otherwise splits skewed
    partitions of ``df`` across tasks. It skips this skew optimization when the join shares a
    shuffle with an upstream or downstream aggregation. An extra join key, derived from the first,
    forces separate shuffles for the join without changing which rows match.
    """
    shuffle_key = F.hash(F.col(on[0]).cast("string"))
    left, right = (
        side.withColumn("_own_shuffle", shuffle_key) for side in (df, lookup_df)
    )
    joined_df = left.join(right, [*on, "_own_shuffle"], how)
    return joined_df.drop("_own_shuffle")


def get_max_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count of the most frequent key. Triggers a Spark job."""
    group_sizes = df.groupBy(*keys).count()
    return group_sizes.agg(F.max("count")).first()[0] or 0
