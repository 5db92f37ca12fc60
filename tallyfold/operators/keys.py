"""Data quality checks for duplicate, orphan and unmatched keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.columns import alias_columns


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return keys that occur more than once, with ``n_rows`` and any additional aggregates."""
    return (
        df.groupBy(*keys)
        .agg(*alias_columns(n_rows=F.count("*"), **aggregates))
        .filter("n_rows > 1")
    )


def find_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return child keys that have no parent, with ``n_rows``. Unreferenced parents are ignored."""
    child_key_counts = child_df.groupBy(*keys).agg(F.count("*").alias("n_rows"))
    # An anti join would be pushed below the aggregation, where hot keys still cause skew.
    parent_keys = parent_df.select(*keys, F.lit(True).alias("_known")).distinct()
    return (
        child_key_counts.join(parent_keys, list(keys), "left")
        .filter(F.isnull("_known"))
        .drop("_known")
    )


def diff_key_sets(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys present on only one side, with row counts ``n_left`` and ``n_right``."""
    tagged_keys = left.select(*keys, F.lit(True).alias("_left")).union(
        right.select(*keys, F.lit(False))
    )
    return (
        tagged_keys.groupBy(*keys)
        .agg(
            *alias_columns(
                n_left=F.count_if("_left"), n_right=F.count_if(~F.col("_left"))
            )
        )
        .filter("n_left = 0 OR n_right = 0")
    )
