"""Find duplicate hash keys without shuffling one row per key.

Each key and its owner id (``holder``) are packed into one 64-bit word, and each task shuffles one
array of words per bucket. Sorting a bucket makes equal keys adjacent, and only those are unpacked
back into rows. Implemented entirely with DataFrame expressions.
"""

import math
from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.columns import alias_columns, evaluate_once
from tallyfold.llm.corpus import compute_bucket_count, get_shuffle_partitions
from tallyfold.session import conf_defaults
from tallyfold.workspace import materialize

# Recommended maximum per task, because a task holds its keys in memory while packing them.
KEYS_PER_TASK = 3_000_000

_KEYS_PER_BUCKET = 250_000

# A key is hot if it occurs at least _FREQUENT times in a 1-in-_ONE_IN sample of the source rows.
_FREQUENT, _ONE_IN = 32, 1024


def estimate_hot_keys(
    source_df: DataFrame, id_column: str, extract_keys: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each ``key`` likely to skew a bucket. This estimate does not affect correctness."""
    counts = (
        extract_keys(source_df.filter(F.xxhash64(id_column) % _ONE_IN == 0))
        .groupBy("key")
        .count()
    )
    return materialize(counts.filter(F.col("count") >= _FREQUENT).select("key"))


@dataclass(frozen=True)
class RepeatedKeyFilter:
    """Finds duplicates in up to about ``n_keys`` rows of a 64-bit hash ``key`` and its ``holder``.

    Attributes:
        holder_bits: Number of low key bits replaced by the holder id, which must be non-negative
            and fit in this many bits.
        frequent: Hot keys, which are salted across buckets and bypass the duplicate check.
    """

    n_keys: int
    holder_bits: int
    frequent: DataFrame

    def settings(self) -> AbstractContextManager[None]:
        """Temporarily configure tasks to aggregate many buckets but a bounded number of keys."""
        spark = self.frequent.sparkSession
        n_tasks = max(
            get_shuffle_partitions(spark), math.ceil(self.n_keys / KEYS_PER_TASK)
        )
        defaults = {
            "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(1 << 17),
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(n_tasks),
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
        }
        return conf_defaults(spark, defaults)

    def repeated(self, df: DataFrame) -> DataFrame:
        """Return the distinct rows with a duplicate key, plus a few false positives.

        Keys are truncated and rehashed. Equal keys stay equal, and distinct keys rarely collide.
        """
        word = F.col("word")
        index = F.col("at")
        bucket = F.col("bucket")
        prev_word = F.get("words", index - 1)
        next_word = F.get("words", index + 1)

        def has_same_key(other: Column) -> Column:
            return F.shiftright(word.bitwiseXOR(other), self.holder_bits) == 0

        key = F.xxhash64(
            F.shiftright(word, self.holder_bits), F.greatest(bucket, F.lit(-1))
        )
        return (
            self.buckets(df)
            .select("bucket", evaluate_once(F.sort_array("words")).alias("words"))
            .select("*", F.posexplode("words").alias("at", "word"))
            .filter((bucket < 0) | has_same_key(prev_word) | has_same_key(next_word))
            .filter(~word.eqNullSafe(prev_word))
            .select(
                *alias_columns(
                    key=key, holder=word.bitwiseAND((1 << self.holder_bits) - 1)
                )
            )
        )

    def buckets(self, df: DataFrame) -> DataFrame:
        """Pack rows into an array of ``words`` per ``bucket``. Negative buckets hold hot keys."""
        n_buckets = compute_bucket_count(df.sparkSession, self.n_keys, _KEYS_PER_BUCKET)
        word = (
            F.col("key").bitwiseAND(-1 << self.holder_bits).bitwiseOR(F.col("holder"))
        )
        salted_bucket = F.when(
            F.col("frequent"), -1 - F.pmod(F.xxhash64(word), n_buckets)
        )
        return (
            df.join(
                F.broadcast(self.frequent.withColumn("frequent", F.lit(True))),
                "key",
                "left",
            )
            .select(
                *alias_columns(
                    bucket=salted_bucket.otherwise(F.pmod("key", n_buckets)), word=word
                )
            )
            .groupBy("bucket")
            .agg(F.collect_list("word").alias("words"))
        )
