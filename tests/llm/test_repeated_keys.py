"""Test the repeated-key filter against exact key counts."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from tallyfold.llm.repeated_keys import RepeatedKeyFilter, estimate_hot_keys


def group_ids_by_key(rows) -> list[list[int]]:
    ids_by_key = defaultdict(list)
    for key, row_id in rows:
        ids_by_key[key].append(row_id)
    return sorted(map(sorted, ids_by_key.values()))


def test_keeps_exactly_the_rows_with_repeated_keys_and_preserves_groups(spark):
    rng = random.Random(0)
    keys = [-(1 << 63), -1, 0, (1 << 63) - 1] * 2
    keys += rng.choices([rng.getrandbits(64) - (1 << 63) for _ in range(3000)], k=4088)
    input_rows = [(key, row_id) for row_id, key in enumerate(keys)]
    keys_df = spark.createDataFrame(input_rows, "key long, holder long")
    key_filter = RepeatedKeyFilter(len(keys), 12, keys_df.select("key").limit(0))
    expected = [row_ids for row_ids in group_ids_by_key(input_rows) if len(row_ids) > 1]
    assert group_ids_by_key(key_filter.repeated(keys_df).collect()) == expected


def test_hot_key_is_spread_across_buckets_without_losing_rows(spark):
    def build_keys(df):
        key = F.when(F.col("id") % 2 == 0, 7).otherwise(F.xxhash64("id"))
        return df.select(key.alias("key"), F.col("id").alias("holder"))

    source_df = spark.range(200_000)
    key_filter = RepeatedKeyFilter(
        200_000, 18, estimate_hot_keys(source_df, "id", build_keys)
    )
    with key_filter.settings():
        assert (
            key_filter.buckets(build_keys(source_df))
            .agg(F.max(F.size("words")))
            .first()[0]
            < 20_000
        )
        actual = group_ids_by_key(key_filter.repeated(build_keys(source_df)).collect())
    assert actual == [list(range(0, 200_000, 2))]
