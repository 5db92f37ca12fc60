"""Test the character histogram lower bound against the exact edit distance."""

import random

from pyspark.sql import functions as F

from tallyfold.llm.char_tallies import histograms_within_limit, char_histogram
from tests.llm.support import collect_sorted_by_id, apply_random_edits


def collect_within_limit_flags(
    spark, pairs: list[tuple[str, str]], limit
) -> list[bool]:
    indexed_pairs = [(n, *pair) for n, pair in enumerate(pairs)]
    pairs_df = spark.createDataFrame(indexed_pairs, "id long, a string, b string")
    a, b = F.col("a"), F.col("b")
    is_within_limit = histograms_within_limit(
        char_histogram(a), char_histogram(b), F.length(a) - F.length(b), limit
    )
    return [
        row["within"]
        for row in collect_sorted_by_id(
            pairs_df.select("id", is_within_limit.alias("within"))
        )
    ]


def test_histogram_filter_has_no_false_negatives(spark):
    rng = random.Random(0)
    alphabet = "abcdefgh_ é😀"
    pairs = [("c" * n, "c" * (n + 1)) for n in [*range(70), 4095, 4096, 4097]]
    for _ in range(500):
        text = "".join(rng.choices(alphabet, k=rng.randrange(500)))
        pairs.append(
            (text, "".join(apply_random_edits(rng, text, rng.randrange(9), alphabet)))
        )
    limit = F.when(F.length("a") > 500, 1).otherwise(F.levenshtein("a", "b"))
    assert collect_within_limit_flags(spark, pairs, limit) == [True] * len(pairs)


def test_histogram_filter_rejects_different_characters_in_any_script(spark):
    pairs = [("ccccccc", "ggggccc"), ("дддд", "жжжж"), ("ab", "xyzw"), ("abcd", "dcba")]
    assert collect_within_limit_flags(spark, pairs, F.lit(3)) == [
        False,
        False,
        False,
        True,
    ]
