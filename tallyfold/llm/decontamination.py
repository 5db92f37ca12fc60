"""Detect benchmark contamination: passages of benchmark items that occur in training documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.errors import ConfigError
from tallyfold.functions.columns import alias_columns, build_struct
from tallyfold.llm.corpus import deduplicate_by_key
from tallyfold.llm.positional_index import (
    MAX_PHRASE_WORDS,
    PositionalIndex,
    split_raw_words,
    term_of,
)
from tallyfold.operators.joins import skew_safe_join
from tallyfold.workspace import materialize, materialize_result


def find_contamination(
    docs: DataFrame, items: DataFrame, window_words: int = 10, slop: int = 2
) -> DataFrame:
    """Search an index of the full ``docs`` for every window of ``items`` (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    Null and empty texts produce no windows or matches. Items with the same id are treated as one;
    an item with a null id produces matches but is not listed. Documents are deduplicated with
    ``deduplicate_by_key``, and other columns are ignored. With no items, all documents are clean.

    Returns:
        One row per document: ``doc_id``; ``n_words``; ``matches``, the word ranges [``start``,
        ``end``) of the exact matches; ``n_hit``, the number of words they cover; their
        ``item_ids``; and ``near_item_ids``, the other items with a window that matches when its
        words may shift by up to ``slop`` positions, as in a light paraphrase.
    """
    if not 1 <= window_words <= MAX_PHRASE_WORDS or slop < 0:
        raise ConfigError(
            f"a window has 1 to {MAX_PHRASE_WORDS} words, and slop is not negative"
        )
    docs = deduplicate_by_key(docs.select("doc_id", "text"))

    def build_result() -> DataFrame:
        windows = materialize(build_item_windows(items, window_words))
        index = PositionalIndex.build(
            docs, windows.select(F.explode("terms").alias("term"))
        )
        matches = materialize(
            index.search(windows.select("phrase_id", "terms").distinct(), slop)
        )
        exact_ids, ranges = (
            F.coalesce(name, F.array()) for name in ("item_ids", "matches")
        )
        return (
            index.lengths()
            .join(_collect_match_ranges(matches), "doc_id", "left")
            .join(_collect_matched_items(matches, windows), "doc_id", "left")
            .select(
                "doc_id",
                "n_words",
                *alias_columns(
                    matches=ranges,
                    n_hit=_count_covered_words(ranges),
                    item_ids=exact_ids,
                    near_item_ids=F.array_except(
                        F.coalesce("found_ids", F.array()), exact_ids
                    ),
                ),
            )
        )

    return materialize_result(docs.sparkSession, build_result)


def build_item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """Return one row per distinct item window, with ``item_id``, ``terms`` and ``phrase_id``."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("terms") - window_words + 1, F.lit(1))
    )
    windows = F.transform(starts, lambda start: F.slice("terms", start, window_words))
    return (
        items.select(
            "item_id", F.transform(split_raw_words("text"), term_of).alias("terms")
        )
        .filter(F.size("terms") > 0)
        .select("item_id", F.explode(windows).alias("terms"))
        .distinct()
        .withColumn("phrase_id", F.xxhash64("terms"))
    )


def _collect_match_ranges(matches: DataFrame) -> DataFrame:
    span = build_struct(start=F.col("start"), end=F.col("start") + F.col("length"))
    ranges = F.sort_array(F.collect_set(span)).alias("matches")
    return matches.filter("exact").groupBy("doc_id").agg(ranges)


def _collect_matched_items(matches: DataFrame, windows: DataFrame) -> DataFrame:
    doc_phrases = matches.groupBy("doc_id", "phrase_id").agg(
        F.bool_or("exact").alias("exact")
    )
    return (
        skew_safe_join(
            doc_phrases, windows.select("phrase_id", "item_id"), ["phrase_id"], "inner"
        )
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("item_id")))).alias(
                "item_ids"
            ),
            F.sort_array(F.collect_set("item_id")).alias("found_ids"),
        )
    )


def _count_covered_words(ranges: Column) -> Column:
    """Return the size of the union of ``ranges``, which must be sorted by start position."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["end"])
        return build_struct(
            n=acc["n"] + end - F.greatest(acc["end"], span["start"]), end=end
        )

    return F.aggregate(ranges, build_struct(n=0, end=0), merge_span)["n"].cast("bigint")
