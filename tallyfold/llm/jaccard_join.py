"""Exact Jaccard similarity self-join of documents on their word shingles.

Uses prefix filtering: with shingles sorted in a global order, rarest first, two similar sets must
share a token in their short prefixes. Sets are partitioned into bounded blocks by those tokens, and
two blocks are compared only if they share one. Each comparison builds a prefix tree from one block
and probes it with the sets of the other.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.errors import ConfigError
from tallyfold.functions.columns import alias_columns
from tallyfold.llm import set_expressions
from tallyfold.llm.components import (
    TILE_SUMMARY_SCHEMA,
    merge_tile_summaries,
    summarize_tile,
)
from tallyfold.llm.corpus import deduplicate_by_key
from tallyfold.llm.set_trie import TokenSets, find_similar_pairs
from tallyfold.llm.shingle_sets import ordered_shingle_sets
from tallyfold.operators.joins import skew_safe_join
from tallyfold.workspace import materialize, materialize_result

# Tokens per unit of set weight. Sets are weighted by size so that large ones fill a block sooner.
_TOKENS_PER_SET = 1024


def cluster_by_jaccard(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    block_sets: int = 256,
    expressions_only: bool = False,
) -> DataFrame:
    """Cluster documents into the connected components of their Jaccard similarity graph.

    Two documents are linked if their similarity is at least ``threshold``. The full ``text`` is
    ASCII-lowercased and split into words on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle. A null, empty or blank text has no shingles and
    no links. Rows are deduplicated by ``deduplicate_by_key``, and other columns are ignored.

    Documents that differ only in shingles found in no other document, such as exact duplicates or
    pages from the same template, are collapsed into one equivalence class for the join.

    Args:
        count_links: Whether to count each document's links, which requires all-pairs comparison
            among distinct near-duplicates. If false, sets already known to be connected are not
            compared again.
        block_sets: Approximate number of sets per block.
        expressions_only: Compute the same clusters without running Python on the executors. This
            is slower and does not support ``count_links``.

    Returns:
        One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
        cluster) and, with ``count_links``, ``n_links`` (the number of directly linked documents).
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ConfigError(
            "the threshold must be above 0 and 1 at most, and shingles need a word"
        )
    if expressions_only and count_links:
        raise ConfigError("expressions_only needs count_links=False")
    build_sets, compare = ordered_shingle_sets, _compare_blocks
    if expressions_only:
        build_sets, compare = (
            set_expressions.ordered_shingle_sets,
            set_expressions.connect_blocks,
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    docs = deduplicate_by_key(docs.select("doc_id", "text"))

    def compute_clusters() -> DataFrame:
        sets = materialize_result(
            docs.sparkSession, lambda: build_sets(docs, shingle_words, min_similarity)
        )
        classes = materialize(
            sets.filter("set_key IS NOT NULL")
            .groupBy("set_key", "n_shingles", "tokens")
            .agg(*alias_columns(node=F.min("doc_id"), copies=F.count("*")))
            .withColumn("n_tokens", F.size("tokens").cast("bigint"))
        )
        postings = materialize(_build_prefix_postings(classes, min_similarity))
        block_join = _BlockJoin(classes, postings, min_similarity, block_sets, compare)
        components = merge_tile_summaries(
            block_join.all_links() if count_links else block_join.connecting_links()
        )
        clusters = _expand_to_documents(
            sets, classes.join(components, "node", "left"), min_similarity
        )
        return clusters if count_links else clusters.drop("n_links")

    return materialize_result(docs.sparkSession, compute_clusters)


@dataclass(frozen=True)
class _BlockJoin:
    """Partitions ``classes`` into blocks by their prefix ``postings`` and joins candidate blocks."""

    classes: DataFrame
    postings: DataFrame
    share: Fraction
    block_sets: int
    compare: Callable[[DataFrame, DataFrame, Fraction], DataFrame]

    def all_links(self) -> DataFrame:
        """Return tile summaries that count every link exactly once."""
        assignments = self._placed(self._homes())
        return self._compared(assignments, self._meetings(assignments))

    def connecting_links(self) -> DataFrame:
        """Return tile summaries that yield the same connected components as ``all_links``.

        When a blocking key (``home``) spans many blocks, a first pass compares each of them with a
        single pivot block, which connects most of a near-duplicate cluster. Each component found
        is then assigned its own blocks, which are compared with other candidate blocks but not
        with each other.
        """
        assignments = self._placed(self._homes())
        skewed = assignments.filter("n_blocks > 2")
        if skewed.isEmpty():
            return self._compared(assignments, self._meetings(assignments))
        pivot_blocks = skewed.groupBy("home").agg(
            F.min_by("block", "node").alias("stored_block")
        )
        probe_blocks = skewed.select(
            "home", F.col("block").alias("probe_block")
        ).distinct()
        pivot_summaries = materialize(
            self._compared(skewed, probe_blocks.join(pivot_blocks, "home").drop("home"))
        )

        blocking_keys = self._homes().join(
            merge_tile_summaries(pivot_summaries), "node", "left"
        )
        key_updates = {
            "home": F.coalesce("component", "home"),
            "connected": F.isnotnull("component"),
        }
        assignments = self._placed(blocking_keys.withColumns(key_updates))
        return pivot_summaries.union(
            self._compared(assignments, self._meetings(assignments))
        )

    def _homes(self) -> DataFrame:
        """Assign each set a blocking key (``home``).

        Any assignment gives correct results; this one tends to co-locate potentially similar sets.
        """
        key_exprs = alias_columns(home=F.min("first"), connected=False)
        return self.postings.groupBy("node", "weight").agg(*key_exprs)

    def _placed(self, blocking_keys: DataFrame) -> DataFrame:
        """Assign each set a ``block``, with the whole block's component as ``group`` if known."""
        key_cols = ["home", "connected"]
        n_blocks = F.ceil(F.sum("weight") / self.block_sets).alias("n_blocks")
        block_exprs = alias_columns(
            block=F.xxhash64(*key_cols, F.pmod(F.xxhash64("node"), "n_blocks")),
            group=F.when(F.col("connected"), F.col("home")),
        )
        with_block_counts = skew_safe_join(
            blocking_keys, blocking_keys.groupBy(*key_cols).agg(n_blocks), key_cols
        )
        return materialize(
            with_block_counts.select("node", "home", "n_blocks", *block_exprs)
        )

    def _meetings(self, assignments: DataFrame) -> DataFrame:
        """Return the block pairs that share a prefix token and are not known to be connected."""
        block_tokens = (
            self.postings.join(assignments, "node")
            .select("token", "block", "group")
            .distinct()
        )
        return (
            block_tokens.toDF("token", "stored_block", "stored_group")
            .join(block_tokens.toDF("token", "probe_block", "probe_group"), "token")
            .filter(
                "stored_block <= probe_block AND coalesce(stored_group != probe_group, true)"
            )
            .select("stored_block", "probe_block")
            .distinct()
        )

    def _compared(self, assignments: DataFrame, meetings: DataFrame) -> DataFrame:
        sets = self.classes.select("node", "copies", "n_shingles", "tokens")
        return self.compare(
            sets.join(assignments.select("node", "block"), "node"), meetings, self.share
        )


def _compare_blocks(sets: DataFrame, meetings: DataFrame, share: Fraction) -> DataFrame:
    exploded_blocks = F.explode(
        F.array_distinct(F.array("stored_block", "probe_block"))
    )
    return (
        sets.join(meetings.withColumn("block", exploded_blocks), "block")
        .groupBy("stored_block", "probe_block")
        .applyInArrow(lambda tile: _join_tile(tile, share), TILE_SUMMARY_SCHEMA)
    )


def _build_prefix_postings(classes: DataFrame, share: Fraction) -> DataFrame:
    """Build postings for prefix tokens shared by multiple sets, with the lowest node as ``first``.

    Tokens with identical posting lists yield the same candidates, so only one of them is kept.
    """
    prefix = set_expressions.prefix_tokens(share)
    weight = F.ceil(F.col("n_tokens") / _TOKENS_PER_SET)
    postings = classes.select(
        "node", *alias_columns(weight=weight, token=F.explode(prefix))
    )
    representative_tokens = (
        postings.groupBy("token")
        .agg(
            *alias_columns(
                first=F.min("node"),
                n=F.count("*"),
                holders=F.bit_xor(F.xxhash64("node")),
            )
        )
        .filter("n > 1")
        .groupBy("first", "n", "holders")
        .agg(F.min("token").alias("token"))
    )
    return skew_safe_join(
        postings, representative_tokens.select("token", "first"), ["token"], "inner"
    )


def _join_tile(tile: pa.Table, share: Fraction) -> pa.Table:
    blocks = tile["block"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    tokens = tile["tokens"].to_numpy()
    build_rows, probe_rows = (
        np.flatnonzero(blocks == tile[side][0].as_py())
        for side in ("stored_block", "probe_block")
    )
    is_similar = find_similar_pairs(
        *(TokenSets(tokens[rows], sizes[rows]) for rows in (build_rows, probe_rows)),
        share,
    )
    build_idx, probe_idx = np.nonzero(
        np.triu(is_similar, 1) if build_rows[0] == probe_rows[0] else is_similar
    )
    return summarize_tile(tile, build_rows[build_idx], probe_rows[probe_idx])


def _expand_to_documents(
    sets: DataFrame, classes: DataFrame, share: Fraction
) -> DataFrame:
    # Two members of a class share exactly the class's tokens, which may fall below the threshold.
    union_size = 2 * F.col("n_shingles") - F.col("n_tokens")
    meets_threshold = (
        F.col("n_tokens") * share.denominator >= union_size * share.numerator
    )
    n_intra_class_links = F.when(meets_threshold, F.col("copies") - 1).otherwise(0)
    linked_classes = classes.select(
        "set_key",
        F.coalesce("component", "node").alias("component"),
        (F.coalesce("n_links", F.lit(0)) + n_intra_class_links).alias("n_links"),
    ).filter("n_links > 0")

    sets = sets.select("doc_id", "n_shingles", "set_key")
    members = skew_safe_join(
        sets.filter("set_key IS NOT NULL"), linked_classes, ["set_key"]
    )
    return members.unionByName(
        sets.filter("set_key IS NULL"), allowMissingColumns=True
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
