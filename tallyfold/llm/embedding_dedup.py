"""Cluster near-duplicate embeddings using a pivot-permutation index.

Similar vectors rank a set of reference points (pivots) in nearly the same order. Each vector's
signature is its ordered list of nearest pivots, and it is added to the inverted lists of the first
few. Two vectors in a list are a candidate pair if their signatures share enough pivots, and are
linked if their cosine similarity meets the threshold.
See Tellez, Chávez and Navarro, "Succinct nearest neighbor search" (2011).
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.errors import ConfigError
from tallyfold.functions.columns import alias_columns, build_struct
from tallyfold.llm.components import (
    TILE_SUMMARY_SCHEMA,
    merge_tile_summaries,
    summarize_tile,
)
from tallyfold.llm.corpus import deduplicate_by_key
from tallyfold.operators.joins import skew_safe_join
from tallyfold.workspace import materialize, materialize_result, replace_stage

_SCORES_PER_STEP = 1 << 21


@dataclass(frozen=True)
class PivotIndexConfig:
    """Tuning parameters for the pivot-permutation index.

    Attributes:
        max_pivots: Cap on the number of pivots, which is otherwise 4 * sqrt(distinct vectors).
            Pivots are selected from a sample twice that size and broadcast to the executors.
        described_by: Number of nearest pivots in a vector's signature.
        listed_under: Number of those pivots it is indexed under. More improve recall but cost more.
        min_shared: Minimum number of pivots that the signatures of a candidate pair must share.
        block_rows: Longer inverted lists are split into blocks of about this many vectors, which
            are compared pairwise.
    """

    max_pivots: int = 16_384
    described_by: int = 16
    listed_under: int = 4
    min_shared: int = 4
    block_rows: int = 1024


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = 0.95,
    index: PivotIndexConfig = PivotIndexConfig(),
) -> DataFrame:
    """Cluster rows (``vec_id``, ``embedding``) into connected components of similar vectors.

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold``.
    There are no false positives; the index may miss a few links, mostly near the threshold, but
    never between identical vectors. Vectors that are null, empty or zero, or contain a null or
    non-finite value, are never linked, nor are vectors of different dimensions. Rows are
    deduplicated with ``deduplicate_by_key``, and other columns are ignored.

    Returns:
        One row per vector: ``vec_id``, ``n_links`` (the number of other vectors directly linked to
        it), ``component_id`` (the smallest id in its cluster) and ``kept`` (whether it has that id).
    """
    if not 0 < threshold < 1:
        raise ConfigError("the threshold must lie between 0 and 1")
    df = vectors.select(F.col("vec_id").cast("bigint"), "embedding")
    digest = build_struct(
        high=F.xxhash64("embedding"), low=F.xxhash64(F.lit(1), "embedding")
    )
    df = deduplicate_by_key(df, "vec_id", "embedding").withColumn("digest", digest)
    is_valid = is_valid_vector(F.col("embedding"))

    def build_result() -> DataFrame:
        distinct_vectors = materialize(
            df.filter(is_valid)
            .groupBy("digest")
            .agg(
                *alias_columns(
                    node=F.min("vec_id"),
                    copies=F.count("*"),
                    vector=F.first("embedding"),
                )
            )
        )
        indexed_vectors = replace_stage(
            distinct_vectors, _add_pivot_permutation(distinct_vectors, threshold, index)
        )
        summaries = (
            _build_tiles(indexed_vectors, index)
            .groupBy("pivot", "width", "first_block", "second_block")
            .applyInArrow(
                lambda tile: _join_tile(tile, threshold, index), TILE_SUMMARY_SCHEMA
            )
        )
        clusters = indexed_vectors.join(
            merge_tile_summaries(summaries), "node", "left"
        ).select(
            "digest",
            F.coalesce("component", "node").alias("component"),
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
        component = F.coalesce("component", "vec_id")
        return (
            skew_safe_join(df.filter(is_valid), clusters, ["digest"])
            .unionByName(df.filter(~is_valid), allowMissingColumns=True)
            .select(
                "vec_id",
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
                *alias_columns(
                    component_id=component, kept=component == F.col("vec_id")
                ),
            )
        )

    return materialize_result(vectors.sparkSession, build_result)


def is_valid_vector(vector: Column) -> Column:
    """Check that all of the vector's values are finite and at least one is non-zero."""
    all_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return F.coalesce(
        all_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )


def _add_pivot_permutation(
    distinct_vectors: DataFrame, threshold: float, index: PivotIndexConfig
) -> DataFrame:
    """Add a ``permutation`` column with each vector's nearest pivots, ordered by distance."""
    n_pivots = min(index.max_pivots, math.ceil(4 * math.sqrt(distinct_vectors.count())))
    sample = (
        distinct_vectors.orderBy(F.xxhash64("node"), "node")
        .limit(2 * n_pivots)
        .select("vector")
    )
    pivots = _select_pivots(sample.toArrow()["vector"].to_numpy(), n_pivots, threshold)
    broadcast_pivots = distinct_vectors.sparkSession.sparkContext.broadcast(pivots)

    def add_permutations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_size = max(_SCORES_PER_STEP // len(broadcast_pivots.value), 1)
            for start in range(0, len(batch), chunk_size):
                chunk = batch.slice(start, chunk_size)
                vectors = chunk["vector"].to_numpy(zero_copy_only=False)
                nearest = _find_nearest_pivots(
                    vectors, broadcast_pivots.value, index.described_by
                )
                yield chunk.append_column(
                    "permutation", pa.array(list(nearest.astype(np.int32)))
                )

    schema = distinct_vectors.withColumn(
        "permutation", F.lit(None).cast("array<int>")
    ).schema
    return distinct_vectors.mapInArrow(add_permutations, schema)


def _select_pivots(
    sample: Sequence[np.ndarray], n_pivots: int, threshold: float
) -> np.ndarray:
    """Greedily select pivots that are at least twice the threshold angle apart.

    Near-duplicate vectors would rank closely spaced pivots around them in an arbitrary order.
    """
    if not len(sample):
        return np.zeros((0, 0), np.float32)
    dim = int(np.median([len(vector) for vector in sample]))
    pivots = np.zeros((n_pivots, dim), np.float32)
    n_selected = 0
    for candidate in normalize_vectors(sample, dim).astype(np.float32):
        if n_selected < n_pivots and np.all(
            pivots[:n_selected] @ candidate < 2 * threshold**2 - 1
        ):
            pivots[n_selected] = candidate
            n_selected += 1
    return pivots[:n_selected]


def _find_nearest_pivots(
    vectors: Sequence[np.ndarray], pivots: np.ndarray, k: int
) -> np.ndarray:
    k = min(k, len(pivots))
    distances = -(
        normalize_vectors(vectors, pivots.shape[1]).astype(np.float32) @ pivots.T
    )
    nearest = np.argpartition(distances, k - 1, axis=1)[:, :k]
    order = np.argsort(
        np.take_along_axis(distances, nearest, axis=1), axis=1, kind="stable"
    )
    return np.take_along_axis(nearest, order, axis=1)


def normalize_vectors(vectors: Sequence[np.ndarray], dim: int) -> np.ndarray:
    """Truncate or zero-pad the vectors to ``dim`` dimensions and L2-normalize them."""
    matrix = np.zeros((len(vectors), dim))
    for row, vector in zip(matrix, vectors):
        row[: len(vector)] = vector[:dim]
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _build_tiles(indexed_vectors: DataFrame, index: PivotIndexConfig) -> DataFrame:
    """Build the inverted lists and split each into block pairs (tiles). Most fit in one block."""
    postings = indexed_vectors.select(
        *("node", "copies", "vector", "permutation"),
        F.size("vector").alias("width"),
        F.explode(F.slice("permutation", 1, index.listed_under)).alias("pivot"),
    )
    n_blocks = F.ceil(F.count("*") / index.block_rows).alias("n_blocks")
    # Materialize so that Spark knows the size up front and can broadcast it if it is small.
    block_counts = materialize(postings.groupBy("pivot", "width").agg(n_blocks))
    return (
        skew_safe_join(postings, block_counts, ["pivot", "width"])
        .withColumn("block", F.pmod(F.xxhash64("node", "pivot"), "n_blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .withColumn("first_block", F.least("block", "other"))
        .withColumn("second_block", F.greatest("block", "other"))
        .drop("n_blocks", "other")
    )


def _join_tile(tile: pa.Table, threshold: float, index: PivotIndexConfig) -> pa.Table:
    blocks = tile["block"].to_numpy()
    permutations = np.stack(tile["permutation"].to_numpy())
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py())
        for side in ("first_block", "second_block")
    )
    indexed_pivots = permutations[:, : index.listed_under]
    # Deduplicate pairs that occur in several inverted lists: keep only the lowest pivot id.
    lower_pivots = np.where(
        indexed_pivots < tile["pivot"][0].as_py(), indexed_pivots, -1
    )
    min_shared = min(index.min_shared, permutations.shape[1])
    candidates = (
        _count_shared_pivots(permutations[left], permutations[right]) >= min_shared
    )
    candidates &= _count_shared_pivots(lower_pivots[left], indexed_pivots[right]) == 0
    if left[0] == right[0]:
        candidates = np.triu(candidates, 1)

    row_mask = candidates.any(axis=1)
    col_mask = candidates.any(axis=0)
    left = left[row_mask]
    right = right[col_mask]
    candidates = candidates[row_mask][:, col_mask]
    vectors = np.stack(tile["vector"].to_numpy()).astype(np.float64)
    norms = np.linalg.norm(vectors, axis=1)
    similarities = (
        vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
    )
    left_idx, right_idx = np.nonzero(candidates & (similarities >= threshold))
    return summarize_tile(tile, left[left_idx], right[right_idx])


def _count_shared_pivots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the pivots shared by each pair of rows from ``left`` and ``right``."""
    pivots, local_ids = np.unique(
        np.concatenate([left, right]).ravel(), return_inverse=True
    )
    left, right = np.split(local_ids.reshape(-1, left.shape[1]), [len(left)])
    membership = np.zeros((len(pivots), len(right)), np.uint16)
    membership[right, np.arange(len(right))[:, None]] = 1
    return sum(membership[column] for column in left.T)
