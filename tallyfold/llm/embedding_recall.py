"""Estimate the recall of an embedding index against a brute-force similarity search."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.corpus import deduplicate_by_key
from tallyfold.llm.embedding_dedup import is_valid_vector, normalize_vectors

_ROWS_PER_STEP = 1024


def estimate_link_recall(
    vectors: DataFrame,
    clusters: DataFrame,
    threshold: float = 0.95,
    one_in: int = 20,
    block_queries: int = 4096,
) -> float:
    """Estimate the fraction of true links found in ``clusters``, or return 1 if there are none.

    ``clusters`` is the output of ``cluster_embeddings``. The queries are the vectors whose id is
    divisible by ``one_in``. They are compared with all vectors by brute force, with about
    ``block_queries`` queries per table scan.
    """
    df = deduplicate_by_key(
        vectors.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    df, is_query = (
        df.filter(is_valid_vector(F.col("embedding"))),
        F.col("vec_id") % one_in == 0,
    )
    queries = df.filter(is_query)
    n_queries = queries.count()
    n_blocks = math.ceil(n_queries / block_queries)
    blocks = (
        queries.filter(F.pmod(F.xxhash64("vec_id"), n_blocks) == n)
        for n in range(n_blocks)
    )
    # Subtract self-matches, one per query.
    n_true_links = (
        sum(_count_similar_pairs(df, block, threshold) for block in blocks) - n_queries
    )
    return (
        clusters.filter(is_query).agg(F.sum("n_links")).first()[0] / n_true_links
        if n_true_links
        else 1.0
    )


def _count_similar_pairs(df: DataFrame, queries: DataFrame, threshold: float) -> int:
    queries_by_dim = _group_by_dimension(queries.toArrow()["embedding"].to_numpy())
    broadcast_queries = df.sparkSession.sparkContext.broadcast(queries_by_dim)

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_matches = 0
        for batch in batches:
            vectors = batch["embedding"].to_numpy(zero_copy_only=False)
            for start in range(0, len(vectors), _ROWS_PER_STEP):
                for dim, chunk in _group_by_dimension(
                    vectors[start : start + _ROWS_PER_STEP]
                ).items():
                    if dim in broadcast_queries.value:
                        n_matches += np.count_nonzero(
                            chunk @ broadcast_queries.value[dim].T >= threshold
                        )
        yield pa.record_batch({"n_close": [n_matches]})

    total = (
        df.mapInArrow(count_matches, "n_close bigint").agg(F.sum("n_close")).first()[0]
    )
    broadcast_queries.unpersist()
    return total


def _group_by_dimension(vectors: np.ndarray) -> dict[int, np.ndarray]:
    dims = np.array([len(vector) for vector in vectors])
    return {
        dim: normalize_vectors(vectors[dims == dim], dim) for dim in set(dims.tolist())
    }
