"""Test embedding deduplication against all-pairs cosine similarity."""

import math

import numpy as np
from pyspark.sql import functions as F

from tallyfold.llm.embedding_dedup import PivotIndexConfig, cluster_embeddings
from tallyfold.llm.embedding_recall import estimate_link_recall
from tests.llm.support import collect_sorted_by_id, components


def embeddings(spark, rows):
    df = spark.createDataFrame(list(rows), "vec_id long, embedding array<float>")
    return df.withColumns({name: F.lit("extra") for name in ("node", "digest", "kept")})


def reference_adjacency_matrix(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors.astype(np.float32).astype(float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def test_high_recall_near_threshold_with_no_false_positives(spark):
    rng = np.random.default_rng(0)
    originals = rng.normal(size=(2500, 64))
    vectors = np.concatenate(
        [originals, originals[:1000] + 0.32 * rng.normal(size=(1000, 64))]
    )
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    rows = collect_sorted_by_id(clusters_df := cluster_embeddings(embeddings_df))
    actual = np.array([row["n_links"] for row in rows])
    expected = reference_adjacency_matrix(vectors).sum(axis=1)
    assert 600 < expected.sum() < 1600
    assert np.all(actual <= expected) and actual.sum() >= 0.95 * expected.sum()
    estimated_recall = estimate_link_recall(
        embeddings_df, clusters_df, one_in=2, block_queries=900
    )
    assert estimated_recall == actual[::2].sum() / expected[::2].sum()


def test_counts_skewed_cluster_in_blocks_and_leaves_invalid_vectors_unlinked(spark):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(300, 32))
    near_duplicates = base_vectors[7] * rng.uniform(1, 9, (150, 1)) + 0.05 * rng.normal(
        size=(150, 32)
    )
    vectors = np.concatenate(
        [
            base_vectors,
            near_duplicates,
            np.tile(near_duplicates[0], (50, 1)),
            base_vectors[[9, 9]],
        ]
    )
    invalid_vectors = [
        None,
        [],
        [0.0] * 32,
        [math.nan] * 32,
        [math.inf] * 32,
        [None, *[1.0] * 31],
    ] * 2
    wrong_dim_vectors = [base_vectors[7, :31].tolist(), [1.0] * 20_000]
    all_vectors = [*vectors.tolist(), *invalid_vectors, *wrong_dim_vectors]
    embeddings_df = embeddings(
        spark, [*enumerate(all_vectors), (7, all_vectors[7]), (None, all_vectors[7])]
    )
    rows = collect_sorted_by_id(
        cluster_embeddings(embeddings_df, index=PivotIndexConfig(block_rows=40))
    )

    adjacency = reference_adjacency_matrix(vectors)
    assert [row["n_links"] for row in rows] == [*adjacency.sum(axis=1), *[0] * 14]
    assert [row["component_id"] for row in rows] == components(
        len(all_vectors), np.argwhere(adjacency)
    )
    assert all(row["kept"] == (row["vec_id"] == row["component_id"]) for row in rows)


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_by_id(cluster_embeddings(embeddings(spark, []))) == []
