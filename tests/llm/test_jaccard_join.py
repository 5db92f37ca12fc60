"""Test the Jaccard join, its trie and connected components against an all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import chain, combinations

import numpy as np
import pytest

from tallyfold.llm import jaccard_join
from tallyfold.llm.components import find_connected_components
from tallyfold.llm.jaccard_join import cluster_by_jaccard
from tallyfold.llm.set_expressions import connect_blocks
from tallyfold.llm.set_trie import TokenSets, build_trie, find_similar_pairs
from tests.llm.support import (
    collect_sorted_by_id,
    components,
    documents,
    apply_random_edits,
    prose,
    with_edge_case_rows,
)


def shingles(text: str | None, width: int) -> set:
    words = tuple((text or "").encode().lower().split())
    return {
        words[start : start + width] for start in range(max(len(words) - width + 1, 1))
    } - {()}


def as_sets(sets: list[set[int]]) -> TokenSets:
    return TokenSets(
        [np.array(sorted(tokens)) for tokens in sets], np.array(list(map(len, sets)))
    )


def test_sets_with_common_prefix_share_trie_path():
    [prefix_node] = build_trie(as_sets([{1, 2, 3, 4}, {1, 2}, {1, 2, 5}]))
    assert (
        prefix_node.edge.tolist(),
        prefix_node.members,
        prefix_node.least_size,
        prefix_node.longest_rest,
    ) == ([1, 2], [1], 2, 2)
    assert [child.edge.tolist() for child in prefix_node.children] == [[3, 4], [5]]


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(4, 5), Fraction(1)])
def test_trie_pruning_preserves_all_similar_pairs(threshold):
    rng = random.Random(3)
    indexed_sets, probe_sets = (
        [set(rng.sample(range(min_token, 11), rng.randint(1, 10))) for _ in range(150)]
        for min_token in (1, 0)
    )
    expected = [
        [Fraction(len(a & b), len(a | b)) >= threshold for b in probe_sets]
        for a in indexed_sets
    ]
    assert (
        find_similar_pairs(
            as_sets(indexed_sets), as_sets(probe_sets), threshold
        ).tolist()
        == expected
    )


@pytest.mark.parametrize(
    ("width", "percent", "count_links"), [(4, 85, True), (5, 80, False)]
)
def test_clusters_and_link_counts_match_brute_force(spark, width, percent, count_links):
    rng = random.Random(width)
    texts = [prose(rng, rng.choice([30, 90, 200])) for _ in range(8)]
    for _ in range(130):
        words = apply_random_edits(
            rng, rng.choice(texts).split(), rng.randrange(3), ["x", "Y", "é"]
        )
        texts.append(" ".join(words))
    template = prose(rng, 25)
    numbered_words = [f"n{n}" for n in range(19 + width)]
    texts += [f"{template} page{n}" for n in range(20)]
    texts += [f"only{n} also{n} too{n} {template[::-1]}" for n in range(3)]
    texts += [
        " ".join(numbered_words),
        " ".join(numbered_words[: percent // 5 + width - 1]),
    ]
    texts += [
        None,
        "",
        " \n",
        " \n",
        "a b",
        "A\tB ",
        "b a",
        "a b b",
        "É",
        "é",
        "a\xa0b",
    ]
    texts += [long_text := prose(rng, 30_000), f"{long_text} end"]
    docs = documents(spark, with_edge_case_rows(texts))
    rows = collect_sorted_by_id(
        cluster_by_jaccard(docs, width, percent / 100, count_links, block_sets=6)
    )

    shingle_sets = [shingles(text, width) for text in texts]
    links = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= percent * (len(a) + len(b) - overlap)
    ]
    assert [row["n_shingles"] for row in rows] == list(map(len, shingle_sets))
    assert [row["component_id"] for row in rows] == components(len(texts), links)
    if count_links:
        assert Counter({row["doc_id"]: row["n_links"] for row in rows}) == Counter(
            chain(*links)
        )


def test_clustering_near_duplicates_compares_few_tiles_per_block(spark, monkeypatch):
    rng = random.Random(0)
    tile_counts = []
    original_compare = jaccard_join._BlockJoin._compared

    def compare_spy(join, blocked_sets_df, block_pairs_df):
        tile_counts.append(block_pairs_df.count())
        return original_compare(join, blocked_sets_df, block_pairs_df)

    monkeypatch.setattr(jaccard_join._BlockJoin, "_compared", compare_spy)
    words = prose(rng, 300).split()
    texts = [" ".join(apply_random_edits(rng, words, 2, ["x"])) for _ in range(600)]
    clusters_df = cluster_by_jaccard(
        documents(spark, enumerate(texts)), count_links=False, block_sets=10
    )
    assert {row["component_id"] for row in collect_sorted_by_id(clusters_df)} == {0}
    assert sum(tile_counts) < 3 * 60


def test_expressions_only_clusters_match_brute_force(spark):
    rng = random.Random(7)
    texts = [prose(rng, rng.choice([30, 90, 200])) for _ in range(20)]
    for _ in range(130):
        words = rng.choice(texts[14:]).split()
        texts.append(
            " ".join(apply_random_edits(rng, words, rng.randrange(4), ["x", "Y", "é"]))
        )
    numbered_words = [f"n{n}" for n in range(24)]
    texts += [
        " ".join(numbered_words),
        " ".join(numbered_words[:20]),
        " ".join(numbered_words[5:]),
    ]
    texts += [
        None,
        "",
        " \n",
        "a b",
        "A\tB ",
        "b a",
        "a b b",
        "É",
        "é",
        "A é",
        "a é",
        "a\xa0b",
    ]
    docs = documents(spark, with_edge_case_rows(texts))
    rows = collect_sorted_by_id(
        cluster_by_jaccard(docs, count_links=False, block_sets=4, expressions_only=True)
    )

    shingle_sets = [shingles(text, 5) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    links = [
        (i, j) for (i, a), (j, b) in pairs if a and 5 * len(a & b) >= 4 * len(a | b)
    ]
    assert [row["n_shingles"] for row in rows] == list(map(len, shingle_sets))
    assert [row["component_id"] for row in rows] == components(len(texts), links)


def test_connect_blocks_emits_few_links_per_near_duplicate(spark):
    rows = [(n, 20, list(range(19)), n % 2) for n in range(100)]
    sets_df = spark.createDataFrame(
        rows, "node long, n_shingles long, tokens array<long>, block long"
    )
    block_pairs_df = spark.createDataFrame(
        [(0, 1)], "stored_block long, probe_block long"
    )
    links = (
        connect_blocks(sets_df, block_pairs_df, Fraction(4, 5))
        .select("node", "leader")
        .collect()
    )
    assert components(100, links) == [0] * 100 and len(links) < 200


def test_randomly_ordered_chain_forms_one_component(spark):
    nodes = random.Random(0).sample(range(-5, 35), 40)
    links_df = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (90, 91), (99, 99)], "a long, b long"
    )
    expected = dict.fromkeys(range(-4, 35), -5) | {91: 90}
    assert dict(find_connected_components(links_df).collect()) == expected


def test_handles_null_text_and_empty_input(spark):
    [row] = collect_sorted_by_id(cluster_by_jaccard(documents(spark, [(-4, None)])))
    assert row == {"doc_id": -4, "n_shingles": 0, "component_id": -4, "n_links": 0}
    assert collect_sorted_by_id(cluster_by_jaccard(documents(spark, []))) == []
