"""Test decontamination against a brute-force scan of every document for every benchmark window."""

import random
import re

from tallyfold.llm.decontamination import find_contamination, build_item_windows
from tallyfold.llm.positional_index import PositionalIndex
from tests.llm.support import (
    collect_sorted_by_id,
    documents,
    prose,
    with_edge_case_rows,
)


def split_words(text: str | None) -> tuple[str, ...]:
    lowered = (text or "").encode().lower().decode()
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force(text: str | None, items: list) -> tuple[int, int, list[int]]:
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        windows = {
            item_words[i : i + 10] for i in range(max(len(item_words) - 9, 1))
        } - {()}
        window_size = min(len(item_words), 10)
        for start in range(len(words)):
            if words[start : start + window_size] in windows:
                hit_positions.update(range(start, start + window_size))
                matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(matched_ids - {None})


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def test_hit_counts_and_item_ids_match_brute_force(spark, written_plans):
    rng = random.Random(2)
    items = [(n, prose(rng, rng.choice([4, 10, 11, 30]), 300)) for n in range(12)]
    items += [
        (12, "Élan VITAL"),
        (13, "solo"),
        (14, "la " * 14),
        (15, None),
        (16, "?!"),
    ]
    items += [
        items[0],
        (1, "one id, two texts"),
        (None, "no id at all"),
        (17, items[2][1]),
    ]

    def sample_excerpt() -> str:
        words = (rng.choice(items)[1] or "").split()
        excerpt = words[rng.choice([0, 0, 1, 5]) :][: rng.choice([9, 10, 15, 40])]
        return rng.choice([" ", ",\n", "_"]).join(excerpt)

    texts = [
        f"{sample_excerpt()} {prose(rng, 70, 300)} {sample_excerpt().upper()}"
        for _ in range(80)
    ]
    texts += [
        None,
        "",
        "...",
        "élan vital",
        "ÉLAN Vital",
        "la " * 9,
        "la " * 30_000 + "solo",
    ]
    docs = documents(spark, with_edge_case_rows(texts))
    rows = collect_sorted_by_id(find_contamination(docs, benchmark(spark, items)))

    actual = [(row["n_words"], row["n_hit"], row["item_ids"]) for row in rows]
    assert actual == [brute_force(text, items) for text in texts]
    assert rows[-3]["matches"] == [{"start": 0, "end": 2}]
    assert written_plans and not re.search(
        "Python|Arrow|Pandas", "".join(written_plans)
    )


def test_full_index_finds_matches_within_slop_without_broadcast(spark):
    texts = [
        "so a b c d",
        "a b oh c d",
        "a c b d",
        "a b far too far away c d",
        "a b c",
        "b c d b",
    ]
    index = PositionalIndex.build(
        documents(spark, enumerate(texts)), max_broadcast_rows=-1
    )
    rows = index.search(
        build_item_windows(benchmark(spark, [(0, "a b c d")]), 10), slop=1
    ).collect()
    assert sorted((row.doc_id, row.start, row.exact) for row in rows) == [
        (0, 1, True),
        (1, 0, False),
        (2, 0, False),
    ]


def test_handles_empty_benchmark_and_empty_corpus(spark):
    [row] = collect_sorted_by_id(
        find_contamination(documents(spark, [(7, "a b")]), benchmark(spark, []))
    )
    assert (row["n_words"], row["n_hit"], row["item_ids"], row["near_item_ids"]) == (
        2,
        0,
        [],
        [],
    )
    assert (
        collect_sorted_by_id(
            find_contamination(documents(spark, []), benchmark(spark, [(0, "a")]))
        )
        == []
    )
