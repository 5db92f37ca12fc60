"""Test line deduplication and edit distance against an all-pairs Levenshtein reference."""

import random
import re
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from tallyfold.llm import line_dedup
from tallyfold.llm.edit_distance import (
    banded_edit_distance,
    within_edit_distance,
    within_limit,
)
from tallyfold.llm.line_dedup import dedup_lines
from tests.llm.support import (
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    with_edge_case_rows,
)


def distance(a: str, b: str, cutoff: int = 99) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
        if min(row) >= cutoff:
            return cutoff
    return row[-1]


def brute_force(texts: list[str | None], max_edits: int) -> list[str | None]:
    seen_lines, deduped_texts = set(), []

    def is_duplicate(line: str) -> bool:
        eligible = (seen for seen in seen_lines if min(len(seen), len(line)) >= 20)
        candidates = (
            seen for seen in eligible if abs(len(seen) - len(line)) <= max_edits
        )
        distances = (distance(seen, line, max_edits + 1) for seen in candidates)
        return line in seen_lines or any(dist <= max_edits for dist in distances)

    for text in texts:
        retained_lines = []
        for line in (text or "").split("\n"):
            if not line.strip() or not is_duplicate(line):
                retained_lines.append(line)
            seen_lines.add(line)
        deduped_texts.append(None if text is None else "\n".join(retained_lines))
    return deduped_texts


def test_banded_edit_distance_is_exact_within_band(spark):
    rng = random.Random(1)
    pairs = [("", ""), ("", "ab"), ("abc", "")]
    for _ in range(1500):
        text = "".join(rng.choices("abé😀", k=rng.randrange(90) // rng.choice([1, 9])))
        pairs.append(
            (text, "".join(apply_random_edits(rng, text, rng.randrange(7), "abé😀")))
        )
    a = F.col("a")
    b = F.col("b")
    limits = [0, 1, 2, 4]
    result_df = spark.createDataFrame(pairs, "a string, b string").select(
        F.array(
            *(F.least(banded_edit_distance(a, b, k), F.lit(k + 1)) for k in limits)
        ),
        F.array(*(within_edit_distance(a, b, k) for k in limits)),
    )
    for pair, (capped_distances, within_limit_flags) in zip(pairs, result_df.collect()):
        exact_distance = distance(*pair)
        assert capped_distances == [min(exact_distance, k + 1) for k in limits], pair
        assert within_limit_flags == [exact_distance <= k for k in limits], pair


@pytest.mark.parametrize("max_edits", [2, 3])
def test_dedup_lines_matches_brute_force(spark, written_plans, max_edits):
    rng = random.Random(max_edits)
    # Cover the minimum length for fuzzy matching and both sides of the length bucket boundaries.
    lengths = [3, 20, 23, 24, 31, 32, 40, 47, 64]
    base_lines = ["".join(rng.choices("abcdé😀 ", k=length)) for length in lengths]

    def generate_line() -> str:
        return "".join(
            apply_random_edits(rng, rng.choice(base_lines), rng.randrange(6), "abcx")
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 9))) for _ in range(90)
    ]
    texts += [None, "", "\n \n\n", texts[3], f"\n{base_lines[4]}\n\n{base_lines[4]}\n"]
    docs = documents(spark, with_edge_case_rows(texts))
    rows = collect_sorted_by_id(dedup_lines(docs, max_edits, block_lines=5))

    assert [row["text"] for row in rows] == brute_force(texts, max_edits)
    assert (
        rows[-2]["n_lines_removed"] == rows[-2]["n_lines"] == texts[3].count("\n") + 1
    )
    assert (rows[-5]["n_lines"], rows[-3]["n_lines"], rows[-3]["n_lines_removed"]) == (
        0,
        4,
        0,
    )
    assert rows[0]["lines"] == rows[0]["a.b"] == rows[0]["doc"] == "extra"
    assert written_plans and not re.search(
        "Python|Arrow|Pandas", "".join(written_plans)
    )


def test_very_long_lines_are_compared_in_full(spark):
    long_line = "".join(random.Random(0).choices("abcdefgh", k=120_000))
    texts = [
        long_line,
        f"x{long_line[1:-1]}x",
        f"y{long_line[1:500]}y{long_line[501:-1]}y",
    ]
    rows = collect_sorted_by_id(dedup_lines(documents(spark, enumerate(texts))))
    assert [row["n_lines_removed"] for row in rows] == [0, 1, 0]


def test_per_row_edit_limit_is_exact_at_any_band_width(spark):
    rng, cases = random.Random(2), []
    for _ in range(120):
        text = "".join(rng.choices("abcé😀", k=rng.randrange(200)))
        edited = "".join(
            apply_random_edits(rng, text, rng.randrange(rng.choice([6, 70])), "xyé😀")
        )
        exact_distance = distance(text, edited)
        cases += [
            (text, edited, k, k >= exact_distance)
            for k in (max(exact_distance - 1, 0), exact_distance)
        ]
    cases_df = spark.createDataFrame(cases, "a string, b string, k int, near boolean")
    assert (
        cases_df.where(within_limit(*map(F.col, "abk")) != F.col("near")).collect()
        == []
    )


def test_edit_limit_scales_with_line_length_without_cap(spark, monkeypatch):
    monkeypatch.setattr("tallyfold.llm.line_dedup._CHARS_PER_PASS", 150_000)
    rng = random.Random(3)
    texts = []
    expected_removed = []
    for length in [*range(22, 330), *range(500, 1400, 9), 4095, 9000]:
        line = rng.choices("abcdefgé😀", k=length)
        # Use one edit type and a character absent from the line so the distance is exactly n_edits.
        n_edits = max(2, length // 20) + (rng.random() < 0.25)
        edited, edit_template = list(line), rng.choice(["", "#", "#{}"])
        evenly_spaced = [int((n + 0.5) * length / n_edits) for n in range(n_edits)]
        for pos in rng.choice([evenly_spaced, rng.sample(range(length), n_edits)]):
            edited[pos] = edit_template.format(edited[pos])
        texts += ["".join(line), "".join(edited)]
        expected_removed += [
            0,
            int(n_edits <= max(2, max(length, len(texts[-1])) // 20)),
        ]
    rows = collect_sorted_by_id(
        dedup_lines(documents(spark, enumerate(texts)), edit_percent=5)
    )
    assert [row["n_lines_removed"] for row in rows] == expected_removed


def test_removes_near_duplicates_regardless_of_relative_length_or_edit_position(spark):
    rng = random.Random(4)
    texts = []
    expected_removed = []
    for length in [*range(20, 260), *range(380, 520, 7)]:
        line = "".join(rng.choices("abcdefgé😀", k=length))
        start = rng.choice([0, 0, length // 2])
        end = rng.choice([start + length // 2, length])
        edited = apply_random_edits(
            rng, line[start:end], length // 10 + rng.randrange(3), "xy😀"
        )
        pair = rng.sample([line, line[:start] + "".join(edited) + line[end:]], 2)
        min_length, max_length = sorted(map(len, pair))
        texts += pair
        expected_removed += [
            0,
            int(min_length >= 20 and distance(*pair) <= max_length // 10),
        ]
    rows = collect_sorted_by_id(
        dedup_lines(documents(spark, enumerate(texts)), edit_percent=10)
    )
    assert [row["n_lines_removed"] for row in rows] == expected_removed


def test_skips_full_comparison_for_lines_sharing_only_a_phrase(spark, monkeypatch):
    def guarded_within_limit(line, other, limit):
        has_same_prefix = F.left(line, F.lit(20)) == F.left(other, F.lit(20))
        error = F.raise_error("unlike lines were compared whole")
        return F.when(has_same_prefix, within_limit(line, other, limit)).otherwise(
            error
        )

    monkeypatch.setattr(line_dedup, "within_limit", guarded_within_limit)
    rng = random.Random(5)
    suffix = " and so on, as has often been said before"
    texts = [
        "".join(rng.choices("abcdefghijklmnop", k=400)) + suffix for _ in range(30)
    ]
    texts.append(texts[7][:200] + "changed" + texts[7][205:])
    rows = collect_sorted_by_id(
        dedup_lines(documents(spark, enumerate(texts)), edit_percent=5)
    )
    assert [row["n_lines_removed"] for row in rows] == [0] * 30 + [1]


def test_searches_all_templated_lines_without_materializing_pairs(spark, monkeypatch):
    original_materialize = line_dedup.materialize
    row_counts = []

    def materialize_spy(df):
        materialized_df = original_materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(line_dedup, "materialize", materialize_spy)
    # Any two originals differ in three characters. Each near-duplicate matches only its original.
    chars = [chr(0x4E00 + n) for n in range(400)]
    texts = [f"this form {char * 3} is the same on all pages" for char in chars]
    texts += [f"{text}!" for text in texts[::10]]
    rows = collect_sorted_by_id(
        dedup_lines(documents(spark, enumerate(texts)), block_lines=16)
    )
    assert [row["n_lines_removed"] for row in rows] == [0] * 400 + [1] * 40
    assert max(row_counts) < 10 * len(texts)


def test_prunes_templated_near_misses_before_exact_verification(spark, monkeypatch):
    def guarded_within_limit(line, other, limit):
        is_leader_or_match = other.isin(texts[:10]) | (
            F.levenshtein(line, other) <= limit
        )
        error = F.raise_error("a near miss reached the proof")
        return F.when(is_leader_or_match, within_limit(line, other, limit)).otherwise(
            error
        )

    monkeypatch.setattr(line_dedup, "within_limit", guarded_within_limit)
    template = "".join(random.Random(6).choices("abcdefghijklmnop", k=300))
    # Any two originals differ in 16 characters (limit: 15). Only the last line is a near-duplicate.
    texts = [template[:150] + chr(0x4E00 + n) * 16 + template[166:] for n in range(40)]
    texts.append(texts[30][:150] + "#" * 15 + texts[30][165:])
    rows = collect_sorted_by_id(
        dedup_lines(documents(spark, enumerate(texts)), edit_percent=5)
    )
    assert [row["n_lines_removed"] for row in rows] == [0] * 40 + [1]


@pytest.mark.parametrize("keys_per_task", [5_000, 5_000_000])
def test_only_repeated_signatures_are_shuffled_as_rows(
    spark, monkeypatch, keys_per_task
):
    original_find_groups = line_dedup._shared
    row_counts = []

    def find_groups_spy(signatures):
        row_counts.append(signatures.count())
        return original_find_groups(signatures)

    monkeypatch.setattr(line_dedup, "_shared", find_groups_spy)
    monkeypatch.setattr(line_dedup, "KEYS_PER_TASK", keys_per_task, raising=False)
    rng = random.Random(7)
    texts = ["".join(rng.choices("abcdefghijklmnoé", k=400)) for _ in range(100)]
    texts.append(texts[7][:200] + "changed" + texts[7][205:])
    rows = collect_sorted_by_id(
        dedup_lines(documents(spark, enumerate(texts)), edit_percent=5)
    )
    assert [row["n_lines_removed"] for row in rows] == [0] * 100 + [1]
    assert 0 < sum(row_counts) < 400


def test_histogram_filter_prunes_templated_lines_before_text_comparison(
    spark, monkeypatch
):
    def fail_unless_near_duplicate(line, other, length_diff, limit):
        error = F.raise_error("lines of other characters were read")
        return F.when(F.levenshtein(line, other) <= limit, True).otherwise(error)

    monkeypatch.setattr(line_dedup, "long_heads_within", fail_unless_near_duplicate)
    template = "".join(random.Random(8).choices("abcdefghijklmnop", k=300))
    # Any two originals differ in 16+ letters (limit: 15). Only the last line is a near-duplicate.
    infixes = [x * 16 + y * 16 for x, y in combinations("qrstuvwxyz", 2)]
    texts = [template[:150] + infix + template[182:] for infix in infixes]
    texts.append(texts[30][:150] + "a" * 15 + texts[30][165:])
    rows = collect_sorted_by_id(
        dedup_lines(documents(spark, enumerate(texts)), edit_percent=5)
    )
    assert [row["n_lines_removed"] for row in rows] == [0] * 45 + [1]


def test_removes_near_duplicates_when_every_edit_shifts_segments(spark):
    rng, texts = random.Random(9), []
    # Use lengths at the start of a length bucket so the near-duplicates fall in the previous one.
    for length in [64, 128, 192, 256, 259, 384, 512, 1024]:
        limit = length // 20
        for n_insertions, stride, direction in product(
            range(limit // 2 + 1), [16, 18, 19], [1, -1]
        ):
            line = rng.choices("abcdefgé😀", k=length)
            edited = list(line)
            for n in range(n_insertions):
                edited[n * stride + 8] += "#"
            for n in range(limit - n_insertions):
                edited[-n * stride - 8] = ""
            texts += ["".join(line)[::direction], "".join(edited)[::direction]]
    rows = collect_sorted_by_id(
        dedup_lines(documents(spark, enumerate(texts)), edit_percent=5)
    )
    assert [row["n_lines_removed"] for row in rows] == [0, 1] * (len(texts) // 2)


def test_byte_order_marks_and_characters_sharing_utf8_bytes_count_as_one_edit(spark):
    rng = random.Random(10)
    cases = []
    alphabet = "aéèĩ😀😁🙀\ufeff\0"
    for _ in range(150):
        text = "".join(rng.choices(alphabet, k=rng.randrange(150)))
        edited = apply_random_edits(
            rng, text, rng.randrange(rng.choice([4, 25])), alphabet
        )
        pos = rng.randint(0, len(edited))
        edited[pos:pos] = rng.choice(
            [[], [], ["\ufeff"] * 9, rng.choices(alphabet, k=40)]
        )
        pair = rng.sample([text, "".join(edited)], 2)
        exact_distance = distance(*pair)
        cases += [
            (*pair, k, k >= exact_distance)
            for k in (max(exact_distance - 1, 0), exact_distance)
        ]
    cases_df = spark.createDataFrame(cases, "a string, b string, k int, near boolean")
    assert (
        cases_df.where(within_limit(*map(F.col, "abk")) != F.col("near")).collect()
        == []
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_by_id(dedup_lines(documents(spark, []))) == []
