"""Test encoding, the token store and packing against a reference tokenizer and exhaustive search."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, chain, combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyfold.errors import ConfigError
from tallyfold.llm.packing import (
    find_optimal_boundaries,
    pack_documents,
    build_padded_batches,
)
from tallyfold.llm.perfect_hash import bucket_index, find_pilots, slot_index
from tallyfold.llm.token_store import TokenStore, write_token_store
from tallyfold.llm.tokens import DEFAULT_VOCABULARY, Encoder, inspect_vocabulary
from tallyfold.workspace import materialize
from tests.llm.support import (
    collect_sorted_by_id,
    documents,
    reference_token_ids,
    prose,
    load_tokenizer,
    with_edge_case_rows,
)


def sample_texts() -> list[str | None]:
    rng = random.Random(5)
    texts = [prose(rng, rng.randrange(1, 40)) for _ in range(200)]
    return [*texts, None, "", "é, " * 20_000]


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "byte_bpe_50k.json"])
def test_word_cache_preserves_token_ids(name):
    rng = random.Random(0)
    fragments = [*map(chr, range(256)), *"ΣİǅK😀中́ ", "'s", "'LL", "<|endoftext|>"]
    fragments += ["<|ENDOFTEXT|>", *["Word", "ÉTÉ", "straße", ".", " ", " ", " "] * 25]
    texts = [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(4000)),
    ]
    tokenizer_json = load_tokenizer(name).to_str()
    encoded = Encoder(tokenizer_json, *inspect_vocabulary(tokenizer_json)).encode(
        pa.array(texts)
    )
    assert [ids.tolist() for ids in encoded] == reference_token_ids(texts, name)


@pytest.mark.parametrize("n_keys", [1, 2, 3, 7, 50_000])
def test_hash_function_is_minimal_and_perfect(n_keys):
    keys = np.arange(n_keys, dtype=np.uint64) * np.uint64(1 << 20)
    slots = slot_index(keys, find_pilots(keys)[bucket_index(keys, n_keys)], n_keys)
    assert sorted(slots) == list(range(n_keys))


def test_token_store_round_trips_by_key_and_sequentially(spark, tmp_path):
    texts = sample_texts()
    docs_df = documents(spark, with_edge_case_rows(texts))
    expected = [[*ids, 1] for ids in reference_token_ids(texts)]
    write_token_store(
        docs_df, str(tmp_path), 1, shard_text_bytes=20_000, keys_per_index_part=50
    )
    store = TokenStore.open(str(tmp_path))

    shard_bytes = b"".join(
        path.read_bytes() for path in sorted(tmp_path.glob("shard-*.bin"))
    )
    assert store.n_shards > 3 and np.frombuffer(shard_bytes, "<u2").tolist() == list(
        chain(*expected)
    )
    assert [store.get(doc_id).tolist() for doc_id in range(len(texts))] == expected
    assert all(
        store.get(missing_id) is None for missing_id in (-1, len(texts), 2**63 - 1)
    )
    rows = collect_sorted_by_id(store.read(spark.range(-9, 400).toDF("doc_id")))
    assert [np.frombuffer(row["ids"], "<u4").tolist() for row in rows] == expected
    assert [row["start"] for row in rows] == list(
        accumulate(map(len, expected[:-1]), initial=0)
    )
    with pytest.raises(ConfigError, match="already holds"):
        write_token_store(docs_df, str(tmp_path), 1)


def test_empty_token_store_returns_no_results(spark, tmp_path):
    store = write_token_store(documents(spark, []), str(tmp_path), 1)
    assert store.n_tokens == 0 and store.get(0) is None
    assert collect_sorted_by_id(store.read(spark.range(5).toDF("doc_id"))) == []


def test_bucket_boundaries_minimize_padding():
    def compute_padded_size(histogram, boundaries):
        return sum(
            n * min(b for b in boundaries if b >= size) for size, n in histogram.items()
        )

    rng = random.Random(0)
    for n_buckets in [1, 2, 3, 4, 5] * 20:
        histogram = {
            size: rng.choice([1, 1, 9, 500]) for size in rng.sample(range(1, 60), 11)
        }
        candidates = (
            (*inner, max(histogram)) for inner in combinations(histogram, n_buckets - 1)
        )
        actual = find_optimal_boundaries(histogram, n_buckets)
        assert len(actual) == n_buckets
        assert compute_padded_size(histogram, actual) == min(
            compute_padded_size(histogram, c) for c in candidates
        )


def test_packing_assigns_each_token_once_and_fills_batches(spark):
    texts = sample_texts()
    docs_df = documents(spark, with_edge_case_rows(texts))
    rows = pack_documents(
        docs_df, max_length=64, n_buckets=4, token_budget=256
    ).collect()

    token_counts = Counter()
    batches = defaultdict(list)
    for row in sorted(rows):
        assert row.token_start == token_counts[row.doc_id]
        assert 0 <= row.n_padding == row.bucket_length - row.n_tokens
        token_counts[row.doc_id] += row.n_tokens
        batches[row.batch_id, row.bucket_length].append(row.batch_row)
    assert token_counts == {
        doc_id: len(ids) + 1 for doc_id, ids in enumerate(reference_token_ids(texts))
    }
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    assert all(
        sorted(indices) == list(range(len(indices))) for indices in batches.values()
    )
    partial_batch_buckets = [
        length
        for (_, length), indices in batches.items()
        if len(indices) != 256 // length
    ]
    assert len(partial_batch_buckets) == len(set(partial_batch_buckets))
    assert max(len(indices) * length for (_, length), indices in batches.items()) <= 256
    histogram = Counter(row.n_tokens for row in rows)
    assert sorted({length for _, length in batches}) == find_optimal_boundaries(
        histogram, 4
    )
    assert pack_documents(documents(spark, [])).collect() == []


def test_padded_batches_round_trip_all_documents(spark, tmp_path):
    texts, pad_id = sample_texts(), 70_000
    docs_df = documents(spark, with_edge_case_rows(texts))
    store = write_token_store(docs_df, str(tmp_path), 1)
    plan_df = materialize(
        pack_documents(docs_df, max_length=64, n_buckets=4, token_budget=256)
    )
    batches = collect_sorted_by_id(build_padded_batches(plan_df, store, pad_id))

    restored = defaultdict(list)
    for row in sorted(plan_df.collect()):
        batch = batches[row.batch_id]
        row_index = row.batch_row
        ids = np.frombuffer(batch["input_ids"], "<u4").reshape(
            -1, batch["bucket_length"]
        )[row_index]
        assert (batch["doc_ids"][row_index], batch["lengths"][row_index]) == (
            row.doc_id,
            row.n_tokens,
        )
        assert ids[row.n_tokens :].tolist() == [pad_id] * row.n_padding
        restored[row.doc_id] += ids[: row.n_tokens].tolist()
    assert restored == {
        doc_id: [*ids, 1] for doc_id, ids in enumerate(reference_token_ids(texts))
    }
    assert collect_sorted_by_id(build_padded_batches(plan_df.limit(0), store)) == []
    with pytest.raises(Exception, match="lacks tokens of document -7"):
        build_padded_batches(plan_df.replace(7, -7, "doc_id"), store).collect()
