"""Bucket sequences by length to minimize padding, and batch each bucket under a token budget."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.errors import ConfigError
from tallyfold.functions.columns import alias_columns, first_match, let_bind
from tallyfold.llm.corpus import (
    limit_arrow_batch_bytes,
    split_batches,
    compute_bucket_count,
    sizes_to_offsets,
    deduplicate_by_key,
)
from tallyfold.llm.token_store import TokenStore
from tallyfold.llm.tokens import BATCH_BYTES, distribute_encoder
from tallyfold.workspace import materialize

_SEQUENCES_PER_SALT = 1_000_000
_ID_BYTES = 4


def pack_documents(
    docs: DataFrame,
    max_length: int = 4096,
    n_buckets: int = 16,
    token_budget: int = 65_536,
    vocabulary: str | None = None,
) -> DataFrame:
    """Plan training batches for whole documents: run ``count_document_tokens``, then ``pack_lengths``.

    A null or empty text becomes a sequence holding only the end-of-text token. Rows are
    deduplicated as in ``deduplicate_by_key``; other columns are ignored.
    """
    docs = deduplicate_by_key(docs.select("doc_id", "text"))
    with limit_arrow_batch_bytes(docs.sparkSession, BATCH_BYTES):
        token_counts = materialize(count_document_tokens(docs, vocabulary))
    return pack_lengths(token_counts, max_length, n_buckets, token_budget)


def count_document_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_tokens``: its full text plus one end-of-text token."""
    encoder_factory = distribute_encoder(docs.sparkSession, vocabulary)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_factory()
        for batch in split_batches(batches, "text", BATCH_BYTES):
            token_counts = [len(ids) + 1 for ids in encoder.encode(batch["text"])]
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_tokens": token_counts})

    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    return texts.mapInArrow(count_tokens, "doc_id bigint, n_tokens bigint")


def pack_lengths(
    token_counts: DataFrame, max_length: int, n_buckets: int, token_budget: int
) -> DataFrame:
    """Assign each token in ``token_counts`` (unique ``doc_id``, ``n_tokens``) to exactly one batch.

    A document longer than ``max_length`` is split into several sequences, and one without tokens
    yields none. Each sequence is padded to its bucket length. A batch holds as many sequences from
    one bucket as fit in ``token_budget``; only a bucket's last batch may hold fewer. Sequences are
    assigned by a hash of their IDs, so batches are shuffled but deterministic.

    Returns:
        One row per sequence, none for empty input: ``doc_id``, ``piece`` (zero-based),
        ``token_start`` (offset in the document), ``n_tokens``, ``bucket_length``, ``n_padding``,
        ``batch_id`` (zero-based, contiguous) and ``batch_row``.
    """
    if not 0 < max_length <= token_budget or n_buckets < 1:
        raise ConfigError(
            "packing needs a bucket, and a budget that holds the longest sequence"
        )
    start_offsets = F.sequence(
        F.lit(0), F.col("n_tokens").cast("bigint") - 1, F.lit(max_length)
    )
    remaining_tokens = F.col("n_tokens") - F.col("token_start")
    sequences = (
        token_counts.filter(F.col("n_tokens") > 0)
        .select(
            "doc_id",
            F.posexplode(start_offsets).alias("piece", "token_start"),
            "n_tokens",
        )
        .withColumn("n_tokens", F.least(remaining_tokens, F.lit(max_length)))
    )
    # Safe to collect: at most max_length rows.
    histogram = dict(sequences.groupBy("n_tokens").count().collect())

    buckets, n_batches, prev_length = [], 0, 0
    for length in find_optimal_boundaries(histogram, n_buckets) or [max_length]:
        capacity = token_budget // length
        bucket = F.struct(
            *alias_columns(length=length, capacity=capacity, first_batch=n_batches)
        )
        buckets.append((F.col("n_tokens") <= length, bucket))
        n_sequences = sum(
            n for size, n in histogram.items() if prev_length < size <= length
        )
        n_batches, prev_length = n_batches + -(-n_sequences // capacity), length

    bucket = first_match(buckets)
    n_salts = compute_bucket_count(
        token_counts.sparkSession, sum(histogram.values()), _SEQUENCES_PER_SALT
    )
    ranked = _rank_within_buckets(
        sequences.withColumn("bucket_length", bucket["length"]), n_salts
    )
    return ranked.select(
        *sequences.columns,
        "bucket_length",
        *alias_columns(
            n_padding=F.col("bucket_length") - F.col("n_tokens"),
            batch_id=bucket["first_batch"]
            + F.floor(F.col("rank") / bucket["capacity"]),
            batch_row=(F.col("rank") % bucket["capacity"]).cast("int"),
        ),
    )


def build_padded_batches(
    plan: DataFrame, store: TokenStore, pad_id: int = 0
) -> DataFrame:
    """Build padded batches from a ``pack_documents`` ``plan`` and the token IDs in ``store``.

    Documents are sliced into sequences before grouping by batch, so no output row exceeds the token
    budget. The plan may be any subset of complete batches, and an empty plan returns no rows. The
    job fails if planned tokens are missing from the store, for example because it was written from
    different texts. Other columns are ignored.

    Returns:
        One row per batch: ``batch_id``; ``bucket_length``; its sequences' ``doc_ids`` and
        unpadded ``lengths``; and ``input_ids``, a matrix of little-endian 32-bit token IDs with
        one row per sequence and ``bucket_length`` columns.
    """
    piece = F.struct(
        "batch_id", "bucket_length", "batch_row", "token_start", "n_tokens"
    )
    pieces = plan.groupBy("doc_id").agg(F.collect_list(piece).alias("pieces"))

    def slice_tokens(token_ids: Column) -> Column:
        def with_token_ids(piece: Column) -> Column:
            byte_offset, n_bytes = (
                piece[name] * _ID_BYTES for name in ("token_start", "n_tokens")
            )
            return piece.withField("ids", F.substr(token_ids, byte_offset + 1, n_bytes))

        return F.transform("pieces", with_token_ids)

    padding = F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    padded_ids = F.when(
        F.octet_length("ids") == F.col("n_tokens") * _ID_BYTES,
        F.rpad("ids", F.col("bucket_length") * _ID_BYTES, padding),
    ).otherwise(
        F.raise_error(
            F.format_string("the store lacks tokens of document %d", "doc_id")
        )
    )
    sequence = F.struct("batch_row", "doc_id", "n_tokens", padded_ids.alias("ids"))
    return (
        pieces.join(store.read(plan), "doc_id", "left")
        .select("doc_id", F.inline(let_bind(F.col("ids"), slice_tokens)))
        .groupBy("batch_id", "bucket_length")
        .agg(F.sort_array(F.collect_list(sequence)).alias("rows"))
        .select(
            *("batch_id", "bucket_length"),
            *alias_columns(
                doc_ids=F.col("rows.doc_id"),
                lengths=F.col("rows.n_tokens"),
                input_ids=F.aggregate(
                    "rows.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
                ),
            ),
        )
    )


def find_optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return up to ``n_buckets`` ascending bucket lengths that minimize padding for ``histogram``."""
    lengths = np.array(sorted(histogram), np.int64)
    if len(lengths) <= n_buckets:
        return lengths.tolist()
    cumulative_counts = sizes_to_offsets(
        np.array([histogram[length] for length in lengths])
    )
    # costs[n] is the minimum padded size of all sequences with the n shortest lengths, using the
    # buckets added so far.
    costs = cumulative_counts * np.concatenate([[0], lengths])
    splits_by_step = []
    for _ in range(n_buckets - 1):
        costs, splits = _add_bucket(costs, lengths, cumulative_counts)
        splits_by_step.append(splits)

    ends = [len(lengths)]
    for splits in reversed(splits_by_step):
        ends.append(splits[ends[-1]])
    return sorted({int(lengths[end - 1]) for end in ends if end})


def _add_bucket(costs: np.ndarray, lengths: np.ndarray, cumulative_counts: np.ndarray):
    """Run one dynamic programming step, returning the cost and last bucket's start for each end.

    The optimal start is non-decreasing in the end, which allows a divide-and-conquer search.
    """
    new_costs = np.zeros_like(costs)
    splits = np.zeros_like(costs)
    ranges = [(1, len(lengths), 0, len(lengths) - 1)]
    while ranges:
        min_end, max_end, min_start, max_start = ranges.pop()
        if min_end > max_end:
            continue
        end = (min_end + max_end) // 2
        starts = np.arange(min_start, min(max_start, end - 1) + 1)
        candidate_costs = costs[starts] + lengths[end - 1] * (
            cumulative_counts[end] - cumulative_counts[starts]
        )
        new_costs[end], splits[end] = (
            candidate_costs.min(),
            starts[candidate_costs.argmin()],
        )
        ranges.append((min_end, end - 1, min_start, splits[end]))
        ranges.append((end + 1, max_end, splits[end], max_start))
    return new_costs, splits


def _rank_within_buckets(sequences: DataFrame, n_salts: int) -> DataFrame:
    """Rank each bucket's sequences from 0, using salting so that no task sorts a whole bucket."""
    sort_key = F.xxhash64("doc_id", "piece")
    salted = sequences.withColumn("lane", F.pmod(sort_key, F.lit(n_salts)))
    salted_key = ["bucket_length", "lane"]
    running_count = F.sum("count").over(
        Window.partitionBy("bucket_length").orderBy("lane")
    )
    salt_offsets = (
        salted.groupBy(*salted_key)
        .count()
        .select(*salted_key, (running_count - F.col("count")).alias("before"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy(*salted_key).orderBy(sort_key, "doc_id", "piece")
    )
    return salted.join(salt_offsets, salted_key).withColumn(
        "rank", F.col("before") + local_rank - 1
    )
