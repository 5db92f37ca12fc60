"""Build each document's set of word shingles, in a global order from rarest to most frequent.

Ordering needs each shingle's document frequency, and there are as many shingles as words. Shingles
are therefore shuffled as packed arrays of eight-byte entries, and texts are never shuffled:

1. Each batch of documents hash-partitions its distinct shingles into buckets. A shingle found in
   several of them is pre-aggregated into one entry with a count, which avoids hot keys.
2. Each bucket sums the counts and returns only the shingles found in at least two documents.
3. Each batch maps the responses back to its documents. A shingle without a response is unique to
   its document and only counts towards the set size.

Each shingle is encoded as a token whose top byte grows with the logarithm of its document frequency
and whose other 56 bits are its hash, so sorting tokens orders them from rare to frequent.
"""

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.corpus import (
    split_batches,
    compute_bucket_count,
    sizes_to_offsets,
    positions_within_runs,
    total_text_bytes,
)
from tallyfold.llm.hashing import mix64, split_words

_BATCH_BYTES = 4 << 20
_TEXT_BYTES_PER_BUCKET = 8 << 20

# An entry is a 48-bit hash plus a 16-bit tag. If only one document in the batch contains the
# shingle, the tag is that document's index; otherwise it is the _SEVERAL flag plus the count.
_SEVERAL = 1 << 15
_TAG = (1 << 16) - 1
_HASH = (1 << 56) - 1
_MAX_BATCH_DOCUMENTS = _SEVERAL - 1

# Metadata a batch needs to process its responses: document ids, set sizes, and which documents
# contain each pre-aggregated shingle. One of the batch's messages carries it in ``roster``.
_BATCH_METADATA_DTYPES = {
    "doc_ids": "<i8",
    "sizes": "<i8",
    "hashes": "<u8",
    "holders": "<u2",
}
_BATCH_METADATA_ARROW_TYPE = pa.struct(
    {name: pa.binary() for name in _BATCH_METADATA_DTYPES}
)
_BATCH_METADATA_DDL = ", ".join(f"{name}: binary" for name in _BATCH_METADATA_DTYPES)
_MESSAGE_SCHEMA = (
    f"bucket bigint, batch bigint, entries binary, roster struct<{_BATCH_METADATA_DDL}>"
)
_SETS_SCHEMA = "doc_id bigint, n_shingles bigint, tokens array<bigint>, set_key binary"


def ordered_shingle_sets(
    docs: DataFrame, width: int, min_shared: Fraction
) -> DataFrame:
    """Build each document's set of distinct ``width``-word shingles. ``doc_id`` must be unique.

    Returns:
        ``doc_id``; ``n_shingles``; the sorted ``tokens`` of the shingles shared with another
        document; and ``set_key``, a digest of the size and tokens. A set that shares no shingles,
        or a fraction below ``min_shared``, cannot match, so it gets empty tokens and a null key.
    """
    n_buckets = compute_bucket_count(
        docs.sparkSession, total_text_bytes(docs), _TEXT_BYTES_PER_BUCKET
    )

    def emit_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BATCH_BYTES, _MAX_BATCH_DOCUMENTS):
            yield _emit_bucket_messages(batch, width, n_buckets)

    return (
        docs.select(F.col("doc_id").cast("bigint"), "text")
        # A retried task must produce the same batches regardless of input row order.
        .sortWithinPartitions("doc_id")
        .mapInArrow(emit_messages, _MESSAGE_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_reduce_bucket_messages, f"{_MESSAGE_SCHEMA}, ranks binary")
        .groupBy("batch")
        .applyInArrow(
            lambda responses: _assemble_sets(responses, min_shared), _SETS_SCHEMA
        )
    )


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's hash and text index. Fewer than ``width`` words form one shingle."""
    words = split_words(texts)
    n_shingles = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    doc_indices = np.repeat(np.arange(len(texts)), n_shingles)
    starts = sizes_to_offsets(words.counts)[doc_indices] + positions_within_runs(
        n_shingles
    )
    n_words = words.counts[doc_indices]
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        word_hashes = words.hashes.take(starts + offset, mode="clip")
        hashes = mix64(hashes + word_hashes * (n_words > offset))
    return hashes, doc_indices


def _emit_bucket_messages(
    batch: pa.RecordBatch, width: int, n_buckets: int
) -> pa.RecordBatch:
    hashes, doc_indices = hash_shingles(batch["text"], width)
    unique_hashes, shingle_indices = np.unique(hashes, return_inverse=True)
    postings = np.sort(shingle_indices << 16 | doc_indices)
    postings = postings[np.diff(postings, prepend=-1) != 0]
    shingle_indices = postings >> 16
    doc_indices = postings & _TAG
    counts = np.bincount(shingle_indices, minlength=len(unique_hashes))

    tags = np.where(
        counts > 1, _SEVERAL | counts, doc_indices[sizes_to_offsets(counts)[:-1]]
    )
    entries = unique_hashes << 16 | tags.astype(np.uint64)
    buckets = ((unique_hashes >> 32) * n_buckets >> 32).astype(np.int64)
    doc_ids = batch["doc_id"].to_numpy()
    is_aggregated = counts[shingle_indices] > 1
    metadata = {
        "doc_ids": doc_ids,
        "sizes": np.bincount(doc_indices, minlength=len(batch)),
        "hashes": _token_hashes(buckets, entries)[shingle_indices[is_aggregated]],
        "holders": doc_indices[is_aggregated],
    }
    packed = {
        name: metadata[name].astype(dtype).tobytes()
        for name, dtype in _BATCH_METADATA_DTYPES.items()
    }

    starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    messages = {
        "bucket": np.concatenate([doc_ids[:1] % n_buckets, buckets[starts]]),
        "batch": np.full(len(starts) + 1, doc_ids[0]),
        "entries": _pack_binary(entries, np.concatenate([[0], starts, [len(entries)]])),
        "roster": pa.array([packed] + [None] * len(starts), _BATCH_METADATA_ARROW_TYPE),
    }
    return pa.record_batch(messages)


def _reduce_bucket_messages(messages: pa.Table) -> pa.Table:
    entries, sizes = _unpack_binary(messages["entries"], "<u8")
    tags = entries & _TAG
    _, shingle_indices = np.unique(entries >> 16, return_inverse=True)
    n_documents = np.bincount(
        shingle_indices, np.where(tags & _SEVERAL, tags ^ _SEVERAL, 1)
    )[shingle_indices]
    is_shared = n_documents > 1
    ranks = np.minimum(np.ceil(3 * np.log2(n_documents[is_shared])), 127).astype(
        np.uint8
    )
    offsets = sizes_to_offsets(is_shared)[sizes_to_offsets(sizes)]
    responses = {name: messages[name] for name in messages.column_names}
    responses |= {
        "entries": _pack_binary(entries[is_shared], offsets),
        "ranks": _pack_binary(ranks, offsets),
    }
    return pa.table(responses)


def _assemble_sets(responses: pa.Table, min_shared: Fraction) -> pa.Table:
    packed = responses["roster"].drop_null()[0].as_py()
    metadata = {
        name: np.frombuffer(packed[name], dtype)
        for name, dtype in _BATCH_METADATA_DTYPES.items()
    }
    entries, sizes = _unpack_binary(responses["entries"], "<u8")
    ranks, _ = _unpack_binary(responses["ranks"], "u1")
    hashes = _token_hashes(np.repeat(responses["bucket"].to_numpy(), sizes), entries)
    tokens, tags = ranks.astype(np.uint64) << 56 | hashes, (entries & _TAG).astype(
        np.uint16
    )

    is_single_doc = tags < _SEVERAL
    aggregated = tokens[~is_single_doc][np.argsort(hashes[~is_single_doc])]
    tokens = np.append(
        tokens[is_single_doc],
        aggregated[np.searchsorted(aggregated & _HASH, metadata["hashes"])],
    )
    doc_indices = np.append(tags[is_single_doc], metadata["holders"])

    n_shared = np.bincount(doc_indices, minlength=len(metadata["sizes"]))
    n_shared *= (
        n_shared * min_shared.denominator >= metadata["sizes"] * min_shared.numerator
    )
    is_candidate = n_shared[doc_indices] > 0
    tokens, doc_indices = (
        tokens[is_candidate].astype(np.int64),
        doc_indices[is_candidate],
    )
    tokens, offsets = tokens[np.lexsort((tokens, doc_indices))], sizes_to_offsets(
        n_shared
    )
    keys = [
        (
            hashlib.sha1(size.tobytes() + tokens[start:end].tobytes()).digest()
            if end > start
            else None
        )
        for size, start, end in zip(metadata["sizes"], offsets, offsets[1:])
    ]
    sets = {
        "doc_id": metadata["doc_ids"],
        "n_shingles": metadata["sizes"],
        "tokens": pa.ListArray.from_arrays(offsets.astype(np.int32), tokens),
        "set_key": pa.array(keys, pa.binary()),
    }
    return pa.table(sets)


def _token_hashes(buckets: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return (buckets & 0xFF).astype(np.uint64) << 48 | entries >> 16


def _pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice of ``values`` between consecutive ``offsets`` into one binary value."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack_binary(
    column: pa.ChunkedArray, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into a flat array of values and the element count of each row."""
    parts = column.to_pylist()
    values = np.frombuffer(b"".join(parts), dtype)
    return values, np.array([len(part) for part in parts]) // values.itemsize
