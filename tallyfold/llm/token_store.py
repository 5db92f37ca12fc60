"""Store token ids in raw binary shards, with an index for constant-time document lookup.

A store is a folder containing:

- ``shard-N.bin``: raw little-endian ids with documents in ascending ``doc_id`` order, so that a
  trainer can memory-map the shards as one sequence;
- ``index-N.bin``: for the keys whose fingerprint modulo the partition count is N, the key count
  (8 bytes), the pilots of a minimal perfect hash function (4 bytes each) and one ``SLOT_DTYPE``
  record per key;
- ``manifest.json``: the id type and file counts. It is written last.

The fingerprint is a bijective hash of the key, so looking up a missing key never matches another.
"""

import io
import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import groupby
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.errors import ConfigError
from tallyfold.llm.corpus import (
    limit_arrow_batch_bytes,
    split_batches,
    sizes_to_offsets,
    deduplicate_by_key,
    total_text_bytes,
)
from tallyfold.llm.hashing import mix64
from tallyfold.llm.perfect_hash import (
    bucket_index,
    find_pilots,
    pilot_count,
    slot_index,
)
from tallyfold.llm.tokens import BATCH_BYTES, distribute_encoder
from tallyfold.sources.files import SharedFolder
from tallyfold.storage import qualify_path
from tallyfold.workspace import materialize, scratch_scope

# ``offset`` is the document's token offset within its shard; ``start`` is its global token offset.
SLOT_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("shard", "<i4"),
        ("offset", "<i8"),
        ("start", "<i8"),
        ("n", "<i4"),
    ]
)
_HEADER_BYTES, _PILOT_BYTES = 8, 4
_MANIFEST_FILE = "manifest.json"


@dataclass(frozen=True)
class TokenStore:
    """Reader for a token store. ``get`` needs no Spark session, so trainers can use it anywhere."""

    uri: str
    id_type: str
    n_shards: int
    n_index_parts: int
    n_tokens: int

    @classmethod
    def open(cls, uri: str) -> "TokenStore":
        """Open the store at the given URI or absolute path."""
        manifest = SharedFolder(uri).read(_MANIFEST_FILE)
        if manifest is None:
            raise ConfigError(f"{uri} holds no complete token store")
        return cls(**json.loads(manifest) | {"uri": uri})

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's ids, or None if missing. Takes four small reads at any store size."""
        folder = SharedFolder(self.uri)
        key = _fingerprints(np.array([doc_id]))
        path = _index_path(int(key[0]) % self.n_index_parts)
        if not folder.has(path):
            return None
        with folder.open(path) as index:
            n_keys = int.from_bytes(index.read_at(_HEADER_BYTES, 0), "little")
            pilot_offset = _HEADER_BYTES + _PILOT_BYTES * bucket_index(key, n_keys)[0]
            pilot = np.frombuffer(index.read_at(_PILOT_BYTES, pilot_offset), "<i4")
            slot_offset = (
                _slots_offset(n_keys)
                + SLOT_DTYPE.itemsize * slot_index(key, pilot, n_keys)[0]
            )
            slot = np.frombuffer(
                index.read_at(SLOT_DTYPE.itemsize, slot_offset), SLOT_DTYPE
            )[0]
        if slot["fingerprint"] != key[0]:
            return None
        with folder.open(_shard_path(slot["shard"])) as shard:
            return self._ids_at(shard, slot)

    def read(self, keys: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``ids`` for each distinct stored ``doc_id`` in ``keys``.

        The ids are packed as little-endian 32-bit integers, regardless of their stored width.
        """
        distinct_keys = keys.select(F.col("doc_id").cast("bigint")).dropna().distinct()
        return (
            _group_by_index_part(distinct_keys, self.n_index_parts)
            .applyInArrow(
                lambda part: self._locate(part),
                "doc_id bigint, shard int, offset bigint, start bigint, n int",
            )
            .repartitionByRange(max(self.n_shards, 1), "shard")
            .sortWithinPartitions("start")
            .mapInArrow(self._fetch, "doc_id bigint, start bigint, ids binary")
        )

    def _locate(self, keys: pa.Table) -> pa.Table:
        doc_ids, slots = keys["doc_id"].to_numpy(), np.empty(0, SLOT_DTYPE)
        if index := SharedFolder(self.uri).read(_index_path(keys["part"][0].as_py())):
            n_keys = int.from_bytes(index[:_HEADER_BYTES], "little")
            fingerprints = _fingerprints(doc_ids)
            pilots = np.frombuffer(index, "<i4", pilot_count(n_keys), _HEADER_BYTES)
            positions = slot_index(
                fingerprints, pilots[bucket_index(fingerprints, n_keys)], n_keys
            )
            slots = np.frombuffer(index, SLOT_DTYPE, n_keys, _slots_offset(n_keys))[
                positions
            ]
            is_stored = slots["fingerprint"] == fingerprints
            doc_ids, slots = doc_ids[is_stored], slots[is_stored]
        fields = {
            name: np.ascontiguousarray(slots[name]) for name in SLOT_DTYPE.names[1:]
        }
        return pa.table({"doc_id": doc_ids[: len(slots)], **fields})

    def _fetch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = SharedFolder(self.uri)
        rows = []
        n_bytes = 0
        slots = (slot for batch in batches for slot in batch.to_pylist())
        for shard_id, shard_slots in groupby(slots, key=lambda slot: slot["shard"]):
            with io.BufferedReader(
                folder.open(_shard_path(shard_id)), BATCH_BYTES
            ) as shard:
                for slot in shard_slots:
                    ids = self._ids_at(shard, slot).astype("<u4").tobytes()
                    rows.append(
                        {"doc_id": slot["doc_id"], "start": slot["start"], "ids": ids}
                    )
                    if (n_bytes := n_bytes + len(ids)) >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows)
                        rows, n_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    def _ids_at(self, shard: BinaryIO, slot) -> np.ndarray:
        itemsize = np.dtype(self.id_type).itemsize
        shard.seek(int(slot["offset"]) * itemsize)
        return np.frombuffer(shard.read(int(slot["n"]) * itemsize), self.id_type)


def write_token_store(
    docs: DataFrame,
    folder: str,
    end_id: int,
    vocabulary: str | None = None,
    shard_text_bytes: int = 48 << 20,
    keys_per_index_part: int = 250_000,
) -> TokenStore:
    """Tokenize each ``text``, append ``end_id``, and write a new store to ``folder``.

    A null or empty text is stored as just ``end_id``, and documents are never truncated or split.
    Rows are deduplicated with ``deduplicate_by_key``; other columns are ignored. Empty input
    produces an empty store. File writes are atomic and retried tasks write identical bytes, so
    executor loss is safe.

    Args:
        vocabulary: See ``distribute_encoder``.
        shard_text_bytes: Approximate bytes of text per shard, and therefore per task.
        keys_per_index_part: Approximate number of keys per index partition. One task builds the
            hash function for each partition.
    """
    spark = docs.sparkSession
    uri = qualify_path(spark, folder)
    if SharedFolder(uri).has(_MANIFEST_FILE):
        raise ConfigError(f"{folder} already holds a token store")
    encoder_factory = distribute_encoder(spark, vocabulary)
    id_type = encoder_factory().dtype
    end_bytes = np.array([end_id], id_type).tobytes()

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_factory()
        shard = TaskContext.get().partitionId()
        with SharedFolder(uri).writing(_shard_path(shard)) as file:
            for batch in split_batches(batches, "text", BATCH_BYTES):
                encoded = encoder.encode(batch["text"])
                sizes = np.array([len(ids) + 1 for ids in encoded], np.int32)
                offsets = file.tell() // id_type.itemsize + sizes_to_offsets(sizes)[:-1]
                file.write(b"".join(ids.tobytes() + end_bytes for ids in encoded))
                shards = np.full(len(batch), shard, np.int32)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "shard": shards,
                        "offset": offsets,
                        "n": sizes,
                    }
                )

    docs = deduplicate_by_key(docs.select(F.col("doc_id").cast("bigint"), "text"))
    parallelism = spark.sparkContext.defaultParallelism
    n_partitions = max(
        parallelism, math.ceil(total_text_bytes(docs) / shard_text_bytes)
    )
    with scratch_scope(), limit_arrow_batch_bytes(spark, BATCH_BYTES):
        locations = materialize(
            docs.repartitionByRange(n_partitions, "doc_id")
            .sortWithinPartitions("doc_id")
            .mapInArrow(write_shard, "doc_id bigint, shard int, offset bigint, n int")
        )
        store = _write_index(locations, uri, id_type, keys_per_index_part)
    SharedFolder(uri).write(_MANIFEST_FILE, json.dumps(asdict(store)).encode())
    return store


def _write_index(
    locations: DataFrame, uri: str, id_type: np.dtype, keys_per_part: int
) -> TokenStore:
    # Collects only one row per shard file to the driver.
    shard_stats = locations.groupBy("shard").agg(F.sum("n"), F.count("*")).collect()
    sizes = np.zeros(
        max((shard for shard, _, _ in shard_stats), default=-1) + 1, np.int64
    )
    for shard, n_tokens, _ in shard_stats:
        sizes[shard] = n_tokens
    shard_starts = sizes_to_offsets(sizes)
    parallelism = locations.sparkSession.sparkContext.defaultParallelism
    n_parts = max(
        parallelism,
        math.ceil(sum(n_docs for _, _, n_docs in shard_stats) / keys_per_part),
    )

    def write_part(part: pa.Table) -> pa.Table:
        keys = _fingerprints(part["doc_id"].to_numpy())
        n_keys = len(part)
        pilots = find_pilots(keys)
        slots = np.empty(n_keys, SLOT_DTYPE)
        positions = slot_index(keys, pilots[bucket_index(keys, n_keys)], n_keys)
        slots["fingerprint"][positions] = keys
        for name in ("shard", "offset", "n"):
            slots[name][positions] = part[name].to_numpy()
        slots["start"] = shard_starts[slots["shard"]] + slots["offset"]
        content = (
            n_keys.to_bytes(_HEADER_BYTES, "little")
            + pilots.tobytes()
            + slots.tobytes()
        )
        SharedFolder(uri).write(_index_path(part["part"][0].as_py()), content)
        return pa.table({"n_keys": [n_keys]})

    key_counts = _group_by_index_part(locations, n_parts).applyInArrow(
        write_part, "n_keys bigint"
    )
    key_counts.write.format("noop").mode("append").save()
    return TokenStore(uri, id_type.str, len(sizes), n_parts, int(shard_starts[-1]))


def _group_by_index_part(df: DataFrame, n_parts: int):
    @F.arrow_udf("bigint")
    def index_part(doc_ids: pa.Array) -> pa.Array:
        return pa.array(
            (_fingerprints(doc_ids.to_numpy()) % np.uint64(n_parts)).astype(np.int64)
        )

    return df.withColumn("part", index_part("doc_id")).groupBy("part")


def _fingerprints(doc_ids: np.ndarray) -> np.ndarray:
    return mix64(doc_ids.astype(np.int64).view(np.uint64))


def _slots_offset(n_keys: int) -> int:
    return _HEADER_BYTES + _PILOT_BYTES * pilot_count(n_keys)


def _shard_path(shard: int) -> str:
    return f"shard-{shard:07d}.bin"


def _index_path(part: int) -> str:
    return f"index-{part:07d}.bin"
