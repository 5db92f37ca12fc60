"""Corpus table schemas, and the deduplication and batching helpers shared by all operators."""

import math
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.columns import named
from tallyfold.operators.joins import get_max_group_size
from tallyfold.session import conf_defaults
from tallyfold.sources.catalog import get_input_path
from tallyfold.workspace import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table. It may have wider types or more columns than listed in ``SCHEMAS``."""
    return spark.read.parquet(get_input_path(data_dir, table))


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Return one row per ``key``, as required by every operator that compares or joins rows.

    Rows with a null key are dropped. Among duplicates, the row with the greatest ``order_by`` value
    is kept. The duplicate check reads only the key, to avoid shuffling full rows when it is unique.
    """
    df = df.filter(F.col(key).isNotNull())
    if get_max_group_size(df, [key]) <= 1:
        return df
    row_struct = F.struct(*map(named, df.columns))
    return (
        df.groupBy(key)
        .agg(F.max_by(row_struct, F.struct(order_by)).alias("row"))
        .select("row.*")
    )


def filter_documents_by_id(docs: DataFrame, keep_ids: DataFrame) -> DataFrame:
    """Return the deduplicated documents whose ``doc_id`` is in ``keep_ids``, with all columns."""
    filtered = deduplicate_by_key(docs).join(
        find_remaining_ids(docs, keep_ids), "doc_id", "anti"
    )
    return filtered.select(*map(named, docs.columns))


def find_remaining_ids(docs: DataFrame, exclude_ids: DataFrame) -> DataFrame:
    """Return the ``doc_id`` of each document not in ``exclude_ids``. Triggers a Spark job.

    The result is materialized so that Spark knows its size. If it is small enough to broadcast,
    joining against it avoids shuffling the document text.
    """
    return materialize(
        docs.select("doc_id").join(exclude_ids.select("doc_id"), "doc_id", "anti")
    )


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes. Triggers a Spark job."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_bucket_count(spark: SparkSession, total_size: int, bucket_size: int) -> int:
    """Return a hash bucket count that keeps buckets small and gives each task several of them."""
    return max(4 * get_shuffle_partitions(spark), math.ceil(total_size / bucket_size))


def limit_arrow_batch_bytes(
    spark: SparkSession, max_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily cap the size of Arrow batches sent to Python workers, unless a cap is set."""
    # Leave headroom: Spark closes a batch only after the row that exceeds the limit.
    limit = max_bytes * 7 // 8
    return conf_defaults(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(limit)}
    )


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str,
    max_bytes: int,
    max_rows: int = 1 << 14,
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``max_bytes`` in ``column``, or is a single row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        offsets = sizes_to_offsets(sizes)
        start = 0
        while start < len(batch):
            n_fitting = (
                np.searchsorted(offsets, offsets[start] + max_bytes, side="right")
                - 1
                - start
            )
            n_rows = min(max(int(n_fitting), 1), max_rows)
            yield batch.slice(start, n_rows)
            start += n_rows


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its run, given the sizes of consecutive runs."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)
