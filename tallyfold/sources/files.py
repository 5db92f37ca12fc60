"""Read and write whole files whose paths come from a DataFrame.

Bronze stores each API response byte for byte under a fixed name. Spark's writers cannot set a file
name, and its readers need every path in advance, fail on missing files and skip empty ones. Here
each task opens the paths in its own partition, so no folder is listed and no path is collected to
the driver.
"""

import math
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.storage import qualify_path
from tallyfold.workspace import materialize

_FILES_PER_TASK = 500
_BYTES_PER_BATCH = 16 << 20
_ENTRIES_PER_BATCH = 10_000


class SharedFolder:
    """A folder on shared storage, accessible from executors. Paths are relative to the folder."""

    def __init__(self, uri: str):
        # Hadoop URIs are not percent-encoded, and use s3a:// where Arrow expects s3://.
        self._system, self._root = fs.FileSystem.from_uri(
            quote(uri, safe=":/@").replace("s3a://", "s3://", 1)
        )

    @classmethod
    def can_open(cls, uri: str) -> bool:
        """Return whether Arrow supports the URI's filesystem. Some are supported only by Spark."""
        try:
            cls(uri)
        except (pa.ArrowException, OSError):
            return False
        return True

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._system.create_dir(self._root)

    def has(self, path: str) -> bool:
        """Return whether the file exists."""
        return self._system.get_file_info(f"{self._root}/{path}").is_file

    def entries(self, path: str, recursive: bool) -> dict[str, int | None]:
        """List a folder as a mapping from path to file size, with None for subfolders."""
        selector = fs.FileSelector(
            posixpath.join(self._root, path), recursive=recursive
        )
        file_infos = self._system.get_file_info(selector)
        return {
            posixpath.relpath(entry.path, self._root): entry.size
            for entry in file_infos
        }

    def open(self, path: str) -> pa.NativeFile:
        """Open the file for random-access reads."""
        return self._system.open_input_file(f"{self._root}/{path}")

    def read(self, path: str) -> bytes | None:
        """Return the file's content, or None if it does not exist."""
        try:
            with self._system.open_input_stream(
                f"{self._root}/{path}", compression=None
            ) as file:
                return file.read()
        except FileNotFoundError:
            return None

    def write(self, path: str, content: bytes) -> None:
        """Create or overwrite the file using :meth:`writing`."""
        with self.writing(path) as file:
            file.write(content)

    @contextmanager
    def writing(self, path: str) -> Iterator[pa.NativeFile]:
        """Yield a stream that is committed atomically to ``path`` when the block succeeds.

        A failed task therefore never leaves a partial file at ``path``.
        """
        target_path = f"{self._root}/{path}"
        parent = posixpath.dirname(target_path)
        temp_path = f"{parent}/.{uuid.uuid4().hex}.tmp"
        self._system.create_dir(parent)
        with self._system.open_output_stream(temp_path, compression=None) as file:
            yield file
        self._system.move(temp_path, target_path)


def repartition_work_items(df: DataFrame, rows_per_task: int) -> DataFrame:
    """Repartition small but expensive-to-process rows into at least one partition per core."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(n_cores, math.ceil(df.count() / rows_per_task)))


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List the ``path`` and ``size`` of every file under ``root``. All listing runs on executors.

    The top two levels, such as datasets and companies, are listed first and then repartitioned to
    parallelize the recursive listing.
    """
    uri = qualify_path(spark, root)

    def expand_folders(
        batches: Iterator[pa.RecordBatch], recursive: bool
    ) -> Iterator[pa.RecordBatch]:
        folder = SharedFolder(uri)
        for batch in batches:
            yield batch.filter(batch["size"].is_valid())
            child_entries = (
                {"path": path, "size": size}
                for parent in batch["path"].filter(batch["size"].is_null()).to_pylist()
                for path, size in folder.entries(parent, recursive).items()
            )
            while entries := list(islice(child_entries, _ENTRIES_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(entries, batch.schema)

    schema = "path string, size bigint"
    entries_df = spark.range(1, numPartitions=1).selectExpr(
        "'' AS path", "bigint(NULL) AS size"
    )
    for recursive in (False, False, True):
        input_df = (
            entries_df.repartition(spark.sparkContext.defaultParallelism)
            if recursive
            else entries_df
        )
        entries_df = input_df.mapInArrow(
            partial(expand_folders, recursive=recursive), schema
        )
    return entries_df.dropna(subset="size")


def read_files(paths_df: DataFrame, root: str) -> DataFrame:
    """Add the binary ``content`` of the file at each row's ``path``, or null if it is missing."""
    uri = qualify_path(paths_df.sparkSession, root)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = SharedFolder(uri)
        for batch in batches:
            contents, n_bytes = [], 0
            for end, path in enumerate(batch["path"].to_pylist(), start=1):
                contents.append(folder.read(path))
                n_bytes += len(contents[-1] or b"")
                if n_bytes >= _BYTES_PER_BATCH or end == len(batch):
                    chunk = batch[end - len(contents) : end]
                    yield chunk.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, n_bytes = [], 0

    schema = paths_df.withColumn("content", F.lit(None).cast("binary")).schema
    return repartition_work_items(paths_df, _FILES_PER_TASK).mapInArrow(
        read_partition, schema
    )


def write_files(files: DataFrame, root: str, overwrite: bool = True) -> DataFrame:
    """Eagerly write each row's ``payload`` to its ``path`` and return the rows without ``payload``.

    A null payload produces an empty file, and a null path is skipped. Writes are idempotent, so
    tasks can be retried. If ``overwrite`` is false, existing files are left unchanged.
    """
    uri = qualify_path(files.sparkSession, root)
    SharedFolder(uri).create()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = SharedFolder(uri)
        for batch in batches:
            for path, payload in zip(batch["path"].to_pylist(), batch["payload"]):
                if path is not None and (overwrite or not folder.has(path)):
                    folder.write(path, payload.as_py() or b"")
            yield batch.drop_columns("payload")

    binary_df = files.withColumn("payload", F.col("payload").cast("binary"))
    return materialize(
        binary_df.mapInArrow(write_partition, files.drop("payload").schema)
    )
