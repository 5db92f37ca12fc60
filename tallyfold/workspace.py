"""Manage scratch directories on the cluster's shared storage.

Intermediate results are written under ``spark.checkpoint.dir``, so they survive executor loss.
Each directory is created with a random name, and only those directories are ever deleted.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tallyfold.errors import ConfigError
from tallyfold.session import conf_defaults
from tallyfold.storage import resolve_hadoop_path, qualify_path

# Upstream shuffle files are no longer needed once a stage is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_current_scratch_scope: ContextVar[ExitStack | None] = ContextVar(
    "scratch_scope", default=None
)
_stage_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared directory that is deleted when the scratch scope or application ends."""
    if scope := _current_scratch_scope.get():
        return scope.enter_context(temporary_folder(spark, label))
    file_system, path = _make_folder(spark, label)
    file_system.deleteOnExit(path)
    return path.toString()


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create an empty shared directory and delete it when the context exits."""
    file_system, path = _make_folder(spark, label)
    try:
        yield path.toString()
    finally:
        file_system.delete(path, True)


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return the fully qualified ``out_dir``, or a new scratch directory if none is given."""
    return (
        qualify_path(spark, out_dir)
        if out_dir
        else create_scratch_folder(spark, "output")
    )


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``rows`` to a shared Parquet table and read it back to avoid recomputation."""
    return _write_stage(
        rows, create_scratch_folder(rows.sparkSession, "stage"), *partition_by
    )


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate stages."""
    folder = create_scratch_folder(spark, "stage")
    with scratch_scope():
        return _write_stage(compute(), folder)


def replace_stage(previous_df: DataFrame | None, next_df: DataFrame) -> DataFrame:
    """Materialize ``next_df``, then delete the files of ``previous_df`` if it was materialized."""
    materialized_df = materialize(next_df)
    if previous_df is not None and (folder := _stage_folders.pop(previous_df, None)):
        file_system, path = resolve_hadoop_path(previous_df.sparkSession, folder)
        file_system.delete(path, True)
    return materialized_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this context's scratch directories on exit, so long streams do not leak storage."""
    with ExitStack() as scope:
        scope.callback(_current_scratch_scope.reset, _current_scratch_scope.set(scope))
        yield


def initialize_folder_once(
    spark: SparkSession, folder: str, initializer: Callable[[], object]
) -> None:
    """Populate a directory with ``initializer``, unless a marker file shows it already completed."""
    file_system, marker = resolve_hadoop_path(spark, f"{folder}/_STARTED")
    if not file_system.exists(marker):
        initializer()
        file_system.createNewFile(marker)


def _write_stage(rows: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    spark = rows.sparkSession
    with conf_defaults(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.mode("append").partitionBy(*partition_by).parquet(folder)
    stage_df = spark.read.schema(rows.schema).parquet(folder)
    _stage_folders[stage_df] = folder
    return stage_df


def _make_folder(spark: SparkSession, label: str):
    file_system, path = resolve_hadoop_path(
        spark, f"{_get_shared_root(spark)}/{label}-{uuid.uuid4().hex}"
    )
    file_system.mkdirs(path)
    return file_system, path


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise ConfigError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    return tempfile.mkdtemp(prefix="tallyfold-")
