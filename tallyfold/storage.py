"""Storage utilities built on the Hadoop FileSystem API that Spark's readers use."""

import uuid

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop file system and fully qualified path for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified form of ``location``, including its scheme."""
    return resolve_hadoop_path(spark, location)[1].toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is an existing directory."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.isDirectory(path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the glob pattern."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    return len(file_system.globStatus(path) or ()) > 0


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def read_text_file(spark: SparkSession, location: str) -> str:
    """Read a small text file into a string."""
    file_system, path = resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_file_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file. The target must not already exist."""
    temp_location = f"{location}.{uuid.uuid4().hex}"
    file_system, path = resolve_hadoop_path(spark, temp_location)
    stream = file_system.create(path)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    rename(spark, temp_location, location)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file, raising ``OSError`` if the target exists or the rename fails."""
    file_system, path = resolve_hadoop_path(spark, source)
    if exists(spark, target) or not file_system.rename(
        path, resolve_hadoop_path(spark, target)[1]
    ):
        raise OSError(f"cannot rename {source} to {target}")


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move all files from the ``source`` directory, if it exists, into ``target``."""
    file_system, path = resolve_hadoop_path(spark, source)
    for file_status in file_system.listStatus(path) if file_system.exists(path) else ():
        name = file_status.getPath().getName()
        rename(spark, f"{source}/{name}", f"{target}/{name}")
