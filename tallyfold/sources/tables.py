"""Write and read the silver and gold tables.

Every write sets its overwrite mode explicitly, so it never depends on the session configuration.
"""

import re
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyfold.functions.paths import HIVE_DEFAULT_PARTITION
from tallyfold.session import limit_listing_parallelism
from tallyfold.storage import exists

# Partition column values as strings. Partition paths do not distinguish null from an empty string.
Partition = Sequence[str]

# Characters that Spark escapes in partition directory names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]""")


def publish_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the entire Parquet table at ``path`` with ``df`` and read it back."""
    writer = df.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(path, mode="overwrite")
    return read_table(df.sparkSession, path, df.schema)


def publish_table_staged(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Like :func:`publish_table`, but keep the existing table intact until all rows are written.

    This allows rows to be validated during the write. Stale partitions, which receive no rows,
    are detected by checking whether one of their old files still exists, and are then truncated.
    """
    spark = df.sparkSession
    file_name = F.substring_index(F.input_file_name(), "/", -1)
    partition_values = map(partition_text, partition_by)
    existing_df = read_table(spark, path, df.schema).select(
        *partition_values, file_name
    )
    sample_files_df = (
        existing_df.toDF(*partition_by, "_file")
        .groupBy(*partition_by)
        .agg(F.min("_file"))
    )
    sample_files = sample_files_df.collect()
    overwrite_partitions(df, path, partition_by)
    stale_partitions = [
        partition
        for *partition, name in sample_files
        if exists(spark, f"{path}/{get_partition_path(partition_by, partition)}/{name}")
    ]
    truncate_partitions(df, path, partition_by, stale_partitions)
    return read_table(spark, path, df.schema)


def overwrite_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    file_format: str = "parquet",
    mode: str = "overwrite",
) -> None:
    """Dynamically overwrite the partitions present in ``df``, leaving all others untouched."""
    writer = df.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.save(path, format=file_format, mode=mode)


def truncate_partitions(
    template_df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    partitions: Iterable[Partition],
    file_format: str = "parquet",
) -> None:
    """Overwrite each given partition with an empty file that has the schema of ``template_df``.

    Dynamic overwrite skips partitions that receive no rows, so each one needs a separate write.
    Each write is a single task, so one write per core runs concurrently.
    """
    spark = template_df.sparkSession
    empty_df = create_empty_df(spark, template_df.drop(*partition_by).schema)

    @inheritable_thread_target(spark)
    def truncate_partition(partition: Partition) -> None:
        partition_path = f"{path}/{get_partition_path(partition_by, partition)}"
        empty_df.write.save(partition_path, format=file_format, mode="overwrite")

    with ThreadPoolExecutor(spark.sparkContext.defaultParallelism) as pool:
        list(pool.map(truncate_partition, partitions))


def collect_partitions(df: DataFrame, partition_by: Sequence[str]) -> set[Partition]:
    """Collect the distinct partition values of ``df`` to the driver.

    Triggers a Spark job. The result is no larger than the listing Spark needs to read them.
    """
    return set(
        map(tuple, df.select(*map(partition_text, partition_by)).distinct().collect())
    )


def build_partition_filter(
    partition_by: Sequence[str], partitions: Iterable[Partition]
) -> Column:
    """Build a predicate that prunes a scan to the given partitions."""
    partition_keys = sorted(map("/".join, partitions))
    return F.concat_ws("/", *map(partition_text, partition_by)).isin(partition_keys)


def partition_text(column: str) -> Column:
    """Cast a partition column to its ``Partition`` form: a string, empty if null."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def get_partition_path(partition_by: Sequence[str], partition: Partition) -> str:
    """Return the Hive-style partition path, relative to the table root."""
    escaped_values = (
        _PARTITION_ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)
        for value in partition
    )
    return "/".join(
        f"{name}={value or HIVE_DEFAULT_PARTITION}"
        for name, value in zip(partition_by, escaped_values)
    )


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a table with an explicit schema, or return an empty DataFrame if it does not exist.

    The schema prevents partition values such as company code ``0042`` being inferred as numbers.
    """
    read_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not exists(spark, path):
        return create_empty_df(spark, read_schema)
    with limit_listing_parallelism(spark):
        return spark.read.load(path, format=file_format, schema=read_schema).to(
            read_schema.toNullable()
        )


def read_table_with_merged_schema(
    spark: SparkSession, path: str, required_ddl: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a table with schema merging. Columns missing from a load are null.

    Args:
        required_ddl: The partition columns and any others that the caller relies on, as DDL.
    """
    schema = StructType.fromDDL(required_ddl)
    if not exists(spark, path):
        return create_empty_df(spark, schema)
    try:
        with limit_listing_parallelism(spark):
            inferred_schema = spark.read.load(
                path, format=file_format, mergeSchema=True
            ).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return create_empty_df(spark, schema)
    fields = {field.name: field for field in (*inferred_schema, *schema)}
    return read_table(spark, path, StructType(list(fields.values())), file_format)


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)


def rebalance_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid every task writing to every partition.

    Small partitions get a single file, while large ones are still split across tasks.
    """
    return df.hint("rebalance", *partition_by)
