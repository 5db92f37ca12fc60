"""Apply manually maintained business mappings. Bad mappings never drop or duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.joins import skew_safe_join

UNMAPPED = "Unmapped"
CONFLICT = "Conflict"


def resolve_member_groups(members: DataFrame, kind: str) -> DataFrame:
    """Map each distinct ``member`` of ``kind`` to its ``group_name``, or Conflict if not unique."""
    min_group = F.min("group_name")
    max_group = F.max("group_name")
    return (
        members.filter((F.col("kind") == kind) & F.isnotnull("member"))
        .groupBy("member")
        .agg(
            F.when(min_group == max_group, min_group)
            .otherwise(CONFLICT)
            .alias("group_name")
        )
    )


def with_mapped_group(
    df: DataFrame, members: DataFrame, kind: str, column: str, output_column: str
) -> DataFrame:
    """Add ``output_column`` with the group that ``column`` maps to within ``kind``, or Unmapped."""
    groups = resolve_member_groups(members, kind).toDF(column, output_column)
    return skew_safe_join(df, groups, [column]).withColumn(
        output_column, F.coalesce(output_column, F.lit(UNMAPPED))
    )


def mapping_gaps(
    usage_counts: DataFrame, members: DataFrame, kind: str, column: str
) -> DataFrame:
    """Return the unmapped or conflicting values of ``column``, with their total ``n_rows``."""
    value_counts = usage_counts.groupBy(F.col(column).alias("value")).agg(
        F.sum("n_rows").alias("n_rows")
    )
    return (
        with_mapped_group(value_counts, members, kind, "value", "problem")
        .filter(F.col("problem").isin(UNMAPPED, CONFLICT))
        .select(F.lit(kind).alias("kind"), "value", "problem", "n_rows")
    )
