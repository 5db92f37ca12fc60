"""Discover the silver schema from report headers.

The schema comes from the headers of all files in a load and never from sampled rows, so a column
that only one late file has is not lost.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.columns import build_struct

STRUCTURAL_COLUMNS = ("corp", "acc_id", "acc_full")

# A name that has several roles takes the first.
_COLUMN_ROLES = ["structural", "source", "companion"]


def get_id_column_name(name: Column, no_id_columns: Sequence[str]) -> Column:
    """The name of the column that holds a source column's ids, or null if it has none."""
    has_ids = ~name.endswith("_id") & ~name.isin(*no_id_columns)
    return F.when(has_ids, F.concat(name, F.lit("_id")))


def classify_columns(
    headers: DataFrame, no_id_columns: Sequence[str], *keys: str
) -> DataFrame:
    """Every silver ``column_name`` that the headers' ``names`` give, with its ``role``."""

    def in_role(role: str, names: Column) -> Column:
        return F.transform(
            names,
            lambda name: build_struct(column_name=name, rank=_COLUMN_ROLES.index(role)),
        )

    candidates = F.concat(
        in_role("structural", F.lit(list(STRUCTURAL_COLUMNS))),
        in_role("source", F.col("names")),
        in_role(
            "companion",
            F.transform("names", lambda n: get_id_column_name(n, no_id_columns)),
        ),
    )
    return (
        headers.select(*keys, F.inline(candidates))
        .filter(F.isnotnull("column_name"))
        .groupBy(*keys, "column_name")
        .agg(F.get(F.lit(_COLUMN_ROLES), F.min("rank")).alias("role"))
    )


def discover_columns(headers: DataFrame, no_id_columns: Sequence[str]) -> list[str]:
    """The sorted names of the source and companion columns. Runs a job."""
    roles = classify_columns(headers, no_id_columns).filter(
        F.col("role") != "structural"
    )
    return sorted(name for (name,) in roles.select("column_name").collect())
