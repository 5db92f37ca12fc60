"""Allocate ranch transactions to operations based on monthly herd counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.columns import first_match
from tallyfold.functions.dates import month_key
from tallyfold.functions.text import find_label
from tallyfold.operators.allocation import ORIGINAL, allocate, weight_shares
from tallyfold.operators.joins import skew_safe_join

LOCATION_MONTH_KEYS = ["location", "year_month_key"]

# Synthetic rows record the source of their weights as "<yyyy-MM>_cattle_inventory".
_SOURCE_SUFFIX = "_cattle_inventory"

_HERD_COLUMN_MAPPING = {
    "target": "operation_mode",
    "weight": "inventory",
    "total_weight": "total_inventory",
}


def compute_herd_weights(herd_counts: DataFrame) -> DataFrame:
    """Compute each operation's herd share per location and month, ignoring invalid counts."""
    valid_counts = (
        herd_counts.dropna(subset=["master_location", "counted_on", "operation_mode"])
        .filter("inventory >= 0")
        .withColumn("location", F.col("master_location"))
        .withColumn("year_month_key", month_key("counted_on"))
    )
    shares = weight_shares(
        valid_counts, LOCATION_MONTH_KEYS, "operation_mode", "inventory"
    )
    return shares.withColumnsRenamed(_HERD_COLUMN_MAPPING)


def add_operation_labels(
    lines: DataFrame, ranches: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Add ``on_ranch``, the month key and the operation ``label`` from ``class`` to typed lines."""
    ranch_flags = ranches.select(
        F.col("member").alias("location"), F.lit(True).alias("on_ranch")
    )
    return skew_safe_join(lines, ranch_flags, ["location"]).withColumns(
        {
            "on_ranch": F.isnotnull("on_ranch"),
            "label": find_label("class", labels),
            "year_month_key": month_key("date_parsed"),
        }
    )


def with_split_status(labelled_lines: DataFrame, weights: DataFrame) -> DataFrame:
    """Add ``status``: either ``split`` or the first reason the line is excluded from allocation."""
    location_months = weights.select(
        *LOCATION_MONTH_KEYS, F.lit(True).alias("_has_weights")
    ).distinct()
    month_range = location_months.agg(
        F.array(F.min("year_month_key"), F.max("year_month_key"))
    ).scalar()
    status = first_match(
        [
            (F.isnotnull("label"), "labelled"),
            (~F.col("on_ranch"), "other_location"),
            (F.isnull("year_month_key") | F.isnull("amount"), "bad_value"),
            (
                ~F.col("year_month_key").between(month_range[0], month_range[1]),
                "out_of_range",
            ),
            (F.isnull("_has_weights"), "no_weights"),
        ]
    ).otherwise("split")
    return (
        skew_safe_join(labelled_lines, location_months, LOCATION_MONTH_KEYS)
        .withColumn("status", status)
        .drop("_has_weights")
    )


def allocate_to_operations(labelled_lines: DataFrame, weights: DataFrame) -> DataFrame:
    """Return all original lines, plus split and offset rows for unlabelled ranch lines.

    An explicit label takes precedence and becomes the original line's ``operation_mode``.
    """
    shares = weights.withColumnsRenamed(
        {new: old for old, new in _HERD_COLUMN_MAPPING.items()}
    )
    needs_allocation = F.isnull("label") & F.col("on_ranch")
    source = F.concat("year_month_key", F.lit(_SOURCE_SUFFIX))
    return (
        allocate(
            labelled_lines, shares, LOCATION_MONTH_KEYS, ["line_id"], needs_allocation
        )
        .withColumn("operation_mode", F.coalesce("label", "target"))
        .withColumn("source", F.when(F.col("record_type") != ORIGINAL, source))
        .drop("label", "target", "on_ranch")
    )
