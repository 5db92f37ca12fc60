"""Operators for dimensions loaded as periodic full snapshots.

Windows are partitioned by company and entity, or by object. Partition size is bounded by the
number of extractions, regardless of how many objects a snapshot contains.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.functions.columns import alias_columns
from tallyfold.functions.dates import utc_day
from tallyfold.operators.joins import skew_safe_join

DIMENSION_KEYS = ["company", "entity"]
SNAPSHOT_KEYS = [*DIMENSION_KEYS, "extracted_at"]
OBJECT_KEYS = [*DIMENSION_KEYS, "id"]


def get_latest_snapshots(snapshots: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return the objects in the latest snapshot per company and entity, up to UTC date ``as_of``.

    Each snapshot fully replaces the previous one, so objects found only in older ones are dropped.
    """
    return filter_to_latest_snapshots(snapshots, as_of).dropDuplicates(OBJECT_KEYS)


def filter_to_latest_snapshots(rows: DataFrame, as_of: date | None = None) -> DataFrame:
    """Filter object or file rows to the snapshots that :func:`get_latest_snapshots` selects."""
    if as_of:
        rows = rows.filter(utc_day("extracted_at") <= as_of)
    latest_keys = rows.groupBy(*DIMENSION_KEYS).agg(
        F.max("extracted_at").alias("extracted_at")
    )
    return skew_safe_join(rows, latest_keys, SNAPSHOT_KEYS, "semi")


def with_snapshot_in_force(
    rows: DataFrame, snapshots: DataFrame, day: Column
) -> DataFrame:
    """Add the ``extracted_at`` of the company's latest snapshot on or before ``day``, or null.

    ``snapshots`` must contain a single entity. Their timestamps are collected into one array per
    company, with at most one element per calendar day, so the as-of join does not fan out.
    """
    timelines = (
        snapshots.groupBy("company", utc_day("extracted_at").alias("day"))
        .agg(F.max("extracted_at").alias("extracted_at"))
        .groupBy("company")
        .agg(F.collect_list(F.struct("day", "extracted_at")).alias("_timeline"))
    )
    effective_snapshot = F.array_max(
        F.filter("_timeline", lambda snapshot: snapshot["day"] <= day)
    )
    return (
        skew_safe_join(rows, timelines, ["company"])
        .withColumn("extracted_at", effective_snapshot["extracted_at"])
        .drop("_timeline")
    )


def build_state_history(
    snapshots: DataFrame, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history of ``tracked_columns``.

    Returns one row per object and run of consecutive snapshots in which it is unchanged. Adds
    ``valid_from``, ``valid_to`` (the next snapshot's timestamp), ``n_snapshots`` and ``ended_by``
    (``changed``, ``removed``, or null for the current version).
    """
    snapshot_window = Window.partitionBy(*DIMENSION_KEYS).orderBy("extracted_at")
    timeline = (
        snapshots.select(*SNAPSHOT_KEYS)
        .distinct()
        .withColumn("next_snapshot", F.lead("extracted_at").over(snapshot_window))
    )
    object_states = skew_safe_join(
        snapshots.select(*OBJECT_KEYS, "extracted_at", *tracked_columns),
        timeline,
        SNAPSHOT_KEYS,
    )

    object_window = Window.partitionBy(*OBJECT_KEYS).orderBy("extracted_at")
    continues_run = (
        F.lag("next_snapshot").over(object_window) == F.col("extracted_at")
    ) & (
        F.lag(F.struct(*tracked_columns)).over(object_window)
        == F.struct(*tracked_columns)
    )
    in_next_snapshot = F.lead("extracted_at").over(object_window) == F.col(
        "next_snapshot"
    )
    end_reason = F.when(in_next_snapshot, "changed").when(
        F.isnotnull("next_snapshot"), "removed"
    )
    return (
        object_states.distinct()
        .withColumns(
            {"starts_run": ~continues_run.eqNullSafe(True), "ending": end_reason}
        )
        .withColumn("run", F.count_if("starts_run").over(object_window))
        .groupBy(*OBJECT_KEYS, "run", *tracked_columns)
        .agg(
            *alias_columns(
                valid_from=F.min("extracted_at"),
                valid_to=F.max_by("next_snapshot", "extracted_at"),
                ended_by=F.max_by("ending", "extracted_at"),
                n_snapshots=F.count("*").cast("int"),
            )
        )
        .drop("run")
    )
