"""Select which response to use when a report slice was fetched more than once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.operators.joins import skew_safe_join
from tallyfold.operators.pages import HTTP_OK
from tallyfold.operators.report_tree import SLICE_KEYS, parse_reports
from tallyfold.operators.versions import get_latest_records
from tallyfold.workspace import materialize

PULL_ORDER = ["fetched_at", "pull_id"]


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the latest file per slice, ranking only metadata to avoid shuffling payloads."""
    file_metadata = files.select(*SLICE_KEYS, "fetched_at", "file_id")
    recency_window = Window.partitionBy(*SLICE_KEYS).orderBy(
        F.desc("fetched_at"), F.desc("file_id")
    )
    superseded = file_metadata.withColumn("rank", F.rank().over(recency_window)).filter(
        "rank > 1"
    )
    return files.join(materialize(superseded.select("file_id")), "file_id", "anti")


def get_latest_valid_pulls(pulls: DataFrame) -> DataFrame:
    """Return ``pull_id``, ``fetched_at`` and ``n_leaves`` of each slice's latest valid pull.

    The payload is not included.
    """
    valid_pulls = parse_reports(pulls.filter(F.col("http_status") == HTTP_OK)).filter(
        "sound"
    )
    return get_latest_records(
        valid_pulls.select(*SLICE_KEYS, *PULL_ORDER, "n_leaves"), SLICE_KEYS, PULL_ORDER
    )


def filter_pulls_newer_than_files(pulls: DataFrame, files: DataFrame) -> DataFrame:
    """Keep pulls fetched strictly after their slice's latest file, or whose slice has no file."""
    watermarks = files.groupBy(*SLICE_KEYS).agg(F.max("fetched_at").alias("_stored_at"))
    is_newer = F.isnull("_stored_at") | (F.col("fetched_at") > F.col("_stored_at"))
    return (
        skew_safe_join(pulls, watermarks, SLICE_KEYS)
        .filter(is_newer)
        .drop("_stored_at")
    )
