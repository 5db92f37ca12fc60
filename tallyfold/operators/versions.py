"""Select the current version of each document and build its version history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.operators.ordering import with_sequence_columns

# Source ids are unique only within a company and entity.
DOCUMENT_KEYS = ["company", "entity", "id"]
LAST_UPDATED_COLUMN = "meta_data.last_updated_time"


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest rows per key, ranked by ``order_by``. Ties are kept; nulls rank oldest.

    Spark also applies the window group limit before the shuffle, so for a key with many versions
    only the latest rows from each input task are shuffled.
    """
    recency_window = Window.partitionBy(*keys).orderBy(
        *(F.desc_nulls_last(name) for name in order_by)
    )
    return (
        df.withColumn("_rank", F.rank().over(recency_window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def current_documents(deliveries: DataFrame) -> DataFrame:
    """Return each document's most recently updated version, breaking ties by latest delivery."""
    return get_latest_records(
        deliveries, DOCUMENT_KEYS, [LAST_UPDATED_COLUMN, "delivery_id"]
    )


def build_version_history(
    deliveries: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    """Return one row per distinct document version, sequenced by update time (``valid_from``).

    Includes ``value_columns``, plus ``position``, ``previous`` and ``next`` from
    :func:`with_sequence_columns`.
    """
    df = deliveries.select(
        *DOCUMENT_KEYS,
        "delivery_id",
        F.col(LAST_UPDATED_COLUMN).alias("valid_from"),
        *value_columns
    )
    versions = get_latest_records(df, [*DOCUMENT_KEYS, "valid_from"], ["delivery_id"])
    return with_sequence_columns(versions, DOCUMENT_KEYS, "valid_from", value_columns)
