"""Detect deleted or moved documents by comparing against full pulls of a date window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.columns import alias_columns, first_match
from tallyfold.functions.dates import parse_date
from tallyfold.operators.joins import skew_safe_join
from tallyfold.operators.pages import compute_pull_progress
from tallyfold.operators.versions import DOCUMENT_KEYS, get_latest_records

# A window is the half-open date range [window_start, window_end).
WINDOW_KEYS = ["company", "entity", "window_start", "window_end"]
WINDOW_PULL_KEYS = [*WINDOW_KEYS, "pulled_at"]
PAGE_ORDER = ["fetched_at", "page_id"]


def get_latest_readable_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return the latest readable response for each pull and page number."""
    readable_pages = parsed_pages.filter(F.isnull("problem") & (F.col("page_no") >= 1))
    return get_latest_records(
        readable_pages, [*WINDOW_PULL_KEYS, "page_no"], PAGE_ORDER
    )


def find_missing_documents(
    documents: DataFrame, pages: DataFrame, pulled_ids: DataFrame
) -> DataFrame:
    """Return documents missing from the latest complete pull that covers their date.

    Adds that pull's window and timestamp, and a ``status``: ``moved`` if the document appears in
    any pull at least as recent, ``uncertain`` if the pull contains a document with a null id, and
    ``deleted`` otherwise.

    Args:
        documents: One row per document, with ``txn_date`` and ``extracted_at``.
        pages: The parsed pages.
        pulled_ids: The ``id`` of every document in those pages, with its page's columns.
    """
    covered_documents = _join_latest_covering_pull(
        documents, compute_pull_progress(pages, WINDOW_PULL_KEYS).filter("complete")
    )
    returned_ids = pulled_ids.join(
        get_latest_readable_pages(pages).select("page_id"), "page_id", "semi"
    )
    last_seen = pulled_ids.groupBy(*DOCUMENT_KEYS).agg(
        F.max("pulled_at").alias("last_seen")
    )
    null_id_counts = (
        returned_ids.filter(F.isnull("id")).groupBy(*WINDOW_PULL_KEYS).count()
    )
    present_keys = returned_ids.select(*WINDOW_PULL_KEYS, "id").distinct()
    missing_documents = covered_documents.join(
        present_keys, present_keys.columns, "anti"
    )
    status = first_match(
        [
            (F.col("last_seen") >= F.col("pulled_at"), "moved"),
            (F.isnotnull("count"), "uncertain"),
        ]
    ).otherwise("deleted")
    enriched = skew_safe_join(
        missing_documents.join(last_seen, DOCUMENT_KEYS, "left"),
        null_id_counts,
        WINDOW_PULL_KEYS,
    )
    return enriched.select(*covered_documents.columns, status.alias("status"))


def _join_latest_covering_pull(documents: DataFrame, pulls: DataFrame) -> DataFrame:
    """Join each document to the latest pull that covers its date and ran after its extraction.

    The join key includes the month to limit fan-out. Ties are broken by the latest window start,
    then the narrowest window.
    """
    start = F.col("window_start")
    end = F.col("window_end")
    txn_date = parse_date("txn_date")
    months = F.sequence(F.trunc(start, "month"), end - 1, F.expr("INTERVAL 1 MONTH"))
    pulls_by_month = pulls.filter(start < end).select(
        *WINDOW_PULL_KEYS, F.explode(months).alias("month")
    )
    documents_by_month = documents.withColumn("month", F.trunc(txn_date, "month"))
    sort_key = F.struct(
        "pulled_at", start, *alias_columns(narrowness=F.datediff(start, end)), end
    )
    return (
        skew_safe_join(
            documents_by_month, pulls_by_month, ["company", "entity", "month"], "inner"
        )
        .filter(
            (start <= txn_date)
            & (txn_date < end)
            & (F.col("pulled_at") > F.col("extracted_at"))
        )
        .groupBy(*documents.columns)
        .agg(F.max(sort_key).alias("pull"))
        .select(
            *documents.columns, "pull.window_start", "pull.window_end", "pull.pulled_at"
        )
    )
