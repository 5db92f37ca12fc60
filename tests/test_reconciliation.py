"""Tests for report reconciliation against hand-computed results. Corrupt files are synthetic."""

from datetime import date
from tallyfold.operators.report_silver import build_dedup_key
from tallyfold.plans.ingestion.planning import stale_report_slices
from tests.support.tables import (
    Q1,
    Q2,
    Q4,
    account,
    at,
    company,
    make_delivery,
    make_posting,
    report,
    make_report_file,
    make_report_pull,
    collect_sorted_rows,
    section,
)

OPENING_BALANCE_LABEL = "Beginning Balance"


def make_ledger_file(
    file_id: int, start_date: date, *rows: tuple[str, str, str]
) -> dict:
    payload = report(
        ["Date", "Amount", "Balance"],
        account("1", *(make_posting(*row) for row in rows)),
    )
    return make_report_file(file_id, "AA", start_date, payload, dataset="gl")


def make_transaction_report(*rows: tuple[str, str, str]) -> str:
    postings = (
        make_posting("2025-01-15", {"value": txn_type, "id": txn_id}, amount)
        for txn_type, txn_id, amount in rows
    )
    return report(["Date", "Transaction Type", "Amount"], account("4", *postings))


def test_16_byte_dedup_key_distinguishes_near_duplicate_postings(spark):
    postings_df = spark.range(200_000).selectExpr(
        "string(id % 2) AS acc_full", "map('num', string(id div 4)) AS record"
    )
    key_counts_df = postings_df.groupBy(build_dedup_key().alias("twin")).count()
    assert collect_sorted_rows(
        key_counts_df.selectExpr("length(twin)", "count").distinct()
    ) == [(16, 2)]


def test_redated_document_marks_original_quarter_stale(spark, make_tables):
    versions = [
        make_delivery(1, "1", 1, txn_date="2024-12-31"),
        make_delivery(2, "1", 5, txn_date="2025"),
    ]
    data_dir = make_tables(
        txn_documents=versions,
        report_files=[
            make_report_file(1, "AA", Q4, None, fetched_at=at(2)),
            make_report_file(2, "AA", Q1, None, fetched_at=at(5)),
            make_report_file(3, "AA", Q2, None),
        ],
    )
    assert collect_sorted_rows(stale_report_slices(spark, data_dir)) == [
        (1, "AA", "pl", Q4, at(2), 1, at(5))
    ]
