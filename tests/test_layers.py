"""Tests for jobs that load data from one layer to the next, including reruns on changed input."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tallyfold.operators.report_leaves import report_cell_lists
from tallyfold.plans.ingestion.windows import (
    deleted_document_detection,
    window_pull_rebuild,
)
from tallyfold.plans.reports.columns import company_column_synonyms
from tests.support.tables import (
    Q1,
    Q2,
    Q4,
    account,
    at,
    company,
    make_delivery,
    fingerprint_files,
    make_herd_count,
    member,
    page,
    make_page_document,
    make_posting,
    report,
    make_report_file,
    collect_sorted_rows,
    make_sales_report,
    make_window_page,
)


def test_company_override_maps_division_to_location(spark, make_tables):
    posting = make_posting({"value": "D", "id": "7"}, "", "1")
    payload = report(["Division", "Farm", "Num"], account("4", posting))
    entries = [
        (None, "class", "division", 1),
        (None, "doc_number", "num", 1),
        ("BB", "location", "num", None),
        ("BB", "location", "farm", 1),
        ("BB", "location", "division", 2),
        ("BB", "class", None, 1),
    ]
    columns = ("synonym_id", "company", "concept", "column_name", "priority")
    data_dir = make_tables(
        report_files=[
            make_report_file(1, "AA", Q4, payload),
            make_report_file(2, "BB", Q4, payload),
        ],
        column_synonyms=[
            dict(zip(columns, (n, *entry))) for n, entry in enumerate(entries)
        ],
    )
    assert collect_sorted_rows(company_column_synonyms(spark, data_dir)) == [
        (1, "0.0", "AA", "1", "num", None, None, None, "D", "7", "division"),
        (2, "0.0", "BB", "1", "num", "D", "7", "division", None, None, None),
    ]


def make_synonym_rows(*entries: tuple) -> list[dict]:
    columns = ("synonym_id", "company", "concept", "column_name")
    return [dict(zip(columns, (n, *entry))) for n, entry in enumerate(entries)]


def test_posting_cells_are_pruned_to_company_synonyms(spark, make_tables, monkeypatch):
    def capture_cell_lists(*args, **kwargs):
        captured_dfs.append(report_cell_lists(*args, **kwargs))
        return captured_dfs[-1]

    captured_dfs = []
    monkeypatch.setattr(
        "tallyfold.plans.reports.columns.report_cell_lists", capture_cell_lists
    )
    payload = report(
        ["Date", "Division", "Farm"], account("4", make_posting("2025", "D", "F"))
    )
    data_dir = make_tables(
        report_files=[
            make_report_file(1, "AA", Q4, payload),
            make_report_file(2, "BB", Q4, payload),
        ],
        column_synonyms=make_synonym_rows(
            (None, "location", "site"),
            (None, "location", "farm"),
            ("BB", "location", "division"),
        ),
    )
    assert collect_sorted_rows(
        company_column_synonyms(spark, data_dir), "location"
    ) == [("D",), ("F",)]
    assert collect_sorted_rows(
        captured_dfs[0], "company", "synonyms.location", "record.column_name"
    ) == [
        ("AA", ["farm"], ["farm"]),
        ("BB", ["division"], ["division"]),
    ]


def test_synonym_precedence_holds_with_malformed_names_cells_and_files(
    spark, make_tables
):
    # The malformed cells and files are synthetic test data.
    postings = [
        make_posting(
            "1", {"value": "old", "id": "7"}, {"value": "new", "id": 0}, "x", "2"
        ),
        make_posting("1", "old", {"value": None, "id": "8"}, {"id": "9"}, ""),
        make_posting({}, " "),
    ]
    payload = report(["#", "Farm", "Farm", "Corp", "Num"], account("4", *postings))
    null_company_file = make_report_file(2, None, Q4, make_sales_report(("2025", "1")))
    files = [
        make_report_file(1, "AA", Q4, payload),
        null_company_file,
        null_company_file,
    ]
    files += [
        make_report_file(3, "AA", Q1, None),
        make_report_file(4, "AA", Q2, make_sales_report()),
    ]
    data_dir = make_tables(report_files=files)
    assert (
        collect_sorted_rows(company_column_synonyms(spark, data_dir), "location")
        == [(None,)] * 5
    )

    entries = [(None, "doc_number", name) for name in (None, "Num", "num", "#", "num")]
    entries += [(None, "location", name) for name in ("acc_id", "farm", "corp")]
    make_tables(column_synonyms=make_synonym_rows(*entries, ("AA", "class", "farm")))
    assert collect_sorted_rows(company_column_synonyms(spark, data_dir)) == [
        (1, "0.0", "AA", "2", "num", "new", "7", "farm", "new", "7", "farm"),
        (1, "0.1", "AA", "1", "#", "AA", "9", "corp", None, None, None),
        (1, "0.2", "AA", None, None, " ", None, "farm", " ", None, "farm"),
        *[(2, "0.0", *[None] * 9)] * 2,
    ]


def test_window_is_fully_overwritten_only_by_newer_complete_pull(
    spark, make_tables, out_dir
):
    def rebuild(*pages: dict) -> list[tuple]:
        rebuilt_df = window_pull_rebuild(
            spark, make_tables(window_pages=list(pages)), out_dir
        )
        return collect_sorted_rows(rebuilt_df, "id", "page_id")

    a, b, c = (make_page_document(doc_id, 1) for doc_id in "abc")
    other_window_page = make_window_page(3, 10, c, window_end=date(2026, 2, 1))
    initial_rows = rebuild(
        make_window_page(1, 10, a),
        make_window_page(2, 10, b, page_no=2),
        other_window_page,
    )
    assert initial_rows == [("a", 1), ("b", 2), ("c", 3)]
    smaller_pull = make_window_page(4, 20, a)
    incomplete_pull = make_window_page(5, 30, b, max_results=1)
    assert rebuild(smaller_pull, incomplete_pull, make_window_page(6, 5, b)) == [
        ("a", 4),
        ("c", 3),
    ]
    contents = [
        Path(path).read_text()
        for path in sorted(fingerprint_files(f"{out_dir}/bronze/windows"))
    ]
    assert contents == [other_window_page["payload"], smaller_pull["payload"], ""]
    log_df = spark.read.parquet(f"{out_dir}/bronze/windows.log")
    outcomes = dict(collect_sorted_rows(log_df, "pulled_at", "outcome"))
    assert (outcomes[at(5)], outcomes[at(30)]) == ("superseded", "incomplete")


def test_rebuild_checkpoints_documents_as_raw_variants(spark, make_tables, out_dir):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    pages = [
        make_window_page(
            1, 10, make_page_document("a", 1, Line=[{"Id": "1", "Amount": 5}])
        )
    ]
    existing_files = fingerprint_files(checkpoint_dir)
    rebuilt_df = window_pull_rebuild(spark, make_tables(window_pages=pages), out_dir)
    assert collect_sorted_rows(rebuilt_df, "id", "n_lines") == [("a", 1)]

    schemas = [
        pq.ParquetFile(file_path).schema
        for file_path in fingerprint_files(checkpoint_dir)
        if file_path not in existing_files
    ]
    staged_columns = {column.path for schema in schemas for column in schema}
    assert {path for path in staged_columns if "." in path} == {
        "raw.metadata",
        "raw.value",
    }


def test_rebuild_keeps_latest_records_intact_with_duplicate_and_malformed_rows(
    spark, make_tables, out_dir
):
    # The malformed documents and pages are synthetic test data.
    line = {
        "Id": "1",
        "Amount": 2.005,
        "DetailType": "D",
        "D": {"ItemRef": {"value": "9"}},
    }
    latest_doc = make_page_document(
        "a", 2, TotalAmt=7, Line=[line, None], VendorRef={"value": "v"}
    )
    malformed_doc = make_page_document(
        "b", 1, MetaData=None, TxnDate=5, TotalAmt="7", DocNumber="", Line={}
    )
    invalid_id_docs = [make_page_document(None, 1), {"Id": 3}]
    first_page = make_window_page(
        1,
        10,
        make_page_document("a", 2),
        latest_doc,
        malformed_doc,
        *invalid_id_docs,
        None,
    )
    pages = [
        *(first_page, first_page),
        make_window_page(
            2, 20, make_page_document("a", 1), {"Id": "a"}, window_end=date(2026, 2, 1)
        ),
        make_window_page(3, 30, payload=None),
        make_window_page(4, 10, company="BB"),
    ]
    rebuilt_df = window_pull_rebuild(spark, make_tables(window_pages=pages), out_dir)
    assert collect_sorted_rows(rebuilt_df) == [
        ("AA", "Bill", "a", 1, at(10), at(2), None, "2026-01-15", 2026, 7, 2),
        ("AA", "Bill", "b", 1, at(10), None, "", None, None, None, 0),
    ]
    silver_df = spark.read.parquet(f"{out_dir}/silver/window_documents").filter(
        "id = 'a'"
    )
    assert collect_sorted_rows(
        silver_df, "vendor_ref.value", "line.amount", "line.detail.item_ref"
    ) == [("v", [Decimal("2.01"), None], [{"value": "9"}, None])]
    quarantine_df = spark.read.parquet(f"{out_dir}/quarantine/window_documents")
    assert collect_sorted_rows(quarantine_df, "page_id", "position", "reason") == [
        (1, 3, "no_id"),
        (1, 4, "no_id"),
    ]
    assert collect_sorted_rows(quarantine_df.filter("position = 4"), "original") == [
        ('{"Id":3}',)
    ]


def test_deletion_is_confirmed_only_by_newer_complete_pull(spark, make_tables):
    documents = [
        make_delivery(1, "kept", 0),
        make_delivery(2, "gone", 0, txn_date="2026-01-01"),
        make_delivery(3, "moved", 0),
        make_delivery(4, "newer", 0, extracted_at=at(20)),
        make_delivery(5, "outside", 0, txn_date="2026-04-01"),
        make_delivery(6, "unsure", 0, entity="Invoice"),
    ]
    pages = [
        make_window_page(1, 10, make_page_document("gone", 1)),
        make_window_page(2, 20, make_page_document("kept", 1)),
        make_window_page(3, 30, make_page_document("moved", 1), page_no=2),
        make_window_page(4, 20, make_page_document(None, 1), entity="Invoice"),
    ]
    data_dir = make_tables(txn_documents=documents, window_pages=pages)
    result_df = deleted_document_detection(spark, data_dir)
    assert collect_sorted_rows(result_df, "id", "pulled_at", "status") == [
        ("gone", at(20), "deleted"),
        ("moved", at(20), "moved"),
        ("unsure", at(20), "uncertain"),
    ]
