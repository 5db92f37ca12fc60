"""Tests for landing, recovering and scanning raw API responses. Corrupt data is synthetic."""

from datetime import date
from pathlib import Path

from tallyfold.plans.books import InputTables
from tallyfold.plans.documents.dimensions import snapshot_as_of
from tallyfold.plans.ingestion.pages import entity_page_scan
from tallyfold.plans.reports.silver import pl_silver_load
from tallyfold.sources.bronze import write_snapshots
from tests.support.tables import (
    at,
    company,
    fingerprint_files,
    page,
    make_page_document,
    make_report_pull,
    collect_sorted_rows,
    make_sales_report,
    make_snapshot_object,
)

OLD = make_sales_report(("2025-01-15", "1"))
NEW = " " + make_sales_report(("2025-01-15", "é")) + "\r\n"


def slice_file_path(out_dir: str, start_date: date) -> Path:
    return Path(
        f"{out_dir}/bronze/reports/pl/company=AA/year={start_date:%Y/month=%m}/raw.json"
    )


def test_snapshot_as_of_returns_single_complete_snapshot(spark, make_tables, out_dir):
    snapshot_entries = [(0, "gone"), (0, "kept"), (44.999, "kept"), (45, "new")]
    rows = [
        {"company": "007", "entity": "Item", "extracted_at": at(day), "id": object_id}
        for day, object_id in snapshot_entries
    ]
    input_tables = InputTables(spark, make_tables(dimension_snapshots=rows))
    write_snapshots(input_tables.table("dimension_snapshots"), out_dir)
    result_df = snapshot_as_of(spark, "unused", date(2026, 2, 14), bronze_dir=out_dir)
    assert collect_sorted_rows(result_df, "company", "id", "extracted_at") == [
        ("007", "kept", at(44.999))
    ]


def test_snapshot_as_of_reads_only_effective_partitions(spark, make_tables, out_dir):
    codes = ["", "0042", "B R+K", "_a/b=%2F:é"]
    rows = [
        make_snapshot_object(
            "Item", object_id, day, company=code, parent_ref={"value": "top"}
        )
        for code in codes
        for day, object_id in [(0, "old"), (9.000001, "kept"), (50, "new")]
    ]
    snapshots_df = InputTables(spark, make_tables(dimension_snapshots=rows)).table(
        "dimension_snapshots"
    )
    write_snapshots(snapshots_df, out_dir)
    write_snapshots(snapshots_df.filter("company = '0042'").drop("parent_ref"), out_dir)
    assert len(fingerprint_files(out_dir)) == len(rows)
    for path in fingerprint_files(out_dir):
        if "extracted_at=2026-01-10" not in path:
            # Corrupt the partitions that should be pruned so that reading them fails.
            Path(path).write_text("not Parquet")

    result_df = snapshot_as_of(spark, "unused", date(2026, 2, 14), bronze_dir=out_dir)
    assert collect_sorted_rows(
        result_df, "company", "id", "extracted_at", "parent_id"
    ) == [
        (code, "kept", at(9.000001), None if code == "0042" else "top")
        for code in codes
    ]
