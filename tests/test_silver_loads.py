"""Tests for the read and write scope of silver loads. Corrupt files are synthetic."""

from datetime import date
from pathlib import Path

import pytest

from tallyfold.config import DEFAULTS
from tallyfold.errors import ConfigError
from tallyfold.operators.periods import (
    calendar_periods,
    custom_periods,
    get_quarters_in_scope,
)
from tallyfold.plans.reports import silver
from tallyfold.plans.reports.guarded import guarded_silver_refresh
from tallyfold.sources.bronze import ReportStore
from tallyfold.sources.silver import PostingTable
from tests.support.tables import (
    company,
    make_ledger_line,
    make_report_pull,
    make_sales_report,
)

CROSS_FISCAL_YEAR_REPORT = make_sales_report(
    ("2024-10-31", "1"), ("2024-11-01", "2"), ("Beginning Balance", "")
)
PL_ONLY_SETTINGS = DEFAULTS.override(report_datasets=["pl"])


@pytest.fixture
def bronze(tmp_path) -> ReportStore:
    """Create a bronze directory that simulates the output of an external program."""
    contents = {
        "pl/0042/2024_10.json": CROSS_FISCAL_YEAR_REPORT,
        "pl/0042/2025_1.json": "",
        "pl/0042/2030_1.json": "out of scope",
        "pl/B R+K/2025_1.json": make_sales_report(("2025-01-15", "4")),
        "pl/OFF/2025_1.json": "not connected",
    }
    for relative_path, content in contents.items():
        (tmp_path / "raw" / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "raw" / relative_path).write_text(content)
    return ReportStore(str(tmp_path / "raw"))


def make_refresh_config(
    root: Path, companies: list[str] | None = None, **write_options
) -> dict:
    folders = {
        "root": str(root),
        "bronze": {"pl": "raw/pl", "gl": "raw/gl"},
        "silver": {"pl": "flat/pl", "gl": "flat/gl"},
    }
    write_options = {"format": "parquet", "mode": "overwrite"} | write_options
    return {
        "companies": companies,
        "fiscal_years": [2025],
        "folders": folders,
        "write": write_options,
    }


@pytest.fixture
def data_dir(make_tables) -> str:
    return make_tables(
        companies=[
            company("0042", "USD"),
            company("B R+K"),
            company("OFF", connected=False),
        ],
        ledger_lines=[
            make_ledger_line(1, "2024-03-01", "10", corp="0042"),
            make_ledger_line(2, "2025-03-01", "20", corp="0042"),
            make_ledger_line(3, "2025-03-01", "40", corp="B R+K"),
            make_ledger_line(4, "2026-03-01", "80", corp="0042"),
        ],
    )


def test_noncontiguous_fiscal_years_each_include_first_overlapping_quarter():
    quarters = get_quarters_in_scope([2023, 2025], 11, as_of=date(2025, 5, 15))
    assert [f"{quarter_start:%y-%m}" for quarter_start in quarters] == [
        *("22-10", "23-01", "23-04", "23-07", "23-10"),
        *("24-10", "25-01", "25-04"),
    ]
    assert (
        len(get_quarters_in_scope([2025], 10))
        == len(get_quarters_in_scope([2025], 1))
        == 4
    )


@pytest.mark.parametrize("choice", [{"file_format": "csv"}, {"mode": "replace"}])
def test_rejects_unsupported_file_format_or_write_mode(choice):
    with pytest.raises(ConfigError, match="cannot write silver"):
        PostingTable("silver", **choice)


def test_refresh_reports_all_missing_config_keys_before_reading(spark):
    config = {
        "companies": None,
        "folders": {"root": "x", "bronze": {"pl": "pl"}, "silver": None},
    }
    with pytest.raises(ConfigError) as exc_info:
        silver.silver_refresh_run(spark, "no such folder", config)
    assert str(exc_info.value).partition(": ")[2].split(", ") == [
        *(
            "fiscal_years",
            "folders.bronze.gl",
            "folders.silver.gl",
            "folders.silver.pl",
        ),
        *("write.format", "write.mode"),
    ]


def make_company_rows(spark, n_companies: int):
    return spark.range(n_companies).selectExpr(
        "concat('B R+K/', id) AS corp",
        "2025 AS fiscal_year",
        "'1' AS amount",
        "'x' AS `a.b`",
    )
