"""Tests for the command-line interface."""

import json
from datetime import date

import pytest

from tallyfold import cli
from tallyfold.errors import ConfigError
from tallyfold.registry import get_all_jobs
from tallyfold.sources.bronze import ReportStore
from tests.support.tables import company, collect_sorted_rows

JOBS = get_all_jobs()


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda _: spark)


def test_lists_and_describes_jobs(capsys):
    assert cli.main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    assert cli.main(["describe", "period_spine"]) == 0
    assert "as_of = 2026-05-15" in capsys.readouterr().out


def test_runs_job_with_options_and_settings_file(spark, make_tables, tmp_path, out_dir):
    (tmp_path / "settings.json").write_text(json.dumps({"fiscal_years": [2030]}))
    options = ["as_of=2030-01-01", f"settings=@{tmp_path}/settings.json"]
    data_dir = make_tables(companies=[company("AA")])
    assert (
        cli.main(["run", "period_spine", data_dir, *options, "--result", out_dir]) == 0
    )
    assert collect_sorted_rows(spark.read.parquet(out_dir), "path") == [
        ("AA/2029_10.json",),
        ("AA/2030_1.json",),
    ]


def test_data_and_config_errors_have_distinct_exit_codes(make_tables, capsys):
    assert cli.main(["run", "contract_preflight", make_tables(), "strict=true"]) == 1
    assert (
        cli.main(
            ["run", "period_spine", make_tables(), 'settings={"fiscal_yaers": []}']
        )
        == 2
    )
    assert "unknown settings: fiscal_yaers" in capsys.readouterr().err


def test_options_are_coerced_to_parameter_types():
    scan_options = cli.parse_options(
        JOBS["entity_page_scan"], ['months=["2026-01-01"]', "out_dir=007"]
    )
    assert scan_options == {"months": [date(2026, 1, 1)], "out_dir": "007"}
    load_options = cli.parse_options(
        JOBS["pl_silver_load"], ['store={"root": "raw"}', "strict=false"]
    )
    assert load_options == {"store": ReportStore("raw"), "strict": False}


@pytest.mark.parametrize(
    ("job", "options"),
    [
        ("period_spine", ["asof=2026-01-01"]),
        ("period_spine", ["as_of=soon"]),
        ("api_bronze_extraction", []),
    ],
)
def test_rejects_unknown_invalid_and_missing_options(job, options):
    with pytest.raises(ConfigError):
        cli.parse_options(JOBS[job], options)
