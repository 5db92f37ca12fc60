"""Tests for schema enforcement, mapping validation, account rules and approximate statistics."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date

import pytest

from tallyfold.config import DEFAULTS
from tallyfold.errors import ConfigError, DataError
from tallyfold.plans.ledger import mappings, quality
from tallyfold.sql_specs import build_sql_spec
from tests.support.comparison import run_duckdb_query
from tests.support.tables import company, make_ledger_line, member, collect_sorted_rows


def test_valid_lines_are_cast_and_invalid_lines_are_quarantined_raw(
    spark, make_tables, out_dir
):
    invalid_line = make_ledger_line(2, "", "n/a", transaction_type_id="x")
    data_dir = make_tables(
        ledger_lines=[make_ledger_line(1, "2024-11-1", "7"), invalid_line, invalid_line]
    )
    quality.ledger_contract_enforcement(spark, data_dir, out_dir)
    typed_df = spark.read.parquet(f"{out_dir}/typed_ledger")
    assert collect_sorted_rows(typed_df, "date", "amount", "fiscal_year") == [
        (date(2024, 11, 1), 7, 2025)
    ]
    violations = ["amount:type", "date:missing", "transaction_type_id:type"]
    quarantine_df = spark.read.parquet(f"{out_dir}/quarantine/ledger")
    assert collect_sorted_rows(quarantine_df, "amount", "violations") == [
        ("n/a", violations)
    ]
    counts_df = spark.read.parquet(f"{out_dir}/violation_counts")
    assert collect_sorted_rows(counts_df) == [
        (*violation.split(":"), 1) for violation in violations
    ]


def test_missing_column_or_unknown_type_raises_config_error(spark, make_tables):
    data_dir = make_tables()
    with pytest.raises(ConfigError, match="absent columns: posted_on"):
        quality.fiscal_year_assign(spark, data_dir, date_column="posted_on")
    invalid_contracts = {
        "tax": {"tax": {"type": "amount"}},
        "roman": {"num": {"type": "roman"}},
    }
    for message, contract in invalid_contracts.items():
        settings = DEFAULTS.override(ledger_contract=contract)
        with pytest.raises(ConfigError, match=message):
            quality.ledger_contract_enforcement(spark, data_dir, settings=settings)


def test_mapping_findings_are_written_and_raise_in_strict_mode(
    spark, make_tables, out_dir
):
    data_dir = make_tables(
        companies=[company("AA")],
        contract_members=[member("workspace", name, "AA") for name in ("CA", "USA")],
        ledger_lines=[
            make_ledger_line(1, "2024", "7"),
            make_ledger_line(2, "2025", "7"),
        ],
    )
    with pytest.raises(DataError, match="1 problems: multiple_groups 'AA'"):
        settings = DEFAULTS.override(required_groups={})
        mappings.contract_preflight(
            spark, data_dir, out_dir, strict=True, settings=settings
        )
    assert spark.read.parquet(f"{out_dir}/mapping_findings").count() == 1
    mappings.contract_group_totals(spark, data_dir, out_dir)
    assert collect_sorted_rows(spark.read.parquet(f"{out_dir}/mapping_gaps")) == [
        ("commodity", None, "Unmapped", 2),
        ("location", "North", "Unmapped", 2),
        ("workspace", "AA", "Conflict", 2),
    ]


def test_column_profiles_match_python_reference(spark, given_tables):
    lines = run_duckdb_query(given_tables, build_sql_spec("typed_lines")).to_pylist()
    year_by_line_id = {line["line_id"]: line["fiscal_year"] for line in lines}
    grouped_values = defaultdict(list)
    for row in run_duckdb_query(given_tables, "FROM ledger_lines").to_pylist():
        year = year_by_line_id[row.pop("line_id")]
        for column_name, value in row.items():
            grouped_values[year, column_name].append(value)

    profiles = collect_sorted_rows(quality.ledger_column_profile(spark, given_tables))
    assert {profile[:2] for profile in profiles} == grouped_values.keys()
    for year, column_name, *exact_stats, approx_distinct in profiles:
        values = grouped_values[year, column_name]
        distinct_values = set(values) - {None}
        max_length = max(map(len, distinct_values), default=None)
        assert exact_stats == [
            len(values),
            values.count(None),
            values.count(""),
            max_length,
        ]
        assert approx_distinct == pytest.approx(len(distinct_values), rel=0.03)


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(
    spark, make_tables
):
    amounts_by_corp = {
        "many": [n * 7919 % 50_021 for n in range(50_000)],
        "huge": [10**16 - n for n in range(1, 8)],
        "one": [0],
    }
    corp_amount_pairs = [
        (corp, amount)
        for corp, amounts in amounts_by_corp.items()
        for amount in amounts
    ]
    lines = [
        make_ledger_line(n, "2024", str(amount * (-1) ** n), corp=corp)
        for n, (corp, amount) in enumerate(corp_amount_pairs)
    ]
    data_dir = make_tables(
        ledger_lines=[*lines, *lines[:9], make_ledger_line(-1, "bad", "1", corp="one")]
    )

    results = collect_sorted_rows(quality.amount_quantiles(spark, data_dir))
    assert len(results) == len(amounts_by_corp)
    for corp, category, n_lines, max_amount, *estimates in results:
        sorted_amounts = sorted(amounts_by_corp[corp])
        assert (category, n_lines, max_amount) == (
            "Unclassified",
            len(sorted_amounts),
            sorted_amounts[-1],
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in sorted_amounts
            assert bisect_left(sorted_amounts, estimate) < math.ceil(
                (quantile + 0.002) * n_lines
            )
            assert bisect_right(sorted_amounts, estimate) >= math.floor(
                (quantile - 0.002) * n_lines
            )
