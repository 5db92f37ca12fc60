"""Tests that allocations are exact to the cent and traceable to their source."""

import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from tallyfold.plans.books import InputTables
from tallyfold.sources.tables import publish_table_staged
from tests.support.tables import (
    fingerprint_files,
    make_herd_count,
    make_ledger_line,
    member,
    collect_sorted_rows,
    write_tables,
)


def reference_allocation(
    amount: Decimal, weights: dict[str, Decimal]
) -> dict[str, Decimal]:
    cents = int(abs(amount) * 100)
    total_weight = sum(map(Fraction, weights.values()))
    exact_shares = {
        target: cents * Fraction(weight) / total_weight
        for target, weight in weights.items()
    }
    by_remainder = sorted(
        exact_shares, key=lambda target: (-(exact_shares[target] % 1), target)
    )
    round_up_targets = by_remainder[: cents - sum(map(int, exact_shares.values()))]
    return {
        target: Decimal(int(share) + (target in round_up_targets))
        .scaleb(-2)
        .copy_sign(amount)
        for target, share in exact_shares.items()
    }


@pytest.fixture(scope="module")
def books(spark, tmp_path_factory) -> InputTables:
    data_dir = write_tables(
        tmp_path_factory.mktemp("ranch"),
        contract_members=[member("ranch", "split", "North")] * 2,
        herd_inventory=[
            make_herd_count(1, 1, "Feedlot", "30"),
            make_herd_count(2, 1, "Cow/Calf", "10"),
            make_herd_count(3, 3, "Feedlot", "1"),
            make_herd_count(4, 3, "Cow/Calf", "1"),
        ],
        ledger_lines=[
            *[make_ledger_line(1, "2025-01-05", "100", memo_description="hay")] * 2,
            make_ledger_line(2, "2025-01-05", "7", **{"class": "FEEDLOT east"}),
            make_ledger_line(3, "2025-03-05", "-.01", **{"class": "Feedlots"}),
            make_ledger_line(4, "2025-02-05", "7"),
            make_ledger_line(5, "2025-01-05", "7", location="South"),
        ],
    )
    return InputTables(spark, data_dir)


def test_staged_publish_preserves_table_on_failure_and_overwrites_on_success(
    spark, out_dir
):
    def publish(*rows: tuple) -> list[tuple]:
        validated_amount = F.when(F.col("amount") > 0, F.col("amount")).otherwise(
            F.raise_error("lost")
        )
        df = spark.createDataFrame(rows, "amount int, year int").withColumn(
            "amount", validated_amount
        )
        return collect_sorted_rows(publish_table_staged(df, out_dir, ["year"]))

    assert publish((1, 2024), (2, 2025), (3, None)) == [(1, 2024), (2, 2025), (3, None)]
    fingerprints_before = fingerprint_files(out_dir)
    with pytest.raises(Exception, match="lost"):
        publish((4, 2024), (0, 2025))
    assert fingerprints_before.items() <= fingerprint_files(out_dir).items()
    assert collect_sorted_rows(spark.read.parquet(out_dir)) == [
        (1, 2024),
        (2, 2025),
        (3, None),
    ]
    assert (
        publish((5, 2025))
        == collect_sorted_rows(spark.read.parquet(out_dir))
        == [(5, 2025)]
    )
    assert publish() == []
