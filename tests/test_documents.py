"""Tests for fact and dimension tables and for merging changes into the current documents."""

import csv
from decimal import Decimal
from pathlib import Path

import pytest

from tallyfold.config import DEFAULTS
from tallyfold.errors import ConfigError
from tallyfold.operators.entities import flatten_structs
from tallyfold.plans.documents.dimensions import dimension_tables_load
from tallyfold.plans.documents.facts import transaction_facts_load
from tallyfold.sources.csv_tables import publish_csv
from tests.support.tables import (
    at,
    make_attempt,
    make_delivery,
    fingerprint_files,
    page,
    make_page_document,
    collect_sorted_rows,
)


def read_csv_rows(directory: str) -> list[dict]:
    rows = []
    for path in sorted(fingerprint_files(directory)):
        with open(path, newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def test_csv_round_trip_is_lossless(spark, out_dir):
    fragments = ["", " ", '"', ",", "\n", "\r", "\\", "\\N", "#", "é🐄", "\t", "\ufeff"]
    texts = [
        None,
        "x" * 100_000,
        *(a + b + c for a in fragments for b in fragments for c in fragments),
    ]
    df = spark.createDataFrame(
        [(text, n, at(n / 7), text) for n, text in enumerate(texts)],
        "first string, n int, time timestamp, last string",
    )
    assert collect_sorted_rows(publish_csv(df, out_dir)) == collect_sorted_rows(df)


def test_flattens_nested_structs_and_preserves_arrays(spark):
    nested_df = spark.createDataFrame(
        [(((1,), [2]),), (None,)], "a struct<`b.c`: struct<d: int>, e: array<int>>"
    )
    assert flatten_structs(nested_df).columns == ["a_b.c_d", "a_e"]
    assert collect_sorted_rows(flatten_structs(nested_df)) == [(None, None), (1, [2])]
    with pytest.raises(ConfigError, match="a_e"):
        flatten_structs(nested_df.selectExpr("*", "0 AS a_e"))


def test_fact_columns_are_configurable_per_entity(spark, make_tables, out_dir):
    lines = [
        {
            "id": "1",
            "amount": Decimal("2.50"),
            "detail": {"account_ref": {"value": "60"}},
        }
    ]
    documents = [
        make_delivery(1, "7", 0, line=lines),
        make_delivery(2, "7", 0, line=lines, entity="Deposit"),
    ]
    deposit_config = {
        "account": "line",
        "columns": {"Key": "line_key", "Account": "acc_id"},
    }
    settings = DEFAULTS.override(
        fact_entities={**DEFAULTS.fact_entities, "Deposit": deposit_config}
    )
    facts_df = transaction_facts_load(
        spark, make_tables(txn_documents=documents), out_dir, settings
    )
    assert read_csv_rows(f"{out_dir}/facts/entity=Deposit") == [
        {"Key": "D-AA7-1", "Account": "AA60"}
    ]
    assert read_csv_rows(f"{out_dir}/facts/entity=Bill")[0]["amount"] == "2.50"
    assert collect_sorted_rows(facts_df, "transaction_id", "Key") == [
        (None, "D-AA7-1"),
        ("B-AA7-1", None),
    ]


def test_dimension_export_matches_published_tables(spark, make_tables, out_dir):
    rows = [
        {
            "company": "AA",
            "entity": entity,
            "extracted_at": at(0),
            "id": "1",
            "name": ' a,\n"b"',
        }
        for entity in ("Vendor", "Item")
    ]
    dimension_tables_load(spark, make_tables(dimension_snapshots=rows), out_dir)
    assert read_csv_rows(f"{out_dir}/dimensions") == read_csv_rows(
        f"{out_dir}/dimensions_export"
    )
    assert [
        row["name"] for row in read_csv_rows(f"{out_dir}/dimensions/entity=Item")
    ] == [' a,\n"b"']


def stop(*_):
    raise InterruptedError("the run is stopped here")
