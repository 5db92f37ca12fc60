"""Tests for the date, amount, label and folder name column functions."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyfold.errors import ConfigError
from tallyfold.functions import dates, money, text
from tallyfold.functions.columns import fingerprint, evaluate_once
from tallyfold.functions.paths import folder_name
from tallyfold.functions.variants import Json, parse_json_document


@pytest.fixture
def check(spark):
    def assert_results(column_func, expected: dict):
        input_df = spark.createDataFrame(
            [(value,) for value in expected], "value string"
        )
        results = input_df.select("value", column_func(F.col("value"))).toArrow()
        assert (
            dict(zip(*(column.to_pylist() for column in results.columns))) == expected
        )

    return assert_results


def test_parse_date_is_lenient_but_rejects_ambiguous_or_invalid_input(check):
    valid_cases = {
        "2023-1-5": date(2023, 1, 5),
        " 2023-11 ": date(2023, 11, 1),
        "2023": date(2023, 1, 1),
        "2024-02-29T08:30": date(2024, 2, 29),
        "2024-02-29 any\ntext": date(2024, 2, 29),
    }
    invalid_inputs = [
        "11/01/2023",
        "20231101",
        "2023-02-30",
        "2023-11 x",
        "+2023",
        "\t2023",
        "0000",
        "",
        None,
    ]
    check(dates.parse_date, valid_cases | dict.fromkeys(invalid_inputs))


@pytest.mark.parametrize(
    ("start_month", "years"),
    [(11, (2024, 2025, 2025)), (10, (2025,) * 3), (1, (2024, 2024, 2025))],
)
def test_fiscal_year_is_labeled_by_end_year(check, start_month, years):
    expected = dict(zip(["2024-10-31", "2024-11-01", "2025-01-01"], years))
    check(lambda date_col: dates.fiscal_year(date_col, start_month), expected)


@pytest.mark.parametrize("start_month", [0, 13, "11"])
def test_rejects_invalid_fiscal_start_month(start_month):
    with pytest.raises(ConfigError):
        dates.fiscal_month_offset(start_month)


def test_timestamps_require_offset_and_convert_to_utc_dates(check):
    timestamp = datetime(2026, 1, 1, 23, 30, tzinfo=UTC)
    inputs = [
        "2026-01-01T23:30:00Z",
        "2026-01-02T05:00:00.000+05:30",
        "2026-01-01T17:30-06:00",
    ]
    check(
        dates.parse_instant,
        dict.fromkeys(inputs, timestamp) | {"2026-01-01T23:30:00": None},
    )
    expected_dates = {
        inputs[1]: date(2026, 1, 1),
        "1969-12-31T23:59:59.5Z": date(1969, 12, 31),
    }
    check(lambda value: dates.utc_day(dates.parse_instant(value)), expected_dates)


def test_parse_amount_requires_plain_numbers_and_rounds_half_away_from_zero(check):
    valid_cases = {
        "700": "700",
        "-.50": "-0.5",
        " 10.005 ": "10.01",
        "-10.005": "-10.01",
        "0.004": "0",
    }
    valid_cases["9999999999999999.99"] = "9999999999999999.99"
    valid_cases["1." + "4" * 50] = "1.44"
    invalid_inputs = [
        "1,234.50",
        "(45.00)",
        "$80",
        "1e3",
        ".",
        "-",
        "",
        None,
        "1" + "0" * 16,
        "٣",
    ]
    check(
        money.parse_amount,
        {key: Decimal(value) for key, value in valid_cases.items()}
        | dict.fromkeys(invalid_inputs),
    )


def test_find_label_returns_leftmost_whole_word_match(check):
    matches = {
        "FEEDLOT east": "Feedlot",
        "a:cow/calf": "Cow/Calf",
        "Cow/Calf to Feedlot": "Cow/Calf",
    }
    matches["Feedlots, then feedlot"] = "Feedlot"
    non_matches = [
        "Feedlots",
        "Préfeedlot",
        "feedlot_old",
        "Feedlot2",
        "Cow / Calf",
        "",
        None,
    ]
    check(
        lambda value: text.find_label(value, ["Feedlot", "Cow/Calf"]),
        matches | dict.fromkeys(non_matches),
    )


def test_account_number_requires_trailing_space(check):
    expected = {
        "0410 Wheat": 410,
        "410": None,
        "410-1 a": None,
        " 4 a": None,
        "9" * 19 + " a": None,
    }
    check(text.account_number, expected)


def test_parse_json_document_requires_exactly_one_value(check):
    invalid_inputs = ["", None, "{", "{} x", "{}{}", "{}]", "{},1", '{},1] "']
    expected = dict.fromkeys(["{}", " [1]\n", "null"], True) | dict.fromkeys(
        invalid_inputs, False
    )
    check(lambda value: F.isnotnull(parse_json_document(value)), expected)


def test_parses_large_string_but_raises_above_variant_size_limit(spark):
    def get_parsed_length(size_mib: int) -> int:
        size_df = spark.range(size_mib << 20, (size_mib << 20) + 1, numPartitions=1)
        json_string = F.concat(
            F.lit('"'), F.repeat(F.lit("x"), F.col("id").cast("int")), F.lit('"')
        )
        json_df = size_df.select(evaluate_once(json_string).alias("text"))
        value = Json.document(parse_json_document("text")).cast("string")
        return json_df.select(F.length(value)).first()[0]

    assert get_parsed_length(21) == 21 << 20
    with pytest.raises(Exception, match="too deep or too large"):
        get_parsed_length(129)


def test_is_filled_distinguishes_falsy_values_from_nonempty_strings(check):
    falsy_values = ["null", '""', "0", "0.00", "false", "[]", "{}"]
    truthy_values = ['"0"', '"false"', '"[]"', '" "', "[0]", "true", "0.1"]
    expected = dict.fromkeys(falsy_values, False) | dict.fromkeys(truthy_values, True)
    check(lambda value: Json(F.parse_json(value)).is_filled(), expected)


def test_folder_names_are_escaped_to_prevent_path_traversal(check):
    check(folder_name, {"B R+K": "B R+K", "../x": "%2E.%2Fx", "_a=%": "%5Fa%3D%25"})


def test_fingerprint_distinguishes_null_empty_and_shifted_values(spark):
    pairs = [(None, "a"), ("a", None), ("", "a"), ("a", ""), ("a", "b"), ("ab", "")]
    df = spark.createDataFrame(pairs * 2, "x string, y string")
    assert df.select(fingerprint("x", "y")).distinct().count() == len(pairs)
