"""Validate string columns against a declared schema without dropping any rows."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.errors import ConfigError
from tallyfold.functions.columns import (
    named,
    evaluate_once,
    require_columns,
    build_struct,
)
from tallyfold.functions.dates import parse_date, parse_instant
from tallyfold.functions.money import parse_amount
from tallyfold.functions.text import non_empty, parse_digits

_PARSERS = {
    "text": non_empty,
    "date": parse_date,
    "instant": parse_instant,
    "amount": parse_amount,
    "digits": parse_digits,
}


def validate_types(df: DataFrame, schema: Mapping[str, Mapping[str, Any]]) -> DataFrame:
    """Add ``typed``, a struct of the parsed columns, and ``violations``, a sorted array.

    A violation is ``<column>:missing`` for a required value that is null or empty, and
    ``<column>:type`` for a value that fails to parse. A missing column raises an error.

    Args:
        schema: Maps each column name to its ``type`` and ``required`` flag.
    """
    require_columns(df, schema)
    unknown_types = sorted(
        {str(rule.get("type")) for rule in schema.values()} - _PARSERS.keys()
    )
    if unknown_types:
        raise ConfigError(f"unknown column types: {', '.join(unknown_types)}")

    typed_columns = {
        name: _PARSERS[rule["type"]](named(name)) for name, rule in schema.items()
    }
    checks = [
        F.when(
            F.isnull(non_empty(named(name))),
            f"{name}:missing" if rule.get("required") else None,
        ).when(F.isnull(F.col("typed")[name]), f"{name}:type")
        for name, rule in schema.items()
    ]
    violations = F.sort_array(F.array_compact(F.array(*checks)))
    return df.withColumn(
        "typed", evaluate_once(build_struct(**typed_columns))
    ).withColumn("violations", violations)


def count_violations(validated_df: DataFrame) -> DataFrame:
    """Count violating rows per ``column_name`` and ``rule``."""
    violations = validated_df.select(F.explode("violations").alias("violation"))
    column_name, rule = (
        F.regexp_extract("violation", r"(?s)(.*):(\w+)", group) for group in (1, 2)
    )
    return violations.groupBy(column_name.alias("column_name"), rule.alias("rule")).agg(
        F.count("*").alias("n_rows")
    )
