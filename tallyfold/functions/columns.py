"""General helpers for building expressions."""

from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.errors import ConfigError

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """The column itself, or the column of that name."""
    return F.col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """The top-level column called exactly ``name``, dots and backticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def require_columns(rows: DataFrame, names: Iterable[str]) -> None:
    """Stop with the names of all columns that ``rows`` lacks."""
    absent = [name for name in names if name not in rows.columns]
    if absent:
        raise ConfigError(f"absent columns: {', '.join(absent)}")


def alias_columns(**values: Any) -> list[Column]:
    """Columns named by keyword, for ``select`` and ``agg``. Other values are literals."""
    return [F.lit(value).alias(name) for name, value in values.items()]


def build_struct(**values: Any) -> Column:
    """A struct with fields named by keyword. Values that are not columns are literals."""
    return F.struct(*alias_columns(**values))


def first_match(cases: Iterable[tuple[Column, Any]]) -> Column:
    """The value of the first case whose condition holds, else null."""
    chain = None
    for condition, value in cases:
        chain = (
            F.when(condition, value) if chain is None else chain.when(condition, value)
        )
    return F.lit(None) if chain is None else chain


def map_values(key: ColumnOrName, values: Mapping[Any, Any]) -> Column:
    """Look ``key`` up in a small configured mapping; null if it is not there."""
    key = as_column(key)
    return first_match((key == known, value) for known, value in values.items())


def let_bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, which lambdas do not arrange by themselves."""
    return F.get(F.transform(F.array(value), body), 0)


def evaluate_once(value: Column) -> Column:
    """Select a costly expression so that it is evaluated once per row.

    Catalyst copies a projected expression into every later filter on it. It cannot do that with
    the output of a generator, so the value is exploded from an array of one.
    """
    return F.explode(F.array(value))


def fingerprint(*values: ColumnOrName) -> Column:
    """A SHA-256 digest of texts, numbers and days, in which null differs from empty text."""
    return F.unhex(F.sha2(F.to_json(F.struct(*values)), 256))
