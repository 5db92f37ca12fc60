"""Exact monetary arithmetic. Amounts are parsed directly to decimals and stay decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfold.functions.columns import ColumnOrName, as_column

AMOUNT = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

_AMOUNT_PATTERN = r"\A *[+-]?(\d+(\.\d*)?|\.\d+) *\z"


def parse_amount(text: ColumnOrName) -> Column:
    """Parse a plain decimal string, rounding to cents half away from zero; null if invalid.

    Thousands separators, parentheses, currency symbols and exponents are treated as invalid.
    """
    text = as_column(text)
    return F.when(text.rlike(_AMOUNT_PATTERN), text.try_cast(AMOUNT))


def coalesce_zero(amount: ColumnOrName) -> Column:
    """Replace null with zero and cast the amount to ``TOTAL_TYPE``."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Aggregate the exact sum of non-null amounts matching ``where``; zero if there are none."""
    return coalesce_zero(
        F.sum(amount if where is None else F.when(where, as_column(amount)))
    )


def sum_amounts(amounts: ColumnOrName) -> Column:
    """Return the exact sum of the non-null amounts in an array."""
    return F.aggregate(
        amounts,
        F.lit(0).cast(TOTAL_TYPE),
        lambda acc, amount: (acc + coalesce_zero(amount)).cast(TOTAL_TYPE),
    )


def apply_exchange_rate(amount: ColumnOrName, rate: ColumnOrName) -> Column:
    """Multiply an amount by an exchange rate, rounding to cents half away from zero."""
    return (as_column(amount) * as_column(rate)).cast(TOTAL_TYPE)
