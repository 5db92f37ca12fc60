"""Date, fiscal period and timestamp expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfold.errors import ConfigError
from tallyfold.functions.columns import ColumnOrName, as_column

_DATE_PATTERN = r"(?s)\A *(?!0000)\d{4}(-\d{1,2}(-\d{1,2}([ T].*)?)?)? *\z"
_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
_SECONDS_PER_DAY = 86_400


def parse_date(text: ColumnOrName) -> Column:
    """Parse ``yyyy``, ``yyyy-m`` or ``yyyy-m-d`` as a date; null if invalid.

    Leading and trailing spaces are ignored, as is a time component after a full date.
    """
    text = as_column(text)
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_instant(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 string with ``Z`` or a UTC offset as a timestamp; null if invalid."""
    text = as_column(text)
    with_seconds = F.regexp_replace(text, r"(T\d\d:\d\d)(?!:)", "$1:00")
    return F.when(text.rlike(_TIMESTAMP_PATTERN), with_seconds.try_cast("timestamp"))


def utc_day(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY))


def month_key(date_col: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring(as_column(date_col).cast("string"), 1, 7)


def week_start(date_col: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(date_col, F.weekday(date_col))


def fiscal_month_offset(start_month: int) -> int:
    """Return how many months a fiscal year starts before the calendar year it is named for."""
    if start_month not in range(1, 13):
        raise ConfigError(f"a fiscal year cannot start in month {start_month!r}")
    return (13 - start_month) % 12


def fiscal_year(date_col: ColumnOrName, start_month: int) -> Column:
    """Return the fiscal year of a date, named for the calendar year in which it ends."""
    return F.year(F.add_months(date_col, fiscal_month_offset(start_month)))


def fiscal_month(date_col: ColumnOrName, start_month: int) -> Column:
    """Return the 1-based month number of a date within its fiscal year."""
    return F.month(F.add_months(date_col, fiscal_month_offset(start_month)))
