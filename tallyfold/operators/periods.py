"""Generate calendar periods and derive fiscal columns from dates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.errors import ConfigError
from tallyfold.functions.columns import named, require_columns, build_struct
from tallyfold.functions.dates import fiscal_month_offset, fiscal_year, parse_date

FISCAL_COLUMNS = ("date_parsed", "is_valid_date", "fiscal_year")

_GRAIN_INTERVALS = {
    "day": "1 DAY",
    "month": "1 MONTH",
    "quarter": "3 MONTH",
    "year": "1 YEAR",
}


def with_fiscal_year(
    df: DataFrame, start_month: int, date_column: str = "date"
) -> DataFrame:
    """Add ``date_parsed``, ``is_valid_date`` and ``fiscal_year``, keeping rows with bad dates."""
    require_columns(df, [date_column])
    return df.withColumn("date_parsed", parse_date(named(date_column))).withColumns(
        {
            "is_valid_date": F.isnotnull("date_parsed"),
            "fiscal_year": fiscal_year("date_parsed", start_month),
        }
    )


def get_fiscal_year_quarters(year: int, start_month: int) -> list[date]:
    """Return the start dates of the four or five calendar quarters that overlap a fiscal year."""
    first_month = year * 12 - fiscal_month_offset(start_month)
    months = range(first_month - first_month % 3, first_month + 12, 3)
    return [date(month // 12, month % 12 + 1, 1) for month in months]


def get_quarters_in_scope(
    fiscal_years: Sequence[int], start_month: int, as_of: date | None = None
) -> list[date]:
    """Return the start dates of the quarters needed to load the given fiscal years.

    Each year includes its leading partial quarter, so non-consecutive years still load in full.
    Quarters that start after ``as_of`` are excluded, but the earliest quarter is always returned.
    """
    if not fiscal_years:
        raise ConfigError("a load needs at least one fiscal year")
    first_quarter, *later_quarters = sorted(
        {
            start
            for year in fiscal_years
            for start in get_fiscal_year_quarters(year, start_month)
        }
    )
    return [
        first_quarter,
        *(start for start in later_quarters if as_of is None or start <= as_of),
    ]


def explode_quarters(df: DataFrame, quarters: Sequence[date]) -> DataFrame:
    """Repeat each row once per quarter, with the quarter's start date in ``period_start``."""
    return df.withColumn("period_start", F.explode(F.lit(list(quarters))))


def period_end(start: Column, grain: str) -> Column:
    """Return the last date of the day, month, quarter or year that begins on ``start``."""
    return F.date_sub(start + _grain_interval(grain), 1)


def periods_between(grain: str, start_date: date, end_date: date) -> Column:
    """Return an array of ``period_start`` and ``period_end`` structs covering a date range."""
    first_period_start = (
        F.lit(start_date) if grain == "day" else F.trunc(F.lit(start_date), grain)
    )
    return F.transform(
        F.sequence(first_period_start, F.lit(end_date), _grain_interval(grain)),
        lambda start: build_struct(
            period_start=start, period_end=period_end(start, grain)
        ),
    )


def calendar_periods(grain: str, years: Sequence[int]) -> Column:
    """Return periods covering whole calendar years, in the format of :func:`periods_between`."""
    date_ranges = (
        (date(year, 1, 1), date(year, 12, 31)) for year in sorted(set(years))
    )
    return F.concat(
        *(periods_between(grain, *date_range) for date_range in date_ranges)
    )


def custom_periods(date_ranges: Sequence[Sequence[str]]) -> Column:
    """Convert non-overlapping ISO date pairs to the format of :func:`periods_between`."""
    periods = sorted(
        (date.fromisoformat(start), date.fromisoformat(end))
        for start, end in date_ranges
    )
    has_overlap = any(
        start <= end for (_, end), (start, _) in zip(periods, periods[1:])
    )
    if not periods or has_overlap or any(end < start for start, end in periods):
        raise ConfigError(
            f"custom periods must run forwards and not overlap: {list(date_ranges)}"
        )
    return F.array(
        *(build_struct(period_start=start, period_end=end) for start, end in periods)
    )


def _grain_interval(grain: str) -> Column:
    if grain not in _GRAIN_INTERVALS:
        raise ConfigError(
            f"unknown grain {grain!r}; use custom, {', '.join(_GRAIN_INTERVALS)}"
        )
    return F.expr(f"INTERVAL {_GRAIN_INTERVALS[grain]}")
