"""Convert amounts to the home currency."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.functions.columns import build_struct
from tallyfold.functions.dates import utc_day
from tallyfold.functions.money import apply_exchange_rate
from tallyfold.operators.joins import skew_safe_join


def build_daily_rates(quotes: DataFrame) -> DataFrame:
    """Forward-fill each ``currency``'s closing ``quote`` from its first to its last quoted ``day``.

    This turns the as-of join into an equi-join. Each currency has at most one row per calendar
    day, regardless of how often rates are quoted.
    """
    closing_quotes = (
        quotes.dropna(subset="fx")
        .groupBy("currency", utc_day("quoted_at").alias("day"))
        .agg(F.max(F.struct("quoted_at", "fx")).alias("quote"))
    )
    next_quote_day = F.lead("day").over(Window.partitionBy("currency").orderBy("day"))
    return (
        closing_quotes.withColumn(
            "last_day", F.coalesce(F.date_sub(next_quote_day, 1), "day")
        )
        .withColumn("day", F.explode(F.sequence("day", "last_day")))
        .drop("last_day")
    )


def to_home_currency(
    df: DataFrame,
    quotes: DataFrame,
    home_currency: str,
    date_column: str = "date_parsed",
) -> DataFrame:
    """Convert each row's ``amount`` from its ``currency``. No rows are dropped or duplicated.

    Adds the ``rate`` effective on the row's date and its ``quoted_at``, ``home_amount`` at that
    rate, and ``home_amount_latest`` at the latest rate. These are null where no rate is known.

    Args:
        quotes: ``currency``, ``quoted_at`` and ``fx``, the unit price in the home currency.
    """
    daily_rates = build_daily_rates(quotes)
    latest_quotes = daily_rates.groupBy("currency").agg(F.max("quote").alias("_newest"))
    par_quote = build_struct(
        quoted_at=None, fx=F.lit(1).cast(quotes.schema["fx"].dataType)
    )

    def use_par_if_home(quote: Column) -> Column:
        return F.when(F.col("currency") == home_currency, par_quote).otherwise(quote)

    fallback_quote = F.when(
        F.col(date_column) > utc_day("_newest.quoted_at"), F.col("_newest")
    )
    quote = use_par_if_home(F.coalesce("_quote", fallback_quote))
    joined = skew_safe_join(
        df,
        daily_rates.toDF("currency", date_column, "_quote"),
        ["currency", date_column],
    )
    return (
        skew_safe_join(joined, latest_quotes, ["currency"])
        .withColumns(
            {
                "rate": quote["fx"],
                "quoted_at": quote["quoted_at"],
                "home_amount": apply_exchange_rate("amount", quote["fx"]),
                "home_amount_latest": apply_exchange_rate(
                    "amount", use_par_if_home(F.col("_newest"))["fx"]
                ),
            }
        )
        .drop("_quote", "_newest")
    )
