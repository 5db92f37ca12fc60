"""Single-pass column profiling with bounded aggregation state per group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.columns import alias_columns, named, build_struct
from tallyfold.functions.money import AMOUNT

# 2^14 HLL registers give distinct counts a relative error of about 0.8%.
_DISTINCT_SKETCH_BITS = 14

# Quantiles are exact up to this many values; beyond that, the rank error is below 0.1%.
_QUANTILE_SKETCH_SIZE = 4096


def profile_columns(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return completeness counts, max length and approximate cardinality per group and string column."""

    def build_profile(name: str) -> Column:
        column = named(name)
        counts = _completeness_aggregates(column)
        # HLL sketches ignore the empty string, so it is counted separately.
        n_distinct = F.hll_sketch_estimate(
            F.hll_sketch_agg(column, _DISTINCT_SKETCH_BITS)
        )
        return build_struct(
            column_name=name,
            **counts,
            n_rows=F.count("*"),
            max_length=F.max(F.length(column)),
            approx_distinct=n_distinct + (counts["n_empty"] > 0).cast("int"),
        )

    return _aggregate_per_column(df, keys, [build_profile(name) for name in columns])


def count_completeness(
    df: DataFrame, keys: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Compute ``n_null``, ``n_empty`` and ``n_filled`` for a mapping of labels to string columns."""
    counts = [
        build_struct(column_name=label, **_completeness_aggregates(named(name)))
        for label, name in columns.items()
    ]
    return _aggregate_per_column(df, keys, counts)


def compute_amount_distribution(
    df: DataFrame, keys: Sequence[str], amount: Column, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``n_rows``, ``max_amount`` and the named approximate quantiles for each group.

    The sketch stores integer cents, so every estimate is an observed amount, however large.
    """
    sketch = F.kll_sketch_agg_bigint(
        (amount * 100).cast("bigint"), _QUANTILE_SKETCH_SIZE
    )
    aggregated = df.groupBy(*keys).agg(
        *alias_columns(n_rows=F.count("*"), max_amount=F.max(amount), _sketch=sketch)
    )

    def estimate_quantile(quantile: float) -> Column:
        cents = F.kll_sketch_get_quantile_bigint("_sketch", F.lit(quantile))
        return (cents.cast("decimal(18,0)") / 100).cast(AMOUNT)

    return aggregated.withColumns(
        {name: estimate_quantile(q) for name, q in quantiles.items()}
    ).drop("_sketch")


def _completeness_aggregates(column: Column) -> dict[str, Column]:
    n_non_null = F.count(column)
    n_empty = F.count_if(column == "")
    return {
        "n_null": F.count("*") - n_non_null,
        "n_empty": n_empty,
        "n_filled": n_non_null - n_empty,
    }


def _aggregate_per_column(
    df: DataFrame, keys: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate in wide format, then unpivot, to avoid exploding the input rows."""
    wide = df.groupBy(*keys).agg(F.array(*aggregates).alias("_summaries"))
    return wide.select(*keys, F.inline("_summaries"))
