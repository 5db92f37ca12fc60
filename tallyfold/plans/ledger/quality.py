"""Type validation, profiling and outlier analysis for the string-typed ledger."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyfold.config import DEFAULTS, Settings
from tallyfold.functions.columns import alias_columns
from tallyfold.functions.dates import fiscal_year, month_key
from tallyfold.operators.classification import classify_accounts
from tallyfold.operators.ledger import deduplicate_lines
from tallyfold.operators.periods import FISCAL_COLUMNS, with_fiscal_year
from tallyfold.operators.profiling import compute_amount_distribution, profile_columns
from tallyfold.operators.typed_schema import validate_types, count_violations
from tallyfold.plans.books import InputTables
from tallyfold.registry import job
from tallyfold.sources.catalog import get_input_path
from tallyfold.sources.tables import publish_table, union_by_name
from tallyfold.workspace import resolve_output_folder

_OCTOBER = 10


@job
def fiscal_year_assign(
    spark: SparkSession,
    data_dir: str,
    scope: Sequence[int] = (2023, 2024),
    date_column: str = "date",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Derive each ledger line's parsed date, month and fiscal year, keeping invalid-date lines.

    ``fiscal_year_oct`` is the fiscal year for a calendar that starts in October.
    """
    ledger = _read_ledger_with_inferred_schema(spark, data_dir)
    dated_lines = with_fiscal_year(ledger, settings.fiscal_start_month, date_column)
    return deduplicate_lines(dated_lines).select(
        "line_id",
        *FISCAL_COLUMNS,
        *alias_columns(
            fiscal_year_oct=fiscal_year("date_parsed", _OCTOBER),
            year_month_key=month_key("date_parsed"),
            in_scope=F.col("fiscal_year").isin(*scope).eqNullSafe(True),
        ),
    )


@job
def ledger_contract_enforcement(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate ledger lines against the declared schema, quarantining invalid lines.

    Invalid values never fail the job or drop a line. Writes ``typed_ledger`` partitioned by fiscal
    year, ``quarantine/ledger`` with raw values and rejection reasons, and ``violation_counts``.
    """
    output_root = resolve_output_folder(spark, out_dir)
    contract = settings.ledger_contract
    ledger = _read_ledger_with_inferred_schema(spark, data_dir)
    validated = with_fiscal_year(
        validate_types(ledger, contract), settings.fiscal_start_month
    )
    is_valid = F.size("violations") == 0
    typed_columns = {name: F.col("typed")[name] for name in contract}

    valid_lines = (
        validated.filter(is_valid)
        .withColumns(typed_columns)
        .select(*ledger.columns, "fiscal_year")
    )
    accepted = publish_table(
        deduplicate_lines(valid_lines), f"{output_root}/typed_ledger", ["fiscal_year"]
    )
    invalid_lines = validated.filter(~is_valid).select(
        *ledger.columns, "typed", "violations"
    )
    rejected = publish_table(
        deduplicate_lines(invalid_lines), f"{output_root}/quarantine/ledger"
    )
    publish_table(count_violations(rejected), f"{output_root}/violation_counts")
    return union_by_name([accepted, rejected.withColumns(typed_columns)]).select(
        "line_id",
        *alias_columns(
            date_parsed=F.col("date"),
            amount=F.col("amount"),
            txn_id=F.col("transaction_type_id"),
            violations=F.concat_ws(",", "violations"),
            accepted=F.isnull("violations"),
        ),
    )


@job
def ledger_column_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile each string column per fiscal year: null, empty and distinct counts, and length."""
    ledger = InputTables(spark, data_dir).table("ledger_lines")
    string_columns = [
        field.name for field in ledger.schema if isinstance(field.dataType, StringType)
    ]
    dated_lines = with_fiscal_year(ledger, settings.fiscal_start_month)
    return profile_columns(dated_lines, ["fiscal_year"], string_columns).select(
        "fiscal_year",
        "column_name",
        "n_rows",
        "n_null",
        "n_empty",
        "max_length",
        "approx_distinct",
    )


@job
def amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of absolute posting amounts per company and account category."""
    inputs = InputTables(spark, data_dir)
    lines = classify_accounts(inputs.posted_lines(), inputs.table("account_rules"))
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    distribution = compute_amount_distribution(
        lines, ["corp", "category"], F.abs("amount"), quantiles
    )
    return distribution.withColumnRenamed("n_rows", "n_lines")


@job
def frequent_counterparties(
    spark: SparkSession, data_dir: str, one_in: int = 200
) -> DataFrame:
    """Find vendors and customers that appear on at least one in ``one_in`` ledger rows.

    Partial aggregation combines frequent names before the shuffle, so exact counts are cheap.
    """
    counts = (
        InputTables(spark, data_dir)
        .table("ledger_lines")
        .groupBy(F.lower(F.trim("name")).alias("counterparty"))
        .agg(F.count("*").alias("approx_lines"))
        .filter("counterparty != ''")
    )
    with_total = counts.withColumn(
        "n_total", counts.agg(F.sum("approx_lines")).scalar()
    )
    return with_total.filter(F.col("approx_lines") * one_in >= F.col("n_total"))


def _read_ledger_with_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger with an inferred schema, as an explicit one would mask missing columns."""
    return spark.read.parquet(get_input_path(data_dir, "ledger_lines"))
