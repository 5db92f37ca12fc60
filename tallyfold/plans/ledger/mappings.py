"""Validate and apply business mappings, account rules and exchange rates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.config import DEFAULTS, Settings
from tallyfold.errors import DataError
from tallyfold.functions.columns import alias_columns, build_struct
from tallyfold.functions.money import total
from tallyfold.operators.classification import classify_accounts
from tallyfold.operators.keys import (
    find_duplicate_keys,
    diff_key_sets,
    find_orphan_keys,
)
from tallyfold.operators.ledger import deduplicate_lines
from tallyfold.operators.mappings import (
    mapping_gaps,
    resolve_member_groups,
    with_mapped_group,
)
from tallyfold.plans.books import InputTables
from tallyfold.registry import job
from tallyfold.sources.tables import publish_table, union_by_name
from tallyfold.workspace import materialize, resolve_output_folder

# (mapping kind, source ledger column, output group column)
_GROUPINGS = [
    ("workspace", "corp", "workspace"),
    ("location", "location", "location_group"),
    ("commodity", "product_service", "commodity_group"),
]


@job
def contract_preflight(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate all mappings against each other and the data before a gold run.

    Does not modify the inputs. Writes all findings to ``mapping_findings``, then raises if
    ``strict`` is set and there are any.
    """
    inputs = InputTables(spark, data_dir)
    members = inputs.table("contract_members")
    companies = inputs.table("companies").select(F.col("company").alias("corp"))
    required_groups = [
        build_struct(kind=kind, group_name=name)
        for kind, names in settings.required_groups.items()
        for name in names
    ]

    def build_findings(
        df: DataFrame,
        problem: str,
        kind: Column | str,
        subject_column: str,
        count: Column | int,
    ) -> DataFrame:
        finding_columns = alias_columns(
            problem=problem, kind=kind, subject=F.col(subject_column)
        )
        return df.select(*finding_columns, F.lit(count).cast("bigint").alias("n"))

    duplicate_members = find_duplicate_keys(
        members.dropna().distinct(), ["kind", "member"]
    )
    workspace_members = resolve_member_groups(members, "workspace").withColumnRenamed(
        "member", "corp"
    )
    unmapped_companies = find_orphan_keys(companies, workspace_members, ["corp"])
    unknown_companies = find_orphan_keys(
        deduplicate_lines(inputs.table("ledger_lines")), companies, ["corp"]
    )
    required_array = F.array(*required_groups).cast(
        "array<struct<kind: string, group_name: string>>"
    )
    missing_groups = find_orphan_keys(
        spark.tvf.inline(required_array), members, ["kind", "group_name"]
    )
    checks = [
        build_findings(
            duplicate_members,
            "multiple_groups",
            F.col("kind"),
            "member",
            F.col("n_rows"),
        ),
        build_findings(unmapped_companies, "no_workspace", "workspace", "corp", 0),
        build_findings(
            unknown_companies, "unknown_company", "company", "corp", F.col("n_rows")
        ),
        build_findings(missing_groups, "missing_group", F.col("kind"), "group_name", 0),
    ]
    findings = publish_table(
        union_by_name(checks),
        f"{resolve_output_folder(spark, out_dir)}/mapping_findings",
    )
    if strict and (sample := findings.orderBy("problem", "kind", "subject").take(10)):
        examples = ", ".join(f"{row.problem} {row.subject!r}" for row in sample)
        raise DataError(f"the mappings have {findings.count()} problems: {examples}")
    return findings


@job
def location_key_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List locations that appear only in the data or only in the mappings."""
    inputs = InputTables(spark, data_dir)

    def diff_locations(
        comparison: str, df: DataFrame, column: str, kind: str
    ) -> DataFrame:
        data_locations = df.select(F.col(column).alias("location"))
        mapped_locations = resolve_member_groups(
            inputs.table("contract_members"), kind
        ).toDF("location", "group_name")
        side = F.when(F.col("n_left") > 0, "data_only").otherwise("contract_only")
        return (
            diff_key_sets(data_locations, mapped_locations, ["location"])
            .filter("location != ''")
            .select(F.lit(comparison), "location", side, "n_left")
            .toDF("comparison", "location", "side", "n_rows")
        )

    ledger_diff = diff_locations(
        "ledger",
        deduplicate_lines(inputs.table("ledger_lines")),
        "location",
        "location",
    )
    return ledger_diff.union(
        diff_locations(
            "herd", inputs.table("herd_inventory"), "master_location", "ranch"
        )
    )


@job
def contract_group_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Aggregate the ledger by fiscal year and mapped company, location and commodity groups.

    Writes unmapped and conflicting values to ``mapping_gaps``.
    """
    inputs = InputTables(spark, data_dir, settings)
    members = inputs.table("contract_members")
    totals = materialize(
        inputs.posted_lines()
        .groupBy("fiscal_year", *(column for _, column, _ in _GROUPINGS))
        .agg(*alias_columns(n_rows=F.count("*"), amount=total("amount")))
    )
    gaps = [
        mapping_gaps(totals, members, kind, column) for kind, column, _ in _GROUPINGS
    ]
    publish_table(
        union_by_name(gaps), f"{resolve_output_folder(spark, out_dir)}/mapping_gaps"
    )
    for kind, column, name in _GROUPINGS:
        totals = with_mapped_group(totals, members, kind, column, name)
    return totals.groupBy("fiscal_year", *(name for _, _, name in _GROUPINGS)).agg(
        *alias_columns(n_lines=F.sum("n_rows"), amount=total("amount"))
    )


@job
def account_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each ledger line the category of its first matching account rule."""
    inputs = InputTables(spark, data_dir)
    lines = deduplicate_lines(inputs.table("ledger_lines"))
    classified = classify_accounts(lines, inputs.table("account_rules"))
    return classified.select("line_id", "acc_number", "rule_id", "category")


@job
def fx_convert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert posted lines to the home currency at both the transaction-date and latest rates."""
    inputs = InputTables(spark, data_dir, settings)
    converted_column = f"amount_{settings.home_currency.lower()}"
    return inputs.in_home_currency(inputs.posted_lines()).select(
        "line_id",
        "amount",
        "currency",
        "rate",
        "quoted_at",
        F.col("home_amount").alias(converted_column),
        F.col("home_amount_latest").alias(f"{converted_column}_latest"),
    )
