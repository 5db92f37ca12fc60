"""Jobs that inspect report trees: nodes, structural violations, cells and pruned subtrees."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.config import DEFAULTS, Settings
from tallyfold.functions.columns import alias_columns, build_struct
from tallyfold.functions.money import sum_amounts
from tallyfold.functions.paths import quarter_file
from tallyfold.functions.variants import Json
from tallyfold.operators.report_faults import diagnose, raise_on_violations, suspects
from tallyfold.operators.report_leaves import (
    get_amount_at,
    find_amount_position,
    explode_report_cells,
    collect_unvalidated_postings,
)
from tallyfold.operators.report_tree import (
    PRUNED_KINDS,
    SLICE_KEYS,
    apply_to_document,
    get_node_at,
    parse_node_path,
)
from tallyfold.plans.books import InputTables
from tallyfold.registry import job
from tallyfold.sources.tables import publish_table
from tallyfold.workspace import resolve_output_folder


@job
def report_node_classify(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List every visited node of the valid reports with its type, account and categories."""
    valid_reports = (
        InputTables(spark, data_dir, settings)
        .parsed_reports(list_postings=True)
        .filter("sound")
    )
    return valid_reports.select("file_id", F.inline("nodes")).select(
        "file_id",
        "node_path",
        F.size(parse_node_path(F.col("node_path"))).alias("depth"),
        F.col("kind").alias("node_type"),
        "acc_id",
        "acc_full",
        F.coalesce("category_path", F.lit("")).alias("category_path"),
    )


@job
def report_violations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List the structural violations of every report by file, node and error class.

    Writes ``report_violations``, which also has each file's slice and path and a human-readable
    reason. With ``strict``, the job fails after writing if there are any violations.
    """
    path = F.concat_ws("/", "dataset", quarter_file("company", "period_start"))
    reports = InputTables(spark, data_dir, settings).parsed_reports()
    checked_reports = reports.withColumns({"path": path, "suspects": suspects()})
    violations = publish_table(
        diagnose(checked_reports, "file_id", *SLICE_KEYS, "path"),
        f"{resolve_output_folder(spark, out_dir)}/report_violations",
    )
    if strict:
        raise_on_violations(violations)
    return violations.select("file_id", "node_path", "error")


@job
def report_cells_long(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flatten reports to long format (one row per posting and column) to tolerate schema drift."""
    cells = explode_report_cells(
        InputTables(spark, data_dir, settings).parsed_reports(), "file_id"
    )
    return cells.select(
        "file_id", "node_path", "column_name", "acc_id", "cell_value", "cell_id"
    )


@job
def pruned_subtree_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the posting count and total amount of each subtree pruned during flattening."""

    def build_section_struct(document: Json, node: Column) -> Column:
        subtree_postings = collect_unvalidated_postings(
            get_node_at(document, node["node_path"]).cast("variant")
        )
        return build_struct(
            node_path=node["node_path"],
            node_type=node["kind"],
            postings=subtree_postings,
        )

    pruned_nodes = F.filter("nodes", lambda node: node["kind"].isin(*PRUNED_KINDS))
    sections = apply_to_document(
        lambda document: F.transform(
            pruned_nodes, partial(build_section_struct, document)
        )
    )
    amounts = F.transform(
        "postings", lambda posting: get_amount_at(Json(posting), F.col("position"))
    )
    return (
        InputTables(spark, data_dir, settings)
        .parsed_reports()
        .filter("sound")
        .withColumn("position", find_amount_position())
        .select("file_id", "company", "position", F.inline(sections))
        .select(
            "file_id",
            "node_path",
            "company",
            "node_type",
            *alias_columns(
                n_data=F.size("postings").cast("bigint"), amount=sum_amounts(amounts)
            ),
        )
    )
