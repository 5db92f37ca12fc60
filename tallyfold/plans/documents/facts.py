"""Build flat fact tables from nested transaction documents."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.config import DEFAULTS, Settings
from tallyfold.functions.columns import alias_columns, map_values
from tallyfold.functions.dates import fiscal_year, parse_date
from tallyfold.functions.text import tenant_scoped_id
from tallyfold.operators.entities import (
    explode_lines,
    flatten_structs,
    item_accounts,
    select_renamed,
)
from tallyfold.operators.joins import skew_safe_join
from tallyfold.operators.snapshots import with_snapshot_in_force
from tallyfold.operators.versions import DOCUMENT_KEYS
from tallyfold.plans.books import InputTables
from tallyfold.registry import job
from tallyfold.sources.csv_tables import publish_csv, read_csv, write_csv
from tallyfold.sources.tables import union_by_name
from tallyfold.workspace import resolve_output_folder


@job
def transaction_facts_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write one line-level CSV table per fact entity under ``facts``, and return the rows read back.

    Column mappings come from the settings. Entities with the same mapping are written in one pass.
    """
    path = f"{resolve_output_folder(spark, out_dir)}/facts"
    lines = InputTables(spark, data_dir, settings).fact_lines()
    entities_by_mapping = defaultdict(list)
    for entity, spec in settings.fact_entities.items():
        entities_by_mapping[
            tuple(spec.get("columns", settings.fact_columns).items())
        ].append(entity)
    outputs = []
    for column_mapping, entities in entities_by_mapping.items():
        entity_filter = F.col("entity").isin(entities)
        facts = select_renamed(
            lines.filter(entity_filter), {"entity": "entity", **dict(column_mapping)}
        )
        write_csv(facts, path, ["entity"], mode="append" if outputs else "overwrite")
        outputs.append((facts.schema, entity_filter))
    return union_by_name(
        [
            read_csv(spark, path, schema).filter(entity_filter)
            for schema, entity_filter in outputs
        ]
    )


@job
def payment_facts_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each payment's settlements to the CSV table ``payments``, and return the rows read back.

    Payment lines have no ids, so they are keyed by position. Payments without lines are kept.
    """
    payments = InputTables(spark, data_dir).current_documents("Payment")
    paid_on = parse_date("txn_date")
    facts = payments.select(
        "*", F.posexplode_outer("line").alias("line_pos", "part")
    ).select(
        *alias_columns(
            corp=F.col("company"),
            payment_id=tenant_scoped_id("company", "id"),
            line_pos=F.col("line_pos"),
            paid_on=paid_on,
            fiscal_year=fiscal_year(paid_on, settings.fiscal_start_month),
            customer_id=tenant_scoped_id("company", "customer_ref.value"),
            vendor_id=tenant_scoped_id("company", "vendor_ref.value"),
            settles_id=tenant_scoped_id("company", "part.detail.txn_ref.value"),
            amount=F.col("part.amount"),
            total_amt=F.col("total_amt"),
        )
    )
    return publish_csv(facts, f"{resolve_output_folder(spark, out_dir)}/payments")


@job
def txn_header_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the structs of every ingested document version, reducing arrays to their sizes."""
    return flatten_structs(InputTables(spark, data_dir).table("txn_documents")).select(
        "delivery_id",
        *DOCUMENT_KEYS,
        "doc_number",
        "txn_date",
        "total_amt",
        "private_note",
        "meta_data_create_time",
        "meta_data_last_updated_time",
        "vendor_ref_value",
        "customer_ref_value",
        "farm_ref_value",
        *alias_columns(
            n_lines=F.array_size("line"), n_links=F.array_size("linked_txn")
        ),
    )


@job
def txn_line_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the posting lines of every ingested document version, as an audit trail for the facts."""
    return explode_lines(InputTables(spark, data_dir).table("txn_documents")).select(
        "delivery_id",
        "line_pos",
        *DOCUMENT_KEYS,
        "line_id",
        "line_detail_type",
        "line_amount",
        "line_description",
        "line_detail_account_ref_value",
        "line_detail_item_ref_value",
        "line_detail_class_ref_value",
        "line_detail_posting_type",
        "line_detail_entity_type",
        "line_detail_entity_value",
    )


@job
def facts_point_in_time_account(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Look up each item line's account as of the transaction date, alongside its current account.

    ``restated`` flags lines whose current account differs from the point-in-time one.
    """
    inputs = InputTables(spark, data_dir, settings)
    specs = settings.fact_entities.items()
    account_rules = {
        entity: spec["account"] for entity, spec in specs if spec["account"] != "line"
    }
    item_id_column = "line_detail_item_ref_value"

    def with_account(
        lines: DataFrame, accounts: DataFrame, output_column: str
    ) -> DataFrame:
        account_by_entity = {
            entity: F.col("item_accounts")[rule]
            for entity, rule in account_rules.items()
        }
        joined = skew_safe_join(lines, accounts, accounts.drop("item_accounts").columns)
        return joined.withColumn(
            output_column, map_values("entity", account_by_entity)
        ).drop("item_accounts")

    item_snapshots = inputs.table("dimension_snapshots").filter("entity = 'Item'")
    return (
        explode_lines(inputs.current_documents(*account_rules))
        .select(
            *DOCUMENT_KEYS,
            "line_pos",
            item_id_column,
            parse_date("txn_date").alias("day"),
        )
        .dropna()
        .transform(with_snapshot_in_force, item_snapshots, F.col("day"))
        .transform(
            with_account,
            item_accounts(item_snapshots, "extracted_at").distinct(),
            "acc_id_then",
        )
        .transform(
            with_account, item_accounts(inputs.current_objects("Item")), "acc_id_now"
        )
        .select(
            *DOCUMENT_KEYS,
            "line_pos",
            F.col(item_id_column).alias("item_id"),
            F.col("extracted_at").alias("snapshot_at"),
            "acc_id_then",
            "acc_id_now",
            (F.col("acc_id_then") != F.col("acc_id_now"))
            .eqNullSafe(True)
            .alias("restated"),
        )
    )
