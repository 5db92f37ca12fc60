"""Resolve document links and match payments to the documents and accounts they settle."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.config import DEFAULTS, Settings
from tallyfold.functions.columns import alias_columns, first_match
from tallyfold.functions.dates import parse_date, week_start
from tallyfold.functions.money import TOTAL_TYPE, coalesce_zero, total
from tallyfold.operators.allocation import OFFSET, allocate, weight_shares
from tallyfold.operators.components import connected_components
from tallyfold.operators.entities import explode_links, prefix_ids
from tallyfold.operators.joins import skew_safe_join
from tallyfold.operators.versions import DOCUMENT_KEYS
from tallyfold.plans.books import InputTables
from tallyfold.registry import job
from tallyfold.sources.csv_tables import publish_csv
from tallyfold.workspace import materialize, resolve_output_folder

# Maximum days overdue (inclusive) for each aging bucket.
_AGING_BUCKETS = {"current": 0, "1-30": 30, "31-60": 60, "61-90": 90}


@job
def linked_txn_bridge_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the CSV bridge table ``linked_txn``, mapping fact line accounts to document links.

    Rows are not deduplicated. Returns the rows read back.
    """
    bridge = explode_links(InputTables(spark, data_dir, settings).fact_lines()).select(
        F.col("company").alias("corp"),
        "entity",
        F.col("id").alias("transaction_id"),
        "acc_id",
        "txn_id",
        "txn_type",
    )
    return publish_csv(bridge, f"{resolve_output_folder(spark, out_dir)}/linked_txn")


@job
def first_link_account(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Keep the first account per linked transaction for legacy reports, flagging lossy results."""
    first_accounts = (
        explode_links(InputTables(spark, data_dir, settings).fact_lines())
        .dropna(subset="txn_id")
        .groupBy(F.col("company").alias("corp"), "txn_id")
        .agg(
            F.min(F.struct("entity", "id", "line_pos", "acc_id")).alias("first"),
            F.count_distinct("acc_id").alias("n_accounts"),
        )
    )
    return first_accounts.select(
        "corp",
        "txn_id",
        "first.entity",
        F.col("first.id").alias("transaction_id"),
        "first.acc_id",
        "n_accounts",
        (F.col("n_accounts") > F.isnotnull("first.acc_id").cast("int")).alias(
            "is_lossy"
        ),
    )


@job
def linked_txn_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group linked documents into connected components, to trace a settlement end to end.

    A group is identified by its minimum ``(entity, id)``. Links to unknown documents are ignored.
    """
    current_documents = InputTables(spark, data_dir).current_documents()
    documents = materialize(
        current_documents.select(
            *DOCUMENT_KEYS,
            F.col("delivery_id").alias("node"),
            "total_amt",
            "linked_txn",
        )
    )
    links = documents.select(
        "company", F.col("node").alias("source"), F.inline("linked_txn")
    )
    targets = documents.select(*DOCUMENT_KEYS, "node").toDF(
        "company", "txn_type", "txn_id", "target"
    )
    edges = skew_safe_join(links, targets, ["company", "txn_type", "txn_id"], "inner")
    components = materialize(connected_components(edges))

    members = documents.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    min_document_key = F.min(F.struct("entity", "id"))
    groups = members.groupBy("component").agg(
        *alias_columns(
            group_entity=min_document_key["entity"],
            group_id=min_document_key["id"],
            group_size=F.count("*"),
            payment_total=total("total_amt", F.col("entity") == "Payment"),
        )
    )
    return skew_safe_join(members, groups, ["component"]).select(
        *DOCUMENT_KEYS, *groups.columns[1:]
    )


@job
def weekly_banking_breakdown(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate weekly cash inflows and outflows by the accounts of the settled invoices and bills.

    Each payment is allocated across its document's accounts pro rata by line amount. Cash with an
    unknown document or account is reported under a null account.
    """
    inputs = InputTables(spark, data_dir, settings)
    settled_lines = inputs.fact_lines().filter(
        "entity IN ('Invoice', 'Bill') AND line_amount > 0"
    )
    shares = materialize(
        weight_shares(settled_lines, DOCUMENT_KEYS, "acc_id", "line_amount")
    )
    settlements = prefix_ids(_get_settlements(inputs), ["id"])
    # An original row and its offset cancel out under the null account, so neither counts as a share.
    n_shares = F.count("*") - 2 * F.count_if(F.col("record_type") == OFFSET)
    return (
        allocate(settlements, shares, DOCUMENT_KEYS, ["delivery_id", "line_pos"])
        .groupBy(
            *alias_columns(
                corp=F.col("company"),
                week_start=week_start("paid_on"),
                direction=F.when(F.col("entity") == "Invoice", "in").otherwise("out"),
                acc_id=F.col("target"),
            )
        )
        .agg(*alias_columns(amount=total("amount"), n_shares=n_shares))
        .filter("n_shares > 0")
        .drop("n_shares")
    )


@job
def open_item_aging(
    spark: SparkSession, data_dir: str, as_of: date = date(2026, 10, 31)
) -> DataFrame:
    """List invoices and bills with an open balance at ``as_of``, bucketed by days overdue."""
    inputs = InputTables(spark, data_dir)
    paid_totals = (
        _get_settlements(inputs)
        .filter(F.col("paid_on") <= as_of)
        .groupBy(*DOCUMENT_KEYS)
        .agg(total("amount").alias("paid"))
    )
    documents = inputs.current_documents("Invoice", "Bill").filter(
        parse_date("txn_date") <= as_of
    )
    due_on = F.coalesce(parse_date("due_date"), parse_date("txn_date"))
    bucket = first_match(
        (F.col("days_overdue") <= max_days, name)
        for name, max_days in _AGING_BUCKETS.items()
    ).otherwise("over 90")
    return (
        documents.join(paid_totals, DOCUMENT_KEYS, "left")
        .select(
            *DOCUMENT_KEYS,
            "total_amt",
            *alias_columns(
                paid=coalesce_zero("paid"),
                open_amount=(F.col("total_amt") - coalesce_zero("paid")).cast(
                    TOTAL_TYPE
                ),
                due_on=due_on,
                days_overdue=F.datediff(F.lit(as_of), due_on),
            ),
        )
        .filter("open_amount != 0")
        .withColumn("bucket", bucket)
    )


def _get_settlements(inputs: InputTables) -> DataFrame:
    """Return payment lines that have a date and an ``amount``, keyed by the document they settle."""
    settled_entity = F.when(F.isnull("customer_ref.value"), "Bill").otherwise("Invoice")
    return (
        inputs.current_documents("Payment")
        .select("*", F.posexplode("line").alias("line_pos", "part"))
        .select(
            "company",
            "delivery_id",
            "line_pos",
            *alias_columns(
                entity=settled_entity,
                id=F.col("part.detail.txn_ref.value"),
                paid_on=parse_date("txn_date"),
                amount=F.col("part.amount"),
            ),
        )
        .dropna(subset=["paid_on", "amount"])
    )
