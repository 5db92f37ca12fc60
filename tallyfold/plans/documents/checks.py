"""Data quality checks on current documents, before they are loaded into fact tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.config import DEFAULTS, Settings
from tallyfold.functions.columns import build_struct
from tallyfold.functions.money import TOTAL_TYPE, sum_amounts, total
from tallyfold.operators.entities import is_posting_line
from tallyfold.operators.keys import find_duplicate_keys, find_orphan_keys
from tallyfold.operators.snapshots import OBJECT_KEYS
from tallyfold.operators.versions import DOCUMENT_KEYS
from tallyfold.plans.books import InputTables
from tallyfold.registry import job

# Foreign key field for each dimension, at document header and line level.
_HEADER_REFS = {"Vendor": "vendor_ref", "Customer": "customer_ref", "Farm": "farm_ref"}
_LINE_REFS = {"Account": "account_ref", "Item": "item_ref", "Class": "class_ref"}


@job
def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids referenced by documents but missing from their company's current dimensions.

    ``seen_before`` distinguishes a deleted object from one that never existed.
    """
    inputs = InputTables(spark, data_dir)
    ref_ids = {
        **{name: F.array(f"{ref}.value") for name, ref in _HEADER_REFS.items()},
        **{
            name: F.array_distinct(f"line.detail.{ref}.value")
            for name, ref in _LINE_REFS.items()
        },
    }
    refs_by_dimension = F.array(
        *(build_struct(entity=name, ids=ids) for name, ids in ref_ids.items())
    )
    references = (
        inputs.current_documents()
        .select("company", F.inline(refs_by_dimension))
        .select("company", "entity", F.explode("ids").alias("id"))
        .dropna()
    )
    historical_keys = inputs.table("dimension_snapshots").select(
        *OBJECT_KEYS, F.lit(True).alias("seen")
    )
    return (
        find_orphan_keys(references, inputs.current_objects(*ref_ids), OBJECT_KEYS)
        .join(historical_keys.distinct(), OBJECT_KEYS, "left")
        .select(*OBJECT_KEYS, "n_rows", F.isnotnull("seen"))
        .toDF("company", "dimension", "ref_id", "n_documents", "seen_before")
    )


@job
def duplicate_document_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate bills and invoices with the same counterparty and document number."""
    party_ref = F.when(F.col("entity") == "Bill", F.col("vendor_ref")).otherwise(
        F.col("customer_ref")
    )
    documents = (
        InputTables(spark, data_dir)
        .current_documents("Bill", "Invoice")
        .withColumns(
            {"party_id": party_ref["value"], "doc_key": F.lower(F.trim("doc_number"))}
        )
        .filter(F.isnotnull("party_id") & (F.col("doc_key") != ""))
    )
    return find_duplicate_keys(
        documents,
        ["company", "entity", "party_id", "doc_key"],
        first_id=F.min("id"),
        last_id=F.max("id"),
        n_totals=F.count_distinct("total_amt"),
        amount=total("total_amt"),
    ).withColumnRenamed("n_rows", "n_documents")


@job
def fact_key_collisions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find duplicate fact keys, which would cause join fan-out and inflate amounts.

    Line ids can repeat, and the company prefix has no separator, so company A1's id 23 collides
    with A12's id 3.
    """
    lines = InputTables(spark, data_dir, settings).fact_lines()
    return find_duplicate_keys(
        lines.withColumnRenamed("line_key", "transaction_id"),
        ["transaction_id"],
        across_documents=F.min("delivery_id") != F.max("delivery_id"),
        across_companies=F.min("company") != F.max("company"),
        amount=total("line_amount"),
    ).withColumnRenamed("n_rows", "n_lines")


@job
def document_balance_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find documents with no lines, duplicate line ids, or line amounts that do not reconcile.

    A journal's debits must equal its credits; any other document's lines must sum to its total.
    """

    def sum_postings(posting_type: str) -> Column:
        matching_lines = F.filter(
            "lines", lambda line: line["detail"]["posting_type"] == posting_type
        )
        return sum_amounts(matching_lines["amount"])

    def build_violation(
        problem: str, condition: Column, difference: Column | None = None
    ) -> Column:
        return F.when(
            condition,
            build_struct(
                problem=problem, difference=F.lit(difference).cast(TOTAL_TYPE)
            ),
        )

    is_journal = F.col("entity") == "JournalEntry"
    imbalance = sum_postings("Debit") - sum_postings("Credit")
    total_difference = F.col("total_amt") - sum_amounts("lines.amount")
    has_lines = F.array_size("lines") > 0
    has_total_mismatch = has_lines & ~is_journal & ~total_difference.eqNullSafe(0)
    violations = F.array(
        build_violation("no_lines", ~has_lines.eqNullSafe(True)),
        build_violation(
            "repeated_line_id", F.size(F.array_distinct("lines.id")) < F.size("lines")
        ),
        build_violation("unbalanced", is_journal & (imbalance != 0), imbalance),
        build_violation("total_mismatch", has_total_mismatch, total_difference),
    )
    return (
        InputTables(spark, data_dir)
        .current_documents(*settings.fact_entities)
        .withColumn("lines", F.filter("line", is_posting_line))
        .select(*DOCUMENT_KEYS, F.inline(F.array_compact(violations)))
    )
