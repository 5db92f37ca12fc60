"""Flatten nested transaction documents and dimension objects."""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tallyfold.errors import ConfigError
from tallyfold.functions.columns import (
    alias_columns,
    named,
    map_values,
    require_columns,
)
from tallyfold.functions.text import line_key, tenant_scoped_id
from tallyfold.operators.joins import skew_safe_join

# Non-posting line types that only affect document layout.
_LAYOUT_LINE_TYPES = ("DescriptionOnly", "SubTotalLineDetail")

# Flattened fact line columns that contain source ids.
_FACT_ID_COLUMNS = (
    "id",
    "acc_id",
    "vendor_id",
    "customer_id",
    "employee_id",
    "farm_ref_value",
    "line_detail_item_ref_value",
    "line_detail_class_ref_value",
)


def flatten_structs(rows: DataFrame) -> DataFrame:
    """Flatten nested structs into columns named by field path, e.g. ``vendor_ref_value``.

    Arrays are not exploded, so the row count is unchanged.
    """

    def iter_leaf_columns(
        name: str, column: Column, data_type: DataType
    ) -> Iterator[tuple[str, Column]]:
        if not isinstance(data_type, StructType):
            yield name, column
            return
        for field in data_type:
            yield from iter_leaf_columns(
                f"{name}_{field.name}", column[field.name], field.dataType
            )

    leaf_columns = [
        leaf
        for field in rows.schema
        for leaf in iter_leaf_columns(field.name, named(field.name), field.dataType)
    ]
    duplicate_names = [
        name
        for name, count in Counter(name for name, _ in leaf_columns).items()
        if count > 1
    ]
    if duplicate_names:
        raise ConfigError(
            f"flattening gives these names twice: {', '.join(duplicate_names)}"
        )
    return rows.select(*(column.alias(name) for name, column in leaf_columns))


def select_renamed(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select and rename columns using a mapping of output name to source column."""
    require_columns(rows, columns.values())
    return rows.select(*(named(source).alias(name) for name, source in columns.items()))


def prefix_ids(
    rows: DataFrame, columns: Sequence[str], separator: str = ""
) -> DataFrame:
    """Prefix source ids with ``company``, since they are only unique within a company."""
    return rows.withColumns(
        {name: tenant_scoped_id("company", name, separator) for name in columns}
    )


def is_posting_line(line: Column) -> Column:
    """Return whether a document line has an id and is not a description or subtotal line."""
    is_layout = line["detail_type"].isin(*_LAYOUT_LINE_TYPES).eqNullSafe(True)
    return F.isnotnull(line["id"]) & ~is_layout


def explode_lines(documents: DataFrame) -> DataFrame:
    """Return one flat row per posting line, with ``line_pos``, ``line_*`` and header columns."""
    header_columns = [name for name in documents.columns if name != "line"]
    lines = documents.select(
        *header_columns, F.posexplode("line").alias("line_pos", "line")
    )
    return flatten_structs(lines.filter(is_posting_line(F.col("line"))))


def item_accounts(items: DataFrame, *extra_columns: str) -> DataFrame:
    """Build an item lookup with the lines' join key and a struct of income and expense accounts."""
    accounts = alias_columns(
        item_income=F.col("income_account_ref.value"),
        item_expense=F.col("expense_account_ref.value"),
    )
    join_key = F.col("id").alias("line_detail_item_ref_value")
    return items.select(
        "company", join_key, *extra_columns, F.struct(*accounts).alias("item_accounts")
    )


def with_account(
    lines: DataFrame, items: DataFrame, entities: Mapping[str, Mapping[str, Any]]
) -> DataFrame:
    """Add ``acc_id`` to each line using its entity's ``account`` rule. Unknown items yield null.

    The rule is ``item_income``, ``item_expense`` (for lines that have an item) or ``line``.
    """
    line_account = F.col("line_detail_account_ref_value")
    has_item = F.isnotnull("line_detail_item_ref_value")
    account_by_rule = {
        "line": line_account,
        "item_income": F.col("item_accounts.item_income"),
        "item_expense": F.when(has_item, F.col("item_accounts.item_expense")).otherwise(
            line_account
        ),
    }
    unknown_rules = sorted(
        {str(spec.get("account")) for spec in entities.values()}
        - account_by_rule.keys()
    )
    if unknown_rules:
        raise ConfigError(f"unknown account rules: {', '.join(unknown_rules)}")
    account = map_values(
        "entity",
        {name: account_by_rule[spec["account"]] for name, spec in entities.items()},
    )
    return (
        skew_safe_join(
            lines, item_accounts(items), ["company", "line_detail_item_ref_value"]
        )
        .withColumn("acc_id", account)
        .drop("item_accounts")
    )


def split_party(lines: DataFrame) -> DataFrame:
    """Replace a line's party type and id with ``vendor_id``, ``customer_id`` and ``employee_id``.

    A missing vendor or customer falls back to the one in the document header.
    """

    def get_party_id(party_type: str) -> Column:
        is_of_type = F.col("line_detail_entity_type") == party_type
        return F.when(is_of_type, F.col("line_detail_entity_value"))

    return lines.withColumns(
        {
            "vendor_id": F.coalesce(get_party_id("Vendor"), "vendor_ref_value"),
            "customer_id": F.coalesce(get_party_id("Customer"), "customer_ref_value"),
            "employee_id": get_party_id("Employee"),
        }
    ).drop("line_detail_entity_type", "line_detail_entity_value")


def fact_lines(
    documents: DataFrame, items: DataFrame, entities: Mapping[str, Mapping[str, Any]]
) -> DataFrame:
    """Return the given entities' posting lines with account, parties, prefixed ids and line key."""
    return (
        explode_lines(documents.filter(F.col("entity").isin(*entities)))
        .transform(with_account, items, entities)
        .transform(split_party)
        .transform(prefix_ids, _FACT_ID_COLUMNS)
        .transform(prefix_ids, ["doc_number"], "-")
        .withColumn("line_key", line_key("entity", "id", "line_id"))
    )


def explode_links(facts: DataFrame) -> DataFrame:
    """Explode each fact line's linked transactions into ``txn_type`` and a prefixed ``txn_id``."""
    links = facts.select("*", F.inline("linked_txn")).drop("linked_txn")
    return prefix_ids(links, ["txn_id"])
