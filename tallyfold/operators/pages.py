"""Parse and validate raw pages of transaction documents.

A malformed field does not fail its document or page, and a malformed page does not affect others.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.config import ConfigSchema
from tallyfold.functions.columns import (
    alias_columns,
    let_bind,
    evaluate_once,
    build_struct,
)
from tallyfold.functions.trees import flatten_tree
from tallyfold.functions.variants import Json, parse_json_document
from tallyfold.operators.versions import LAST_UPDATED_COLUMN, get_latest_records

HTTP_OK = 200

# Columns that identify a pull (one paginated request).
PULL_KEYS = ["company", "entity", "window_start"]


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page's JSON payload and add these columns:

    - ``problem``: null for a valid page, otherwise ``bad_status``, ``invalid_json``, or ``missing``
      or ``not_object`` for its ``QueryResponse``;
    - ``listed``: the elements of the array under the page's entity name, as variants;
    - ``n_documents``: the number of those elements that are objects.

    Pages without an ``http_status`` column, such as stored pages, are treated as HTTP 200.
    """
    response = Json.document("_page")["QueryResponse"]
    status = F.col("http_status") if "http_status" in pages.columns else F.lit(HTTP_OK)
    problem = (
        F.when(~status.eqNullSafe(HTTP_OK), "bad_status")
        .when(~Json.document("_page").is_object(), "invalid_json")
        .when(~response.exists(), "missing")
        .when(~response.is_object(), "not_object")
    )
    elements = response.cast("map<string, array<variant>>")[F.col("entity")]
    object_markers = response.cast("map<string, array<struct<>>>")[F.col("entity")]
    n_documents = F.coalesce(
        F.array_size(F.array_compact(object_markers)), F.lit(0)
    ).cast("bigint")
    return (
        pages.withColumn("_page", evaluate_once(parse_json_document("payload")))
        .withColumn("problem", evaluate_once(problem))
        .withColumn("listed", F.when(F.isnull("problem"), elements))
        .withColumn(
            "n_documents", F.when(F.isnull("problem"), n_documents).otherwise(0)
        )
        .drop("_page")
    )


def explode_raw_documents(
    parsed_pages: DataFrame, with_page_rows: bool = False
) -> DataFrame:
    """Return one row per document, with its ``raw`` variant, ``position`` and page columns.

    If ``with_page_rows`` is set, every page, valid or not, also gets a row at position -1 so that
    pages and documents can be validated in a single pass.
    """
    elements = F.coalesce("listed", F.array())
    exploded_df = parsed_pages.select(
        "*", F.posexplode(F.concat(F.array(F.lit(None)), elements))
    )
    should_keep = Json(F.col("col")).is_object() | (
        F.lit(with_page_rows) & (F.col("pos") == 0)
    )
    return (
        exploded_df.filter(should_keep)
        .withColumns({"position": F.col("pos") - 1, "raw": F.col("col")})
        .drop("pos", "col", "listed", "payload")
    )


def parse_document_fields(documents: DataFrame) -> DataFrame:
    """Add the declared fields of each ``raw`` document, with null for missing or mistyped ones."""
    return documents.select("*", *_document_fields())


def parse_dimension_objects(documents: DataFrame) -> DataFrame:
    """Parse ``raw`` documents from a snapshot taken at ``extracted_at`` into dimension objects."""
    raw = Json(F.col("raw"))
    fields = alias_columns(
        id=raw["Id"].text(),
        name=F.coalesce(raw["Name"].text(), raw["DisplayName"].text()),
        active=raw["Active"].cast("boolean"),
        acct_num=raw["AcctNum"].text(),
        account_type=raw["AccountType"].text(),
        parent_ref=_ref(raw["ParentRef"]),
        income_account_ref=_ref(raw["IncomeAccountRef"]),
        expense_account_ref=_ref(raw["ExpenseAccountRef"]),
        due_days=raw["DueDays"].cast("int"),
    )
    return documents.select("company", "entity", "extracted_at", *fields)


def validate_documents(pages: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Parse raw pages into page rows and typed documents, and flag the invalid ones.

    An invalid page, or a document with no id or update time, gets a ``reason`` and keeps its
    ``original`` JSON. Set ``keep_raw`` to retain the ``raw`` column, so a job can select only the
    fields it needs now and parse the rest later with :func:`parse_document_fields`.
    """
    is_page = F.col("position") < 0
    reason = (
        F.when(is_page, F.col("problem"))
        .when(F.isnull("id"), "no_id")
        .when(F.isnull(LAST_UPDATED_COLUMN), "no_update_time")
    )
    invalid_payload = F.when(F.isnotnull("problem"), F.col("payload"))
    parsed_pages = parse_pages(pages).withColumn("original", invalid_payload)
    original_json = F.when(is_page, F.col("original")).when(
        F.isnotnull(reason), F.to_json("raw")
    )
    parsed_df = parse_document_fields(
        explode_raw_documents(parsed_pages, with_page_rows=True)
    )
    validated_df = parsed_df.withColumns({"reason": reason, "original": original_json})
    return validated_df if keep_raw else validated_df.drop("raw")


def find_schema_violations(value: Json, schema: ConfigSchema) -> Column:
    """Check a JSON object for required keys, returning an array of ``path`` and ``problem``.

    A key with a nested schema must hold an object; other keys may hold any type.
    """
    return F.array_compact(F.array(*_build_schema_checks(value, schema, "")))


def extract_field_paths(raw: Column) -> Column:
    """Return a document's keys at every depth, as an array of ``path`` and ``json_type``.

    Paths mark each array level with ``[]``, e.g. ``Line[].Amount``.
    """

    def get_children(node: Column) -> Column:
        def build_key_node(entry: Column) -> Column:
            path = F.concat_ws(".", node["path"], entry["key"])
            return build_struct(path=path, is_key=True, value=entry["value"])

        def build_element_node(element: Column) -> Column:
            return build_struct(
                path=F.concat(node["path"], F.lit("[]")), is_key=False, value=element
            )

        value = Json(node["value"])
        entries = F.map_entries(value.cast("map<string, variant>"))
        return F.coalesce(
            F.transform(entries, build_key_node),
            F.transform(value.items(), build_element_node),
        )

    roots = F.array(build_struct(path=None, is_key=False, value=raw))
    nodes = flatten_tree(
        roots, get_children, "struct<path: string, is_key: boolean, value: variant>"
    )
    return F.transform(
        F.filter(nodes, lambda node: node["is_key"]),
        lambda node: build_struct(
            path=node["path"], json_type=Json(node["value"]).type_name()
        ),
    )


def compute_pull_progress(
    parsed_pages: DataFrame, pull_keys: Sequence[str] = PULL_KEYS
) -> DataFrame:
    """Return each paginated pull's counts, ``complete`` flag and, if incomplete, ``resume_page``.

    The candidate page numbers are 1, each valid page's number and the number after it. The smallest
    candidate with no valid page is the first gap, which is found without sorting the pages.
    """
    is_valid_page = F.isnull("problem") & (F.col("page_no") >= 1)
    attempts = parsed_pages.select(
        *pull_keys,
        "fetched_at",
        "page_id",
        *alias_columns(
            page_no=F.when(is_valid_page, F.col("page_no")).cast("bigint"),
            n_documents=F.when(is_valid_page, F.col("n_documents")),
            is_full=F.col("n_documents") >= F.col("max_results"),
        ),
    )
    candidate_numbers = F.array_distinct(
        F.array(F.lit(1), "page_no", F.col("page_no") + 1)
    )
    is_current_page = F.col("number") == F.col("page_no")
    page_stats = (
        get_latest_records(attempts, [*pull_keys, "page_no"], ["fetched_at", "page_id"])
        .withColumn("number", F.explode(F.array_compact(candidate_numbers)))
        .groupBy(*pull_keys, "number")
        .agg(
            *(
                F.max(F.when(is_current_page, F.col(name))).alias(name)
                for name in ("page_no", "n_documents", "is_full")
            )
        )
    )
    last_page = F.coalesce(F.max("page_no"), F.lit(0))
    first_missing_page = F.min(F.when(F.isnull("page_no"), F.col("number")))
    is_complete = (first_missing_page > last_page) & F.max_by(
        "is_full", "page_no"
    ).eqNullSafe(False)
    return page_stats.groupBy(*pull_keys).agg(
        *alias_columns(
            n_pages=F.count("page_no"),
            n_documents=F.coalesce(F.sum("n_documents"), F.lit(0)),
            last_page=last_page.cast("int"),
            resume_page=F.when(~is_complete, first_missing_page).cast("int"),
            complete=is_complete,
        )
    )


def _build_schema_checks(
    value: Json, schema: ConfigSchema, prefix: str
) -> Iterator[Column]:
    for key, child_schema in schema.items():
        path = prefix + key
        is_nested = isinstance(child_schema, Mapping)
        is_missing = value.is_object() & ~value[key].exists()
        yield F.when(is_missing, build_struct(path=path, problem="missing"))
        if is_nested:
            is_not_object = value[key].exists() & ~value[key].is_object()
            yield F.when(is_not_object, build_struct(path=path, problem="not_object"))
            yield from _build_schema_checks(value[key], child_schema, f"{path}.")


def _ref(value: Json) -> Column:
    return F.when(value.is_object(), build_struct(value=value["value"].text()))


def _parse_line_detail(raw: Column) -> Column:
    detail = Json(raw)
    party = build_struct(
        type=detail["Entity"]["type"].text(), value=detail["Entity"]["value"].text()
    )
    fields = build_struct(
        account_ref=_ref(detail["AccountRef"]),
        item_ref=_ref(detail["ItemRef"]),
        class_ref=_ref(detail["ClassRef"]),
        txn_ref=_ref(detail["TxnRef"]),
        posting_type=detail["PostingType"].text(),
        entity=F.when(detail["Entity"].is_object(), party),
    )
    return F.when(detail.is_object(), fields)


def _line(raw: Column) -> Column:
    line = Json(raw)
    detail = F.try_element_at(
        line.cast("map<string, variant>"), line["DetailType"].text()
    )
    return build_struct(
        id=line["Id"].text(),
        detail_type=line["DetailType"].text(),
        amount=line["Amount"].amount(),
        description=line["Description"].text(),
        detail=let_bind(detail, _parse_line_detail),
    )


def _link(raw: Column) -> Column:
    return build_struct(
        txn_id=Json(raw)["TxnId"].text(), txn_type=Json(raw)["TxnType"].text()
    )


@cache
def _document_fields() -> list[Column]:
    """Return the source fields, renamed and cast to match the ``txn_documents`` schema."""
    document = Json(F.col("raw"))
    return alias_columns(
        id=document["Id"].text(),
        doc_number=document["DocNumber"].text(),
        txn_date=document["TxnDate"].text(),
        due_date=document["DueDate"].text(),
        total_amt=document["TotalAmt"].amount(),
        private_note=document["PrivateNote"].text(),
        meta_data=build_struct(
            create_time=document["MetaData"]["CreateTime"].instant(),
            last_updated_time=document["MetaData"]["LastUpdatedTime"].instant(),
        ),
        vendor_ref=_ref(document["VendorRef"]),
        customer_ref=_ref(document["CustomerRef"]),
        farm_ref=_ref(document["FarmRef"]),
        line=F.transform(document["Line"].items(), _line),
        linked_txn=F.transform(document["LinkedTxn"].items(), _link),
    )
