"""Parse nested accounting reports and classify their nodes.

A report is one JSON document: a header of column titles and a tree of sections whose leaves are
postings. Each document is processed within its own row, so these steps never shuffle and a
malformed file cannot affect another. Memory use scales with the size of a single document.

Nodes are addressed by their path in the parsed document instead of being copied out of it, so
the cost is O(size) rather than O(size * depth). The larger expressions are slow to build from
Python and are therefore cached.
"""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.columns import let_bind, evaluate_once, build_struct
from tallyfold.functions.trees import flatten_tree
from tallyfold.functions.variants import Json, parse_json_document

# Key columns that identify the slice a report covers.
SLICE_KEYS = ["company", "dataset", "period_start"]

# The seven kinds of node.
DATA = "Data"
SUMMARY_ONLY = "Summary Only"
CATEGORY_END = "Category End"
PARENT_DATA = "Include Data For Parent"
CATEGORY = "Category"
ACCOUNT = "Account"
UNSPECIFIED_ACCOUNT = "Unspecified Account"

OPEN_KINDS = (ACCOUNT, CATEGORY, PARENT_DATA)
PRUNED_KINDS = (SUMMARY_ONLY, CATEGORY_END, UNSPECIFIED_ACCOUNT)

_UNSPECIFIED_TITLE = "Not Specified"

# Minimal projection of a node list: each "outline" has only the fields needed for classification.
_OUTLINES_SCHEMA = """array<struct<
    type: string, ColData: array<struct<>>, Header: variant, Summary: map<string, struct<>>,
    Rows: map<string, array<struct<>>>>>"""

_NODE_SCHEMA = """struct<
    node_path: string, kind: string, acc_id: string, acc_full: string, category_path: string,
    n_children: int, faulty: boolean>"""


def parse_headers(reports: DataFrame) -> DataFrame:
    """Parse each ``payload`` and add these columns, which are null if parsing fails:

    - ``document``: the parsed JSON;
    - ``titles``: the header's column titles;
    - ``names``: the titles normalized to column names.
    """
    for name, column in _header_columns().items():
        reports = reports.withColumn(name, column)
    return reports


def parse_reports(
    reports: DataFrame, keep_unspecified: bool = False, list_postings: bool = False
) -> DataFrame:
    """Parse and validate each ``payload``.

    Returns one row per report, with the columns from :func:`parse_headers` and:

    - ``nodes``: the visited nodes with their path, kind, account and categories;
    - ``file_error``: ``json``, ``header`` or ``type`` if traversal could not start;
    - ``sound``: whether the file and all visited nodes are valid;
    - ``n_leaves``: the number of postings in a valid report.

    Args:
        keep_unspecified: Treat "Not Specified" as an account with a null id. Otherwise the
            postings under it, which belong to no account, are skipped.
        list_postings: Include valid postings in ``nodes`` instead of only counting them.
    """
    is_valid = F.isnull("file_error") & ~F.array_contains("nodes.faulty", True)
    # Every node except the root is the child of a section in OPEN_KINDS.
    n_postings = F.aggregate(
        "nodes",
        F.lit(1),
        lambda acc, node: acc + node["n_children"] - (node["kind"] != DATA).cast("int"),
    )
    return (
        parse_headers(reports)
        .withColumn(
            "nodes", evaluate_once(_traverse_tree(keep_unspecified, list_postings))
        )
        .withColumn("file_error", _file_error())
        .withColumns(
            {"sound": is_valid, "n_leaves": F.when(is_valid, n_postings).cast("bigint")}
        )
        .withColumn("nodes", F.slice("nodes", 2, F.size("nodes")))
    )


def apply_to_document(func: Callable[[Json], Column]) -> Column:
    """Apply ``func`` to a parsed report's ``document``, for expressions that access many nodes.

    Every read of a variant column copies the whole value, so this reads it only once.
    """
    return let_bind(F.col("document"), lambda document: func(Json.document(document)))


def get_node_at(document: Json, node_path: Column) -> Json:
    """Return the node at a path such as ``0.2.1``, or the root if the path is null."""
    positions = F.replace(node_path, F.lit("."), F.lit("].Rows.Row["))
    json_path = F.concat(F.lit(".Rows.Row["), positions, F.lit("]"))
    return document.follow(F.coalesce(json_path, F.lit("")))


def build_child_path(node_path: Column, position: Column) -> Column:
    """Build the path of a node's child at ``position``."""
    segment = position.cast("string")
    return F.coalesce(F.concat(node_path, F.lit("."), segment), segment)


def parse_node_path(node_path: Column) -> Column:
    """Parse a path into an integer array that sorts in document order."""
    return F.split(node_path, r"\.").cast("array<int>")


def get_ancestor_paths(node_path: Column) -> Column:
    """Return the paths of a node's ancestor sections. The node must not be top-level."""
    depths = F.sequence(F.lit(1), F.regexp_count(node_path, F.lit(r"\.")))
    return F.transform(
        depths,
        lambda depth: F.call_function("substring_index", node_path, F.lit("."), depth),
    )


@cache
def _header_columns() -> dict[str, Column]:
    columns = Json.document("document")["Columns"]["Column"].items()
    titles = let_bind(
        F.transform(columns, lambda column: Json(column)["ColTitle"].text()),
        lambda raw_titles: F.when(F.forall(raw_titles, F.isnotnull), raw_titles),
    )
    names = F.transform("titles", lambda title: F.lower(F.translate(title, " /", "__")))
    return {
        "document": evaluate_once(parse_json_document("payload")),
        "titles": evaluate_once(titles),
        "names": evaluate_once(names),
    }


@cache
def _file_error() -> Column:
    rows = Json.document("document")["Rows"]
    is_malformed = F.when(
        rows.is_object(), F.when(~rows["Row"].is_list(), rows["Row"].is_filled())
    ).otherwise(rows.is_filled())
    return (
        F.when(F.isnull("document"), "json")
        .when(F.isnull("names"), "header")
        .when(is_malformed, "type")
    )


def _classify_node(outline: Column, node: Json, keep_unspecified: bool) -> Column:
    """Return a node's kind, or null. The full node is read only if its outline is insufficient."""
    label = Json(outline["Header"])["ColData"][0]
    n_children = F.array_size(outline["Rows"]["Row"])
    has_summary = F.coalesce(
        _count_keys(outline["Summary"]) > 0, node["Summary"].is_filled()
    )
    kind_with_header = (
        F.when(label["id"].is_filled(), ACCOUNT)
        .when(label["value"].cast("string") != _UNSPECIFIED_TITLE, CATEGORY)
        .otherwise(ACCOUNT if keep_unspecified else UNSPECIFIED_ACCOUNT)
    )
    kind_without_header = (
        F.when(n_children > 0, PARENT_DATA)
        .when((n_children == 0) | (_count_keys(outline["Rows"]) == 0), CATEGORY_END)
        .when(~node["Rows"].exists(), SUMMARY_ONLY)
    )
    section_kind = F.when(F.isnull(outline["Header"]), kind_without_header).when(
        (n_children > 0) & label["value"].is_filled(), kind_with_header
    )
    return F.when(
        outline["type"] == DATA, F.when(F.size(outline["ColData"]) > 0, DATA)
    ).when((outline["type"] == "Section") & has_summary, section_kind)


def _count_keys(mapping: Column) -> Column:
    return F.array_size(F.map_keys(mapping))


def _is_valid_posting(parent: Column, outline: Column) -> Column:
    return (
        (outline["type"] == DATA)
        & F.size(outline["ColData"]).between(1, F.size("names"))
        & F.isnotnull(parent["acc_full"])
        & F.forall(outline["ColData"], F.isnotnull)
    ).eqNullSafe(True)


def _build_node_struct(
    parent: Column, outline: Column, node_path: Column, kind: Column
) -> Column:
    def inherit_or_override(
        name: str, override_kind: str, override_value: Column
    ) -> Column:
        return F.when(kind == override_kind, override_value).otherwise(parent[name])

    label = Json(outline["Header"])["ColData"][0]
    title = label["value"].cast("string")
    category_path = F.concat_ws(" > ", parent["category_path"], title)
    account_id = F.when(label["id"].is_filled(), label["id"].cast("string"))
    return build_struct(
        node_path=node_path,
        kind=kind,
        acc_id=inherit_or_override("acc_id", ACCOUNT, account_id),
        acc_full=inherit_or_override("acc_full", ACCOUNT, title),
        category_path=inherit_or_override("category_path", CATEGORY, category_path),
        n_children=F.when(
            kind.isin(*OPEN_KINDS), F.size(outline["Rows"]["Row"])
        ).otherwise(0),
        faulty=F.when(kind == DATA, ~_is_valid_posting(parent, outline)).otherwise(
            F.isnull(kind)
        ),
    )


@cache
def _traverse_tree(keep_unspecified: bool, list_postings: bool) -> Column:
    """Return the visited nodes, preceded by a synthetic root node for the report itself."""

    def get_children(document: Json, parent: Column) -> Column:
        def visit(outline: Column, position: Column) -> Column:
            node_path = build_child_path(parent["node_path"], position)
            node = let_bind(
                _classify_node(
                    outline, get_node_at(document, node_path), keep_unspecified
                ),
                partial(_build_node_struct, parent, outline, node_path),
            )
            return (
                node
                if list_postings
                else F.when(~_is_valid_posting(parent, outline), node)
            )

        rows = get_node_at(document, parent["node_path"])["Rows"]["Row"]
        outlines = F.when(parent["n_children"] > 0, rows.cast(_OUTLINES_SCHEMA))
        return F.filter(F.transform(outlines, visit), F.isnotnull)

    def flatten_document(document: Json) -> Column:
        root_node = build_struct(
            node_path=None,
            kind=CATEGORY,
            acc_id=None,
            acc_full=None,
            category_path=None,
            n_children=F.coalesce(
                F.array_size(document["Rows"]["Row"].outline()), F.lit(0)
            ),
            faulty=False,
        )
        roots = F.when(F.isnotnull("names"), F.array(root_node))
        return flatten_tree(roots, partial(get_children, document), _NODE_SCHEMA)

    return apply_to_document(flatten_document)
