"""Explode the postings of parsed reports into rows.

Cells are matched by position to the column names in their file's header. Column positions are
resolved once per file, so schema drift adds no per-posting cost.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.config import DEFAULTS
from tallyfold.functions.columns import let_bind, build_struct
from tallyfold.functions.money import parse_amount
from tallyfold.functions.trees import flatten_tree
from tallyfold.functions.variants import FALSY_LITERALS, Json
from tallyfold.operators.report_schema import STRUCTURAL_COLUMNS, get_id_column_name
from tallyfold.operators.report_tree import (
    DATA,
    build_child_path,
    apply_to_document,
    get_node_at,
)

_POSTINGS_SCHEMA = "array<struct<type: string, ColData: array<map<string, string>>>>"


def postings(
    only: Sequence[str] = (), no_id_columns: Sequence[str] = DEFAULTS.no_id_columns
) -> Column:
    """Return a parsed report's postings as an array, or null if the report is invalid.

    Each posting has ``node_path``, ``acc_id``, ``acc_full`` and ``record``, a key-sorted map of
    its non-null source columns and companion id columns. Duplicate postings therefore have
    identical records, even if their files have different headers.

    Args:
        only: Columns to include in the record. If empty, all columns are included.
        no_id_columns: Source columns that have no companion id column.
    """
    return _build_posting_records(tuple(only), tuple(no_id_columns))


def explode_report_postings(
    parsed_reports: DataFrame,
    *passthrough_columns: str,
    only: Sequence[str] = (),
    no_id_columns: Sequence[str] = DEFAULTS.no_id_columns,
) -> DataFrame:
    """Explode :func:`postings` into rows, keeping each report's ``passthrough_columns``."""
    return parsed_reports.select(
        *passthrough_columns, F.inline(postings(only, no_id_columns))
    )


def report_cell_lists(
    parsed_reports: DataFrame, *passthrough_columns: str, names: str = "names"
) -> DataFrame:
    """Return one row per posting, with its cells as an array in ``record``.

    Each array element corresponds to one row of :func:`explode_report_cells`.

    Args:
        names: Array column listing the header names to read. Defaults to the full header.
    """
    return parsed_reports.select(
        *passthrough_columns, F.inline(_build_posting_cells(names))
    )


def explode_report_cells(
    parsed_reports: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return one row per posting and header name, with ``cell_value`` and ``cell_id``."""
    return (
        report_cell_lists(parsed_reports, *passthrough_columns)
        .select("*", F.inline("record"))
        .drop("record")
    )


def find_amount_position() -> Column:
    """Return the position of a parsed report's last ``amount`` column, or null if it has none."""
    return F.get(_find_column_positions(F.lit("amount")), 0)


def get_amount_at(node: Json, position: Column) -> Column:
    """Parse the amount at a cell position of a node or summary; null if missing or invalid."""
    cells = node["ColData"].cast("array<map<string, string>>")
    return let_bind(F.get(cells, position)["value"], parse_amount)


def collect_unvalidated_postings(section: Column) -> Column:
    """Return the postings at any depth under an unvalidated section, as variants."""

    def is_posting(node: Column) -> Column:
        return Json(node)["type"].cast("string").eqNullSafe(DATA)

    def get_children(node: Column) -> Column:
        return F.when(~is_posting(node), Json(node)["Rows"]["Row"].items())

    return F.filter(flatten_tree(F.array(section), get_children, "variant"), is_posting)


@dataclass(frozen=True, eq=False)
class _PostingAccessor:
    """Reads a posting's cells, given a column name's header positions in descending order."""

    node: Json
    cells: Column

    def value(self, positions: Column) -> Column:
        """Return the last cell's value: empty if the cell or value is missing, null for JSON null."""
        last_position = F.get(positions, 0)
        n_cells = F.size(self.cells)
        last_in_bounds = F.get(
            F.filter(positions, lambda position: position < n_cells), 0
        )
        cell = F.get(
            self.cells,
            F.when(last_position < n_cells, last_position).otherwise(last_in_bounds),
        )
        has_value_key = F.map_contains_key(cell, "value").eqNullSafe(True)
        return F.coalesce(cell["value"], F.when(~has_value_key, ""))

    def id(self, positions: Column) -> Column:
        """Return the last non-blank id."""

        def get_id_at(position: Column) -> Column:
            return F.get(self.cells, position)["id"]

        def has_id(position: Column) -> Column:
            id_text = get_id_at(position)
            raw_id = self.node.follow(F.format_string(".ColData[%d].id", position))
            return F.when(id_text.isin(*FALSY_LITERALS), raw_id.is_string()).otherwise(
                id_text != ""
            )

        return get_id_at(F.get(F.filter(positions, has_id), 0))


def _find_column_positions(name: Column) -> Column:
    positions = F.transform(
        "names", lambda header_name, position: F.when(header_name == name, position)
    )
    return F.reverse(F.filter(positions, F.isnotnull))


def _transform_postings(
    layout: Column, read_record: Callable[[_PostingAccessor, Column], Column]
) -> Column:
    """Return all postings with ``read_record(posting, layout)`` as the record.

    The layout is evaluated once per report.
    """

    def may_contain_postings(node: Column) -> Column:
        return (node["n_children"] > 0) & F.isnotnull(node["acc_full"])

    def extract_section_postings(
        document: Json, bound_layout: Column, section: Column
    ) -> Column:
        def build_posting(child: Column, position: Column) -> Column:
            node_path = build_child_path(section["node_path"], position)
            accessor = _PostingAccessor(
                get_node_at(document, node_path), child["ColData"]
            )
            posting = build_struct(
                node_path=node_path,
                acc_id=section["acc_id"],
                acc_full=section["acc_full"],
                record=read_record(accessor, bound_layout),
            )
            return F.when(child["type"] == DATA, posting)

        children = get_node_at(document, section["node_path"])["Rows"]["Row"].cast(
            _POSTINGS_SCHEMA
        )
        return F.filter(F.transform(children, build_posting), F.isnotnull)

    def extract_report_postings(document: Json, bound_layout: Column) -> Column:
        sections = F.filter("nodes", may_contain_postings)
        return F.flatten(
            F.transform(
                sections, partial(extract_section_postings, document, bound_layout)
            )
        )

    all_postings = apply_to_document(
        lambda document: let_bind(layout, partial(extract_report_postings, document))
    )
    return F.when(F.col("sound"), all_postings)


@cache
def _build_posting_records(
    only: tuple[str, ...], no_id_columns: tuple[str, ...]
) -> Column:
    def build_column_fields(name: Column) -> Column:
        def build_field(output_name: Column, is_id: bool) -> Column:
            return build_struct(
                key=output_name,
                value=build_struct(is_id=is_id, positions=_find_column_positions(name)),
            )

        id_name = get_id_column_name(name, no_id_columns)
        unshadowed_id_name = F.when(~F.array_contains("names", id_name), id_name)
        return F.array(build_field(name, False), build_field(unshadowed_id_name, True))

    def is_selected(field: Column) -> Column:
        return (
            field["key"].isin(*only)
            if only
            else ~field["key"].isin(*STRUCTURAL_COLUMNS)
        )

    def read_record(posting: _PostingAccessor, layout: Column) -> Column:
        def read_field(_: Column, field: Column) -> Column:
            positions = field["positions"]
            return F.when(field["is_id"], posting.id(positions)).otherwise(
                posting.value(positions)
            )

        return F.map_filter(
            F.transform_values(layout, read_field), lambda _, value: F.isnotnull(value)
        )

    fields = F.filter(
        F.flatten(F.transform(F.array_distinct("names"), build_column_fields)),
        is_selected,
    )
    return _transform_postings(F.map_from_entries(F.sort_array(fields)), read_record)


@cache
def _build_posting_cells(names: str) -> Column:
    def read_cells(posting: _PostingAccessor, layout: Column) -> Column:
        return F.transform(
            layout,
            lambda column: build_struct(
                column_name=column["name"],
                cell_value=posting.value(column["positions"]),
                cell_id=posting.id(column["positions"]),
            ),
        )

    layout = F.transform(
        F.array_distinct(names),
        lambda name: build_struct(name=name, positions=_find_column_positions(name)),
    )
    return _transform_postings(layout, read_cells)
