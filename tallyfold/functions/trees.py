"""Traversal of trees of unknown depth nested within a single row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfold.functions.variants import MAX_NESTING_DEPTH

# ``aggregate`` cannot exit early and copies its accumulator at every step, so levels are traversed
# in stages and a finished traversal skips the rest. Their sum exceeds any document's depth.
_DEPTH_STAGES = [6, 30, 150, MAX_NESTING_DEPTH]


def flatten_tree(
    roots: Column, get_children: Callable[[Column], Column], node_type: str
) -> Column:
    """Flatten the trees at ``roots`` into one array of nodes in breadth-first order.

    The traversal is a single expression. It needs no shuffle or per-level job and also works on
    streaming DataFrames. It raises an error if unvisited nodes remain at the depth limit.

    Args:
        roots: Array of root nodes; null is treated as empty.
        get_children: Returns the array of a node's children, or null to stop descending.
        node_type: Data type of the nodes, as a DDL string.
    """

    def get_next_level(level: Column) -> Column:
        return F.flatten(F.filter(F.transform(level, get_children), F.isnotnull))

    def if_unfinished(levels: Column, expr: Column) -> Column:
        return F.when(F.size(F.element_at(levels, -1)) > 0, expr).otherwise(levels)

    def append_level(levels: Column, _: Column) -> Column:
        return if_unfinished(
            levels, F.concat(levels, F.array(get_next_level(F.element_at(levels, -1))))
        )

    def run_stage(levels: Column, n_levels: Column) -> Column:
        return if_unfinished(
            levels, F.aggregate(F.sequence(F.lit(1), n_levels), levels, append_level)
        )

    def check_finished(levels: Column) -> Column:
        return if_unfinished(levels, F.raise_error("a tree is deeper than its walk"))

    initial_levels = F.array(F.coalesce(roots, F.array())).cast(
        f"array<array<{node_type}>>"
    )
    return F.flatten(
        F.aggregate(F.lit(_DEPTH_STAGES), initial_levels, run_stage, check_finished)
    )
