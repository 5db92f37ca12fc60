"""Traverse parent-child hierarchies of arbitrary depth."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyfold.functions.columns import alias_columns
from tallyfold.operators.joins import get_max_group_size, skew_safe_join
from tallyfold.workspace import materialize, replace_stage

STATUS_OK = "ok"
STATUS_MISSING_PARENT = "lost_parent"
STATUS_CYCLE = "loop"

_JUMPS_PER_PASS = 3


def collapse_cycles(nodes: DataFrame, scope_keys: Sequence[str]) -> DataFrame:
    """Set ``parent_id`` and ``loop_id`` of every node in a cycle to that cycle's smallest id.

    Other nodes, including those that lead into a cycle, keep their parent and get a null
    ``loop_id``. Every ancestor chain keeps its final status but contains at most two nodes of a
    cycle. A cycle of any length therefore needs constant space per node and O(log n) passes.

    Args:
        nodes: The ``scope_keys`` columns, ``id`` (unique within a scope) and ``parent_id``.
    """
    initial_state = alias_columns(next_id=F.col("parent_id"), least=F.col("id"))
    paths = materialize(
        nodes.select(*scope_keys, "id", *initial_state).dropna(subset="next_id")
    )
    n_steps = 1
    # Once the step count reaches the number of remaining paths, any cycle has been fully traversed.
    while n_steps < get_max_group_size(paths, scope_keys):
        previous_paths = paths
        ancestor_state = F.struct("next_id", "least").alias("above")
        ancestors = previous_paths.select(
            *scope_keys, F.col("id").alias("next_id"), ancestor_state
        )
        for _ in range(_JUMPS_PER_PASS):
            paths = skew_safe_join(
                paths, ancestors, [*scope_keys, "next_id"], "inner"
            ).select(
                *scope_keys,
                "id",
                "above.next_id",
                F.least("least", "above.least").alias("least")
            )
        paths = replace_stage(previous_paths, paths)
        n_steps = n_steps * (_JUMPS_PER_PASS + 1)

    node_keys = [*scope_keys, "id"]
    reached_nodes = paths.select(*scope_keys, F.col("next_id").alias("id")).distinct()
    cycle_nodes = paths.join(reached_nodes, node_keys, "semi").select(
        *node_keys, F.col("least").alias("loop_id")
    )
    return nodes.join(cycle_nodes, node_keys, "left").withColumn(
        "parent_id", F.coalesce("loop_id", "parent_id")
    )


def resolve_ancestry(nodes: DataFrame, scope_keys: Sequence[str]) -> DataFrame:
    """Return each node's ``chain`` of distinct ids, from itself upwards, and its ``status``.

    The status indicates whether the chain ends at a root, at a missing parent, or in a cycle.

    Uses pointer jumping: each unresolved node appends the known chain of its next ancestor, so the
    resolved depth grows exponentially and a chain of 1,000 nodes takes five passes. Resolved nodes
    are not rewritten. Every node in a cycle lists the whole cycle; see :func:`collapse_cycles`.

    Args:
        nodes: The ``scope_keys`` columns, ``id`` (unique within a scope) and ``parent_id``. Any
            other column is returned as an array of its values along the chain.
    """
    extra_columns = nodes.drop(*scope_keys, "id", "parent_id").columns
    initial_state = {
        **{name: F.array(name) for name in extra_columns},
        "chain": F.array("id"),
        "status": F.when(F.isnull("parent_id"), STATUS_OK),
    }
    active_paths = materialize(
        nodes.withColumns(initial_state).withColumnRenamed("parent_id", "next_id")
    )
    all_paths, resolved_dfs = active_paths, []
    while True:
        for _ in range(_JUMPS_PER_PASS):
            active_paths = _jump_pointers(
                active_paths, all_paths, scope_keys, extra_columns
            )
        observation = Observation()
        updated_paths = materialize(
            active_paths.observe(observation, F.count_if(F.isnull("status")).alias("n"))
        )
        all_paths = reduce(DataFrame.union, resolved_dfs, updated_paths)
        if not observation.get["n"]:
            return all_paths.drop("next_id")
        resolved_dfs.append(updated_paths.filter(F.isnotnull("status")))
        active_paths = updated_paths.filter(F.isnull("status"))


def _jump_pointers(
    active_paths: DataFrame,
    all_paths: DataFrame,
    scope_keys: Sequence[str],
    extra_columns: Sequence[str],
) -> DataFrame:
    ancestor_state = F.struct("chain", "next_id", "status", *extra_columns).alias(
        "above"
    )
    ancestors = all_paths.select(
        *scope_keys, F.col("id").alias("next_id"), ancestor_state
    )
    joined_df = skew_safe_join(
        active_paths, ancestors, [*scope_keys, "next_id"]
    ).withColumn("length", F.array_size(F.array_union("chain", "above.chain")))

    def append_ancestor_values(name: str) -> Column:
        return F.coalesce(
            F.slice(F.concat(name, F.col("above")[name]), 1, F.col("length")), name
        )

    has_cycle = F.col("length") < F.size("chain") + F.size("above.chain")
    error_status = F.when(F.isnull("above"), STATUS_MISSING_PARENT).when(
        has_cycle, STATUS_CYCLE
    )
    return joined_df.withColumns(
        {
            **{
                name: append_ancestor_values(name) for name in ("chain", *extra_columns)
            },
            "next_id": F.when(~has_cycle, F.col("above.next_id")),
            "status": F.coalesce("status", error_status, "above.status"),
        }
    ).select(*active_paths.columns)
