"""Distributed connected components, using joins and aggregations to scale to any graph size.

Randomised contraction shrinks the graph until no edges remain (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020). This takes a logarithmic number of iterations,
even on a long chain or a star.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.columns import alias_columns
from tallyfold.operators.joins import skew_safe_join
from tallyfold.workspace import materialize, replace_stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` linked to another node with its ``component``, the id of one member.

    Args:
        edges: Edge list with bigint ``source`` and ``target`` ids. Other columns are ignored.
    """
    leader_mappings = []
    edges = materialize(_normalize_edges(edges))
    for seed in count():
        leaders = materialize(_select_leaders(edges, seed))
        leader_mappings.append(leaders)
        contracted = _relabel(_relabel(edges, "source", leaders), "target", leaders)
        edges = replace_stage(edges, _normalize_edges(contracted))
        if edges.isEmpty():
            break

    labels = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        labels = replace_stage(labels, _relabel(mapping, "component", labels))
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = alias_columns(
        source=F.least("source", "target"), target=F.greatest("source", "target")
    )
    return edges.filter("source != target").select(*endpoints).distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the first of itself and its neighbours in a seeded random order."""
    min_endpoint = F.least(
        *(
            F.struct(
                F.xxhash64(endpoint, F.lit(seed)).alias("order"),
                F.col(endpoint).alias("id"),
            )
            for endpoint in ("source", "target")
        )
    )
    candidates = edges.select(
        *alias_columns(node=F.explode(F.array("source", "target")), first=min_endpoint)
    )
    return candidates.groupBy("node").agg(
        F.min_by("first.id", "first.order").alias("component")
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    labelled = skew_safe_join(
        df, labels.select("node", "component").toDF(column, "_label"), [column]
    )
    return labelled.withColumn(column, F.coalesce("_label", column)).select(*df.columns)
