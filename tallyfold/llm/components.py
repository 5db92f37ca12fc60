"""Edge counts and connected components from the output of a tiled similarity join.

A similarity join compares two bounded blocks of rows at a time, called a tile. The edge count can
be quadratic in the tile size, so each tile emits only each node's edge count and local component.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.columns import alias_columns
from tallyfold.operators.joins import skew_safe_join
from tallyfold.workspace import materialize, replace_stage

TILE_SUMMARY_SCHEMA = "node bigint, n_links bigint, leader bigint"


def summarize_tile(
    tile: pa.Table, left_idx: np.ndarray, right_idx: np.ndarray
) -> pa.Table:
    """Reduce edges between row indices to one ``TILE_SUMMARY_SCHEMA`` row per connected node.

    Each row of ``tile`` is a ``node`` with a duplicate count, ``copies``. ``n_links`` sums its
    neighbours' copies, and ``leader`` is the smallest node ID reachable within the tile.
    """
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    src = np.concatenate([left_idx, right_idx])
    dst = np.concatenate([right_idx, left_idx])
    n_links = np.bincount(src, copies[dst], len(nodes)).astype(np.int64)
    leaders = nodes.copy()
    while np.any(leaders[left_idx] != leaders[right_idx]):
        np.minimum.at(leaders, src, leaders[dst])
    is_linked = n_links > 0
    return pa.table(
        {
            "node": nodes[is_linked],
            "n_links": n_links[is_linked],
            "leader": leaders[is_linked],
        }
    )


def merge_tile_summaries(summaries_df: DataFrame) -> DataFrame:
    """Return each connected ``node`` with its total ``n_links`` and its ``component``."""
    summaries_df = materialize(summaries_df)
    components_df = find_connected_components(summaries_df.select("node", "leader"))
    return (
        summaries_df.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(components_df, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )


def find_connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``component``, the minimum ID.

    Alternates small-star and large-star operations until every component is a star. In practice
    this takes a logarithmic number of iterations. The edge count never grows, and no task has to
    hold a whole component. See Kiveris et al., "Connected components in MapReduce and beyond"
    (2014).
    """
    endpoints = alias_columns(
        high=F.greatest(*pairs_df.columns), low=F.least(*pairs_df.columns)
    )
    edges_df = pairs_df.select(*endpoints).filter("high != low")
    while True:
        edges_df = replace_stage(
            edges_df, _large_star(_small_star(edges_df)).distinct()
        )
        if _is_star_forest(edges_df):
            return edges_df.toDF("node", "component")


def _find_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("parent"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    child = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        skew_safe_join(edges_df, _find_parents(edges_df), ["high"])
        .select(child, "parent")
        .toDF("high", "low")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = skew_safe_join(
        edges_df, _find_parents(edges_df).toDF("low", "parent"), ["low"]
    )
    return joined_df.select("high", F.coalesce("parent", "low").alias("low"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        *alias_columns(degree=F.count("*"), is_high=F.max("is_high"))
    )
    return degrees_df.filter("degree > 1 AND is_high = 1").count() == 0
