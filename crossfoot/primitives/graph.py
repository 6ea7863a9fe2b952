"""Connected components for clustering transitively linked records.

Uses alternating large-star and small-star contraction (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014). A path of n edges converges in about log n iterations. Each iteration uses partial
aggregation and salted joins, so a node's neighbours are never collected in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from crossfoot.functions.columns import alias_columns
from crossfoot.primitives.joins import skew_safe_join
from crossfoot.sources.scratch import materialize, materialize_if_large


def cluster_members(
    memberships: DataFrame, member_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Cluster members that share a group, directly or transitively. Member and group columns must be non-null.

    Returns each member that shares a group with another, with `cluster_id` (the cluster's minimum member)
    and `cluster_size`. Each group is linked as a star around its minimum member to avoid pairwise edges.
    """
    memberships = materialize_if_large(
        memberships.select(member_col, *group_cols).distinct()
    )
    hubs = memberships.groupBy(*group_cols).agg(
        *alias_columns(hub=F.min(member_col), _greatest=F.max(member_col))
    )
    hubs = materialize_if_large(hubs.filter("hub < _greatest").drop("_greatest"))
    member_hubs = materialize(
        skew_safe_join(memberships, hubs, group_cols, "inner")
        .select(member_col, "hub")
        .distinct()
    )

    # Only members of multiple groups connect different stars, so the remaining graph is usually tiny.
    min_hubs = member_hubs.groupBy(member_col).agg(F.min("hub").alias("node"))
    hub_edges = skew_safe_join(member_hubs, min_hubs, member_col).select("hub", "node")
    labelled = skew_safe_join(min_hubs, find_connected_components(hub_edges), "node")
    labelled = labelled.select(member_col, coalesce("root", "node").alias("cluster_id"))
    cluster_sizes = labelled.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    return skew_safe_join(labelled, materialize_if_large(cluster_sizes), "cluster_id")


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, its component's minimum node. Root nodes are omitted."""
    src_col, dst_col = edge_list.columns
    edges = edge_list.select(
        *alias_columns(node=greatest(src_col, dst_col), parent=least(src_col, dst_col))
    )
    edges = materialize(edges.filter("node > parent").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize_if_large(_large_star(edges))))
    return edges.withColumnRenamed("parent", "root")


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    with_grandparents = skew_safe_join(
        edges, _get_min_parents(edges).withColumnRenamed("node", "parent"), "parent"
    )
    return with_grandparents.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent and attach its other parents to that minimum."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return (
        skew_safe_join(edges, _get_min_parents(edges), "node")
        .select(*alias_columns(node=child, parent="least"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree 1."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        *alias_columns(degree=count("*"), parents=F.sum("is_child"))
    )
    return degrees.filter("parents > 0 AND degree > 1").isEmpty()
