"""Clustering of similar items from MinHash signatures: LSH banding, exact verification and connected components.

Candidate pairs are never materialized. One central pivot is compared with the other members of its bucket, and the
resulting edges merge groups across all buckets. A bucket is resolved once all its members are in the same group,
which usually takes one pass for a cluster of near-duplicates. In unresolved buckets, more pivots are sampled from
outside the largest group, increasing with each pass, until every pair of members is either connected or compared.
The groups are therefore identical to those from comparing all pairs in each bucket.

Comparisons run in tiles of bounded size, each pairing a slice of a bucket's pivots with a slice of its members. A
tile emits only the edges that merge groups. Aggregates are materialized before being joined back, so that adaptive
query execution can split a skewed bucket across many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from crossfoot.functions.columns import alias_columns
from crossfoot.llm.segments import run_start_mask, run_offsets, segment_sums
from crossfoot.llm.words import hash_multipliers, hash_rows
from crossfoot.primitives.graph import find_connected_components
from crossfoot.sources.scratch import store

# Number of pivots sampled per bucket in the second pass, and the growth factor for each later pass.
SECOND_PIVOTS, PIVOT_GROWTH = 4096, 8

# Target number of items per bucket slice. A slice holds fewer items if they would exceed the element limit.
SLICE_ITEMS, SLICE_ELEMENTS = 512, 300_000

# Number of edges each task contracts in memory before connected components are computed across tasks.
LINKS_PER_TASK = 1_000_000

# Weights are stored in single precision, and rounding must not push a pair at the threshold below it.
SIMILARITY_TOLERANCE = 1e-7


class SparseVectors(NamedTuple):
    """Weighted sets, stored as non-empty segments of distinct elements and their weights."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def summing(
        cls, item_ids: np.ndarray, elements: np.ndarray, weights: np.ndarray
    ) -> SparseVectors:
        """Build one vector per item, summing the weights of duplicate elements. `item_ids` must be ascending."""
        order = np.lexsort((elements, item_ids))
        starts = np.flatnonzero(
            run_start_mask(elements[order]) | run_start_mask(item_ids)
        )
        return cls(
            elements[order][starts],
            segment_sums(weights[order], np.append(starts, len(order))),
            run_offsets(item_ids[starts]),
        )


class LshBanding(NamedTuple):
    """Banding for signatures of `bands * rows` samples. Two items share a bucket if all rows of any band match."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, num_samples: int, min_recall: float) -> LshBanding:
        """Choose the longest bands that reach `min_recall` at `threshold`, to minimize false positives."""
        for rows in range(num_samples, 0, -1):
            if (banding := cls(num_samples // rows, rows)).recall(
                threshold
            ) >= min_recall:
                return banding
        raise ValueError(
            f"{num_samples} samples cannot reach a recall of {min_recall} at a similarity of {threshold}."
        )

    @property
    def samples(self) -> int:
        """The signature length."""
        return self.bands * self.rows

    def recall(self, similarity: float) -> float:
        """Return the probability that two items with this similarity share a bucket."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def buckets(self, signatures: np.ndarray) -> pa.Array:
        """Return the list of bucket hashes for each signature, given as a row of unsigned samples."""
        hashes = hash_rows(signatures.reshape(-1, self.rows)).reshape(
            -1, self.bands
        ) + hash_multipliers(self.bands)
        return pa.FixedSizeListArray.from_arrays(
            hashes.view(np.int64).ravel(), self.bands
        ).cast(pa.list_(pa.int64()))


def assign_node_ids(items: DataFrame) -> DataFrame:
    """Add a unique `node` ID to each item and materialize the result, so that retries cannot change the IDs."""
    return store(items.withColumn("node", monotonically_increasing_id()))


def cluster_nodes(
    nodes: DataFrame, vectorize: Callable[[pa.Array], SparseVectors], threshold: float
) -> DataFrame:
    """Replace the `buckets`, `features` and `size` (element count) columns of materialized nodes with their `group`.

    Two nodes have an edge if they share a bucket and the weighted Jaccard similarity of their vectorized features
    is at least `threshold`. Each group is a connected component, identified by its minimum node ID.
    """
    load = greatest(
        lit(1 / SLICE_ITEMS), least(col("size") / SLICE_ELEMENTS, lit(1))
    ).alias("load")
    pending = _with_central_pivots(
        nodes.select("node", load, explode("buckets").alias("bucket"))
    )
    # Merge buckets that share a pivot, so that the pivot is compared with each node only once.
    candidates = pending.withColumn("bucket", col("pivot")).distinct()
    roots = nodes.select("node", col("node").alias("root")).filter("false")
    pivot_quota = SECOND_PIVOTS
    while num_cells := _estimate_cell_count(candidates):
        edges = _verify_candidates(
            _assign_tiles(candidates, nodes, num_cells), vectorize, threshold
        )
        roots = _connected_components(store(edges.union(roots)))
        remaining = pending.filter("NOT is_pivot AND NOT is_last_pass").select(
            "bucket", "node", "load"
        )
        if remaining.isEmpty():
            break
        candidates = pending = _with_outgroup_pivots(
            store(_assign_groups(remaining, roots)), pivot_quota
        )
        pivot_quota *= PIVOT_GROWTH
    return _assign_groups(nodes.drop("buckets", "features", "size"), roots)


def _assign_groups(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        rows.join(roots, "node", "left")
        .withColumn("group", coalesce("root", "node"))
        .drop("root")
    )


def _with_central_pivots(members: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets. The pivot is the member whose buckets have the highest total load.

    This is usually the original in a cluster of near-duplicates, which is similar to all its copies even when they
    are not similar to each other. A bucket with two members needs no further pass.
    """
    buckets = (
        members.groupBy("bucket")
        .agg(*alias_columns(count=F.count("*"), fill=F.sum("load")))
        .filter("count > 1")
    )
    nodes = members.join(store(buckets), "bucket").groupBy("node", "load")
    nodes = nodes.agg(
        *alias_columns(company=F.sum("fill"), buckets=collect_list("bucket"))
    )
    members = store(
        nodes.select("node", "load", "company", explode("buckets").alias("bucket"))
    )
    pivot_aggs = alias_columns(
        pivot=F.max(struct("company", "node"))["node"],
        member_slices=ceil(F.max("company")),
        is_last_pass=F.count("*") == 2,
    )
    members = members.drop("company").join(
        store(members.groupBy("bucket").agg(*pivot_aggs)), "bucket"
    )
    return store(
        members.selectExpr(
            "*", "node AS group", "node = pivot AS is_pivot", "1 AS pivot_slices"
        )
    )


def _with_outgroup_pivots(members: DataFrame, pivot_quota: int) -> DataFrame:
    """Return the members of unresolved buckets, sampling about `pivot_quota` pivots outside each one's largest group.

    If at most `pivot_quota` members are outside that group, they all become pivots and this pass resolves the bucket.
    """
    groups = members.groupBy("bucket", "group").agg(
        *alias_columns(count=F.count("*"), fill=F.sum("load"))
    )
    largest_group = F.max(struct("count", "group", "fill"))
    outgroup_count = F.sum("count") - F.max("count")
    pivot_load = (
        (F.sum("fill") - largest_group["fill"])
        * pivot_quota
        / greatest(outgroup_count, lit(pivot_quota))
    )
    buckets = groups.groupBy("bucket").agg(
        *alias_columns(largest=largest_group["group"], outsiders=outgroup_count),
        *alias_columns(
            member_slices=ceil(F.sum("fill")), pivot_slices=ceil(pivot_load)
        ),
    )
    members = members.join(store(buckets.filter("outsiders > 0")), "bucket")
    is_pivot = (col("group") != col("largest")) & (
        pmod(xxhash64("node"), col("outsiders")) < pivot_quota
    )
    flag_columns = {
        "is_pivot": is_pivot,
        "is_last_pass": col("outsiders") <= pivot_quota,
    }
    return store(members.withColumns(flag_columns).drop("largest", "outsiders"))


def _estimate_cell_count(members: DataFrame) -> int | None:
    """Return the number of cells (UDF calls) that gives each about one slice's load, or None if there are no tiles."""
    replication_factor = col("pivot_slices") + when(
        col("is_pivot"), col("member_slices") - 1
    ).otherwise(0)
    return members.agg(ceil(F.sum(col("load") * replication_factor))).first()[0]


def _assign_tiles(members: DataFrame, nodes: DataFrame, num_cells: int) -> DataFrame:
    """Replicate each member's features across its column of the bucket's tile grid and, for pivots, its row too."""
    num_rows = col("pivot_slices")
    num_columns = col("member_slices")
    row, column = (
        pmod(xxhash64("node", lit(seed)), num_slices)
        for seed, num_slices in enumerate((num_rows, num_columns))
    )

    def strided_range(start: Column, count: Column, step: Column) -> Column:
        return sequence(start, start + (count - 1) * step, step)

    column_tiles = strided_range(column, num_rows, num_columns)
    row_tiles = strided_range(row * num_columns, num_columns, lit(1))
    tiles = when(col("is_pivot"), array_union(column_tiles, row_tiles)).otherwise(
        column_tiles
    )
    assignments = members.withColumn("place", explode(tiles)).select(
        "node",
        "group",
        xxhash64("bucket", "place").alias("tile"),
        (col("is_pivot") & (floor(col("place") / num_columns) == row)).alias(
            "is_pivot"
        ),
    )
    return assignments.join(nodes.select("node", "features"), "node").withColumn(
        "cell", pmod("tile", lit(num_cells))
    )


def _verify_candidates(
    tiled_df: DataFrame,
    vectorize: Callable[[pa.Array], SparseVectors],
    threshold: float,
) -> DataFrame:
    def verify_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("tile")
        elements, weights, offsets = vectorize(cell["features"].combine_chunks())
        groups = cell["group"].to_numpy()
        is_pivot = cell["is_pivot"].to_numpy()
        edges = []
        for start, end in pairwise(run_offsets(cell["tile"].to_numpy())):
            tile_slice = slice(offsets[start], offsets[end])
            tile = SparseVectors(
                elements[tile_slice],
                weights[tile_slice],
                offsets[start : end + 1] - offsets[start],
            )
            edges += _find_cross_group_edges(
                tile, groups[start:end], np.flatnonzero(is_pivot[start:end]), threshold
            )
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["one", "other"]
        )

    return tiled_df.groupBy("cell").applyInArrow(verify_cell, "one long, other long")


def _find_cross_group_edges(
    tile: SparseVectors, groups: np.ndarray, pivots: np.ndarray, threshold: float
) -> Iterator[tuple]:
    """Compare each pivot with the whole tile at once, yielding edges from its group to others with a similar item."""
    distinct_elements, element_ids = np.unique(tile.elements, return_inverse=True)
    total_weights = np.add.reduceat(tile.weights, tile.offsets[:-1])
    pivot_weights = np.zeros(len(distinct_elements))
    for pivot in pivots:
        if (groups == groups[pivot]).all():
            return
        pivot_slice = slice(*tile.offsets[pivot : pivot + 2])
        pivot_weights[element_ids[pivot_slice]] = tile.weights[pivot_slice]
        intersection = np.add.reduceat(
            np.minimum(pivot_weights.take(element_ids), tile.weights), tile.offsets[:-1]
        )
        pivot_weights[element_ids[pivot_slice]] = 0
        is_similar = intersection >= (threshold - SIMILARITY_TOLERANCE) * (
            total_weights + total_weights[pivot] - intersection
        )
        if matched_groups := set(groups[is_similar & (groups != groups[pivot])]):
            yield from ((groups[pivot], group) for group in matched_groups)
            groups = np.where(
                np.isin(groups, list(matched_groups)), groups[pivot], groups
            )


def _connected_components(edges: DataFrame) -> DataFrame:
    """Map each linked `node` to its component's `root`. The distributed merge runs only if there are multiple tasks."""
    num_partitions = edges.count() // LINKS_PER_TASK + 1
    contracted = (
        edges.repartition(num_partitions)
        .mapInArrow(_contract_edges, "node long, root long")
        .filter("node > root")
    )
    return (
        find_connected_components(contracted)
        if num_partitions > 1
        else store(contracted)
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one edge from each node to the minimum node in its local component."""
    edges = np.hstack(
        [
            np.empty((2, 0), np.int64),
            *(np.stack([batch["one"], batch["other"]]) for batch in batches),
        ]
    )
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    root = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    yield pa.record_batch({"node": nodes, "root": nodes[root]})
