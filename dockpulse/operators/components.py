"""Connected components using iterative graph contraction."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.operators.skew import salted_join
from dockpulse.session import materialize, runs_on_executors

# A task contracts about this many edges at a time, which bounds its memory usage.
EDGES_AT_ONCE = 1 << 20


def connected_components(edges: DataFrame, locality: str = "node") -> DataFrame:
    """Label each ``node`` in the edge list (``node``, ``other_node``) with a representative node of its ``component``.

    Each task contracts the edges in its partition. Nodes that appear in several partitions connect the local
    components, and the resulting smaller graph is solved recursively. Each pass removes a constant fraction of the
    nodes on average, and nearly all of them if ordering by ``locality`` co-locates neighbours. The first pass is always
    range-partitioned; boundary edges are coalesced into one task only if their count is at most ``EDGES_AT_ONCE``.
    """
    edges = materialize(
        edges.select(F.col(locality).alias("locality"), "node", "other_node")
    )
    return _contract_ranges(edges, edges.count(), locality)


def _contract_ranges(
    edges: DataFrame, num_edges: int, locality: str = "node"
) -> DataFrame:
    """Compute connected components by contracting range partitions of the edges.

    Edges are emitted in both directions, with one partition per ``EDGES_AT_ONCE`` directed edges and at least one
    per core.
    """
    num_partitions = max(
        -(-2 * num_edges // EDGES_AT_ONCE),
        edges.sparkSession.sparkContext.defaultParallelism,
    )
    both_directions = F.array(
        F.array("node", "other_node"), F.array("other_node", "node")
    )
    directed_edges = edges.select("locality", F.explode(both_directions).alias("ends"))
    directed_edges = directed_edges.selectExpr(
        "locality", "ends[0] AS node", "ends[1] AS other_node"
    )
    partition_cols = (
        ["node", "other_node"]
        if locality == "node"
        else ["locality", "node", "other_node"]
    )
    partitioned_edges = directed_edges.repartitionByRange(
        num_partitions, *partition_cols
    )
    roots = materialize(
        partitioned_edges.mapInArrow(_contract_partition, "node bigint, root bigint")
    )
    labels = roots.groupBy("node").agg(
        F.min("root").alias("component"), F.collect_set("root").alias("roots")
    )

    boundary_edges = labels.select(
        F.explode(F.array_remove("roots", F.col("component"))), "component"
    )
    merged = _merge_boundary_components(
        boundary_edges.distinct().toDF("node", "other_node")
    ).toDF("component", "merged")
    relabelled = salted_join(
        roots.toDF("node", "component"),
        merged,
        "component",
        spread_by="node",
        how="left",
    )
    return relabelled.select(
        "node", F.coalesce("merged", "component").alias("component")
    ).distinct()


def _merge_boundary_components(boundary_edges: DataFrame) -> DataFrame:
    boundary_edges = materialize(boundary_edges)
    if (num_edges := boundary_edges.count()) <= EDGES_AT_ONCE:
        return boundary_edges.coalesce(1).mapInArrow(
            _contract_partition, "node bigint, component bigint"
        )
    return _contract_ranges(
        boundary_edges.withColumn("locality", F.col("node")), num_edges
    )


@runs_on_executors
def contract(root: np.ndarray, ends: np.ndarray, other_ends: np.ndarray) -> np.ndarray:
    """Add edges to the union-find array ``root`` and return the result. Each index maps to the smallest in its set."""
    while (roots_differ := root[ends] != root[other_ends]).any():
        ends = root[ends[roots_differ]]
        other_ends = root[other_ends[roots_differ]]
        root = root.copy()
        np.minimum.at(root, np.maximum(ends, other_ends), np.minimum(ends, other_ends))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
    return root


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[np.ndarray] = []
    for batch in filter(len, batches):
        buffer.append(
            np.stack([batch["node"].to_numpy(), batch["other_node"].to_numpy()], axis=1)
        )
        if sum(map(len, buffer)) >= EDGES_AT_ONCE:
            yield _find_roots(np.concatenate(buffer))
            buffer = []
    if buffer:
        yield _find_roots(np.concatenate(buffer))


def _find_roots(edges: np.ndarray) -> pa.RecordBatch:
    """Return each node's root. Roots are chosen in hash order so that node numbering cannot trigger the worst case."""
    nodes = pd.unique(edges.ravel())
    nodes = pd.Index(nodes[np.argsort(pd.util.hash_array(nodes))])
    root = contract(np.arange(len(nodes)), *map(nodes.get_indexer, edges.T))
    return pa.record_batch({"node": nodes.to_numpy(), "root": nodes.to_numpy()[root]})
