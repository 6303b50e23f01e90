"""Distributed algorithms for graphs of variants or persons.

Nodes are integer IDs scoped to a `cohort`. Both algorithms range-partition the edges so that
neighbours tend to be co-located, resolve what they can within each partition, and iterate on the
cross-partition edges. Long chains therefore take few passes, and no component has to fit in a
single partition.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from genotally.runtime.batches import keyed_batch, iter_sorted_groups
from genotally.runtime.scratch import checkpoint, scratch_table

_MAX_BUFFERED_EDGES = 2**21
_OPEN, _FREE, _CLAIMED = range(3)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in edges `(cohort, a, b)` with `root`, the lowest node in its component."""
    symmetric = edges.select("cohort", "a", "b").union(edges.select("cohort", "b", "a"))
    partitioned = symmetric.repartitionByRange("cohort", "a", "b").sortWithinPartitions(
        "cohort", "a"
    )
    return _merge_partition_components(partitioned)


def connected_components_from_table(edges: DataFrame) -> DataFrame:
    """Compute `connected_components` for a materialized edge table `(a, b)` without cohorts.

    The first pass avoids a shuffle by coalescing the edges into partitions sized to fill each
    task's edge buffer.
    """
    n_partitions = 1 + edges.count() // _MAX_BUFFERED_EDGES
    coalesced = edges.coalesce(n_partitions).withColumn("cohort", lit(""))
    return _merge_partition_components(coalesced).drop("cohort")


def _merge_partition_components(edges: DataFrame) -> DataFrame:
    local_roots = checkpoint(
        edges.mapInArrow(
            _find_partition_components, "cohort string, node long, local_root long"
        )
    )
    roots = local_roots.groupBy("cohort", "node").agg(F.min("local_root").alias("root"))
    # A node with multiple local roots connects their components, so add edges between those roots.
    root_edges = checkpoint(
        local_roots.join(roots, ["cohort", "node"])
        .where(col("local_root") != col("root"))
        .select("cohort", col("root").alias("a"), col("local_root").alias("b"))
        .distinct()
    )
    if root_edges.isEmpty():
        return roots
    merged_roots = connected_components(scratch_table(root_edges)).toDF(
        "cohort", "root", "joint_root"
    )
    return roots.join(merged_roots, ["cohort", "root"], "left").select(
        "cohort", "node", coalesce("joint_root", "root").alias("root")
    )


def find_greedily_covered_nodes(edges: DataFrame) -> DataFrame:
    """Return the `(cohort, node)` pairs excluded from a greedy maximal independent set.

    Nodes are visited in order, and each uncovered node covers its neighbours. An edge points from
    `earlier` to the later `node` and carries that node's `turn` (visit order) and `place` (a
    partitioning key that keeps neighbours close together). Both are unique per node.
    """
    covered_dfs = []
    while True:
        edges = scratch_table(edges)
        pending = edges.select(
            "cohort", col("node").alias("earlier"), lit(True).alias("waits")
        )
        covered_dfs.append(
            checkpoint(
                edges.join(pending.distinct(), ["cohort", "earlier"], "left")
                .repartitionByRange("cohort", "place")
                .sortWithinPartitions("cohort", "turn")
                .select("cohort", "node", "earlier", "waits")
                .mapInArrow(_resolve_partition_nodes, "cohort string, node long")
            )
        )
        edges = checkpoint(
            edges.join(covered_dfs[-1], ["cohort", "node"], "left_anti").join(
                covered_dfs[-1].toDF("cohort", "earlier"),
                ["cohort", "earlier"],
                "left_anti",
            )
        )
        if edges.isEmpty():
            return reduce(DataFrame.union, covered_dfs)


def _find_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for (cohort,), cohort_batches in iter_sorted_groups(batches, ["cohort"]):
        buffer, n_buffered = [], 0
        for batch in cohort_batches:
            buffer.append(np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]))
            n_buffered += batch.num_rows
            if n_buffered >= _MAX_BUFFERED_EDGES:
                yield _find_local_roots(cohort, np.hstack(buffer))
                buffer, n_buffered = [], 0
        if buffer:
            yield _find_local_roots(cohort, np.hstack(buffer))


def _find_local_roots(cohort: str, edges: np.ndarray) -> pa.RecordBatch:
    """Find each node's lowest connected node using vectorized union-find with path compression."""
    nodes, endpoints = np.unique(edges.astype(np.int64), return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parent = np.arange(len(nodes))
    while (parent[endpoints[0]] != parent[endpoints[1]]).any():
        np.minimum.at(
            parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return keyed_batch({"cohort": cohort}, node=nodes, local_root=nodes[parent])


def _resolve_partition_nodes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's covered nodes. Nodes that depend on another partition stay unresolved."""
    for (cohort,), cohort_batches in iter_sorted_groups(batches, ["cohort"]):
        edges = pa.Table.from_batches(cohort_batches)
        nodes, endpoints = np.unique(
            [edges["node"], edges["earlier"]], return_inverse=True
        )
        dst, src = endpoints.reshape(2, -1)
        states = np.full(len(nodes), _OPEN, dtype=np.int8)
        states[src[edges["waits"].is_null().to_numpy()]] = _FREE
        _resolve_sequentially(states, *_resolve_vectorized(states, dst, src))
        yield keyed_batch(
            {"cohort": cohort}, node=nodes[states == _CLAIMED].astype(np.int64)
        )


def _resolve_vectorized(
    states: np.ndarray, dst: np.ndarray, src: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Resolve nodes in vectorized passes until progress stalls, and return the remaining edges."""
    while True:
        states[dst[states[src] == _FREE]] = _CLAIMED
        is_unresolved = states[dst] == _OPEN
        is_blocked = is_unresolved & (states[src] == _OPEN)
        states[dst[is_unresolved]] = _FREE
        states[dst[is_blocked]] = _OPEN
        dst, src = dst[is_blocked], src[is_blocked]
        if len(dst) >= 0.99 * len(is_blocked):
            return dst, src


def _resolve_sequentially(states: np.ndarray, dst: np.ndarray, src: np.ndarray) -> None:
    """Resolve remaining nodes (mostly long chains) one by one. Edges must be sorted by `turn`."""
    offsets = np.flatnonzero(np.diff(dst, prepend=-1))
    for node, predecessors in zip(dst[offsets], np.split(src, offsets[1:])):
        if (states[predecessors] == _FREE).any():
            states[node] = _CLAIMED
        elif (states[predecessors] == _CLAIMED).all():
            states[node] = _FREE
