"""Connected components by randomised contraction (based on Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct, xxhash64

from orderloom.operators.joins import lookup_join
from orderloom.sources.scratch import ScratchTable, materialize

MAX_TASK_EDGES = 250_000

# Number of extra pointer jumps per contraction round. In a chain graph, few pointer paths are longer.
_POINTER_JUMPS = 2


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Label each ``node`` that has an edge (``a``, ``b``) to another node with a representative of its ``component``.

    In each round, a node points to whichever of itself and its neighbours has the lowest hash, and nodes with the same
    final target merge. This removes a constant fraction of nodes regardless of their ids, so any chain takes O(log n)
    rounds of decreasing size. Neighbours are aggregated, never collected or paired, so high-degree nodes are safe.
    Once at most ``max_task_edges`` edges remain, a single task finishes the computation in memory.
    """
    remaining = _write_edges(edges)
    contractions = []
    while remaining.measured["edges"] > max_task_edges:
        merge_targets = materialize(
            _select_merge_targets(remaining.rows, seed=len(contractions)), "contraction"
        )
        contractions.append(merge_targets)
        previous = remaining
        remaining = _write_edges(
            _remap_nodes(
                _remap_nodes(remaining.rows, "a", merge_targets), "b", merge_targets
            )
        )
        previous.discard()

    final_edges = remaining.rows.toDF("node", "component")
    labels = final_edges.coalesce(1).mapInArrow(_contract_partition, final_edges.schema)
    for merge_targets in reversed(contractions):
        labels = _remap_nodes(merge_targets, "component", labels)
    return labels.select("node", "component")


def local_connected_components(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map each node to the smallest node in its component, in memory, giving fewer edges with the same components."""
    nodes, node_indices = np.unique(np.concatenate([a, b]), return_inverse=True)
    (a, b), labels = np.split(node_indices, 2), np.arange(len(nodes))
    while len(a):
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        a, b = labels[a], labels[b]
        a, b = a[a != b], b[a != b]
    return nodes, nodes[labels]


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        endpoints = pa.concat_arrays(
            [batch[side] for side in (0, 1) for batch in edge_batches]
        ).dictionary_encode()
        nodes, labels = local_connected_components(
            *np.split(endpoints.indices.to_numpy(), 2)
        )
        yield pa.record_batch(
            {
                "node": endpoints.dictionary.take(nodes),
                "component": endpoints.dictionary.take(labels),
            }
        )


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    neighbours = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
    )
    min_hash_neighbour = F.min(struct(xxhash64("neighbour", lit(seed)), "neighbour"))[
        "neighbour"
    ]
    pointers = targets = neighbours.groupBy("node").agg(
        min_hash_neighbour.alias("component")
    )
    for _ in range(_POINTER_JUMPS):
        targets = _remap_nodes(targets, "component", pointers)
    return targets


def _remap_nodes(df: DataFrame, column: str, pointers: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its target in ``pointers``, leaving unmapped nodes unchanged."""
    joined = lookup_join(
        df, pointers.selectExpr(f"node AS {column}", "component AS _next"), column
    )
    return joined.selectExpr(
        f"coalesce(_next, {column}) AS {column}", f"* EXCEPT (_next, {column})"
    )


def _write_edges(edges: DataFrame) -> ScratchTable:
    distinct_edges = (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    return ScratchTable(distinct_edges, "edges", edges=count("*"))
