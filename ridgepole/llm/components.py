"""Distributed connected components for graphs of any size.

Alternates large-star and small-star steps (Kiveris et al., 2014), each accelerated by a local
union-find over a task's edges. Each step is correct under any partitioning of the edges, so a
high-degree node's edges can be split across tasks, and each task processes bounded chunks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgepole.llm.batches import map_partitions, store, stored_steps

_CHUNK_EDGES = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must have two non-null long columns. Direction is ignored and duplicates are allowed.
    """
    edges = edges.toDF("node", "root")
    with stored_steps(edges.sparkSession) as store_result:
        for iteration in count():
            symmetric_edges = edges.selectExpr(
                "stack(2, node, root, root, node) AS (node, root)"
            )
            edges = store(
                _hook_to_min_neighbour(
                    _hook_to_min_neighbour(
                        symmetric_edges, iteration, larger_only=True
                    ),
                    iteration,
                    larger_only=False,
                )
            )
            candidate_roots = edges.selectExpr(
                "stack(2, node, root, root, root) AS (node, root)"
            )
            root_conflicts = candidate_roots.groupBy("node").agg(
                (F.min("root") < F.max("root")).alias("open")
            )
            if not root_conflicts.filter("open").count():
                return store_result(edges.distinct())


def _hook_to_min_neighbour(
    edges: DataFrame, iteration: int, larger_only: bool
) -> DataFrame:
    """Partition edges by node, then link each node and its neighbours to their local root."""
    partitioned = edges.withColumn("lot", F.xxhash64("node", F.lit(iteration))).hint(
        "rebalance", "lot"
    )
    sorted_edges = partitioned.sortWithinPartitions("lot")
    return map_partitions(
        sorted_edges, partial(_hook_chunks, larger_only), "node long, root long"
    )


def _hook_chunks(larger_only: bool, slices: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for chunk in _chunks(slices):
        endpoints = np.stack([chunk["node"].to_numpy(), chunk["root"].to_numpy()])
        nodes, (centres, neighbours) = np.unique(endpoints, return_inverse=True)
        roots = _find_local_roots(centres, neighbours, len(nodes))
        emit_mask = np.zeros(len(nodes), bool)
        emit_mask[centres] = True
        emit_mask[neighbours[neighbours > centres] if larger_only else neighbours] = (
            True
        )
        emit_mask &= roots != np.arange(len(nodes))
        yield [nodes[emit_mask], nodes[roots[emit_mask]]]


def _chunks(slices: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    pending = []
    for batch in slices:
        pending.append(batch)
        if sum(map(len, pending)) >= _CHUNK_EDGES:
            yield pa.Table.from_batches(pending)
            pending = []
    if pending:
        yield pa.Table.from_batches(pending)


def _find_local_roots(left: np.ndarray, right: np.ndarray, n_nodes: int) -> np.ndarray:
    roots = np.arange(n_nodes)
    while (left != right).any():
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        left, right = roots[left], roots[right]
    return roots
