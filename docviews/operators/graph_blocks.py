"""Task-local steps of the graph operators, each run on an edge block of bounded size."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sentinel distance for nodes that have not been reached yet.
UNREACHED = 2**31 - 1


def block_leaders(
    batches: Iterator[pa.RecordBatch], block_edges: int
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node connected to it, per block of ``(src, dst, src_rank, dst_rank)``."""
    return map(_find_component_leaders, _iter_edge_blocks(batches, block_edges))


def block_distances(
    batches: Iterator[pa.RecordBatch], block_edges: int
) -> Iterator[pa.RecordBatch]:
    """Relax each block of ``(src, dst, src_hops, dst_hops)`` edges and return the nodes whose distance decreased."""
    return map(_relax_distances, _iter_edge_blocks(batches, block_edges))


def _iter_edge_blocks(
    batches: Iterator[pa.RecordBatch], block_edges: int
) -> Iterator[pa.Table]:
    block, remaining_capacity = [], block_edges
    for batch in batches:
        while len(batch) >= remaining_capacity:
            yield pa.Table.from_batches([*block, batch[:remaining_capacity]])
            block, remaining_capacity, batch = (
                [],
                block_edges,
                batch[remaining_capacity:],
            )
        block.append(batch)
        remaining_capacity -= len(batch)
    if remaining_capacity < block_edges:
        yield pa.Table.from_batches(block)


def _relax_distances(edges: pa.Table) -> pa.RecordBatch:
    """Run a multi-source breadth-first search, seeding each node at its current distance."""
    src, dst, src_hops, dst_hops = (column.to_numpy() for column in edges.columns)
    nodes, first_indices, node_indices = np.unique(
        np.concatenate([src, dst]), return_index=True, return_inverse=True
    )
    initial_hops = np.concatenate([src_hops, dst_hops])[first_indices]
    neighbours = np.roll(node_indices, len(src))[np.argsort(node_indices)]
    degrees = np.bincount(node_indices)
    end_offsets = np.cumsum(degrees)
    by_distance = np.argsort(initial_hops)
    hops = initial_hops.copy()
    levels = np.append(initial_hops[by_distance], UNREACHED)

    frontier = np.empty(0, np.int64)
    n_seeded = 0
    level = levels[0]
    while level < UNREACHED:
        seeds = by_distance[n_seeded : levels.searchsorted(level, "right")]
        frontier = np.concatenate([frontier, seeds[hops[seeds] == level]])
        n_seeded = n_seeded + len(seeds)
        sizes = degrees[frontier]
        reached = neighbours[
            np.arange(sizes.sum())
            + np.repeat(end_offsets[frontier] - np.cumsum(sizes), sizes)
        ]
        frontier = np.unique(reached[hops[reached] > level + 1])
        hops[frontier] = level + 1
        level = level + 1 if len(frontier) else levels[n_seeded]
    return pa.record_batch(
        {"node": nodes[hops < initial_hops], "hops": hops[hops < initial_hops]}
    )


def _find_component_leaders(edges: pa.Table) -> pa.RecordBatch:
    src, dst, src_rank, dst_rank = (column.to_numpy() for column in edges.columns)
    _, first_indices, node_indices = np.unique(
        np.concatenate([src_rank, dst_rank]), return_index=True, return_inverse=True
    )
    nodes = np.concatenate([src, dst])[first_indices]
    endpoints = node_indices.reshape(2, -1)
    leader = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(leader, endpoints.max(axis=0), endpoints.min(axis=0))
        while (leader != leader[leader]).any():
            leader = leader[leader]
        endpoints = leader[endpoints]
    return pa.record_batch({"node": nodes, "leader": nodes[leader]})
