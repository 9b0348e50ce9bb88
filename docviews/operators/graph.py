"""Iterative algorithms on undirected graphs.

Node ids are ``bigint``, and ``edges`` contains each edge once as ``(src, dst)``. Pass a materialised
or checkpointed DataFrame, since it is read many times. Iteration results are written to shared storage,
so query plans stay short and losing an executor only affects the current iteration.
"""

from __future__ import annotations

import itertools
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docviews.operators.graph_blocks import UNREACHED, block_distances, block_leaders
from docviews.operators.rows import union_all
from docviews.operators.sizing import measured
from docviews.operators.skew import lookup
from docviews.storage import checkpoint, delete_staged, stage

# Maximum number of edges a task holds in memory at once.
BLOCK_EDGES = 1_000_000

# Approximate number of neighbours per adjacency list row.
CHUNK_SIZE = 4096

# Compact iteration results once this many have accumulated, to keep query plans short.
MAX_BRANCHES = 32


def connected_components(edges: DataFrame, block_edges: int = BLOCK_EDGES) -> DataFrame:
    """Return ``(node, component)`` for each node with an edge, where ``component`` is a representative node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration ranks nodes by a new
    hash and merges each node into the lowest-ranked node it is connected to in any edge block, until no
    edges remain. The iteration count is at worst logarithmic in component size, regardless of
    diameter.

    Component mappings are staged rather than checkpointed. A checkpoint inherits its plan's size estimate,
    which the two joins would cube on every iteration until planning took longer than execution.
    """
    mappings, n_edges = [], edges.count()
    for iteration in itertools.count():
        # For a fixed first argument this hash is one-to-one, so no two nodes share a rank.
        rank = f"xxhash64({iteration}, {{}})".format
        # Full blocks contract the most nodes, so coalesce small partitions up to the block size.
        blocks = edges.coalesce(n_edges // block_edges + 1)
        leaders = blocks.selectExpr("src", "dst", rank("src"), rank("dst")).mapInArrow(
            partial(block_leaders, block_edges=block_edges),
            "node BIGINT, leader BIGINT",
        )
        mapping = stage(
            leaders.groupBy("node").agg(
                F.expr(f"min_by(leader, {rank('leader')}) AS component")
            )
        )
        mappings.append(mapping)
        relabelled = lookup(
            lookup(edges, mapping.toDF("src", "a"), "src"),
            mapping.toDF("dst", "b"),
            "dst",
            like=edges,
        )
        contracted_edges = relabelled.filter("a != b").selectExpr(
            "least(a, b) AS src", "greatest(a, b) AS dst"
        )
        edges, n_edges = _stage_and_count(contracted_edges.distinct())
        if n_edges == 0:
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        with_roots = lookup(
            mapping, labels.toDF("component", "root"), "component", "left"
        )
        labels = with_roots.selectExpr("node", "coalesce(root, component) AS component")
    return labels


def hop_distances(
    edges: DataFrame, sources: DataFrame, block_edges: int = BLOCK_EDGES
) -> DataFrame:
    """Return ``(node, hops)`` for each node reachable from any ``sources.node``, with no depth limit.

    Each edge stores the distances of its endpoints. On each iteration, every edge block relaxes these to a
    local fixed point, and the blocks then exchange their updates. No later update can be at or below the
    smallest updated distance, so edges that can no longer affect the result are dropped. The remaining
    edges are coalesced into fewer blocks, so the long tail of a search runs within a single block.
    """
    updates = stage(sources.selectExpr("node", "0 AS hops").distinct())
    results, min_hops = [updates], 0
    active_edges = edges.selectExpr(
        "src", "dst", f"{UNREACHED} AS src_hops", f"{UNREACHED} AS dst_hops"
    )
    while min_hops is not None:
        updated_edges = active_edges
        for endpoint in ("src", "dst"):
            updated_edges = lookup(
                updated_edges,
                updates.toDF(endpoint, "hops"),
                endpoint,
                "left",
                like=active_edges,
            )
            updated_edges = updated_edges.withColumn(
                f"{endpoint}_hops", F.least(f"{endpoint}_hops", "hops")
            ).drop("hops")
        unsettled, n_edges = _stage_and_count(
            updated_edges.filter(f"greatest(src_hops, dst_hops) > {min_hops + 1}")
        )
        delete_staged(active_edges)
        active_edges = unsettled
        blocks = active_edges.select("src", "dst", "src_hops", "dst_hops").coalesce(
            n_edges // block_edges + 1
        )
        relaxed = blocks.mapInArrow(
            partial(block_distances, block_edges=block_edges), "node BIGINT, hops INT"
        )
        updates = stage(_min_hops_per_node(relaxed))
        min_hops = updates.agg(F.min("hops")).first()[0]
        results = (
            [*results, updates]
            if len(results) < MAX_BRANCHES
            else [stage(_min_hops_per_node(union_all(results))), updates]
        )
    return _min_hops_per_node(union_all(results))


def page_rank(
    edges: DataFrame,
    iterations: int = 10,
    damping: float = 0.85,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Run PageRank from initial scores of 1 and return ``(node, degree, score)`` for each node with an edge.

    A high-degree node's score is replicated per chunk of neighbours, limiting each join key to one chunk of edges.
    """
    n_chunks = f"degree DIV {chunk_size} + 1"
    degrees = checkpoint(_compute_degrees(edges))
    adjacency = checkpoint(_build_adjacency(edges, degrees, chunk_size))
    scores = degrees.selectExpr("src AS node", "degree", "1D AS score")
    for iteration in range(1, iterations + 1):
        contributions = scores.selectExpr(
            "node AS src",
            "score / degree AS share",
            f"explode(sequence(0L, {n_chunks} - 1)) AS chunk",
        )
        scores = (
            adjacency.join(contributions.hint("merge"), ["src", "chunk"])
            .selectExpr("explode(neighbours) AS node", "share")
            .groupBy("node")
            .agg(
                F.expr("count(*) AS degree"),
                F.expr(f"double(1 - {damping}) + {damping}D * sum(share) AS score"),
            )
        )
        if iteration % 5 == 0:
            scores = checkpoint(scores)
    return scores


def _min_hops_per_node(distances: DataFrame) -> DataFrame:
    return distances.groupBy("node").agg(F.expr("min(hops) AS hops"))


def _build_adjacency(
    edges: DataFrame, degrees: DataFrame, chunk_size: int
) -> DataFrame:
    """Build ``(src, chunk, neighbours)`` adjacency lists, salting high-degree nodes in proportion to their degree."""
    return (
        lookup(
            _symmetrise_edges(edges),
            measured(degrees.filter(f"degree >= {chunk_size}")),
            "src",
            "left",
        )
        .groupBy(
            "src",
            F.expr(
                f"coalesce(pmod(xxhash64(dst), degree DIV {chunk_size} + 1), 0) AS chunk"
            ),
        )
        .agg(F.expr("collect_list(dst) AS neighbours"))
    )


def _compute_degrees(edges: DataFrame) -> DataFrame:
    return _symmetrise_edges(edges).groupBy("src").agg(F.expr("count(*) AS degree"))


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")


def _stage_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    staged = stage(df)
    return staged, staged.count()
