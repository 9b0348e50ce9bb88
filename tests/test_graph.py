"""Tests for graph operators on worst-case topologies: a long chain and a high-degree hub."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest

from docviews.operators import graph
from docviews.operators.graph_blocks import UNREACHED, block_distances
from tests.support import plain_graph
from tests.support.compare import assert_same_rows
from tests.support.folders import make_df


def build(spark, chain_length):
    rng = random.Random(1)
    edges = (
        {(n, n + 1) for n in range(chain_length)}
        | {(1000, n) for n in range(1001, 1100)}
        | {(0, 1001)}
    )
    edges |= {tuple(sorted(rng.sample(range(2000, 2100), 2))) for _ in range(40)}
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    return make_df(spark, "src bigint, dst bigint", edges), neighbours


def test_connected_components_handles_long_chain_across_partitions(cluster_like):
    edges_df, neighbours = build(cluster_like, 200)
    nodes_by_component = defaultdict(list)
    for node, component in graph.connected_components(
        edges_df.repartition("src"), block_edges=50
    ).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, plain_graph.components(neighbours))
    )


@pytest.mark.parametrize(
    ("plan", "chain_length", "block_edges"),
    [("", 900, graph.BLOCK_EDGES), ("large", 10, 25)],
)
def test_hop_distances_have_no_depth_limit_regardless_of_block_size(
    sessions, plan, chain_length, block_edges
):
    edges_df, neighbours = build(sessions[plan], chain_length)
    origins_df = make_df(sessions[plan], "node bigint", [(1000,), (2001,), (5000,)])
    distances_df = graph.hop_distances(
        edges_df.repartition("src"), origins_df, block_edges
    )
    assert_same_rows(
        distances_df,
        plain_graph.compute_hop_distances(neighbours, [1000, 2001, 5000]).items(),
    )


@pytest.mark.parametrize("seed", range(20))
def test_block_distances_converge_from_any_initial_distances(seed):
    rng = random.Random(seed)
    initial_hops = {
        node: rng.choice([UNREACHED] * 3 + [rng.randrange(30)]) for node in range(60)
    }
    edges = [rng.sample(range(60), 2) for _ in range(70)]
    hops = dict(initial_hops)
    for a, b in edges * 60:
        hops[a], hops[b] = min(hops[a], hops[b] + 1), min(hops[b], hops[a] + 1)
    batch = pa.record_batch(
        list(zip(*[(a, b, initial_hops[a], initial_hops[b]) for a, b in edges])),
        list("abcd"),
    )
    updated_distances = pa.Table.from_batches(
        block_distances([batch[:30], batch[30:]], 70)
    )
    assert_same_rows(
        updated_distances,
        [(node, hops[node]) for node in hops if hops[node] < initial_hops[node]],
    )


def test_page_rank_is_unchanged_by_hub_chunking(spark):
    edges_df, neighbours = build(spark, 10)
    expected = [
        (node, len(neighbours[node]), score)
        for node, score in plain_graph.page_rank(neighbours, 3).items()
    ]
    assert_same_rows(graph.page_rank(edges_df, iterations=3, chunk_size=3), expected)
