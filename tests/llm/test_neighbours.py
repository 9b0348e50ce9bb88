"""Tests for the inverted multi-index against brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest

from docviews.llm import jobs
from docviews.llm.multi_index import (
    Codebooks,
    ShardLayout,
    exact_top_k,
    prune_candidates,
)
from docviews.llm.neighbours import build_indexes, search_nearest
from tests.support.compare import assert_same_rows, format_schema
from tests.support.folders import make_df


def table(spark, rows):
    vectors_df = make_df(spark, "vec_id bigint, embedding array<double>", rows)
    return vectors_df.selectExpr(
        "*",
        *[
            f"'extra' AS {name}"
            for name in ("cell", "shard", "score", "rank", "query_id")
        ],
    )


def brute_force_knn(vectors, query_ids, k=10):
    for query_id in query_ids:
        distances = sorted(
            (math.dist(vectors[query_id], vectors[id_]), id_)
            for id_ in vectors
            if id_ != query_id
        )
        yield from (
            (query_id, rank, id_, distance)
            for rank, (distance, id_) in enumerate(distances[:k], 1)
        )


def compute_recall(hits, vectors):
    ground_truth = {
        (query_id, id_)
        for query_id, _, id_, _ in brute_force_knn(
            vectors, {hit.query_id for hit in hits}
        )
    }
    assert all(
        hit.score
        == pytest.approx(math.dist(vectors[hit.query_id], vectors[hit.vec_id]))
        for hit in hits
    )
    return len(ground_truth & {(hit.query_id, hit.vec_id) for hit in hits}) / len(
        ground_truth
    )


def test_traverse_visits_each_cell_once_in_summed_distance_order():
    sample = np.random.default_rng(0).normal(size=(200, 7))
    codebooks = Codebooks.fit(sample, 9)
    distances, cells = map(list, zip(*codebooks.traverse(sample[0])))
    assert distances == codebooks.summed_distances(sample[0], np.array(cells)).tolist()
    assert (
        cells
        == np.argsort(
            np.add.outer(*codebooks.half_distances(sample[0])).ravel()
        ).tolist()
    )
    assert cells[0] == codebooks.cells(sample)[0]


@pytest.mark.parametrize("n_candidates", [1, 30, 200, 201])
def test_search_radius_is_minimal_and_selects_all_candidate_shards(n_candidates):
    sample = np.random.default_rng(0).normal(size=(200, 6))
    codebooks = Codebooks.fit(sample, 7)
    cells = codebooks.cells(sample)
    layout = ShardLayout(
        codebooks, np.bincount(cells, minlength=codebooks.n_cells), shard_rows=3
    )
    cells = cells[np.argsort(layout.cell_starts[cells])]
    radius, shards = layout.reach(sample[0], n_candidates)
    distances = codebooks.summed_distances(sample[0], cells)
    assert (distances < radius).sum() < n_candidates and (
        distances <= radius
    ).sum() >= min(n_candidates, 200)
    assert shards.tolist() == sorted(set(np.flatnonzero(distances <= radius) // 3))


@pytest.mark.parametrize("n_shards", [4, 16, 64])
def test_query_fan_out_stays_low_as_shard_count_grows(n_shards):
    rng = np.random.default_rng(n_shards)
    n_rows = 2000 * n_shards
    centres = rng.normal(size=(n_rows // 200, 16))
    points = centres[rng.integers(0, len(centres), n_rows)] + 0.1 * rng.normal(
        size=(n_rows, 16)
    )
    codebooks = Codebooks.fit(points[:8000], math.isqrt(n_rows // 8))
    cells = codebooks.cells(points)
    layout = ShardLayout(
        codebooks, np.bincount(cells, minlength=codebooks.n_cells), shard_rows=2000
    )
    fan_outs, recalls = [], []
    for query in points[:60]:
        radius, shards = layout.reach(query, 300)
        ground_truth = exact_top_k(query, np.arange(n_rows), points, 11)[0][1:]
        fan_outs.append(len(shards))
        recalls.append(
            np.mean(codebooks.summed_distances(query, cells[ground_truth]) <= radius)
        )
    assert np.mean(fan_outs) < 2.5 and np.mean(recalls) >= 0.9


@pytest.mark.parametrize(
    "offset, scale", [(0, 1), (1e8, 1), (1e4, 1e-4), (0, 1e-162), (1e154, 1e150)]
)
def test_pruning_preserves_top_k_despite_rounding_ties_and_overflow(offset, scale):
    rng = np.random.default_rng(2)
    vectors = offset + scale * rng.integers(-3, 4, (500, 5)) / 3
    queries = vectors[:20]
    candidate_mask = rng.random((20, 500)) < np.linspace(0, 1, 20)[:, None]
    pruned_mask = prune_candidates(queries, vectors, candidate_mask, 10)

    def get_top_k_ids(query, is_candidate):
        ids = np.flatnonzero(is_candidate)
        return ids[exact_top_k(query, ids, vectors[ids], 10)[0]].tolist()

    assert list(map(get_top_k_ids, queries, pruned_mask)) == list(
        map(get_top_k_ids, queries, candidate_mask)
    )
    assert (offset, scale) != (0, 1) or pruned_mask.sum() < candidate_mask.sum() / 10


def test_clustered_vectors_meet_recall_target_with_few_candidates(cluster_like):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(60, 16))[rng.integers(0, 60, 4000)] + 0.2 * rng.normal(
        size=(4000, 16)
    )
    vectors_df = table(cluster_like, enumerate(points.tolist()))
    (index,), queries_df = build_indexes(
        vectors_df, sample_rows=1500
    ), vectors_df.filter("vec_id % 100 = 0")
    recall = compute_recall(
        index.search(queries_df).collect(), dict(enumerate(points.tolist()))
    )
    assert recall >= 0.9 and index.recall(queries_df) == pytest.approx(recall)
    assert index.entries.count() == 4000 and index.n_candidates < 400


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    vectors = {
        5: [1.0, 0.0, 0.0],
        4: [0.0, 1.0, 0.0],
        -3: [0.0, 0.0, 1.0],
        2: [0.0, 1.0, 0.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 1.0],
        [1.0, math.nan, 1.0],
        [-math.inf, 1.0, 1.0],
        [1.0, 2.0],
    ]
    vectors_df = table(
        spark,
        [
            *vectors.items(),
            *vectors.items(),
            (None, [1.0, 1.0, 1.0]),
            *enumerate(invalid_vectors, 10),
        ],
    )
    assert_same_rows(
        search_nearest(vectors_df, vectors_df), brute_force_knn(vectors, vectors)
    )


def test_query_matches_only_vectors_of_same_dimension(spark):
    vectors_3d = {n: [1.0, 2.0, float(n)] for n in range(3)}
    vectors_2d = {100: [1.0, 2.0], 101: [4.0, 6.0]}
    vectors_df = table(spark, (vectors_3d | vectors_2d).items())
    assert_same_rows(
        search_nearest(vectors_df, vectors_df.filter("vec_id % 100 = 0")),
        [*brute_force_knn(vectors_3d, [0]), (100, 1, 101, 5.0)],
    )


def test_search_is_exact_when_duplicate_vectors_span_shards(cluster_like):
    vectors = {id_: [7.0 if id_ % 2 else id_ + 0.5] for id_ in range(600)}
    vectors_df = table(cluster_like, vectors.items())
    hits_df = search_nearest(
        vectors_df, vectors_df.filter("vec_id IN (1, 5, 599)"), k=3
    )
    assert_same_rows(hits_df, brute_force_knn(vectors, [1, 5, 599], k=3))


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors_df = table(spark, rows)
    hits = search_nearest(vectors_df, vectors_df).toArrow()
    assert (format_schema(hits), len(hits)) == (
        "query_id int64, rank int32, vec_id int64, score double",
        0,
    )


def test_job_meets_recall_target_on_full_table(spark, data_dir):
    vectors = dict(
        jobs.read_table(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    hits = jobs.find_nearest_neighbours(spark, data_dir).collect()
    assert (
        len(hits) == 10 * sum(id_ % 100 == 0 for id_ in vectors)
        and compute_recall(hits, vectors) >= 0.9
    )
