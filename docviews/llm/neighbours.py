"""Approximate nearest neighbour search by Euclidean distance, using a sharded inverted multi-index.

Vector tables have the columns ``vec_id`` and ``embedding``; any others are ignored. Rows are dropped
if their id is null or their vector is null, empty, all zeros, or contains a null or non-finite value.
Rows are deduplicated by id, keeping the lexicographically smallest vector. Vectors of different
dimensions are never neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docviews.llm.arrays import to_list_array, ranges, runs
from docviews.llm.multi_index import (
    Codebooks,
    ShardLayout,
    exact_top_k,
    prune_candidates,
)
from docviews.operators.ordering import top_k_per_group
from docviews.operators.rows import union_all
from docviews.operators.sizing import spread
from docviews.storage import stage

# Maximum centroids per codebook. Its square bounds the cell size table, which is collected and broadcast.
MAX_CENTROIDS = 1024

# Maximum number of vector components per shard, since a task holds a whole shard in memory.
SHARD_VALUES = 1 << 22

# Maximum number of query-entry distances that a task estimates at once.
BLOCK_PAIRS = 1 << 20

HITS_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE, cell BIGINT"


@dataclass(frozen=True)
class VectorIndex:
    """All valid vectors of a given dimension, their cell assignments, and the number of candidates to rerank."""

    entries: DataFrame
    dimension: int = 0
    layout: ShardLayout | None = None
    n_candidates: int = 0

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Return ``(query_id, rank, vec_id, score)`` for each query's ``k`` approximate nearest neighbours.

        All entries are returned if there are fewer than ``k``. ``score`` is the exact distance in double
        precision, and ties are broken by smaller id. The entry with the query's own id is excluded.
        Queries whose dimension differs from the index produce no rows.

        Queries are shuffled to the shards they probe; neither queries nor entries are broadcast. Each query
        carries its final search ``radius`` instead of a cell list, which would grow with the search depth.
        """
        if self.layout is None:
            return self.entries.selectExpr(
                "vec_id AS query_id", "1 AS rank", "vec_id", "0D AS score"
            )
        routed_queries = spread(self._comparable(queries)).mapInArrow(
            partial(_plan_shard_probes, self.layout, max(self.n_candidates, k + 1)),
            "vec_id BIGINT, embedding ARRAY<DOUBLE>, radius DOUBLE, shards ARRAY<BIGINT>",
        )
        probes = routed_queries.selectExpr(
            "vec_id", "embedding", "radius", "explode(shards) AS shard"
        )
        hits = (
            self._shards(k)
            .unionByName(probes, allowMissingColumns=True)
            .repartition("shard")
            .sortWithinPartitions("shard", F.asc_nulls_last("cell"))
            .mapInArrow(partial(_rerank, self.layout.codebooks, k), HITS_SCHEMA)
        )
        return _top_k_hits(hits, k).select("query_id", "rank", "vec_id", "score")

    def recall(self, queries: DataFrame, k: int = 10, n_queries: int = 1000) -> float:
        """Measure the recall@k of ``search`` against brute-force results for up to ``n_queries`` queries."""
        sample = stage(_sample_vectors(self._comparable(queries), n_queries, "recall"))
        retrieved = self.search(sample, k).selectExpr(
            "query_id", "vec_id", "true AS found"
        )
        ground_truth = self._brute_force(sample.toArrow(), k).join(
            retrieved, ["query_id", "vec_id"], "left"
        )
        return ground_truth.agg(
            F.expr("coalesce(try_divide(count(found), count(*)), 1D)")
        ).first()[0]

    def tuned(self, target_recall: float, k: int, n_queries: int) -> VectorIndex:
        """Return a copy with ``n_candidates`` tuned to ``target_recall`` against brute force on sampled entries."""
        queries = _sample_vectors(self.entries, n_queries, "tuning").toArrow()
        ground_truth = self._brute_force(queries, k).toArrow()
        query_ids = ground_truth["query_id"].to_numpy()
        cells = ground_truth["cell"].to_numpy()
        depths = [
            depth
            for query_id, query in zip(*_ids_and_vectors(queries))
            for depth in self.layout.depths(query, cells[query_ids == query_id])
        ]
        return replace(
            self,
            n_candidates=int(np.quantile(depths or [0], target_recall, method="higher"))
            + 1,
        )

    def _comparable(self, queries: DataFrame) -> DataFrame:
        return filter_valid_vectors(queries).filter(
            F.size("embedding") == self.dimension
        )

    def _brute_force(self, queries: pa.Table, k: int) -> DataFrame:
        return _top_k_hits(
            self.entries.mapInArrow(
                partial(_brute_force_search, queries, k), HITS_SCHEMA
            ),
            k,
        )

    def _shards(self, k: int) -> DataFrame:
        """Assign entries to shards. Only the first ``k + 1`` copies of a vector are kept; the rest cannot be hits."""
        sizes = self.layout.cell_sizes
        starts = self.layout.cell_starts
        nonempty_cells = np.flatnonzero(sizes)
        cells = self.entries.sparkSession.createDataFrame(
            pa.table(
                {
                    "cell": nonempty_cells,
                    "start": starts[nonempty_cells],
                    "size": sizes[nonempty_cells],
                }
            )
        )
        shard_expr = f"(start + pmod(xxhash64(vec_id), size)) DIV {self.layout.shard_rows} AS shard"
        eligible = top_k_per_group(self.entries, ["cell", "embedding"], "vec_id", k + 1)
        return eligible.join(F.broadcast(cells), "cell").selectExpr(
            "vec_id", "embedding", "cell", shard_expr
        )


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return valid ``(vec_id, embedding)`` rows in double precision, deduplicated by id."""
    return (
        vectors.selectExpr(
            "CAST(vec_id AS BIGINT) AS vec_id",
            "CAST(embedding AS ARRAY<DOUBLE>) AS embedding",
        )
        .filter("vec_id IS NOT NULL AND exists(embedding, x -> x != 0)")
        .filter("forall(embedding, x -> abs(x) < double('inf'))")
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def search_nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Index the vectors and run each query against the index for its dimension. See ``VectorIndex.search``."""
    return union_all(index.search(queries, k) for index in build_indexes(vectors, k=k))


def build_indexes(
    vectors: DataFrame,
    recall: float = 0.98,
    k: int = 10,
    rows_per_cell: int = 8,
    sample_rows: int = 20_000,
    tuning_queries: int = 200,
) -> list[VectorIndex]:
    """Build one index per vector dimension, tuned to a recall@k of ``recall``.

    Returns a single empty index if there are no valid vectors.

    Only the codebooks are fitted on a sample, of at most ``sample_rows`` vectors. The search depth is
    calibrated against brute force using ``tuning_queries`` entries as queries, so clustered data gets
    shallow searches and unclustered data is searched as deeply as needed.
    """
    valid = stage(filter_valid_vectors(vectors))
    counts = sorted(valid.groupBy(F.size("embedding")).count().collect())
    indexes = [
        _index(valid, *row, rows_per_cell, sample_rows).tuned(recall, k, tuning_queries)
        for row in counts
    ]
    return indexes or [VectorIndex(valid.selectExpr("*", "0L AS cell"))]


def _index(
    vectors: DataFrame,
    dimension: int,
    n_rows: int,
    rows_per_cell: int,
    sample_rows: int,
) -> VectorIndex:
    matching_vectors = vectors.filter(F.size("embedding") == dimension)
    _, sample = _ids_and_vectors(
        _sample_vectors(matching_vectors, sample_rows, "codebooks").toArrow()
    )
    codebooks = Codebooks.fit(
        sample, min(math.isqrt(n_rows // rows_per_cell) + 1, MAX_CENTROIDS)
    )
    assign_cells = partial(_assign_cells, codebooks)
    entries = stage(
        matching_vectors.mapInArrow(
            assign_cells, "vec_id BIGINT, embedding ARRAY<DOUBLE>, cell BIGINT"
        )
    )

    counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(codebooks.n_cells, np.int64)
    cell_sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
    n_tasks = vectors.sparkSession.sparkContext.defaultParallelism
    layout = ShardLayout(
        codebooks, cell_sizes, min(SHARD_VALUES // dimension, n_rows // n_tasks) + 1
    )
    return VectorIndex(entries, dimension, layout)


def _sample_vectors(rows: DataFrame, n_rows: int, salt: str) -> DataFrame:
    return (
        rows.select("vec_id", "embedding")
        .orderBy(F.xxhash64(F.lit(salt), "vec_id"))
        .limit(n_rows)
    )


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(hits, ["query_id"], "score, vec_id", k, "rank")


def _ids_and_vectors(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    values = pc.list_flatten(rows["embedding"]).to_numpy()
    return rows["vec_id"].to_numpy(), values.reshape(
        len(rows), len(values) // max(len(rows), 1)
    )


def _assign_cells(
    codebooks: Codebooks, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "cell", pa.array(codebooks.cells(_ids_and_vectors(batch)[1]))
        )


def _plan_shard_probes(
    layout: ShardLayout, n_candidates: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, query in enumerate(_ids_and_vectors(batch)[1]):
            radius, shards = layout.reach(query, n_candidates)
            probe = batch.slice(row_index, 1).append_column(
                "radius", pa.array([radius])
            )
            yield probe.append_column("shards", to_list_array(shards, [len(shards)]))


class _EntryBlock:
    """A bounded block of index entries, sorted by cell, used for exact ranking."""

    def __init__(self, rows: pa.Table | pa.RecordBatch):
        rows = rows.sort_by("cell")
        (self.ids, self.vectors), self.entry_cells = (
            _ids_and_vectors(rows),
            rows["cell"].to_numpy(),
        )
        self.cells, self.starts, self.sizes = np.unique(
            self.entry_cells, return_index=True, return_counts=True
        )

    def within(
        self, codebooks: Codebooks, query: np.ndarray, radius: float
    ) -> np.ndarray:
        """Return the indices of entries whose cells are within the query's search ``radius``."""
        visited = ~(codebooks.summed_distances(query, self.cells) > radius)
        return ranges(self.starts[visited], self.sizes[visited])

    def hits(
        self,
        queries: pa.Table | pa.RecordBatch,
        candidates: Iterable[np.ndarray],
        k: int,
    ) -> pa.RecordBatch:
        """Return each query's ``k`` nearest entries among its candidate indices, excluding self-matches."""
        results = []
        for query_id, query, candidate_indices in zip(
            *_ids_and_vectors(queries), candidates, strict=True
        ):
            idx = candidate_indices[self.ids[candidate_indices] != query_id]
            top_k, scores = exact_top_k(query, self.ids[idx], self.vectors[idx], k)
            results.append(
                [
                    np.full(len(top_k), query_id),
                    self.ids[idx[top_k]],
                    scores,
                    self.entry_cells[idx[top_k]],
                ]
            )
        return pa.record_batch(
            list(map(np.concatenate, zip(*results))),
            ["query_id", "vec_id", "score", "cell"],
        )


def _rerank(
    codebooks: Codebooks, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Rerank candidates by exact distance, buffering each shard's entries and streaming its queries.

    Rows must be grouped by shard, with entries before queries.
    """
    entry_batches, entries = [], None
    for batch in batches:
        is_entry = batch["cell"].is_valid().to_numpy(zero_copy_only=False)
        for run in runs(batch["shard"].to_numpy(), is_entry):
            rows = batch[run]
            if entry_batches and entry_batches[0]["shard"][0] != rows["shard"][0]:
                entry_batches, entries = [], None
            if is_entry[run.start]:
                entry_batches.append(rows)
            elif entry_batches:
                entries = entries or _EntryBlock(pa.Table.from_batches(entry_batches))
                indices = map(
                    partial(entries.within, codebooks),
                    _ids_and_vectors(rows)[1],
                    rows["radius"].to_numpy(),
                )
                yield entries.hits(rows, indices, k)


def _brute_force_search(
    queries: pa.Table, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search each batch of entries by brute force, in blocks of at most ``BLOCK_PAIRS`` query-entry pairs."""
    for entries in map(_EntryBlock, filter(len, batches)):
        for block in queries.to_batches(max(BLOCK_PAIRS // len(entries.ids), 1)):
            query_ids, vectors = _ids_and_vectors(block)
            candidate_mask = prune_candidates(
                vectors, entries.vectors, entries.ids != query_ids[:, None], k
            )
            yield entries.hits(block, map(np.flatnonzero, candidate_mask), k)
