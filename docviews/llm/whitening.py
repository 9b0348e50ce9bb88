"""PCA whitening of embeddings without materialising the covariance matrix.

Input tables have the columns ``vec_id`` and ``embedding``; other columns are ignored. Rows are dropped if
the vector is null, empty, or contains a null or non-finite value. All other rows are used, including those
with a null or duplicate id. Mixed vector lengths have no covariance and raise an error with counts per length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docviews.llm.jacobi_davidson import leading_eigenpairs
from docviews.storage import delete_staged, stage

# Number of matrix entries a task multiplies at a time.
BLOCK_VALUES = 1 << 20

# Components with less than this fraction of the first component's variance are dropped as rounding error.
MIN_VARIANCE_SHARE = 1e-11


@dataclass(frozen=True)
class Centre:
    """A mean stored as one input vector plus a small residual, so a large common offset does not lose precision."""

    origin: np.ndarray
    rest: np.ndarray | float = 0.0

    def blocks(self, embeddings: pa.ListArray) -> Iterator[np.ndarray]:
        """Yield the centred vectors as matrices of bounded size, one vector per row."""
        matrix = (
            embeddings.flatten().to_numpy().reshape(len(embeddings), len(self.origin))
        )
        for block in np.array_split(matrix, matrix.size // BLOCK_VALUES + 1):
            yield (block - self.origin) - self.rest


class Covariance:
    """Population covariance (divisor ``n``) of a materialised ``embedding`` column. Each product takes one scan."""

    def __init__(self, vectors: DataFrame):
        self.vectors = vectors.select("embedding")
        length_stats = (
            self.vectors.groupBy(F.size("embedding"))
            .agg(F.count("*"), F.min("embedding"))
            .take(5)
        )
        if len(length_stats) > 1:
            counts = ", ".join(
                f"{n} of length {length}" for length, n, _ in sorted(length_stats)
            )
            raise ValueError(f"The vectors differ in length: {counts}.")
        self.dimension, self.n, origin = length_stats[0] if length_stats else (0, 0, [])
        initial_centre = Centre(np.array(origin, float))
        self.centre = Centre(
            initial_centre.origin,
            self._mean(initial_centre, lambda block: block.sum(axis=0)),
        )

    def times(self, directions: np.ndarray) -> np.ndarray:
        """Multiply the covariance by ``directions``. Tasks return partial products of that shape for Spark to sum."""
        return self._mean(
            self.centre, lambda block: block.T @ (block @ directions)
        ).reshape(directions.shape)

    def trace(self) -> float:
        """Return the total variance."""
        return float(
            self._mean(self.centre, lambda block: np.square(block).sum()).sum()
        )

    def _mean(
        self, centre: Centre, sum_block: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partial_sums = (
                sum_block(block)
                for batch in batches
                for block in centre.blocks(batch["embedding"])
            )
            if (first := next(partial_sums, None)) is not None:
                total = np.ravel(sum(partial_sums, first))
                yield pa.record_batch({"place": np.arange(len(total)), "value": total})

        sums = (
            self.vectors.mapInArrow(sum_partition, "place BIGINT, value DOUBLE")
            .groupBy("place")
            .sum("value")
        )
        return sums.toArrow().sort_by("place")[1].to_numpy() / max(self.n, 1)


@dataclass(frozen=True)
class Whitening:
    """A fitted PCA whitening model.

    ``components`` holds unit column vectors in descending order of ``variances``. Each is signed so that
    its largest-magnitude entry is positive.
    """

    n: int
    centre: Centre
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def project(self, embedding: Column) -> Column:
        """Project valid vectors of the fitted dimension onto the components, scaled to unit variance."""
        centre = self.centre
        whitening_matrix = self.components / np.sqrt(self.variances)

        def project_batch(embeddings: pa.Array) -> pa.Array:
            rows = np.vstack(
                [block @ whitening_matrix for block in centre.blocks(embeddings)]
            )
            return pa.ListArray.from_arrays(
                np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel()
            )

        return F.arrow_udf(project_batch, "ARRAY<DOUBLE>").asNondeterministic()(
            embedding
        )

    def whiten(self, vectors: DataFrame) -> DataFrame:
        """Return ``(vec_id, embedding)`` with each valid vector whitened. The input need not be the fitted table."""
        return filter_valid_vectors(vectors).withColumn(
            "embedding", self.project(F.col("embedding"))
        )


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``(vec_id, embedding)`` for non-empty vectors whose values are all non-null and finite."""
    is_finite = "forall(embedding, x -> abs(double(x)) < double('inf'))"
    return vectors.select("vec_id", "embedding").filter(
        f"size(embedding) > 0 AND {is_finite}"
    )


def fit_whitening(vectors: DataFrame, n_components: int = 32) -> Whitening:
    """Fit the leading principal components of all valid vectors to double precision using Jacobi-Davidson.

    Fewer components are returned if the data has lower rank, and none for an empty table or identical vectors.
    Components with equal variance form an arbitrary orthonormal basis of their shared eigenspace.
    """
    valid_vectors = stage(filter_valid_vectors(vectors).select("embedding"))
    covariance = Covariance(valid_vectors)
    total_variance = covariance.trace()
    variances = np.empty(0)
    components = np.empty((covariance.dimension, 0))
    if total_variance > 0:
        variances, components = leading_eigenpairs(
            covariance.times, covariance.dimension, n_components
        )
        largest_entries = np.take_along_axis(
            components, np.abs(components).argmax(axis=0, keepdims=True), axis=0
        )
        is_significant = variances > MIN_VARIANCE_SHARE * variances[0]
        variances = variances[is_significant]
        components = (components * np.sign(largest_entries))[:, is_significant]
    delete_staged(valid_vectors)
    return Whitening(
        covariance.n, covariance.centre, components, variances, total_variance
    )


def identity_error(whitened: DataFrame) -> float:
    """Return the maximum absolute difference between a materialised table's covariance and the identity matrix."""
    covariance = Covariance(whitened)
    identity = np.eye(covariance.dimension)
    return float(np.abs(covariance.times(identity) - identity).max(initial=0))


def build_whitening_report(vectors: DataFrame, n_components: int = 32) -> DataFrame:
    """Whiten integer vectors and return one row per valid vector and 1-based ``component``.

    Each row has the ``whitened`` value, ``n``, the component's ``explained`` variance ratio, the measured
    ``identity_error``, and the vector's ``deviation``: its squared distance from the mean times
    ``n`` squared. The deviation is an exact integer, or null on 64-bit overflow.
    """
    valid_vectors = filter_valid_vectors(vectors)
    whitening = fit_whitening(vectors, n_components)
    sums = (
        valid_vectors.select(F.posexplode("embedding"))
        .groupBy("pos")
        .agg(F.try_sum("col"))
        .collect()
    )
    totals = F.lit([total for _, total in sorted(sums)]).cast("ARRAY<BIGINT>")
    n = F.lit(whitening.n).cast("BIGINT")
    scaled_diffs = F.zip_with(
        "embedding",
        totals,
        lambda x, total: F.try_subtract(F.try_multiply(n, x), total),
    )
    deviation = F.aggregate(
        scaled_diffs,
        n * 0,
        lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff)),
    )
    projected = whitening.project(F.col("embedding"))
    whitened = stage(
        valid_vectors.select(
            "vec_id", deviation.alias("deviation"), projected.alias("embedding")
        )
    )

    variance_ratios = F.lit(
        [float(variance / whitening.total_variance) for variance in whitening.variances]
    )
    return whitened.select(
        "vec_id", "deviation", F.posexplode("embedding").alias("place", "whitened")
    ).select(
        "vec_id",
        F.expr("place + 1 AS component"),
        n.alias("n"),
        "deviation",
        "whitened",
        F.get(variance_ratios.cast("ARRAY<DOUBLE>"), "place").alias("explained"),
        F.lit(identity_error(whitened)).alias("identity_error"),
    )
