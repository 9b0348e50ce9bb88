"""Mix sources to target weights using weighted sampling without replacement.

Based on Efraimidis and Spirakis, "Weighted random sampling with a reservoir" (2006): a document's
sampling key is an exponential variate divided by its quality weight, and each source is sampled in
key order. A source first contributes as many full epochs as fit within its target size. The
remainder is filled in key order, stopping where the cumulative size is closest to the target.

The result is a cutoff key per source, so applying a mix is a filter that needs no shuffle of the text.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docviews.llm.expressions import WORD_PATTERN
from docviews.llm.texts import text_or_empty
from docviews.operators.ordering import nulls_last_keys, add_row_numbers
from docviews.operators.sizing import spread
from docviews.operators.skew import lookup
from docviews.storage import stage

# Smaller, null and NaN quality weights are clamped to this value, so their documents are sampled last.
MIN_QUALITY = 1e-12

# Null-safe join key, so a null source is treated like any other source.
SOURCE_KEY = "coalesce(concat('=', source), '') AS source_key"


def word_count() -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def prose_weight() -> Column:
    """Return a cheap quality weight: 1 for plain prose, halved for every 10% of ``text`` that is digits or symbols."""
    symbol_count = F.regexp_count(
        text_or_empty(), F.lit(r"""[^\p{L}\p{M}\s.,;:?'"()-]""")
    )
    return F.pow(
        0.5, 10.0 * symbol_count / F.greatest(F.length(text_or_empty()), F.lit(1))
    )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning ``cycle`` round-robin to sources sorted by code point, nulls last."""
    ranked = add_row_numbers(
        docs.select("source").distinct(), nulls_last_keys("source")
    )
    weights = F.lit([float(weight) for weight in cycle])
    return ranked.select(
        "source", weights[(F.col("seq") - 1) % len(cycle)].alias("weight")
    )


@dataclass(frozen=True)
class Mix:
    """A sampling plan that determines the number of copies of each document. Created by ``plan_mix``."""

    docs: DataFrame
    key: Column
    items: DataFrame
    quotas: DataFrame

    def report(self) -> DataFrame:
        """Return ``(doc_id, size, source_size, target, taken, copies, source)`` for every row, sampled or not."""
        return self._with_copies(self.items).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "copies * size AS taken",
            "copies",
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus with all input columns and one row per sampled copy."""
        keyed = spread(self.docs).select(
            F.struct("*").alias("row"), F.expr(SOURCE_KEY), self.key.alias("key")
        )
        repeated = self._with_copies(keyed).selectExpr(
            "row", "explode(array_repeat(0, CAST(copies AS INT)))"
        )
        return repeated.select("row.*")

    def _with_copies(self, keyed: DataFrame) -> DataFrame:
        copies_expr = (
            "epochs + IF(key < first_open_key OR key <= last_taken_key, 1, 0) AS copies"
        )
        return lookup(keyed, self.quotas, "source_key").selectExpr("*", copies_expr)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    quality: Column,
    budget_share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> Mix:
    """Allocate ``budget_share`` times the total corpus size across sources in proportion to ``weights``.

    ``weights`` has ``(source, weight)`` rows; ``size`` and ``quality`` are expressions over ``docs``.
    Each target is capped at ``max_epochs`` times its source's size, and the excess is redistributed to
    the other sources by weight. Documents are never split, so a source misses its target by at most
    half a document.

    Null is treated as a separate source. A source with zero size or without a finite, positive weight
    contributes nothing, and a null size counts as 0. Sampling keys come from a hash of the seed, id and
    text, so results are deterministic regardless of partitioning, null ids are safe, and duplicate rows
    are selected or dropped together.
    """
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", text_or_empty())
    uniform = (F.shiftrightunsigned(doc_hash, 12) + 0.5) / 2.0**52
    weight = F.greatest(F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(MIN_QUALITY))
    key = -F.log(uniform) / F.least(weight, F.lit(1 / MIN_QUALITY))
    size = F.greatest(size.cast("long"), F.lit(0)).alias("size")
    items = stage(
        spread(docs).select(
            "doc_id", "source", F.expr(SOURCE_KEY), size, key.alias("key")
        )
    )

    sizes = items.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    valid_weights = weights.filter("weight > 0 AND weight < double('inf')")
    source_weights = valid_weights.groupBy(F.expr(SOURCE_KEY)).agg(
        F.expr("double(max(weight)) AS weight")
    )
    targets = _compute_source_targets(
        stage(sizes.join(source_weights, "source_key", "left")),
        budget_share,
        max_epochs,
    )
    return Mix(
        docs,
        key,
        items,
        stage(targets.join(_compute_cutoffs(items, targets), "source_key", "left")),
    )


def _compute_source_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's target size, split into full epochs and a remainder.

    Uses water-filling: the size per unit of weight increases until no additional source reaches its cap.
    """
    weight = F.col("weight")
    max_size = F.col("source_size") * float(max_epochs)
    scale = 0.0
    while scale < math.inf:
        is_capped = weight * scale >= max_size
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_size)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_scale = (
            (budget_share * total_size - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else math.inf
        )
        if next_scale <= scale:
            break
        scale = next_scale
    target = F.when(weight.isNotNull(), F.least(weight * scale, max_size)).otherwise(
        0.0
    )
    return (
        sources.select("source_key", "source_size", target.alias("target"))
        .selectExpr("*", "floor(target / greatest(source_size, 1)) AS epochs")
        .selectExpr("*", "target - epochs * source_size AS remainder")
    )


def _compute_cutoffs(items: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the sampling key at which each source's cumulative size reaches its remainder.

    Prefix sums run first across key bands and then within the band that contains the cutoff, so no
    task sorts an entire source. Bands have equal width on a log scale: regardless of the quality weights,
    each is expected to hold less than 0.37 of a shuffle partition's share of its source.
    """
    n_partitions = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    banded = items.selectExpr(
        "source_key", "key", "size", f"floor(ln(key) * {n_partitions}) AS band"
    )
    exclusive_prefix_sum = (
        "sum(size) OVER (PARTITION BY source_key ORDER BY {}) - size".format
    )
    cutoff_bands = (
        banded.groupBy("source_key", "band")
        .agg(F.sum("size").alias("size"))
        .selectExpr("*", f"{exclusive_prefix_sum('band')} AS before")
        .join(targets.filter("remainder > 0"), "source_key")
        .filter("before <= remainder AND remainder < before + size")
        .selectExpr("source_key", "band", "remainder - before AS room")
    )
    return (
        lookup(banded, stage(cutoff_bands), ["source_key", "band"])
        .groupBy("source_key", "room", "key")
        .agg(F.sum("size").alias("size"))
        .selectExpr(
            "source_key",
            "key",
            f"{exclusive_prefix_sum('key')} + size / 2 <= room AS fits",
        )
        .groupBy("source_key")
        .agg(
            F.expr("min(key) AS first_open_key"),
            F.expr("max(key) FILTER (WHERE fits) AS last_taken_key"),
        )
    )
