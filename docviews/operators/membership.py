"""Prefilter rows that cannot match a join, without shuffling them.

The join keys are stored in a blocked Bloom filter (Putze, Sanders and Singler, 2007): a table of 64-bit
words where each key sets a few bits of one word. This is most effective when rows are wide and few match.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docviews.operators.short_ids import decode_ids, encode_ids, get_encodable_columns
from docviews.operators.sizing import is_broadcastable, is_expensive_to_shuffle
from docviews.storage import checkpoint, stage

# Maximum number of rows in the broadcast Bloom filter. Each row holds two integers.
MAX_WORDS = 1 << 21

BITS_PER_KEY = 4

# The false positive rate is about 1 in 200 at KEYS_PER_WORD, and over 50% at MAX_KEYS_PER_WORD.
KEYS_PER_WORD = 4
MAX_KEYS_PER_WORD = 32

# Maximum number of false positive values to broadcast in order to filter out their rows.
MAX_IMPOSTORS = 1 << 18


class PrefilterResult(NamedTuple):
    """A disjoint split of all rows: ``candidates`` may match a key, and ``strangers`` definitely do not."""

    candidates: DataFrame
    strangers: DataFrame


class JoinSplit(NamedTuple):
    """The results of a semi join (``members``) and the corresponding anti join (``others``)."""

    members: DataFrame
    others: DataFrame


def prefilter_by_keys(
    rows: DataFrame,
    keys: DataFrame,
    materialise: Callable[[DataFrame], DataFrame] = stage,
) -> PrefilterResult:
    """Split rows by whether they may match a row of ``keys`` on all its columns, using null-safe equality.

    Candidates can include false positives, so follow this with an exact join. If the keys exceed the filter's
    maximum capacity, all rows are candidates. ``keys`` is read twice, so pass a materialised DataFrame.
    ``materialise`` is used to write the Bloom filter.
    """
    probed = _probe_key_filter(rows, keys, materialise)
    if probed is None:
        return PrefilterResult(rows, rows.limit(0))
    return PrefilterResult(
        probed.filter("is_held").select("row.*"),
        probed.filter("NOT is_held").select("row.*"),
    )


def _probe_key_filter(
    rows: DataFrame, keys: DataFrame, materialise: Callable[[DataFrame], DataFrame]
) -> DataFrame | None:
    """Probe a Bloom filter of ``keys`` and return ``(row, is_held)``, or None if there are too many keys."""
    if rows.select(*keys.columns).dtypes != keys.dtypes:
        raise TypeError(
            f"Equal keys of different types have different hashes, so the rows need {keys.dtypes}."
        )
    n_keys = keys.count()
    if n_keys > MAX_KEYS_PER_WORD * MAX_WORDS:
        return None

    key_hash = F.xxhash64(*keys.columns).alias("hash")
    word_index = f"shiftrightunsigned(hash, {6 * BITS_PER_KEY}) % {min(n_keys // KEYS_PER_WORD + 1, MAX_WORDS)} AS word"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {6 * n}) & 63))"
        for n in range(BITS_PER_KEY)
    )
    bloom_filter = materialise(
        keys.select(key_hash)
        .groupBy(F.expr(word_index))
        .agg(F.expr(f"bit_or({bitmask}) AS held"))
    )

    probes = rows.select(F.struct("*").alias("row"), key_hash).selectExpr(
        "row", word_index, f"{bitmask} AS bits"
    )
    return probes.join(F.broadcast(bloom_filter), "word", "left").selectExpr(
        "row", "(held & bits) <=> bits AS is_held"
    )


def should_prefilter(rows: DataFrame, keys: DataFrame) -> bool:
    """Return whether the join would need an expensive shuffle and the key types match on both sides."""
    return (
        is_expensive_to_shuffle(rows)
        and not is_broadcastable(keys)
        and set(keys.dtypes) <= set(rows.dtypes)
    )


def split_by_keys(
    rows: DataFrame, keys: DataFrame, join: Callable[..., DataFrame] = DataFrame.join
) -> JoinSplit:
    """Split rows exactly by whether they match a row of ``keys`` on all its columns. Nulls never match.

    Only distinct keys are shuffled, to find the Bloom filter's false positives. If there are too many to
    broadcast, the candidates fall back to ``join``. Both inputs are read several times, so materialise them first.
    """
    candidates, non_candidates = prefilter_by_keys(rows, keys, checkpoint)
    key_cols = keys.columns
    false_positives = _find_false_positives(candidates, keys)
    n_false_positives = false_positives.count()
    if not n_false_positives:
        return JoinSplit(candidates, non_candidates)
    if n_false_positives > MAX_IMPOSTORS:
        matched, unmatched = (
            join(candidates, keys, key_cols, how) for how in ("left_semi", "left_anti")
        )
    else:
        excluded_keys = F.broadcast(
            false_positives.toDF(*[f"_impostor_{name}" for name in key_cols])
        )
        join_condition = F.expr(
            " AND ".join(f"`{name}` <=> `_impostor_{name}`" for name in key_cols)
        )
        matched, unmatched = (
            candidates.join(excluded_keys, join_condition, how)
            for how in ("left_anti", "left_semi")
        )
    return JoinSplit(
        matched.select(*rows.columns), non_candidates.unionByName(unmatched)
    )


def mark(rows: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` that is true exactly when a row matches one of ``keys``. Nulls never match.

    As in ``split_by_keys``, only distinct keys are shuffled unless they saturate the Bloom filter.
    Pass materialised DataFrames, since both are read several times.
    """
    probed = (
        _probe_key_filter(rows, keys, checkpoint)
        if should_prefilter(rows, keys)
        else None
    )
    if probed is not None:
        false_positives = _find_false_positives(
            probed.filter("is_held").select("row.*"), keys
        )
        if false_positives.count() <= MAX_IMPOSTORS:
            join_condition = F.expr(
                " AND ".join(
                    f"row.`{name}` <=> impostor.`{name}`" for name in keys.columns
                )
            )
            checked = probed.join(
                F.broadcast(false_positives.selectExpr("struct(*) AS impostor")),
                join_condition,
                "left",
            )
            return checked.selectExpr(
                "row.*", f"is_held AND impostor IS NULL AS {flag_col}"
            )
    joined = rows.join(
        keys.distinct().withColumn(flag_col, F.lit(True)), keys.columns, "left"
    )
    return joined.select(*rows.columns, F.col(flag_col).isNotNull().alias(flag_col))


def _find_false_positives(candidates: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the distinct key values that passed the Bloom filter but have no match in ``keys``."""
    key_cols = keys.columns
    encodable_cols = get_encodable_columns(keys, keys.columns)
    candidate_keys = encode_ids(
        candidates.select(*key_cols), *encodable_cols
    ).distinct()
    return checkpoint(
        decode_ids(
            candidate_keys.join(
                encode_ids(keys, *encodable_cols).distinct(), key_cols, "left_anti"
            ),
            *encodable_cols,
        )
    )
