"""Merge overlapping or nearby time intervals."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docviews.functions.literals import MICROSECOND
from docviews.functions.times import period_number

_MERGE_AGGREGATES = (
    "min(_start) AS _start",
    "max(_end) AS _end",
    "sum(_count) AS _count",
)


def merge_intervals(
    intervals: DataFrame,
    key: Sequence[str],
    start_col: str,
    end_col: str,
    count_col: str,
    gap: timedelta,
    gaps_per_block: int = 1440,
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``gap`` apart, summing their counts.

    Time is bucketed into blocks of ``gap * gaps_per_block``. Intervals are pre-aggregated per gap-sized slot
    and merged within each block, then only those near a block boundary are merged across blocks. A window
    partition therefore has at most ``gaps_per_block`` rows, or two per block, regardless of key skew.
    """
    gap_us = gap // MICROSECOND
    block_us = gap_us * gaps_per_block
    blocks = f"sequence({period_number(start_col, gap * gaps_per_block)}, {period_number(end_col, gap * gaps_per_block)})"
    segments = intervals.selectExpr(
        "*", f"posexplode({blocks}) AS (_piece, _block)"
    ).selectExpr(
        *key,
        "_block",
        f"greatest(unix_micros({start_col}), _block * {block_us}) AS _start",
        f"least(unix_micros({end_col}), (_block + 1) * {block_us}) AS _end",
        f"IF(_piece = 0, {count_col}, 0) AS _count",
    )
    slot = F.expr(f"_start - pmod(_start, {gap_us}) AS _slot")
    preaggregated = segments.groupBy(*key, "_block", slot).agg(
        *map(F.expr, _MERGE_AGGREGATES)
    )
    merged_per_block = _merge_within(preaggregated, [*key, "_block"], gap_us)

    near_boundary = f"_start - _block * {block_us} <= {gap_us} OR (_block + 1) * {block_us} - _end <= {gap_us}"
    tagged = merged_per_block.selectExpr(
        "*", f"IF({near_boundary}, NULL, _block) AS _inner_block"
    )
    return _merge_within(tagged, [*key, "_inner_block"], gap_us).selectExpr(
        *key,
        f"timestamp_micros(_start) AS {start_col}",
        f"timestamp_micros(_end) AS {end_col}",
        f"_count AS {count_col}",
    )


def _merge_within(
    intervals: DataFrame, partition_cols: Sequence[str], gap_us: int
) -> DataFrame:
    window = f"PARTITION BY {', '.join(partition_cols)} ORDER BY _start"
    prev_max_end = (
        f"max(_end) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return (
        intervals.selectExpr("*", f"_start - {prev_max_end} > {gap_us} AS _opens")
        .selectExpr("*", f"count_if(_opens) OVER ({window}) AS _run")
        .groupBy(*partition_cols, "_run")
        .agg(*map(F.expr, _MERGE_AGGREGATES))
        .drop("_run")
    )
