"""Row numbering and running aggregates that never process an entire table or group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docviews.storage import checkpoint


def nulls_last_keys(column: str) -> list[str]:
    """Return sort keys that order a column ascending with nulls last."""
    return [f"{column} IS NULL", column]


def add_row_numbers(
    df: DataFrame, sort_keys: Sequence[str], output_col: str = "seq"
) -> DataFrame:
    """Add consecutive global row numbers starting at 1, in ascending order of the ``sort_keys`` expressions."""
    return _add_row_numbers_by_range(df, sort_keys).selectExpr(
        *df.columns, f"_number AS {output_col}"
    )


def add_group_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_keys: Sequence[str],
    output_col: str = "seq",
    size: str | None = None,
) -> DataFrame:
    """Add 1-based row numbers within each group and, optionally, the group's row count in column ``size``.

    A skewed group can span multiple range partitions. Its starting offset is joined back on both
    the group columns and the partition id. Group columns must not be null.
    """
    numbered = _add_row_numbers_by_range(df, [*group_cols, *sort_keys])
    group_offsets = (
        numbered.groupBy(*group_cols)
        .agg(
            F.expr("min(_number) AS _first"),
            F.expr("count(*) AS _size"),
            F.expr("sequence(min(_range), max(_range)) AS _ranges"),
        )
        .selectExpr(*group_cols, "_first", "_size", "explode(_ranges) AS _range")
    )
    output_exprs = [
        f"_number - _first + 1 AS {output_col}",
        *([f"_size AS {size}"] if size else []),
    ]
    return numbered.join(group_offsets, [*group_cols, "_range"], "left").selectExpr(
        *df.columns, *output_exprs
    )


def _add_row_numbers_by_range(df: DataFrame, sort_keys: Sequence[str]) -> DataFrame:
    """Sort into range partitions, number the rows in each, and offset by the preceding partitions' row counts.

    Spark picks range boundaries by sampling, so the sorted rows are checkpointed: recomputing them
    after an executor loss could move rows between partitions. Collects one row per partition to the driver.
    """
    sorted_df = checkpoint(
        df.orderBy(*map(F.expr, sort_keys)).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _place",
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range")
        .agg(F.expr("min(_place)"), F.expr("count(*)"))
        .collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, min_row_id, row_count in partition_stats:
        offsets[partition_id] = next_row_number - min_row_id
        next_row_number += row_count
    return sorted_df.selectExpr(
        "*",
        f"_place + array({', '.join(f'{offset}L' for offset in offsets)})[_range] AS _number",
    )


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: str,
    k: int,
    output_col: str = "seq",
) -> DataFrame:
    """Return the top ``k`` rows per group according to an ``ORDER BY`` clause, numbered from 1.

    Spark limits each group to ``k`` rows per task before the shuffle, as long as ``k`` is at most
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {order_by}) AS {output_col}"
    return df.selectExpr("*", row_number_expr).filter(f"{output_col} <= {k}")


def add_preceding_max(
    df: DataFrame,
    group_col: str,
    step_col: str,
    value_col: str,
    output_col: str,
    block_size: int = 1440,
) -> DataFrame:
    """Add the running maximum of ``value_col`` within each group, excluding the current row.

    Expects one row per group and integer step. One window runs within blocks of consecutive steps,
    and a second runs over the per-block maxima.
    """
    window_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    with_blocks = df.selectExpr("*", f"{step_col} DIV {block_size} AS _block")
    preceding_block_max = (
        with_blocks.groupBy(group_col, "_block")
        .agg(F.expr(f"max({value_col}) AS _top"))
        .selectExpr(
            group_col,
            "_block",
            f"max(_top) OVER (PARTITION BY {group_col} ORDER BY _block {window_frame}) AS _carried",
        )
    )
    within_block_max_expr = f"max({value_col}) OVER (PARTITION BY {group_col}, _block ORDER BY {step_col} {window_frame})"
    return with_blocks.join(
        preceding_block_max, [group_col, "_block"], "left"
    ).selectExpr(
        *df.columns, f"greatest(_carried, {within_block_max_expr}) AS {output_col}"
    )
