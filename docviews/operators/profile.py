"""Column profiling: exact counts and approximate frequent values."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, TimestampType

from docviews.functions.literals import quoted
from docviews.operators.rows import create_literal_df, union_tagged

SKETCHES_PER_COLUMN = 32


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``n_rows``, ``n_null`` and ``n_distinct`` for every column of each table, including empty tables.

    All values are unpivoted and shuffled once by column and value, so neither a wide table nor a
    skewed value overloads a single task.
    """
    group_cols = ["table_name", "column_name"]
    unpivoted = {}
    for name, df in tables.items():
        stack_args = ", ".join(
            f"{quoted(field.name)}, {_canonical_string_expr(field)}"
            for field in df.schema
        )
        unpivoted[name] = df.selectExpr(
            f"stack({len(df.columns)}, {stack_args}) AS (column_name, value)"
        )
    value_counts = (
        union_tagged(unpivoted, "table_name").groupBy(*group_cols, "value").count()
    )

    zero_counts = [
        (name, column, None, 0) for name, df in tables.items() for column in df.columns
    ]
    return (
        value_counts.union(
            create_literal_df(
                value_counts.sparkSession, zero_counts, value_counts.schema
            )
        )
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("sum(IF(value IS NULL, count, 0)) AS n_null"),
            F.expr("count(value) AS n_distinct"),
        )
    )


def frequent_values(
    rows: DataFrame, columns: Sequence[str], share: float = 0.0015
) -> DataFrame:
    """Find the values that account for approximately ``share`` or more of a column's non-null rows.

    Returns ``(column_name, id, n_rows, total)``. A single scan builds frequent-items sketches, and only
    the sketches are shuffled. Each column's values are hashed across several sketches so that merging
    also runs in parallel. The count error is at most about ``share / 20`` times the row count.
    All columns must have the same type.
    """
    sketch_size = math.ceil(2 / share)
    stack_args = ", ".join(f"{quoted(column)}, {column}" for column in columns)
    return (
        rows.selectExpr(f"stack({len(columns)}, {stack_args}) AS (column_name, id)")
        .filter("id IS NOT NULL")
        .groupBy("column_name", F.expr(f"pmod(hash(id), {SKETCHES_PER_COLUMN})"))
        .agg(
            F.expr("count(*) AS total"),
            F.expr(f"approx_top_k(id, {sketch_size}, {sketch_size}) AS top"),
        )
        .groupBy("column_name")
        .agg(F.expr("sum(total) AS total"), F.expr("flatten(collect_list(top)) AS top"))
        .selectExpr("column_name", "inline(top) AS (id, n_rows)", "total")
        .filter(f"n_rows >= {share} * total")
    )


def _canonical_string_expr(field: StructField) -> str:
    """Return SQL that converts a column to strings that are equal if and only if the original values are equal."""
    column = f"`{field.name}`"
    if field.dataType == TimestampType():
        return f"string(unix_micros({column}))"
    if field.dataType == DoubleType():
        # Adding zero normalizes -0.0 to 0.0.
        return f"string({column} + 0D)"
    # Hash long strings to reduce shuffle size. A 64-character SHA-256 digest cannot collide with a shorter string.
    string_expr = f"string({column})"
    return (
        f"IF(octet_length({string_expr}) < 64, {string_expr}, sha2({string_expr}, 256))"
    )
