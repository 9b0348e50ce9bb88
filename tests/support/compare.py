"""Helpers for order-independent row comparison and for inspecting schemas and query plans."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame


def frozen(value):
    """Return a hashable form in which NaNs compare equal and floats are rounded to nine significant digits."""
    if isinstance(value, dict):
        return tuple(map(frozen, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(frozen, value))
    if isinstance(value, float):
        # Apply a small relative offset so that short decimals do not fall on a rounding boundary.
        return "NaN" if math.isnan(value) else float(f"{value * (1 + 3e-12):.9g}")
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value


def row_counts(rows: DataFrame | pa.Table | Iterable) -> Counter:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return Counter(
        map(frozen, rows.to_pylist() if isinstance(rows, pa.Table) else rows)
    )


def assert_same_rows(actual, expected) -> None:
    actual = row_counts(actual)
    expected = row_counts(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    if unexpected or missing:
        examples = [
            str(sorted(rows, key=str)[:3])[:700] for rows in (unexpected, missing)
        ]
        raise AssertionError(
            f"{len(unexpected)} surplus: {examples[0]}\n{len(missing)} missing: {examples[1]}"
        )


def type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"array<{type_name(data_type.value_type)}>"
    if pa.types.is_struct(data_type):
        return f"struct<{','.join(f'{field.name}:{type_name(field.type)}' for field in data_type)}>"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def format_schema(table: pa.Table) -> str:
    return ", ".join(f"{field.name} {type_name(field.type)}" for field in table.schema)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the query and sum the ``numOutputRows`` metric across its file scans."""

    def sum_scan_rows(plan) -> int:
        node_type = plan.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return plan.metrics().apply("numOutputRows").value()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return sum_scan_rows(
                plan.plan()
                if node_type.endswith("QueryStageExec")
                else plan.executedPlan()
            )
        return sum(
            sum_scan_rows(plan.children().apply(i))
            for i in range(plan.children().size())
        )

    df.collect()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan())
