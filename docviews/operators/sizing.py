"""Helpers for choosing an execution strategy based on input size.

The size checks use file statistics and do not trigger a Spark job. Thresholds come from the session
configuration, and inputs of unknown size, such as database tables, are treated as large.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from docviews.storage import stage

# Maximum number of keys in a pushed-down IN filter. Some databases reject longer lists.
MAX_PUSHED_KEYS = 1000

_UNKNOWN_BYTES = (1 << 63) - 1


def fits_in_tasks(rows: DataFrame, n_tasks: float = 1) -> bool:
    """Return whether the plan's total scan size is at most ``n_tasks`` times the advisory partition size."""
    return _estimate_scan_bytes(rows) <= n_tasks * get_advisory_partition_bytes(rows)


def get_advisory_partition_bytes(rows: DataFrame) -> int:
    """Return the advisory partition size of the DataFrame's session, in bytes."""
    advisory_size = rows.sparkSession.conf.get(
        "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    )
    java_utils = getattr(
        rows.sparkSession._jvm, "org.apache.spark.network.util.JavaUtils"
    )
    return java_utils.byteStringAsBytes(advisory_size)


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the plan's scan size or estimated output size is within the broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        _estimate_scan_bytes(rows) <= threshold
        or _estimate_plan_bytes(rows._jdf.queryExecution().optimizedPlan()) <= threshold
    )


def is_expensive_to_shuffle(rows: DataFrame) -> bool:
    """Return whether the input cannot be broadcast and is large enough to justify extra jobs to avoid a shuffle."""
    min_bytes = (
        rows.sparkSession._jsparkSession.sessionState().conf().filesOpenCostInBytes()
    )
    return _estimate_scan_bytes(rows) > min_bytes and not is_broadcastable(rows)


def is_file_scan(rows: DataFrame) -> bool:
    """Return whether the plan only projects and filters a file scan, making it cheap and deterministic to re-read."""
    plan = rows._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter") and plan.deterministic():
        plan = plan.child()
    return (
        plan.nodeName() == "LogicalRelation"
        and _estimate_plan_bytes(plan) < _UNKNOWN_BYTES
    )


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work; large inputs are not shuffled."""
    return (
        rows
        if _exceeds_one_task_wave(rows)
        else rows.repartition(_get_default_parallelism(rows))
    )


def measured(rows: DataFrame) -> DataFrame:
    """Stage a result that is likely a small subset of a large input, to get accurate size statistics.

    The planner assumes that a filter keeps every row, and would fully shuffle both sides of the next
    join. With the actual size known, it can broadcast the filtered result instead.
    """
    return stage(rows) if _exceeds_one_task_wave(rows) else rows


def push_down_join_keys(
    scan_df: DataFrame, other_df: DataFrame, join_key: str
) -> DataFrame:
    """Filter a large scan by the join keys of ``other_df`` if there are few; otherwise return it unchanged.

    The keys are pushed down to the source as a literal IN list, so a database can use its index and
    Parquet can skip row groups. The result of the subsequent join is unaffected.
    """
    condition = (
        build_key_filter(other_df.select(join_key))
        if _exceeds_one_task_wave(scan_df)
        else None
    )
    return scan_df if condition is None else scan_df.filter(condition)


def build_key_filter(keys: DataFrame) -> Column | None:
    """Build a filter with one IN list of non-null keys per column, or None for large key sets or unsupported types."""
    has_supported_types = all(
        isinstance(field.dataType, (StringType, IntegralType)) for field in keys.schema
    )
    if not (has_supported_types and is_broadcastable(keys)):
        return None
    distinct_keys = keys.dropna().distinct().take(MAX_PUSHED_KEYS + 1)
    if len(distinct_keys) > MAX_PUSHED_KEYS:
        return None
    return reduce(
        and_,
        (
            F.col(name).isin(sorted({row[name] for row in distinct_keys}))
            for name in keys.columns
        ),
    )


def _get_default_parallelism(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism


def _exceeds_one_task_wave(rows: DataFrame) -> bool:
    """Return whether the input needs more tasks than the default parallelism can run at once."""
    return not fits_in_tasks(rows, _get_default_parallelism(rows))


def _estimate_scan_bytes(rows: DataFrame) -> int:
    scans = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(_estimate_plan_bytes(scans.apply(i)) for i in range(scans.size()))


def _estimate_plan_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
