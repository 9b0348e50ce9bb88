"""Build per-key version history from a write log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from docviews.functions.arrays import true_condition_names
from docviews.operators.ordering import add_group_row_numbers


def build_version_history(writes: DataFrame, key: str, order_col: str) -> DataFrame:
    """Return each write's ``version_no`` within its key and its ``changed_fields`` (null for the first version).

    The previous version is found by a self-join on key and version number. Unlike ``lag``, this does
    not send all writes for a hot key to a single task.
    """
    fields = [name for name in writes.columns if name not in (key, order_col)]
    packed = writes.selectExpr(key, order_col, f"struct({', '.join(fields)}) AS _now")
    versions = add_group_row_numbers(packed, [key], [order_col], "version_no")
    previous = versions.selectExpr(
        key, "version_no + 1 AS version_no", "_now AS _before"
    )
    changed_fields = true_condition_names(
        {name: f"NOT _now.{name} <=> _before.{name}" for name in fields}
    )
    return versions.join(previous, [key, "version_no"], "left").selectExpr(
        order_col,
        key,
        "version_no",
        f"IF(version_no > 1, {changed_fields}, NULL) AS changed_fields",
    )
