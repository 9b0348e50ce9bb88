"""Detect changed rows and propagate the changes through link tables.

A change set is a DataFrame of ``(id, changed_at)``.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docviews.functions.literals import timestamp_literal
from docviews.operators.membership import (
    should_prefilter,
    split_by_keys,
    prefilter_by_keys,
)
from docviews.operators.nesting import explode_list
from docviews.operators.rows import union_tagged
from docviews.operators.sizing import is_file_scan
from docviews.operators.skew import lookup
from docviews.storage import checkpoint


def changed_since(
    df: DataFrame, since: datetime, key: str = "id", time: str = "modified"
) -> DataFrame:
    """Return the change set of rows modified at or after ``since``.

    The bound is inclusive, so rows that tie with a saved watermark are not missed. It is a
    literal, so the filter is pushed down to the scan.
    """
    return df.filter(f"{time} >= {timestamp_literal(since)}").selectExpr(
        f"{key} AS id", f"{time} AS changed_at"
    )


def propagate(
    changes: DataFrame, links: DataFrame, source: str, target: str
) -> DataFrame:
    """Propagate changes from ``source`` to ``target``, returning ``(id, changed_at, via)`` per matching link.

    Pass a ``measured`` change set so that a small one is broadcast. For a large one, links are prefiltered
    and only candidate matches are shuffled. Without ``changed_at``, that shuffle is avoided too.
    """
    edges = links.select(source, target).dropna()
    source_changes = changes.withColumnRenamed("id", source)
    time_cols = ["changed_at"] if "changed_at" in changes.columns else []
    if not (
        should_prefilter(edges, source_changes.select(source)) and is_file_scan(changes)
    ):
        matched = lookup(edges, source_changes, source, like=links)
    elif time_cols or not is_file_scan(links):
        matched = lookup(
            prefilter_by_keys(
                edges, source_changes.select(source), checkpoint
            ).candidates,
            source_changes,
            source,
            like=links,
        )
    else:
        matched = split_by_keys(
            edges, source_changes.select(source), partial(lookup, like=links)
        ).members
    return matched.selectExpr(f"{target} AS id", *time_cols, f"{source} AS via")


def earliest_change(changes: DataFrame, *group_cols: str) -> DataFrame:
    """Return the earliest ``changed_at`` for each combination of id and ``group_cols``."""
    return changes.groupBy(*group_cols, "id").agg(
        F.expr("min(changed_at) AS changed_at")
    )


def union_change_sets(changes_by_path: Mapping[str, DataFrame]) -> DataFrame:
    """Union named change sets into one row per id, with its earliest time and the names of the sets containing it."""
    return (
        union_tagged(changes_by_path, "path")
        .groupBy("id")
        .agg(
            F.expr("min(changed_at) AS changed_at"),
            F.expr("sort_array(collect_set(path)) AS paths"),
        )
    )


def extract_document_links(
    documents: DataFrame, list_column: str, source: str, target: str
) -> DataFrame:
    """Explode stored documents into links, with the document id as ``target`` and each listed id as ``source``."""
    return explode_list(documents, list_column, source, f"id AS {target}")


def removed_links(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return the propagated changes whose link is in ``previous`` but not in ``current``.

    A document whose link was just deleted cannot be found through the current links alone.
    """
    return previous.join(
        current.select("id", "via").distinct(), ["id", "via"], "left_anti"
    )
