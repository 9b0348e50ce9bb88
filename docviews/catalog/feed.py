"""Reconciliation of the change feed against the source tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docviews.catalog.schemas import ENTITIES
from docviews.operators.changes import changed_since
from docviews.operators.ordering import add_row_numbers
from docviews.operators.rows import union_tagged
from docviews.sources import Tables

# Size, in bits, of the unused id block from which catch-up event ids are allocated.
ID_BLOCK_BITS = 40


def find_unnotified_edits(
    tables: Tables, feed: DataFrame, feed_start: datetime
) -> DataFrame:
    """Find rows modified since ``feed_start`` that have no change event at or after their modification time.

    Returns ``(entity, id, modified, n_notices, last_announced)``. Events are aggregated to one row per
    entity before the join, so an entity with many events cannot cause skew.
    """
    changed_rows = union_tagged(
        {name: changed_since(tables[name], feed_start) for name in ENTITIES}, "entity"
    )
    event_stats = feed.groupBy("entity", "id").agg(
        F.expr("count(DISTINCT change_id) AS n_notices"),
        F.expr("max(modified) AS last_announced"),
    )
    return (
        changed_rows.join(event_stats, ["entity", "id"], "left")
        .filter("last_announced IS NULL OR last_announced < changed_at")
        .selectExpr(
            "entity",
            "id",
            "changed_at AS modified",
            "coalesce(n_notices, 0) AS n_notices",
            "last_announced",
        )
    )


def build_catch_up_events(changes: DataFrame, feed: DataFrame) -> DataFrame:
    """Build one change event per changed row, with ``arrived_at`` set to the current timestamp.

    Event ids are negative and allocated from an unused block, so they cannot collide with the feed's
    own increasing ids, existing or future, or with ids from an earlier catch-up.
    """
    used_blocks = (
        feed.filter("change_id < 0")
        .selectExpr(f"shiftright(change_id, {ID_BLOCK_BITS}) AS block")
        .distinct()
    )
    candidate_blocks = used_blocks.selectExpr("block - 1 AS block").union(
        feed.sparkSession.range(-1, 0)
    )
    free_block = (
        candidate_blocks.join(used_blocks, "block", "left_anti")
        .agg(F.max("block"))
        .first()[0]
    )
    return add_row_numbers(
        changes.select("entity", "id", "modified"), ["entity", "id"]
    ).selectExpr(
        f"seq + {free_block << ID_BLOCK_BITS}L AS change_id",
        "entity",
        "id",
        "modified",
        "current_timestamp() AS arrived_at",
    )
