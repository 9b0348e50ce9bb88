"""Policies for advancing the watermark of a change path.

A policy queries the source before the sync cycle reads it. Any change made during the read is
therefore newer than the saved watermark, and is picked up by the next cycle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docviews.operators.batching import last_batch_start
from docviews.operators.rows import union_tagged
from docviews.plans.view import ChangePath, get_affected_keys_by_path
from docviews.sinks.positions import Watermarks, collect_watermarks
from docviews.sources import Tables

WatermarkPolicy = Callable[[Sequence[ChangePath], Tables, Watermarks], Watermarks]


def newest_edit(
    paths: Sequence[ChangePath],
    tables: Tables,
    before: Watermarks,
    settle: timedelta | None = None,
) -> Watermarks:
    """Advance each path's watermark to the latest change in its driving table. Paths on one table share a scan.

    ``settle`` is the maximum commit delay for a change and its links. Once the latest change is that old,
    this cycle sees every row with the same timestamp, so the watermark advances one microsecond past it.
    """
    earliest_paths = {}
    now = datetime.now(timezone.utc)
    for path in sorted(paths, key=lambda path: before[path.state_key]):
        earliest_paths.setdefault((path.table, path.time), path)
    change_sets = {
        path.state_key: path.edits(tables, before[path.state_key])
        for path in earliest_paths.values()
    }
    high_watermarks = collect_watermarks(
        union_tagged(change_sets, "state_key")
        .groupBy("state_key")
        .agg(F.expr("max(changed_at) AS since"))
    )
    after = dict(before)
    for path in paths:
        watermark = high_watermarks.get(earliest_paths[path.table, path.time].state_key)
        if watermark:
            if settle is not None and now - watermark >= settle:
                watermark += timedelta(microseconds=1)
            after[path.state_key] = max(watermark, before[path.state_key])
    return after


def last_batch(
    paths: Sequence[ChangePath], tables: Tables, before: Watermarks
) -> Watermarks:
    """Advance each path's watermark only to the start of its last key batch, which the next cycle reprocesses."""
    return {**before, **collect_watermarks(get_last_batches(paths, tables, before))}


def get_last_batches(
    paths: Sequence[ChangePath], tables: Tables, before: Watermarks
) -> DataFrame:
    """Return ``(state_key, n_keys, since)`` for each path with at least one affected key."""
    return last_batch_start(
        get_affected_keys_by_path(paths, tables, before), "state_key"
    )


WATERMARK_POLICIES: dict[str, WatermarkPolicy] = {
    "high": newest_edit,
    "batch_low": last_batch,
}
