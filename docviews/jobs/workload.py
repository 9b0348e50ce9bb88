"""Workload metrics for sizing and tuning a sync."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from docviews.catalog import feed, workload
from docviews.catalog.folder import DataFolder
from docviews.operators.profile import frequent_values
from docviews.operators.rows import union_tagged
from docviews.storage import stage


def compute_change_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the movie rebuilds triggered by each edited genre or person."""
    folder = DataFolder(spark, data_dir)
    return workload.compute_edit_fanout(folder.tables, folder.positions)


def find_missed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving changes that polling every minute would miss, with the lookback each requires."""
    return workload.find_events_missed_by_polling(
        DataFolder(spark, data_dir).tables["change_feed"]
    )


def unannounced_edits(
    spark: SparkSession,
    data_dir: str,
    feed_start: datetime = datetime(2025, 1, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Find edits missing from the change feed and write catch-up events for indexes that consume it."""
    folder = DataFolder(spark, data_dir)
    change_events = folder.tables["change_feed"]
    missed_edits = stage(
        feed.find_unnotified_edits(folder.tables, change_events, feed_start)
    )
    feed.build_catch_up_events(missed_edits, change_events).write.parquet(
        f"{folder.output}/catch_up"
    )
    return missed_edits


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latency from an edit to its change event's arrival, per entity and month."""
    return workload.compute_arrival_lag_quantiles(
        DataFolder(spark, data_dir).tables["change_feed"]
    )


def approx_rebuild_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of movies to rebuild if the watermarks were reset to each month."""
    return workload.estimate_monthly_rebuild_volume(DataFolder(spark, data_dir).tables)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: ids in roughly 0.15% or more of a link table's rows, which produce very large documents."""
    tables = DataFolder(spark, data_dir).tables
    hot_keys_by_table = {
        f"{entity}_film_work": frequent_values(
            tables[f"{entity}_film_work"], ["film_work_id", f"{entity}_id"]
        )
        for entity in ("genre", "person")
    }
    return union_tagged(hot_keys_by_table, "table_name").drop("total")
