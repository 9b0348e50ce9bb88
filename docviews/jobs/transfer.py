"""Bulk table import and export jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from docviews.catalog.folder import DataFolder
from docviews.catalog.schemas import SOURCE_TABLES
from docviews.operators.profile import profile_columns
from docviews.operators.rows import union_all
from docviews.sinks import bulk
from docviews.sources import open_source
from docviews.storage import new_folder_path


def source_scan(
    spark: SparkSession, location: str, since: datetime | None = None, **source_options
) -> DataFrame:
    """Snapshot the five source tables from a folder or JDBC URL and profile the snapshot's columns."""
    source = open_source(spark, location, SOURCE_TABLES, **source_options)
    return profile_columns(
        source.land(SOURCE_TABLES, new_folder_path(spark, "snapshot"), since)
    )


def bulk_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three stored indexes as newline-delimited JSON for a search server's bulk API."""
    folder = DataFolder(spark, data_dir)
    actions = union_all(
        bulk.bulk_actions(documents, name)
        for name, documents in folder.all_stored().items()
    )
    bulk.write_bulk_files(actions, f"{folder.output}/bulk")
    return bulk.read_bulk_files(spark, f"{folder.output}/bulk")
