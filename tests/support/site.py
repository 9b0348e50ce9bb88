"""Sync test harness backed by a small catalogue that tests can modify between runs."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import SparkSession

from docviews import Sync, View
from docviews.catalog.service import open_sync
from docviews.catalog.views import VIEWS
from tests.support.folders import write_folder
from tests.support.small_catalog import make_small_tables


class SyncHarness:
    """Mutable source tables; each ``sync()`` simulates a process restart that retains only persisted state."""

    def __init__(self, spark: SparkSession, base_dir: Path):
        self.spark = spark
        self.home = base_dir
        self.rows = make_small_tables()

    def sync(self, *views: View, **options) -> Sync:
        source = write_folder(self.home / "source", **self.rows).path
        return open_sync(
            self.spark,
            source,
            f"{self.home}/state",
            f"{self.home}/indexes",
            views or VIEWS,
            **options,
        )

    def touch(self, table: str, id_: str, timestamp) -> None:
        self.rows[table] = [
            (*row[:-1], timestamp) if row[0] == id_ else row for row in self.rows[table]
        ]


def stop(*_, **__):
    """Simulate a process crash."""
    raise InterruptedError
