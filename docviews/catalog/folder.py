"""Access to a catalogue data folder: the source tables plus the output of previous runs and other systems."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from docviews.catalog.schemas import DOCUMENT_SCHEMAS, FOLDER_TABLES
from docviews.catalog.service import open_sync
from docviews.catalog.views import PATHS, VIEWS
from docviews.plans.sync import Sync
from docviews.plans.view import ChangePath, View, get_changes_by_path
from docviews.session import DUPLICATE_KEYS_SETTING, run_actions_concurrently
from docviews.sinks.positions import (
    Watermarks,
    collect_watermarks,
    with_default_watermarks,
)
from docviews.sources import FileSource
from docviews.storage import new_folder_path


class DataFolder:
    """Read-only access to a data folder, with a separate output directory in shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.source = FileSource(spark, path, FOLDER_TABLES)
        self.tables = self.source.tables()

    @cached_property
    def positions(self) -> Watermarks:
        """The saved watermark for each of the seven change paths."""
        return with_default_watermarks(
            collect_watermarks(self.tables["sync_state"]),
            (path.state_key for path in PATHS),
        )

    @cached_property
    def output(self) -> str:
        """The path of a new output directory for this run."""
        return new_folder_path(self.spark, "output")

    def stored(self, index_name: str) -> DataFrame:
        """Return the documents stored in an index before this run."""
        return self.tables[f"stored_{index_name}"]

    def all_stored(self) -> dict[str, DataFrame]:
        """Return the stored documents of every index, keyed by index name."""
        return {name: self.stored(name) for name in DOCUMENT_SCHEMAS}

    def edits(self, path: ChangePath) -> DataFrame:
        """Return the changes to a path's driving table since its saved watermark."""
        return path.edits(self.tables, self.positions[path.state_key])

    def due_ids(self, view: View) -> DataFrame:
        """Return the ids that a sync cycle starting from the saved watermarks would rebuild."""
        changes = get_changes_by_path(view.paths, self.tables, self.positions)
        stored = self.stored(view.name)
        return view.affected_ids(
            self.tables,
            changes,
            lambda path, changed: path.remembered_reach(stored, changed),
        )

    def for_messages(self) -> DataFolder:
        """Configure the session to allow duplicate JSON keys, which ``raw_record`` may contain, and return ``self``."""
        self.spark.conf.set(DUPLICATE_KEYS_SETTING, "true")
        return self

    def requests(self, kind: str) -> DataFrame:
        """Return the saved search requests of the given kind."""
        return self.tables["search_request"].filter(f"kind = '{kind}'")

    def open_sync(self, views: Sequence[View] = VIEWS, **options) -> Sync:
        """Open a sync from this folder to ``output``, using only the state already written to ``output``.

        Jobs report on earlier document versions, so these are retained regardless of how long a job runs.
        """
        state_path = f"{self.output}/positions"
        index_root = f"{self.output}/indexes"
        sync = open_sync(
            self.spark, self.source, state_path, index_root, views, **options
        )
        for index in sync.indexes:
            index.documents.retention.grace_seconds = index.builds.grace_seconds = (
                math.inf
            )
        return sync

    def resume_sync(
        self, views: Sequence[View] = VIEWS, with_positions: bool = True, **options
    ) -> Sync:
        """Open a sync seeded with copies of the stored indexes and, optionally, the saved watermarks."""
        sync = self.open_sync(views, **options)
        copy_actions = [
            partial(index.documents.replace, self.stored(index.view.name))
            for index in sync.indexes
        ]
        if with_positions:
            copy_actions.append(
                lambda: sync.positions.save(
                    collect_watermarks(self.tables["sync_state"])
                )
            )
        run_actions_concurrently(self.spark, *copy_actions)
        return sync
