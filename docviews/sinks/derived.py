"""Derived tables that are kept in sync with the documents of one or more indexes."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from docviews.sinks.snapshot import CommitMetadata, Snapshot
from docviews.sinks.table import KeyedTable
from docviews.storage import scratch_folder


class DerivedTable(KeyedTable, ABC):
    """A table that applies each document change exactly once, even if a run is interrupted.

    Every commit records the document version it reflects under the ``follows`` metadata key. ``catch_up``
    reads the changes since that version, so recovery and normal operation share the same code path.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        sought: str,
    ):
        super().__init__(spark, path, schema, key, sought)
        self.writing = threading.Lock()

    @abstractmethod
    def start_over(
        self, index_name: str, documents: DataFrame, metadata: CommitMetadata
    ) -> None:
        """Fully refresh the rows derived from an index, in a single commit that includes ``metadata``.

        Called when the index is new, was rebuilt or has advanced too far for an incremental update.
        """

    @abstractmethod
    def apply(
        self, index_name: str, changes: DataFrame, metadata: CommitMetadata
    ) -> None:
        """Apply ``(id, before, after)`` document changes in a single commit that includes ``metadata``."""

    def reads(self, index_name: str) -> Sequence[str]:
        """Return the SQL projection of ``before`` and ``after`` that ``apply`` needs. Empty means full documents."""
        return ()

    def catch_up(self, index_name: str, index_snapshot: Snapshot) -> None:
        """Sync the table to a snapshot of an index. Multiple indexes can safely call this concurrently."""
        with self.writing:
            metadata = self.snapshot().notes
            synced_versions = metadata.get("follows", {})
            if synced_versions.get(index_name, 0) == index_snapshot.version:
                return
            metadata = {
                **metadata,
                "follows": {**synced_versions, index_name: index_snapshot.version},
            }
            with scratch_folder(self.spark):
                changes = index_snapshot.changes_since(
                    synced_versions.get(index_name, 0), self.reads(index_name)
                )
                if changes is None:
                    self.start_over(index_name, index_snapshot.read(), metadata)
                else:
                    self.apply(index_name, changes, metadata)
