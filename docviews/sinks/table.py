"""Upserts on plain Parquet, with cost proportional to the size of the change rather than the table."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docviews import storage
from docviews.operators.validation import SchemaError, enforce_schema, diff_schemas
from docviews.sinks.file_ranges import write_file_ranges
from docviews.sinks.layout import FileLayout
from docviews.sinks.snapshot import DELETED_FIELD, CommitMetadata, Snapshot, Write

# At or above this row count, a delta is not worth staging just to check whether it fits in one file.
BULK_ROWS = 10_000


class KeyedTable:
    """A merge-on-read table with one row per key, stored as numbered ``full=N`` and ``delta=N`` directories.

    Readers see the latest base (``full=N``) merged with the later deltas. A directory is committed by its
    ``_SUCCESS`` marker and is immutable, so an interrupted write is invisible and an existing DataFrame
    keeps its snapshot. The marker also stores the schema and the commit metadata (``notes``), so both
    change atomically with the rows. A table supports one writer at a time, and keys must not be null.

    Once there are ``max_deltas`` deltas, the next write first compacts the small ones. The base is
    rewritten only when the deltas exceed ``rewrite_share`` of its size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = ("id",),
        sought: str | None = None,
        max_deltas: int = 16,
        rewrite_share: float = 0.25,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = list(key)
        self.layout = FileLayout(self.key, sought or self.key[-1])
        self.max_deltas = max_deltas
        self.rewrite_share = rewrite_share
        self.retention = storage.RetentionPolicy(spark)
        self._marks: dict[str, Write] = {}

    def snapshot(self) -> Snapshot:
        """Return the current snapshot, which is empty if the table has never been written."""
        writes, covered_from = [], math.inf
        for number, path in reversed(self._folders()):
            if number < covered_from and (
                write := self._marks.get(path) or self._read_mark(number, path)
            ):
                writes.append(write)
                covered_from = write.first
        if writes and covered_from:
            raise FileNotFoundError(
                f"{self.path} has lost the full copy that its deltas build on"
            )
        self._marks = {write.path: write for write in writes}
        return Snapshot(
            self.spark,
            self.path,
            self.schema,
            self.key,
            self.layout.sought,
            writes[::-1],
        )

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by ``among`` as in ``Snapshot.read``."""
        return self.snapshot().read(among)

    def get(self, *key: str | int) -> Row | None:
        """Return the row for one key, or None. This reads at most one page per directory."""
        literals = {
            name: F.lit(value) for name, value in zip(self.key, key, strict=True)
        }
        field = self.schema[self.layout.sought]
        df = self.read(
            among=self.spark.range(1).select(
                literals[field.name].cast(field.dataType).alias(field.name)
            )
        )
        for name, value in literals.items():
            df = df.filter(F.col(name) == value)
        return next(iter(df.collect()), None)

    def version(self) -> int:
        """Return the version of the current snapshot."""
        return self.snapshot().version

    def replace(
        self, rows: DataFrame, notes: CommitMetadata | None = None
    ) -> DataFrame:
        """Overwrite all rows and commit metadata, and return the rows as written."""
        self._add(enforce_schema(rows, self.schema), notes or {}, first=0)
        return self.read()

    def upsert(
        self,
        rows: DataFrame,
        delete_if: str | None = None,
        notes: CommitMetadata | None = None,
        in_place: bool = False,
    ) -> DataFrame:
        """Upsert one row per key, merge ``notes`` into the commit metadata, and return the rows as written.

        Rows matching ``delete_if``, a SQL predicate or the name of one extra column, delete their key instead.
        Nothing is written if there are no rows and no metadata. A table's first write becomes its base.

        Use ``in_place`` for wide rows that are cheap to read twice. The tasks that read them write the delta
        without a shuffle, and range partitioning is deferred until compaction.
        """
        flagged_df = rows.selectExpr("*", f"{delete_if or 'false'} AS _deleted")
        if delete_if in rows.columns and delete_if not in self.schema.names:
            flagged_df = flagged_df.drop(delete_if)
        return self._change(
            enforce_schema(flagged_df, StructType([*self.schema, DELETED_FIELD])),
            notes,
            in_place,
        )

    def delete(self, keys_df: DataFrame) -> None:
        """Delete the rows for the given distinct keys."""
        if self.version():
            self._change(keys_df.selectExpr(*self.key, "true AS _deleted"), None)

    def annotate(self, notes: CommitMetadata) -> None:
        """Add commit metadata without changing any rows."""
        self.verify_schema()
        self._extend(None, notes)

    def verify_schema(self) -> None:
        """Raise ``SchemaError`` if the declared schema differs from the committed schema."""
        if mismatches := list(
            diff_schemas(self.schema, self.snapshot().schema_in_force)
        ):
            raise SchemaError(
                f"{self.path} is under another schema: {'; '.join(mismatches)}"
            )

    def adopt_schema(self) -> None:
        """Evolve the table to the declared schema. Fields may only be added, and are null in existing rows."""
        snapshot = self.snapshot()
        if mismatches := list(
            diff_schemas(self.schema, snapshot.schema_in_force, allow_unknown=True)
        ):
            raise SchemaError(
                f"A new schema for {self.path} may not drop or retype fields: {'; '.join(mismatches)}"
            )
        if any(diff_schemas(self.schema, snapshot.schema_in_force)):
            self._add(None, snapshot.notes)

    def compact(self) -> None:
        """Compact the base and all deltas into a new base."""
        self.verify_schema()
        snapshot = self.snapshot()
        self._add(snapshot.read(), snapshot.notes, first=0, version=snapshot.version)

    def obsolete_folders(self) -> list[str]:
        """Return the directories new readers no longer need. A retention job removes those left by earlier runs."""
        live_paths = [write.path for write in self.snapshot().writes]
        paths = [path for _, path in self._folders()]
        return (
            [
                path
                for path in paths[: paths.index(live_paths[-1])]
                if path not in live_paths
            ]
            if live_paths
            else []
        )

    def write_folder(self, rows: DataFrame, path: str) -> None:
        """Write the data files of one new directory."""
        self.layout.write(rows, path)

    def _change(
        self, rows: DataFrame, notes: CommitMetadata | None, in_place: bool = False
    ) -> DataFrame:
        """Commit changed rows. Staging reveals whether there are any, and their size, with a single evaluation."""
        self.verify_schema()
        with storage.scratch_folder(self.spark):
            n_rows = rows.count() if in_place else None
            if n_rows is None or 0 < n_rows < BULK_ROWS:
                rows = storage.stage(rows, options=storage.ZSTD_WRITE_OPTIONS)
            is_empty = rows.isEmpty() if n_rows is None else not n_rows
            if notes or not is_empty:
                self._extend(None if is_empty else rows, notes or {}, in_place)
        snapshot = self.snapshot()
        return snapshot.scan([] if is_empty else snapshot.writes[-1:])

    def _extend(
        self, rows: DataFrame | None, notes: CommitMetadata, in_place: bool = False
    ) -> None:
        snapshot = self.snapshot()
        if not snapshot.writes:
            return self._add(
                rows and rows.filter("_deleted IS NOT TRUE").drop("_deleted"),
                notes,
                first=0,
            )
        base, *deltas = snapshot.writes
        if len(deltas) >= self.max_deltas:
            if (
                sum(write.n_bytes for write in deltas)
                > self.rewrite_share * base.n_bytes
            ):
                self.compact()
            else:
                to_compact = deltas[
                    -count_deltas_to_compact([write.n_bytes for write in deltas]) :
                ]
                compacted_df = (
                    snapshot.net_effect(to_compact)
                    if any(write.n_bytes for write in to_compact)
                    else None
                )
                self._add(
                    compacted_df, snapshot.notes, to_compact[0].first, snapshot.version
                )
        self._add(rows, {**snapshot.notes, **notes}, in_ranges=not in_place)

    def _add(
        self,
        rows: DataFrame | None,
        notes: CommitMetadata,
        first: int | None = None,
        version: int | None = None,
        in_ranges: bool = True,
    ) -> None:
        """Write and commit the next directory. By default it is a new version and supersedes no earlier write."""
        folders = self._folders()
        number = max((number for number, _ in folders), default=0) + 1
        first = number if first is None else first
        path = f"{self.path}/{'delta' if first else 'full'}={number}"
        n_bytes = 0
        if rows is not None:
            self.write_folder(self.layout.arrange(rows, in_ranges), path)
            n_bytes = storage.get_size_bytes(self.spark, path)
        marker = {
            "first": first,
            "version": version or number,
            "n_bytes": n_bytes,
            "notes": notes,
        }
        if in_ranges and n_bytes:
            marker["n_ranges"] = write_file_ranges(
                self.spark, path, self.schema[self.layout.sought]
            )
        storage.write_text(
            self.spark,
            f"{path}/_SUCCESS",
            json.dumps({**marker, "schema": self.schema.jsonValue()}),
        )
        self.retention.add(
            path,
            supersedes={old_path for number, old_path in folders if number >= first},
        )

    def _folders(self) -> list[tuple[int, str]]:
        """List the sequence number and path of every write, committed or not, oldest first."""
        matches = (
            re.fullmatch(r"(?:full|delta)=(\d+)", name)
            for name in storage.list_names(self.spark, self.path)
        )
        return sorted(
            (int(match[1]), f"{self.path}/{match[0]}") for match in matches if match
        )

    def _read_mark(self, number: int, path: str) -> Write | None:
        text = storage.read_text(self.spark, f"{path}/_SUCCESS")
        if text == "":
            # Spark's default empty marker indicates a plain base or delta without commit metadata.
            first = 0 if path.endswith(f"full={number}") else number
            return Write(path, first, number, storage.get_size_bytes(self.spark, path))
        return text and Write(path, **json.loads(text))


def count_deltas_to_compact(sizes: Sequence[int]) -> int:
    """Return how many of the most recent deltas to compact.

    Start with the last two, then add earlier deltas while each is at most twice the total size of those after it.
    A row is then rewritten only when its directory grows by a constant factor, so write amplification is logarithmic.
    """
    count = min(2, len(sizes))
    while count < len(sizes) and sizes[-count - 1] <= 2 * sum(sizes[-count:]):
        count += 1
    return count
