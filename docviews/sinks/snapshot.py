"""Point-in-time reads of a keyed table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from docviews.operators.membership import (
    should_prefilter,
    split_by_keys,
    prefilter_by_keys,
)
from docviews.operators.rows import latest_per_key, create_literal_df, upsert
from docviews.operators.sizing import is_broadcastable, is_file_scan, build_key_filter
from docviews.operators.skew import lookup
from docviews.sinks.file_ranges import find_candidate_files
from docviews.storage import checkpoint

CommitMetadata = Mapping[str, Any]

# Up to this size, a full scan is faster than the job that builds a key filter.
SMALL_TABLE_BYTES = 1 << 20

DELETED_FIELD = StructField("_deleted", BooleanType())
_WRITE_NUMBER_FIELD = StructField("delta", LongType())


class Write(NamedTuple):
    """A committed directory that covers all writes from number ``first`` onward and brings the table to ``version``.

    ``n_ranges`` is the number of files in its key range index. If ``files`` is set, only those files are read.
    """

    path: str
    first: int
    version: int
    n_bytes: int
    schema: Mapping | None = None
    notes: CommitMetadata = {}
    n_ranges: int = 0
    files: Sequence[str] | None = None

    @property
    def paths(self) -> Sequence[str]:
        """The paths to scan for this write."""
        folder_paths = [self.path] if self.n_bytes else []
        return folder_paths if self.files is None else self.files


@dataclass(frozen=True)
class Snapshot:
    """A base (full copy) and its deltas, oldest first. Later writes affect neither its rows nor its commit metadata."""

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    sought: str
    writes: Sequence[Write]

    @property
    def version(self) -> int:
        """The table version, which increases with every change but not with compaction; 0 before the first write."""
        return self.writes[-1].version if self.writes else 0

    @property
    def notes(self) -> CommitMetadata:
        """The metadata committed with this snapshot."""
        return self.writes[-1].notes if self.writes else {}

    @property
    def schema_in_force(self) -> StructType:
        """The schema committed by the latest write, falling back to the declared schema."""
        schema_json = self.writes and self.writes[-1].schema
        return StructType.fromJson(schema_json) if schema_json else self.schema

    def read(self, among: DataFrame | None = None, exactly: bool = True) -> DataFrame:
        """Return all rows, or only those whose key columns match one of the distinct values in ``among``.

        Files are pruned by key range, and rows are filtered before the deltas are merged. A few values are
        pushed down as a predicate, while larger sets are joined to the scan. If the result will be joined
        on the same values, pass ``exactly=False``, which is cheaper but may return a few extra rows.

        Large deltas are merged using their keys, which eagerly runs a few jobs but avoids shuffling the rows.
        """
        if not any(write.paths for write in self.writes):
            return self.scan([])
        predicate = (
            None if among is None or _is_small(self.writes) else build_key_filter(among)
        )
        filter_rows = self._picker(among, predicate, exactly)
        writes = self._writes_near(among)
        base_df = filter_rows(self.scan(writes[:1]))
        deltas = [write for write in writes[1:] if write.paths]
        if not deltas:
            return base_df
        delta_df = filter_rows(self._scan_deltas(deltas))
        are_many = predicate is None and not _is_small(deltas)
        net_df = self._last_rows(delta_df, deltas, are_many)
        keys_df = delta_df.select(*self.key) if are_many else None
        merged_df = upsert(
            base_df.selectExpr("*", "false AS _deleted"), net_df, self.key, keys=keys_df
        )
        return merged_df.filter("_deleted IS NOT TRUE").drop("_deleted")

    def read_unmerged(self) -> DataFrame:
        """Return all rows, including superseded ones that compaction has not yet removed. This never shuffles."""
        return self.scan(self.writes)

    def changes_since(
        self, version: int, value_exprs: Sequence[str] = ()
    ) -> DataFrame | None:
        """Return each key written after ``version``, with ``before`` and ``after`` row structs (null if absent).

        Return None if the history is unavailable because the table was replaced or compacted past that version.
        If ``value_exprs`` is given, the structs hold only those SQL expressions, so nothing else is shuffled.
        """
        previous = replace(
            self, writes=[write for write in self.writes if write.version <= version]
        )
        if not previous.writes or previous.version != version:
            return None
        deltas = self.writes[len(previous.writes) :]
        keys_df = self._scan_deltas(deltas).select(*self.key)
        row_expr = f"struct({', '.join(value_exprs or [f'`{name}`' for name in self.schema.names])})"
        before_df = previous.read(among=keys_df, exactly=False).selectExpr(
            *self.key, f"{row_expr} AS before"
        )
        after_df = self.net_effect(deltas).selectExpr(
            *self.key, f"IF(_deleted, NULL, {row_expr}) AS after"
        )
        if _is_small(deltas) or is_broadcastable(before_df):
            return after_df.join(before_df, list(self.key), "left").select(
                *self.key, "before", "after"
            )
        # Rows known to be inserts have no match, so they bypass the shuffle join.
        candidates_df, inserts_df = prefilter_by_keys(
            after_df, before_df.select(*self.key), checkpoint
        )
        joined_df = candidates_df.join(before_df, list(self.key), "left").select(
            *self.key, "before", "after"
        )
        return joined_df.unionByName(inserts_df, allowMissingColumns=True)

    def net_effect(self, deltas: Sequence[Write]) -> DataFrame:
        """Return the latest row per key across the given deltas, with ``_deleted`` set on tombstones."""
        deltas = [write for write in deltas if write.paths]
        return self._last_rows(
            self._scan_deltas(deltas), deltas, are_many=not _is_small(deltas)
        )

    def scan(
        self, writes: Sequence[Write], *extra_fields: StructField, **options: str
    ) -> DataFrame:
        """Read the raw rows of the given writes without merging them."""
        schema = StructType([*self.schema, *extra_fields])
        paths = [path for write in writes for path in write.paths]
        if not paths:
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).options(**options).parquet(*paths)

    def _scan_deltas(self, deltas: Sequence[Write]) -> DataFrame:
        return self.scan(deltas, DELETED_FIELD, _WRITE_NUMBER_FIELD, basePath=self.path)

    def _last_rows(
        self, df: DataFrame, deltas: Sequence[Write], are_many: bool
    ) -> DataFrame:
        """Keep the latest row per key. For large inputs, shuffle only the rows whose key may be duplicated."""
        if len(deltas) <= 1:
            return df.drop("delta")
        if not are_many or is_broadcastable(df):
            return latest_per_key(df, self.key, "delta").drop("delta")
        hashed_df = df.withColumn("_key_hash", F.xxhash64(*self.key))
        dup_hashes_df = checkpoint(
            hashed_df.groupBy("_key_hash")
            .count()
            .filter("count > 1")
            .select("_key_hash")
        )
        dup_df, unique_df = (
            part.drop("_key_hash")
            for part in prefilter_by_keys(hashed_df, dup_hashes_df, checkpoint)
        )
        return unique_df.unionByName(latest_per_key(dup_df, self.key, "delta")).drop(
            "delta"
        )

    def _writes_near(self, among: DataFrame | None) -> Sequence[Write]:
        """Prune each write's files by key range.

        A directory is left unpruned if most of its files match, since listing it is cheaper than passing each path.
        """
        file_counts = {
            write.path: write.n_ranges for write in self.writes if write.n_ranges
        }
        lookup_dtype = self.sought, self.schema[self.sought].dataType.simpleString()
        if among is None or not file_counts or lookup_dtype not in among.dtypes:
            return self.writes
        candidates = find_candidate_files(list(file_counts), among.select(self.sought))
        selected_files = {
            path: files
            for path, files in candidates.items()
            if 2 * len(files) <= file_counts[path]
        }
        return [
            write._replace(files=selected_files.get(write.path))
            for write in self.writes
        ]

    def _picker(
        self, among: DataFrame | None, predicate: Column | None, exactly: bool
    ) -> Callable[[DataFrame], DataFrame]:
        if among is None:
            return lambda df: df
        if predicate is None:
            return lambda df: self._pick_many(df, among, exactly)
        if len(among.columns) == 1:
            return lambda df: df.filter(predicate)
        return (
            lambda df: df.filter(predicate)
            .join(among, among.columns, "left_semi")
            .selectExpr(*df.columns)
        )

    def _pick_many(self, df: DataFrame, among: DataFrame, exactly: bool) -> DataFrame:
        if (
            not _is_small(self.writes)
            and should_prefilter(df, among)
            and is_file_scan(among)
        ):
            return (
                split_by_keys(df, among, lookup).members
                if exactly
                else prefilter_by_keys(df, among, checkpoint).candidates
            )
        return lookup(df, among, among.columns, "left_semi").selectExpr(*df.columns)


def _is_small(writes: Sequence[Write]) -> bool:
    return sum(write.n_bytes for write in writes) <= SMALL_TABLE_BYTES
