"""Materialized documents for a view, along with their derived tables and a quarantine table for rejected records."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from docviews.operators.rows import get_changed_rows, create_literal_df
from docviews.operators.validation import fail_on_rejects, enforce_schema, rejected
from docviews.plans.references import ReverseIndex
from docviews.plans.view import ChangePath, ChangeSets, View
from docviews.session import run_actions_concurrently, side_by_side
from docviews.sinks.derived import DerivedTable
from docviews.sinks.snapshot import Snapshot
from docviews.sinks.table import KeyedTable
from docviews.sources import Tables
from docviews.storage import (
    ZSTD_WRITE_OPTIONS,
    RetentionPolicy,
    checkpoint,
    new_app_scoped_folder,
    scratch_folder,
    stage,
)

# Callback that receives an index name and its rebuilt documents. Delivery is at-least-once, so it must be idempotent.
Subscriber = Callable[[str, DataFrame], object]

# How long a returned DataFrame stays readable after a newer build supersedes it.
BUILD_GRACE_SECONDS = 1800


class Index:
    """Maintains ``documents``, ``quarantine`` and a reverse index ``by_<field>`` for each path with ``listed_in``.

    All tables are stored under ``<root>/<name>``. A rebuilt document is written only if it differs from the
    stored version. ``subscribers`` receive every rebuilt document before the write, and ``followers`` (derived
    tables) receive the actual changes after it. ``on_removal`` callbacks receive the ``id`` of every document
    before it is deleted. In ``strict`` mode a rejected record fails the job before anything is written.
    """

    def __init__(
        self,
        spark: SparkSession,
        view: View,
        root: str,
        strict: bool = False,
        subscribers: Sequence[Subscriber] = (),
        followers: Sequence[DerivedTable] = (),
        on_removal: Sequence[Subscriber] = (),
    ):
        index_dir = f"{root}/{view.name}"
        schema = view.shape.schema
        self.spark = spark
        self.view = view
        self.strict = strict
        self.subscribers = subscribers
        self.on_removal = on_removal
        self.documents = KeyedTable(spark, f"{index_dir}/documents", schema)
        error_fields = [
            StructField("errors", ArrayType(StringType())),
            StructField("record", StringType()),
        ]
        self.quarantine = KeyedTable(
            spark, f"{index_dir}/quarantine", StructType([schema["id"], *error_fields])
        )
        reference_fields = {path.listed_in for path in view.paths if path.listed_in}
        self.references = {
            field: ReverseIndex(spark, f"{index_dir}/by_{field}", schema, field)
            for field in reference_fields
        }
        self.followers = [*self.references.values(), *followers]
        self.builds = RetentionPolicy(spark, BUILD_GRACE_SECONDS)
        self._last_build: set[str] = set()

    def load(self, tables: Tables) -> DataFrame:
        """Run a full load that replaces all documents, which also removes deleted entities."""
        with scratch_folder(self.spark):
            documents, rejected_df = self._build(tables, None)
            self._announce(documents)
            if self.on_removal:
                self._announce_removal(
                    stage(
                        self.documents.read()
                        .select("id")
                        .join(documents, "id", "left_anti")
                    )
                )
            written_df, _ = run_actions_concurrently(
                self.spark,
                lambda: self.documents.replace(documents),
                lambda: self.quarantine.replace(rejected_df),
            )
        self.catch_up()
        return written_df

    def refresh(self, tables: Tables, ids: DataFrame) -> DataFrame:
        """Rebuild and upsert the documents for the given ids, and return them, including unchanged ones.

        A rejected or deleted entity keeps its existing document. The ids are staged so that a small
        set can be broadcast to the scans, avoiding a full shuffle of the source tables.
        """
        with scratch_folder(self.spark):
            keys = stage(ids)
            documents, rejected_df = self._build(tables, keys)
            # Write documents first, so an interrupted run cannot release an id from quarantine without its document.
            self._store(documents, keys)
            run_actions_concurrently(
                self.spark, self.catch_up, lambda: self._requarantine(keys, rejected_df)
            )
        return documents

    def follow_edits(self, tables: Tables, change_sets: ChangeSets) -> DataFrame:
        """Refresh the documents affected by the change sets of the view's paths."""
        self.catch_up()
        return self.refresh(
            tables, self.view.affected_ids(tables, change_sets, self._listing)
        )

    def stand_by(self) -> DataFrame:
        """Shortcut for ``follow_edits`` with no changes: return an empty DataFrame without reading the source."""
        self.catch_up()
        return create_literal_df(self.spark, [], self.documents.schema)

    def replay(self, tables: Tables) -> DataFrame:
        """Retry the quarantined ids without waiting for their next source change."""
        return self.refresh(tables, self.quarantine.read().select("id"))

    def backfill(
        self, tables: Tables, fields: Sequence[str], pending: str
    ) -> DataFrame:
        """Rebuild ``fields`` for the documents matching the SQL predicate ``pending``, and return those documents.

        Other fields are left unchanged, and nothing is inserted. Deleted and rejected entities keep
        their existing documents, and rejected ones are also quarantined.
        """
        with scratch_folder(self.spark):
            keys = stage(self.documents.read().filter(pending).select("id"))
            rebuilt_df, rejected_df = self._build(tables, keys)
            patched_df = (
                self.documents.read(among=keys)
                .drop(*fields)
                .join(rebuilt_df.select("id", *fields), "id")
            )
            documents = self._keep(enforce_schema(patched_df, self.documents.schema))
            self._store(documents, keys)
            run_actions_concurrently(
                self.spark,
                self.catch_up,
                lambda: self._requarantine(rejected_df.select("id"), rejected_df),
            )
        return documents

    def put(self, documents: DataFrame) -> None:
        """Upsert prebuilt documents, one per id. Pass a materialized DataFrame, since it is read several times."""
        self._store(documents, documents.select("id"))
        self.catch_up()

    def remove(self, ids: DataFrame) -> None:
        """Delete the documents with the given ids, which must be distinct."""
        self._announce_removal(ids)
        self.catch_up()
        self.documents.delete(ids)
        self.catch_up()

    def catch_up(self) -> None:
        """Sync the derived tables with the documents. If already in sync, this only lists a few directories."""
        snapshot = self.documents.snapshot()
        side_by_side(
            self.spark,
            lambda table: table.catch_up(self.view.name, snapshot),
            self.followers,
        )

    def _store(self, documents: DataFrame, keys: DataFrame) -> None:
        """Notify subscribers, sync the derived tables, then upsert the changed documents.

        Subscribers are notified first because a stored document no longer lists its removed links, so a
        rerun would not find it. Derived tables left stale by an interrupted run are synced before the
        write, which may compact changes they have not yet applied.
        """
        self._announce(documents)
        self.catch_up()
        existing_df = self.documents.snapshot().read(among=keys, exactly=False)
        self.documents.upsert(get_changed_rows(documents, existing_df), in_place=True)

    def _announce(self, documents: DataFrame) -> None:
        self.documents.verify_schema()
        for subscriber in self.subscribers:
            subscriber(self.view.name, enforce_schema(documents, self.documents.schema))

    def _announce_removal(self, ids: DataFrame) -> None:
        self.documents.verify_schema()
        for subscriber in self.on_removal:
            subscriber(self.view.name, ids.select("id"))

    def _requarantine(self, keys: DataFrame, rejected_df: DataFrame) -> None:
        """Update the quarantine for the given ids: upsert the rejected records and release the rest."""
        quarantined_df = self.quarantine.read(among=keys)
        released_ids = quarantined_df.select("id").join(rejected_df, "id", "left_anti")
        updates_df = get_changed_rows(rejected_df, quarantined_df).unionByName(
            released_ids, allowMissingColumns=True
        )
        self.quarantine.upsert(updates_df, delete_if="errors IS NULL")

    def _listing(self, path: ChangePath, changes_df: DataFrame) -> DataFrame:
        return self.references[path.listed_in].listing(changes_df)

    def _build(
        self, tables: Tables, keys: DataFrame | None
    ) -> tuple[DataFrame, DataFrame]:
        """Materialize the joined records once, and return the documents and the rejected records."""
        records = self._keep(
            self.view.validated_records(tables, keys, in_ranges=keys is None)
        )
        if self.strict:
            fail_on_rejects(records, self.view.name)
        record_json_expr = "to_json(struct(* EXCEPT (errors)), map('ignoreNullFields', 'false')) AS record"
        return self.view.to_documents(records), rejected(records).selectExpr(
            "id", "errors", record_json_expr
        )

    def _keep(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame as compressed Parquet, or checkpoint it if Parquet does not support its types."""
        if any(
            type_name in df.schema.simpleString()
            for type_name in ("void", "interval", "struct<>")
        ):
            return checkpoint(df)
        build_dir = new_app_scoped_folder(self.spark)
        # Register the directory before writing, so files from a failed attempt are eventually cleaned up too.
        self.builds.add(build_dir, supersedes=self._last_build)
        self._last_build = {build_dir}
        return stage(
            df,
            build_dir,
            {
                **ZSTD_WRITE_OPTIONS,
                "parquet.block.size": self.documents.layout.row_group_bytes,
            },
        )


def get_snapshots(indexes: Sequence[Index]) -> dict[str, Snapshot]:
    """Return the current document snapshot of each index, keyed by index name."""
    return {index.view.name: index.documents.snapshot() for index in indexes}
