"""Declarative definition of a document view: its name, change paths, validation rules and shape."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

from docviews.operators import changes
from docviews.operators.rows import union_all, union_tagged
from docviews.operators.short_ids import decode_ids, encode_ids, get_encodable_columns
from docviews.operators.sizing import measured
from docviews.operators.validation import get_valid_rows, enforce_schema, validate
from docviews.session import side_by_side
from docviews.sinks.positions import Watermarks
from docviews.sources import Tables, covering


@dataclass(frozen=True)
class Link:
    """A link (junction) table, traversed from its ``source`` column to its ``target`` column."""

    table: str
    source: str
    target: str


@dataclass(frozen=True)
class ChangePath:
    """Describes how changes in one source table propagate to documents.

    A row of ``table`` whose ``time`` is at or after the watermark saved under ``state_key`` affects
    the document identified by its ``key`` column or, with a ``link``, the documents linked to it. If
    documents store those keys in an array field, set ``listed_in`` to that field to also detect removed links.
    """

    state_key: str
    table: str
    link: Link | None = None
    listed_in: str | None = None
    key: str = "id"
    time: str = "modified"

    @property
    def origin(self) -> tuple[str, str, str]:
        """The table, key column and timestamp column. Paths with the same origin can share a change set."""
        return self.table, self.key, self.time

    def edits(self, tables: Tables, since: datetime) -> DataFrame:
        """Return the change set of the driving table."""
        return changes.changed_since(tables[self.table], since, self.key, self.time)

    def reach(self, tables: Tables, changes_df: DataFrame) -> DataFrame:
        """Propagate changes to documents through current links, keeping duplicates. ``via`` is the changed row's id."""
        if self.link is None:
            return changes_df.selectExpr("*", "id AS via")
        links = covering(tables, self.link.table, self.link.source, changes_df)
        return changes.propagate(changes_df, links, self.link.source, self.link.target)

    def remembered_reach(
        self, stored_documents: DataFrame, changes_df: DataFrame
    ) -> DataFrame:
        """Like ``reach``, but propagate changes to the stored documents that reference a changed row."""
        return changes.propagate(
            changes_df,
            changes.extract_document_links(
                stored_documents, self.listed_in, "item", "owner"
            ),
            "item",
            "owner",
        )


ChangeSets = Mapping[ChangePath, DataFrame]


@dataclass(frozen=True)
class Shape:
    """Defines the document schema and how documents are built from source tables.

    ``records(tables, keys)`` joins the tables named in ``reads`` into one row per ``id``, for the
    ids in ``keys``, or for all ids if ``keys`` is None. Each field of ``schema`` comes from the record
    column of the same name, unless ``fields`` provides a SQL expression for it.

    With ``can_range``, ``records`` also accepts ``in_ranges=True``, a hint to range-partition by id.
    """

    schema: StructType
    reads: Sequence[str]
    records: Callable[[Tables, DataFrame | None], DataFrame]
    fields: Mapping[str, str] = field(default_factory=dict)
    can_range: bool = False

    def columns(self) -> list[str]:
        """Return the SQL expressions that project a record into a document."""
        return [
            f"{self.fields.get(name, name)} AS {name}" for name in self.schema.names
        ]

    def with_field(self, name: str, data_type: DataType, expression: str) -> Shape:
        """Return a copy of this shape with an extra field, computed from the record by a SQL expression."""
        schema = StructType([*self.schema, StructField(name, data_type)])
        return replace(self, schema=schema, fields={**self.fields, name: expression})


@dataclass(frozen=True)
class View:
    """Defines a document type. ``validator`` maps each rejection reason to its SQL predicate."""

    name: str
    paths: Sequence[ChangePath]
    validator: Mapping[str, str]
    shape: Shape

    @property
    def table_names(self) -> set[str]:
        """The names of all source tables read when syncing this view."""
        link_tables = {path.link.table for path in self.paths if path.link}
        return {*self.shape.reads, *(path.table for path in self.paths), *link_tables}

    def validated_records(
        self, tables: Tables, keys: DataFrame | None = None, in_ranges: bool = False
    ) -> DataFrame:
        """Return the records for ``keys`` (all ids if None) with an ``errors`` column.

        ``in_ranges`` requests range partitioning by id, if the shape supports it.
        """
        range_kwargs = {"in_ranges": True} if in_ranges and self.shape.can_range else {}
        return validate(
            self.shape.records(tables, keys, **range_kwargs), self.validator
        )

    def to_documents(self, validated_df: DataFrame) -> DataFrame:
        """Convert the valid records to documents and enforce the document schema."""
        return enforce_schema(
            get_valid_rows(validated_df).selectExpr(*self.shape.columns()),
            self.shape.schema,
        )

    def documents(self, tables: Tables, keys: DataFrame | None = None) -> DataFrame:
        """Build the documents for ``keys`` (all ids if None) from the source tables."""
        return self.to_documents(self.validated_records(tables, keys))

    def affected_ids(
        self,
        tables: Tables,
        change_sets: ChangeSets,
        lookup_references: Callable[[ChangePath, DataFrame], DataFrame],
    ) -> DataFrame:
        """Return the ids affected by any path's changes, deduplicated so that no document is built twice.

        A stored document that references a changed row is affected whether or not the link still
        exists, which avoids distinguishing the two cases. ``lookup_references`` takes a path and its
        change set, and returns the ``id`` of each such document.
        """
        affected_dfs = [
            path.reach(tables, change_sets[path].select("id")) for path in self.paths
        ]
        affected_dfs += [
            lookup_references(path, change_sets[path])
            for path in self.paths
            if path.listed_in
        ]
        ids = union_all(df.select("id") for df in affected_dfs)
        encodable_columns = get_encodable_columns(ids, ["id"])
        return decode_ids(
            encode_ids(ids, *encodable_columns).distinct(), *encodable_columns
        )


def get_changes_by_path(
    paths: Sequence[ChangePath], tables: Tables, watermarks: Watermarks
) -> ChangeSets:
    """Return each path's change set. Paths with the same origin share one read, starting at their lowest watermark."""
    earliest_paths = {}
    for path in sorted(paths, key=lambda path: watermarks[path.state_key]):
        earliest_paths.setdefault(path.origin, path)
    change_dfs = [
        path.edits(tables, watermarks[path.state_key])
        for path in earliest_paths.values()
    ]
    changes_by_origin = dict(
        zip(
            earliest_paths,
            side_by_side(change_dfs[0].sparkSession, measured, change_dfs),
        )
    )
    return {
        path: changes.changed_since(
            changes_by_origin[path.origin],
            watermarks[path.state_key],
            time="changed_at",
        )
        for path in paths
    }


def get_affected_keys_by_path(
    paths: Sequence[ChangePath], tables: Tables, watermarks: Watermarks
) -> DataFrame:
    """Return ``(state_key, id, changed_at)`` for each id a path currently affects, with its earliest change time."""
    change_sets = get_changes_by_path(paths, tables, watermarks)
    affected_by_path = {
        path.state_key: path.reach(tables, change_sets[path]).drop("via")
        for path in paths
    }
    return changes.earliest_change(
        union_tagged(affected_by_path, "state_key"), "state_key"
    )
