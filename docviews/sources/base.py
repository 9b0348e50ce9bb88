"""Base class and shared helpers for table sources."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from docviews.functions.literals import timestamp_literal
from docviews.operators.validation import SchemaError, diff_schemas
from docviews.session import side_by_side
from docviews.storage import stage

Tables = Mapping[str, DataFrame]


class _LazyTables(dict):
    """Opens each table of a source on first access."""

    def __init__(self, source: Source):
        super().__init__()
        self.source = source

    def __missing__(self, name: str) -> DataFrame:
        return self.setdefault(name, self.source.read(name))


def covering(
    tables: Tables, name: str, column: str, keys_df: DataFrame | None
) -> DataFrame:
    """Return a superset of a table's rows whose ``column`` is in ``keys_df.id``, for use as a join input.

    If the source supports key lookups, fetch only the matching rows. Otherwise, or without keys, return the full table.
    """
    can_fetch = keys_df is not None and isinstance(tables, _LazyTables)
    fetched_df = tables.source.fetch(name, column, keys_df) if can_fetch else None
    return tables[name] if fetched_df is None else fetched_df


class Source(ABC):
    """A collection of named tables, each read with a declared schema."""

    def __init__(self, spark: SparkSession, schemas: Mapping[str, StructType]):
        self.spark = spark
        self.schemas = schemas

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read the declared columns of a table's current rows."""

    @abstractmethod
    def found_schema(self, name: str) -> StructType:
        """Return the table's actual schema in the source."""

    def tables(self) -> Tables:
        """Return a new, lazily loaded mapping of the source's tables."""
        return _LazyTables(self)

    def fetch(self, name: str, column: str, keys_df: DataFrame) -> DataFrame | None:
        """Return the rows whose ``column`` is in ``keys_df.id``, or None if a full scan suits this source better."""
        return None

    def bulk_tables(self, names: Iterable[str], folder: str) -> Tables:
        """Return tables that are cheap to scan repeatedly in a full load, landing them in ``folder`` if needed."""
        return self.land(names, folder)

    def verify(self, name: str) -> None:
        """Raise ``SchemaError`` if a declared column is missing or has the wrong type. Other columns are ignored."""
        declared_schema = self.schemas[name]
        actual_fields = [
            (
                StructField(field.name, TimestampType())
                if field.dataType == TimestampNTZType()
                else field
            )
            for field in self.found_schema(name)
            if field.name in declared_schema.names
        ]
        mismatches = list(diff_schemas(StructType(actual_fields), declared_schema))
        if mismatches:
            raise SchemaError(f"{name}: {'; '.join(mismatches)}")

    def land(
        self,
        names: Iterable[str],
        folder: str,
        since: datetime | None = None,
        ts_col: str = "modified",
    ) -> Tables:
        """Validate table schemas and copy the tables into a new snapshot, which can itself be read as a file source.

        If ``since`` is given, tables that have a ``ts_col`` column are filtered to rows at or after that time.
        """

        def land_table(name: str) -> tuple[str, DataFrame]:
            self.verify(name)
            df = self.read(name)
            if since is not None and ts_col in self.schemas[name].names:
                df = df.filter(f"{ts_col} >= {timestamp_literal(since)}")
            return name, stage(df, f"{folder}/{name}.parquet")

        return dict(side_by_side(self.spark, land_table, names))
