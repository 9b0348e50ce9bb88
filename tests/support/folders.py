"""Helpers for creating and reading test datasets."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docviews.catalog.schemas import FOLDER_TABLES
from docviews.jobs.customers import SHOP_TABLES

SCHEMAS = {**FOLDER_TABLES, **SHOP_TABLES}


def day(day_number: float) -> datetime:
    """Return the UTC timestamp for ``day_number``, where day 1 is 2021-01-01."""
    return datetime(2020, 12, 31, tzinfo=timezone.utc) + timedelta(days=day_number)


class Dataset:
    """A directory of Parquet tables, readable as Python rows or through DuckDB views."""

    def __init__(self, path: Path):
        self.path = str(path)

    def rows(self, table: str) -> list[dict]:
        return pq.read_table(f"{self.path}/{table}.parquet").to_pylist()

    def query(self, sql: str) -> pa.Table:
        return self._database.sql(sql).to_arrow_table()

    @cached_property
    def _database(self):
        connection = duckdb.connect(config={"threads": 2})
        connection.sql("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(self.path, f"{table}.parquet")
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection


def write_table(path: Path, table: str, rows: list) -> None:
    """Write rows, given as dicts or as tuples in column order, to one Parquet file."""
    schema = SCHEMAS[table]
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_folder(path: Path, **tables: list) -> Dataset:
    """Write a dataset with the given rows per table; omitted tables are written empty."""
    for table in SCHEMAS:
        write_table(path / f"{table}.parquet", table, tables.get(table, []))
    return Dataset(path)


def make_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
