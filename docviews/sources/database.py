"""Tables in a relational database, read in parallel over JDBC."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from docviews.operators.skew import lookup
from docviews.sources.base import Source
from docviews.storage import stage

# SQLSTATE prefixes for a lost connection: the standard connection exception class, plus server shutdown or startup.
CONNECTION_ERROR_SQLSTATES = ("08", "57P01", "57P02", "57P03")


class DatabaseSource(Source):
    """A JDBC source that reads each table in ``connections`` range partitions of its first declared column.

    The partition column is a UUID or numeric id. Partitioning by modification time is unsafe: a row updated
    during the read could move between partitions and be duplicated or missed. ``options`` are passed to
    Spark's JDBC reader (user, password, fetchsize and so on).

    ``work_schema`` names a schema in which the account may create tables. If it is set, key lookups are
    pushed down to the database regardless of the number of keys. Source tables are never modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        schemas: Mapping[str, StructType],
        schema_name: str | None = None,
        connections: int = 8,
        options: Mapping[str, str] | None = None,
        work_schema: str | None = None,
    ):
        super().__init__(spark, schemas)
        self.url = url
        self.schema_name = schema_name
        self.connections = connections
        self.options = {"fetchsize": "10000", "batchsize": "10000", **(options or {})}
        if url.startswith("jdbc:postgresql"):
            # Allow ids, which Spark represents as strings, to be inserted into uuid columns.
            self.options.setdefault("stringtype", "unspecified")
        self.work_schema = work_schema
        self._spent_key_tables: list[str] = []
        self._altering = threading.RLock()

    def read(self, name: str) -> DataFrame:
        return self._in_ranges(name, self.schemas[name][0])

    def found_schema(self, name: str) -> StructType:
        return self.spark.read.jdbc(
            self.url, self._qualified(name), properties=self.options
        ).schema

    def fetch(self, name: str, column: str, keys_df: DataFrame) -> DataFrame:
        """Fetch and stage the rows for any number of keys, using a fixed number of Spark jobs.

        The executors write the keys to a staging table in ``work_schema``, which each partition's query joins.
        A junction table is partitioned by its other foreign key, spreading a hot key's rows across all connections.

        Without ``work_schema``, up to ``MAX_PUSHED_KEYS`` keys are pushed down into the queries. Larger key sets
        stay on the executors, where they are joined to a single parallel scan.
        """
        ids_df = keys_df.selectExpr(f"id AS {column}").dropna().distinct()
        if self.work_schema is None:
            return stage(
                lookup(self.read(name), stage(ids_df), column, "left_semi").select(
                    self.schemas[name].names
                )
            )
        foreign_keys = [
            field
            for field in self.schemas[name]
            if field.name.endswith("_id") and field.name != column
        ]
        with self._key_table(name, column, ids_df) as key_table:
            key_predicate = f"{self._quoted(column)} IN (SELECT {self._quoted(column)} FROM {key_table})"
            return stage(
                self._in_ranges(
                    name, [*foreign_keys, *self.schemas[name]][0], key_predicate
                )
            )

    def execute(self, *statements: str) -> None:
        """Execute SQL statements on a connection from Spark's JDBC connection factory."""
        jvm = self.spark._jvm
        scala_map = jvm.PythonUtils.toScalaMap(
            {**self.options, "url": self.url, "dbtable": "none"}
        )
        options = getattr(
            jvm, "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
        )(scala_map)
        with self._altering, closing(
            self._dialect.createConnectionFactory(options).apply(-1)
        ) as connection:
            for statement in statements:
                connection.createStatement().execute(statement)

    @contextmanager
    def _key_table(self, name: str, column: str, keys_df: DataFrame) -> Iterator[str]:
        """Create a staging table of keys with the source column's type, yield its name, and drop it on exit.

        A table left behind by an outage is dropped by a later call.
        """
        table_name = f"docviews_keys_{uuid.uuid4().hex}"
        quoted_col = self._quoted(column)
        key_table = f"{self.work_schema}.{table_name}"
        self.execute(
            f"CREATE TABLE {key_table} AS SELECT {quoted_col} FROM {self._qualified(name)} WITH NO DATA"
        )
        try:
            keys_df.write.option("numPartitions", self.connections).jdbc(
                self.url, key_table, "append", self.options
            )
            # Creating the index also gives the database's query planner the row count.
            self.execute(
                f"CREATE INDEX {table_name}_index ON {key_table} ({quoted_col})"
            )
            yield key_table
        finally:
            with self._altering:
                self._spent_key_tables.append(key_table)
                while self._spent_key_tables:
                    self.execute(f"DROP TABLE {self._spent_key_tables[-1]}")
                    self._spent_key_tables.pop()

    def _in_ranges(
        self, name: str, partition_field: StructField, condition: str = "1 = 1"
    ) -> DataFrame:
        ranges = build_range_predicates(
            self._quoted(partition_field.name),
            self._range_bounds(name, partition_field),
        )
        predicates = [
            f"({range_predicate}) AND {condition}" for range_predicate in ranges
        ]
        df = self.spark.read.jdbc(
            self.url,
            self._qualified(name),
            predicates=predicates,
            properties=self.options,
        )
        return df.select(*self.schemas[name].names)

    def _range_bounds(self, name: str, column: StructField) -> list[str]:
        """Return partition boundaries, as SQL literals, that split an id column into equal-width ranges."""
        split_indices = range(1, self.connections)
        if column.dataType == StringType():
            return [
                f"'{uuid.UUID(int=(i << 128) // self.connections)}'"
                for i in split_indices
            ]
        quoted = self._quoted(column.name)
        subquery = f"(SELECT min({quoted}) AS lowest, max({quoted}) AS highest FROM {self._qualified(name)}) extremes"
        low, high = self.spark.read.jdbc(
            self.url, subquery, properties=self.options
        ).first()
        return (
            []
            if low is None
            else [
                str(low + (high - low + 1) * i // self.connections)
                for i in split_indices
            ]
        )

    def _qualified(self, name: str) -> str:
        return f"{self.schema_name}.{name}" if self.schema_name else name

    def _quoted(self, column: str) -> str:
        return self._dialect.quoteIdentifier(column)

    @property
    def _dialect(self):
        return getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )


def build_range_predicates(column: str, bounds: list[str]) -> list[str]:
    """Build JDBC partition predicates so that every row matches exactly one, even if ``column`` is null."""
    if not bounds:
        return ["1 = 1"]
    inner_predicates = [
        f"{column} >= {low} AND {column} < {high}"
        for low, high in zip(bounds, bounds[1:])
    ]
    return [
        f"{column} < {bounds[0]} OR {column} IS NULL",
        *inner_predicates,
        f"{column} >= {bounds[-1]}",
    ]


def is_outage(spark: SparkSession, error: Exception) -> bool:
    """Return whether an error is a transient connection failure. Raise if the connection to Spark itself is lost."""
    return is_connection_error(error) and bool(spark.version)


def is_connection_error(error: BaseException | None) -> bool:
    """Return whether an error was caused by a lost connection, however deeply Spark has wrapped it."""
    while error is not None:
        if isinstance(error, Py4JJavaError):
            return _has_connection_cause(error.java_exception)
        if isinstance(error, ConnectionError):
            return True
        error = error.__cause__ or error.__context__
    return False


def _has_connection_cause(throwable) -> bool:
    while throwable is not None:
        if is_instance_of(SparkContext._gateway, throwable, "java.sql.SQLException"):
            if (throwable.getSQLState() or "").startswith(CONNECTION_ERROR_SQLSTATES):
                return True
        throwable = throwable.getCause()
    return False
