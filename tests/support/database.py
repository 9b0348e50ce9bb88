"""An in-memory Derby database embedded in the test JVM; it does not open a network port."""

import uuid
from contextlib import closing

SQL_TYPES = {
    "string": "VARCHAR(100)",
    "double": "DOUBLE",
    "timestamp": "TIMESTAMP",
    "bigint": "BIGINT",
}


class Database:
    def __init__(self, spark):
        self.jvm = spark._jvm
        self.url = f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"

    def execute(self, sql, *rows):
        with closing(
            self.jvm.java.sql.DriverManager.getConnection(self.url)
        ) as connection:
            statement = connection.prepareStatement(sql)
            for row in rows or [()]:
                for param_index, value in enumerate(row, 1):
                    statement.setObject(param_index, value)
                statement.execute()

    def create(self, table, schema, rows):
        columns = ", ".join(
            f'"{field.name}" {SQL_TYPES[field.dataType.simpleString()]}'
            for field in schema
        )
        self.execute(f"CREATE TABLE content.{table} ({columns})")
        self.execute(
            f"INSERT INTO content.{table} VALUES ({', '.join('?' * len(schema))})",
            *rows,
        )
