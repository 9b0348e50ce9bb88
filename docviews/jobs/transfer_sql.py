"""DuckDB reference queries for the ``transfer`` jobs."""

from docviews.catalog.schemas import SOURCE_TABLES

SOURCE_SCAN = "\nUNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
    count(*) - count("{column}") AS n_null, count(DISTINCT "{column}") AS n_distinct FROM {table}"""
    for table, schema in SOURCE_TABLES.items()
    for column in schema.names
)
