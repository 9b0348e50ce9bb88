"""Table sources: a directory of files or a relational database."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from docviews.sources.base import Source, Tables, covering
from docviews.sources.database import DatabaseSource
from docviews.sources.files import FileSource

__all__ = [
    "DatabaseSource",
    "FileSource",
    "Source",
    "Tables",
    "covering",
    "open_source",
]


def open_source(
    spark: SparkSession, location: str, schemas: Mapping[str, StructType], **kwargs
) -> Source:
    """Create the source for a JDBC URL or directory path, passing ``kwargs`` to its constructor."""
    source_cls = DatabaseSource if location.startswith("jdbc:") else FileSource
    return source_cls(spark, location, schemas, **kwargs)
