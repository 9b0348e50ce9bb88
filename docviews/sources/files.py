"""File-based table source: ``<folder>/<name>.<format>`` is a single file or a directory of files."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from docviews.sources.base import Source, Tables


class FileSource(Source):
    """A folder of Parquet or ORC tables. Timestamps without a time zone are read as UTC."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schemas: Mapping[str, StructType],
        file_format: str = "parquet",
    ):
        super().__init__(spark, schemas)
        self.folder = folder.rstrip("/")
        self.file_format = file_format

    def read(self, name: str) -> DataFrame:
        return self.spark.read.load(
            self._path(name), self.file_format, self.schemas[name]
        )

    def found_schema(self, name: str) -> StructType:
        return self.spark.read.load(self._path(name), self.file_format).schema

    def bulk_tables(self, names: Iterable[str], folder: str) -> Tables:
        """Return the tables without staging them, since files can be scanned in place."""
        return self.tables()

    def read_stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving files."""
        reader = self.spark.readStream.format(self.file_format).schema(
            self.schemas[name]
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Streaming reads only accept a single file through a glob. This one matches a file or a directory.
        return reader.load(self._path("{" + name + "}"))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.{self.file_format}"
