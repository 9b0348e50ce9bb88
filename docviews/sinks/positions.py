"""Persisted watermarks: for each change path, the modification time from which to read changes."""

from __future__ import annotations

import logging
import re
import threading
from collections.abc import Iterable, Mapping
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from docviews.functions.literals import EPOCH, from_micros
from docviews.operators.rows import create_literal_df
from docviews.sinks.table import KeyedTable
from docviews.storage import is_file

logger = logging.getLogger(__name__)

WATERMARK_SCHEMA = StructType(
    [StructField("state_key", StringType()), StructField("since", TimestampType())]
)

Watermarks = Mapping[str, datetime]


def collect_watermarks(state_df: DataFrame) -> dict[str, datetime | None]:
    """Collect a watermark table, which has one row per change path, into a dict."""
    rows = state_df.selectExpr("state_key", "unix_micros(since)").collect()
    return {key: from_micros(micros) for key, micros in rows}


def with_default_watermarks(
    saved: Mapping[str, datetime | None], keys: Iterable[str]
) -> Watermarks:
    """Return the watermark for each key, defaulting to the Unix epoch if it is missing or null."""
    return {key: saved.get(key) or EPOCH for key in keys}


class PositionStore:
    """Persists watermarks in a table. Threads may save different keys concurrently.

    Unreadable state is treated as empty, which forces a full reload but loses no data. If a regular file
    exists at the table path, it is left untouched and the table is stored in ``<path>.d`` instead.
    """

    def __init__(self, spark: SparkSession, path: str):
        path = path.rstrip("/")
        while is_file(spark, path):
            logger.warning(
                "%s is a file, not a table of positions; using %s.d instead.",
                path,
                path,
            )
            path += ".d"
        self.table = KeyedTable(spark, path, WATERMARK_SCHEMA, ["state_key"])
        self._known: dict[str, datetime | None] | None = None
        self._saving = threading.Lock()

    def load(self) -> dict[str, datetime | None]:
        """Read all watermarks."""
        try:
            self._known = collect_watermarks(self.table.read())
        except (PySparkException, Py4JJavaError, ValueError) as error:
            if not (
                isinstance(error, ValueError)
                or re.search("FAILED_READ_FILE|ChecksumException", str(error))
            ):
                raise
            logger.warning(
                "The positions in %s are unreadable; everything will be reloaded.",
                self.table.path,
            )
            self._known = {}
        return dict(self._known)

    def save(self, watermarks: Mapping[str, datetime | None]) -> None:
        """Upsert the given watermarks in one atomic write, preserving all other keys."""
        with self._saving:
            merged = (self.load() if self._known is None else self._known) | dict(
                watermarks
            )
            if merged != self._known:
                self.table.replace(
                    create_literal_df(
                        self.table.spark, merged.items(), WATERMARK_SCHEMA
                    ).coalesce(1)
                )
                self._known = merged
