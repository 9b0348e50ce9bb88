"""Consumers of a stream of full-document writes, ``(record_id, kind, payload)``."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from docviews.operators.payloads import (
    REJECTED_SCHEMA,
    get_accepted_writes,
    validate_writes,
    get_rejected_writes,
)
from docviews.operators.rows import latest_per_key
from docviews.operators.sizing import spread
from docviews.search.matching import match_terms, query_terms
from docviews.search.postings import extract_corpus_texts, postings, build_term_vectors
from docviews.session import run_actions_concurrently
from docviews.sinks.table import KeyedTable
from docviews.storage import scratch_folder, stage

_RECORD_ID_FIELD = StructField("record_id", LongType())


class DocumentWriter:
    """Upserts accepted writes into one table per index, and quarantines rejected ones by record id.

    Each document stores the ``record_id`` that wrote it, so older writes arriving out of order are ignored.
    """

    def __init__(
        self, spark: SparkSession, root: str, schemas: Mapping[str, StructType]
    ):
        self.spark = spark
        self.schemas = schemas
        self.tables = {
            name: KeyedTable(
                spark, f"{root}/{name}", StructType([*schema, _RECORD_ID_FIELD])
            )
            for name, schema in schemas.items()
        }
        self.quarantine = KeyedTable(
            spark, f"{root}/quarantine", REJECTED_SCHEMA, ["record_id"]
        )

    def __call__(self, log: DataFrame) -> None:
        with scratch_folder(self.spark):
            validated = stage(validate_writes(spread(log), self.schemas))
            upserts = [partial(self._upsert, name, validated) for name in self.tables]
            run_actions_concurrently(
                self.spark,
                *upserts,
                lambda: self.quarantine.upsert(get_rejected_writes(validated)),
            )

    def _upsert(self, index_name: str, validated: DataFrame) -> None:
        table = self.tables[index_name]
        writes = get_accepted_writes(validated, index_name)
        existing = table.read(writes.select("id").distinct()).selectExpr(
            "id AS held_id", "record_id AS held_record_id"
        )
        latest = latest_per_key(writes, ["id"], "record_id")
        table.upsert(
            latest.join(
                existing,
                F.expr("id = held_id AND record_id <= held_record_id"),
                "left_anti",
            )
        )


class SearchAlerts:
    """Matches every accepted write to one index against saved searches, and records each match once.

    ``requests`` is called for every batch, so newly saved searches are picked up.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        index_name: str,
        schema: StructType,
        fields: Sequence[str],
        requests: Callable[[], DataFrame],
    ):
        self.index_name = index_name
        self.schema = schema
        self.fields = fields
        self.requests = requests
        alert_schema = StructType(
            [StructField("request_id", LongType()), _RECORD_ID_FIELD, schema["id"]]
        )
        self.alerts = KeyedTable(spark, path, alert_schema, ["request_id", "record_id"])

    def __call__(self, log: DataFrame) -> None:
        writes = get_accepted_writes(
            validate_writes(spread(log), {self.index_name: self.schema}),
            self.index_name,
        )
        versions = writes.withColumn("id", F.expr("struct(record_id, id)"))
        texts = extract_corpus_texts(
            {self.index_name: versions}, {self.index_name: self.fields}
        )
        hits = match_terms(
            postings(build_term_vectors(texts)), query_terms(self.requests())
        )
        self.alerts.upsert(hits.selectExpr("request_id", "id.*"))
