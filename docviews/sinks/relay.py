"""Forward documents to an external index and quarantine the ones it rejects."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docviews.operators.payloads import route_writes
from docviews.operators.sizing import spread
from docviews.retry import ExponentialBackoff
from docviews.sinks.bulk import bulk_actions, delete_actions, versioned_actions
from docviews.sinks.delivery import (
    ACCEPTED,
    REFUSALS,
    REFUSED,
    Receiver,
    RefusedError,
    deliver,
)
from docviews.sinks.table import KeyedTable
from docviews.storage import scratch_folder, stage

_QUARANTINE_SCHEMA = (
    "record_id BIGINT, index_name STRING, id STRING, reason STRING, payload STRING"
)


@dataclass(frozen=True)
class Relay:
    """Sends writes to a receiver and quarantines rejected ones in tables under ``folder``.

    In ``strict`` mode a rejected or unroutable write fails the job instead.
    """

    receiver: Receiver
    folder: str
    strict: bool = False
    senders: int | None = None
    backoff: ExponentialBackoff = ExponentialBackoff()

    def send_documents(self, index_name: str, documents_df: DataFrame) -> KeyedTable:
        """Send documents as an index subscriber. Return the table of those whose latest delivery was rejected."""
        spark = documents_df.sparkSession
        quarantine = self._refused(spark, index_name)
        with scratch_folder(spark):
            actions_df = bulk_actions(documents_df, index_name)
            rejected_df = self._deliver(actions_df)
            if quarantine.version():
                quarantine.delete(
                    quarantine.read(among=actions_df.select("id")).join(
                        rejected_df, "id", "left_anti"
                    )
                )
            quarantine.upsert(rejected_df)
        return quarantine

    def send_deletions(self, index_name: str, ids_df: DataFrame) -> None:
        """Send deletes for the given distinct ids and remove those ids from quarantine.

        A rejected delete fails the job in any mode: once the index has dropped the id, it would never be retried.
        """
        quarantine = self._refused(ids_df.sparkSession, index_name)
        with scratch_folder(ids_df.sparkSession):
            actions_df = delete_actions(ids_df, index_name)
            deliver(
                actions_df,
                self.receiver,
                senders=self.senders,
                backoff=self.backoff,
                strict=True,
            )
            quarantine.delete(quarantine.read(among=actions_df.select("id")))

    def send_log(
        self, log_df: DataFrame, schemas: Mapping[str, StructType]
    ) -> KeyedTable:
        """Send the writes in a ``(record_id, kind, payload)`` log whose kind matches one of the indexes.

        Each write is keyed by its payload's id, with its record id as ``version`` and its strict schema validation
        result as ``remark``. Return the quarantine table, which holds the unmodified payloads that were
        rejected or unroutable. Unroutable payloads have a null ``id``.
        """
        spark = log_df.sparkSession
        quarantine = KeyedTable(
            spark,
            f"{self.folder}/writes",
            StructType.fromDDL(_QUARANTINE_SCHEMA),
            ["record_id"],
        )
        with scratch_folder(spark):
            df = stage(route_writes(spread(log_df), schemas))
            unroutable_df = df.filter("id IS NULL").withColumnRenamed(
                "verdict", "reason"
            )
            if self.strict and (
                example := unroutable_df.select("record_id", "reason").first()
            ):
                raise RefusedError(
                    f"Write {example.record_id} cannot be addressed: {example.reason}"
                )
            routable_df = df.filter("id IS NOT NULL").withColumnsRenamed(
                {"record_id": "version", "verdict": "remark"}
            )
            rejected_df = self._deliver(versioned_actions(routable_df)).selectExpr(
                "version AS record_id", "reason"
            )
            quarantine.upsert(
                unroutable_df.unionByName(
                    df.drop("verdict").join(rejected_df, "record_id")
                )
            )
        return quarantine

    def _refused(self, spark: SparkSession, index_name: str) -> KeyedTable:
        return KeyedTable(
            spark, f"{self.folder}/{index_name}/refused", StructType.fromDDL(REFUSALS)
        )

    def _deliver(self, actions_df: DataFrame) -> DataFrame:
        return deliver(
            actions_df,
            self.receiver,
            senders=self.senders,
            backoff=self.backoff,
            strict=self.strict,
        )


def reconcile_responses(responses_df: DataFrame) -> DataFrame:
    """Aggregate a response log into ``(record_id, index_name, id, outcome, reason, n_answers)`` per versioned write.

    ``outcome`` is "current" for an id's accepted write with the highest version, "superseded" for its other
    accepted writes, and "refused" otherwise. No step shuffles all writes for one id to a single task.
    """
    writes_df = stage(
        responses_df.groupBy(F.expr("version AS record_id"), "index_name", "id").agg(
            F.expr(f"bool_or(status = '{ACCEPTED}') AS is_accepted"),
            F.expr(f"max(reason) FILTER (WHERE status = '{REFUSED}') AS reason"),
            F.expr("int(count(*)) AS n_answers"),
        )
    )
    latest_df = (
        writes_df.filter("is_accepted")
        .groupBy("index_name", "id")
        .agg(F.expr("max(record_id) AS record_id"))
    )
    outcome = "CASE WHEN is_newest THEN 'current' WHEN is_accepted THEN 'superseded' ELSE 'refused' END AS outcome"
    flagged_df = writes_df.join(
        latest_df.selectExpr("record_id", "true AS is_newest"), "record_id", "left"
    )
    return flagged_df.selectExpr(
        "record_id", "index_name", "id", outcome, "reason", "n_answers"
    )
