"""Exact incremental aggregates over an at-least-once stream of change notices.

Late duplicates must still be detected, so the set of seen notices grows without bound. It is kept
as a table in shared storage rather than in the executors' state stores.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docviews.functions.times import period_start
from docviews.operators.intervals import merge_intervals
from docviews.operators.rows import union_tagged
from docviews.operators.sizing import measured
from docviews.operators.skew import lookup
from docviews.sinks.table import KeyedTable
from docviews.storage import scratch_folder

ENTITY_KEY = ["entity", "id"]

_LEDGER_SCHEMA = "change_id BIGINT, entity STRING, id STRING, modified TIMESTAMP, arrived_at TIMESTAMP, seen_at BIGINT"


class IncrementalSummary(ABC):
    """Aggregates each notice into a summary table exactly once, updating only the affected rows.

    New notices are first written to a ledger, tagged with the summary's current version. They
    count as seen only once the summary has advanced past that version, so a failure between the two
    writes loses no data and a replay after them does not double-count.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, key: Sequence[str]):
        self.ledger = KeyedTable(
            spark, f"{root}/ledger", StructType.fromDDL(_LEDGER_SCHEMA), ["change_id"]
        )
        self.table = KeyedTable(
            spark, f"{root}/summary", StructType.fromDDL(schema), key
        )

    @abstractmethod
    def fold(self, new_notices: DataFrame, seen_notices: DataFrame) -> None:
        """Merge deduplicated ``new_notices`` into the table in a single upsert.

        ``seen_notices`` holds the previously processed notices and may contain duplicates.
        """

    def __call__(self, notices: DataFrame) -> None:
        version = self.table.version()
        seen_notices = (
            self.ledger.snapshot().read_unmerged().filter(f"seen_at < {version}")
        )
        new_notices = notices.distinct()
        if version:
            # When ids increase over time, this range filter skips nearly all of the ledger's files.
            min_id, max_id = notices.selectExpr(
                "coalesce(min(change_id), 0)", "coalesce(max(change_id), 0)"
            ).first()
            new_notices = new_notices.join(
                seen_notices.filter(f"change_id BETWEEN {min_id} AND {max_id}"),
                "change_id",
                "left_anti",
            )
        with scratch_folder(self.table.spark):
            self.fold(
                self.ledger.upsert(
                    new_notices.selectExpr("*", f"{version}L AS seen_at")
                ),
                seen_notices,
            )


class LatestChanges(IncrementalSummary):
    """One row per edited entity: its notice count, first and last edit times, and latest change id."""

    def __init__(self, spark: SparkSession, root: str):
        schema = """entity STRING, id STRING, n_notices BIGINT,
            first_modified TIMESTAMP, last_modified TIMESTAMP, last_change_id BIGINT"""
        super().__init__(spark, root, schema, ENTITY_KEY)

    def fold(self, new_notices: DataFrame, seen_notices: DataFrame) -> None:
        increments = new_notices.selectExpr(
            *ENTITY_KEY, "1L", "modified", "modified", "change_id"
        )
        self.table.upsert(
            self.table.read(among=new_notices.select(*ENTITY_KEY).distinct())
            .union(increments)
            .groupBy(*ENTITY_KEY)
            .agg(
                F.expr("sum(n_notices) AS n_notices"),
                F.expr("min(first_modified) AS first_modified"),
                F.expr("max(struct(last_modified, last_change_id)) AS last"),
            )
            .selectExpr("* EXCEPT (last)", "last.*")
        )


class EditSessions(IncrementalSummary):
    """One row per edit session: an entity's consecutive edits, each within ``gap`` of the previous one."""

    def __init__(
        self, spark: SparkSession, root: str, gap: timedelta = timedelta(seconds=60)
    ):
        schema = "entity STRING, id STRING, first_modified TIMESTAMP, last_modified TIMESTAMP, n_notices BIGINT"
        super().__init__(spark, root, schema, [*ENTITY_KEY, "first_modified"])
        self.gap = gap

    def fold(self, new_notices: DataFrame, seen_notices: DataFrame) -> None:
        """Upsert changed sessions and delete superseded ones.

        A late notice can move a session's start earlier or merge two sessions.
        """
        edits = new_notices.filter("modified IS NOT NULL").selectExpr(
            *ENTITY_KEY, "modified", "modified", "1L"
        )
        existing = self.table.read(among=new_notices.select(*ENTITY_KEY).distinct())
        merged = merge_intervals(
            existing.union(edits),
            ENTITY_KEY,
            "first_modified",
            "last_modified",
            "n_notices",
            self.gap,
        )
        changes = (
            merged.join(
                existing.selectExpr(*self.table.key, "n_notices AS n_before"),
                self.table.key,
                "full",
            )
            .filter("NOT n_notices <=> n_before")
            .drop("n_before")
        )
        self.table.upsert(changes, delete_if="n_notices IS NULL")


class CycleLoad(IncrementalSummary):
    """One row per sync cycle: counts of notices received, distinct entities and the rebuilds they require.

    ``count_rebuilds`` takes each batch's notices and returns ``(entity, id, n_rebuilds)``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        count_rebuilds: Callable[[DataFrame], DataFrame],
        cycle: timedelta = timedelta(minutes=1),
    ):
        schema = "cycle_start TIMESTAMP, n_notices BIGINT, n_entities BIGINT, n_rebuilds BIGINT"
        super().__init__(spark, root, schema, ["cycle_start"])
        self.count_rebuilds = count_rebuilds
        self.cycle = cycle

    def fold(self, new_notices: DataFrame, seen_notices: DataFrame) -> None:
        """Update the cycle totals, counting each entity and its rebuilds once per cycle, even across batches."""
        key_exprs = [
            f"{period_start('arrived_at', self.cycle)} AS cycle_start",
            *ENTITY_KEY,
        ]
        arrivals = new_notices.selectExpr(*key_exprs)
        oldest_cycle = f"timestamp_micros({arrivals.selectExpr('coalesce(min(unix_micros(cycle_start)), 0)').first()[0]})"
        earlier_arrivals = seen_notices.filter(
            f"arrived_at >= {oldest_cycle}"
        ).selectExpr(*key_exprs)
        notice_counts = (
            union_tagged({"fresh": arrivals, "earlier": earlier_arrivals}, "age")
            .groupBy(*arrivals.columns)
            .agg(
                F.expr("count_if(age = 'fresh') AS n_notices"),
                F.expr("bool_and(age = 'fresh') AS is_new"),
            )
            .filter("n_notices > 0")
        )
        increments = lookup(
            notice_counts,
            measured(self.count_rebuilds(new_notices)),
            ENTITY_KEY,
            "left",
            like=new_notices,
        ).selectExpr(
            "cycle_start",
            "n_notices",
            "IF(is_new, 1L, 0L)",
            "IF(is_new, coalesce(n_rebuilds, 0), 0)",
        )
        sum_exprs = [
            F.expr(f"sum({name}) AS {name}")
            for name in ("n_notices", "n_entities", "n_rebuilds")
        ]
        existing = self.table.read(among=arrivals.select("cycle_start").distinct())
        self.table.upsert(
            existing.union(increments).groupBy("cycle_start").agg(*sum_exprs)
        )
