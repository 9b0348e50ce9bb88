"""The incremental sync cycle and the polling service that runs it."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from time import sleep

from pyspark.sql import DataFrame

from docviews.functions.literals import EPOCH
from docviews.operators.rows import union_all
from docviews.plans.index import Index
from docviews.plans.policies import WatermarkPolicy, newest_edit
from docviews.plans.view import ChangePath, get_changes_by_path
from docviews.retry import ExponentialBackoff, Result
from docviews.session import side_by_side
from docviews.sinks.positions import Watermarks, PositionStore, with_default_watermarks
from docviews.sources import Source
from docviews.sources.database import is_outage
from docviews.storage import scratch_folder

logger = logging.getLogger(__name__)

SYNC_INTERVAL = timedelta(seconds=60)


@dataclass
class Sync:
    """Keeps indexes in sync with a source.

    An index's watermarks are saved only after its documents and derived tables are written, and
    rebuilding a document is idempotent, so a run can be interrupted at any point and safely restarted.

    ``lookback`` makes each cycle start reading before its watermarks, to catch late-committed
    changes. Indexes are processed concurrently unless ``in_turn`` is set. Polling and rebuilding
    retry after a lost connection according to ``backoff``. ``after_cycle`` is called whenever a
    cycle or a rebuild has processed every index.

    With ``skip_idle``, an index with no changes runs only the change detection queries, and its subscribers
    are not called. This helps with a policy that advances past fully committed changes, as ``newest_edit`` can.
    """

    source: Source
    positions: PositionStore
    indexes: Sequence[Index]
    lookback: timedelta = timedelta(0)
    policy: WatermarkPolicy = newest_edit
    in_turn: bool = False
    backoff: ExponentialBackoff = ExponentialBackoff()
    after_cycle: Callable[[], object] | None = None
    skip_idle: bool = False

    def run_cycle(self) -> dict[str, DataFrame]:
        """Process changes since the saved watermarks and return each index's rebuilt documents.

        The lower bound is inclusive, so rows whose timestamp equals a watermark are rebuilt in every
        cycle until it advances. This picks up links committed after their film's row. Documents that
        turn out to be unchanged are not rewritten.
        """
        watermarks = with_default_watermarks(
            self.positions.load(), (path.state_key for path in self._paths)
        )
        with scratch_folder(self.source.spark) as scratch_dir:
            next_watermarks = self.policy(self._paths, self.source.tables(), watermarks)
            is_full_load = any(
                watermarks[key] <= EPOCH < next_watermarks[key] for key in watermarks
            )
            tables = (
                self.source.bulk_tables(self._table_names, scratch_dir)
                if is_full_load
                else self.source.tables()
            )
            change_sets = get_changes_by_path(
                self._paths,
                tables,
                {key: since - self.lookback for key, since in watermarks.items()},
            )

            def refresh_index(index: Index) -> DataFrame:
                paths = index.view.paths
                may_be_idle = self.skip_idle and all(
                    next_watermarks[path.state_key] == watermarks[path.state_key]
                    for path in paths
                )
                if (
                    may_be_idle
                    and union_all(
                        change_sets[path].select("changed_at") for path in paths
                    ).isEmpty()
                ):
                    return index.stand_by()
                return index.follow_edits(tables, change_sets)

            return self._serve_all(refresh_index, next_watermarks)

    def rebuild(self) -> dict[str, DataFrame]:
        """Replace every index with a full load, and save watermarks for subsequent incremental cycles."""

        def run_full_load() -> dict[str, DataFrame]:
            with scratch_folder(self.source.spark) as scratch_dir:
                next_watermarks = self.policy(
                    self._paths,
                    self.source.tables(),
                    {path.state_key: EPOCH for path in self._paths},
                )
                tables = self.source.bulk_tables(self._table_names, scratch_dir)
                return self._serve_all(
                    lambda index: index.load(tables), next_watermarks
                )

        return self._patiently(run_full_load)

    def poll(self, pause: timedelta = SYNC_INTERVAL) -> None:
        """Run sync cycles indefinitely."""
        for cycle_number, _ in enumerate(self.cycles(pause), 1):
            logger.info("Cycle %d finished.", cycle_number)

    def cycles(
        self, pause: timedelta = SYNC_INTERVAL
    ) -> Iterator[dict[str, DataFrame]]:
        """Run one cycle per iteration and yield its rebuilt documents, sleeping for ``pause`` between cycles.

        The source schema is validated once, before the first cycle.
        """
        self._patiently(self.verify_source)
        while True:
            yield self._patiently(self.run_cycle)
            sleep(pause.total_seconds())

    def verify_source(self) -> None:
        """Raise if a declared column is missing or has the wrong type in any table the indexes read."""
        side_by_side(self.source.spark, self.source.verify, self._table_names)

    @property
    def _paths(self) -> list[ChangePath]:
        return [path for index in self.indexes for path in index.view.paths]

    @property
    def _table_names(self) -> list[str]:
        return sorted(
            {name for index in self.indexes for name in index.view.table_names}
        )

    def _patiently(self, action: Callable[[], Result]) -> Result:
        return self.backoff.run(action, partial(is_outage, self.source.spark))

    def _serve_all(
        self, write_index: Callable[[Index], DataFrame], next_watermarks: Watermarks
    ) -> dict[str, DataFrame]:
        def sync_index(index: Index) -> tuple[str, DataFrame]:
            documents = write_index(index)
            self.positions.save(
                {
                    path.state_key: next_watermarks[path.state_key]
                    for path in index.view.paths
                }
            )
            logger.info("Index %s is up to date.", index.view.name)
            return index.view.name, documents

        map_fn = map if self.in_turn else partial(side_by_side, self.source.spark)
        documents_by_index = dict(map_fn(sync_index, self.indexes))
        if self.after_cycle:
            self.after_cycle()
        return documents_by_index


def replay_quarantined(
    source: Source,
    indexes: Sequence[Index],
    backoff: ExponentialBackoff = ExponentialBackoff(),
) -> dict[str, DataFrame]:
    """Reprocess each index's quarantined records, retrying on connection loss, and return the recovered documents."""

    def replay_index(index: Index) -> tuple[str, DataFrame]:
        return index.view.name, backoff.run(
            lambda: index.replay(source.tables()), partial(is_outage, source.spark)
        )

    return dict(side_by_side(source.spark, replay_index, indexes))
