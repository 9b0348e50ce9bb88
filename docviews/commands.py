"""Handlers for the CLI subcommands."""

from __future__ import annotations

import os
from argparse import Namespace
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from docviews.catalog.deletions import purge_deleted
from docviews.catalog.reports import read_indexes
from docviews.catalog.schemas import (
    DOCUMENT_SCHEMAS,
    FOLDER_TABLES,
    SOURCE_TABLES,
    TEXT_FIELDS,
)
from docviews.catalog.service import get_active_views
from docviews.catalog.views import DIRECTOR_FIELDS, MOVIES_WITH_DIRECTORS, digest
from docviews.functions.ids import canonical_uuid
from docviews.jobs import all_jobs
from docviews.operators.rows import create_literal_df, union_all
from docviews.plans.change_log import ChangeLog
from docviews.plans.index import Index, get_snapshots
from docviews.plans.policies import WATERMARK_POLICIES, newest_edit
from docviews.plans.sync import Sync, replay_quarantined
from docviews.retry import ExponentialBackoff
from docviews.search.inverted import PostingsTable
from docviews.search.stored import search_postings
from docviews.sinks.bulk import bulk_actions, write_bulk_files
from docviews.sinks.positions import PositionStore
from docviews.sinks.receivers import HttpReceiver
from docviews.sinks.relay import Relay
from docviews.sinks.table import KeyedTable
from docviews.sources import DatabaseSource, FileSource, Source, Tables
from docviews.sources.database import is_outage
from docviews.storage import scratch_folder
from docviews.streaming import runner
from docviews.streaming.notices import NoticeSync

# Database credentials come from the environment, which keeps them out of process listings.
CREDENTIAL_ENV_VARS = {"user": "DOCVIEWS_DB_USER", "password": "DOCVIEWS_DB_PASSWORD"}


class _TargetIndexes:
    """The indexes that a command writes to, plus any downstream sinks enabled by its options."""

    def __init__(
        self, spark: SparkSession, args: Namespace, with_postings: bool = True
    ):
        self.log = ChangeLog(spark, args.log, digest) if args.log else None
        postings = (
            PostingsTable(spark, args.postings, TEXT_FIELDS)
            if args.postings and with_postings
            else None
        )
        derived_tables, subscribers, on_removal = (
            [table for table in (self.log, postings) if table],
            [],
            [],
        )
        if args.send_to:
            search_relay = Relay(
                HttpReceiver(args.send_to), args.indexes, args.strict, args.senders
            )
            subscribers, on_removal = [search_relay.send_documents], [
                search_relay.send_deletions
            ]
        self.indexes = [
            Index(
                spark,
                view,
                args.indexes,
                args.strict,
                subscribers,
                derived_tables,
                on_removal,
            )
            for view in get_active_views(spark, args.indexes)
        ]

    def close_cycle(self) -> None:
        if self.log:
            self.log.close_cycle()


def sync(spark: SparkSession, args: Namespace) -> None:
    """Run one sync cycle, or poll continuously with --forever."""
    has_settle_delay = args.settle is not None
    policy = (
        partial(newest_edit, settle=args.settle)
        if has_settle_delay
        else WATERMARK_POLICIES[args.policy]
    )
    job = _create_sync(
        spark,
        args,
        _TargetIndexes(spark, args),
        lookback=args.lookback,
        policy=policy,
        skip_idle=has_settle_delay,
    )
    if args.forever:
        job.poll(args.pause)
    else:
        next(job.cycles())


def stream(spark: SparkSession, args: Namespace) -> None:
    """Sync from the change events available in a directory, or stream continuously with --forever."""
    events = spark.readStream.schema(FOLDER_TABLES["change_feed"]).parquet(args.notices)
    source = _create_source(spark, args)
    targets = _TargetIndexes(spark, args)
    if isinstance(source, DatabaseSource):
        # Keep only canonical UUIDs: other ids match no row, and comparing them with a UUID column
        # would fail the batch on every retry.
        events = events.filter(f"id = {canonical_uuid('id')}")

    def process_batch(batch_df: DataFrame) -> None:
        NoticeSync(source, targets.indexes)(batch_df)
        targets.close_cycle()

    runner.start(
        events, process_batch, args.progress, args.pause if args.forever else None
    ).awaitTermination()


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the indexes with a full load, which also removes deleted entities."""
    targets = _TargetIndexes(spark, args, with_postings=False)
    _create_sync(spark, args, targets).rebuild()
    if args.postings:
        PostingsTable(spark, args.postings, TEXT_FIELDS).build(
            get_snapshots(targets.indexes)
        )


def replay(spark: SparkSession, args: Namespace) -> None:
    """Reprocess quarantined records."""
    targets = _TargetIndexes(spark, args)
    replay_quarantined(_create_source(spark, args), targets.indexes)
    targets.close_cycle()


def purge(spark: SparkSession, args: Namespace) -> None:
    """Delete the documents of deleted entities and rebuild those that reference them, without a full load."""
    targets = _TargetIndexes(spark, args)
    _run_on_full_source(
        _create_source(spark, args), partial(purge_deleted, indexes=targets.indexes)
    )
    targets.close_cycle()


def migrate(spark: SparkSession, args: Namespace) -> None:
    """Add and backfill the directors field (with ids) in the movies index; later commands use the new schema."""
    Index(spark, MOVIES_WITH_DIRECTORS, args.indexes).documents.adopt_schema()
    targets = _TargetIndexes(spark, args)
    backfill = partial(
        targets.indexes[0].backfill, fields=DIRECTOR_FIELDS, pending="directors IS NULL"
    )
    _run_on_full_source(_create_source(spark, args), backfill)
    targets.close_cycle()


def reindex(spark: SparkSession, args: Namespace) -> None:
    """Build and swap in an inverted index from the stored documents; later commands reuse its tokenizer."""
    PostingsTable(spark, args.postings, TEXT_FIELDS).build(
        get_snapshots(_stored(spark, args)), args.tokenizer
    )


def replicate(spark: SparkSession, args: Namespace) -> None:
    """Update a replica of the indexes from their change log."""
    change_log = ChangeLog(spark, args.log, digest)
    for index in _stored(spark, args):
        replica = KeyedTable(
            spark, f"{args.to}/{index.view.name}/documents", index.documents.schema
        )
        change_log.update_replica(
            index.view.name, index.documents, replica, args.from_cycle
        )


def relay(spark: SparkSession, args: Namespace) -> None:
    """Send a log of document writes to a search server and quarantine the rejected writes."""
    write_log = spark.read.schema(FOLDER_TABLES["raw_record"]).parquet(args.writes)
    Relay(
        HttpReceiver(args.send_to), args.quarantine, args.strict, args.senders
    ).send_log(write_log, DOCUMENT_SCHEMAS)


def search(spark: SparkSession, args: Namespace) -> None:
    """Run saved full-text and phrase queries against a stored inverted index."""
    requests = spark.read.schema(FOLDER_TABLES["search_request"]).parquet(args.requests)
    with scratch_folder(spark):
        _write_or_show(
            search_postings(PostingsTable(spark, args.postings, TEXT_FIELDS), requests),
            args.to,
        )


def get(spark: SparkSession, args: Namespace) -> None:
    """Print the documents with the given ids as JSON, one per line."""
    documents = next(
        index.documents
        for index in _stored(spark, args)
        if index.view.name == args.index
    )
    ids = create_literal_df(
        spark, zip(set(args.ids)), StructType([documents.schema["id"]])
    )
    for action in bulk_actions(documents.read(among=ids), args.index).collect():
        print(action.body_line)


def snapshot(spark: SparkSession, args: Namespace) -> None:
    """Copy the source tables to a new directory."""
    _create_source(spark, args).land(SOURCE_TABLES, args.to, args.since)


def export(spark: SparkSession, args: Namespace) -> None:
    """Export the indexes to a new directory as newline-delimited JSON."""
    documents = read_indexes(_stored(spark, args))
    write_bulk_files(
        union_all(bulk_actions(df, name) for name, df in documents.items()), args.to
    )


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in job on a data directory."""
    with scratch_folder(spark):
        _write_or_show(all_jobs()[args.job](spark, args.data), args.to)


def _create_source(spark: SparkSession, args: Namespace) -> Source:
    if not args.source.startswith("jdbc:"):
        return FileSource(spark, args.source, SOURCE_TABLES, args.format)
    credentials = {
        option: os.environ[env_var]
        for option, env_var in CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    return DatabaseSource(
        spark,
        args.source,
        SOURCE_TABLES,
        args.db_schema,
        args.connections,
        credentials,
        args.work_schema,
    )


def _create_sync(
    spark: SparkSession, args: Namespace, targets: _TargetIndexes, **options
) -> Sync:
    watermark_store = PositionStore(spark, args.state)
    return Sync(
        _create_source(spark, args),
        watermark_store,
        targets.indexes,
        after_cycle=targets.close_cycle,
        **options,
    )


def _stored(spark: SparkSession, args: Namespace) -> list[Index]:
    return [
        Index(spark, view, args.indexes)
        for view in get_active_views(spark, args.indexes)
    ]


def _run_on_full_source(source: Source, action: Callable[[Tables], object]) -> None:
    def run_once() -> None:
        with scratch_folder(source.spark) as scratch_dir:
            action(source.bulk_tables(SOURCE_TABLES, scratch_dir))

    ExponentialBackoff().run(run_once, partial(is_outage, source.spark))


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show()
