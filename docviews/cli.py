"""Keep the film catalogue's search documents current, and run reports on them."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession

from docviews import commands
from docviews.catalog.schemas import DOCUMENT_SCHEMAS
from docviews.functions.text import TOKENIZERS
from docviews.jobs import all_jobs
from docviews.plans.policies import WATERMARK_POLICIES
from docviews.plans.sync import SYNC_INTERVAL
from docviews.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse a command line and carry it out."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("docviews").setLevel(logging.INFO)
    args.command(SparkSession.getActiveSession() or build_session(), args)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _instant(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)


def _build_parser() -> argparse.ArgumentParser:
    source, indexes, sending, writing, state, looping = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    source.add_argument(
        "--source", required=True, help="folder of table files, or a JDBC URL"
    )
    source.add_argument(
        "--format",
        default="parquet",
        choices=["parquet", "orc"],
        help="of the table files",
    )
    source.add_argument("--db-schema", help="database schema that holds the tables")
    source.add_argument(
        "--work-schema",
        help="database schema for short-lived key tables, which spare table scans",
    )
    source.add_argument(
        "--connections", type=int, default=8, help="parallel database reads per table"
    )
    indexes.add_argument(
        "--indexes", required=True, help="folder of the indexes and their quarantines"
    )
    sending.add_argument(
        "--strict",
        action="store_true",
        help="fail on a rejected record instead of quarantining it",
    )
    sending.add_argument(
        "--senders",
        type=int,
        default=8,
        help="parallel connections to the search server per index",
    )
    writing.add_argument(
        "--postings", help="folder of an inverted index to keep in step"
    )
    writing.add_argument("--log", help="folder of a change log to keep in step")
    writing.add_argument(
        "--send-to",
        metavar="URL",
        help="search server that also receives the documents",
    )
    state.add_argument("--state", required=True, help="folder of the saved positions")
    looping.add_argument("--forever", action="store_true", help="keep running")
    looping.add_argument(
        "--pause",
        type=_seconds,
        default=SYNC_INTERVAL,
        help="seconds between cycles (default 60)",
    )
    updating = (source, indexes, writing, sending)

    parser = argparse.ArgumentParser(prog="docviews", description=__doc__)
    choices = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        sub = choices.add_parser(
            command.__name__,
            parents=parents,
            help=command.__doc__,
            description=command.__doc__,
        )
        sub.set_defaults(command=command)
        return sub

    sub = add(commands.sync, *updating, state, looping)
    sub.add_argument(
        "--lookback",
        type=_seconds,
        default=timedelta(0),
        help="seconds to reach back for late commits",
    )
    advance = sub.add_mutually_exclusive_group()
    advance.add_argument(
        "--policy",
        choices=WATERMARK_POLICIES,
        default="high",
        help="how far positions advance",
    )
    advance.add_argument(
        "--settle",
        type=_seconds,
        help="seconds after which the last edit is no longer read again",
    )
    sub = add(commands.stream, *updating, looping)
    sub.add_argument(
        "--notices",
        required=True,
        help="folder in which Parquet files of notices arrive",
    )
    sub.add_argument(
        "--progress", required=True, help="folder of the stream's recorded progress"
    )
    add(commands.rebuild, *updating, state)
    add(commands.replay, *updating)
    add(commands.purge, *updating)
    add(commands.migrate, *updating)
    sub = add(commands.reindex, indexes)
    sub.add_argument("--postings", required=True, help="folder of the inverted index")
    sub.add_argument(
        "--tokenizer",
        choices=TOKENIZERS,
        help="how texts are cut into words (default: as before)",
    )
    sub = add(commands.replicate, indexes)
    sub.add_argument("--log", required=True, help="folder of the change log")
    sub.add_argument("--to", required=True, help="folder of the copy")
    sub.add_argument(
        "--from-cycle",
        type=int,
        help="first cycle that the copy lacks (default: where it left off)",
    )
    sub = add(commands.relay, sending)
    sub.add_argument(
        "--writes", required=True, help="Parquet table of record_id, kind and payload"
    )
    sub.add_argument("--send-to", required=True, metavar="URL", help="search server")
    sub.add_argument(
        "--quarantine", required=True, help="folder for the writes that are not taken"
    )
    sub = add(commands.search)
    sub.add_argument("--postings", required=True, help="folder of the inverted index")
    sub.add_argument(
        "--requests", required=True, help="Parquet table of saved searches"
    )
    sub.add_argument(
        "--to", help="new folder for the hits; without it, the first rows are shown"
    )
    sub = add(commands.get, indexes)
    sub.add_argument("index", choices=DOCUMENT_SCHEMAS)
    sub.add_argument("ids", nargs="+", metavar="ID")
    sub = add(commands.snapshot, source)
    sub.add_argument("--to", required=True, help="new folder")
    sub.add_argument(
        "--since",
        type=_instant,
        help="copy only the entities edited from this ISO time on",
    )
    add(commands.export, indexes).add_argument("--to", required=True, help="new folder")

    jobs = add(commands.run).add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in all_jobs().items():
        sub = jobs.add_parser(
            name, help=inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        )
        sub.add_argument("--data", required=True, help="data folder")
        sub.add_argument(
            "--to",
            help="new folder for the result; without it, the first rows are shown",
        )
    return parser
