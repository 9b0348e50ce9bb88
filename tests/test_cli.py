"""End-to-end CLI tests on a small catalogue."""

import json

import pytest
from pyspark.errors import StreamingQueryException

from docviews import Index
from docviews.catalog.schemas import SOURCE_TABLES
from docviews.catalog.views import MOVIES
from docviews.cli import main
from tests.support.database import Database
from tests.support.folders import day, write_folder, write_table
from tests.support.small_catalog import collect_by_id, make_small_tables


@pytest.fixture
def run(spark, tmp_path):
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()]
    )


def test_search_reads_postings_updated_by_purge(spark, tmp_path, run):
    tables = make_small_tables()
    write_folder(tmp_path / "source", **tables)
    run(
        "rebuild --source ~/source --indexes ~/indexes --state ~/state --postings ~/postings"
    )
    del tables["film_work"][0]
    write_folder(tmp_path / "source", **tables)
    run("purge --source ~/source --indexes ~/indexes --postings ~/postings")
    write_table(
        tmp_path / "asked.parquet",
        "search_request",
        [(1, "match", "movies", "title", "Alphas", True, None)],
    )
    run("search --postings ~/postings --requests ~/asked.parquet --to ~/hits")
    assert collect_by_id(spark.read.parquet(f"{tmp_path}/hits")).keys() == {"f3"}


def test_database_stream_stores_documents_only_after_successful_delivery(
    spark, tmp_path, run
):
    film_id = "0a1b2c3d-0000-4000-8000-00000000000f"
    tables = make_small_tables()
    database = Database(spark)
    tables["film_work"].append((film_id, *tables["film_work"][0][1:]))
    for name, rows in tables.items():
        database.create(name, SOURCE_TABLES[name], rows)
    change_events = [
        (1, "film_work", film_id, None, day(9)),
        (2, "film_work", "not a uuid", None, day(9)),
    ]
    write_table(tmp_path / "notices" / "0.parquet", "change_feed", change_events)
    movies = Index(spark, MOVIES, f"{tmp_path}/indexes").documents
    command = f"""stream --source {database.url} --db-schema content --work-schema scratch --connections 1
        --indexes ~/indexes --notices ~/notices --progress ~/progress --send-to file://~ --senders 1"""

    # Stub the search server with a file containing synthetic responses.
    (tmp_path / "_bulk").write_text(
        '{"errors": true, "items": [{"index": {"_id": "x", "error": "disk full"}}]}'
    )
    with pytest.raises(StreamingQueryException, match="disk full"):
        run(command)
    assert movies.get(film_id) is None
    (tmp_path / "_bulk").write_text('{"errors": false}')
    run(command)
    assert collect_by_id(movies.read()).keys() == {film_id}


def test_relay_quarantines_records_rejected_as_malformed(spark, tmp_path, run):
    write_table(
        tmp_path / "writes.parquet",
        "raw_record",
        [(1, "genres", '{"id": "a", "x": 1}'), (2, "genres", "{")],
    )
    # Stub the search server with a file containing a synthetic response.
    (tmp_path / "_bulk").write_text(
        '{"errors": true, "items": [{"index": {"status": 400, "error": "unknown x"}}]}'
    )
    run("relay --writes ~/writes.parquet --send-to file://~ --quarantine ~/held")
    quarantined = spark.read.parquet(f"{tmp_path}/held/writes").select(
        "record_id", "reason"
    )
    assert dict(quarantined.collect()) == {1: "unknown x", 2: "bad_json"}


def test_runs_job_by_name(spark, tmp_path, run):
    write_folder(tmp_path / "data", **make_small_tables())
    run("run unlinked_entities --data ~/data --to ~/result")
    assert collect_by_id(spark.read.parquet(f"{tmp_path}/result")).keys() == {
        "f2",
        "f3",
        "f4",
        "g3",
        "p4",
    }


def test_help_lists_jobs(run, capsys):
    with pytest.raises(SystemExit):
        run("run --help")
    assert "approx_hot_keys" in capsys.readouterr().out
