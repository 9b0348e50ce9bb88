"""Tests for reading tables from file and JDBC sources."""

import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from docviews.catalog.schemas import SOURCE_TABLES, WHOLE_NUMBER, struct_of
from docviews.catalog.service import open_sync
from docviews.catalog.views import GENRES, VIEWS
from docviews.catalog.work_list import write_extract
from docviews.operators.changes import changed_since
from docviews.operators.validation import SchemaError
from docviews.sources import DatabaseSource, FileSource, open_source
from docviews.sources.database import is_connection_error
from tests.support.compare import assert_same_rows, get_executed_plan
from tests.support.database import Database
from tests.support.folders import day, make_df, write_folder
from tests.support.site import stop
from tests.support.small_catalog import collect_by_id, make_small_tables


@pytest.fixture
def database(spark):
    database = Database(spark)
    for name, rows in make_small_tables().items():
        database.create(name, SOURCE_TABLES[name], rows)
    return database


def count_key_tables(spark, database):
    table_names_df = spark.read.jdbc(
        database.url, "(SELECT tablename FROM sys.systables) names"
    )
    return table_names_df.filter("tablename LIKE 'DOCVIEWS%'").count()


def test_database_snapshot_is_readable_as_source(spark, database, tmp_path):
    open_source(spark, database.url, SOURCE_TABLES, schema_name="content").land(
        SOURCE_TABLES, str(tmp_path)
    )
    for name, rows in make_small_tables().items():
        assert_same_rows(
            open_source(spark, str(tmp_path), SOURCE_TABLES).read(name), rows
        )


@pytest.mark.parametrize("connections", [1, 2, 5])
def test_partitioned_read_returns_each_row_exactly_once(spark, connections):
    schemas = {
        "links": SOURCE_TABLES["genre_film_work"],
        "numbers": struct_of(id=WHOLE_NUMBER),
    }
    ids = [str(uuid.UUID(int=n << 124)) for n in range(16)] + [None, "", "zzz"]
    rows_by_table = {
        "links": [(id_, "g") for id_ in ids * 2],
        "numbers": [(n,) for n in [None, *range(-3, 20)]],
    }
    database = Database(spark)
    for name, rows in rows_by_table.items():
        database.create(name, schemas[name], rows)
        actual_df = DatabaseSource(
            spark, database.url, schemas, "content", connections
        ).read(name)
        assert_same_rows(actual_df, rows)
        assert (
            actual_df.selectExpr("spark_partition_id()").distinct().count()
            == connections
        )


def test_timestamp_filter_and_projection_are_pushed_down(spark, database):
    changes_df = changed_since(
        DatabaseSource(spark, database.url, SOURCE_TABLES, "content").read("film_work"),
        day(5),
    )
    plan = get_executed_plan(changes_df)
    assert "*GreaterThanOrEqual(modified" in plan and "title" not in plan
    assert_same_rows(changes_df, [("f4", day(5))])


def test_small_key_set_is_pushed_down_to_every_joined_table(spark, database):
    source = DatabaseSource(spark, database.url, SOURCE_TABLES, "content")
    tables = {name: source.read(name) for name in GENRES.table_names}
    documents_df = GENRES.documents(
        tables, make_df(spark, "id string", [("g1",), ("it's gone",), (None,)])
    )
    scans = [
        line
        for line in get_executed_plan(documents_df).splitlines()
        if "Scan JDBCRelation" in line
    ]
    assert len(scans) == 2 and all("*In(" in scan for scan in scans)
    assert_same_rows(documents_df, [("g1", "Action", "fast", ["f1", "f4"])])


@pytest.mark.parametrize("view", VIEWS, ids=lambda view: view.name)
def test_documents_are_fetched_by_key_without_table_scan(
    spark, database, monkeypatch, view
):
    special_ids = ["${env:HOME}", "') OR ('1' = '1", "back\\"]
    database.execute(
        "INSERT INTO content.genre VALUES (?, 'Odd', NULL, NULL)", *zip(special_ids)
    )
    source = DatabaseSource(
        spark,
        database.url,
        SOURCE_TABLES,
        "content",
        connections=2,
        work_schema="scratch",
    )
    ids = [*special_ids, "f1", "f3", "f4", "g1", "p1", "p3"]
    expected = view.documents(source.tables()).filter(F.col("id").isin(ids)).toArrow()

    monkeypatch.setattr(source, "read", lambda name: pytest.fail(f"{name} is scanned"))
    assert_same_rows(
        view.documents(source.tables(), make_df(spark, "id string", zip([*ids, None]))),
        expected,
    )
    assert view.documents(source.tables(), make_df(spark, "id string", [])).isEmpty()
    assert not count_key_tables(spark, database)


@pytest.mark.parametrize("work_schema", ["scratch", None])
def test_fetch_job_count_does_not_grow_with_key_count(
    spark, database, monkeypatch, work_schema
):
    source = DatabaseSource(
        spark, database.url, SOURCE_TABLES, "content", 2, work_schema=work_schema
    )
    job_counts = []
    for n_keys in (2000, 40_000):
        keys_df = spark.range(n_keys, numPartitions=2).selectExpr(
            "concat('p', id + 3) AS id"
        )
        group = str(uuid.uuid4())
        with monkeypatch.context() as patch:
            for action in (
                ("collect", "toLocalIterator", "toArrow")
                if work_schema
                else ("toLocalIterator",)
            ):
                patch.setattr(
                    type(keys_df),
                    action,
                    lambda _: pytest.fail("keys leave the executors"),
                )
            spark.sparkContext.setJobGroup(group, "fetch")
            fetched_df = source.fetch("person_film_work", "person_id", keys_df)
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert_same_rows(fetched_df, make_small_tables()["person_film_work"][3:])
        job_counts.append(
            len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
        )
    assert 0 < job_counts[1] <= job_counts[0] < 8


def test_hot_key_rows_are_split_evenly_across_connections(spark, database):
    film_ids = [str(uuid.UUID(int=n << 122)) for n in range(64)]
    database.execute(
        "INSERT INTO content.genre_film_work VALUES (?, 'hot')", *zip(film_ids)
    )
    source = DatabaseSource(
        spark, database.url, SOURCE_TABLES, "content", 4, work_schema="scratch"
    )
    fetched_df = source.fetch(
        "genre_film_work", "genre_id", make_df(spark, "id string", [("hot",), ("hot",)])
    )
    assert_same_rows(
        fetched_df.groupBy("_metadata.file_name").count().select("count"), [(16,)] * 4
    )


def test_next_fetch_drops_key_table_orphaned_by_outage(spark, database, monkeypatch):
    source = DatabaseSource(
        spark, database.url, SOURCE_TABLES, "content", 1, work_schema="scratch"
    )
    keys_df = make_df(spark, "id string", [("g1",)])
    original_execute = source.execute
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            source,
            "execute",
            lambda sql: original_execute(sql) if "CREATE TABLE" in sql else stop(),
        )
        source.fetch("genre", "id", keys_df)
    assert count_key_tables(spark, database) == 1
    assert source.fetch("genre", "id", keys_df).count() == 1 and not count_key_tables(
        spark, database
    )


def test_database_extract_builds_same_documents_as_source(spark, database, tmp_path):
    tables = DatabaseSource(spark, database.url, SOURCE_TABLES, "content", 2).tables()
    keys = {
        view.name: make_df(spark, "id string", zip(["f3", "g1", "p2"]))
        for view in VIEWS
    }
    manifest_df = write_extract(tables, keys, str(tmp_path))
    persons_df = manifest_df.filter("table_name = 'person'").select("id", "needed_by")
    assert_same_rows(persons_df, [("p2", ["persons"]), ("p3", ["movies"])])
    extract_tables = FileSource(spark, str(tmp_path), SOURCE_TABLES).tables()
    for view in VIEWS:
        assert_same_rows(
            view.documents(extract_tables, keys[view.name]),
            view.documents(tables, keys[view.name]),
        )


def test_all_keys_are_found_when_pushdown_limit_is_exceeded(
    spark, database, monkeypatch
):
    monkeypatch.setattr("docviews.operators.sizing.MAX_PUSHED_KEYS", 1)
    tables = DatabaseSource(spark, database.url, SOURCE_TABLES, "content").tables()
    keys_df = make_df(spark, "id string", [("g1",), ("g2",), ("g3",)])
    assert_same_rows(GENRES.documents(tables, keys_df), GENRES.documents(tables))


def test_changes_during_bulk_read_are_indexed_in_next_cycle(spark, database, tmp_path):
    class ConcurrentlyModifiedSource(DatabaseSource):
        def bulk_tables(self, names, folder):
            link_tables = self.land(["genre_film_work"], folder)
            database.execute(
                """DELETE FROM content.genre_film_work WHERE "film_work_id" = 'f3'"""
            )
            update_sql = 'UPDATE content.film_work SET "modified" = ? WHERE "id" = ?'
            database.execute(update_sql, (day(8), "f3"), (day(9), "f2"))
            return {**link_tables, **self.land(["genre", "film_work"], folder)}

    for source_cls in (ConcurrentlyModifiedSource, DatabaseSource):
        source = source_cls(spark, database.url, SOURCE_TABLES, "content", 2)
        sync = open_sync(
            spark, source, f"{tmp_path}/state", f"{tmp_path}/indexes", [GENRES]
        )
        sync.run_cycle()
    assert collect_by_id(sync.indexes[0].documents.read())["g2"]["film_ids"] == ["f1"]


def test_changes_between_keyed_fetches_are_indexed_in_next_cycle(
    spark, database, tmp_path, monkeypatch
):
    source = DatabaseSource(
        spark, database.url, SOURCE_TABLES, "content", 2, work_schema="scratch"
    )
    sync = open_sync(
        spark, source, f"{tmp_path}/state", f"{tmp_path}/indexes", [GENRES]
    )
    original_fetch = source.fetch
    sync.run_cycle()
    update_sql = 'UPDATE content.film_work SET "modified" = ? WHERE "id" = ?'
    database.execute(update_sql, (day(8), "f3"))
    changes = [
        ("""DELETE FROM content.genre_film_work WHERE "film_work_id" = 'f3'""",),
        (update_sql, (day(9), "f3")),
    ]

    def fetch_then_apply_changes(name, column, keys):
        fetched_df = original_fetch(name, column, keys)
        while changes and column == "genre_id":
            database.execute(*changes.pop(0))
        return fetched_df

    monkeypatch.setattr(source, "fetch", fetch_then_apply_changes)
    film_ids = [
        collect_by_id(sync.run_cycle()["genres"])["g2"]["film_ids"] for _ in range(2)
    ]
    assert (
        not changes
        and film_ids == [["f1", "f3"], ["f1"]]
        and sync.indexes[0].documents.get("g2").film_ids == ["f1"]
    )


def test_connection_errors_are_distinguished_from_other_failures(spark, database):
    def capture_read_error(url, schema_name):
        with pytest.raises(Exception) as exc_info:
            DatabaseSource(spark, url, SOURCE_TABLES, schema_name).read("genre").count()
        return exc_info.value

    assert not is_connection_error(capture_read_error(database.url, "elsewhere"))
    assert is_connection_error(
        capture_read_error(database.url.replace("create", "shutdown"), "content")
    )


@pytest.mark.parametrize(
    ("columns", "problem"),
    [
        ({"film_work_id": ["f"]}, "missing field genre_id"),
        ({"film_work_id": ["f"], "genre_id": [1]}, "is bigint"),
    ],
)
def test_snapshot_fails_on_missing_column_or_type_mismatch(
    spark, tmp_path, columns, problem
):
    pq.write_table(pa.table(columns), tmp_path / "genre_film_work.parquet")
    with pytest.raises(SchemaError, match=problem):
        FileSource(spark, str(tmp_path), SOURCE_TABLES).land(
            ["genre_film_work"], f"{tmp_path}/snapshot"
        )


def test_extra_columns_are_ignored_and_naive_timestamps_are_utc(spark, tmp_path):
    columns = {
        "age": [3],
        "id": ["p"],
        "full_name": ["A"],
        "modified": [day(2).replace(tzinfo=None)],
    }
    pq.write_table(pa.table(columns), tmp_path / "person.parquet")
    snapshot = FileSource(spark, str(tmp_path), SOURCE_TABLES).land(
        ["person"], f"{tmp_path}/snapshot"
    )
    assert_same_rows(snapshot["person"], [("p", "A", day(2))])


def test_since_filter_is_inclusive_and_not_applied_to_link_tables(spark, tmp_path):
    source = FileSource(
        spark, write_folder(tmp_path, **make_small_tables()).path, SOURCE_TABLES
    )
    snapshot = source.land(
        ["genre", "genre_film_work"], f"{tmp_path}/snapshot", since=day(4)
    )
    assert (
        collect_by_id(snapshot["genre"]).keys() == {"g2", "g3"}
        and snapshot["genre_film_work"].count() == 4
    )


def test_file_source_reads_orc(spark, tmp_path):
    make_df(spark, SOURCE_TABLES["person"], make_small_tables()["person"]).write.orc(
        f"{tmp_path}/person.orc"
    )
    assert_same_rows(
        FileSource(spark, str(tmp_path), SOURCE_TABLES, "orc").read("person"),
        make_small_tables()["person"],
    )
