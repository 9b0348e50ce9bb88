"""Tests for schema evolution and backfill when adding a field to a live index."""

from dataclasses import replace

import pytest

from docviews.catalog.schemas import NUMBER, struct_of
from docviews.catalog.views import DIRECTOR_FIELDS, MOVIES, MOVIES_WITH_DIRECTORS
from docviews.operators.validation import SchemaError
from tests.support.compare import assert_same_rows
from tests.support.folders import day
from tests.support.site import SyncHarness, stop
from tests.support.small_catalog import collect_by_id


def backfill(sync):
    return sync.indexes[0].backfill(
        sync.source.tables(), DIRECTOR_FIELDS, "directors IS NULL"
    )


def test_writes_enforce_current_schema_and_reads_support_both_schemas(site):
    old_sync = site.sync(MOVIES)
    documents_df = old_sync.run_cycle()["movies"]
    new_sync = site.sync(MOVIES_WITH_DIRECTORS, subscribers=[stop])
    with pytest.raises(SchemaError, match="unknown field directors"):
        new_sync.run_cycle()

    files = set(site.home.glob("indexes/**/*.parquet"))
    new_sync.indexes[0].documents.adopt_schema()
    assert set(site.home.glob("indexes/**/*.parquet")) == files
    assert_same_rows(old_sync.indexes[0].documents.read(), documents_df)
    assert_same_rows(
        new_sync.indexes[0].documents.read(),
        documents_df.selectExpr("*", "string(NULL)"),
    )
    for write in (
        lambda: old_sync.indexes[0].put(documents_df),
        old_sync.indexes[0].documents.compact,
    ):
        with pytest.raises(SchemaError, match="missing field directors"):
            write()


def test_schema_evolution_rejects_dropped_fields_and_type_changes(site):
    site.sync(MOVIES).indexes[0].documents.annotate({})
    incompatible_view = replace(
        MOVIES, shape=replace(MOVIES.shape, schema=struct_of(id=NUMBER))
    )
    with pytest.raises(
        SchemaError, match="field id is double, not string; missing field imdb_rating"
    ):
        site.sync(incompatible_view).indexes[0].documents.adopt_schema()


def test_backfill_updates_only_target_fields_before_or_after_sync(spark, tmp_path):
    results = []
    for backfill_first in (True, False):
        site = SyncHarness(spark, tmp_path / str(backfill_first))
        site.sync(MOVIES).run_cycle()
        site.rows["film_work"][0] = (
            "f1",
            "Retitled unnoticed",
            None,
            None,
            None,
            None,
            day(1),
        )
        site.rows["film_work"].append(
            ("f5", "Added unnoticed", None, None, None, None, day(1))
        )
        site.rows["person"][2] = ("p3", "Renamed unnoticed", day(2))
        site.rows["person_film_work"] += [
            ("f2", "p1", "producer"),
            ("f4", "p1", "director"),
            ("f4", "p2", "director"),
        ]
        sync = site.sync(MOVIES_WITH_DIRECTORS)
        movies_index = sync.indexes[0]
        checkpoint_version = sync.positions.table.version()
        movies_index.documents.adopt_schema()
        if backfill_first:
            assert (
                collect_by_id(backfill(sync)).keys() == {"f1", "f3", "f4"}
                and sync.positions.table.version() == checkpoint_version
            )
        sync.run_cycle()
        assert collect_by_id(backfill(sync)).keys() == (
            set() if backfill_first else {"f1", "f3"}
        )
        assert_same_rows(
            movies_index.quarantine.read().select("id", "errors"),
            [("f2", ["bad_role"])],
        )
        results.append(movies_index.documents.read())

    assert_same_rows(*results)
    expected = [
        (
            "f1",
            " Alpha",
            ["Renamed unnoticed"],
            [("p3", "Renamed unnoticed")],
            ["Bo Chan"],
        ),
        ("f2", "Beta", [], None, []),
        ("f3", "alpha", [], [], []),
        (
            "f4",
            "Фильм",
            ["Ann Lee", "Ann Lee"],
            [("p1", "Ann Lee"), ("p2", "Ann Lee")],
            [],
        ),
    ]
    assert_same_rows(
        results[0].select("id", "title", "director", "directors", "writers_names"),
        expected,
    )
