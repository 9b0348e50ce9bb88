"""Tests for the sync cycle under source changes, interruptions and failures."""

import json
from datetime import datetime, timedelta, timezone
from functools import partial
from itertools import islice
from pathlib import Path

import pytest
from docviews.catalog.views import GENRES, MOVIES, PERSONS
from docviews.operators.validation import RejectedRecordError
from docviews.plans import policies
from docviews.retry import ExponentialBackoff
from docviews.sinks.positions import PositionStore
from tests.support.compare import assert_same_rows
from tests.support.folders import day, write_folder
from tests.support.site import stop
from tests.support.small_catalog import collect_by_id


def test_incremental_sync_matches_full_build_after_inserts_updates_and_link_changes(
    site,
):
    site.sync().run_cycle()
    site.rows["film_work"].append(("f5", "New", None, 1.0, "movie", day(8), day(8)))
    site.rows["genre_film_work"] = [
        ("f1", "g1"),
        ("f1", "g2"),
        ("f4", "g1"),
        ("f5", "g3"),
    ]
    site.rows["person"][0] = ("p1", "Ann Ray", day(9))
    site.rows["person_film_work"].remove(("f3", "p3", "actor"))
    site.touch("film_work", "f3", day(8))

    sync = site.sync()
    written = sync.run_cycle()
    for index in sync.indexes:
        assert_same_rows(
            index.documents.read(), index.view.documents(sync.source.tables())
        )
    assert "f2" not in collect_by_id(written["movies"])
    assert collect_by_id(written["persons"])["p3"]["film_ids"] == ["f1"]


def test_idle_cycle_reprocesses_only_rows_at_watermark(site):
    initial_documents = collect_by_id(site.sync(GENRES).run_cycle()["genres"])
    sync = site.sync(GENRES)
    assert collect_by_id(sync.run_cycle()["genres"]).keys() == {"g1", "g3"}
    assert collect_by_id(sync.indexes[0].documents.read()) == initial_documents
    assert sync.positions.load() == {
        "genre_genre_since": day(6),
        "genre_film_work_since": day(5),
    }


def test_recent_change_is_reprocessed_until_settle_window_ends_then_skipped(
    site, monkeypatch
):
    def make_sync(hours):
        return site.sync(
            GENRES,
            policy=partial(policies.newest_edit, settle=timedelta(hours=hours)),
            skip_idle=True,
        )

    modified_at = datetime.now(timezone.utc) - timedelta(hours=2)
    tick = timedelta(microseconds=1)
    site.touch("film_work", "f2", modified_at)
    make_sync(3).run_cycle()
    site.rows["genre_film_work"].append(("f2", "g3"))
    assert collect_by_id(make_sync(1).run_cycle()["genres"]).keys() == {"g3"}

    sync = make_sync(1)
    monkeypatch.setattr(sync.indexes[0], "follow_edits", stop)
    files_before = set(site.home.rglob("*"))
    assert (
        sync.run_cycle()["genres"].isEmpty()
        and set(site.home.rglob("*")) == files_before
    )
    assert sync.positions.load() == {
        "genre_genre_since": day(6) + tick,
        "genre_film_work_since": modified_at + tick,
    }

    site.touch("film_work", "f3", modified_at + tick)
    assert collect_by_id(make_sync(3).run_cycle()["genres"]).keys() == {"g2"}


def test_late_arriving_row_at_watermark_is_synced(site):
    site.sync(GENRES).run_cycle()
    site.sync(GENRES).run_cycle()
    site.rows["genre"].append(("g4", "Tied", None, day(6)))
    assert collect_by_id(site.sync(GENRES).run_cycle()["genres"]).keys() == {
        "g1",
        "g3",
        "g4",
    }
    site.rows["genre"][-1] = ("g4", "Renamed in the same instant", None, day(6))
    assert (
        collect_by_id(site.sync(GENRES).run_cycle()["genres"])["g4"]["name"]
        == "Renamed in the same instant"
    )


def test_lookback_captures_link_committed_after_parent_row_was_synced(site):
    def sync_movies():
        return collect_by_id(
            site.sync(MOVIES, lookback=timedelta(hours=24)).run_cycle()["movies"]
        )

    sync_movies()
    sync_movies()
    site.rows["person_film_work"] += [("f4", "p1", "actor"), ("f2", "p4", "actor")]
    assert {id_: doc["actors_names"] for id_, doc in sync_movies().items()} == {
        "f4": ["Ann Lee"],
        "f2": ["No Credits"],
    }


@pytest.mark.parametrize("is_compacted", [False, True])
def test_link_only_in_superseded_document_does_not_trigger_rebuild(site, is_compacted):
    site.sync(PERSONS).run_cycle()
    site.rows["person_film_work"].remove(("f3", "p3", "actor"))
    site.touch("film_work", "f3", day(8))
    assert collect_by_id(site.sync(PERSONS).run_cycle()["persons"]).keys() == {
        "p3",
        "p4",
    }

    site.touch("film_work", "f3", day(9))
    sync = site.sync(PERSONS)
    if is_compacted:
        sync.indexes[0].documents.compact()
    assert collect_by_id(sync.run_cycle()["persons"]).keys() == {"p4"}


def test_each_polling_cycle_writes_only_affected_documents(site):
    cycles = site.sync().cycles(pause=timedelta(0))

    def run_next_cycle():
        write_folder(site.home / "source", **site.rows)
        return [
            sorted(collect_by_id(documents_df))
            for documents_df in next(cycles).values()
        ]

    assert run_next_cycle() == [
        ["f1", "f2", "f3", "f4"],
        ["g1", "g2", "g3"],
        ["p1", "p2", "p3", "p4"],
    ]
    site.touch("person", "p3", day(8))
    assert run_next_cycle() == [["f1", "f3", "f4"], ["g1", "g3"], ["p3", "p4"]]
    site.touch("person", "p4", day(9))
    site.touch("film_work", "f2", day(9))
    site.rows["genre_film_work"].append(("f2", "g2"))
    assert run_next_cycle() == [
        ["f1", "f2", "f3", "f4"],
        ["g1", "g2", "g3"],
        ["p3", "p4"],
    ]
    assert run_next_cycle() == [["f2"], ["g2", "g3"], ["p4"]]


def test_directory_count_stays_bounded_across_cycles(site):
    sync = site.sync(GENRES)
    tables = [
        sync.positions.table,
        sync.indexes[0].documents,
        sync.indexes[0].quarantine,
    ]
    for table in tables:
        table.max_deltas, table.retention.grace_seconds = 2, 0
    for day_num in range(8, 15):
        site.rows["genre"][:2] = [
            ("g1", f"Name {day_num}", None, day(day_num)),
            ("g2", None, None, day(day_num)),
        ]
        write_folder(site.home / "source", **site.rows)
        sync.run_cycle()
        assert all(len(list(Path(table.path).iterdir())) <= 3 for table in tables)
    assert_same_rows(
        sync.indexes[0].documents.read(), GENRES.documents(sync.source.tables())
    )


def test_deleted_entity_remains_indexed_until_rebuild(site):
    site.sync(GENRES).run_cycle()
    site.rows["genre"].pop()
    sync = site.sync(GENRES)
    sync.run_cycle()
    pre_rebuild_df = sync.indexes[0].documents.read()
    assert sync.positions.load()["genre_genre_since"] == day(6)

    sync.rebuild()
    assert collect_by_id(sync.indexes[0].documents.read()).keys() == {"g1", "g2"}
    assert collect_by_id(pre_rebuild_df).keys() == {"g1", "g2", "g3"}
    assert sync.positions.load()["genre_genre_since"] == day(4)


def test_late_commit_requires_lookback_and_does_not_move_watermark(site):
    site.sync(GENRES).run_cycle()
    site.rows["genre"].append(("g4", "Late", None, day(5.5)))
    assert "g4" not in collect_by_id(site.sync(GENRES).run_cycle()["genres"])
    sync = site.sync(GENRES, lookback=timedelta(hours=12))
    assert "g4" in collect_by_id(sync.run_cycle()["genres"])
    assert sync.positions.load()["genre_genre_since"] == day(6)


def test_last_batch_policy_advances_watermark_to_start_of_last_batch(site):
    sync = site.sync(GENRES, policy=policies.last_batch)
    sync.positions.save({"genre_genre_since": day(2)})
    sync.run_cycle()
    assert sync.positions.load() == {
        "genre_genre_since": day(4),
        "genre_film_work_since": day(1),
    }


def test_watermarks_are_not_saved_when_write_fails(site, monkeypatch):
    sync = site.sync(GENRES)
    monkeypatch.setattr(sync.indexes[0].documents, "write_folder", stop)
    with pytest.raises(InterruptedError):
        sync.run_cycle()
    assert sync.positions.load() == {}
    assert len(collect_by_id(site.sync(GENRES).run_cycle()["genres"])) == 3


def test_link_removal_is_redelivered_after_subscriber_failure(site):
    site.sync(PERSONS).run_cycle()
    site.rows["person_film_work"].remove(("f3", "p3", "actor"))
    site.touch("film_work", "f3", day(8))
    with pytest.raises(InterruptedError):
        site.sync(PERSONS, subscribers=[stop]).run_cycle()

    received = {}
    site.sync(
        PERSONS,
        subscribers=[
            lambda _, documents_df: received.update(collect_by_id(documents_df))
        ],
    ).run_cycle()
    assert received["p3"]["film_ids"] == ["f1"]


@pytest.mark.parametrize("role", ["producer", None])
def test_strict_mode_fails_before_anything_is_written(site, role):
    site.rows["person_film_work"].append(("f2", "p1", role))
    sync = site.sync(MOVIES, strict=True)
    with pytest.raises(RejectedRecordError, match="f2.*bad_role"):
        sync.run_cycle()
    assert sync.indexes[0].documents.version() == 0 and sync.positions.load() == {}


def test_rejected_record_keeps_previous_document_and_leaves_quarantine_once_fixed(site):
    site.sync(PERSONS).run_cycle()
    site.rows["person"][0] = ("p1", None, day(8))
    site.rows["person_film_work"].append(("f2", "p1", None))
    sync = site.sync(PERSONS)
    sync.run_cycle()
    index = sync.indexes[0]
    quarantined = collect_by_id(index.quarantine.read())
    assert {id_: row["errors"] for id_, row in quarantined.items()} == {
        "p1": ["null_name", "null_role"]
    }
    assert json.loads(quarantined["p1"]["record"])["role"] == ["actor", None]
    assert collect_by_id(index.documents.read())["p1"]["name"] == "Ann Lee"

    site.rows["person"][0] = ("p1", "Ann Ray", day(1))
    site.rows["person_film_work"].pop()
    tables = site.sync().source.tables()
    assert collect_by_id(index.replay(tables)).keys() == {"p1"}
    assert index.quarantine.read().isEmpty() and index.replay(tables).isEmpty()


def test_polling_sleeps_between_cycles_and_retries_connection_errors_with_backoff(
    site, monkeypatch
):
    pending_errors = [ConnectionRefusedError] * 3
    poll_delays = []
    retry_delays = []
    sync = site.sync(GENRES, backoff=ExponentialBackoff(sleep=retry_delays.append))
    original_read = sync.source.read

    def flaky_read(name):
        if pending_errors:
            raise pending_errors.pop()
        return original_read(name)

    monkeypatch.setattr(sync.source, "read", flaky_read)
    monkeypatch.setattr("docviews.plans.sync.sleep", poll_delays.append)
    written_counts = [cycle["genres"].count() for cycle in islice(sync.cycles(), 2)]
    assert (written_counts, poll_delays, retry_delays) == (
        [3, 2],
        [60],
        [0.2, 0.4, 0.8],
    )


def test_watermarks_round_trip_with_microsecond_precision_and_preserve_other_keys(
    spark, tmp_path
):
    watermark = day(3) + timedelta(microseconds=1)
    assert PositionStore(spark, str(tmp_path)).load() == {}
    PositionStore(spark, str(tmp_path)).save(
        {"a": watermark, "it's\\${env:HOME}": None}
    )
    PositionStore(spark, str(tmp_path)).save({"b": day(4)})
    assert PositionStore(spark, str(tmp_path)).load() == {
        "a": watermark,
        "it's\\${env:HOME}": None,
        "b": day(4),
    }


@pytest.mark.parametrize(
    ("name", "content"),
    [("*.parquet", b""), ("*.parquet", b"not parquet"), ("_SUCCESS", b"{")],
)
def test_corrupt_watermark_state_triggers_full_reload_and_recovers(site, name, content):
    site.sync(GENRES).run_cycle()
    # Simulate corrupt state files.
    for path in site.home.glob(f"state/*/{name}"):
        path.write_bytes(content)
    sync = site.sync(GENRES)
    assert sync.run_cycle()["genres"].count() == 3
    assert sync.positions.load()["genre_genre_since"] == day(6)


@pytest.mark.parametrize("content", ["", "{broken"])
def test_file_at_state_path_is_treated_as_missing_state_and_not_modified(site, content):
    # Simulate an invalid file in place of the state directory.
    (site.home / "state").write_text(content)
    assert collect_by_id(site.sync(GENRES).run_cycle()["genres"]).keys() == {
        "g1",
        "g2",
        "g3",
    }
    assert site.sync(GENRES).positions.load()["genre_genre_since"] == day(6)
    assert (site.home / "state").read_text() == content
