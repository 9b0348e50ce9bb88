"""Properties of the physical plans that only matter on large input."""

import re
from collections import Counter
from pathlib import Path

import pytest

from docviews.catalog import listings, views
from docviews.catalog.folder import DataFolder
from docviews.catalog.schemas import DOCUMENT_SCHEMAS, TEXT_FIELDS
from docviews.jobs.changes import affected_keys
from docviews.operators.payloads import get_accepted_writes, validate_writes
from docviews.operators.profile import frequent_values
from docviews.operators.sizing import measured
from docviews.search.postings import extract_corpus_texts, postings, build_term_vectors
from docviews.storage import stage
from tests.support.compare import get_executed_plan
from tests.support.folders import day, write_folder
from tests.support.small_catalog import make_small_tables


@pytest.fixture
def folder(cluster_like, open_dataset):
    return DataFolder(cluster_like, open_dataset("sf0.01").path)


def test_change_detection_reads_two_columns_with_its_filter_pushed_down(folder):
    plan = get_executed_plan(views.FILM_EDITS.edits(folder.tables, day(1)))
    assert (
        "GreaterThanOrEqual(modified" in plan
        and "ReadSchema: struct<id:string,modified:timestamp>" in plan
    )


@pytest.mark.parametrize("view", views.VIEWS, ids=lambda view: view.name)
def test_documents_are_built_salted_in_the_jvm_without_forced_broadcasts(folder, view):
    plan = get_executed_plan(view.documents(folder.tables))
    assert "pmod(hash(" in plan
    assert not re.search("Python|Cartesian|Broadcast|SinglePartition", plan)


def test_a_small_change_does_not_shuffle_the_source_tables(spark, open_dataset):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    tables = DataFolder(session, open_dataset("sf0.01").path).tables
    keys = stage(tables["film_work"].selectExpr("max(id) AS id"))
    plan = get_executed_plan(views.MOVIES.documents(tables, keys))
    assert "BroadcastHashJoin" in plan
    assert not re.search(r"SortMergeJoin.*(Inner|LeftSemi)", plan)


@pytest.mark.parametrize("run", [affected_keys])
def test_a_cycle_sketches_each_link_column_once_and_stages_each_change_set_once(
    folder, monkeypatch, tmp_path, run
):
    path = write_folder(tmp_path, **make_small_tables()).path
    passes = Counter()

    def counting(action):
        def counted(rows, *arguments):
            scanned = {Path(name).stem for name in rows.inputFiles() if path in name}
            passes.update((action.__name__, name) for name in scanned)
            return action(rows, *arguments)

        return counted

    monkeypatch.setattr(
        "docviews.operators.skew.frequent_values", counting(frequent_values)
    )
    monkeypatch.setattr("docviews.plans.view.measured", counting(measured))
    run(folder.spark, path)
    assert [
        passes["frequent_values", name]
        for name in ("genre_film_work", "person_film_work")
    ] == [2, 2]
    assert [passes["measured", name] for name in ("film_work", "genre", "person")] == [
        1,
        1,
        1,
    ]


def test_pages_never_build_a_whole_list(folder):
    assert "collect_set(film_work_id" not in get_executed_plan(
        listings.paginate_film_lists(folder.tables)
    )


def test_top_rows_are_cut_before_the_shuffle(folder):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_executed_plan(listings.get_top_movies_per_genre(folder.stored("movies"))),
    )


def test_postings_need_no_shuffle_and_analyse_each_text_once(folder):
    found = postings(
        build_term_vectors(extract_corpus_texts(folder.all_stored(), TEXT_FIELDS))
    )
    plan = get_executed_plan(found.filter("term = 'star' AND length > 0"))
    assert (
        "Exchange" not in plan
        and "Python" not in plan
        and plan.count("regexp_extract_all") == 1
    )


def test_a_payload_is_parsed_once(folder):
    writes = get_accepted_writes(
        validate_writes(folder.tables["raw_record"], DOCUMENT_SCHEMAS), "movies"
    )
    assert get_executed_plan(writes).count("parseJson") == 1
