"""Tests for reverse indexes and the change log across updates, deletes, interruptions and compactions."""

import pytest
from docviews.catalog.views import GENRES, PERSONS, digest
from docviews.plans.references import ReverseIndex
from tests.support.compare import assert_same_rows, count_scanned_rows
from tests.support.folders import day, make_df
from tests.support.site import stop
from tests.support.small_catalog import collect_by_id


def read_log_entries(log):
    return log.entries().select("cycle_no", "id", "action", "changed_fields")


def assert_references_are_current(index):
    expected_pairs = {
        (film_id, id_)
        for id_, row in collect_by_id(index.documents.read()).items()
        for film_id in row["film_ids"] or []
    }
    assert_same_rows(
        index.references["film_ids"].read(),
        [pair for pair in expected_pairs if pair[0] is not None],
    )


def test_cycle_detects_removed_link_via_reverse_index_and_writes_only_that_pair(
    site, monkeypatch
):
    site.sync(PERSONS).run_cycle()
    site.rows["person_film_work"].remove(("f3", "p3", "actor"))
    site.touch("film_work", "f3", day(8))
    sync, input_files = site.sync(PERSONS), []
    index = sync.indexes[0]
    refresh = sync.indexes[0].refresh
    monkeypatch.setattr(
        index,
        "refresh",
        lambda tables, ids: input_files.extend(ids.inputFiles())
        or refresh(tables, ids),
    )

    assert collect_by_id(sync.run_cycle()["persons"])["p3"]["film_ids"] == ["f1"]
    assert any("/by_film_ids/" in path for path in input_files) and not any(
        "/documents/" in path for path in input_files
    )
    references = index.references["film_ids"].snapshot()
    assert_same_rows(references.net_effect(references.writes[1:]), [("f3", "p3", True)])


def test_references_ignore_nulls_duplicates_and_order_and_catch_up_with_direct_writes(
    site,
):
    index = site.sync(GENRES).indexes[0]

    def make_documents_df(**film_ids_by_genre):
        return make_df(
            site.spark,
            GENRES.shape.schema,
            [(id_, "", "", film_ids) for id_, film_ids in film_ids_by_genre.items()],
        )

    index.put(make_documents_df(a=["x", None, "x", "y"], b=None, c=["y"]))
    index.put(make_documents_df(a=["z", "z", "x"], b=[None, "y"], c=None))
    assert_references_are_current(index)
    index.documents.upsert(make_documents_df(d=["x"]))
    index.documents.delete(make_df(site.spark, "id string", [("a",), ("absent",)]))
    index.catch_up()
    assert_references_are_current(index)
    index.documents.upsert(make_documents_df(b=["w"]))
    index.documents.compact()
    index.catch_up()
    assert_same_rows(index.references["film_ids"].read(), [("x", "d"), ("w", "b")])


def test_single_film_lookup_scans_at_most_two_pages(cluster_like, tmp_path):
    film_ids_expr = (
        "transform(sequence(id * 20, id * 20 + 29), n -> md5(string(n))) AS film_ids"
    )
    documents_df = cluster_like.range(10_000).selectExpr(
        "string(id) AS id", film_ids_expr
    )
    reverse_index = ReverseIndex(
        cluster_like, str(tmp_path), documents_df.schema, "film_ids"
    )
    reverse_index.start_over("persons", documents_df, {})
    result_df = reverse_index.read().filter("item = md5('45')")
    assert count_scanned_rows(
        result_df
    ) <= 2 * reverse_index.layout.page_rows and collect_by_id(result_df).keys() == {
        "1",
        "2",
    }
