"""Tests that full documents are stored compressed and shuffled only when necessary."""

from itertools import pairwise

import pytest

from docviews import storage
from docviews.catalog import reports, views
from docviews.catalog.folder import DataFolder
from docviews.operators import membership
from docviews.operators.nesting import ChildSpec, nest_children
from docviews.operators.rows import union_tagged
from docviews.plans.index import Index
from docviews.plans.references import ReverseIndex
from docviews.plans.view import Shape, View
from docviews.sinks.table import KeyedTable
from tests.support.compare import assert_same_rows
from tests.support.shuffles import measure_shuffle_bytes
from tests.test_bytes_moved import WIDE_BYTES, measure, uuid_expr, make_wide_df

N_ROWS = 4000


@pytest.fixture
def bulky(sessions):
    return sessions["bulky"]


def make_pages_view(spark):
    def build_records(tables, keys, in_ranges=False):
        marks = spark.range(0, N_ROWS, 1, 1).selectExpr(
            f"{uuid_expr('id')} AS id", "id AS mark"
        )
        return nest_children(
            make_wide_df(spark, 0, N_ROWS),
            ChildSpec(marks, "marks", "mark", hot=[]),
            in_ranges=in_ranges,
        )

    return View(
        "pages",
        (),
        {"empty": "body = ''"},
        Shape(build_records({}, None).schema, (), build_records, can_range=True),
    )


def test_full_load_shuffles_once_and_writes_range_partitioned_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    index = Index(session, make_pages_view(session), str(tmp_path))
    assert (
        measure_shuffle_bytes(session, lambda: index.load({}))
        < 1.5 * N_ROWS * WIDE_BYTES
    )
    stored = index.documents.read()
    assert_same_rows(stored, index.view.documents({}))
    ids_by_file = (
        stored.selectExpr("id", "input_file_name() AS file")
        .groupBy("file")
        .agg({"id": "collect_list"})
    )
    ranges = sorted((min(ids), max(ids)) for _, ids in ids_by_file.collect())
    assert len(ranges) > 1 and all(
        left[1] < right[0] for left, right in pairwise(ranges)
    )


@pytest.mark.parametrize("view", views.VIEWS, ids=lambda view: view.name)
def test_range_partitioned_records_match_default_plan(spark, bulky, open_dataset, view):
    path = open_dataset("built-odd").path
    range_partitioned = view.validated_records(
        DataFolder(bulky, path).tables, in_ranges=True
    )
    assert_same_rows(
        range_partitioned, view.validated_records(DataFolder(spark, path).tables)
    )


def test_builds_are_retained_as_zstd_parquet_until_grace_period_expires(site):
    sync = site.sync(views.MOVIES)
    index = sync.indexes[0]
    tables = sync.source.tables()
    index.builds.grace_seconds = 0
    files_per_build = [
        index.refresh(tables, tables["film_work"].select("id")).inputFiles()
        for _ in range(3)
    ]
    assert all(
        files and files[0].endswith(".zstd.parquet") for files in files_per_build
    )
    assert [storage.exists(site.spark, files[0]) for files in files_per_build] == [
        False,
        True,
        True,
    ]


def test_reverse_index_catch_up_joins_only_reference_arrays(bulky, tmp_path):
    def make_pages_df(*items):
        return storage.stage(
            make_wide_df(bulky, 0, N_ROWS).selectExpr(
                "*", f"array({', '.join(items)}) AS items"
            )
        )

    old = make_pages_df("'kept'", uuid_expr(1))
    new = make_pages_df("'kept'", "NULL", uuid_expr(2), f"upper({uuid_expr(2)})")
    table = KeyedTable(bulky, f"{tmp_path}/pages", old.schema)
    reverse_index = ReverseIndex(bulky, f"{tmp_path}/by_items", old.schema, "items")
    table.replace(old)
    reverse_index.catch_up("pages", table.snapshot())
    table.upsert(new, in_place=True)
    shuffle_bytes = measure_shuffle_bytes(
        bulky, lambda: reverse_index.catch_up("pages", table.snapshot())
    )
    assert_same_rows(
        reverse_index.read(), new.selectExpr("explode(array_compact(items))", "id")
    )
    assert shuffle_bytes < N_ROWS * WIDE_BYTES / 2


def persons(spark, start, end, n_films=0):
    films = f"transform(slice(sequence(0, {n_films}), 2, {n_films}), n -> {uuid_expr('id * 1000 + n')}) AS film_ids"
    columns = (
        f"{uuid_expr('id')} AS id",
        "'Ann' AS name",
        "array('actor') AS role",
        films,
    )
    return storage.stage(spark.range(start, end, 1, 1).selectExpr(*columns))


def test_outcome_summary_avoids_shuffling_string_ids(bulky, tmp_path):
    index = Index(bulky, views.PERSONS, str(tmp_path))
    index.documents.replace(persons(bulky, 0, 9000))
    written = {"persons": persons(bulky, 3000, 9000)}
    before = {"persons": persons(bulky, 0, 6000)}
    actual, shuffle_bytes = measure(
        bulky, lambda: reports.summarize_outcomes([index], written, before)
    )
    outcome = "elt(int(id / 3000) + 1, 'kept', 'replaced', 'inserted')"
    assert_same_rows(
        actual,
        bulky.range(9000).selectExpr(
            "'persons'", uuid_expr("id"), outcome, "'Ann'", "0"
        ),
    )
    assert shuffle_bytes < 21_000 * 32


def test_lookback_summary_avoids_shuffling_string_ids(bulky):
    written = {"persons": persons(bulky, 0, 9000)}
    due = {"persons": persons(bulky, 1000, 10_000)}
    actual, shuffle_bytes = measure(
        bulky, lambda: reports.summarize_lookback(written, due)
    )
    assert_same_rows(
        actual,
        bulky.range(9000).selectExpr(
            "'persons'", uuid_expr("id"), "'Ann'", "0", "id < 1000"
        ),
    )
    assert shuffle_bytes < 18_000 * 32


def test_key_lookup_on_empty_table_reads_no_files(bulky, tmp_path):
    quarantine = Index(bulky, views.PERSONS, str(tmp_path)).quarantine
    keys = persons(bulky, 0, 1000).select("id")
    actual = quarantine.read(among=keys)
    assert not actual.inputFiles() and actual.isEmpty()
    assert actual.columns == quarantine.schema.names


@pytest.mark.parametrize(
    ("max_words", "max_impostors"), [(20, 1 << 18), (1, 1 << 18), (20, 1)]
)
def test_membership_flags_are_exact_at_any_filter_saturation(
    bulky, monkeypatch, max_words, max_impostors
):
    monkeypatch.setattr(membership, "MAX_WORDS", max_words)
    monkeypatch.setattr(membership, "MAX_IMPOSTORS", max_impostors)
    df = bulky.range(0, 3000, 1, 1).selectExpr(
        "id AS n", f"{uuid_expr('nullif(id % 2000, 0)')} AS id"
    )
    keys = bulky.range(0, 3000, 5, 1).selectExpr(
        f"{uuid_expr('nullif(id % 2500, 0)')} AS id"
    )
    assert_same_rows(
        membership.mark(df, keys, "is_key"),
        df.selectExpr("*", "n % 5 = 0 AND id IS NOT NULL"),
    )


def test_with_outcome_from_ids_avoids_shuffling_documents(bulky):
    documents = storage.stage(make_wide_df(bulky, 0, N_ROWS))
    ids = {"a": make_wide_df(bulky, 0, 900), "b": make_wide_df(bulky, 900, 3000)}
    actual, shuffle_bytes = measure(
        bulky, lambda: reports.with_outcome_from_ids(documents, **ids)
    )
    expected = union_tagged(
        {**ids, "kept": make_wide_df(bulky, 3000, N_ROWS)}, "outcome"
    )
    assert_same_rows(actual, expected.select("id", "body", "outcome"))
    assert shuffle_bytes < N_ROWS * WIDE_BYTES / 10


def test_rebuild_summary_avoids_shuffling_string_ids(bulky):
    inputs = [
        {"persons": persons(bulky, *id_range)}
        for id_range in [(4000, 8000), (0, 6000), (2000, 9000)]
    ]
    actual, shuffle_bytes = measure(bulky, lambda: reports.summarize_rebuild(*inputs))
    outcome = "elt(int(id / 2000) + 1, 'purged', 'rejected', 'replaced', 'inserted')"
    summary_columns = "IF(id < 4000, NULL, 'Ann')", "IF(id < 4000, NULL, 0)"
    assert_same_rows(
        actual,
        bulky.range(8000).selectExpr(
            "'persons'", uuid_expr("id"), outcome, *summary_columns
        ),
    )
    assert shuffle_bytes < 17_000 * 32


def test_with_outcome_avoids_shuffling_documents(bulky):
    current, written, before = (
        persons(bulky, *id_range, n_films=30)
        for id_range in [(0, 3000), (1000, 3000), (0, 2000)]
    )
    actual, shuffle_bytes = measure(
        bulky, lambda: reports.with_outcome(current, written, before)
    )
    starts = {"kept": 0, "replaced": 1000, "inserted": 2000}
    expected = union_tagged(
        {
            name: persons(bulky, start, start + 1000, 30)
            for name, start in starts.items()
        },
        "outcome",
    )
    assert_same_rows(actual, expected.select(*current.columns, "outcome"))
    assert shuffle_bytes < 3000 * 30 * 36 / 5


def test_with_outcome_joins_on_encoded_ids(bulky):
    written = persons(bulky, 19_900, 20_100)
    before = persons(bulky, 0, 20_000)
    actual, shuffle_bytes = measure(
        bulky,
        lambda: reports.with_outcome(written, written, before).select("id", "outcome"),
    )
    outcome = "IF(id < 20000, 'replaced', 'inserted')"
    assert_same_rows(
        actual, bulky.range(19_900, 20_100).selectExpr(uuid_expr("id"), outcome)
    )
    assert shuffle_bytes < 20_000 * 30
