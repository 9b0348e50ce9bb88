"""Tests that large-table plans return the same rows as the default plans while shuffling mostly keys."""

import pytest

from docviews import KeyedTable
from docviews.catalog import reports, views
from docviews.catalog.folder import DataFolder
from docviews.catalog.schemas import TEXT, struct_of
from docviews.jobs.changes import extract_by_keys
from docviews.operators import membership
from docviews.operators.changes import propagate
from docviews.operators.rows import get_changed_rows
from docviews.operators.short_ids import decode_ids, encode_ids
from docviews.operators.skew import filter_links_by_keys
from docviews.search import postings
from docviews.storage import stage
from tests.support.compare import assert_same_rows, get_executed_plan
from tests.support.folders import make_df
from tests.support.shuffles import measure_shuffle_bytes

N_WIDE, WIDE_BYTES = 4000, 1024


@pytest.fixture
def bulky(sessions):
    return sessions["bulky"]


def uuid_expr(seed):
    return f"regexp_replace(md5(string({seed})), '^(.{{8}})(.{{4}})(.{{4}})(.{{4}})', '$1-$2-$3-$4-')"


def make_wide_df(spark, start, end, edition=0):
    body = f"concat_ws('', transform(sequence(1, {WIDE_BYTES // 32}), n -> md5(concat_ws(' ', id, n, {edition}))))"
    return spark.range(start, end, 1, 2).selectExpr(
        f"{uuid_expr('id')} AS id", f"{body} AS body"
    )


def measure(spark, build_df):
    """Return the rows of ``build_df()`` as an Arrow table, and the bytes shuffled to build and execute it."""
    results = []
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: results.append(build_df().toArrow())
    )
    return results[0], shuffle_bytes


def test_id_encoding_is_unique_and_round_trips(spark):
    uuid = "0a1b2c3d-0000-4fff-8abc-00000000ff00"
    near_uuids = [
        uuid.upper(),
        f"{uuid}\n",
        f"{uuid[:-1]}-",
        f"{uuid[:-1]}g",
        f"{uuid[:-2]}é",
        uuid.replace("d-0", "d0-"),
    ]
    ids = [
        uuid,
        *near_uuids,
        uuid.replace("-", ""),
        "",
        None,
        "x" * 15,
        "x" * 15 + "\0",
        "x" * 16,
        "я" * 8,
        "-" * 36,
    ]
    encoded_df = encode_ids(make_df(spark, "id string", zip(ids)), "id")
    encoded_ids = encoded_df.toArrow()["id"].to_pylist()
    assert len(set(encoded_ids)) == len(ids)
    assert [id_.hex() for id_ in encoded_ids if id_ and len(id_) == 16] == [
        uuid.replace("-", "")
    ]
    assert_same_rows(decode_ids(encoded_df, "id"), zip(ids))


@pytest.mark.parametrize(
    ("max_words", "max_impostors"),
    [(1 << 21, 1 << 18), (20, 1 << 18), (1, 1 << 18), (20, 1)],
)
def test_split_by_keys_is_exact_at_any_filter_saturation(
    spark, monkeypatch, max_words, max_impostors
):
    monkeypatch.setattr(membership, "MAX_WORDS", max_words)
    monkeypatch.setattr(membership, "MAX_IMPOSTORS", max_impostors)
    df = spark.range(3000).selectExpr(
        "id AS n", f"{uuid_expr('nullif(id % 2000, 0)')} AS id"
    )
    keys = spark.range(0, 3000, 5).selectExpr(
        f"{uuid_expr('nullif(id % 2500, 0)')} AS id"
    )
    for actual, join_type in zip(
        membership.split_by_keys(df, keys), ("left_semi", "left_anti")
    ):
        assert_same_rows(actual, df.join(keys, "id", join_type).select(*df.columns))


def test_hash_change_detection_matches_value_comparison(spark, bulky):
    pairs_by_type = {
        "double": [("'NaN'", "'NaN'"), ("'0.0'", "'-0.0'"), ("NULL", "0")],
        "array<struct<x: float>>": [("array(struct('0.0'))", "array(struct('-0.0'))")],
        "timestamp": [("'2021-01-01 00:00:00.000001'", "'2021-01-01 00:00:00.000002'")],
        "string": [("''", "NULL"), ("X'ff'", "X'fe'")],
        "array<int>": [
            ("array()", "NULL"),
            ("array(1, NULL)", "array(NULL, 1)"),
            ("sequence(0, 60000)",) * 2,
        ],
        "array<long>": [("sequence(0, 60000) || array(NULL)", "sequence(0, 60000)")],
        "map<int, int>": [("map(1, 1)", "map(1, 1)"), ("map(1, 1)", "map(1, 2)")],
    }
    cases = [
        (data_type, pair)
        for data_type, pairs in pairs_by_type.items()
        for pair in pairs
    ]

    def make_side_df(session, side):
        def build_case_expr(column_type):
            whens = (
                f"WHEN {n} THEN CAST({values[side]} AS {t})"
                for n, (t, values) in enumerate(cases)
                if t == column_type
            )
            return f"CASE id {' '.join(whens)} END"

        columns = [
            f"{build_case_expr(data_type)} AS c{n}"
            for n, data_type in enumerate(pairs_by_type)
        ]
        return session.range(0, len(cases), 1, 1).selectExpr("id", *columns)

    without_maps = get_changed_rows(
        make_side_df(spark, 0).drop("c6"), make_side_df(spark, 1).drop("c6")
    )
    assert_same_rows(without_maps.select("id"), zip([2, 4, 5, 6, 7, 8, 10]))
    assert_same_rows(
        get_changed_rows(make_side_df(bulky, 0), make_side_df(bulky, 1)).select("id"),
        zip([2, 4, 5, 6, 7, 8, 10, 12]),
    )


def test_diff_upsert_and_merge_avoid_shuffling_wide_rows(bulky, tmp_path):
    table = KeyedTable(bulky, str(tmp_path), struct_of(id=TEXT, body=TEXT))
    table.replace(make_wide_df(bulky, 0, N_WIDE))
    first_batch = stage(
        make_wide_df(bulky, 0, 1000).union(make_wide_df(bulky, 1000, 3000, edition=1))
    )
    second_batch = stage(make_wide_df(bulky, 2950, 5000, edition=2))

    def upsert_batches():
        for batch in (first_batch, second_batch):
            table.upsert(get_changed_rows(batch, table.read()), in_place=True)
        return table.read()

    actual, shuffle_bytes = measure(bulky, upsert_batches)
    assert_same_rows(
        actual,
        make_wide_df(bulky, 0, 1000)
        .union(make_wide_df(bulky, 1000, 2950, edition=1))
        .union(second_batch),
    )
    assert table.snapshot().read_unmerged().count() == N_WIDE + 2000 + 2050
    assert shuffle_bytes < N_WIDE * WIDE_BYTES / 2


@pytest.mark.parametrize("view", views.VIEWS, ids=lambda view: view.name)
def test_records_from_prefiltered_links_match_default_plan(
    spark, bulky, open_dataset, view
):
    def build_records(session):
        tables = DataFolder(session, open_dataset("built-odd").path).tables
        keys = (
            tables[views.ENTITY_TABLES[view.name]]
            .filter("crc32(id) % 4 > 0")
            .select("id")
        )
        return view.validated_records(tables, keys)

    prefiltered = build_records(bulky)
    assert "pmod(hash(" in get_executed_plan(prefiltered)
    assert_same_rows(prefiltered, build_records(spark))


def test_changes_since_joins_only_preexisting_rows(bulky, tmp_path):
    table = KeyedTable(bulky, str(tmp_path), struct_of(id=TEXT, body=TEXT))
    old = stage(make_wide_df(bulky, 0, N_WIDE))
    new = make_wide_df(bulky, N_WIDE - 50, 2 * N_WIDE, edition=1)
    table.replace(old)
    table.upsert(new)
    actual, shuffle_bytes = measure(bulky, lambda: table.snapshot().changes_since(1))
    before = old.selectExpr("id", "struct(*) AS before")
    after = new.selectExpr("id", "struct(*) AS after")
    assert_same_rows(actual, before.join(after, "id", "right"))
    assert shuffle_bytes < N_WIDE * WIDE_BYTES / 4


def test_term_vector_diff_shuffles_less_than_postings_diff(bulky):
    counts = "transform(sequence(sign, 200), n -> named_struct('term', string(n), 'tf', 1L)) AS counts"
    fields = bulky.range(0, 200, 1, 1).selectExpr(
        f"{uuid_expr('id')} AS id", "explode(array(-1, 1)) AS sign"
    )
    vectors = stage(
        fields.selectExpr(
            "'movies' AS index_name", "'title' AS field_name", "*", counts
        )
    )
    columns = [*postings.TERM_KEY, "id", "tf"]
    sides = [
        postings.postings(vectors.filter(f"sign = {sign}")).select(*columns)
        for sign in (-1, 1)
    ]
    actual, shuffle_bytes = measure(
        bulky, lambda: postings.diff_term_vectors(vectors, columns)
    )
    expected, baseline_bytes = measure(bulky, lambda: postings.differences(*sides))
    assert_same_rows(actual, expected)
    assert len(actual) == 400 and shuffle_bytes < 0.6 * baseline_bytes


def test_reference_diff_avoids_shuffling_string_ids(bulky):
    def make_references_df(start, end):
        columns = f"{uuid_expr('id % 1000')} AS item", f"{uuid_expr('-id')} AS id"
        return bulky.range(start, end, 1, 1).selectExpr(
            "'persons' AS index_name", *columns
        )

    before = make_references_df(0, 2000)
    after = make_references_df(1000, 21_000)
    actual, shuffle_bytes = measure(
        bulky, lambda: reports.diff_film_references(before, after)
    )
    ids_by_item = after.groupBy("item").agg({"id": "collect_list"}).toDF("item", "ids")
    assert_same_rows(
        actual,
        ids_by_item.selectExpr(
            "item", "slice(ids, 1, 0)", "sort_array(ids)", "19", "1"
        ),
    )
    assert shuffle_bytes < 21_000 * 140


@pytest.mark.parametrize("step", ["restrict", "propagate"])
def test_unmatched_links_are_not_shuffled(bulky, step):
    links = stage(
        bulky.range(0, 20_000, 1, 2).selectExpr(
            f"{uuid_expr('id % 4000')} AS a", f"{uuid_expr('-id')} AS b"
        )
    )
    keys = stage(
        bulky.range(0, 200, 1, 1).selectExpr(
            f"{uuid_expr('id')} AS id", "id AS changed_at"
        )
    )
    steps = {
        "restrict": lambda: filter_links_by_keys(links, a=keys).select("b"),
        "propagate": lambda: propagate(keys, links, "a", "b").select("id"),
    }
    actual, shuffle_bytes = measure(bulky, steps[step])
    assert_same_rows(
        actual,
        bulky.range(20_000).filter("id % 4000 < 200").selectExpr(uuid_expr("-id")),
    )
    assert shuffle_bytes < 20_000 * 12


def test_extract_from_prefiltered_tables_matches_default_plan(
    spark, bulky, open_dataset
):
    path = open_dataset("built-odd").path
    assert_same_rows(extract_by_keys(bulky, path), extract_by_keys(spark, path))


def test_postings_diff_avoids_shuffling_string_ids(bulky):
    def make_postings_df(tf):
        term_key = "'movies' AS index_name", "'title' AS field_name", "'star' AS term"
        return bulky.range(0, 10_000, 1, 1).selectExpr(
            *term_key, f"{uuid_expr('id')} AS id", f"{tf} AS tf"
        )

    actual, shuffle_bytes = measure(
        bulky,
        lambda: postings.differences(
            make_postings_df("1"), make_postings_df("IF(id = 7, 2, 1)")
        ),
    )
    assert_same_rows(
        actual,
        make_postings_df("id")
        .filter("tf = 7")
        .selectExpr("* EXCEPT (tf)", "struct(1)", "struct(2)"),
    )
    assert shuffle_bytes < 20_000 * 32
