"""Tests for KeyedTable upserts, deletes, failed writes, compaction and lookups."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from docviews import KeyedTable
from docviews.catalog.schemas import TEXT, WHOLE_NUMBER, struct_of
from docviews.functions.literals import quoted_list
from docviews.operators.rows import get_changed_rows
from docviews.operators.validation import SchemaError
from docviews.sinks.table import count_deltas_to_compact
from tests.support.compare import assert_same_rows, count_scanned_rows
from tests.support.folders import make_df

SCHEMA = struct_of(id=TEXT, value=WHOLE_NUMBER)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), SCHEMA)


def rows(table, **values):
    return make_df(table.spark, SCHEMA, values.items())


def make_bulk_df(table, start, end):
    return table.spark.range(start, end).selectExpr(
        "md5(string(id)) AS id", "id AS value"
    )


def test_new_table_is_empty_with_declared_schema(table):
    assert (
        table.read().schema == SCHEMA
        and table.read().isEmpty()
        and table.version() == 0
    )


def test_upsert_replaces_entire_row_with_latest_write(table):
    table.replace(rows(table, a=1, b=2))
    table.upsert(rows(table, b=3, c=4))
    table.upsert(rows(table, c=None))
    assert_same_rows(table.read(), [("a", 1), ("b", 3), ("c", None)])
    assert_same_rows(
        table.snapshot().changes_since(1),
        [("b", ("b", 2), ("b", 3)), ("c", None, ("c", None))],
    )
    assert (table.get("b").value, table.get("absent")) == (3, None)


def test_lookup_handles_special_characters_in_keys(table):
    keys = ["${x}", "${env:HOME}", "", "it's", "back\\slash\\"]
    table.replace(
        make_df(table.spark, SCHEMA, [(key, i) for i, key in enumerate(keys)])
    )
    assert [table.get(key).value for key in keys] == list(range(len(keys)))
    assert list(table.spark.sql(f"SELECT {quoted_list(keys)}").first()) == keys


def test_writer_removes_only_its_own_obsolete_folders_after_grace_period(
    table, tmp_path
):
    KeyedTable(table.spark, table.path, SCHEMA).replace(rows(table, a=1))
    old_version_df = table.replace(rows(table, a=2))
    table.replace(rows(table, a=3))
    assert_same_rows(old_version_df, [("a", 2)])
    table.retention.grace_seconds = 0
    table.replace(rows(table, a=4))
    assert {path.name for path in tmp_path.iterdir()} == {"full=1", "full=3", "full=4"}


def test_deleted_key_is_absent_until_reinserted(table):
    table.replace(rows(table, a=1, b=2))
    table.upsert(rows(table, a=0, c=3), delete_if="value = 0")
    assert_same_rows(table.read(), [("b", 2), ("c", 3)])
    table.upsert(rows(table, a=5))
    assert_same_rows(table.read(), [("a", 5), ("b", 2), ("c", 3)])


def test_failed_write_is_not_committed_and_does_not_block_next_write(table):
    table.replace(rows(table, a=1))
    failing_df = table.spark.range(4).selectExpr(
        "string(id) AS id", "IF(id = 3, raise_error('stop'), id) AS value"
    )
    with pytest.raises(Exception, match="stop"):
        table.replace(failing_df)
    assert table.version() == 1
    table.upsert(rows(table, b=2))
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])


def test_compaction_preserves_rows_and_makes_old_folders_obsolete(table):
    table.max_deltas = 4
    for i in range(11):
        table.upsert(rows(table, **{f"k{i % 3}": i}))
    assert_same_rows(table.read(), [("k0", 9), ("k1", 10), ("k2", 8)])
    in_use = {path.rsplit("/", 2)[1] for path in table.read().inputFiles()}
    obsolete = {path.rsplit("/", 1)[1] for path in table.obsolete_folders()}
    assert len(in_use) <= 5 and len(obsolete) >= 8 and not in_use & obsolete


@pytest.mark.parametrize(
    ("columns", "problem"),
    [
        (["*", "1 AS extra"], "unknown field extra"),
        (["id"], "missing field value"),
        (["id", "id AS value"], "is string"),
    ],
)
def test_upsert_rejects_schema_mismatch(table, columns, problem):
    with pytest.raises(SchemaError, match=problem):
        table.upsert(rows(table, a=1).selectExpr(*columns))


def test_compaction_merges_small_deltas_and_rewrites_base_only_at_size_threshold(
    table, tmp_path
):
    table.max_deltas, table.retention.grace_seconds = 3, 0
    table.replace(make_bulk_df(table, 0, 20_000).union(rows(table, doomed=-1)))
    table.upsert(make_bulk_df(table, 20_000, 22_000))
    full_write, medium_delta = table.snapshot().writes
    table.delete(rows(table, doomed=-1))
    for i in range(7):
        table.upsert(rows(table, **{f"k{i % 2}": -i - 1}), notes={"last": i})
        assert (
            table.snapshot().writes[:2] == [full_write, medium_delta]
            and len(list(tmp_path.iterdir())) <= 4
        )
    assert_same_rows(table.read().filter("value < 0"), [("k0", -7), ("k1", -6)])

    table.upsert(make_bulk_df(table, 22_000, 26_000))
    version = table.version()
    table.upsert(rows(table, k0=-8))
    snapshot = table.snapshot()
    assert (
        len(snapshot.writes) == 2
        and snapshot.notes == {"last": 6}
        and snapshot.read().count() == 26_002
    )
    assert_same_rows(snapshot.changes_since(version), [("k0", ("k0", -7), ("k0", -8))])
    assert snapshot.changes_since(full_write.version) is None


def test_write_amplification_is_bounded_over_a_year_of_cycles():
    delta_sizes, rows_rewritten = [], 0
    for _ in range(500_000):
        if len(delta_sizes) >= 16:
            n_deltas = count_deltas_to_compact(delta_sizes)
            delta_sizes[-n_deltas:] = [sum(delta_sizes[-n_deltas:])]
            rows_rewritten += delta_sizes[-1]
        delta_sizes.append(1)
    assert len(delta_sizes) <= 16 and rows_rewritten < 12 * sum(delta_sizes)


def test_empty_upsert_writes_only_metadata(table, tmp_path):
    assert table.upsert(rows(table)).isEmpty() and not list(tmp_path.iterdir())
    table.upsert(rows(table), notes={"a": 1})
    table.upsert(rows(table, x=1), notes={"b": 2})
    previous_snapshot = table.snapshot()
    table.annotate({"a": 3})
    assert (previous_snapshot.notes, table.snapshot().notes) == (
        {"a": 1, "b": 2},
        {"a": 3, "b": 2},
    )
    assert_same_rows(table.read(), [("x", 1)])


def test_reads_folders_written_directly_by_spark(table):
    rows(table, a=1, b=2).write.parquet(f"{table.path}/full=1")
    rows(table, b=3).write.parquet(f"{table.path}/delta=2")
    table.upsert(rows(table, c=4))
    assert_same_rows(table.read(), [("a", 1), ("b", 3), ("c", 4)])


def test_lookups_skip_most_row_groups(spark, cluster_like, tmp_path):
    writer = KeyedTable(cluster_like, str(tmp_path), SCHEMA)
    writer.layout = replace(writer.layout, row_group_bytes=16 << 10)
    writer.replace(make_bulk_df(writer, 0, 400_000))
    ids_per_file = [
        pq.read_table(path)["id"].to_pylist()
        for path in sorted(tmp_path.glob("*/*.parquet"))
    ]
    assert len(ids_per_file) > 1 and sum(ids_per_file, []) == sorted(
        sum(ids_per_file, [])
    )

    table = KeyedTable(spark, str(tmp_path), SCHEMA)
    table.upsert(make_bulk_df(table, 399_999, 400_001))
    for n_keys in (1, 150):
        result_df = table.read(
            among=make_bulk_df(table, 400_001 - n_keys, 400_001).select("id")
        )
        assert (
            count_scanned_rows(result_df) <= 500 * n_keys
            and result_df.count() == n_keys
        )


def test_get_changed_rows_returns_only_new_or_modified_rows(spark):
    schema = "id string, score double, items array<string>, counts map<string, int>"
    nan = float("nan")
    stored = [
        ("same", nan, ["a", None], {"k": 1}),
        ("nulls", None, None, None),
        ("order", 1.0, ["a", "b"], None),
    ]
    stored += [("emptied", 1.0, None, None), ("map", 1.0, [], {"k": 1})]
    incoming = [
        *stored[:2],
        ("order", 1.0, ["b", "a"], None),
        ("emptied", 1.0, [], None),
        ("map", 1.0, [], {"k": 2}),
    ]
    changed_df = get_changed_rows(
        make_df(spark, schema, [*incoming, ("new",)]), make_df(spark, schema, stored)
    )
    assert_same_rows(changed_df.select("id"), zip(["order", "emptied", "map", "new"]))
