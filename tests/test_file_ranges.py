"""Tests that lookups prune files by key range and return the same rows as a full scan."""

import random

import pytest

from docviews import KeyedTable
from docviews.catalog.schemas import TEXT, WHOLE_NUMBER, struct_of
from docviews.operators.sizing import MAX_PUSHED_KEYS
from docviews.sinks.file_ranges import filter_matching_ranges
from tests.conftest import PLAN_CONFIGS
from tests.support.compare import assert_same_rows, count_scanned_rows
from tests.support.folders import make_df

SCHEMA = struct_of(id=TEXT, value=WHOLE_NUMBER)
N_ROWS, N_FILES = 80_000, 40


def make_ordered_df(spark, start, end, step=1, value="id"):
    return spark.range(start, end, step).selectExpr(
        "lpad(id, 6, '0') || md5(string(id)) AS id", f"{value} AS value"
    )


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    """Build a table from a multi-file base, a multi-file delta that negates every second value, and then a delete."""
    session = spark.newSession()
    path = str(tmp_path_factory.mktemp("ranged") / "a table")
    for key, value in {
        **PLAN_CONFIGS["large"],
        "spark.sql.shuffle.partitions": N_FILES,
    }.items():
        session.conf.set(key, value)
    writer = KeyedTable(session, path, SCHEMA)
    writer.replace(make_ordered_df(session, 0, N_ROWS))
    writer.upsert(make_ordered_df(session, 0, N_ROWS + 2, 2, value="-id"))
    table = KeyedTable(spark, path, SCHEMA)
    table.delete(make_ordered_df(spark, 5002, 5004))
    return table


def test_range_filter_matches_brute_force(spark):
    rng = random.Random(0)
    ranges = [
        (n, low, low + rng.randrange(4))
        for n, low in enumerate(rng.choices(range(200), k=300))
    ]
    values = rng.choices(range(200), k=40)
    ranges_df = make_df(
        spark, "n long, low long, high long", [*ranges, ranges[0], (-1, None, 500)]
    )
    actual = filter_matching_ranges(
        ranges_df, make_df(spark, "key long", zip([*values, None]))
    )
    assert_same_rows(
        actual,
        [row for row in ranges if any(row[1] <= value <= row[2] for value in values)],
    )


@pytest.mark.parametrize("n_keys", [0, 1, 3 * MAX_PUSHED_KEYS])
def test_lookup_prunes_files_for_any_key_count(spark, table, n_keys):
    actual = table.read(among=make_ordered_df(spark, 5000, 5000 + n_keys).select("id"))
    expected = [
        n if n % 2 else -n for n in range(5000, 5000 + n_keys) if n not in (5002, 5003)
    ]
    assert_same_rows(actual.select("value"), zip(expected))
    assert (
        len(actual.inputFiles()) <= 7 and len(table.read().inputFiles()) > 2 * N_FILES
    )
    assert count_scanned_rows(actual) <= N_ROWS / 5


def test_lookup_handles_keys_across_files_and_out_of_range(spark, table):
    expected = make_ordered_df(spark, 0, N_ROWS + 1, 1000, value="-id")
    assert_same_rows(
        table.read(among=make_ordered_df(spark, 0, 2 * N_ROWS, 1000).select("id")),
        expected,
    )
    last_row = expected.tail(1)[0]
    assert table.get(last_row.id) == last_row and table.get("absent") is None
