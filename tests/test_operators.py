"""Tests comparing generic operators with brute-force results on multi-partition and skewed data."""

import itertools
import random
from datetime import timedelta
from fractions import Fraction

import pytest
from pyspark.sql.types import StructType
from docviews.operators.intervals import merge_intervals
from docviews.operators.nesting import collect_children, explode_list
from docviews.operators.ordering import (
    add_preceding_max,
    nulls_last_keys,
    add_group_row_numbers,
    add_row_numbers,
)
from docviews.operators.profile import frequent_values
from docviews.operators.similarity import (
    generate_candidate_pairs,
    encode_sets_by_frequency,
    find_similar_sets,
)
from docviews.operators.skew import lookup
from docviews.operators.validation import SchemaError, enforce_schema, validate
from tests.support.compare import assert_same_rows
from tests.support.folders import day, make_df


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [
        row["count"]
        for row in df.selectExpr("*", "spark_partition_id() AS p")
        .groupBy("p")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_row_numbers_are_contiguous_across_range_partitions(cluster_like):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, "", " a", "Z", "a", "a", "a", "я", "￿", "😀"]), n)
        for n in range(500)
    ]
    numbered_df = add_row_numbers(
        make_df(cluster_like, "title string, id int", rows),
        [*nulls_last_keys("title"), "id"],
    )
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or "", row[1]))
    assert_same_rows(
        numbered_df, [(*row, seq) for seq, row in enumerate(sorted_rows, 1)]
    )
    assert max_partition_fraction(numbered_df) < 0.25


def test_skewed_group_is_numbered_across_multiple_partitions(cluster_like):
    groups = {"a": range(3), "hot": range(900), "x": range(1), "y": range(96)}
    df = make_df(
        cluster_like,
        "key string, n int",
        [(key, -n) for key, numbers in groups.items() for n in numbers],
    )
    numbered_df = add_group_row_numbers(df, ["key"], ["-n"], size="size")
    assert_same_rows(
        numbered_df,
        [
            (key, -n, n + 1, len(numbers))
            for key, numbers in groups.items()
            for n in numbers
        ],
    )
    assert max_partition_fraction(numbered_df) < 0.6


def test_hot_key_children_are_deduplicated_and_sorted(cluster_like):
    rows = [("hot", n % 700, f"r{n % 3}") for n in range(2000)] + [
        ("cold", None, None),
        ("cold", 5, "r"),
    ]
    children_df = make_df(cluster_like, "id string, n int, role string", rows)
    result_df = collect_children(
        children_df, ["id"], "numbers", "n", labels={"roles": "role"}
    )
    assert_same_rows(
        result_df, [("hot", list(range(700)), ["r0", "r1", "r2"]), ("cold", [5], ["r"])]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_distributes_duplicate_rows(
    cluster_like, how
):
    key_expr = (
        "CASE id % 4 WHEN 0 THEN 1 WHEN 1 THEN 2 WHEN 2 THEN NULL ELSE id END AS key"
    )
    df = cluster_like.range(0, 4000, 1, 20).selectExpr(key_expr)
    lookup_df = cluster_like.range(1, 4000, 3).selectExpr(
        "id AS key", "explode(array('a', 'b')) AS value"
    )
    joined_df = lookup(df, lookup_df, "key", how)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))
    assert max_partition_fraction(joined_df) < 0.35


def test_running_max_propagates_across_blocks(cluster_like):
    rng = random.Random(2)
    rows = [
        (group, step, step + rng.randint(-30, 30))
        for group in "ab"
        for step in rng.sample(range(-99, 99), 60)
    ]
    result_df = add_preceding_max(
        make_df(cluster_like, "g string, step bigint, v int", rows),
        "g",
        "step",
        "v",
        "m",
        block_size=7,
    )
    expected = [
        (*row, max((v for g, s, v in rows if g == row[0] and s < row[1]), default=None))
        for row in rows
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("block_gaps", [1, 6, 1440])
def test_intervals_merge_across_block_boundaries(cluster_like, block_gaps):
    rng = random.Random(3)
    second = timedelta(seconds=1)
    starts = [
        (key, day(1) + rng.randint(-900, 900) * second)
        for key in "aaabc"
        for _ in range(50)
    ]
    rows = [
        (key, start, start + rng.choice([0] * 12 + [10, 130]) * second, 2)
        for key, start in starts
    ]
    expected = []
    for key, start, end, count in sorted(rows):
        if (
            expected
            and expected[-1][0] == key
            and start - expected[-1][2] <= 10 * second
        ):
            expected[-1][2:] = max(end, expected[-1][2]), expected[-1][3] + count
        else:
            expected.append([key, start, end, count])
    intervals_df = make_df(
        cluster_like, "key string, first timestamp, last timestamp, n bigint", rows
    )
    assert_same_rows(
        merge_intervals(
            intervals_df, ["key"], "first", "last", "n", 10 * second, block_gaps
        ),
        expected,
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5)])
@pytest.mark.parametrize("min_size", [1, 5])
def test_similarity_join_matches_brute_force(cluster_like, threshold, min_size):
    rng = random.Random(4)
    sets = [{0, *rng.sample(range(16), rng.randint(0, 11))} for _ in range(150)]
    sets += [
        {
            0,
            *rng.sample(
                range(100, 100 + pool_size), pool_size * rng.randint(5, 9) // 10
            ),
        }
        for pool_size in (24, 40, 120) * 20
    ]
    df = make_df(
        cluster_like,
        "id int, member int",
        [(id_, m) for id_, members in enumerate(sets) for m in members],
    )
    expected = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in itertools.combinations(enumerate(sets), 2)
        if min(len(a), len(b)) >= min_size and len(a & b) >= threshold * len(a | b)
    ]
    assert_same_rows(find_similar_sets(df, threshold, min_size), expected)


def test_candidate_pair_count_is_bounded_with_high_frequency_members(spark):
    rng = random.Random(5)
    crews_df = make_df(
        spark,
        "id int, member int",
        [(n, m) for n in range(10_000) for m in rng.sample(range(500), 6)],
    )
    # A self-join on individual members would produce over a million candidate pairs.
    assert (
        generate_candidate_pairs(
            encode_sets_by_frequency(crews_df, 5), Fraction(1, 2), 5
        ).count()
        < 40_000
    )


def test_large_array_is_fully_exploded_across_partitions(cluster_like, monkeypatch):
    monkeypatch.setattr("docviews.operators.nesting.SLICE_SIZE", 10)
    rows = [(1, [*range(204), None]), (2, [5] * 10), (3, []), (4, None)]
    exploded_df = explode_list(
        make_df(cluster_like, "id int, items array<int>", rows),
        "items",
        "item",
        "id AS owner",
    )
    assert_same_rows(
        exploded_df, [(id_, item) for id_, items in rows for item in items or []]
    )
    assert (
        exploded_df.filter("owner = 1")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 3
    )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(cluster_like):
    value_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 450 = 1 THEN 'warm' WHEN id % 9 != 2 THEN string(id) END AS v"
    df = cluster_like.range(450_000).selectExpr(value_expr)
    estimated_counts = {
        row.id: row.n_rows for row in frequent_values(df, ["v"]).collect()
    }
    assert estimated_counts == pytest.approx({"hot": 150_000, "warm": 1000}, abs=400)


def test_validation_reports_all_errors_and_treats_null_conditions_as_valid(spark):
    df = make_df(spark, "n int", [(-1,), (2,), (None,)])
    validated_df = validate(df, {"odd": "n % 2 != 0", "negative": "n < 0"})
    assert_same_rows(validated_df, [(-1, ["negative", "odd"]), (2, []), (None, [])])
    assert validate(df, {}).filter("size(errors) = 0").count() == 3


def test_enforce_schema_rejects_unknown_nested_fields(spark):
    df = make_df(spark, "actors array<struct<id: string, age: int>>", [])
    with pytest.raises(SchemaError, match="unknown field actors.age"):
        enforce_schema(df, StructType.fromDDL("actors array<struct<id: string>>"))
