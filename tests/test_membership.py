"""Tests that key prefiltering preserves all rows, with no false negatives and few false positives."""

import pytest

from docviews.operators import membership
from docviews.operators.membership import prefilter_by_keys
from tests.support.compare import assert_same_rows
from tests.support.folders import make_df
from tests.support.shuffles import measure_shuffle_bytes


@pytest.mark.parametrize(
    ("max_words", "most_candidates"), [(1 << 21, 2300), (100, 9000), (10, 20_000)]
)
def test_no_false_negatives_regardless_of_filter_saturation(
    cluster_like, monkeypatch, max_words, most_candidates
):
    monkeypatch.setattr(membership, "MAX_WORDS", max_words)
    split_dfs = prefilter_by_keys(
        cluster_like.range(20_000), cluster_like.range(0, 20_000, 10)
    )
    candidate_ids, unmatched_ids = (df.toArrow()["id"].to_pylist() for df in split_dfs)
    assert sorted(candidate_ids + unmatched_ids) == list(range(20_000))
    assert (
        all(id_ % 10 for id_ in unmatched_ids) and len(candidate_ids) <= most_candidates
    )


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    matching_rows = [(None, "a", 1), (None, "a", 1), (1, None, None)]
    unmatched_rows = [(2, "b", 3)]
    df = make_df(
        spark, "hash int, word string, row int", matching_rows + unmatched_rows
    )
    candidates_df, unmatched_df = prefilter_by_keys(
        df, make_df(spark, "hash int, word string", [(None, "a"), (1, None), (1, None)])
    )
    assert candidates_df.columns == unmatched_df.columns == df.columns
    assert_same_rows(candidates_df, matching_rows)
    assert_same_rows(unmatched_df, unmatched_rows)


def test_empty_key_set_leaves_all_rows_unmatched_without_shuffle(cluster_like):
    candidates_df, unmatched_df = prefilter_by_keys(
        cluster_like.range(100), cluster_like.range(0)
    )
    assert candidates_df.isEmpty() and unmatched_df.count() == 100
    assert measure_shuffle_bytes(cluster_like, unmatched_df.collect) == 0


def test_rejects_key_type_mismatch(spark):
    with pytest.raises(TypeError):
        prefilter_by_keys(spark.range(3), spark.range(3).selectExpr("int(id) AS id"))
