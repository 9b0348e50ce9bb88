"""Tests for source mixing against a pure-Python reference that uses a per-source sort and cumulative sum."""

from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from docviews.llm import jobs
from docviews.llm.jobs_sql import SOURCE_TARGETS
from docviews.llm.mixing import cyclic_weights, plan_mix, prose_weight, word_count
from tests.llm.corpus import (
    collect_column,
    documents,
    make_docs_from_texts,
    make_edge_case_rows,
)
from tests.support.compare import assert_same_rows
from tests.support.folders import make_df


def make_weights_df(spark, **weights):
    return make_df(spark, "source string, weight double", weights.items())


def test_allocates_full_epochs_then_fills_remainder_in_key_order(odd):
    mix = jobs.build_training_mix(odd)
    report = mix.report().collect()
    rows = odd.select("doc_id", "source", word_count(), mix.key).collect()
    sizes = defaultdict(Counter)
    for _, source, size, key in rows:
        sizes[source][key] += size
    copies = {}
    for source, target in {row.source: row.target for row in report}.items():
        epochs, remaining = divmod(target, sizes[source].total() or 1)
        has_partial_epoch = remaining > 0
        for key, size in sorted(sizes[source].items()):
            copies[source, key] = epochs + (has_partial_epoch and size / 2 <= remaining)
            remaining -= size
    expected = [(id_, size, copies[source, key]) for id_, source, size, key in rows]
    assert len(report) == len(make_edge_case_rows())
    assert_same_rows([(row.doc_id, row.size, row.copies) for row in report], expected)

    mixed_df = mix.documents()
    assert mixed_df.columns == odd.columns
    assert_same_rows(
        mixed_df.select("doc_id"),
        [(id_,) for id_, _, n_copies in expected for _ in range(int(n_copies))],
    )


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    sizes = {"a": 10, "b": 40, "c": 150, "unweighted": 200}
    docs = documents(
        spark,
        [
            (n, "x", None, source, size)
            for n, (source, size) in enumerate(sizes.items())
        ],
    )
    weights_df = make_weights_df(spark, a=5, b=2, c=1, absent=9)
    for share, targets in [
        (0.75, [20, 80, 200, 0]),
        (0.04, [10, 4, 2, 0]),
        (9, [20, 80, 300, 0]),
    ]:
        report_df = plan_mix(
            docs, weights_df, F.col("n_chars"), F.lit(None), budget_share=share
        ).report()
        assert collect_column(report_df, "target") == pytest.approx(targets)


def test_sampling_follows_quality_weights_and_is_partition_independent(
    spark, cluster_like
):
    def sample_doc_ids(session, n_partitions):
        docs = session.range(0, 20_000, 1, n_partitions).selectExpr(
            "id AS doc_id", "'x' AS text", "'a' AS source"
        )
        mix = plan_mix(
            docs,
            make_weights_df(session, a=1),
            F.lit(1),
            F.expr("1 + doc_id % 2 * 3"),
            budget_share=0.05,
        )
        return {row.doc_id for row in mix.documents().collect()}

    sampled_ids = sample_doc_ids(spark, 3)
    assert len(sampled_ids) == 1000 and sum(
        id_ % 2 for id_ in sampled_ids
    ) == pytest.approx(795, abs=45)
    assert sample_doc_ids(cluster_like, 11) == sampled_ids


def test_cyclic_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark, [(0, "", None, source) for source in (None, "b", "B", "", "é")]
    )
    assert_same_rows(
        cyclic_weights(docs, (5, 2, 1)),
        [("", 5), ("B", 2), ("b", 1), ("é", 5), (None, 2)],
    )


def test_prose_weight_penalises_symbols(spark):
    docs = make_docs_from_texts(
        spark, ["Plain words, and more.", None, "abcdefgh #", "$$$ ###"]
    )
    assert collect_column(
        docs.withColumn("weight", prose_weight()), "weight"
    ) == pytest.approx([1, 1, 0.5, 0.0026], abs=1e-4)


def test_empty_input_returns_no_rows(empty):
    assert jobs.build_training_mix(empty).report().isEmpty()


def test_job_targets_match_sql_and_are_met_within_tolerance(spark, data_dir):
    report = jobs.mix_sources(spark, data_dir).toArrow()
    conn = duckdb.connect()
    conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    expected = conn.sql(SOURCE_TARGETS).to_arrow_table()
    assert_same_rows(report.select(expected.column_names), expected)
    source_stats = (
        report.to_pandas()
        .groupby("source")
        .agg({"taken": "sum", "target": "max", "size": "max"})
    )
    assert (
        abs(source_stats["taken"] - source_stats["target"]) <= source_stats["size"] / 2
    ).all()
    assert set(report["copies"].to_pylist()) == {0, 1, 2}
