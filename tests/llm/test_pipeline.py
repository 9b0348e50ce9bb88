"""Tests that each corpus pipeline stage transforms the output of the previous stage."""

import itertools
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from docviews.llm.jobs import SURROGATE_KEY_ENV_VAR
from docviews.storage import stage
from tests.llm.corpus import documents, make_docs_from_texts, make_edge_case_rows
from tests.support.compare import assert_same_rows

STAGES_BY_NAME = dict(corpus_pipeline.STAGES)


def test_pipeline_filters_deduplicates_pseudonymises_mixes_and_packs(
    spark, tmp_path, library_ids, monkeypatch
):
    monkeypatch.setenv(SURROGATE_KEY_ENV_VAR, "made up for the test")
    rows = [*make_edge_case_rows(), (50, "天気がいい", None, "s0", 5)]
    docs = stage(documents(spark, rows), f"{tmp_path}/documents.parquet")
    results = []
    for stage_fn in STAGES_BY_NAME.values():
        docs = stage(stage_fn(spark, docs, str(tmp_path)))
        results.append(docs.collect())
    filtered, deduplicated, pseudonymised, mixed, chunks = results

    assert all(
        list(result[0].asDict()) == corpus_pipeline.DOCUMENT_COLUMNS
        for result in results[:-1]
    )
    dropped_ids = [
        Counter(r[0] for r in before) - Counter(r[0] for r in after)
        for before, after in itertools.pairwise([rows, *results[:3]])
    ]
    assert dropped_ids == [
        Counter([31, 32, 33, 34, 50, None]),
        Counter([0, 0, 0, 30]),
        Counter(),
    ]
    assert all(row.lang for row in filtered)
    (changed_row,) = set(pseudonymised) - set(deduplicated)
    assert (
        changed_row.doc_id == -38
        and "ann.lee" not in changed_row.text
        and changed_row.n_chars == len(changed_row.text)
    )
    assert set(mixed) <= set(pseudonymised) and max(Counter(mixed).values()) == 2

    packed_token_counts = Counter()
    expected_token_counts = Counter()
    for chunk in chunks:
        packed_token_counts[chunk.doc_id] += chunk.length
    for row in mixed:
        expected_token_counts[row.doc_id] += len(library_ids(row.text)) + 1
    assert packed_token_counts == expected_token_counts

    corpus_pipeline.main(
        ["--data", str(tmp_path), "--to", f"{tmp_path}/sequences", "--sequences"]
    )
    sequences = dict(
        spark.read.parquet(f"{tmp_path}/sequences")
        .select("sequence_id", "ids")
        .collect()
    )
    assert all(
        zlib.crc32(sequences[c.sequence_id][4 * c.offset :][: 4 * c.length])
        == c.ids_crc32
        for c in chunks
    )


@pytest.mark.parametrize("name", STAGES_BY_NAME)
def test_each_stage_returns_no_rows_for_empty_input(spark, empty, name):
    assert STAGES_BY_NAME[name](spark, empty, "").isEmpty()


def run_stage_on_edge_cases(spark, name):
    return STAGES_BY_NAME[name](spark, documents(spark, make_edge_case_rows()), "")


def test_language_stage_keeps_only_rows_with_letters(spark):
    expected = [
        (*row[:2], *row[3:])
        for row in make_edge_case_rows()
        if any(map(str.isalpha, row[1] or ""))
    ]
    assert_same_rows(
        run_stage_on_edge_cases(spark, "language_id").drop("lang"), expected
    )


def test_dedup_stage_keeps_one_row_per_duplicate_group_including_blank_texts(spark):
    expected = {
        row for row in make_edge_case_rows() if row[0] not in (30, 32, 33) and any(row)
    }
    assert_same_rows(run_stage_on_edge_cases(spark, "near_dedup"), expected)


def test_pii_stage_changes_only_row_containing_address(spark):
    rows = run_stage_on_edge_cases(spark, "pii").collect()
    assert_same_rows(
        [row for row in rows if row[0] != -38],
        [row for row in make_edge_case_rows() if row[0] != -38],
    )
    assert [
        ("ann.lee" in row.text, row.n_chars - len(row.text))
        for row in rows
        if row[0] == -38
    ] == [(False, 0)]


def test_mixing_stage_samples_small_sources_twice_and_large_source_at_least_once(spark):
    output_counts = Counter(
        map(tuple, run_stage_on_edge_cases(spark, "mixing").collect())
    )
    input_counts = Counter(make_edge_case_rows())
    non_blank_rows = {row for row in input_counts if (row[1] or "").split()}
    assert output_counts.keys() <= input_counts.keys() and all(
        output_counts[row] <= 2 * input_counts[row] for row in input_counts
    )
    assert all(
        output_counts[row] >= (1 if row[3] == "s3" else 2) * input_counts[row]
        for row in non_blank_rows
    )


def test_packing_stage_preserves_all_tokens_of_edge_case_rows(spark, library_ids):
    token_counts = [
        (row[0], len(library_ids(row[1])) + 1) for row in make_edge_case_rows()
    ]
    expected = [
        (id_, start, min(size - start, 1024), size)
        for id_, size in token_counts
        for start in range(0, size, 1024)
    ]
    assert_same_rows(
        run_stage_on_edge_cases(spark, "packing").select(
            "doc_id", "start", "length", "doc_tokens"
        ),
        expected,
    )


def test_cli_exits_when_secret_key_is_missing(monkeypatch, capsys):
    monkeypatch.delenv(SURROGATE_KEY_ENV_VAR, raising=False)
    with pytest.raises(SystemExit):
        corpus_pipeline.main(["--data", "unread", "--to", "unwritten"])
    assert SURROGATE_KEY_ENV_VAR in capsys.readouterr().err


def test_language_stage_without_labels_drops_only_texts_with_no_letters(spark):
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, make_docs_from_texts(spark, ["words", "123", None]), ""
    )
    assert [row.text for row in filtered_df.collect()] == ["words"]
