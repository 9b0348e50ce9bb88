"""Token counts match the tokenizer library, and cached texts are not tokenized again."""

import os

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docviews.llm import jobs
from docviews.llm.token_counts import CountCache, count_tokens
from docviews.llm.tokenizer import TokenizerFile
from tests.llm.corpus import collect_column, make_docs_from_texts, make_edge_case_rows
from tests.support.compare import assert_same_rows
from tests.support.shuffles import measure_shuffle_bytes

FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0 ᠎   　",
    " ",
    " ",
    " ",
    *"aaZ9é.,'語😀",
    "'s",
    "'ll",
]


@pytest.fixture(scope="module")
def tokenizer():
    return TokenizerFile.load(jobs.TOKENIZER_FILE)


@pytest.mark.parametrize("memo_bytes", [0, 1 << 20])
def test_per_word_encoding_matches_full_text_encoding(
    tokenizer, library_ids, monkeypatch, memo_bytes
):
    monkeypatch.setattr("docviews.llm.tokenizer.MEMO_BYTES", memo_bytes)
    encode = tokenizer.encoder()

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"]), max_size=25).map(
                "".join
            ),
            min_size=1,
        )
    )
    def assert_matches_library(texts):
        assert encode(pa.array(["skipped", *texts])[1:]).to_pylist() == list(
            map(library_ids, texts)
        )

    assert_matches_library()


def test_edge_case_token_counts_match_library(odd, tokenizer, library_ids, tmp_path):
    expected = [
        (id_, len((text or "").encode()), len(library_ids(text)))
        for id_, text, *_ in make_edge_case_rows()
    ]
    assert_same_rows(count_tokens(odd, tokenizer, str(tmp_path)), expected)


def test_cache_appends_only_distinct_misses_and_tolerates_duplicate_entries(
    spark, tokenizer, tmp_path
):
    cache = CountCache(spark, str(tmp_path), tokenizer)
    count_tokens(
        make_docs_from_texts(spark, ["a b", "a b", None, ""]), tokenizer, str(tmp_path)
    )
    assert cache.read().count() == 2
    cache.append(cache.read())
    counts_df = count_tokens(
        make_docs_from_texts(spark, ["a b", "c d e", "c d e"]), tokenizer, str(tmp_path)
    )
    assert (
        collect_column(counts_df, "n_tokens") == [2, 3, 3] and cache.read().count() == 5
    )


def test_warm_cache_reduces_shuffle_bytes(cluster_like, data_dir, tokenizer, tmp_path):
    docs_df = jobs.read_table(cluster_like, data_dir)
    edited_df = docs_df.withColumn(
        "text", F.expr("IF(doc_id % 100 = 1, text || ' again', text)")
    )
    actual, expected = [], []

    def measure(df, cache_dir, results):
        return measure_shuffle_bytes(
            cluster_like,
            lambda: results.extend(count_tokens(df, tokenizer, cache_dir).collect()),
        )

    measure(docs_df, f"{tmp_path}/warm", [])
    assert measure(edited_df, f"{tmp_path}/warm", actual) < 0.4 * measure(
        edited_df, f"{tmp_path}/cold", expected
    )
    assert_same_rows(actual, expected)


def test_texts_equal_after_normalization_share_a_cache_entry(
    spark, tokenizer, tmp_path
):
    counts_df = count_tokens(
        make_docs_from_texts(spark, ["a b", "  a b "]),
        tokenizer,
        str(tmp_path),
        normalise=F.trim,
    )
    assert_same_rows(counts_df, [(0, 3, 2), (1, 6, 2)])
    assert CountCache(spark, str(tmp_path), tokenizer).read().count() == 1


def test_shared_cache_isolates_counts_by_tokenizer(spark, tmp_path):
    model_dir = os.environ["TOKENIZER_DIR"]
    text = "Unbelievably  LOUD ёлки"
    word_tokens = tokenizers.Tokenizer.from_file(
        f"{model_dir}/word_bpe_49k.json"
    ).encode(text, add_special_tokens=False)
    piece_tokens = sentencepiece.SentencePieceProcessor(
        model_file=f"{model_dir}/piece_bpe_32k.model"
    ).encode(text)
    assert len(word_tokens) != len(piece_tokens)
    for file_name, tokens in {
        "word_bpe_49k.json": word_tokens,
        "piece_bpe_32k.model": piece_tokens,
    }.items():
        counts_df = count_tokens(
            make_docs_from_texts(spark, [text]),
            TokenizerFile.load(file_name),
            str(tmp_path),
        )
        assert collect_column(counts_df, "n_tokens") == [len(tokens)]


def test_empty_input_returns_no_rows(empty, tokenizer, tmp_path):
    assert count_tokens(empty, tokenizer, str(tmp_path)).isEmpty()


def test_job_counts_tokens_for_full_table(spark, data_dir, library_ids):
    rows = jobs.read_table(spark, data_dir).select("doc_id", "text").collect()
    expected_counts = [
        (id_, len(text.encode()), len(library_ids(text))) for id_, text in rows
    ]
    assert_same_rows(
        jobs.count_tokens(spark, data_dir),
        [(*row, row[-1] > 512) for row in expected_counts],
    )
