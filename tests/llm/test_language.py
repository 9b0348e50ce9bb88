"""Tests for language identification: Viterbi decoding against the reference recurrence, spans and held-out accuracy."""

import itertools
import math
import random
import re
import tracemalloc
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from docviews.llm import jobs
from docviews.llm.language import (
    NGRAM_HASH_BITS,
    fit_language_identifier,
    predict_languages,
    filter_by_language,
)
from docviews.llm.scripts import WordSplitter, script_ranges
from docviews.llm.viterbi import best_spans
from tests.llm.corpus import (
    collect_column,
    documents,
    reference_hash,
    make_docs_from_texts,
    make_edge_case_rows,
    generate_text,
)
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def identifier(odd):
    return fit_language_identifier(odd)


@pytest.mark.parametrize("penalty", [0, 3, 12, 1000])
@pytest.mark.parametrize("window", [1, 7, 1024])
def test_decoded_path_score_matches_viterbi_recurrence(penalty, window):
    rng = np.random.default_rng(penalty)
    for n_labels, n_steps in [(1, 5), (3, 1), (2, 2), (4, 200)]:
        scores = rng.integers(-9, 1, (n_labels, n_steps))
        best_scores = scores[:, 0]
        for step_scores in scores.T[1:]:
            best_scores = (
                np.maximum(best_scores, best_scores.max() - penalty) + step_scores
            )
        span_starts, labels = best_spans(scores, penalty, window)
        path = np.repeat(labels, np.diff([*span_starts, n_steps]))
        assert (
            scores[path, range(n_steps)].sum() - penalty * (len(labels) - 1)
            == best_scores.max()
        )


def test_words_split_on_script_change_and_keep_combining_marks():
    text = "́İt's abcабв café 12 हिन्दी 😀x"
    words = WordSplitter(script_ranges())(pa.array(["", text]))
    actual = [
        text[start : start + size] for start, size in zip(words.starts, words.sizes)
    ]
    assert actual == [
        "İt",
        "s",
        "abc",
        "абв",
        "café",
        "हिन्दी",
        "x",
    ] and words.bounds.tolist() == [0, 0, 7]


def test_spans_follow_passages_and_ignore_isolated_same_script_word(spark, identifier):
    parts = [
        f"{generate_text('en', 20)} häufig {generate_text('en', 20, 1)}",
        generate_text("de", 25),
        "дети",
        generate_text("en", 10, 2),
    ]
    text = "😀 " + ". ".join(parts)
    prediction = predict_languages(
        make_docs_from_texts(spark, [text]), identifier
    ).first()
    assert [(text[start:stop], lang) for start, stop, lang in prediction.spans] == list(
        zip(parts, "en de ru en".split())
    )
    english_fraction = sum(map(str.isalpha, parts[0] + parts[3])) / sum(
        map(str.isalpha, text)
    )
    assert (prediction.lang, prediction.score) == (
        "en",
        pytest.approx(english_fraction, abs=0.01),
    )


def test_predictions_match_brute_force_reference(spark):
    training = {lang: generate_text(lang, 300) for lang in ("de", "en")}

    def hash_ngrams(word):
        padded = [ord(letter) for letter in f" {word} "]
        ngrams = (
            padded[start : start + n]
            for n in range(1, 5)
            for start in range(len(padded) - n + 1)
        )
        return [reference_hash(1, *ngram) >> 64 - NGRAM_HASH_BITS for ngram in ngrams]

    ngram_counts = [
        Counter(ngram for word in text.split() for ngram in hash_ngrams(word))
        for text in training.values()
    ]

    def predict_brute_force(text):
        words = list(re.finditer(r"\w+", text))
        word_scores = []
        for word in words:
            probs = [
                [
                    counts[ngram] / counts.total() + 0.01 / 2**NGRAM_HASH_BITS
                    for ngram in hash_ngrams(word[0])
                ]
                for counts in ngram_counts
            ]
            log_likelihoods = np.log(probs).sum(axis=1) / 4
            word_scores.append(np.maximum(log_likelihoods - log_likelihoods.max(), -6))

        def score_path(path):
            return sum(
                row[label] for row, label in zip(word_scores, path)
            ) - 12 * np.count_nonzero(np.diff(path))

        best, runner_up, *_ = sorted(
            itertools.product((0, 1), repeat=len(words)), key=score_path, reverse=True
        )
        letter_counts = np.zeros(2)
        weighted_counts = np.zeros(2)
        spans = []
        for label, span in itertools.groupby(range(len(words)), best.__getitem__):
            span = list(span)
            size = sum(len(words[n][0]) for n in span)
            odds = np.exp(sum(word_scores[n] for n in span))
            letter_counts[label], weighted_counts = (
                letter_counts[label] + size,
                weighted_counts + size * odds / odds.sum(),
            )
            spans.append(
                (words[span[0]].start(), words[span[-1]].end(), list(training)[label])
            )
        score = pytest.approx(
            weighted_counts[letter_counts.argmax()] / letter_counts.sum(), abs=0.01
        )
        return (
            (list(training)[letter_counts.argmax()], score, spans)
            if score_path(best) > score_path(runner_up) + 0.1
            else None
        )

    texts = [
        f"{generate_text('en', n % 6, n)}, {generate_text('de', 7 - n % 6, n)} in"
        for n in range(24)
    ]
    predictions = predict_languages(
        make_docs_from_texts(spark, texts),
        fit_language_identifier(
            documents(spark, [(0, t, k) for k, t in training.items()])
        ),
    )
    pairs = [
        (row[1:], expected)
        for row in predictions.collect()
        if (expected := predict_brute_force(texts[row.doc_id]))
    ]
    assert len(pairs) > 15 and [pair for pair in pairs if pair[0] != pair[1]] == []


def test_letter_count_ties_are_broken_alphabetically(spark, identifier):
    docs = make_docs_from_texts(
        spark, ["погода острове weather island", "weather island погода острове"]
    )
    assert collect_column(predict_languages(docs, identifier), "lang") == ["en", "en"]


@pytest.mark.parametrize("cells", [3, 60, 900])
def test_predictions_are_independent_of_window_size(identifier, monkeypatch, cells):
    rng = random.Random(0)
    passages = [
        *(
            generate_text(rng.choice(["en", "de", "ru"]), n % 9 + 1, n)
            for n in range(60)
        ),
        "天気",
        "1, 2, " * 9,
    ]
    texts = pa.array(
        ["", "1 " * 500, *(" ".join(rng.choices(passages, k=n)) for n in range(1, 25))]
    )
    expected = identifier._labeller()(texts)
    monkeypatch.setattr("docviews.llm.language.WINDOW_CELLS", cells)
    monkeypatch.setattr("docviews.llm.language.GRAM_PORTION", cells)
    assert identifier._labeller()(texts) == expected


def test_peak_memory_is_under_500_mb_for_25_mb_text_and_20_languages(identifier):
    lang_indices = [n % 2 for n in range(20)]
    large_identifier = replace(
        identifier,
        languages=[*map(str, range(20))],
        writes=identifier.writes[lang_indices],
    )
    passage = f"{generate_text('en', 3000)} {generate_text('de', 1000)} "
    n_passages = math.ceil(25e6 / len(passage))
    texts = pa.array([passage * n_passages])
    tracemalloc.start()
    prediction = (
        replace(large_identifier, gram_scores=identifier.gram_scores[lang_indices])
        ._labeller()(texts)[0]
        .as_py()
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (prediction["lang"], len(prediction["spans"])) == (
        "1",
        2 * n_passages,
    ) and peak_bytes < 500e6


def test_unseen_script_scores_zero_and_is_filtered_out(spark, identifier):
    docs = make_docs_from_texts(
        spark, ["天気がいい", f"天気 {generate_text('de', 30)}", "совсем другие слова"]
    )
    assert collect_column(
        predict_languages(docs, identifier), "score"
    ) == pytest.approx([0, 1, 1], abs=0.02)
    assert collect_column(filter_by_language(docs, identifier), "lang") == ["de", "ru"]
    assert collect_column(
        filter_by_language(docs, identifier, languages=["ru"]), "lang"
    ) == ["ru"]


def test_every_edge_case_row_gets_a_prediction(odd, identifier):
    def get_expected_lang(text, lang):
        return lang or "en" if any(map(str.isalpha, text or "")) else "und"

    predictions = predict_languages(
        odd.filter("doc_id IS DISTINCT FROM 35"), identifier
    ).filter("score BETWEEN 0 AND 1")
    expected = [
        (id_, get_expected_lang(text, lang))
        for id_, text, lang, *_ in make_edge_case_rows()
        if id_ != 35
    ]
    assert_same_rows(predictions.select("doc_id", "lang"), expected)
    assert filter_by_language(odd, identifier).columns == odd.columns


def test_empty_training_set_predicts_undetermined(spark, empty):
    empty_identifier = fit_language_identifier(empty)
    assert_same_rows(
        predict_languages(make_docs_from_texts(spark, ["words"]), empty_identifier),
        [(0, "und", 0.0, [])],
    )
    assert predict_languages(empty, empty_identifier).isEmpty()


def test_job_is_accurate_on_held_out_fold(spark, data_dir):
    held_out_df = (
        jobs.identify_languages(spark, data_dir)
        .join(jobs.read_table(spark, data_dir), "doc_id")
        .filter("held_out")
    )
    assert held_out_df.selectExpr("avg(int(lang_pred = lang))").first()[0] >= 0.98
