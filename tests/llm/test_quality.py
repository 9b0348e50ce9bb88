"""Tests for the quality classifier's optimiser, feature extraction and held-out accuracy."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from docviews.llm import jobs
from docviews.llm.quality import (
    BYTE_CLASSES,
    FEATURE_BITS,
    predict_quality,
    dual_coordinate_descent,
    fit_quality_model,
    extract_binary_features,
)
from tests.llm.corpus import (
    collect_column,
    reference_hash,
    make_docs_from_texts,
    make_edge_case_rows,
    generate_text,
)
from tests.support.folders import make_df


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id bigint, label int", rows)


def plain_features(text):
    words = text.split()
    shapes = [
        sum(
            1 << n
            for n, byte_class in enumerate(BYTE_CLASSES)
            if set(byte_class) & set(word)
        )
        for word in words
    ]
    shapes = [
        1 << len(BYTE_CLASSES) if n and words[n - 1] == words[n] else shape
        for n, shape in enumerate(shapes)
    ]
    channels = [
        (1, [xxhash.xxh64_intdigest(word.encode()) for word in words], 2),
        (2, shapes, 3),
    ]
    return {
        reference_hash(channel, *tokens[start : start + n], 0) >> 64 - FEATURE_BITS
        for channel, tokens, max_ngram in channels
        for n in range(1, max_ngram + 1)
        for start in range(len(words) - n + 1)
    }


@pytest.mark.parametrize("portion", [1, 7, 1000])
def test_features_match_reference_for_any_chunk_size(monkeypatch, portion):
    monkeypatch.setattr("docviews.llm.quality.PORTION_WORDS", portion)
    texts = [generate_text("de", 40), "", "BUY buy buy <b>NOW</b> 99%", "one"]
    expected = [
        (n, feature)
        for n, text in enumerate(texts)
        for feature in sorted(plain_features(text))
    ]
    assert list(zip(*extract_binary_features(pa.array(texts)))) == expected


def test_log_count_ratios_and_scores_match_dense_reference(spark):
    texts = [
        (
            generate_text("en", 12, n)
            if n % 2
            else f"{generate_text('en', 4, n).upper()} !! click click"
        )
        for n in range(30)
    ]
    docs = make_docs_from_texts(spark, texts)
    feature_sets = list(map(plain_features, texts))
    model = fit_quality_model(
        docs, make_labels_df(spark, [(n, n % 2) for n in range(20)])
    )

    neg_counts, pos_counts = (
        Counter(
            feature for features in feature_sets[label:20:2] for feature in features
        )
        for label in (0, 1)
    )
    prior = 2 / (neg_counts.total() + pos_counts.total())
    ratios = {
        f: math.log(
            (pos_counts[f] / pos_counts.total() + prior)
            / (neg_counts[f] / neg_counts.total() + prior)
        )
        for f in neg_counts | pos_counts
    }
    assert {f: model.ratios[f] for f in np.flatnonzero(model.ratios)} == pytest.approx(
        ratios
    )

    dense = np.array(
        [
            [ratio * (feature in features) for feature, ratio in ratios.items()]
            for features in feature_sets
        ]
    )
    dense = np.column_stack(
        [dense / np.linalg.norm(dense, axis=1, keepdims=True), np.ones(30)]
    )
    signed_features = dense[:20] * np.tile([[-1], [1]], (10, 1))
    multipliers = np.zeros(20)
    for _ in range(5000):
        multipliers = np.clip(
            multipliers
            + 0.03 * (1 - signed_features @ (multipliers @ signed_features)),
            0,
            1,
        )
    expected = 1 / (1 + np.exp(-2 * dense @ (multipliers @ signed_features)))
    assert collect_column(predict_quality(docs, model), "score") == pytest.approx(
        expected, abs=0.02
    )


def test_coordinate_descent_minimises_hinge_objective():
    rng = np.random.default_rng(0)
    scales = rng.normal(size=12)
    examples = [rng.choice(12, 4, replace=False) for _ in range(80)]
    dense = np.array(
        [np.isin(np.arange(12), features) * scales for features in examples]
    )
    dense = np.column_stack(
        [dense / np.linalg.norm(dense, axis=1, keepdims=True), np.ones(80)]
    )
    labels = np.sign(dense @ rng.normal(size=13) + rng.normal(0, 0.3, 80))

    def objective(weights):
        return (
            weights @ weights / 2
            + 0.7 * np.maximum(1 - labels * (dense @ weights), 0).sum()
        )

    solution = np.append(
        *dual_coordinate_descent(
            examples, labels, scales, 0.7, tolerance=1e-7, max_epochs=5000
        )
    )
    assert all(
        objective(solution) <= objective(solution + rng.normal(0, 1e-3, 13))
        for _ in range(500)
    )


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["a b a b", "b", "", " \n", "b b LOUD!! é", "a"]
    text_indices, features = extract_binary_features(pa.array(texts))
    unbatched_features = [
        extract_binary_features(pa.array([text]))[1].tolist() for text in texts
    ]
    assert [
        features[text_indices == n].tolist() for n in range(len(texts))
    ] == unbatched_features
    assert list(map(len, unbatched_features[:4])) == [2 + 2 + 3, 2, 0, 0]


@pytest.mark.parametrize("broadcast_labels", [0, 1000])
def test_detects_low_quality_text_with_unseen_vocabulary(
    cluster_like, monkeypatch, broadcast_labels
):
    # The low-quality samples are synthetic test data.
    def make_samples(lang, seed):
        words = generate_text(lang, 40, seed).split()
        return [
            " ".join(words),
            generate_text(lang, 60, -seed),
            "!! ".join(words).upper(),
            f"{words[0]} " * 40,
        ]

    monkeypatch.setattr("docviews.llm.quality.BROADCAST_LABELS", broadcast_labels)
    docs = make_docs_from_texts(
        cluster_like, [text for seed in range(15) for text in make_samples("en", seed)]
    )
    model = fit_quality_model(
        docs,
        make_labels_df(cluster_like, [(n, int(n % 4 < 2)) for n in range(60)]),
        max_examples=40,
    )
    short_prose, long_prose, all_caps, repetitive = collect_column(
        predict_quality(
            make_docs_from_texts(cluster_like, make_samples("de", 1)), model
        ),
        "score",
    )
    assert (
        min(short_prose, long_prose) > max(all_caps, repetitive)
        and max(all_caps, repetitive) < 0.5
    )


def test_scores_every_row_despite_edge_case_rows_and_labels(odd):
    labels = [
        (0, 1),
        (0, 1),
        (3, 1),
        (3, 0),
        (4, None),
        (5, 7),
        (None, 1),
        (31, 0),
        (34, 0),
        (36, 1),
        (999, 1),
    ]
    predictions = predict_quality(
        odd, fit_quality_model(odd, make_labels_df(odd.sparkSession, labels))
    ).collect()
    assert len(predictions) == len(make_edge_case_rows())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in predictions
    )
    scores_by_id = {row.doc_id: row.score for row in predictions}
    assert (
        scores_by_id[31]
        == scores_by_id[32]
        == scores_by_id[33]
        < 0.5
        < scores_by_id[36]
    )


def test_single_class_model_predicts_that_class_and_untrained_model_scores_half(
    spark, empty
):
    docs = make_docs_from_texts(spark, ["some words", "others"])
    assert collect_column(
        predict_quality(docs, fit_quality_model(docs, make_labels_df(spark, [(0, 0)]))),
        "predicted",
    ) == [0, 0]
    untrained_model = fit_quality_model(empty, make_labels_df(spark, []))
    assert (
        collect_column(predict_quality(docs, untrained_model), "score") == [0.5, 0.5]
        and predict_quality(empty, untrained_model).isEmpty()
    )


def test_job_is_accurate_on_held_out_fold(spark, data_dir):
    rows = (
        jobs.score_quality(spark, data_dir)
        .join(jobs.read_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            >= 0.9
        )
