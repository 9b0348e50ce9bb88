"""Text quality classifier: a support vector machine over naive Bayes features (NBSVM).

Based on Wang and Manning, "Baselines and bigrams" (2012): each n-gram indicator is scaled by the log
ratio of its counts in the two classes, and a linear model with hinge loss is fitted to the result
by dual coordinate descent (Hsieh et al., 2008). Both word and word shape n-grams are used, so that
signals such as all-caps text, markup and repeated words generalise to unseen words.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docviews.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    mix_hashes,
    list_parent_indices,
    find_run_starts,
)
from docviews.llm.texts import (
    map_texts,
    split_words,
    text_blocks,
    text_or_empty,
    flatten_to_bytes,
    hash_words,
)
from docviews.operators.sizing import spread
from docviews.operators.skew import lookup
from docviews.storage import scratch_folder, stage

# N-grams are hashed to this many bits, which bounds the model size regardless of the corpus.
FEATURE_BITS = 19
N_FEATURES = 1 << FEATURE_BITS
PORTION_WORDS = 1 << 19

# Maximum label count for a broadcast join. Larger label sets use a shuffle join.
BROADCAST_LABELS = 2_000_000

# A word's shape is a bitmask of the byte classes it contains. Non-ASCII bytes set no bits.
BYTE_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *string.punctuation,
]


@dataclass(frozen=True)
class QualityModel:
    """Linear model with a weight and log-count ratio per n-gram. Each text's scaled indicators are L2-normalised."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self) -> Column:
        """Score the ``text`` column from 0 to 1 with a logistic function of the margin; 0.5 is the decision boundary.

        Null or blank text has no n-grams, so its score depends only on the bias.
        """
        return map_texts(text_or_empty(), lambda: self._scores, "DOUBLE")

    def _scores(self, texts: pa.Array) -> pa.Array:
        text_indices, features = extract_binary_features(texts)
        values = self.ratios[features]
        norms = np.sqrt(np.bincount(text_indices, values * values, len(texts)))
        dot_products = np.bincount(
            text_indices, values * self.weights[features], len(texts)
        )
        return pa.array(
            (1 + np.tanh(dot_products / np.where(norms > 0, norms, 1) + self.bias)) / 2
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    cost: float = 1.0,
    smoothing: float = 1.0,
    max_examples: int = 20_000,
    max_example_bytes: int = 24 << 20,
) -> QualityModel:
    """Train on the documents that have a row in ``labels``, which has the columns ``(doc_id, label)``.

    Log-count ratios are computed over all labelled documents. Coordinate descent is sequential, so it
    runs on a hash-based sample of deduplicated, untruncated texts. Sampling stops at ``max_examples``
    texts or once their total size reaches ``max_example_bytes``.

    Labels other than 0 and 1, null ids and ids with conflicting labels are ignored. With no labels, every
    text scores 0.5. With only one class, every text is assigned to that class.
    """
    with scratch_folder(docs.sparkSession):
        examples = stage(_join_labels(docs, labels))
        ratios = _log_count_ratios(examples, smoothing)
        sample = _bounded_sample(examples, max_examples, max_example_bytes)
    features = [row.values.to_numpy() for row in sample["features"]]
    return QualityModel(
        ratios,
        *dual_coordinate_descent(
            features, 2 * sample["label"].to_numpy() - 1, ratios, cost
        ),
    )


def predict_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``(doc_id, score, predicted)`` for every row, including null or duplicate ids, without a shuffle."""
    scored = spread(docs.select("doc_id", "text")).select(
        "doc_id", model.score().alias("score")
    )
    return scored.selectExpr("*", "int(score >= 0.5) AS predicted")


def extract_binary_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature index) pairs as two parallel arrays.

    Features are word n-grams of length 1 to 2 and shape n-grams of length 1 to 3. A word that repeats
    the previous word gets a dedicated shape.
    """
    words, word_counts = split_words(texts)
    text_indices = list_parent_indices(word_counts)
    hashes = hash_words(words)
    shapes = _word_shapes(words.dictionary)[words.indices.to_numpy()]
    shapes[1:][
        (hashes[1:] == hashes[:-1]) & (text_indices[1:] == text_indices[:-1])
    ] = 1 << len(BYTE_CLASSES)

    # Process in chunks to bound memory use on long texts. Chunks overlap by two words so no n-gram is missed.
    keys = np.empty(0, np.int64)
    for start in range(0, len(hashes), PORTION_WORDS):
        chunk = slice(start, start + PORTION_WORDS + 2)
        keys = np.sort(
            np.concatenate(
                [
                    keys,
                    *_feature_keys(text_indices[chunk], hashes[chunk], shapes[chunk]),
                ]
            )
        )
        keys = keys[find_run_starts(keys)]
    return keys >> FEATURE_BITS, keys & (N_FEATURES - 1)


def dual_coordinate_descent(
    examples: list[np.ndarray],
    signed_labels: np.ndarray,
    scales: np.ndarray,
    cost: float,
    tolerance: float = 0.05,
    max_epochs: int = 100,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise half their squared L2 norm plus ``cost`` times the total hinge loss.

    Each example is an array of feature indices, whose values are their L2-normalised ``scales``. Each step
    solves for one example's dual variable, until no projected gradient exceeds ``tolerance``.
    """
    weights = np.zeros(len(scales))
    bias = 0.0
    alphas = np.zeros(len(examples))
    norms = [np.linalg.norm(scales[features]) for features in examples]
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_gradient = 0.0
        for i in rng.permutation(len(examples)):
            features, values = examples[i], scales[examples[i]] / (norms[i] or 1)
            gradient = signed_labels[i] * (weights[features] @ values + bias) - 1
            new_alpha = min(max(alphas[i] - gradient / (2 if norms[i] else 1), 0), cost)
            if step := signed_labels[i] * (new_alpha - alphas[i]):
                weights[features] += step * values
                bias, alphas[i], max_gradient = (
                    bias + step,
                    new_alpha,
                    max(max_gradient, abs(gradient)),
                )
        if max_gradient <= tolerance:
            break
    return weights, float(bias)


def _feature_keys(
    text_indices: np.ndarray, hashes: np.ndarray, shapes: np.ndarray
) -> Iterator[np.ndarray]:
    for channel, (tokens, max_order) in enumerate([(hashes, 2), (shapes, 3)]):
        ngrams = np.full(len(tokens) + 1, channel + 1, np.uint64)
        for shift in range(max_order):
            ngrams = mix_hashes(ngrams[:-1], tokens[shift:])
            features = (mix_hashes(ngrams, 0) >> np.uint64(64 - FEATURE_BITS)).view(
                np.int64
            )
            yield (text_indices[shift:] << FEATURE_BITS | features)[
                text_indices[shift:] == text_indices[: len(ngrams)]
            ]


def _word_shapes(words: pa.Array) -> np.ndarray:
    byte_masks = np.zeros(256, np.uint64)
    for class_index, characters in enumerate(BYTE_CLASSES):
        byte_masks[list(characters.encode())] = 1 << class_index
    data, offsets = flatten_to_bytes(words)
    return np.bitwise_or.reduceat(byte_masks[data], offsets[:-1])


def _join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    valid_labels = stage(
        labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(
            F.expr("int(min(label)) AS label"),
            F.expr("min(label) = max(label) AS agrees"),
        )
        .filter("agrees")
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    can_broadcast = valid_labels.count() <= BROADCAST_LABELS
    joined = (
        texts.join(F.broadcast(valid_labels), "doc_id")
        if can_broadcast
        else lookup(texts, valid_labels, "doc_id")
    )
    return joined.select("label", "text")


def _log_count_ratios(examples: DataFrame, smoothing: float) -> np.ndarray:
    """Compute smoothed log-count ratios. Pseudo-counts are proportional to class size, so unseen n-grams get 0."""
    totals = (
        spread(examples)
        .mapInArrow(_count_features_by_class, "feature BIGINT, bad BIGINT, good BIGINT")
        .groupBy("feature")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .toArrow()
    )
    ratios, (features, bad, good) = np.zeros(N_FEATURES), (
        column.to_numpy() for column in totals.columns
    )
    if bad.any() and good.any():
        prior = 2 * smoothing / (bad.sum() + good.sum())
        ratios[features] = np.log(
            (good / good.sum() + prior) / (bad / bad.sum() + prior)
        )
    return ratios


def _count_features_by_class(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, N_FEATURES), np.int64)
    for batch in batches:
        for block in text_blocks(batch["text"]):
            text_indices, features = extract_binary_features(batch["text"][block])
            np.add.at(
                counts.ravel(),
                batch["label"][block].to_numpy()[text_indices] * N_FEATURES + features,
                1,
            )
    seen_features = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        [seen_features, *counts[:, seen_features]], ["feature", "bad", "good"]
    )


def _bounded_sample(examples: DataFrame, max_examples: int, max_bytes: int) -> pa.Table:
    hashed = examples.selectExpr("xxhash64(text, label) AS draw", "label", "text")
    candidates = (
        hashed.selectExpr("draw", "octet_length(text) AS size")
        .distinct()
        .orderBy("draw")
        .limit(max_examples)
    )
    hashes, sizes = (column.to_numpy() for column in candidates.toArrow().columns)
    max_hash = max(
        hashes[sizes_to_offsets(sizes)[:-1] < max_bytes].tolist(), default=None
    )
    selected = hashed.filter(F.col("draw") <= F.lit(max_hash)).dropDuplicates(["draw"])
    features = map_texts(F.col("text"), lambda: _feature_lists, "ARRAY<INT>")
    sample = selected.select("draw", "label", features.alias("features")).toArrow()
    return sample.sort_by("draw")


def _feature_lists(texts: pa.Array) -> pa.Array:
    text_indices, features = extract_binary_features(texts)
    return to_list_array(
        features.astype(np.int32), np.bincount(text_indices, minlength=len(texts))
    )
