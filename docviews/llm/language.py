"""Language identification with span-level labels for mixed-language text.

A word's candidate languages are those seen with its script during training. Each candidate is scored
on the word's character n-grams. Viterbi decoding over these scores, with a penalty for each language
switch, produces the spans.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docviews.llm.arrays import mix_hashes, find_run_starts
from docviews.llm.scripts import (
    N_SCRIPT_CODES,
    WordBatch,
    WordSplitter,
    split_into_windows,
    script_ranges,
)
from docviews.llm.texts import (
    BLOCK_BYTES,
    BlockFunction,
    flatten_to_bytes,
    map_texts,
    text_or_empty,
)
from docviews.llm.viterbi import best_spans, final_scores
from docviews.operators.sizing import spread
from docviews.storage import delete_staged, stage

UNDETERMINED = "und"

# The model stores one weight per language and n-gram bucket, so these limits bound its size for any corpus.
NGRAM_HASH_BITS = 16
MAX_LANGUAGES = 256

N_NGRAM_BUCKETS = 1 << NGRAM_HASH_BITS
MAX_NGRAM_LENGTH = 4
GRAM_PORTION = 1 << 18

# Scores are fixed-point integers with this scale, so path comparisons are exact.
UNITS_PER_NAT = 256

# Per-word penalty, in nats, for a language that does not use the word's script. Far exceeds two language switches.
FOREIGN_SCRIPT_COST = 10_000

# A task's window size, in characters, is at most this value divided by the number of languages.
WINDOW_CELLS = 8 << 20

PREDICTION_SQL_TYPE = "STRUCT<lang: STRING, score: DOUBLE, spans: ARRAY<STRUCT<start: BIGINT, stop: BIGINT, lang: STRING>>>"
SPAN_ARROW_TYPE = pa.struct(
    {"start": pa.int64(), "stop": pa.int64(), "lang": pa.string()}
)
PREDICTION_ARROW_TYPE = pa.struct(
    {"lang": pa.string(), "score": pa.float64(), "spans": pa.list_(SPAN_ARROW_TYPE)}
)


class _Window(NamedTuple):
    """Consecutive words from one text, with their per-language log likelihoods."""

    scripts: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    likelihoods: np.ndarray


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language identification model that stores each language's scripts and n-gram log probabilities.

    Each word contributes at most ``word_limit`` nats, so it takes several words to outweigh ``switch_penalty``.
    """

    languages: list[str]
    writes: np.ndarray
    gram_scores: np.ndarray
    ranges: list[tuple[int, int, int]]
    switch_penalty: float = 12.0
    word_limit: float = 6.0

    def verdict(self) -> Column:
        """Return the ``(lang, score, spans)`` prediction for the ``text`` column.

        Each span has a ``lang`` and code-point offsets ``start`` and ``stop``. The top-level ``lang`` is
        the language whose spans cover the most letters, with ties broken by name. ``score`` is the
        expected fraction of letters in that language.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is
        empty. Letters in an unknown script count towards no language, so a text made up only of those
        gets the first language with score 0.
        """
        return map_texts(text_or_empty(), self._labeller, PREDICTION_SQL_TYPE)

    def _labeller(self) -> BlockFunction:
        splitter = WordSplitter(self.ranges)
        window_size = min(WINDOW_CELLS // max(len(self.languages), 1), BLOCK_BYTES)

        def build_window(
            words: WordBatch, scores: np.ndarray, word_slice: slice, offset: int = 0
        ) -> _Window:
            likelihoods = scores.take(
                words.spellings.indices[word_slice].to_numpy(), axis=1
            )
            return _Window(
                words.scripts[word_slice],
                words.starts[word_slice] + offset,
                words.sizes[word_slice],
                likelihoods,
            )

        def score_window(offset: int, text: pa.Array) -> _Window:
            words = splitter(text)
            return build_window(
                words,
                self._spelling_scores(words.spellings.dictionary),
                slice(None),
                offset,
            )

        def predict(
            windows: list[tuple[int, pa.Array]],
        ) -> Iterator[tuple[str, float, list]]:
            if len(windows) > 1:
                scripts = [np.unique(splitter(text).scripts) for _, text in windows]
                window_loaders = [
                    partial(score_window, *window)
                    for window, codes in zip(windows, scripts)
                    if len(codes)
                ]
                yield self._verdict(np.concatenate(scripts), window_loaders)
                return
            words = splitter(windows[0][1])
            scores = self._spelling_scores(words.spellings.dictionary)
            for word_slice in itertools.starmap(
                slice, itertools.pairwise(words.bounds.tolist())
            ):
                yield self._verdict(
                    words.scripts[word_slice],
                    [partial(build_window, words, scores, word_slice)],
                )

        return lambda texts: pa.array(
            [*itertools.chain(*map(predict, split_into_windows(texts, window_size)))],
            PREDICTION_ARROW_TYPE,
        )

    def _spelling_scores(self, vocabulary: pa.Array) -> np.ndarray:
        """Compute log likelihoods per language and distinct word, scaled down to account for n-gram overlap."""
        scores = np.zeros((len(self.languages), len(vocabulary)))
        for word_indices, ngram_hashes in _iter_ngram_hashes(vocabulary):
            for lang_scores, ngram_scores in zip(scores, self.gram_scores):
                lang_scores += np.bincount(
                    word_indices, ngram_scores.take(ngram_hashes), len(vocabulary)
                )
        return (scores * (UNITS_PER_NAT / MAX_NGRAM_LENGTH)).astype(np.int64)

    def _verdict(
        self, scripts: np.ndarray, window_loaders: Sequence[Callable[[], _Window]]
    ) -> tuple[str, float, list]:
        if not (len(scripts) and self.languages):
            return UNDETERMINED, 0.0, []
        candidates = np.flatnonzero(
            self.writes @ np.bincount(scripts, minlength=N_SCRIPT_CODES)
        )
        if not len(candidates):
            return self.languages[0], 0.0, []

        # Spans that cross window boundaries are decoded in parts, so merge those first.
        labels, starts, stops, sums = (
            np.hstack(part[::-1])
            for part in zip(*self._decode(candidates, window_loaders))
        )
        run_starts = find_run_starts(labels)
        labels, sums = labels[run_starts], np.add.reduceat(sums, run_starts, axis=1)
        letter_counts = sums[0]
        total_letters = sums[1].sum()
        span_scores = sums[2:] / UNITS_PER_NAT
        best_label = np.bincount(labels, letter_counts).argmax()
        odds = np.exp(span_scores - span_scores.max(axis=0))
        score = min(
            1.0, (odds[best_label] / odds.sum(axis=0)) @ letter_counts / total_letters
        )
        span_languages = [self.languages[candidate] for candidate in candidates[labels]]
        spans = zip(
            starts[run_starts].tolist(),
            np.maximum.reduceat(stops, run_starts).tolist(),
            span_languages,
        )
        return self.languages[candidates[best_label]], score, list(spans)

    def _decode(
        self, candidates: np.ndarray, window_loaders: Sequence[Callable[[], _Window]]
    ) -> Iterator[tuple]:
        """Yield span labels, starts, stops and sums (known letters, all letters, scores) per window, last to first.

        The forward pass checkpoints only the path scores at window boundaries, and the backward pass
        rescores each window. This gives the exact Viterbi path for any text length with one window in memory.
        """
        penalty = round(self.switch_penalty * UNITS_PER_NAT)
        checkpoints = [np.zeros(len(candidates), np.int64)]
        for load_window in window_loaders[:-1]:
            scores = self._word_scores(candidates, load_window())[1]
            checkpoints.append(
                final_scores(np.column_stack([checkpoints[-1], scores]), penalty)
            )
        end_label = None
        for load_window in reversed(window_loaders):
            window = load_window()
            is_known, scores = self._word_scores(candidates, window)
            steps, labels = best_spans(
                np.column_stack([checkpoints.pop(), scores]), penalty, last=end_label
            )
            end_label = labels[0]
            start_indices = [0, *(step - 1 for step in steps if step > 1)]
            sums = np.add.reduceat(
                np.vstack([window.sizes * is_known, window.sizes, scores]),
                start_indices,
                axis=1,
            )
            stops = np.maximum.reduceat(window.starts + window.sizes, start_indices)
            yield labels[-len(start_indices) :], window.starts[
                start_indices
            ], stops, sums

    def _word_scores(
        self, candidates: np.ndarray, window: _Window
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return whether any candidate uses each word's script, and candidate scores relative to each word's best."""
        uses_script = self.writes[candidates].take(window.scripts, axis=1)
        scores = window.likelihoods[candidates]
        gaps = np.where(uses_script, scores, scores.min()).max(axis=0) - scores
        max_gap = round(self.word_limit * UNITS_PER_NAT)
        return uses_script.any(axis=0), -np.where(
            uses_script, np.minimum(gaps, max_gap), FOREIGN_SCRIPT_COST * UNITS_PER_NAT
        )


def fit_language_identifier(
    docs: DataFrame, min_script_share: float = 0.02
) -> LanguageIdentifier:
    """Fit a model on ``text`` and ``lang``, ignoring rows with no letters or a null or ``und`` language.

    A language is assigned every script that covers at least ``min_script_share`` of its words. Tasks
    pre-aggregate their counts, so frequent languages do not skew the shuffle.
    """
    ranges = script_ranges()
    labelled = docs.select(F.col("lang").cast("string"), text_or_empty().alias("text"))
    counts = stage(
        spread(labelled.filter(F.col("lang") != UNDETERMINED))
        .mapInArrow(
            partial(_count_features, ranges), "lang STRING, feature BIGINT, n DOUBLE"
        )
        .groupBy("lang", "feature")
        .agg(F.sum("n").alias("n"))
    )
    languages = sorted(
        row.lang for row in counts.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")

    lang_index = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )
    lang_indices, features, n = (
        column.to_numpy()
        for column in counts.select(lang_index, "feature", "n").toArrow().columns
    )
    delete_staged(counts)
    count_matrix = np.zeros((len(languages), N_NGRAM_BUCKETS + N_SCRIPT_CODES))
    count_matrix[lang_indices, features] = n
    ngram_freqs, script_freqs = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(count_matrix, [N_NGRAM_BUCKETS])
    )
    # Use one smoothing floor for all languages, so unseen n-grams cost the same regardless of training set size.
    ngram_scores = np.log(ngram_freqs + 0.01 / N_NGRAM_BUCKETS).astype(np.float32)
    return LanguageIdentifier(
        languages, script_freqs >= min_script_share, ngram_scores, ranges
    )


def predict_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return ``(doc_id, lang, score, spans)`` for every row, including null or duplicate ids, without a shuffle."""
    predictions = spread(docs.select("doc_id", "text")).select(
        "doc_id", identifier.verdict().alias("verdict")
    )
    return predictions.select("doc_id", "verdict.*")


def filter_by_language(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    min_score: float = 0.3,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows scoring at least ``min_score``, optionally limited to ``languages``, and set ``lang`` to the prediction."""
    predictions = spread(docs).select(
        F.struct("*").alias("row"), identifier.verdict().alias("verdict")
    )
    lang = F.col("verdict.lang")
    is_allowed = lang.isin(
        list(identifier.languages if languages is None else languages)
    )
    filtered = predictions.filter(is_allowed & (F.col("verdict.score") >= min_score))
    return filtered.select(F.col("row").withField("lang", lang).alias("row")).select(
        "row.*"
    )


def _count_features(
    ranges: list[tuple[int, int, int]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count n-grams and scripts per language. Script features are indexed after the n-gram buckets."""
    splitter = WordSplitter(ranges)
    counts_by_lang = defaultdict(lambda: np.zeros(N_NGRAM_BUCKETS + N_SCRIPT_CODES))
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for _, window in itertools.chain.from_iterable(
                split_into_windows(texts, BLOCK_BYTES)
            ):
                words = splitter(window)
                counts = counts_by_lang[lang.as_py()]
                for word_indices, ngram_hashes in _iter_ngram_hashes(
                    words.spellings.dictionary
                ):
                    counts[:N_NGRAM_BUCKETS] += np.bincount(
                        ngram_hashes,
                        np.bincount(words.spellings.indices)[word_indices],
                        N_NGRAM_BUCKETS,
                    )
                counts[N_NGRAM_BUCKETS:] += np.bincount(
                    words.scripts, minlength=N_SCRIPT_CODES
                )
    for lang, counts in counts_by_lang.items():
        features = np.flatnonzero(counts)
        yield pa.record_batch(
            [pa.repeat(lang, len(features)), features, counts[features]],
            ["lang", "feature", "n"],
        )


def _iter_ngram_hashes(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and character n-gram hashes in chunks. Words are padded with a space on each side."""
    data, offsets = flatten_to_bytes(vocabulary)
    all_code_points = np.insert(
        data.view("<u4"), np.repeat(offsets // 4, 2)[1:-1], ord(" ")
    )
    all_word_indices = np.repeat(
        np.arange(len(vocabulary), dtype=np.int32), np.diff(offsets) // 4 + 2
    )
    for start in range(0, len(all_code_points), GRAM_PORTION):
        code_points, word_indices = (
            arr[start : start + GRAM_PORTION + MAX_NGRAM_LENGTH]
            for arr in (all_code_points, all_word_indices)
        )
        hashes, ngrams = np.ones(GRAM_PORTION, np.uint64), []
        for shift in range(MAX_NGRAM_LENGTH):
            ends = slice(shift, shift + GRAM_PORTION)
            hashes = mix_hashes(hashes[: len(code_points[ends])], code_points[ends])
            within_word = word_indices[ends] == word_indices[: len(hashes)]
            ngrams.append(
                (
                    word_indices[ends][within_word],
                    (hashes[within_word] >> np.uint64(64 - NGRAM_HASH_BITS)).view(
                        np.int64
                    ),
                )
            )
        yield tuple(np.concatenate(parts, dtype=np.int64) for parts in zip(*ngrams))
