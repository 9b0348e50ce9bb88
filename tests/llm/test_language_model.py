"""Tests for the Pitman-Yor model: the sampler against exact distributions, and scores against reference values."""

import itertools
import math
import zlib
from collections import Counter
from functools import cache, partial

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from docviews.llm import bigram_counts, jobs, language_model
from docviews.llm.arrays import distinct, mix_hashes, sort_keys
from docviews.llm.gibbs import OFFER_DTYPE, REPORT_DTYPE, GibbsSampler
from docviews.llm.jobs_sql import UNIGRAM_SCORES
from docviews.llm.language_model import score_documents
from docviews.llm.seating import PitmanYorPrior, sample_log_concave
from docviews.llm.shards import to_record_array, pack, receive, send, unpack
from docviews.llm.stirling import log_stirling_ratio, log_stirling_table
from docviews.llm.word_hashing import split_and_hash_words
from tests.llm.corpus import (
    collect_column,
    reference_hash,
    make_docs_from_texts,
    make_edge_case_rows,
    generate_text,
)
from tests.support.compare import assert_same_rows

FAST_SAMPLER_OPTIONS = {"burn_in": 0, "n_samples": 1}


@cache
def seatings(customers, tables, discount):
    """Return the generalised Stirling number: the total weight of all seatings of ``customers`` at ``tables``."""
    if not 0 < tables < customers:
        return float(tables == customers)
    existing_table_weight = (customers - 1 - discount * tables) * seatings(
        customers - 1, tables, discount
    )
    return seatings(customers - 1, tables - 1, discount) + existing_table_weight


@pytest.mark.parametrize(
    "values",
    [
        [],
        [0, 0],
        [255, 256, 2**40],
        [-1, 2**62],
        [True, False],
        np.float32([-1.5]),
        np.uint64([2**64 - 1, 3]),
    ],
    ids=str,
)
def test_pack_round_trip_preserves_dtype_and_values(values):
    values = np.array(values)
    assert (
        unpack(pack(values)).dtype == values.dtype
        and unpack(pack(values)).tolist() == values.tolist()
    )


@pytest.mark.parametrize("rate", [0.05, 2.0])
def test_table_counts_are_sampled_in_proportion_to_seating_weights(rate):
    customers = np.tile([0, 1, 6], 40_000)
    samples = (
        PitmanYorPrior(0.6, 1)
        .reseat(customers, np.full(len(customers), rate), np.random.default_rng(0))
        .reshape(-1, 3)
    )
    weights = np.array([seatings(6, tables, 0.6) * rate**tables for tables in range(7)])
    assert (samples[:, :2] == [0, 1]).all()
    assert np.bincount(samples[:, 2], minlength=7) / len(samples) == pytest.approx(
        weights / weights.sum(), abs=0.01
    )


@pytest.mark.parametrize("discount", [0.1, 0.5, 0.75, 0.95])
def test_log_stirling_ratio_matches_table_and_satisfies_recurrence_for_large_n(
    discount,
):
    def log_stirling(customers, tables):
        return log_stirling_ratio(
            np.full(len(tables), customers), tables, discount
        ) + math.lgamma(customers + 1)

    assert log_stirling(1100, np.arange(1, 1101)) == pytest.approx(
        log_stirling_table(1100, discount)[-1, 1:], abs=1e-6
    )
    n = 10**8
    tables = np.geomspace(2, 10**8 - 1, 40).astype(int)
    expected = np.logaddexp(
        log_stirling(n, tables - 1),
        log_stirling(n, tables) + np.log(n - discount * tables),
    )
    assert log_stirling(n + 1, tables) == pytest.approx(expected, rel=0, abs=1e-4)


@pytest.mark.parametrize("rate", [1e-300, 0.01, 3.0, 40.0, 500.0, 1e5, 1e9])
def test_reseat_matches_exact_conditional_for_large_customer_counts(rate):
    samples = PitmanYorPrior(0.75, 1).reseat(
        np.full(1000, 1100), np.full(1000, rate), np.random.default_rng(0)
    )
    log_weights = log_stirling_table(1100, 0.75)[-1] + np.arange(1101) * math.log(rate)
    exact_pmf = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    assert (
        np.abs(np.cumsum(np.bincount(samples, minlength=1101) / 1000 - exact_pmf)).max()
        < 0.05
    )


@pytest.mark.parametrize(("peak", "spread"), [(12, 3), (1, 0), (10, 5), (22, 1)])
def test_sample_log_concave_is_unbiased_with_inaccurate_peak_and_spread(peak, spread):
    exact_pmf = np.array(
        [math.comb(39, k) * 0.3**k * 0.7 ** (39 - k) for k in range(40)]
    )
    proposal_params = (np.full(50_000, param) for param in (40, peak, spread))
    samples = sample_log_concave(
        lambda _, values: np.log(exact_pmf)[values - 1],
        *proposal_params,
        np.random.default_rng(0),
    )
    assert np.bincount(samples - 1, minlength=40) / len(samples) == pytest.approx(
        exact_pmf, abs=0.006
    )


TRAINING = ["a b a b a b a a", "b a", "a"]
DISCOUNT = 0.5
STRENGTH = 1.0
BIGRAM_COUNTS = Counter(
    pair for text in TRAINING for pair in itertools.pairwise(["$", *text.split(), "$"])
)


@cache
def exact_posterior():
    """Return P(word | context) for every bigram, marginalised over all seatings of the small training corpus."""
    discount = DISCOUNT
    strength = STRENGTH
    pair_counts = BIGRAM_COUNTS

    def evaluate_seating(seating):
        """Return the probability of ``{word: (customers, tables)}``, excluding word draws, and its predictive rule."""
        n, t = map(sum, zip(*seating.values()))
        weight = math.prod(strength + discount * i for i in range(t)) / math.prod(
            strength + i for i in range(n)
        )
        weight *= math.prod(seatings(*counts, discount) for counts in seating.values())
        discounted = {
            word: customers - discount * tables
            for word, (customers, tables) in seating.items()
        }
        return weight, lambda word, parent_prob: (
            discounted.get(word, 0) + (strength + discount * t) * parent_prob
        ) / (strength + n)

    evidence, weighted_probs = 0, Counter()
    for tables in itertools.product(*(range(1, n + 1) for n in pair_counts.values())):
        pair_seating = dict(zip(pair_counts, zip(pair_counts.values(), tables)))
        contexts = {
            u: evaluate_seating(
                {w: counts for (v, w), counts in pair_seating.items() if v == u}
            )
            for u in "ab$"
        }
        parent_customers = {
            w: sum(t for (_, word), (_, t) in pair_seating.items() if word == w)
            for w in "ab$"
        }
        for parent_tables in itertools.product(
            *(range(1, n + 1) for n in parent_customers.values())
        ):
            weight, predict_parent = evaluate_seating(
                dict(
                    zip(parent_customers, zip(parent_customers.values(), parent_tables))
                )
            )
            weight *= 0.25 ** sum(parent_tables) * math.prod(
                context_weight for context_weight, _ in contexts.values()
            )
            evidence += weight
            weighted_probs.update(
                {
                    (u, w): weight * contexts[u][1](w, predict_parent(w, 0.25))
                    for u in "ab$"
                    for w in "ab$"
                }
            )
    return {pair: weight / evidence for pair, weight in weighted_probs.items()}


def run_reference_sampler(n_sweeps):
    """Run the Gibbs sampler in memory on two shards, yielding the P(word | context) matrix after each sweep."""
    prior = PitmanYorPrior(DISCOUNT, STRENGTH)
    counts = np.array([[BIGRAM_COUNTS[u, w] for w in "ab$"] for u in "ab$"])
    sampler = GibbsSampler(prior, prior, 3, 2, 1, 0)
    hashes = [xxhash.xxh64_intdigest(token) for token in (b"a", b"b", b" ")]
    pair_shards, word_shards = [], []
    for shard_id in (0, 1):
        cells = [
            (u, w)
            for u, w in np.argwhere(counts > 1)
            if reference_hash(hashes[u], 0, hashes[w]) >> 63 == shard_id
        ]
        u, w = (
            np.array(
                sorted(cells, key=lambda cell: (hashes[cell[1]], hashes[cell[0]])), int
            )
            .reshape(-1, 2)
            .T
        )
        unique_hashes, inverse = np.unique(
            np.uint64(hashes)[[w, u]], return_inverse=True
        )
        pair_shards.append(
            {
                "shard": shard_id,
                "cells": (u, w),
                "repeated": [unique_hashes, *inverse.reshape(2, -1), counts[u, w]],
            }
        )
        word_ids = [
            word
            for word in np.argsort(np.uint64(hashes))
            if hashes[word] >> 63 == shard_id
        ]
        word_shards.append(
            {
                "shard": shard_id,
                "own": word_ids,
                "vocabulary": [
                    np.uint64(hashes)[word_ids],
                    counts.sum(axis=0)[word_ids],
                ],
            }
        )

    def exchange(senders, emit, dtype, receivers, handler):
        messages = list(map(emit, senders)) if emit else []
        for shard in receivers:
            records = [
                to_record_array(
                    fields, dtype, np.flatnonzero(fields["shard"] == shard["shard"])
                )
                for fields in messages
            ]
            shard |= handler(shard, np.concatenate([np.empty(0, dtype), *records]))

    parent = mass = None
    for sweep_idx in range(n_sweeps + 1):
        emit_offers = parent and partial(sampler.offer, parent, mass)
        tables = counts.copy()
        values = np.zeros((3, 2))
        exchange(
            word_shards,
            emit_offers,
            OFFER_DTYPE,
            pair_shards,
            partial(sampler.seat_contexts, sweep_idx),
        )
        for shard in pair_shards:
            tables[shard["cells"]] -= shard["joiners"][0]
        rate = sampler.rescaled_rate(parent, mass, tables.sum())
        exchange(
            pair_shards,
            sampler.report,
            REPORT_DTYPE,
            word_shards,
            partial(sampler.seat_parent, sweep_idx, rate),
        )
        parent = sampler.parent_after(
            sweep_idx, tables.sum(), sum(shard["n_tables"] for shard in word_shards)
        )
        mass = sampler.unknown_weight(parent)
        for shard in word_shards:
            mass += sampler.total_weight(parent, shard)["weight"][0]
            values[shard["own"]] = sampler.sampled_values(shard["seatings"], [parent])
        yield (counts - DISCOUNT * tables + np.outer(*values.T)) / (
            STRENGTH + counts.sum(axis=1, keepdims=True)
        )


def average_predictions(predictions):
    return dict(
        zip(
            itertools.product("ab$", repeat=2),
            np.mean(list(predictions), axis=0).ravel(),
        )
    )


def test_gibbs_sampler_converges_to_exact_posterior():
    assert average_predictions(run_reference_sampler(3000)) == pytest.approx(
        exact_posterior(), rel=0.03
    )


def test_scores_match_reference_sampler_and_probabilities_sum_to_one(spark):
    expected = average_predictions(list(run_reference_sampler(2 + 8))[-8:])
    eval_texts = [
        "",
        "a",
        "b",
        "a a",
        "a b",
        "b a",
        "z",
        "z z",
        "a z",
        "z a",
        "b b",
        "b z",
        "z b",
    ]
    docs = make_docs_from_texts(spark, eval_texts + TRAINING)
    is_training = F.col("doc_id") >= len(eval_texts)
    scored_df = score_documents(
        docs, is_training, 2, 8, STRENGTH, (DISCOUNT, DISCOUNT), block_tokens=30
    )
    probs = {
        text: 10**score
        for text, score in zip(eval_texts, collect_column(scored_df, "score"))
    }
    for text in eval_texts[:6]:
        bigrams = itertools.pairwise(["$", *text.split(), "$"])
        assert probs[text] == pytest.approx(
            math.prod(expected[bigram] for bigram in bigrams), rel=1e-5
        )
    # These ratios form a matrix similar to the transition matrix, which gives the total probability of all texts.
    transitions = np.array(
        [[probs[f"{u} {w}"] / probs[u] for w in "abz"] for u in "abz"]
    )
    assert probs[""] + [probs[u] for u in "abz"] @ np.linalg.inv(
        np.eye(3) - transitions
    ).sum(axis=1) == pytest.approx(1, abs=1e-5)


def test_edge_case_rows_have_exact_counts_and_partition_independent_scores(odd):
    rows = [
        (id_, [*(text or "").encode().lower().split(), b" "])
        for id_, text, *_ in make_edge_case_rows()
    ]
    counts = Counter(
        token
        for id_, tokens in rows
        if id_ is not None and id_ % 2 == 0
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        (
            id_,
            len(tokens),
            sum(t in counts for t in tokens),
            math.fsum(math.log10((counts[t] + 0.5) / smoothed_total) for t in tokens),
        )
        for id_, tokens in rows
    ]
    single_partition, multi_partition = (
        score_documents(
            odd.repartition(n),
            F.expr("doc_id % 2 = 0"),
            block_tokens=40_000,
            **FAST_SAMPLER_OPTIONS,
        ).toArrow()
        for n in (1, 5)
    )
    assert_same_rows(
        single_partition.select(["doc_id", "n_tokens", "n_known", "base_score"]),
        expected,
    )
    assert_same_rows(single_partition, multi_partition)
    assert all(
        1 < perplexity < math.inf
        for perplexity in single_partition["perplexity"].to_pylist()
    )


def test_shuffled_record_count_grows_sublinearly_with_shard_count(spark, monkeypatch):
    def counting_receive(channels, *args):
        for df, dtype in channels:
            n_rows, n_bytes = df.selectExpr(
                "count(*)", "coalesce(sum(octet_length(records)), 0)"
            ).first()
            record_counts.append(n_bytes // dtype.itemsize)
            assert n_rows <= record_counts[-1]
        return receive(channels, *args)

    for module in (bigram_counts, language_model):
        monkeypatch.setattr(module, "receive", counting_receive)
    docs = make_docs_from_texts(spark, [generate_text("en", 19, n) for n in range(600)])
    totals = []
    for n_shards in (20, 40):
        record_counts = []
        score_documents(
            docs, F.lit(True), block_tokens=12_000 // n_shards, **FAST_SAMPLER_OPTIONS
        )
        totals.append(sum(record_counts))
        assert max(record_counts) <= 2 * 12_000
    assert totals[1] < 1.6 * totals[0]


def test_lookup_responses_are_computed_once_across_batches(spark, monkeypatch):
    n_responses = spark.sparkContext.accumulator(0)

    def counting_send(shards, emit, dtype):
        def counting_emit(shard):
            fields = emit(shard)
            n_responses.add(len(fields.get("seen", [])))
            return fields

        return send(shards, counting_emit, dtype)

    monkeypatch.setattr(language_model, "send", counting_send)
    docs = make_docs_from_texts(spark, [" ".join(f"w{n}" for n in range(99))])
    assert (
        score_documents(docs, F.lit(True), block_tokens=20, **FAST_SAMPLER_OPTIONS)
        .first()
        .n_known
        == 100
    )
    assert n_responses.value == 100


def test_word_hashes_match_xxhash_for_all_lengths():
    # Synthetic data covering every word length, every ASCII character, and adjacent texts with no whitespace between.
    letters = "abcdefghijklmnopqrstuvwxyz" * 3
    texts = [
        "left out",
        "",
        *(letters[:n] for n in range(70)),
        " \t",
        "".join(map(chr, range(200))),
        "кино 映画 x",
        "",
    ]
    for start, end in [(1, len(texts)), (1, 1), (1, 2), (10, 11)]:
        hashes, word_counts = split_and_hash_words(pa.array(texts)[start:end])
        words = [text.encode().split() for text in texts[start:end]]
        assert word_counts.tolist() == list(map(len, words))
        assert hashes.tolist() == list(
            map(xxhash.xxh64_intdigest, itertools.chain(*words))
        )


@pytest.mark.parametrize(
    "keys",
    [[], [0], [5, 3, 5, 0], [2**64 - 1, 2**64 - 2, 1, 0, 2**64 - 1, 2**63, 1]],
    ids=str,
)
def test_keys_are_sorted_and_deduplicated_on_all_64_bits(keys):
    keys = np.array(keys, np.uint64)
    assert sort_keys(keys)[1].tolist() == np.argsort(keys, kind="stable").tolist()
    assert all(
        map(np.array_equal, distinct(keys), np.unique(keys, return_inverse=True))
    )


def test_bigrams_with_colliding_hashes_are_counted_separately():
    records = np.ones(5, bigram_counts.BIGRAM_USAGE_DTYPE)
    records["context"] = [1, 2, 1, 2, 1]
    records["word"] = 7 - (
        mix_hashes(records["context"], 0) ^ mix_hashes(records["context"], 0) >> 29
    )
    assert len(set(mix_hashes(mix_hashes(records["context"], 0), records["word"]))) == 1
    hashes, _, contexts, counts = bigram_counts._count_bigram_shard(1, {}, records)[
        "repeated"
    ]
    assert sorted(zip(hashes[contexts].tolist(), counts.tolist())) == [(1, 3), (2, 2)]


def test_empty_training_set_scores_zero_and_empty_input_returns_no_rows(spark, empty):
    scored_df = score_documents(
        make_docs_from_texts(spark, ["a a", None]), F.lit(False), **FAST_SAMPLER_OPTIONS
    )
    assert_same_rows(
        scored_df.select("n_tokens", "train_tokens", "base_score", "score"),
        [(3, 0, 0, 0), (1, 0, 0, 0)],
    )
    assert score_documents(empty, F.lit(True), **FAST_SAMPLER_OPTIONS).isEmpty()


def test_job_reproduces_sql_baseline_and_outperforms_it_on_held_out_text(
    spark, data_dir
):
    actual = jobs.score_likelihood(spark, data_dir).toArrow()
    conn = duckdb.connect()
    documents = pq.read_table(f"{data_dir}/documents.parquet")
    held_out = [
        zlib.crc32(b"%d" % id_) % 5 == 1 for id_ in documents["doc_id"].to_pylist()
    ]
    conn.register("documents", documents)
    conn.register(
        "folds", pa.table({"doc_id": documents["doc_id"], "held_out": held_out})
    )
    expected = conn.sql(UNIGRAM_SCORES).to_arrow_table()
    assert_same_rows(actual.select(expected.column_names), expected)
    totals = actual.to_pandas().query("held_out").sum()
    assert totals["score"] > 0.95 * totals["base_score"]
