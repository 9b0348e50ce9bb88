"""Document scoring with a hierarchical Pitman-Yor language model (Teh, 2006).

In the Chinese restaurant process, each context word has a restaurant whose customers are the training
tokens that follow it. Each table sends a customer to a parent restaurant shared by all contexts, whose
base distribution is uniform over the training vocabulary plus one unknown word. Seating arrangements are
drawn by Gibbs sampling, and a token's probability is its predictive probability averaged over the samples.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Row

from docviews.llm.arrays import sizes_to_offsets, distinct
from docviews.llm.bigram_counts import (
    REQUESTER_COLUMNS,
    BigramCounts,
    Block,
    count_bigrams,
)
from docviews.llm.gibbs import (
    OFFER_DTYPE,
    BIGRAM_STATE_SCHEMA,
    REPORT_DTYPE,
    WORD_STATE_SCHEMA,
    ParentState,
    GibbsSampler,
)
from docviews.llm.seating import PitmanYorPrior
from docviews.llm.shards import (
    Columns,
    sum_columns,
    map_shards,
    receive,
    send,
    stage_wide_rows,
)
from docviews.operators.rows import union_all
from docviews.storage import delete_staged, dropping_shuffles

SCORE_FIELDS = "doc_id: BIGINT, held_out: BOOLEAN, n_tokens: BIGINT, n_known: BIGINT, base_score: DOUBLE, score: DOUBLE"

BIGRAM_RESPONSE_DTYPE = np.dtype([("place", "i4"), ("own", "f4")])

# Starting a Python task costs more than resampling one shard, so shards are batched once all cores are busy.
SHARDS_PER_SWEEP_TASK = 8


def score_documents(
    docs: DataFrame,
    is_training: Column,
    burn_in: int = 4,
    n_samples: int = 3,
    strength: float = 10.0,
    discounts: tuple[float, float] | None = None,
    seed: int = 0,
    block_tokens: int = 1_500_000,
) -> DataFrame:
    """Train on the rows matching ``is_training`` and score every row.

    Returns ``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, perplexity)``.
    ``score`` is the log10 probability of the text's words and end token. ``base_score`` is a unigram
    baseline with add-0.5 smoothing. ``discounts`` holds the context and parent discounts, which by
    default are estimated from the numbers of bigrams and words seen once and twice.

    Null or blank text consists of just the end token. Rows where ``is_training`` is null are held out,
    null ids are preserved, and duplicate rows are counted and scored separately. With no training rows,
    every token is the unknown word and has probability 1. Scores do not depend on partitioning.

    No counts are pruned, and only aggregates are collected to the client. Each task needs about
    ``150 * block_tokens`` bytes. No shuffle exceeds two rows per token, regardless of the block count.
    """
    if n_samples < 1 or burn_in < 0:
        raise ValueError(
            "At least one sample is needed, after no fewer than zero sweeps."
        )
    with dropping_shuffles(docs.sparkSession):
        counts = count_bigrams(docs, is_training, block_tokens)
        discounts = discounts or (
            _estimate_discount(counts.pair_tallies),
            _estimate_discount(counts.word_tallies),
        )
        priors = [PitmanYorPrior(discount, strength) for discount in discounts]
        word_stats = counts.word_tallies
        sampler = GibbsSampler(
            *priors, word_stats.n_distinct, counts.n_shards, n_samples, seed
        )
        scored = _score_blocks(
            sampler, counts, *_run_chain(sampler, counts, burn_in + n_samples)
        )
    return scored.selectExpr("inline(docs)").selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        f"{word_stats.n_seen}L AS train_tokens",
        "base_score",
        "score",
        "pow(10, -score / n_tokens) AS perplexity",
    )


def _run_chain(
    sampler: GibbsSampler, counts: BigramCounts, n_sweeps: int
) -> tuple[DataFrame, DataFrame, list[ParentState]]:
    """Run the Gibbs chain.

    Returns the bigram and word shards, with their requesters and final samples, and the matching parent states.
    """
    all_bigrams = union_all(counts.pair_waves)
    bigrams, words, parents = (
        all_bigrams.select("shard", "repeated"),
        counts.words.select("shard", "vocabulary"),
        [],
    )
    n_cores = bigrams.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        min(counts.n_shards, n_cores),
        math.ceil(counts.n_shards / SHARDS_PER_SWEEP_TASK),
    )
    for sweep in range(n_sweeps + 1):
        prev_parent = parents[-1] if parents else None
        mass = None
        offer_inputs = words.limit(0)
        if prev_parent:
            offer_inputs = words.selectExpr(
                "shard", "vocabulary", "askers", "slice(seatings, -3, 3) AS seatings"
            )
            sum_weights = partial(sampler.total_weight, prev_parent)
            vocab_totals = sum_columns(
                map_shards(
                    offer_inputs.select("shard", "seatings"),
                    sum_weights,
                    "weight DOUBLE",
                ),
                "weight",
            )
            mass = vocab_totals.weight + sampler.unknown_weight(prev_parent)
        offers = send(
            offer_inputs, partial(sampler.offer, prev_parent, mass), OFFER_DTYPE
        )
        new_bigrams = stage_wide_rows(
            receive(
                [offers],
                partial(sampler.seat_contexts, sweep),
                BIGRAM_STATE_SCHEMA,
                bigrams,
                n_tasks,
            )
        )

        n_customers = (
            counts.word_tallies.n_seen - sum_columns(new_bigrams, "n_joiners").n_joiners
        )
        resample_parent = partial(
            sampler.seat_parent,
            sweep,
            sampler.rescaled_rate(prev_parent, mass, n_customers),
        )
        report_inputs = new_bigrams.selectExpr(
            "shard", "repeated", "slice(joiners, -1, 1) AS joiners"
        )
        reports = send(report_inputs, sampler.report, REPORT_DTYPE)
        new_words = stage_wide_rows(
            receive(
                [reports],
                resample_parent,
                WORD_STATE_SCHEMA,
                words.drop("askers"),
                n_tasks,
            )
        )
        parents.append(
            sampler.parent_after(
                sweep, n_customers, sum_columns(new_words, "n_tables").n_tables
            )
        )
        delete_staged(bigrams, words)
        bigrams, words = new_bigrams, new_words

    with_requesters = [
        stage_wide_rows(
            state.hint("merge").join(
                count_shards.select("shard", *REQUESTER_COLUMNS), "shard"
            )
        )
        for state, count_shards in [
            (bigrams, all_bigrams),
            (words.drop("askers"), counts.words),
        ]
    ]
    delete_staged(bigrams, words, counts.words, *counts.pair_waves)
    return *with_requesters, parents[-sampler.n_samples :]


def _score_blocks(
    sampler: GibbsSampler,
    counts: BigramCounts,
    bigrams: DataFrame,
    words: DataFrame,
    parents: list[ParentState],
) -> DataFrame:
    """Send each block the bigram and word values it requested, then compute its document scores as ``docs``."""
    word_response_dtype = np.dtype(
        [("place", "i4"), ("seen", "i8"), ("drawn", "f4", 2 * len(parents))]
    )
    score_block = partial(_score_block, sampler, parents, counts.word_tallies)
    scored = []
    for wave in range(n_waves := len(counts.pair_waves)):
        requesters_expr = f"{REQUESTER_COLUMNS[wave]} AS users"
        wave_bigrams = bigrams.selectExpr(
            "shard", "slice(repeated, -1, 1) AS repeated", "joiners", requesters_expr
        )
        wave_words = words.selectExpr(
            "shard", "vocabulary", "seatings", requesters_expr
        )
        responses = [
            send(
                wave_bigrams,
                partial(_compute_bigram_weights, sampler),
                BIGRAM_RESPONSE_DTYPE,
            ),
            send(
                wave_words,
                partial(_compute_word_values, sampler, parents),
                word_response_dtype,
            ),
        ]
        blocks = counts.blocks.filter(f"shard % {n_waves} = {wave}")
        scored.append(
            stage_wide_rows(
                receive(
                    responses,
                    score_block,
                    f"docs ARRAY<STRUCT<{SCORE_FIELDS}>>",
                    blocks,
                )
            )
        )
    delete_staged(bigrams, words, counts.blocks)
    return union_all(scored)


def _estimate_discount(stats: Row) -> float:
    """Return the leave-one-out discount estimate of Ney, Essen and Kneser (1994), clamped to [0.1, 0.95]."""
    return min(max(stats.n_once / max(stats.n_once + 2 * stats.n_twice, 1), 0.1), 0.95)


def _compute_bigram_weights(sampler: GibbsSampler, shard: Columns) -> Columns:
    """Return ``customers - discount * tables``, averaged over the samples, for each bigram request."""
    n_customers, (block_ids, positions, bigram_indices) = (
        shard["repeated"][-1],
        shard["users"],
    )
    n_tables = n_customers - np.mean(shard["joiners"], axis=0)
    discounted_counts = np.append(
        1, n_customers
    ) - sampler.context.discount * np.append(1, n_tables)
    return {
        "shard": block_ids,
        "place": positions,
        "own": discounted_counts.astype(np.float32)[bigram_indices],
    }


def _compute_word_values(
    sampler: GibbsSampler, parents: list[ParentState], shard: Columns
) -> Columns:
    """Return the training count and ``sampled_values`` for each word request."""
    block_ids, positions, word_indices = shard["users"]
    samples = sampler.sampled_values(shard["seatings"], parents).take(
        word_indices, axis=0
    )
    return {
        "shard": block_ids,
        "place": positions,
        "seen": shard["vocabulary"][1][word_indices],
        "drawn": samples,
    }


def _score_block(
    sampler: GibbsSampler,
    parents: list[ParentState],
    training: Row,
    row: Columns,
    of_pairs: np.ndarray,
    of_words: np.ndarray,
) -> Columns:
    """Score one block's documents from the bigram and word responses.

    A word with no response is unknown. A bigram with no response has at most one training occurrence,
    which can only be in this block.
    """
    block = Block(*row["block"])
    prior = sampler.context
    unknown_values = sampler.sampled_values([np.zeros(1)] * 3 * len(parents), parents)
    word_counts = np.zeros(len(block.words), np.int64)
    samples = unknown_values.repeat(len(block.words), axis=0)
    word_counts[of_words["place"]], samples[of_words["place"]] = (
        of_words["seen"],
        of_words["drawn"],
    )

    keys, bigram_indices = distinct(block.pair_keys())
    words, contexts = block.pair_ends(keys)
    discounted_counts = float(np.float32(1 - prior.discount)) * np.bincount(
        bigram_indices[block.training_tokens()], minlength=len(words)
    )
    discounted_counts[bigram_indices[of_pairs["place"]]] = of_pairs["own"]
    by_sample = samples.T.astype(float, order="C").reshape(len(parents), 2, -1)
    backoff = sum(
        backoff_weights[contexts] * parent_probs[words]
        for backoff_weights, parent_probs in by_sample
    )
    log_probs = np.log10(
        (discounted_counts + backoff / len(parents))
        / (prior.strength + word_counts)[contexts]
    )

    base_log_probs = np.log10(
        (word_counts + 0.5) / (training.n_seen + 0.5 * (training.n_distinct + 1))
    )
    by_token = (
        np.sign(word_counts)[block.tokens],
        base_log_probs[block.tokens],
        log_probs[bigram_indices],
    )
    doc_sums = (
        np.add.reduceat(values, sizes_to_offsets(block.sizes)[:-1])
        for values in by_token
    )
    columns = [
        np.where(block.has_id, block.doc_ids, None),
        ~block.is_training,
        block.sizes,
        *doc_sums,
    ]
    return {"docs": list(zip(*(column.tolist() for column in columns)))}
