"""Blocked Gibbs sampling steps for a hierarchical Pitman-Yor model, in Chinese restaurant process terms.

All context restaurants share one parent. Given a sampled parent distribution and a gamma variate per context,
the seatings of all bigrams are independent, so the bigram shards resample them in parallel. They send their
counts to the word shards, which resample the parent and send back new draws. No state is stale, so the chain
is equivalent to a single-machine run.

A seating is stored as ``joiners``, the number of customers that joined an existing table. Most bigrams occur
once, so this count is zero and sweeps skip them.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from docviews.llm.seating import PitmanYorPrior
from docviews.llm.shards import PACKED_ARRAYS_TYPE, Columns, hash_to_shard

# Shards retain their latest samples. A word sample is three arrays: context tables, parent customers, parent tables.
BIGRAM_STATE_SCHEMA = (
    f"repeated {PACKED_ARRAYS_TYPE}, joiners {PACKED_ARRAYS_TYPE}, n_joiners BIGINT"
)
WORD_STATE_SCHEMA = f"vocabulary {PACKED_ARRAYS_TYPE}, seatings {PACKED_ARRAYS_TYPE}, askers {PACKED_ARRAYS_TYPE}, n_tables BIGINT"

REPORT_DTYPE = np.dtype(
    [("sender", "i8"), ("word", "u8"), ("joined_after", "i8"), ("joined_at", "i8")]
)
OFFER_DTYPE = np.dtype([("word", "u8"), ("rate", "f8"), ("share", "f8")])


class ParentState(NamedTuple):
    """Parent restaurant state after a sweep: customer and table totals, and the per-word new-table rate."""

    sweep_no: int
    customers: int
    tables: int
    rate: float


@dataclass(frozen=True)
class GibbsSampler:
    """Per-shard sampling steps. RNGs are keyed by seed, step, sweep and shard, so task retries are deterministic."""

    context: PitmanYorPrior
    parent: PitmanYorPrior
    n_words: int
    n_shards: int
    n_samples: int
    seed: int

    def seat_contexts(
        self, sweep_no: int, shard: Columns, draws: np.ndarray
    ) -> Columns:
        """Resample a bigram shard's table counts, or initialise them in sweep 0."""
        _, words, contexts, customers = shard["repeated"]
        if sweep_no:
            order = np.argsort(draws["word"])
            rng = self._random("contexts", sweep_no, shard["shard"])
            rates = draws["rate"][order][contexts] * draws["share"][order][words]
            tables = self.context.reseat(customers, rates, rng)
        else:
            tables = self.context.first_seating(customers)
        samples = [*shard.get("joiners", []), customers - tables][-self.n_samples :]
        return {"joiners": samples, "n_joiners": int(samples[-1].sum())}

    def report(self, shard: Columns) -> Columns:
        """Sum a bigram shard's latest ``joiners`` by context and by word, and route the sums to the word shards."""
        (hashes, words, contexts, _), joiners = shard["repeated"], shard["joiners"][-1]
        context_sums, word_sums = (
            np.bincount(indices, joiners, len(hashes)).astype(np.int64)
            for indices in (contexts, words)
        )
        routing = {
            "shard": hash_to_shard(hashes, self.n_shards),
            "sender": np.full(len(hashes), shard["shard"]),
        }
        return routing | {
            "word": hashes,
            "joined_after": context_sums,
            "joined_at": word_sums,
        }

    def seat_parent(
        self, sweep_no: int, rate: float, shard: Columns, reports: np.ndarray
    ) -> Columns:
        """Resample a word shard's parent table counts, and record which bigram shards need its new draws."""
        (hashes, counts), (senders, words, *joiner_sums) = shard["vocabulary"], (
            reports[name] for name in REPORT_DTYPE.names
        )
        word_ids = hashes.searchsorted(words)
        context_tables, customers = (
            counts - np.bincount(word_ids, sums, len(counts)).astype(np.int64)
            for sums in joiner_sums
        )
        rng = self._random("parent", sweep_no, shard["shard"])
        tables = self.parent.reseat(customers, np.full(len(counts), rate), rng)
        samples = [*shard.get("seatings", []), context_tables, customers, tables][
            -3 * self.n_samples :
        ]
        return {
            "seatings": samples,
            "askers": [senders, word_ids],
            "n_tables": int(tables.sum()),
        }

    def parent_after(self, sweep_no: int, customers: int, tables: int) -> ParentState:
        """Build the parent state from the given totals, sampling its new-table rate."""
        rate = self.parent.table_rates(tables, self._random("rate", sweep_no)) / (
            self.n_words + 1
        )
        return ParentState(sweep_no, customers, tables, rate)

    def total_weight(self, parent: ParentState, shard: Columns) -> Columns:
        """Return a word shard's contribution to the *mass*, the total weight of the sampled parent distribution."""
        return {"weight": [self._weights(parent, shard).sum()]}

    def unknown_weight(self, parent: ParentState) -> float:
        """Return the out-of-vocabulary token's contribution to the mass."""
        return self._weights(
            parent, {"shard": self.n_shards, "seatings": [np.zeros(1)] * 3}
        )[0]

    def offer(self, parent: ParentState, mass: float, shard: Columns) -> Columns:
        """Emit the sampled context rate and parent probability of each word that a bigram shard reported."""
        (requesters, word_ids), hashes = shard["askers"], shard["vocabulary"][0]
        rates = self.context.table_rates(
            shard["seatings"][-3],
            self._random("rates", parent.sweep_no, shard["shard"]),
        )
        draws = {
            "word": hashes,
            "rate": rates,
            "share": self._weights(parent, shard) / mass,
        }
        return {"shard": requesters} | {
            name: values[word_ids] for name, values in draws.items()
        }

    def rescaled_rate(
        self, prev_state: ParentState | None, mass: float | None, customers: int
    ) -> float:
        """Return the parent's rate for a new customer count by resampling the mass and rescaling the rate to match."""
        if prev_state is None:
            return self.parent_after(0, customers, self.n_words).rate
        new_mass = self._random("mass", prev_state.sweep_no).standard_gamma(
            self.parent.strength + customers
        )
        return prev_state.rate * (new_mass / mass) ** self.parent.discount

    def sampled_values(
        self, seatings: Sequence[np.ndarray], parents: Sequence[ParentState]
    ) -> np.ndarray:
        """Return one row per word with two columns per sample: unnormalised backoff weight and parent probability."""
        columns, base_prob = [], 1 / (self.n_words + 1)
        for (context_tables, customers, tables), parent in zip(
            itertools.batched(seatings, 3), parents, strict=True
        ):
            columns.append(
                self.context.strength + self.context.discount * context_tables
            )
            columns.append(
                self.parent.predictive(
                    customers, tables, parent.customers, parent.tables, base_prob
                )
            )
        return np.column_stack(columns).astype(np.float32)

    def _weights(self, parent: ParentState, shard: Columns) -> np.ndarray:
        rng = self._random("weights", parent.sweep_no, shard["shard"])
        return self.parent.dish_weights(*shard["seatings"][-2:], parent.rate, rng)

    def _random(self, step: str, sweep_no: int, shard: int = 0) -> np.random.Generator:
        return np.random.default_rng([self.seed, sweep_no, shard, *step.encode()])
