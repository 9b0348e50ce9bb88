"""Exact unigram and bigram counts for a corpus, stored in bounded-size shards.

The three tables store packed arrays in each row. *Blocks* hold the tokenised documents. *Bigram shards*
partition the distinct bigrams by a hash of both words, so a frequent word does not cause skew. *Word
shards* partition the distinct words. Each shard tracks which blocks request its keys.

A token is either an ASCII-lowercased word, identified by its 64-bit hash, or an end-of-text marker. The
marker is also the context of the next text's first word, so every token is a context exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from docviews.llm.arrays import (
    sizes_to_offsets,
    distinct,
    mix_hashes,
    assign_run_ids,
    find_run_starts,
    sort_keys,
)
from docviews.llm.shards import (
    PACKED_ARRAYS_TYPE,
    Columns,
    sum_columns,
    pack,
    receive,
    send,
    hash_to_shard,
    stage_wide_rows,
)
from docviews.llm.texts import text_blocks, text_or_empty
from docviews.llm.word_hashing import split_and_hash_words
from docviews.operators.rows import union_all
from docviews.operators.sizing import spread

END = xxhash.xxh64_intdigest(b" ")

# The two large shuffles (bigrams and their lookup responses) run in several passes to limit peak disk usage.
# A block's pass is its ID modulo the pass count. IDs step by powers of two, so an odd modulus balances the passes.
N_PASSES = 3
REQUESTER_COLUMNS = [f"users_{wave}" for wave in range(N_PASSES)]

# Statistics over the training tokens or bigrams: total, distinct, seen exactly once and seen exactly twice.
COUNT_STAT_COLUMNS = ["n_seen", "n_distinct", "n_once", "n_twice"]
PAIR_SHARD, WORD_SHARD = (
    ", ".join(
        [f"{column} {PACKED_ARRAYS_TYPE}" for column in (name, *REQUESTER_COLUMNS)]
        + [f"{column} BIGINT" for column in COUNT_STAT_COLUMNS]
    )
    for name in ("repeated", "vocabulary")
)

# Sent from a block to a key's shard: the key's training count in the block, and the index to return the result under.
WORD_USAGE_DTYPE = np.dtype(
    [("block", "i8"), ("n", "i4"), ("place", "i4"), ("word", "u8")]
)
BIGRAM_USAGE_DTYPE = np.dtype([("context", "u8"), *WORD_USAGE_DTYPE.descr])


class Block(NamedTuple):
    """A batch of complete documents. ``tokens`` holds indices into the block's sorted ``words`` array."""

    doc_ids: np.ndarray
    has_id: np.ndarray
    is_training: np.ndarray
    sizes: np.ndarray
    words: np.ndarray
    tokens: np.ndarray

    def pair_keys(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Encode the context and word of each selected token as a single integer key."""
        return (
            np.roll(self.tokens, 1)[selection] << len(self.words).bit_length()
            | self.tokens[selection]
        )

    def pair_ends(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode keys from ``pair_keys`` into word indices and context indices."""
        bits = len(self.words).bit_length()
        return keys & ((1 << bits) - 1), keys >> bits

    def training_tokens(self) -> np.ndarray:
        """Return a boolean mask of the tokens that belong to training documents."""
        return np.repeat(self.is_training, self.sizes)


@dataclass(frozen=True)
class BigramCounts:
    """The block, bigram and word tables, with ``COUNT_STAT_COLUMNS`` totals for bigrams and words.

    A bigram shard's ``repeated`` column holds its word hashes, then the word, context and count of each bigram
    seen more than once in training. A word shard's ``vocabulary`` holds the hashes and counts of its training
    words. ``REQUESTER_COLUMNS`` hold, per pass, the block ID, position and key ID of each pending lookup.
    """

    blocks: DataFrame
    pair_waves: list[DataFrame]
    words: DataFrame
    n_shards: int
    pair_tallies: Row
    word_tallies: Row


def count_bigrams(
    docs: DataFrame, is_training: Column, block_tokens: int
) -> BigramCounts:
    """Count words and bigrams in the training rows, and record the count lookups needed by all rows.

    A block ends with the document that reaches ``block_tokens``, which also bounds the expected keys per shard.
    """
    input_df = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(is_training, F.lit(False)),
        text_or_empty(),
    )
    tokenised_df = spread(input_df.toDF("doc_id", "is_training", "text")).mapInArrow(
        partial(_split_into_blocks, block_tokens),
        "block ARRAY<BINARY>, n_tokens BIGINT",
    )
    blocks_df = stage_wide_rows(
        tokenised_df.withColumn("shard", F.monotonically_increasing_id())
    )
    n_shards = sum_columns(blocks_df, "n_tokens").n_tokens // block_tokens + 1
    n_waves = min(N_PASSES, n_shards)

    usage_df = send(blocks_df, partial(_emit_word_usage, n_shards), WORD_USAGE_DTYPE)
    words_df = stage_wide_rows(
        receive([usage_df], partial(_count_words, n_waves), WORD_SHARD)
    )
    bigram_dfs = []
    for wave in range(n_waves):
        usage_df = send(
            blocks_df, partial(_emit_bigram_usage, n_shards, wave), BIGRAM_USAGE_DTYPE
        )
        bigram_dfs.append(
            stage_wide_rows(
                receive([usage_df], partial(_count_bigram_shard, n_waves), PAIR_SHARD)
            )
        )
    count_stats = sum_columns(union_all(bigram_dfs), *COUNT_STAT_COLUMNS), sum_columns(
        words_df, *COUNT_STAT_COLUMNS
    )
    return BigramCounts(blocks_df, bigram_dfs, words_df, n_shards, *count_stats)


def _split_into_blocks(
    block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        for rows in map(batch.__getitem__, text_blocks(batch["text"])):
            hashes, sizes = split_and_hash_words(pc.ascii_lower(rows["text"]))
            metadata = [
                rows["doc_id"].fill_null(0),
                rows["doc_id"].is_valid(),
                rows["is_training"],
            ]
            buffer.append(
                [
                    *map(np.array, metadata),
                    sizes + 1,
                    np.insert(hashes, np.cumsum(sizes), END),
                ]
            )
            if sum(len(part[-1]) for part in buffer) >= block_tokens:
                yield _build_block_row(buffer)
                buffer = []
    if buffer:
        yield _build_block_row(buffer)


def _build_block_row(parts: list[list[np.ndarray]]) -> pa.RecordBatch:
    *metadata, hashes = map(np.concatenate, zip(*parts))
    return pa.record_batch(
        {
            "block": [list(map(pack, Block(*metadata, *distinct(hashes))))],
            "n_tokens": [len(hashes)],
        }
    )


def _emit_word_usage(n_shards: int, row: Columns) -> Columns:
    block = Block(*row["block"])
    counts = np.bincount(
        block.tokens[block.training_tokens()], minlength=len(block.words)
    )
    return _build_usage_columns(
        hash_to_shard(block.words, n_shards),
        row["shard"],
        np.arange(len(counts)),
        counts,
        block.words,
    )


def _emit_bigram_usage(n_shards: int, wave: int, row: Columns) -> Columns:
    """Emit a block's bigram usage for one pass. A bigram's ``place`` is the position of one of its occurrences."""
    block = Block(*row["block"])
    context_terms, word_terms = _hash_terms(block.words, block.words)
    shards = hash_to_shard(
        np.roll(context_terms[block.tokens], 1) + word_terms[block.tokens], n_shards
    )
    selection = np.flatnonzero((np.arange(n_shards) % N_PASSES == wave)[shards])
    keys, order = sort_keys(block.pair_keys(selection))
    starts = find_run_starts(keys)
    selection = selection[order]
    (words, contexts), positions = block.pair_ends(keys[starts]), selection[starts]
    counts = np.diff(
        sizes_to_offsets(block.training_tokens()[selection])[
            np.append(starts, len(keys))
        ]
    )
    uses = _build_usage_columns(
        shards[positions], row["shard"], positions, counts, block.words[words]
    )
    return uses | {"context": block.words[contexts]}


def _hash_terms(
    contexts: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the context term and word term that sum to a bigram's hash."""
    return mix_hashes(mix_hashes(contexts, 0), 0), mix_hashes(np.uint64(0), words)


def _build_usage_columns(
    shards: np.ndarray,
    block_id: int,
    positions: np.ndarray,
    counts: np.ndarray,
    words: np.ndarray,
) -> Columns:
    block_ids = np.full(len(shards), block_id)
    return {
        "shard": shards,
        "block": block_ids,
        "place": positions,
        "n": counts,
        "word": words,
    }


def _count_words(n_waves: int, _: Columns, uses: np.ndarray) -> Columns:
    hashes, word_ids = distinct(uses["word"].copy())
    counts = np.bincount(word_ids, uses["n"]).astype(np.int64)
    in_vocabulary = counts > 0
    requesters = _build_requester_columns(
        n_waves, uses, in_vocabulary[word_ids], (np.cumsum(in_vocabulary) - 1)[word_ids]
    )
    return {
        "vocabulary": [hashes[in_vocabulary], counts[in_vocabulary]],
        **requesters,
        **_compute_count_stats(counts),
    }


def _count_bigram_shard(n_waves: int, _: Columns, uses: np.ndarray) -> Columns:
    """Aggregate the bigram counts of one shard.

    Repeated bigrams get IDs starting at 1. Singletons share ID 0 and are only reported to blocks that do not
    contain the training occurrence.
    """
    contexts, words, partial_counts = (
        uses[name].copy() for name in ("context", "word", "n")
    )
    first_indices, bigram_ids = _group_bigrams(contexts, words)
    counts = np.bincount(bigram_ids, partial_counts).astype(np.int64)
    repeated = np.flatnonzero(counts > 1)
    hashes, word_ids = distinct(
        np.concatenate(
            [words[first_indices[repeated]], contexts[first_indices[repeated]]]
        )
    )
    word_ids = word_ids.reshape(2, -1)
    _, order = sort_keys(word_ids[0] * len(hashes) + word_ids[1])
    key_ids = np.zeros(len(counts), np.int64)
    key_ids[repeated[order]] = np.arange(1, len(repeated) + 1)
    requesters = _build_requester_columns(
        n_waves,
        uses,
        counts[bigram_ids] > np.minimum(partial_counts, 1),
        key_ids[bigram_ids],
    )
    return {
        "repeated": [hashes, *word_ids[:, order], counts[repeated[order]]],
        **requesters,
        **_compute_count_stats(counts),
    }


def _group_bigrams(
    contexts: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one input index per distinct bigram, and each input's bigram ID. Colliding bigrams differ by word."""
    # Bigram hashes within a shard share their leading bits, so rehash them.
    hashes, order = sort_keys(mix_hashes(np.add(*_hash_terms(contexts, words)), 0))
    words = words[order]
    if ((hashes[1:] == hashes[:-1]) & (words[1:] != words[:-1])).any():
        word_order = np.lexsort([words, hashes])
        words = words[word_order]
        order = order[word_order]
    starts = find_run_starts(hashes, words)
    return order[starts], assign_run_ids(starts, order)


def _build_requester_columns(
    n_waves: int, uses: np.ndarray, needs_response: np.ndarray, key_ids: np.ndarray
) -> Columns:
    """Split pending lookups into one column per pass, so each pass reads and responds to only its own blocks."""
    pending = np.flatnonzero(needs_response)
    columns = uses["block"][pending], uses["place"][pending], key_ids[pending]
    waves = columns[0] % n_waves
    return {
        name: [column[waves == wave] for column in columns]
        for wave, name in enumerate(REQUESTER_COLUMNS)
    }


def _compute_count_stats(counts: np.ndarray) -> dict[str, int]:
    return {
        name: int(values.sum())
        for name, values in zip(
            COUNT_STAT_COLUMNS, (counts, counts > 0, counts == 1, counts == 2)
        )
    }
