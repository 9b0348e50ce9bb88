"""Pack documents into training sequences using shortest-pack-first histogram packing.

Based on Krell et al., "Efficient sequence packing without cross-contamination" (2021). Planning
uses only the length histogram, so the size of the plan depends on the sequence length rather
than the corpus size.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docviews.llm.arrays import to_list_array, sizes_to_offsets, ranges
from docviews.llm.texts import BlockFunction, map_texts, text_or_empty
from docviews.llm.tokenizer import TokenizerFile
from docviews.operators.ordering import add_row_numbers
from docviews.operators.sizing import spread
from docviews.storage import stage

ID_BYTES = 4
SLOT_COLUMNS = [
    "length",
    "first_rank",
    "n_pieces",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


@dataclass(order=True)
class PackingPattern:
    """A layout shared by ``count`` sequences, each containing ``lengths[n]`` pieces of ``n`` tokens."""

    used: int
    count: int
    lengths: Counter = field(compare=False)


def split_into_pieces(
    docs: DataFrame, tokenizer: TokenizerFile, capacity: int = 1024, eos_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it into pieces of at most ``capacity`` tokens.

    Returns ``(doc_id, start, length, doc_tokens, ids)``, where ``ids`` holds little-endian uint32 token
    ids. Null or empty text produces one piece containing only ``eos_id``. Every row is processed,
    including duplicates and rows with a null id.
    """
    tokenized = map_texts(
        text_or_empty(),
        lambda: _make_splitter(tokenizer, capacity, eos_id),
        "STRUCT<n: BIGINT, pieces: ARRAY<BINARY>>",
    )
    return (
        spread(docs.select("doc_id", "text"))
        .select("doc_id", tokenized.alias("cut"))
        .selectExpr("doc_id", "cut.n AS doc_tokens", "cut.pieces")
        .selectExpr("doc_id", "doc_tokens", "posexplode(pieces) AS (piece_no, ids)")
        .selectExpr(
            "doc_id",
            f"piece_no * {capacity:d}L AS start",
            f"octet_length(ids) DIV {ID_BYTES} AS length",
            "doc_tokens",
            "ids",
        )
    )


def assign_pieces_to_sequences(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have ``doc_id``, ``start`` and ``length`` columns.

    Sequences are numbered from 0 and filled without gaps. Pieces of the same length are assigned to
    slots in ``doc_id`` and ``start`` order; duplicate rows each get their own slot. Other columns are
    preserved, but existing ``sequence_id`` and ``offset`` columns are overwritten. Raises ``ValueError``
    if any length is null or not between 1 and ``capacity``.

    Ranks come from a range-partitioned sort, which splits a skewed length across tasks. The histogram has
    at most ``capacity`` rows and the plan at most twice as many patterns, so the slot table is broadcast.
    """
    pieces = pieces.drop("sequence_id", "offset")
    length = F.when(F.col("length").between(1, capacity), F.col("length")).alias(
        "length"
    )
    staged = stage(
        pieces.select(
            length,
            F.struct("*").alias("piece"),
            F.monotonically_increasing_id().alias("row_no"),
        )
    )
    histogram = dict(staged.groupBy("length").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}."
        )

    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_patterns(histogram, capacity))
    )
    ranked = add_row_numbers(
        staged, ["length", "piece.doc_id", "piece.start", "row_no"], "rank"
    )
    return (
        ranked.join(F.broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < first_rank + n_pieces")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate assigned pieces into ``(sequence_id, lengths, ids)`` rows.

    ``lengths`` lists the piece lengths for building an attention mask. A sequence is padded to
    ``capacity`` unless its length is a power of two, which is already a valid batch shape.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.expr("sort_array(collect_list(struct(offset, length, ids))) AS p")
    )
    ids = F.expr("aggregate(p.ids, X'', (head, piece) -> concat(head, piece))")
    is_power_of_two = F.expr(
        "bit_count(element_at(p, -1).offset + element_at(p, -1).length) = 1"
    )
    padded = F.rpad(
        ids, capacity * ID_BYTES, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        F.col("p.length").alias("lengths"),
        F.when(is_power_of_two, ids).otherwise(padded).alias("ids"),
    )


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Assign pieces, longest first, to the shortest existing packs, creating new packs when they do not fit.

    New packs hold as many pieces of the current length as fit. Each length splits at most one pattern
    or creates at most two, which bounds the number of patterns.
    """
    packs: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and packs and packs[0].used + length <= capacity:
            shortest = heapq.heappop(packs)
            n_extended = min(remaining, shortest.count)
            if n_extended < shortest.count:
                heapq.heappush(
                    packs,
                    PackingPattern(
                        shortest.used, shortest.count - n_extended, shortest.lengths
                    ),
                )
            heapq.heappush(
                packs,
                PackingPattern(
                    shortest.used + length,
                    n_extended,
                    shortest.lengths + Counter([length]),
                ),
            )
            remaining -= n_extended
        n_full, n_leftover = divmod(remaining, capacity // length)
        for count, n_pieces in ((n_full, capacity // length), (1, n_leftover)):
            if count and n_pieces:
                heapq.heappush(
                    packs,
                    PackingPattern(
                        n_pieces * length, count, Counter({length: n_pieces})
                    ),
                )
    return sorted(packs, reverse=True)


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """Map each pattern and length to its range of 1-based ranks among all pieces sorted by length."""
    slots, first_sequence = [], 0
    for pattern in patterns:
        offset = 0
        for length, per_sequence in pattern.lengths.items():
            slots.append(
                (
                    length,
                    pattern.count * per_sequence,
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            offset += length * per_sequence
        first_sequence += pattern.count
    lengths, n_pieces, *placement_columns = (
        np.array(sorted(slots), np.int64).reshape(-1, 5).T
    )
    return pa.table(
        [lengths, 1 + sizes_to_offsets(n_pieces)[:-1], n_pieces, *placement_columns],
        SLOT_COLUMNS,
    )


def _make_splitter(
    tokenizer: TokenizerFile, capacity: int, eos_id: int
) -> BlockFunction:
    encode = tokenizer.encoder()

    def tokenize_and_split(texts: pa.Array) -> pa.Array:
        encoded = encode(texts)
        sizes = encoded.value_lengths().to_numpy().astype(np.int64) + 1
        ids = np.insert(
            encoded.flatten().to_numpy(), np.cumsum(sizes - 1), eos_id
        ).astype("<u4", copy=False)
        n_pieces = -(-sizes // capacity)
        starts = np.repeat(sizes_to_offsets(sizes)[:-1], n_pieces) + capacity * ranges(
            np.zeros_like(sizes), n_pieces
        )
        offsets = pa.array(ID_BYTES * np.append(starts, len(ids)), pa.int32())
        pieces = pa.Array.from_buffers(
            pa.binary(), len(starts), [None, offsets.buffers()[1], pa.py_buffer(ids)]
        )
        return pa.StructArray.from_arrays(
            [sizes, to_list_array(pieces, n_pieces)], ["n", "pieces"]
        )

    return tokenize_and_split
