"""Helpers for vectorised text processing in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from docviews.llm.arrays import sizes_to_offsets, slice_by_size

BLOCK_BYTES = 2 << 20

BlockFunction = Callable[[pa.Array], pa.Array]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_blocks(texts: pa.Array) -> Iterator[slice]:
    """Return slices of about ``BLOCK_BYTES`` each, without splitting any text."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), BLOCK_BYTES)


def map_texts(
    text: Column, func_factory: Callable[[], BlockFunction], return_type: str
) -> Column:
    """Map each non-null text to a value. Each task calls ``func_factory`` once and applies the result to every block."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        block_func = None
        for texts in batches:
            block_func = block_func or func_factory()
            for block in text_blocks(texts):
                yield block_func(texts[block])

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it in a pushed-down filter.
    return F.arrow_udf(apply, return_type).asNondeterministic()(text)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace, returning the flattened words and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    word_counts = np.diff(
        sizes_to_offsets(is_word)[sizes_to_offsets(word_lists.value_lengths())]
    )
    return words.filter(is_word).dictionary_encode(), word_counts


def hash_words(words: pa.DictionaryArray) -> np.ndarray:
    """Return the unsigned XXH64 hash of each word, hashing each distinct word only once."""
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[words.indices.to_numpy()]
