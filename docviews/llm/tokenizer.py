"""Load public tokenizer files once per task and use them to tokenize batches of texts."""

from __future__ import annotations

import hashlib
import itertools
import os
from dataclasses import dataclass, field
from importlib import metadata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from docviews.llm.arrays import to_list_array, sizes_to_offsets, slice_by_size
from docviews.llm.texts import BlockFunction, flatten_to_bytes

LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}
TOKEN_IDS_TYPE = pa.list_(pa.uint32())

# A task stops caching new words once the cached words and token ids reach this size.
MEMO_BYTES = 48 << 20

# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
UNICODE_WHITESPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a tokenizer file, serialized with each task so executors do not need a local copy."""

    library: str
    content: bytes = field(repr=False)

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> TokenizerFile:
        """Read a ``.json`` or ``.model`` file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        if path.suffix not in LIBRARY_BY_EXTENSION:
            raise ValueError(
                f"A tokenizer file must end in {' or '.join(LIBRARY_BY_EXTENSION)}: {name}"
            )
        return cls(LIBRARY_BY_EXTENSION[path.suffix], path.read_bytes())

    @property
    def version(self) -> str:
        """The SHA-256 digest of the tokenizer library's name and version and the file contents."""
        library_version = f"{self.library} {metadata.version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.content).hexdigest()

    def encoder(self) -> BlockFunction:
        """Return a function that encodes texts as token ids, with no added special tokens, truncation or padding."""
        if self.library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda texts: pa.array(
                processor.encode(texts.to_pylist(), num_threads=1), TOKEN_IDS_TYPE
            )
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if _supports_per_word_encoding(tokenizer):
            return _WordEncoder(tokenizer)
        return lambda texts: pa.array(
            [
                tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ],
            TOKEN_IDS_TYPE,
        )


def _supports_per_word_encoding(tokenizer: tokenizers.Tokenizer) -> bool:
    """Check for plain byte-level BPE: each byte is in one token, and no token spans a word and the next space."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, tokenizers.models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(
            token.content.isascii() and set(token.content).isdisjoint(" .,")
            for token in added_tokens
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    )


class _WordEncoder:
    """Encoder that caches token ids per distinct word and gives the same result as tokenizing whole texts."""

    def __init__(self, tokenizer: tokenizers.Tokenizer):
        vocabulary = tokenizer.get_vocab()
        self.tokenizer = tokenizer
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.words = pa.array([], pa.large_string())
        self.ids = pa.array([], TOKEN_IDS_TYPE)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = flatten_to_bytes(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        dict_encoded = words.dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, text_offsets)), ids.values
        )

    def _recall(self, distinct_words: pa.Array) -> pa.ListArray:
        match_indices = pc.index_in(self.words, distinct_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        uncached_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(
            len(uncached_words)
        )
        ids = pa.concat_arrays([self.ids, self._encode(uncached_words)])
        if self.words.nbytes + ids.nbytes < MEMO_BYTES:
            self.words, self.ids = pa.concat_arrays([self.words, uncached_words]), ids
        return ids.take(cache_indices)

    def _encode(self, words: pa.Array) -> pa.ListArray:
        """Encode words in batches, then split the token ids per word using byte offsets."""
        sizes = pc.binary_length(words).to_numpy()
        strings = words.to_numpy(zero_copy_only=False)
        batches = [
            strings[batch_slice].tolist() for batch_slice in slice_by_size(sizes, 1024)
        ]
        encodings = self.tokenizer.encode_batch_fast(
            batches, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.fromiter(
            itertools.chain.from_iterable(encoding.ids for encoding in encodings),
            np.uint32,
        )
        return to_list_array(
            ids,
            np.diff(
                np.searchsorted(
                    sizes_to_offsets(self.token_bytes[ids]), sizes_to_offsets(sizes)
                )
            ),
        )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries, spaces after definite non-whitespace, and periods or commas after a-z."""
    spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
    prev_bytes = data[spaces - 1]
    may_follow_whitespace = prev_bytes <= ord(" ")
    multibyte_indices = np.flatnonzero(prev_bytes >= 0x80)
    may_follow_whitespace[multibyte_indices] = np.isin(
        data[spaces[multibyte_indices] - 2], UNICODE_WHITESPACE_BYTES
    )
    punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    follows_letter = (data[punctuation - 1] >= ord("a")) & (
        data[punctuation - 1] <= ord("z")
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[~may_follow_whitespace]] = is_boundary[
        punctuation[follows_letter]
    ] = is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
