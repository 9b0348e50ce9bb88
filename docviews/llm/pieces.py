"""SentencePiece encoding and decoding of whole texts, matching the output of the reference library.

Both are maps over blocks of rows, so there is no shuffle and failed tasks can be retried safely. Each
row is processed independently, regardless of its id or any duplicates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docviews.llm.arrays import to_list_array, sizes_to_offsets, slice_by_size
from docviews.llm.merge_rounds import ABSORBED, BpeMerger
from docviews.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PieceModel,
)
from docviews.llm.texts import (
    BLOCK_BYTES,
    BlockFunction,
    flatten_to_bytes,
    map_texts,
    text_or_empty,
)
from docviews.operators.sizing import spread

N_CODE_POINTS = 0x110000


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return ``(doc_id, ids)`` for every row, without BOS or EOS ids. Null or empty text yields an empty list.

    Invalid UTF-8 bytes are treated as the replacement character.
    """
    ids = map_texts(
        F.make_valid_utf8(text_or_empty()), Encoder(model).prepare, "ARRAY<INT>"
    )
    return spread(docs.select("doc_id", "text")).select("doc_id", ids.alias("ids"))


def decode_ids(ids: Column, model: PieceModel) -> Column:
    """Decode each id list to text. Null lists are treated as empty, and null or out-of-range ids as unknown."""
    decode = Decoder(model)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for block in slice_by_size(
                id_lists.value_lengths().to_numpy(), BLOCK_BYTES // 4
            ):
                yield decode(id_lists[block])

    return F.arrow_udf(apply, "STRING").asNondeterministic()(F.coalesce(ids, F.array()))


class Encoder:
    """Encodes texts as ids. A symbol is a piece id, or ``n_ids`` plus the code point if out of vocabulary.

    Texts are split into words between any two characters that are never adjacent in a piece, since no
    merge can cross that boundary. BPE merges then run once per distinct word in a block.
    """

    def __init__(self, model: PieceModel):
        vocab = {
            piece: id_
            for id_, piece in enumerate(model.pieces)
            if model.kinds[id_] == NORMAL
        }
        self.n_ids = len(model.pieces)
        self.adds_space = model.adds_space
        alphabet = sorted({SPACE_MARK, *"".join(vocab)})
        symbols = {char: self.n_ids + ord(char) for char in alphabet} | vocab
        splits = (
            (piece[:i], piece[i:], id_)
            for piece, id_ in vocab.items()
            for i in range(1, len(piece))
        )
        merges = {
            (symbols[a], symbols[b]): id_
            for a, b, id_ in splits
            if a in symbols and b in symbols
        }
        self.merge = BpeMerger(merges, model.scores)
        self.alphabet = np.array([(ord(char), symbols[char]) for char in alphabet]).T
        char_bigrams = {
            (ord(a), ord(b)) for piece in vocab for a, b in zip(piece, piece[1:])
        }
        self.neighbours = np.array(sorted(char_bigrams), int).reshape(-1, 2).T
        self.byte_ids = np.array(
            [model.pieces.index(f"<0x{byte:02X}>") for byte in range(256)]
        )

    def prepare(self) -> BlockFunction:
        """Build one task's encode function and its code point lookup tables, which are too large to serialise."""
        char_index = np.zeros(N_CODE_POINTS, np.int32)
        symbols = np.arange(N_CODE_POINTS, dtype=np.int32) + self.n_ids
        mergeable_chars = np.unique(self.neighbours)
        char_index[mergeable_chars], symbols[self.alphabet[0]] = (
            np.arange(len(mergeable_chars)) + 1,
            self.alphabet[1],
        )
        for table in (char_index, symbols):
            table[ord(" ")] = table[ord(SPACE_MARK)]
        is_unmergeable = np.ones((len(mergeable_chars) + 1,) * 2, bool)
        is_unmergeable[*char_index[self.neighbours]] = False

        def encode(texts: pa.Array) -> pa.ListArray:
            code_points, text_offsets = self._code_points(texts)
            is_boundary = np.ones(len(code_points) + 1, bool)
            for start in range(0, len(code_points), BLOCK_BYTES):
                char_ids = char_index[code_points[start : start + BLOCK_BYTES + 1]]
                is_boundary[start + 1 : start + len(char_ids)] = is_unmergeable[
                    char_ids[:-1], char_ids[1:]
                ]
            is_boundary[text_offsets] = True
            word_offsets = np.flatnonzero(is_boundary)
            words = _to_binary_array(code_points, 4 * word_offsets).dictionary_encode()
            dict_bytes, dict_offsets = flatten_to_bytes(words.dictionary)
            ids = self._ids(symbols[dict_bytes.view("<u4")], dict_offsets // 4).take(
                words.indices
            )
            return pa.ListArray.from_arrays(
                ids.offsets.take(word_offsets.searchsorted(text_offsets)), ids.values
            )

        return encode

    def _code_points(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        (data, offsets), sizes = (
            flatten_to_bytes(texts),
            pc.utf8_length(texts).to_numpy(),
        )
        if self.adds_space:
            data = np.insert(data, offsets[:-1][sizes > 0], ord(" "))
            sizes = sizes + (sizes > 0)
        return np.frombuffer(
            str(data, "utf-8").encode("utf-32-le"), "<u4"
        ), sizes_to_offsets(sizes)

    def _ids(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Apply BPE merges to each word, then byte fallback to any remaining out-of-vocabulary characters."""
        tokens = self.merge(symbols, np.diff(offsets))
        oov_chars = tokens[tokens >= self.n_ids] - self.n_ids
        counts = (tokens != ABSORBED).astype(np.int8)
        counts[tokens >= self.n_ids] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], oov_chars, "right"
        )
        ids = np.repeat(tokens, counts)
        oov_bytes = oov_chars.astype("<u4").tobytes().decode("utf-32-le").encode()
        ids[ids >= self.n_ids] = self.byte_ids[np.frombuffer(oov_bytes, np.uint8)]
        return to_list_array(ids, np.diff(sizes_to_offsets(counts)[offsets]))


class Decoder:
    """Decodes ids to texts. Control ids produce no output, and each invalid UTF-8 byte becomes U+FFFD."""

    def __init__(self, model: PieceModel):
        def decode_piece(piece: str, kind: int, strip_prefix: str) -> bytes:
            if kind == BYTE:
                return bytes.fromhex(piece[3:5])
            special_surfaces = {UNKNOWN: model.unknown_surface, CONTROL: ""}
            return special_surfaces.get(
                kind, piece.removeprefix(strip_prefix).replace(SPACE_MARK, " ")
            ).encode()

        # The table holds the surface form of every id, followed by the variants used at the start of a text.
        prefixes = ("", SPACE_MARK * model.adds_space)
        entries = list(zip(model.pieces, model.kinds))
        surfaces = [
            decode_piece(*entry, prefix) for prefix in prefixes for entry in entries
        ]
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.is_control = np.array(model.kinds) == CONTROL
        self.unknown = model.kinds.index(UNKNOWN)

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        raw_ids = id_lists.flatten().fill_null(-1).to_numpy()
        row_offsets = sizes_to_offsets(id_lists.value_lengths())
        ids = np.where(
            (raw_ids >= 0) & (raw_ids < len(self.is_control)), raw_ids, self.unknown
        )
        is_control = self.is_control[ids]
        non_control = np.flatnonzero(~is_control)
        first_indices = non_control.searchsorted(row_offsets)
        ids[non_control[first_indices[first_indices < len(non_control)]]] += len(
            self.is_control
        )

        # A multi-byte character cannot span a control id, so split at control ids as well as row boundaries.
        splits, (data, offsets) = np.union1d(
            row_offsets, np.flatnonzero(is_control)
        ), flatten_to_bytes(self.surfaces.take(ids))
        data, offsets = flatten_to_bytes(
            _decode_utf8(_to_binary_array(data, offsets[splits]))
        )
        return _to_binary_array(data, offsets[splits.searchsorted(row_offsets)]).cast(
            pa.string()
        )


def _to_binary_array(data: np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)


def _decode_utf8(segments: pa.Array) -> pa.Array:
    try:
        return segments.cast(pa.large_string())
    except pa.ArrowInvalid:
        escaped = (
            segment.decode(errors="surrogateescape") for segment in segments.to_pylist()
        )
        return pa.array(
            [re.sub(r"[\udc80-\udcff]", "\ufffd", text) for text in escaped],
            pa.large_string(),
        )
