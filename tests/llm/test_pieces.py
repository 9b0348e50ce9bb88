"""Tests for encoding and decoding against the SentencePiece library, and for batched merges against sequential BPE."""

import hashlib
import itertools
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from docviews.llm import jobs
from docviews.llm.merge_rounds import ABSORBED, BpeMerger
from docviews.llm.piece_model import PieceModel
from docviews.llm.pieces import Decoder, Encoder, decode_ids, encode_documents
from tests.llm.corpus import make_edge_case_rows
from tests.support.compare import assert_same_rows, get_executed_plan
from tests.support.folders import make_df

# Serialised protobuf fields that override a model file's settings when appended to it.
NO_LEADING_SPACE = b"\x1a\x02\x18\x00"
UNIGRAM_TYPE = b"\x12\x02\x18\x01"

FRAGMENTS = [
    *"  ▁\n\t\x00\ufffd.,=-_aeinrst01é漢😀𝒳",
    "    ",
    "the",
    "ing",
    "<s>",
    "<0x41>",
    "стр",
    "e\u0301",
]


@pytest.fixture(scope="module")
def content():
    return Path(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL_FILE).read_bytes()


@pytest.fixture(scope="module")
def library(content):
    return sentencepiece.SentencePieceProcessor(model_proto=content)


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(jobs.PIECE_MODEL_FILE)


def reference_bpe_merge(word, scores):
    parts = list(word)
    while pairs := [
        (-scores[a + b], i)
        for i, (a, b) in enumerate(itertools.pairwise(parts))
        if a + b in scores
    ]:
        _, i = min(pairs)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


@pytest.mark.parametrize("seed", range(30))
def test_small_window_merges_match_reference_bpe_with_random_scores_and_ties(
    seed, monkeypatch
):
    for name, value in {"STRIDE": 5, "OVERLAP": 2, "PORTION": 64}.items():
        monkeypatch.setattr(f"docviews.llm.merge_rounds.{name}", value)
    rng, pieces = random.Random(seed), list("abc")
    while len(pieces) < 40:
        pieces = list(
            dict.fromkeys([*pieces, rng.choice(pieces[:12]) + rng.choice(pieces[:12])])
        )
    scores = {piece: rng.randrange(6) for piece in pieces}
    pairs = itertools.product(enumerate(pieces), repeat=2)
    merges = {
        (i, j): pieces.index(a + b) for (i, a), (j, b) in pairs if a + b in scores
    }
    words = [
        "".join(
            rng.choice(pieces) * rng.randint(1, 6) for _ in range(rng.randint(1, 6))
        )
        for _ in range(20)
    ]

    symbols = np.array([pieces.index(letter) for letter in "".join(words)], np.int32)
    tokens = BpeMerger(merges, list(scores.values()))(
        symbols, np.array(list(map(len, words)))
    )
    expected = [part for word in words for part in reference_bpe_merge(word, scores)]
    assert [pieces[token] for token in tokens if token != ABSORBED] == expected


@pytest.mark.parametrize("setting", [b"", NO_LEADING_SPACE])
def test_encode_and_decode_match_sentencepiece_on_random_input(content, setting):
    library = sentencepiece.SentencePieceProcessor(model_proto=content + setting)
    rng = random.Random(0)
    model = PieceModel.parse(content + setting)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(5000)]
    assert Encoder(model).prepare()(pa.array(texts)).to_pylist() == library.encode(
        texts
    )

    id_pool = [
        0,
        1,
        2,
        *library.encode("  a ▁b\n𝒳"),
        *(library.piece_to_id(f"<0x{byte:02X}>") for byte in "▁ é".encode()),
    ]
    id_lists = library.encode(texts) + [
        rng.choices(id_pool, k=rng.randrange(8)) for _ in range(5000)
    ]
    assert Decoder(model)(pa.array(id_lists)).to_pylist() == [
        library.decode(ids) for ids in id_lists
    ]


def test_very_long_words_encode_correctly_in_linear_time(model, library):
    rng = random.Random(0)
    repetitive_texts = [
        prefix + pattern * (300_000 // len(pattern))
        for prefix in ("", "x")
        for pattern in (" ", "a", "-", "ab", "ana", "=")
    ]
    texts = [
        *repetitive_texts,
        *(
            "".join(rng.choices(alphabet, k=300_000))
            for alphabet in ("acgt", "eraton", "-=")
        ),
    ]
    assert Encoder(model).prepare()(pa.array(texts)).to_pylist() == library.encode(
        texts
    )


def test_edge_case_rows_round_trip_without_shuffle(odd, model, library):
    round_trip_df = encode_documents(odd, model).withColumn(
        "text", decode_ids(F.col("ids"), model)
    )
    encoded_rows = [
        (row[0], library.encode(row[1] or "")) for row in make_edge_case_rows()
    ]
    assert_same_rows(
        round_trip_df,
        [(doc_id, ids, library.decode(ids)) for doc_id, ids in encoded_rows],
    )
    assert (
        "Exchange" not in get_executed_plan(round_trip_df)
        and get_executed_plan(round_trip_df).count("ArrowEvalPython") == 2
    )


def test_handles_empty_input_nulls_invalid_utf8_and_unknown_ids(
    spark, empty, model, library
):
    assert (
        encode_documents(empty, model).select(decode_ids(F.col("ids"), model)).isEmpty()
    )
    # The invalid UTF-8 bytes are synthetic test data.
    for text_expr, expected_text in [
        ("string(NULL)", ""),
        ("string(X'61FF')", "a\ufffd"),
    ]:
        docs = spark.range(1).selectExpr("id AS doc_id", f"{text_expr} AS text")
        assert_same_rows(
            encode_documents(docs, model), [(0, library.encode(expected_text))]
        )
    ids_df = make_df(spark, "ids array<bigint>", zip([None, [], [None, -1, 2**40]]))
    assert_same_rows(
        ids_df.select(decode_ids(F.col("ids"), model)),
        zip(["", "", library.decode([0, 0, 0])]),
    )


def test_rejects_non_bpe_model(content):
    with pytest.raises(ValueError, match="is not BPE"):
        PieceModel.parse(content + UNIGRAM_TYPE)


def test_job_digests_match_sentencepiece_ids_and_texts(spark, data_dir, library):
    def make_expected_row(doc_id, ids):
        texts = ",".join(map(str, ids)), library.decode(ids)
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    docs = jobs.read_table(spark, data_dir).collect()
    expected = [
        make_expected_row(doc.doc_id, library.encode(doc.text or "")) for doc in docs
    ]
    assert_same_rows(jobs.round_trip_pieces(spark, data_dir), expected)
