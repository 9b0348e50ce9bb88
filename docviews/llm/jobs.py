"""Jobs that run each operator with its production settings on the tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality) and
``embeddings`` (vec_id, embedding). Jobs that train a model hold out one fold, chosen by a checksum of
the id, and flag its rows so that every run can also be used to evaluate the model.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docviews.llm import (
    language,
    language_model,
    mixing,
    neighbours,
    packing,
    pieces,
    quality,
    token_counts,
)
from docviews.llm.piece_model import PieceModel
from docviews.llm.simhash import SimHash
from docviews.llm.surrogates import Pseudonymiser
from docviews.llm.tokenizer import TokenizerFile
from docviews.storage import new_folder_path

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 512
SEQUENCE_LENGTH = 1024
NEAR_DUPLICATE_SIMHASH = SimHash(shingle_words=3, max_distance=3)
SOURCE_WEIGHTS = (5, 2, 1)
QUERY_STRIDE = 100

SURROGATE_KEY_ENV_VAR = "DOCVIEWS_SURROGATE_KEY"
DEFAULT_SURROGATE_KEY = "docviews"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return a fold membership predicate based on the CRC-32 of ``doc_id``. Null ids match every fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(True)
    )


def count_tokens(
    spark: SparkSession, data_dir: str, cache_folder: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document. Pass a persistent ``cache_folder`` to reuse counts across runs."""
    cache_folder = cache_folder or new_folder_path(spark, "token-counts")
    counts = token_counts.count_tokens(
        read_table(spark, data_dir), TokenizerFile.load(TOKENIZER_FILE), cache_folder
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    groups = NEAR_DUPLICATE_SIMHASH.groups(read_table(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def build_training_mix(docs: DataFrame) -> mixing.Mix:
    """Plan a mix of 1.5 times the corpus word count, capped at two epochs per source and favouring plain prose."""
    weights = mixing.cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.plan_mix(
        docs,
        weights,
        mixing.word_count(),
        mixing.prose_weight(),
        budget_share=1.5,
        max_epochs=2,
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the training mix takes from each document, along with its source's target."""
    return build_training_mix(read_table(spark, data_dir)).report()


def find_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth vector, excluding the vector itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.search_nearest(
        vectors, vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    )


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each piece's position in the packed sequences, with a checksum in place of its token ids."""
    doc_pieces = packing.split_into_pieces(
        docs, TokenizerFile.load(TOKENIZER_FILE), SEQUENCE_LENGTH
    )
    checksummed = doc_pieces.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
    )
    return packing.assign_pieces_to_sequences(checksummed, SEQUENCE_LENGTH)


def build_packed_sequences(docs: DataFrame) -> DataFrame:
    """Build the packed token sequences in the layout described by ``build_packing_manifest``."""
    doc_pieces = packing.split_into_pieces(
        docs, TokenizerFile.load(TOKENIZER_FILE), SEQUENCE_LENGTH
    )
    return packing.assemble_sequences(
        packing.assign_pieces_to_sequences(doc_pieces, SEQUENCE_LENGTH), SEQUENCE_LENGTH
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest for packing all documents into 1,024-token sequences."""
    return build_packing_manifest(read_table(spark, data_dir))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on two thirds of the labels and score every document."""
    docs = read_table(spark, data_dir)
    held_out = in_fold(1, 3)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    scored = quality.predict_quality(docs, quality.fit_quality_model(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on three quarters of the documents and return each document's predicted language and span count."""
    docs = read_table(spark, data_dir)
    held_out = in_fold(2, 4)
    predictions = language.predict_languages(
        docs, language.fit_language_identifier(docs.filter(~held_out))
    ).withColumn("held_out", held_out)
    return predictions.selectExpr(
        "doc_id", "held_out", "lang AS lang_pred", "score", "size(spans) AS n_spans"
    )


def create_pseudonymiser() -> Pseudonymiser:
    """Create a pseudonymiser keyed by ``DOCVIEWS_SURROGATE_KEY``, falling back to a non-secret key for testing."""
    if not os.environ.get(SURROGATE_KEY_ENV_VAR):
        logging.getLogger(__name__).warning(
            "%s is not set, so anyone can reproduce the surrogates.",
            SURROGATE_KEY_ENV_VAR,
        )
    return Pseudonymiser(os.environ.get(SURROGATE_KEY_ENV_VAR) or DEFAULT_SURROGATE_KEY)


def replace_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and secrets with surrogates and count the replacements in each document."""
    return create_pseudonymiser().replace(
        read_table(spark, data_dir).select("doc_id", "text"), count_as="n_replaced"
    )


def score_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on four fifths of the corpus and return each document's log probability and perplexity."""
    return language_model.score_documents(read_table(spark, data_dir), ~in_fold(1, 5))


def round_trip_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through SentencePiece, returning the token count and digests of the ids and decoded text."""
    model = PieceModel.load(PIECE_MODEL_FILE)
    return pieces.encode_documents(read_table(spark, data_dir), model).select(
        "doc_id",
        F.expr("bigint(size(ids)) AS n_tokens"),
        F.expr("sha2(array_join(CAST(ids AS ARRAY<STRING>), ','), 256) AS ids_sha256"),
        F.sha2(pieces.decode_ids(F.col("ids"), model), 256).alias("decoded_sha256"),
    )
