"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Results
are staged as Parquet in shared storage and read back, so losing an executor recomputes at most one stage.
Every stage except the last returns exactly ``DOCUMENT_COLUMNS``. All stages return empty output for empty
input, process text without truncation, and pass through nulls in ``doc_id``, ``source`` and ``n_chars``.
"""

from __future__ import annotations

import argparse
import os
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docviews.llm import jobs
from docviews.llm.language import fit_language_identifier, filter_by_language
from docviews.session import build_session
from docviews.storage import delete_staged, stage_with_cleanup

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents, relabel all documents, and drop unknown languages.

    Text that is null, empty or has no letters is always dropped. If no document is labelled, nothing else is dropped.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    identifier = fit_language_identifier(docs)
    return (
        filter_by_language(docs, identifier)
        if identifier.languages
        else docs.filter(F.col("text").rlike(r"\p{L}"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the document with the smallest id in each cluster.

    Exact duplicate rows fall into one cluster, as do all blank texts.
    """
    return jobs.NEAR_DUPLICATE_SIMHASH.deduplicate(docs.select(*DOCUMENT_COLUMNS))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with surrogates and recompute ``n_chars`` for those rows. Other rows are unchanged."""
    pseudonymised = jobs.create_pseudonymiser().replace(
        docs.select(*DOCUMENT_COLUMNS), count_as="n_replaced"
    )
    return pseudonymised.withColumn(
        "n_chars", F.expr("IF(n_replaced > 0, length(text), n_chars)")
    ).drop("n_replaced")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the training mix; each appears zero, one or two times with its original id.

    A null source is treated as a separate source. Null or blank text has no words, so it does not count
    against its source's budget.
    """
    return jobs.build_training_mix(docs.select(*DOCUMENT_COLUMNS)).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the manifest that assigns each row's chunks to sequences; upsampled documents are packed once per copy.

    Null or empty text produces a single chunk containing only the end-of-document token.
    """
    return jobs.build_packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("pii", replace_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, stages: Sequence[tuple[str, Stage]] = STAGES
) -> DataFrame:
    """Run the stages in order on the ``documents`` table of a data folder."""
    docs = jobs.read_table(spark, sf_dir)
    for _, stage_fn in stages:
        result = stage_with_cleanup(spark, partial(stage_fn, spark, docs, sf_dir))
        delete_staged(docs)
        docs = result
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument("--to", required=True, help="new folder for the result")
    parser.add_argument(
        "--sequences",
        action="store_true",
        help="write the token ids instead of where each piece lies",
    )
    args = parser.parse_args(argv)
    if not os.environ.get(jobs.SURROGATE_KEY_ENV_VAR):
        parser.error(
            f"set {jobs.SURROGATE_KEY_ENV_VAR} to a secret, or anyone could reproduce the surrogates"
        )
    spark = SparkSession.getActiveSession() or build_session()
    result = (
        jobs.build_packed_sequences(run(spark, args.data, STAGES[:-1]))
        if args.sequences
        else run(spark, args.data)
    )
    result.write.parquet(args.to)


if __name__ == "__main__":
    main()
