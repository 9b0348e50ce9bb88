"""Text processing jobs for stored documents, from tokenization to building the inverted index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docviews.catalog.folder import DataFolder
from docviews.catalog.schemas import TEXT_FIELDS
from docviews.catalog.views import MOVIES
from docviews.operators.sizing import spread
from docviews.plans.index import get_snapshots
from docviews.search import postings
from docviews.search.inverted import PostingsTable
from docviews.storage import stage

_TERM_FREQUENCY_EXPRS = (
    "coalesce(before.tf, 0) AS tf_before",
    "coalesce(after.tf, 0) AS tf_after",
)


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split movie titles and descriptions into lowercase tokens with their positions."""
    return postings.explode_tokens(_load_movie_texts(spark, data_dir))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each movie's title and description and remove English and Russian stop words."""
    return postings.extract_content_tokens(_load_movie_texts(spark, data_dir))


def stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct token in movie titles and descriptions to its stemmed search term."""
    return postings.vocabulary(_load_movie_texts(spark, data_dir))


def build_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inverted index over every text field of the three indexes."""
    folder = DataFolder(spark, data_dir)
    table = PostingsTable(
        spark, f"{folder.output}/postings", TEXT_FIELDS, searchable=False
    )
    return table.build(folder.all_stored())


def refresh_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the movies, incrementally update their stored postings and return the changes."""
    folder = DataFolder(spark, data_dir)
    table = PostingsTable(
        spark,
        f"{folder.output}/postings",
        {"movies": TEXT_FIELDS["movies"]},
        searchable=False,
    )
    sync = folder.resume_sync([MOVIES], followers=[table])
    table.build(get_snapshots(sync.indexes))
    base_version = table.version()
    sync.run_cycle()
    return (
        table.snapshot()
        .changes_since(base_version)
        .selectExpr("field_name", "term", "id", *_TERM_FREQUENCY_EXPRS)
    )


def reindex_word_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the inverted index with the Unicode tokenizer and return postings whose term frequency changed."""
    folder = DataFolder(spark, data_dir)
    table = PostingsTable(spark, f"{folder.output}/postings", TEXT_FIELDS)
    before = table.build(folder.all_stored())
    after = table.build(folder.all_stored(), tokenizer="unicode")
    changes = postings.differences(
        before.select(*table.key, "tf"), after.select(*table.key, "tf")
    )
    return changes.selectExpr(*table.key, *_TERM_FREQUENCY_EXPRS)


def term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the term dictionary: document frequency and total occurrences per index, field and term."""
    texts = postings.extract_corpus_texts(
        DataFolder(spark, data_dir).all_stored(), TEXT_FIELDS
    )
    return postings.build_term_dictionary(
        stage(postings.build_term_vectors(spread(texts)))
    ).drop("mean_length")


def _load_movie_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        postings.extract_field_texts(
            DataFolder(spark, data_dir).stored("movies"), ["title", "description"]
        )
    )
