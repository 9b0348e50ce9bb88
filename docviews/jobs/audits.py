"""Data quality audits for the source catalog and the stored indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docviews.catalog import index_audits, source_audits
from docviews.catalog.folder import DataFolder
from docviews.catalog.views import FILM_LIST_PATHS
from docviews.operators.rows import union_tagged
from docviews.storage import stage


def validate_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine credits with an unknown role and return the films they block from being indexed."""
    folder = DataFolder(spark, data_dir)
    quarantined_df = stage(
        source_audits.bad_credits(folder.tables), f"{folder.output}/quarantine"
    )
    return source_audits.blocked_films(folder.tables["film_work"], quarantined_df)


def link_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate, null-key and orphaned rows in the two link tables."""
    return source_audits.faulty_links(DataFolder(spark, data_dir).tables)


def unlinked_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find films, genres and persons that lack links used by searches, and list the missing link types."""
    return source_audits.entities_lacking_links(DataFolder(spark, data_dir).tables)


def duplicate_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potential duplicate persons by name and count the films that credit more than one of them."""
    return source_audits.namesake_groups(DataFolder(spark, data_dir).tables)


def index_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, deleted, blocked or stale movie documents, and list any stale fields."""
    folder = DataFolder(spark, data_dir)
    return index_audits.detect_movie_drift(folder.tables, folder.stored("movies"))


def film_ids_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the film lists of stored genres and persons and the current links."""
    folder = DataFolder(spark, data_dir)
    drift_by_index = {
        name: index_audits.detect_film_list_drift(
            folder.tables, path.link, folder.stored(name)
        )
        for name, path in FILM_LIST_PATHS.items()
    }
    return union_tagged(drift_by_index, "index_name")


def cross_index_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links that are inconsistent between the movies index and the genres or persons index."""
    return index_audits.find_asymmetric_links(
        **DataFolder(spark, data_dir).all_stored()
    )
