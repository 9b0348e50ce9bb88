"""Jobs that process the raw JSON message log: unvalidated source rows and full-document writes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from docviews.catalog import records
from docviews.catalog.folder import DataFolder
from docviews.catalog.ingest import ingest_records
from docviews.catalog.schemas import DOCUMENT_SCHEMAS
from docviews.operators.history import build_version_history
from docviews.operators.payloads import (
    get_accepted_writes,
    parse_records_with_defaults,
    validate_writes,
    get_rejected_writes,
)
from docviews.operators.rows import upsert
from docviews.operators.sizing import spread
from docviews.session import run_actions_concurrently
from docviews.storage import stage


def normalize_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical UUID of each raw genre and person record."""
    return records.canonicalize_ids(
        DataFolder(spark, data_dir).for_messages().tables["raw_record"]
    )


def coerce_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the timestamp fields of each raw film record and list the fields that fail to parse."""
    return records.parse_film_timestamps(
        DataFolder(spark, data_dir).for_messages().tables["raw_record"]
    )


def validate_records(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate raw genre and person records, quarantine invalid ones and report all validation errors."""
    folder = DataFolder(spark, data_dir).for_messages()
    validation_results = records.write_checked_records(
        folder.tables["raw_record"], f"{folder.output}/records", strict
    )
    return validation_results.select("record_id", "kind", "is_valid", "errors")


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw records with defaults for missing fields, and list those fields. Explicit nulls are preserved."""
    folder = DataFolder(spark, data_dir).for_messages()
    parsed_records = parse_records_with_defaults(
        folder.tables["raw_record"], records.RECORD_TYPES
    )
    return stage(parsed_records, f"{folder.output}/records").selectExpr(
        "record_id",
        "kind",
        "film_work.rating",
        "coalesce(film_work.description, genre.description) AS description",
        "person.role",
        "coalesce(genre.film_ids, person.film_ids) AS film_ids",
        "defaulted",
        "IF(array_contains(defaulted, 'id'), film_work.id, NULL) AS new_id",
    )


def enforce_strict_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each document write's schema, save accepted writes as typed rows per index and quarantine the rest."""
    folder = DataFolder(spark, data_dir).for_messages()
    validation_results = stage(
        validate_writes(spread(folder.tables["raw_record"]), DOCUMENT_SCHEMAS)
    )
    outputs = {
        f"accepted/{name}": get_accepted_writes(validation_results, name)
        for name in DOCUMENT_SCHEMAS
    }
    outputs["quarantine"] = get_rejected_writes(validation_results)
    run_actions_concurrently(
        spark,
        *[
            partial(df.write.parquet, f"{folder.output}/{name}")
            for name, df in outputs.items()
        ],
    )
    return validation_results.select("record_id", "kind", "verdict", "unknown_fields")


def upsert_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the accepted movie writes into the stored movies (last write wins) and write the result."""
    folder = DataFolder(spark, data_dir).for_messages()
    validation_results = _validate_movie_writes(folder)
    stored = folder.stored("movies").selectExpr(
        "*", "CAST(NULL AS BIGINT) AS record_id"
    )
    merged = upsert(
        stored,
        get_accepted_writes(validation_results, "movies"),
        ["id"],
        version="record_id",
    )
    staged_movies, _ = run_actions_concurrently(
        spark,
        partial(stage, merged, f"{folder.output}/movies"),
        partial(
            get_rejected_writes(validation_results).write.parquet,
            f"{folder.output}/quarantine",
        ),
    )
    return staged_movies


def document_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each movie's version history from its accepted writes, listing the fields changed in each version."""
    validation_results = _validate_movie_writes(
        DataFolder(spark, data_dir).for_messages()
    )
    return build_version_history(
        get_accepted_writes(validation_results, "movies"), "id", "record_id"
    )


def ingest_raw_records(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Load raw film, genre and person records into the three indexes and return each record's outcome."""
    folder = DataFolder(spark, data_dir).for_messages()
    indexes = folder.resume_sync(with_positions=False).indexes
    return ingest_records(
        folder.tables["raw_record"],
        folder.tables,
        indexes,
        f"{folder.output}/quarantine",
        strict,
    )


def _validate_movie_writes(folder: DataFolder) -> DataFrame:
    return stage(
        validate_writes(
            spread(folder.tables["raw_record"]), {"movies": DOCUMENT_SCHEMAS["movies"]}
        )
    )
