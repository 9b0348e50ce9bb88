"""Schemas for the catalogue's source tables, indexes and related messages."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from docviews.sinks.positions import WATERMARK_SCHEMA

TEXT = StringType()
TEXTS = ArrayType(StringType())
NUMBER = DoubleType()
WHOLE_NUMBER = LongType()
INSTANT = TimestampType()


def struct_of(**fields: DataType) -> StructType:
    """Build a StructType with nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


SOURCE_TABLES = {
    "film_work": struct_of(
        id=TEXT,
        title=TEXT,
        description=TEXT,
        rating=NUMBER,
        type=TEXT,
        created=INSTANT,
        modified=INSTANT,
    ),
    "genre": struct_of(id=TEXT, name=TEXT, description=TEXT, modified=INSTANT),
    "person": struct_of(id=TEXT, full_name=TEXT, modified=INSTANT),
    "genre_film_work": struct_of(film_work_id=TEXT, genre_id=TEXT),
    "person_film_work": struct_of(film_work_id=TEXT, person_id=TEXT, role=TEXT),
}

ENTITIES = ("film_work", "genre", "person")

_NAMED_OBJECTS = ArrayType(struct_of(id=TEXT, name=TEXT))

DOCUMENT_SCHEMAS = {
    "movies": struct_of(
        id=TEXT,
        imdb_rating=NUMBER,
        genre=TEXTS,
        genres=_NAMED_OBJECTS,
        title=TEXT,
        description=TEXT,
        director=TEXTS,
        actors_names=TEXTS,
        writers_names=TEXTS,
        actors=_NAMED_OBJECTS,
        writers=_NAMED_OBJECTS,
    ),
    "genres": struct_of(id=TEXT, name=TEXT, description=TEXT, film_ids=TEXTS),
    "persons": struct_of(id=TEXT, name=TEXT, role=TEXTS, film_ids=TEXTS),
}

# Full-text search fields for each index.
TEXT_FIELDS = {
    "movies": (
        "title",
        "description",
        "director",
        "actors_names",
        "writers_names",
        "actors.name",
        "writers.name",
    ),
    "genres": ("name", "description"),
    "persons": ("name", "role"),
}

# Exact-match fields for each index, mapped to a SQL expression that returns their values as an array.
KEYWORD_FIELDS = {
    "movies": {"id": "array(id)", "genre": "genre", "title.raw": "array(title)"},
    "genres": {"id": "array(id)", "film_ids": "film_ids"},
    "persons": {"id": "array(id)", "film_ids": "film_ids"},
}

# Movie fields holding arrays of (id, name) structs, mapped to whether the names are full-text searchable.
NESTED_MOVIE_FIELDS = {"genres": False, "actors": True, "writers": True}

# Schemas of all tables that a catalogue data directory may contain.
FOLDER_TABLES = {
    **SOURCE_TABLES,
    **{f"stored_{name}": schema for name, schema in DOCUMENT_SCHEMAS.items()},
    "sync_state": WATERMARK_SCHEMA,
    "change_feed": struct_of(
        change_id=WHOLE_NUMBER,
        entity=TEXT,
        id=TEXT,
        modified=INSTANT,
        arrived_at=INSTANT,
    ),
    "raw_record": struct_of(record_id=WHOLE_NUMBER, kind=TEXT, payload=TEXT),
    "search_request": struct_of(
        request_id=WHOLE_NUMBER,
        kind=TEXT,
        index_name=TEXT,
        field_name=TEXT,
        query_text=TEXT,
        match_all=BooleanType(),
        ref_id=TEXT,
    ),
}
