"""Audits of stored indexes, against the source and against each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField

from docviews.catalog.views import MOVIES
from docviews.functions.arrays import true_condition_names
from docviews.operators.changes import extract_document_links
from docviews.operators.nesting import explode_list
from docviews.operators.rows import filter_by_keys, union_tagged
from docviews.operators.skew import filter_links_by_keys
from docviews.plans.view import Link
from docviews.sources import Tables


def detect_movie_drift(tables: Tables, stored: DataFrame) -> DataFrame:
    """Compare stored movies with a fresh build and return the ids that are missing, deleted, blocked or stale."""
    rebuilt = MOVIES.validated_records(tables).selectExpr(
        "id",
        "size(errors) > 0 AS is_rejected",
        f"struct({', '.join(MOVIES.shape.columns())}) AS fresh",
    )
    mismatches = {
        field.name: f"NOT {_comparable('fresh', field)} <=> {_comparable('stored', field)}"
        for field in MOVIES.shape.schema
    }
    status_expr = """CASE WHEN stored IS NULL THEN 'missing' WHEN fresh IS NULL THEN 'deleted'
        WHEN is_rejected THEN 'blocked' ELSE 'stale' END"""
    return (
        rebuilt.join(stored.selectExpr("id", "struct(*) AS stored"), "id", "full")
        .filter("stored IS NOT NULL OR NOT is_rejected")
        .selectExpr("*", f"{status_expr} AS status")
        .selectExpr(
            "id",
            "status",
            f"IF(status = 'stale', {true_condition_names(mismatches)}, array()) AS stale_fields",
        )
        .filter("status != 'stale' OR size(stale_fields) > 0")
    )


def _comparable(struct_col: str, field: StructField) -> str:
    """Return a SQL expression that normalises a field for comparison.

    Ignores differences that do not affect search: array order, null versus empty arrays, and null genre names.
    """
    column = f"{struct_col}.{field.name}"
    if not isinstance(field.dataType, ArrayType):
        return column
    return f"sort_array(coalesce({f'array_compact({column})' if field.name == 'genre' else column}, array()))"


def detect_film_list_drift(tables: Tables, link: Link, stored: DataFrame) -> DataFrame:
    """Count common, missing and surplus films for each stored document whose film list differs from the link table."""
    source_links = tables[link.table].selectExpr(
        f"{link.target} AS id", f"{link.source} AS film_id"
    )
    counts = (
        _compare_pairs(
            extract_document_links(stored, "film_ids", "film_id", "id"), source_links
        )
        .groupBy("id")
        .agg(
            F.expr("count_if(in_first AND in_second) AS n_common"),
            F.expr("count_if(NOT in_first) AS n_missing"),
            F.expr("count_if(NOT in_second) AS n_surplus"),
        )
    )
    return filter_by_keys(counts.filter("n_missing + n_surplus > 0"), stored)


def find_asymmetric_links(
    movies: DataFrame, genres: DataFrame, persons: DataFrame
) -> DataFrame:
    """Find pairs of stored documents where only one references the other.

    Movie documents have no director ids, so a director's film references cannot be verified and are excluded.
    """
    credited_ids_expr = "flatten(array_compact(array(actors.id, writers.id)))"
    link_specs = {
        "genres": (genres, "genres.id", "false"),
        "persons": (persons, credited_ids_expr, "array_contains(role, 'director')"),
    }
    asymmetric_links = {}
    for index_name, (documents, ids_expr, exempt_expr) in link_specs.items():
        movie_refs = movies.selectExpr(f"explode({ids_expr})", "id", "false").toDF(
            "id", "film_id", "is_excused"
        )
        list_refs = explode_list(
            documents, "film_ids", "film_id", "id", f"{exempt_expr} AS is_excused"
        )
        # The referencing document exists by definition, so only the referenced id needs an existence check.
        references = filter_links_by_keys(
            movie_refs, id=documents
        ), filter_links_by_keys(list_refs, film_id=movies)
        asymmetric_links[index_name] = (
            _compare_pairs(*references, F.expr("bool_or(is_excused) AS is_excused"))
            .filter("in_first != in_second AND is_excused IS NOT TRUE")
            .selectExpr(
                "id", "film_id", "IF(in_first, 'movie', 'film_ids') AS claimed_by"
            )
        )
    return union_tagged(asymmetric_links, "index_name")


def _compare_pairs(
    first: DataFrame, second: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return each distinct non-null ``(id, film_id)`` pair, with flags for which inputs contain it.

    Grouping by the pair distributes a hot id across partitions.
    """
    return (
        union_tagged({"first": first, "second": second}, "side")
        .filter("id IS NOT NULL AND film_id IS NOT NULL")
        .groupBy("id", "film_id")
        .agg(
            F.expr("bool_or(side = 'first') AS in_first"),
            F.expr("bool_or(side = 'second') AS in_second"),
            *extra_aggs,
        )
    )
