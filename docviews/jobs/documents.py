"""Jobs for full loads of the three indexes and for the individual document-building steps."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from docviews.catalog import listings, source_audits, views
from docviews.catalog.folder import DataFolder
from docviews.functions.arrays import sort_objects
from docviews.operators.nesting import attach_children
from docviews.operators.ordering import nulls_last_keys, add_row_numbers
from docviews.plans.index import Index
from docviews.plans.view import View
from docviews.sources import Tables
from docviews.storage import stage


def movie_documents(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Load the movies index: one document per film, with its genres and its persons grouped by role."""
    return _run_full_load(DataFolder(spark, data_dir), views.MOVIES, strict)


def genre_documents(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Load the genres index: one document per genre with a non-null name, including all its film ids."""
    return _run_full_load(DataFolder(spark, data_dir), views.GENRES, strict)


def person_documents(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Load the persons index: one document per person, with their roles and all their film ids."""
    return _run_full_load(DataFolder(spark, data_dir), views.PERSONS, strict)


def film_id_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each genre's and person's film ids in pages of 100, to support lists too large for one document."""
    folder = DataFolder(spark, data_dir)
    return stage(
        listings.paginate_film_lists(folder.tables), f"{folder.output}/film_id_pages"
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the movies, normalize role whitespace and case, and report which quarantined films a replay recovers."""
    folder = DataFolder(spark, data_dir)
    index = Index(spark, views.MOVIES, folder.output)
    index.load(folder.tables)
    quarantined = index.quarantine.read().select("id")

    tables = {name: folder.tables[name] for name in views.MOVIES.table_names}
    index.replay(
        {
            **tables,
            "person_film_work": source_audits.repair_roles(tables["person_film_work"]),
        }
    )
    documents = index.documents.read().selectExpr("*", "true AS is_indexed")
    return quarantined.join(documents, "id", "left").selectExpr(
        "id", "is_indexed IS NOT NULL AS recovered", *views.NAME_LISTS
    )


def enrich_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the films pending rebuild with persons and genres, and number them by modification time."""
    folder = DataFolder(spark, data_dir)
    records = views.film_records(folder.tables, stage(folder.due_ids(views.MOVIES)))
    persons_expr = f"{sort_objects('persons', ['id', 'role'])} AS persons"
    return _number_by_modified(
        records.selectExpr(
            "* EXCEPT (persons, genres, genre)", persons_expr, "genres", "genre"
        )
    )


def enrich_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the genres pending rebuild with film ids, and number them by modification time."""
    folder = DataFolder(spark, data_dir)
    return _number_by_modified(
        views.genre_records(folder.tables, stage(folder.due_ids(views.GENRES)))
    )


def enrich_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the persons pending rebuild with roles and film ids, and number them by modification time."""
    folder = DataFolder(spark, data_dir)
    return _number_by_modified(
        views.person_records(folder.tables, stage(folder.due_ids(views.PERSONS)))
    )


def film_person_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's distinct credits as ``(id, name, role)`` structs."""
    return _load_films_with_children(spark, data_dir).selectExpr(
        "id", f"{sort_objects('persons', ['id', 'role'])} AS persons"
    )


def film_genre_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's distinct genres as ``(id, name)`` structs."""
    return _load_films_with_children(spark, data_dir, views.film_genres).select(
        "id", "genres"
    )


def film_genre_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's distinct genre names."""
    return _load_films_with_children(spark, data_dir, views.film_genres).select(
        "id", "genre"
    )


def names_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's director, actor and writer names, without deduplicating persons who share a name."""
    return _load_films_with_children(spark, data_dir).selectExpr(
        "id", *[f"{sql} AS {name}" for name, sql in views.NAME_LISTS.items()]
    )


def objects_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's actors and writers as ``(id, name)`` structs."""
    role_exprs = [f"{sql} AS {name}" for name, sql in views.OBJECT_LISTS.items()]
    return _load_films_with_children(spark, data_dir).selectExpr("id", *role_exprs)


def nested_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per distinct credit, with the film id and an ``(id, name, role)`` struct."""
    return views.build_credit_objects(DataFolder(spark, data_dir).tables).distinct()


def genre_film_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's distinct film ids."""
    return views.genre_records(DataFolder(spark, data_dir).tables).select(
        "id", "film_ids"
    )


def person_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's distinct roles, sorted with nulls last."""
    return views.person_records(DataFolder(spark, data_dir).tables).select("id", "role")


def person_film_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's distinct film ids across all roles."""
    return views.person_records(DataFolder(spark, data_dir).tables).select(
        "id", "film_ids"
    )


def _run_full_load(folder: DataFolder, view: View, strict: bool) -> DataFrame:
    """Run a full load of the view. Invalid records are quarantined, or fail the job if ``strict`` is set."""
    return Index(folder.spark, view, folder.output, strict).load(folder.tables)


def _load_films_with_children(
    spark: SparkSession,
    data_dir: str,
    build_children: Callable[[Tables], DataFrame] = views.film_persons,
) -> DataFrame:
    tables = DataFolder(spark, data_dir).tables
    return attach_children(tables["film_work"], build_children(tables))


def _number_by_modified(records: DataFrame) -> DataFrame:
    return add_row_numbers(records, [*nulls_last_keys("modified"), "id"])
