"""Listings that complement the indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docviews.catalog.views import FILM_LIST_PATHS, GENRES, PERSONS
from docviews.operators.batching import BATCH_SIZE, page_children
from docviews.operators.ordering import top_k_per_group
from docviews.operators.rows import union_tagged
from docviews.operators.skew import lookup
from docviews.sources import Tables


def get_top_movies_per_genre(movies: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` highest-rated movies for each genre id."""
    genre_movies = movies.filter(
        "NOT isnan(imdb_rating) AND imdb_rating IS NOT NULL"
    ).selectExpr(
        "explode(array_distinct(array_compact(genres.id))) AS genre_id",
        "id AS film_id",
        "title",
        "imdb_rating",
    )
    top_movies = top_k_per_group(
        genre_movies, ["genre_id"], "imdb_rating DESC, title NULLS LAST, film_id", k
    )
    return top_movies.select("genre_id", "seq", "film_id", "title", "imdb_rating")


def build_filmographies(tables: Tables) -> DataFrame:
    """Compute the film count, average rating and highest-rated film for each person and role."""
    films = tables["film_work"].selectExpr(
        "id AS film_work_id", "title", "IF(isnan(rating), NULL, rating) AS rating"
    )
    links = tables["person_film_work"].dropna()
    return (
        lookup(links.distinct(), films, "film_work_id", like=links)
        .groupBy("person_id", "role")
        .agg(
            F.expr("count(*) AS n_films"),
            F.expr("avg(rating) AS avg_rating"),
            F.expr(
                "min(struct(-rating, film_work_id, title)) FILTER (WHERE rating IS NOT NULL) AS best"
            ),
        )
        .join(
            tables["person"].selectExpr("id AS person_id", "full_name AS name"),
            "person_id",
        )
        .selectExpr(
            "person_id",
            "role",
            "name",
            "n_films",
            "avg_rating",
            "best.film_work_id AS best_film_id",
            "best.title AS best_title",
        )
    )


def paginate_film_lists(tables: Tables, page_size: int = BATCH_SIZE) -> DataFrame:
    """Paginate the film lists of genre and person documents; a document with no films gets one empty page.

    Pages are built directly from the link tables. Only document ids are selected, so the optimizer
    prunes the full film lists from the plan and no list has to fit in a single row.
    """
    links = {
        name: tables[path.link.table].selectExpr(
            f"{path.link.target} AS id", "film_work_id"
        )
        for name, path in FILM_LIST_PATHS.items()
    }
    pages = page_children(
        union_tagged(links, "index_name"),
        ["index_name", "id"],
        "film_work_id",
        page_size,
    )
    doc_ids = union_tagged(
        {view.name: view.documents(tables).select("id") for view in (GENRES, PERSONS)},
        "index_name",
    )
    return doc_ids.join(pages, ["index_name", "id"], "left").selectExpr(
        "index_name",
        "id",
        "coalesce(page_no, 0) AS page_no",
        "coalesce(page, array()) AS film_ids",
        "coalesce(total, 0) AS n_films",
    )
