"""View definitions for the movies, genres and persons indexes."""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docviews.catalog.schemas import DOCUMENT_SCHEMAS, SOURCE_TABLES
from docviews.functions.arrays import names_in_role, objects_in_role, sorted_set
from docviews.functions.literals import quoted_list
from docviews.operators.membership import should_prefilter, prefilter_by_keys
from docviews.operators.nesting import ChildSpec, nest_children
from docviews.operators.rows import filter_by_keys
from docviews.operators.short_ids import encode_ids, decode_id_expr
from docviews.operators.sizing import (
    is_broadcastable,
    is_expensive_to_shuffle,
    is_file_scan,
    build_key_filter,
    measured,
)
from docviews.operators.skew import (
    get_hot_key_hashes,
    lookup,
    filter_links_by_keys,
    salted_join,
)
from docviews.plans.view import ChangePath, Link, Shape, View
from docviews.sources import Tables, covering
from docviews.storage import checkpoint

# Roles supported by the movie document schema.
ROLES = ("actor", "director", "writer")

_PERSON = f"named_struct('id', {decode_id_expr('person.id')}, 'name', person.name, 'role', person.role)"

_GENRE_NAMES = f"{sorted_set('genres.name')} AS genre"

# Joins use compact encoded ids. These expressions decode the ids in each column back to strings.
_TEXT_ID_EXPRS = {
    "id": decode_id_expr("id"),
    "person": _PERSON,
    "persons": f"sort_array(transform(persons, person -> {_PERSON}))",
    "genres": f"sort_array(transform(genres, g -> named_struct('id', {decode_id_expr('g.id')}, 'name', g.name)))",
    "film_ids": f"sort_array(transform(film_ids, film -> {decode_id_expr('film')}))",
}

# Reuse one id-encoded DataFrame per link table so that all views in a cycle share its join key sketches.
_short_id_links_cache: WeakKeyDictionary[DataFrame, DataFrame] = WeakKeyDictionary()


def is_invalid_role(role: str) -> str:
    """Return a SQL predicate that is true if the role is null or does not exactly match one of ``ROLES``."""
    return f"({role} IS NULL OR {role} NOT IN ({quoted_list(ROLES)}))"


def filter_entities(
    tables: Tables, table_name: str, keys: DataFrame | None
) -> DataFrame:
    """Return the entity rows whose id is in ``keys``, or all rows if ``keys`` is None."""
    return filter_by_keys(covering(tables, table_name, "id", keys), keys)


def filter_links(
    tables: Tables, table_name: str, key_col: str, keys: DataFrame | None
) -> DataFrame:
    """Return the link rows whose ``key_col`` is in ``keys``, or all rows if ``keys`` is None."""
    return filter_links_by_keys(
        covering(tables, table_name, key_col, keys), **{key_col: keys}
    )


class _LinkSubset(NamedTuple):
    """A subset (``rows``) of a link table (``scanned``).

    If the subset may be large, ``whole`` holds the full table with encoded ids for hot key detection.
    """

    rows: DataFrame
    scanned: DataFrame
    whole: DataFrame | None

    def hot(self, key_col: str) -> list[int] | None:
        return None if self.whole is None else get_hot_key_hashes(self.whole, key_col)


def _get_candidate_links(
    tables: Tables, entity: str, key_col: str, keys: DataFrame | None
) -> _LinkSubset:
    """Return a superset of the genre or person links whose ``key_col`` is in ``keys``.

    False positives are dropped later because they match no parent row.
    """
    scanned = links = covering(tables, f"{entity}_film_work", key_col, keys)
    is_small = not is_expensive_to_shuffle(scanned)
    if keys is not None:
        join_keys = keys.selectExpr(f"id AS {key_col}")
        if should_prefilter(scanned, join_keys) and is_file_scan(keys):
            links = prefilter_by_keys(scanned, join_keys, checkpoint).candidates
        else:
            links = filter_links_by_keys(scanned, **{key_col: keys})
            is_small = is_small or build_key_filter(join_keys) is not None
    if is_small:
        return _LinkSubset(links, scanned, None)
    return _LinkSubset(
        links,
        scanned,
        _short_id_links_cache.setdefault(
            scanned, encode_ids(scanned, "film_work_id", f"{entity}_id")
        ),
    )


def _join_film_links(
    tables: Tables, entity: str, label_col: str, keys: DataFrame | None
) -> _LinkSubset:
    """Inner join the selected films' links to genres or persons, adding ``label_col`` and encoding the ids.

    For a small set of films, the links are sized first so that they can be broadcast to the entity table.
    """
    join_key, entity_ids = f"{entity}_id", None
    links, scanned, encoded_links = _get_candidate_links(
        tables, entity, "film_work_id", keys
    )
    links = links.filter("film_work_id IS NOT NULL")
    if keys is not None:
        links = measured(links) if is_broadcastable(keys) else links
        entity_ids = links.selectExpr(f"{join_key} AS id")
    labels = covering(tables, entity, "id", entity_ids).selectExpr(
        f"id AS {join_key}", label_col
    )
    if encoded_links is None or is_broadcastable(labels) or is_broadcastable(links):
        joined = encode_ids(
            lookup(links, labels, join_key, like=scanned), "film_work_id", join_key
        )
    else:
        joined = salted_join(
            encode_ids(links, "film_work_id", join_key),
            encode_ids(labels, join_key),
            [join_key],
            like=encoded_links,
        )
    return _LinkSubset(joined, scanned, encoded_links)


def _build_credit_links(tables: Tables, keys: DataFrame | None) -> _LinkSubset:
    links = _join_film_links(tables, "person", "full_name", keys)
    person_expr = (
        "named_struct('id', person_id, 'name', full_name, 'role', role) AS person"
    )
    return links._replace(rows=links.rows.selectExpr("film_work_id AS id", person_expr))


def _get_film_persons(tables: Tables, keys: DataFrame | None) -> ChildSpec:
    credits = _build_credit_links(tables, keys)
    return ChildSpec(credits.rows, "persons", "person", hot=credits.hot("film_work_id"))


def _get_film_genres(tables: Tables, keys: DataFrame | None) -> ChildSpec:
    links = _join_film_links(tables, "genre", "name", keys)
    genres = links.rows.selectExpr(
        "film_work_id AS id", "named_struct('id', genre_id, 'name', name) AS member"
    )
    return ChildSpec(genres, "genres", "member", hot=links.hot("film_work_id"))


def _build_film_lists(
    tables: Tables, entity: str, keys: DataFrame | None, **label_exprs: str
) -> ChildSpec:
    """Build a spec that collects distinct ``film_ids`` and any ``label_exprs`` per genre or person, with encoded ids."""
    key_col = f"{entity}_id"
    links = _get_candidate_links(tables, entity, key_col, keys)
    encoded_links = encode_ids(
        links.rows.dropna(subset=[key_col, "film_work_id"]), key_col, "film_work_id"
    ).withColumnRenamed(key_col, "id")
    return ChildSpec(
        encoded_links, "film_ids", "film_work_id", label_exprs, links.hot(key_col)
    )


def _build_nested_records(
    parents: DataFrame, *children: ChildSpec, in_ranges: bool
) -> DataFrame:
    has_large_child = any(child.hot is not None for child in children)
    return _with_text_ids(
        nest_children(
            encode_ids(parents, "id"),
            *children,
            in_ranges=in_ranges and has_large_child,
        )
    )


def _with_text_ids(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.expr(sql)
            for name, sql in _TEXT_ID_EXPRS.items()
            if name in df.columns
        }
    )


def build_credit_objects(tables: Tables) -> DataFrame:
    """Return the film ``id`` and a ``person`` struct of ``(id, name, role)`` for each link to an existing person."""
    return _with_text_ids(_build_credit_links(tables, None).rows)


def film_persons(tables: Tables) -> DataFrame:
    """Collect each linked film's distinct credit structs into ``persons``."""
    return _with_text_ids(_get_film_persons(tables, None).collected())


def film_genres(tables: Tables) -> DataFrame:
    """Collect each linked film's existing genres as distinct ``(id, name)`` structs (``genres``) and names (``genre``)."""
    return _with_text_ids(
        _get_film_genres(tables, None).collected().selectExpr("*", _GENRE_NAMES)
    )


def film_records(
    tables: Tables, keys: DataFrame | None = None, in_ranges: bool = False
) -> DataFrame:
    """Return films with all their persons and genres as nested arrays."""
    films = filter_entities(tables, "film_work", keys)
    children = (_get_film_persons(tables, keys), _get_film_genres(tables, keys))
    return _build_nested_records(films, *children, in_ranges=in_ranges).selectExpr(
        "*", _GENRE_NAMES
    )


def genre_records(
    tables: Tables, keys: DataFrame | None = None, in_ranges: bool = False
) -> DataFrame:
    """Return genres with an array of all their film ids."""
    return _build_nested_records(
        filter_entities(tables, "genre", keys),
        _build_film_lists(tables, "genre", keys),
        in_ranges=in_ranges,
    )


def person_records(
    tables: Tables, keys: DataFrame | None = None, in_ranges: bool = False
) -> DataFrame:
    """Return persons with arrays of their distinct roles (null last) and all their film ids."""
    persons = filter_entities(tables, "person", keys)
    # Wrap the role in a struct so that aggregation preserves nulls for validation.
    film_lists = _build_film_lists(tables, "person", keys, roles="struct(role)")
    records = _build_nested_records(persons, film_lists, in_ranges=in_ranges)
    return records.selectExpr(
        *persons.columns, "array_sort(roles.role) AS role", "film_ids"
    )


FILM_EDITS = ChangePath("movie_film_work_since", "film_work")
FILMS_BY_PERSON = ChangePath(
    "movie_person_work_since",
    "person",
    Link("person_film_work", "person_id", "film_work_id"),
)
FILMS_BY_GENRE = ChangePath(
    "movie_genre_since", "genre", Link("genre_film_work", "genre_id", "film_work_id")
)
GENRE_EDITS = ChangePath("genre_genre_since", "genre")
GENRES_BY_FILM = ChangePath(
    "genre_film_work_since",
    "film_work",
    Link("genre_film_work", "film_work_id", "genre_id"),
    listed_in="film_ids",
)
PERSON_EDITS = ChangePath("person_person_since", "person")
PERSONS_BY_FILM = ChangePath(
    "person_film_work_since",
    "film_work",
    Link("person_film_work", "film_work_id", "person_id"),
    listed_in="film_ids",
)

NAME_LISTS = {
    "director": names_in_role("persons", "director"),
    "actors_names": names_in_role("persons", "actor"),
    "writers_names": names_in_role("persons", "writer"),
}
OBJECT_LISTS = {
    "actors": objects_in_role("persons", "actor"),
    "writers": objects_in_role("persons", "writer"),
}

MOVIES = View(
    name="movies",
    paths=(FILM_EDITS, FILMS_BY_PERSON, FILMS_BY_GENRE),
    validator={"bad_role": f"exists(persons, p -> {is_invalid_role('p.role')})"},
    shape=Shape(
        DOCUMENT_SCHEMAS["movies"],
        tuple(SOURCE_TABLES),
        film_records,
        {"imdb_rating": "rating", **NAME_LISTS, **OBJECT_LISTS},
        can_range=True,
    ),
)
# The next version of the movies schema, which adds director ids. ``Index.backfill`` populates ``DIRECTOR_FIELDS``.
MOVIES_WITH_DIRECTORS = replace(
    MOVIES,
    shape=MOVIES.shape.with_field(
        "directors",
        DOCUMENT_SCHEMAS["movies"]["actors"].dataType,
        objects_in_role("persons", "director"),
    ),
)
DIRECTOR_FIELDS = ("director", "directors")
GENRES = View(
    name="genres",
    paths=(GENRE_EDITS, GENRES_BY_FILM),
    validator={"null_name": "name IS NULL"},
    shape=Shape(
        DOCUMENT_SCHEMAS["genres"],
        ("genre", "genre_film_work"),
        genre_records,
        can_range=True,
    ),
)
PERSONS = View(
    name="persons",
    paths=(PERSON_EDITS, PERSONS_BY_FILM),
    validator={
        "null_name": "full_name IS NULL",
        "null_role": "exists(role, r -> r IS NULL)",
    },
    shape=Shape(
        DOCUMENT_SCHEMAS["persons"],
        ("person", "person_film_work"),
        person_records,
        {"name": "full_name"},
        can_range=True,
    ),
)

VIEWS = (MOVIES, GENRES, PERSONS)
PATHS = tuple(path for view in VIEWS for path in view.paths)

# Indexes whose documents list film ids, mapped to the path that propagates film changes to them.
FILM_LIST_PATHS = {GENRES.name: GENRES_BY_FILM, PERSONS.name: PERSONS_BY_FILM}

# For each index: its source entity table, its display name field and the array fields that hold its links.
ENTITY_TABLES = {"movies": "film_work", "genres": "genre", "persons": "person"}
LABEL_FIELDS = {"movies": "title", "genres": "name", "persons": "name"}
LINK_FIELDS = {
    "movies": ("genres", "director", "actors", "writers"),
    "genres": ("film_ids",),
    "persons": ("film_ids",),
}


def digest(index_name: str) -> tuple[str, str]:
    """Return SQL expressions for ``label`` and ``n_links``, the document summary columns common to all indexes."""
    link_count_expr = " + ".join(
        f"coalesce(array_size({name}), 0L)" for name in LINK_FIELDS[index_name]
    )
    return f"{LABEL_FIELDS[index_name]} AS label", f"{link_count_expr} AS n_links"
