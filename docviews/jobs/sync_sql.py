"""DuckDB reference queries for the ``sync`` jobs."""

from collections.abc import Callable

from docviews.catalog.schemas import DOCUMENT_SCHEMAS
from docviews.jobs.changes_sql import (
    AFFECTED_KEYS,
    ENTITY_ROWS,
    EPOCH,
    POSITIONS,
    work_list_sql,
)
from docviews.jobs.documents_sql import (
    FILM_RECORDS,
    GENRE_DOCUMENTS,
    MOVIE_DOCUMENTS,
    PERSON_DOCUMENTS,
)

FRESH_DOCUMENTS = {
    "movies": MOVIE_DOCUMENTS,
    "genres": GENRE_DOCUMENTS,
    "persons": PERSON_DOCUMENTS,
}


def rebuilt_index_sql(index_name: str, keys_sql: str) -> str:
    """Return SQL for an index's documents and their outcomes after rebuilding the ids in ``keys_sql``."""
    return f"""
    WITH rebuilt AS (
        SELECT * FROM ({FRESH_DOCUMENTS[index_name]})
        WHERE id IN (SELECT id FROM ({keys_sql}) WHERE index_name = '{index_name}')
    )
    SELECT *, if(id IN (SELECT id FROM stored_{index_name}), 'replaced', 'inserted') AS outcome FROM rebuilt
    UNION ALL SELECT *, 'kept' FROM stored_{index_name} WHERE id NOT IN (SELECT id FROM rebuilt)
    """


def document_summaries_sql(
    get_documents_sql: Callable[[str], str], extra_columns: str = ""
) -> str:
    """Return SQL for the label and link count of each document in all three indexes."""
    movie_link_count_expr = " + ".join(
        f"coalesce(len({name}), 0)"
        for name in ("genres", "director", "actors", "writers")
    )
    return f"""
    SELECT 'movies' AS index_name, id, {extra_columns} title AS label, {movie_link_count_expr} AS n_links
    FROM ({get_documents_sql("movies")})
    UNION ALL SELECT 'genres', id, {extra_columns} name, coalesce(len(film_ids), 0) FROM ({get_documents_sql("genres")})
    UNION ALL SELECT 'persons', id, {extra_columns} name, coalesce(len(film_ids), 0) FROM ({get_documents_sql("persons")})
    """


def outcome_summaries_sql(keys_sql: str) -> str:
    """Return SQL for each document's summary and outcome after rebuilding the ids in ``keys_sql``."""
    return document_summaries_sql(
        lambda index_name: rebuilt_index_sql(index_name, keys_sql), "outcome,"
    )


SYNC_MOVIES = rebuilt_index_sql("movies", AFFECTED_KEYS)
SYNC_GENRES = rebuilt_index_sql("genres", AFFECTED_KEYS)
SYNC_PERSONS = rebuilt_index_sql("persons", AFFECTED_KEYS)
SYNC_CATALOG = outcome_summaries_sql(AFFECTED_KEYS)

_KEYS_WITHOUT_POSITIONS = work_list_sql(
    f"SELECT * REPLACE ({EPOCH} AS since) FROM ({POSITIONS})"
)

SYNC_LOST_STATE = outcome_summaries_sql(_KEYS_WITHOUT_POSITIONS)

_LOOKBACK_POSITIONS = (
    f"SELECT * REPLACE (since - INTERVAL 24 HOUR AS since) FROM ({POSITIONS})"
)

SYNC_WITH_LOOKBACK = f"""
SELECT index_name, id, label, n_links, due.paths IS NULL AS only_by_lookback
FROM ({outcome_summaries_sql(work_list_sql(_LOOKBACK_POSITIONS))}) LEFT JOIN ({AFFECTED_KEYS}) due USING (index_name, id)
WHERE outcome != 'kept'
"""

REBUILD_AND_PURGE = f"""
SELECT index_name, id,
    CASE WHEN stored.id IS NULL THEN 'inserted' WHEN fresh.id IS NOT NULL THEN 'replaced'
        WHEN entity IS NULL THEN 'purged' ELSE 'rejected' END AS outcome,
    fresh.label, fresh.n_links
FROM ({document_summaries_sql(FRESH_DOCUMENTS.get)}) fresh
FULL JOIN ({document_summaries_sql("SELECT * FROM stored_{}".format)}) stored USING (index_name, id)
LEFT JOIN ({ENTITY_ROWS}) USING (index_name, id)
"""

_ENTITY_REFERENCES = """
SELECT 'movies' AS index_name, id, 'genre' AS entity, unnest(genres).id AS named FROM stored_movies
UNION ALL SELECT 'movies', id, 'person', unnest(list_concat(actors, writers)).id FROM stored_movies
UNION ALL SELECT 'movies', unnest(film_ids), 'person', id FROM stored_persons
UNION ALL SELECT 'genres', id, 'film_work', unnest(film_ids) FROM stored_genres
UNION ALL SELECT 'persons', id, 'film_work', unnest(film_ids) FROM stored_persons
"""

_LIVE_LINKS = """
genre_live_links AS (FROM genre_film_work WHERE film_work_id IN (SELECT id FROM film_work)),
person_live_links AS (FROM person_film_work WHERE film_work_id IN (SELECT id FROM film_work))
"""

PROPAGATE_DELETIONS = f"""
WITH {_LIVE_LINKS},
affected AS (
    SELECT DISTINCT index_name, id, true AS is_affected
    FROM ({_ENTITY_REFERENCES}) m ANTI JOIN ({ENTITY_ROWS}) e ON e.entity = m.entity AND e.id = named WHERE named IS NOT NULL
)
SELECT index_name, id,
    CASE WHEN entity IS NULL THEN 'deleted' WHEN fresh.id IS NULL THEN 'rejected' ELSE 'replaced' END AS outcome,
    if(outcome = 'rejected', stored.label, fresh.label) AS label,
    if(outcome = 'rejected', stored.n_links, fresh.n_links) AS n_links
FROM ({document_summaries_sql("SELECT * FROM stored_{}".format)}) stored
LEFT JOIN ({document_summaries_sql(lambda name: FRESH_DOCUMENTS[name].replace("_film_work", "_live_links"))}) fresh
    USING (index_name, id)
LEFT JOIN ({ENTITY_ROWS}) USING (index_name, id)
LEFT JOIN affected USING (index_name, id)
WHERE entity IS NULL OR is_affected
"""


def _film_references_sql(index_name: str, entity: str) -> str:
    """Return SQL for the film ids an index references before and after a sync followed by a purge."""
    return f"""(
    WITH remaining AS (FROM ({rebuilt_index_sql(index_name, AFFECTED_KEYS)}) SEMI JOIN {entity} USING (id)),
    affected AS (
        SELECT l.id FROM (SELECT id, unnest(film_ids) AS film_id FROM remaining) l
        ANTI JOIN film_work f ON f.id = film_id WHERE film_id IS NOT NULL
    ),
    cleaned AS (FROM ({FRESH_DOCUMENTS[index_name].replace("_film_work", "_live_links")}) SEMI JOIN affected USING (id))
    SELECT '{entity}' AS entity, id, unnest(film_ids) AS film_id, false AS is_end FROM stored_{index_name}
    UNION ALL SELECT '{entity}', id, unnest(coalesce(cleaned.film_ids, remaining.film_ids)), true
    FROM remaining LEFT JOIN cleaned USING (id)
    )"""


FILM_REVERSE_INDEX = f"""
WITH {_LIVE_LINKS},
pairs AS (
    SELECT entity, id, film_id, bool_or(NOT is_end) AS at_start, bool_or(is_end) AS at_end
    FROM ({_film_references_sql("genres", "genre")} UNION ALL {_film_references_sql("persons", "person")})
    WHERE film_id IS NOT NULL GROUP BY ALL
)
SELECT film_id,
    coalesce(list(id ORDER BY id) FILTER (at_end AND entity = 'genre'), []) AS genre_ids,
    coalesce(list(id ORDER BY id) FILTER (at_end AND entity = 'person'), []) AS person_ids,
    count(*) FILTER (NOT at_start) AS n_added, count(*) FILTER (NOT at_end) AS n_removed
FROM pairs GROUP BY film_id
"""


def _changed_documents_sql(index_name: str) -> str:
    """Return SQL for rebuilt documents that are missing from the index or differ from the stored version."""
    field_names = sorted(DOCUMENT_SCHEMAS[index_name].names)
    diff_exprs = ", ".join(
        f"if(fresh.{name} IS DISTINCT FROM stored.{name}, '{name}', NULL)"
        for name in field_names
    )
    return f"""
    SELECT fresh.*, if(stored.id IS NULL, 'inserted', 'updated') AS action,
        [field FOR field IN [{diff_exprs}] IF field IS NOT NULL AND stored.id IS NOT NULL] AS changed_fields
    FROM ({FRESH_DOCUMENTS[index_name]}) fresh LEFT JOIN stored_{index_name} stored ON fresh.id = stored.id
    WHERE stored.id IS NULL OR len(changed_fields) > 0
    """


PUBLISH_INDEX_CHANGES = f"""
SELECT index_name, id, if(due.paths IS NULL, 3, 1) AS cycle_no, action, changed_fields, label, n_links
FROM ({document_summaries_sql(_changed_documents_sql, "action, changed_fields,")})
LEFT JOIN ({AFFECTED_KEYS}) due USING (index_name, id)
LEFT JOIN ({_KEYS_WITHOUT_POSITIONS}) reloaded USING (index_name, id)
WHERE due.paths IS NOT NULL OR reloaded.paths IS NOT NULL
"""

MIGRATE_MOVIES_SCHEMA = f"""
WITH accepted AS (
    SELECT id, [{{'id': p.id, 'name': p.name}} FOR p IN persons IF p.role = 'director'] AS directors
    FROM ({FILM_RECORDS}) SEMI JOIN ({MOVIE_DOCUMENTS}) USING (id)
)
SELECT movie.* EXCLUDE (outcome) REPLACE (coalesce([p.name FOR p IN directors], director) AS director), directors,
    CASE WHEN movie.outcome != 'kept' THEN 'synced' WHEN directors IS NULL THEN 'kept' ELSE 'backfilled' END AS outcome
FROM ({SYNC_MOVIES}) movie LEFT JOIN accepted USING (id)
"""
