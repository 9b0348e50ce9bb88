"""DuckDB reference queries for the ``audits`` jobs."""

from docviews.jobs.documents_sql import MOVIE_DOCUMENTS
from docviews.jobs.text_sql import unicode_lower

# Deduplicated links whose foreign keys both reference existing rows.
CREDITS = """
SELECT DISTINCT * FROM person_film_work
WHERE film_work_id IN (SELECT id FROM film_work) AND person_id IN (SELECT id FROM person)
"""

_MEMBERSHIPS = """
SELECT DISTINCT * FROM genre_film_work
WHERE film_work_id IN (SELECT id FROM film_work) AND genre_id IN (SELECT id FROM genre)
"""

VALIDATE_ROLES = f"""
SELECT id, title, count(*) AS n_bad, list_sort(list_distinct(list(role))) AS bad_roles,
    bool_or(role IS NULL) AS has_null_role
FROM ({CREDITS}) JOIN film_work ON id = film_work_id
WHERE coalesce(role, '') NOT IN ('actor', 'writer', 'director')
GROUP BY id, title
"""

LINK_INTEGRITY_AUDIT = """
SELECT table_name, film_work_id, other_id, role, n_rows, [p FOR p IN found IF p IS NOT NULL] AS problems
FROM (
    SELECT links.*, [
        if(film_work_id IS NOT NULL AND f.id IS NULL, 'no_film', NULL),
        if(other_id IS NOT NULL AND found_id IS NULL, 'no_other', NULL),
        if(film_work_id IS NULL OR other_id IS NULL, 'null_id', NULL),
        if(n_rows > 1, 'repeated', NULL)
    ] AS found
    FROM (
        SELECT 'genre_film_work' AS table_name, film_work_id, genre_id AS other_id, NULL::VARCHAR AS role,
            id AS found_id, count(*) AS n_rows
        FROM genre_film_work LEFT JOIN genre ON id = genre_id GROUP BY ALL
        UNION ALL
        SELECT 'person_film_work', film_work_id, person_id, role, id, count(*)
        FROM person_film_work LEFT JOIN person ON id = person_id GROUP BY ALL
    ) links LEFT JOIN film_work f ON f.id = film_work_id
)
WHERE list_count(found) > 0
"""

UNLINKED_ENTITIES = f"""
SELECT 'film_work' AS entity, id, title AS label, list_sort(list(part)) AS lacks
FROM (
    SELECT id, unnest(['actor', 'director', 'genre', 'writer']) AS part FROM film_work
    EXCEPT SELECT film_work_id, role FROM ({CREDITS}) WHERE role != 'genre'
    EXCEPT SELECT film_work_id, 'genre' FROM ({_MEMBERSHIPS})
) JOIN film_work USING (id) GROUP BY id, title
UNION ALL SELECT 'genre', id, name, ['film'] FROM genre WHERE id NOT IN (SELECT genre_id FROM ({_MEMBERSHIPS}))
UNION ALL SELECT 'person', id, full_name, ['film'] FROM person WHERE id NOT IN (SELECT person_id FROM ({CREDITS}))
"""

DUPLICATE_PERSONS = rf"""
WITH keyed AS (
    SELECT id, trim(regexp_replace({unicode_lower("full_name")}, '[ \t\r\n]+', ' ', 'g'), ' ') AS name_key FROM person
), shared AS (
    SELECT name_key, film_work_id FROM keyed JOIN ({CREDITS}) ON person_id = id
    GROUP BY name_key, film_work_id HAVING count(DISTINCT id) > 1
)
SELECT name_key, list_sort(list(id)) AS person_ids,
    (SELECT count(*) FROM shared WHERE shared.name_key = keyed.name_key) AS n_shared_films
FROM keyed WHERE name_key != '' GROUP BY name_key HAVING count(*) > 1
"""

_UNORDERED_LIST_FIELDS = [
    "genres",
    "director",
    "actors_names",
    "writers_names",
    "actors",
    "writers",
]

_COMPARISON_TEMPLATES = {
    **dict.fromkeys(["imdb_rating", "title", "description"], "{}"),
    **dict.fromkeys(_UNORDERED_LIST_FIELDS, "list_sort(coalesce({}, []))"),
    "genre": "list_sort([g FOR g IN coalesce({}, []) IF g IS NOT NULL])",
}

_DIFFERING_FIELDS = ", ".join(
    f"if({template.format('s.' + field)} IS DISTINCT FROM {template.format('d.' + field)}, '{field}', NULL)"
    for field, template in _COMPARISON_TEMPLATES.items()
)

INDEX_DRIFT_AUDIT = f"""
SELECT id, status, if(status = 'stale', differing, []) AS stale_fields
FROM (
    SELECT id, list_sort(list_distinct([{_DIFFERING_FIELDS}])) AS differing,
        CASE WHEN s.id IS NULL THEN 'missing' WHEN d.id IS NOT NULL THEN 'stale'
            WHEN s.id IN (SELECT f.id FROM film_work f) THEN 'blocked' ELSE 'deleted' END AS status
    FROM stored_movies s FULL JOIN ({MOVIE_DOCUMENTS}) d USING (id)
)
WHERE status != 'stale' OR len(differing) > 0
"""

_FILM_LIST_DOCUMENTS = """
SELECT 'genres' AS index_name, id, film_ids, false AS directs FROM stored_genres
UNION ALL SELECT 'persons', id, film_ids, coalesce(list_contains(role, 'director'), false) FROM stored_persons
"""

FILM_IDS_DRIFT = f"""
SELECT index_name, id, len(list_intersect(listed, linked)) AS n_common,
    len(linked) - n_common AS n_missing, len(listed) - n_common AS n_surplus
FROM (
    SELECT index_name, id, list_distinct(coalesce(film_ids, [])) AS listed, list_distinct(coalesce(films, [])) AS linked
    FROM ({_FILM_LIST_DOCUMENTS}) LEFT JOIN (
        SELECT 'genres' AS index_name, genre_id AS id, list(film_work_id) AS films FROM genre_film_work GROUP BY ALL
        UNION ALL SELECT 'persons', person_id, list(film_work_id) FROM person_film_work GROUP BY ALL
    ) USING (index_name, id)
)
WHERE n_missing + n_surplus > 0
"""

CROSS_INDEX_AUDIT = f"""
WITH by_movie AS (
    SELECT 'genres' AS index_name, unnest(genres).id AS id, m.id AS film_id FROM stored_movies m
    UNION SELECT 'persons', unnest(actors).id, m.id FROM stored_movies m
    UNION SELECT 'persons', unnest(writers).id, m.id FROM stored_movies m
), by_list AS (SELECT index_name, id, unnest(film_ids) AS film_id FROM ({_FILM_LIST_DOCUMENTS}))
SELECT index_name, id, film_id, claimed_by
FROM (
    SELECT *, 'movie' AS claimed_by FROM (FROM by_movie EXCEPT FROM by_list)
    UNION ALL SELECT *, 'film_ids' FROM (FROM by_list EXCEPT FROM by_movie)
) JOIN ({_FILM_LIST_DOCUMENTS}) USING (index_name, id)
WHERE film_id IN (SELECT m.id FROM stored_movies m) AND NOT (directs AND claimed_by = 'film_ids')
"""
