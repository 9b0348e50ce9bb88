"""DuckDB reference queries for the ``documents`` jobs."""

from docviews.jobs.changes_sql import AFFECTED_KEYS

# Join all tables at once, then deduplicate the resulting fan-out during aggregation.
FILM_RECORDS = """
SELECT f.*, coalesce(l.persons, []) AS persons, coalesce(l.genres, []) AS genres, coalesce(l.genre, []) AS genre
FROM film_work f JOIN (
    SELECT f.id,
        list_sort(list(DISTINCT {'id': p.id, 'name': p.full_name, 'role': c.role}) FILTER (p.id IS NOT NULL))
            AS persons,
        list_sort(list(DISTINCT {'id': g.id, 'name': g.name}) FILTER (g.id IS NOT NULL)) AS genres,
        list_sort(list(DISTINCT g.name) FILTER (g.name IS NOT NULL)) AS genre
    FROM film_work f
    LEFT JOIN person_film_work c ON c.film_work_id = f.id
    LEFT JOIN person p ON p.id = c.person_id
    LEFT JOIN genre_film_work m ON m.film_work_id = f.id
    LEFT JOIN genre g ON g.id = m.genre_id
    GROUP BY f.id
) l USING (id)
"""

GENRE_RECORDS = """
SELECT g.*, coalesce((
    SELECT list_sort(list(DISTINCT film_work_id)) FROM genre_film_work
    WHERE genre_id = g.id AND film_work_id IS NOT NULL
), []) AS film_ids
FROM genre g
"""

PERSON_RECORDS = """
SELECT p.*, coalesce(c.role, []) AS role, coalesce(c.film_ids, []) AS film_ids
FROM person p LEFT JOIN (
    SELECT person_id, list_sort(list(DISTINCT role)) AS role, list_sort(list(DISTINCT film_work_id)) AS film_ids
    FROM person_film_work WHERE film_work_id IS NOT NULL GROUP BY person_id
) c ON c.person_id = p.id
"""

_NAME_LISTS = """
    [p.name FOR p IN persons IF p.role = 'director'] AS director,
    [p.name FOR p IN persons IF p.role = 'actor'] AS actors_names,
    [p.name FOR p IN persons IF p.role = 'writer'] AS writers_names
"""

_OBJECT_LISTS = """
    [{'id': p.id, 'name': p.name} FOR p IN persons IF p.role = 'actor'] AS actors,
    [{'id': p.id, 'name': p.name} FOR p IN persons IF p.role = 'writer'] AS writers
"""

MOVIE_DOCUMENTS = f"""
SELECT id, rating AS imdb_rating, genre, genres, title, description, {_NAME_LISTS}, {_OBJECT_LISTS}
FROM ({FILM_RECORDS})
WHERE len([p FOR p IN persons IF p.role IN ('actor', 'writer', 'director')]) = len(persons)
"""

GENRE_DOCUMENTS = f"SELECT id, name, description, film_ids FROM ({GENRE_RECORDS}) WHERE name IS NOT NULL"

PERSON_DOCUMENTS = f"""
SELECT id, full_name AS name, role, film_ids FROM ({PERSON_RECORDS})
WHERE full_name IS NOT NULL AND list_count(role) = len(role)
"""

FILM_PERSON_SET = f"SELECT id, persons FROM ({FILM_RECORDS})"
FILM_GENRE_SET = f"SELECT id, genres FROM ({FILM_RECORDS})"
FILM_GENRE_NAMES = f"SELECT id, genre FROM ({FILM_RECORDS})"
NAMES_BY_ROLE = f"SELECT id, {_NAME_LISTS} FROM ({FILM_RECORDS})"
OBJECTS_BY_ROLE = f"SELECT id, {_OBJECT_LISTS} FROM ({FILM_RECORDS})"
GENRE_FILM_IDS = f"SELECT id, film_ids FROM ({GENRE_RECORDS})"
PERSON_ROLES = f"SELECT id, role FROM ({PERSON_RECORDS})"
PERSON_FILM_IDS = f"SELECT id, film_ids FROM ({PERSON_RECORDS})"

NESTED_OBJECTS = """
SELECT DISTINCT c.film_work_id AS id, {'id': p.id, 'name': p.full_name, 'role': c.role} AS person
FROM person_film_work c JOIN person p ON p.id = c.person_id
WHERE c.film_work_id IS NOT NULL
"""

FILM_ID_PAGES = f"""
SELECT index_name, id, page_no, film_ids[page_no * 100 + 1 : page_no * 100 + 100] AS film_ids, len(film_ids) AS n_films
FROM (
    SELECT *, unnest(range(greatest((len(film_ids) + 99) // 100, 1))) AS page_no
    FROM (
        SELECT 'genres' AS index_name, id, film_ids FROM ({GENRE_DOCUMENTS})
        UNION ALL SELECT 'persons', id, film_ids FROM ({PERSON_DOCUMENTS})
    )
)
"""

QUARANTINE_REPLAY = f"""
WITH repaired AS (SELECT film_work_id, person_id, lower(trim(role, ' ')) AS role FROM person_film_work)
SELECT f.id, d.id IS NOT NULL AS recovered, d.director, d.actors_names, d.writers_names
FROM film_work f
LEFT JOIN ({MOVIE_DOCUMENTS.replace("person_film_work", "repaired")}) d ON d.id = f.id
WHERE f.id NOT IN (SELECT id FROM ({MOVIE_DOCUMENTS}))
"""


def _ordered_affected_records_sql(records_sql: str, index_name: str) -> str:
    return f"""
    SELECT *, row_number() OVER (ORDER BY modified NULLS LAST, id) AS seq FROM ({records_sql})
    WHERE id IN (SELECT id FROM ({AFFECTED_KEYS}) WHERE index_name = '{index_name}')
    """


ENRICH_FILMS = _ordered_affected_records_sql(FILM_RECORDS, "movies")
ENRICH_GENRES = _ordered_affected_records_sql(GENRE_RECORDS, "genres")
ENRICH_PERSONS = _ordered_affected_records_sql(PERSON_RECORDS, "persons")
