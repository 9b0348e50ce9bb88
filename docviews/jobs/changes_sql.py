"""DuckDB reference queries for the ``changes`` jobs."""

EPOCH = "TIMESTAMPTZ '1970-01-01 00:00:00+00'"

POSITIONS = f"""
SELECT state_key, driving, coalesce(since, {EPOCH}) AS since
FROM (VALUES
    ('movie_genre_since', 'genre'), ('movie_person_work_since', 'person'), ('movie_film_work_since', 'film_work'),
    ('genre_film_work_since', 'film_work'), ('genre_genre_since', 'genre'),
    ('person_film_work_since', 'film_work'), ('person_person_since', 'person')
) paths(state_key, driving) LEFT JOIN sync_state USING (state_key)
"""

ENTITY_ROWS = """
SELECT 'film_work' AS entity, 'movies' AS index_name, id, modified FROM film_work
UNION ALL SELECT 'genre', 'genres', id, modified FROM genre
UNION ALL SELECT 'person', 'persons', id, modified FROM person
"""

_IS_DIRECT = (
    "state_key IN ('movie_film_work_since', 'genre_genre_since', 'person_person_since')"
)
_INDEX_OF_PATH = "split_part(state_key, '_', 1) || 's'"

_LINKS = """
SELECT 'movie_genre_since' AS state_key, genre_id AS id, film_work_id AS reached FROM genre_film_work
UNION ALL SELECT 'movie_person_work_since', person_id, film_work_id FROM person_film_work
UNION ALL SELECT 'genre_film_work_since', film_work_id, genre_id FROM genre_film_work
UNION ALL SELECT 'person_film_work_since', film_work_id, person_id FROM person_film_work
"""


def edits(watermarks_sql: str = POSITIONS) -> str:
    """Build a query for the changed rows in each path's driving table."""
    return f"""
    SELECT state_key, id, modified AS changed_at
    FROM ({watermarks_sql}) JOIN ({ENTITY_ROWS}) ON entity = driving AND modified >= since
    """


def _path_keys_sql(watermarks_sql: str = POSITIONS) -> str:
    return f"""
    SELECT * FROM ({edits(watermarks_sql)}) WHERE {_IS_DIRECT}
    UNION ALL
    SELECT state_key, reached, min(changed_at) FROM ({edits(watermarks_sql)}) JOIN ({_LINKS}) USING (state_key, id)
    WHERE reached IS NOT NULL GROUP BY ALL
    """


def _removed_links_sql(watermarks_sql: str = POSITIONS) -> str:
    return f"""
    SELECT {_INDEX_OF_PATH} AS index_name, lost.reached AS id,
        list_sort(list(lost.id)) AS lost_film_ids, min(changed_at) AS changed_at
    FROM (
        (SELECT 'genre_film_work_since' AS state_key, unnest(film_ids) AS id, s.id AS reached FROM stored_genres s
         UNION SELECT 'person_film_work_since', unnest(film_ids), s.id FROM stored_persons s)
        EXCEPT ({_LINKS})
    ) lost JOIN ({edits(watermarks_sql)}) USING (state_key, id)
    GROUP BY state_key, lost.reached
    """


def work_list_sql(watermarks_sql: str = POSITIONS) -> str:
    """Build a query for the existing entities that a cycle starting at the given watermarks rebuilds or rejects."""
    return f"""
    SELECT index_name, id, min(changed_at) AS changed_at, list_sort(list(DISTINCT state_key)) AS paths
    FROM (
        SELECT {_INDEX_OF_PATH} AS index_name, state_key, id, changed_at FROM ({_path_keys_sql(watermarks_sql)})
        UNION ALL SELECT index_name, 'removed_link', id, changed_at FROM ({_removed_links_sql(watermarks_sql)})
    ) JOIN ({ENTITY_ROWS}) USING (index_name, id)
    GROUP BY ALL
    """


def _single_path_sql(state_key: str) -> str:
    return f"SELECT id, changed_at FROM ({_path_keys_sql()}) WHERE state_key = '{state_key}'"


CHANGED_FILMS = _single_path_sql("movie_film_work_since")
CHANGED_GENRES = _single_path_sql("genre_genre_since")
CHANGED_PERSONS = _single_path_sql("person_person_since")
FILMS_BY_CHANGED_GENRE = _single_path_sql("movie_genre_since")
FILMS_BY_CHANGED_PERSON = _single_path_sql("movie_person_work_since")
GENRES_BY_CHANGED_FILM = _single_path_sql("genre_film_work_since")
PERSONS_BY_CHANGED_FILM = _single_path_sql("person_film_work_since")

CHANGED_ENTITIES = f"SELECT * FROM ({_path_keys_sql()}) WHERE {_IS_DIRECT}"
PROPAGATED_CHANGES = f"SELECT * FROM ({_path_keys_sql()}) WHERE NOT {_IS_DIRECT}"
KEYS_BY_REMOVED_LINK = _removed_links_sql()
AFFECTED_KEYS = work_list_sql()

EARLIEST_CHANGE = f"""
SELECT {_INDEX_OF_PATH} AS index_name, id, min(changed_at) AS changed_at FROM ({_path_keys_sql()}) GROUP BY ALL
"""

RESTRICT_TO_KEYS = f"SELECT * FROM film_work WHERE id IN (SELECT id FROM ({AFFECTED_KEYS}) WHERE index_name = 'movies')"

ORDERED_ENTITIES = f"""
SELECT index_name, id, modified, row_number() OVER (PARTITION BY index_name ORDER BY modified NULLS LAST, id) AS seq
FROM ({AFFECTED_KEYS}) JOIN ({ENTITY_ROWS}) USING (index_name, id)
"""

ORDERED_CHANGES = f"""
SELECT *, row_number() OVER (PARTITION BY state_key ORDER BY changed_at, id) AS seq FROM ({_path_keys_sql()})
"""

ASSIGN_BATCHES = f"SELECT *, (seq - 1) // 100 AS batch_no FROM ({ORDERED_CHANGES})"

BATCH_MANIFEST = f"""
SELECT state_key, batch_no, list(id ORDER BY seq) AS ids, min(changed_at) AS since FROM ({ASSIGN_BATCHES}) GROUP BY ALL
"""

ADVANCE_WATERMARKS = f"""
SELECT state_key, since AS since_before, coalesce(n, 0) AS n_keys,
    coalesce(low, since) AS since_batch_low, coalesce(high, since) AS since_high
FROM ({POSITIONS})
LEFT JOIN (
    SELECT state_key, sum(len(ids))::BIGINT AS n, arg_max(since, batch_no) AS low FROM ({BATCH_MANIFEST}) GROUP BY ALL
) USING (state_key)
LEFT JOIN (SELECT state_key, max(changed_at) AS high FROM ({edits()}) GROUP BY ALL) USING (state_key)
"""

EXTRACT_BY_KEYS = f"""
WITH due AS ({AFFECTED_KEYS}),
links AS (
    SELECT 'genre' AS entity, film_work_id, genre_id AS other_id, NULL::TEXT AS role, count(*) AS n_rows
    FROM genre_film_work GROUP BY ALL
    UNION ALL SELECT 'person', film_work_id, person_id, role, count(*) FROM person_film_work GROUP BY ALL
),
needed_links AS (
    SELECT links.*, index_name FROM links JOIN due ON index_name = 'movies' AND id = film_work_id
    UNION ALL SELECT links.*, index_name FROM links JOIN due ON index_name = entity || 's' AND id = other_id
)
SELECT entity || '_film_work' AS table_name, film_work_id AS id, other_id, role AS label, n_rows,
    list_sort(list(index_name)) AS needed_by
FROM needed_links GROUP BY ALL
UNION ALL
SELECT entity, id, NULL, label, 1, list_sort(list(index_name))
FROM (
    SELECT entity, id, index_name FROM due JOIN ({ENTITY_ROWS}) USING (index_name, id)
    UNION SELECT entity, other_id, index_name FROM needed_links WHERE index_name = 'movies'
) JOIN (
    SELECT 'film_work' AS entity, id, title AS label FROM film_work
    UNION ALL SELECT 'genre', id, name FROM genre UNION ALL SELECT 'person', id, full_name FROM person
) USING (entity, id)
GROUP BY entity, id, label
"""
