"""DuckDB reference queries for the ``workload`` jobs, including exact baselines for the approximate metrics."""

from docviews.jobs.changes_sql import ENTITY_ROWS, edits

# Maps each entity to the existing films that are rebuilt when it changes.
ENTITY_FILM_LINKS = """
SELECT * FROM (
    SELECT 'genre' AS entity, genre_id AS id, film_work_id AS film_id FROM genre_film_work
    UNION SELECT 'person', person_id, film_work_id FROM person_film_work
    UNION SELECT 'film_work', id, id FROM film_work
) WHERE film_id IN (SELECT id FROM film_work)
"""

CHANGE_EVENTS = "SELECT DISTINCT * FROM change_feed WHERE entity IN ('film_work', 'genre', 'person')"

CHANGE_FANOUT = f"""
WITH causes AS (
    SELECT entity, id, film_id, count(*) OVER (PARTITION BY film_id) AS n_causes
    FROM (
        SELECT id, CASE state_key WHEN 'movie_genre_since' THEN 'genre' WHEN 'movie_person_work_since' THEN 'person'
            WHEN 'movie_film_work_since' THEN 'film_work' END AS entity
        FROM ({edits()})
    ) LEFT JOIN ({ENTITY_FILM_LINKS}) USING (entity, id)
)
SELECT entity, id, count(film_id) AS n_films, count(film_id) FILTER (n_causes = 1) AS n_sole
FROM causes WHERE entity != 'film_work' GROUP BY ALL
"""

MISSED_CHANGES = f"""
SELECT change_id, entity, id, modified, since, epoch_us(since) - epoch_us(modified) AS behind_us
FROM (
    SELECT *, max(modified) OVER (
        PARTITION BY entity ORDER BY epoch_us(date_trunc('minute', arrived_at))
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS since
    FROM ({CHANGE_EVENTS}) WHERE id IS NOT NULL
)
WHERE modified < since
"""

EXACT_REBUILD_VOLUME = f"""
WITH changes AS (
    SELECT DISTINCT film_id, date_trunc('month', modified AT TIME ZONE 'UTC')::DATE AS month_start
    FROM ({ENTITY_ROWS}) JOIN ({ENTITY_FILM_LINKS}) USING (entity, id) WHERE modified IS NOT NULL
)
SELECT month_start, count(*) AS n_in_month,
    (SELECT count(DISTINCT film_id) FROM changes later WHERE later.month_start >= changes.month_start) AS n_since
FROM changes GROUP BY month_start
"""

SORTED_ARRIVAL_LAGS = f"""
SELECT entity, date_trunc('month', arrived_at AT TIME ZONE 'UTC')::DATE AS month_start,
    list_sort(list(epoch_us(arrived_at) - epoch_us(modified))) AS lags
FROM ({CHANGE_EVENTS}) WHERE modified IS NOT NULL GROUP BY ALL
"""

EXACT_LINK_COUNTS = "\nUNION ALL ".join(
    f"""SELECT '{entity}_film_work' AS table_name, '{column}' AS column_name, {column} AS id, count(*) AS n_rows,
    (sum(count(*)) OVER ())::BIGINT AS total FROM {entity}_film_work WHERE {column} IS NOT NULL GROUP BY {column}"""
    for entity in ("genre", "person")
    for column in ("film_work_id", f"{entity}_id")
)

UNNOTIFIED_EDITS = f"""
SELECT entity, id, edited.modified, count(change_id) AS n_notices, max(notice.modified) AS last_announced
FROM ({ENTITY_ROWS}) edited LEFT JOIN ({CHANGE_EVENTS}) notice USING (entity, id)
WHERE edited.modified >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
GROUP BY ALL HAVING count(*) FILTER (notice.modified >= edited.modified) = 0
"""
