"""DuckDB reference queries for the final output of the change event streams in ``streams``."""

from docviews.jobs.sync_sql import outcome_summaries_sql
from docviews.jobs.workload_sql import ENTITY_FILM_LINKS, CHANGE_EVENTS

CHANGE_FEED_KEYS = f"""
SELECT 'movies' AS index_name, film_id AS id FROM change_feed JOIN ({ENTITY_FILM_LINKS}) USING (entity, id)
UNION SELECT entity || 's', id FROM change_feed WHERE entity IN ('genre', 'person')
UNION SELECT index_name, id FROM (
    SELECT 'genres' AS index_name, genre_id AS id, film_work_id FROM genre_film_work
    UNION ALL SELECT 'persons', person_id, film_work_id FROM person_film_work
    UNION ALL SELECT 'genres', id, unnest(film_ids) FROM stored_genres
    UNION ALL SELECT 'persons', id, unnest(film_ids) FROM stored_persons
) WHERE film_work_id IN (SELECT id FROM change_feed WHERE entity = 'film_work')
"""

SYNC_STREAM = outcome_summaries_sql(CHANGE_FEED_KEYS)

STREAM_LATEST_CHANGES = f"""
SELECT entity, id, count(*) AS n_notices, min(modified) AS first_modified, max(modified) AS last_modified,
    first(change_id ORDER BY modified DESC NULLS LAST, change_id DESC) AS last_change_id
FROM ({CHANGE_EVENTS}) WHERE id IS NOT NULL GROUP BY entity, id
"""

STREAM_EDIT_BURSTS = f"""
SELECT entity, id, min(modified) AS first_modified, max(modified) AS last_modified, count(*) AS n_notices
FROM (
    SELECT *, count(*) FILTER (gap_us > 60000000) OVER (PARTITION BY entity, id ORDER BY modified) AS burst
    FROM (
        SELECT *,
            epoch_us(modified) - lag(epoch_us(modified)) OVER (PARTITION BY entity, id ORDER BY modified) AS gap_us
        FROM ({CHANGE_EVENTS}) WHERE id IS NOT NULL AND modified IS NOT NULL
    )
)
GROUP BY entity, id, burst
"""

STREAM_CYCLE_LOAD = f"""
SELECT cycle_start, sum(n)::BIGINT AS n_notices, count(*) AS n_entities, coalesce(sum(n_films), 0)::BIGINT AS n_rebuilds
FROM (
    SELECT date_trunc('minute', arrived_at) AS cycle_start, entity, id, count(*) AS n
    FROM ({CHANGE_EVENTS}) WHERE id IS NOT NULL GROUP BY ALL
) LEFT JOIN (SELECT entity, id, count(*) AS n_films FROM ({ENTITY_FILM_LINKS}) GROUP BY ALL) USING (entity, id)
GROUP BY cycle_start
"""
