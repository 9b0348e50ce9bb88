"""DuckDB reference queries for the non-iterative ``network`` jobs."""

from docviews.jobs.audits_sql import CREDITS

# The self-join compares every pair of films that share a person, so it only suits small catalogues.
RELATED_FILMS = f"""
WITH crews AS (
    SELECT *, count(*) OVER (PARTITION BY film_work_id) AS size
    FROM (SELECT DISTINCT film_work_id, person_id FROM ({CREDITS}))
    QUALIFY size >= 5
)
SELECT a.film_work_id AS film_id, b.film_work_id AS other_id, count(*) AS n_shared,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM crews a JOIN crews b ON a.person_id = b.person_id AND a.film_work_id < b.film_work_id
GROUP BY a.film_work_id, b.film_work_id, a.size, b.size
HAVING similarity >= 0.5
"""
