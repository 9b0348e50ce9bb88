"""DuckDB reference queries for the ``search`` jobs that do not require stemming."""

FILTER_KEYWORD = """
WITH lookups AS (SELECT * FROM search_request WHERE kind = 'keyword')
SELECT request_id, id, title AS label FROM lookups JOIN stored_movies ON index_name = 'movies' AND CASE field_name
    WHEN 'id' THEN id = query_text WHEN 'title.raw' THEN title = query_text
    WHEN 'genre' THEN list_contains(genre, query_text) END
UNION ALL
SELECT request_id, id, name FROM lookups JOIN (
    SELECT 'genres' AS home, id, name, film_ids FROM stored_genres
    UNION ALL SELECT 'persons', id, name, film_ids FROM stored_persons
) ON index_name = home AND CASE field_name
    WHEN 'id' THEN id = query_text WHEN 'film_ids' THEN list_contains(film_ids, query_text) END
"""

GET_DOCUMENT = "SELECT * FROM stored_movies WHERE id IN (SELECT id FROM change_feed WHERE entity = 'film_work')"

SORT_BY_RAW_TITLE = """
SELECT id, title, imdb_rating, row_number() OVER (ORDER BY title NULLS LAST, id) AS seq FROM stored_movies
"""

TOP_FILMS_BY_GENRE = """
SELECT genre_id,
    row_number() OVER (PARTITION BY genre_id ORDER BY imdb_rating DESC, title NULLS LAST, film_id)::INTEGER AS seq,
    film_id, title, imdb_rating
FROM (SELECT DISTINCT unnest(genres).id AS genre_id, m.id AS film_id, title, imdb_rating FROM stored_movies m)
WHERE genre_id IS NOT NULL AND NOT isnan(imdb_rating)
QUALIFY seq <= 10
"""

PERSON_FILMOGRAPHY = """
SELECT person_id, role, full_name AS name, count(*) AS n_films,
    avg(rating) FILTER (NOT isnan(rating)) AS avg_rating,
    first(f.id ORDER BY rating DESC, f.id) FILTER (NOT isnan(rating)) AS best_film_id,
    first(title ORDER BY rating DESC, f.id) FILTER (NOT isnan(rating)) AS best_title
FROM (SELECT DISTINCT * FROM person_film_work WHERE role IS NOT NULL)
JOIN person p ON p.id = person_id JOIN film_work f ON f.id = film_work_id
GROUP BY person_id, role, full_name
"""
