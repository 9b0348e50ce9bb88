"""DuckDB reference queries for the ``text`` jobs that do not require stemming."""

from docviews.functions import english, russian


def unicode_lower(text: str) -> str:
    """Return a DuckDB ``lower`` expression that adds the missing Unicode rules for dotted I and final sigma."""
    return rf"lower(regexp_replace(replace({text}, 'İ', 'i' || chr(775)), '(\pL)Σ($|\s)', '\1ς\2', 'g'))"


_TOKEN_LISTS = rf"""
SELECT id, field_name,
    [{unicode_lower("t")} FOR t IN regexp_extract_all(coalesce(text, ''), '[\pL\pN_]+([''’.][\pL\pN_]+)*')] AS words
FROM (SELECT id, 'title' AS field_name, title AS text FROM stored_movies
      UNION ALL SELECT id, 'description', description FROM stored_movies)
"""

TOKENIZE_CORPUS = f"""
SELECT id, field_name, unnest(range(len(words)))::INTEGER AS pos, unnest(words) AS token FROM ({_TOKEN_LISTS})
"""

REMOVE_STOP_WORDS = f"""
SELECT id, field_name, tokens, len(words) - len(tokens) AS n_removed
FROM (SELECT *, [w FOR w IN words IF NOT list_contains({english.STOP_WORDS + russian.STOP_WORDS}, w)] AS tokens
      FROM ({_TOKEN_LISTS}))
"""
