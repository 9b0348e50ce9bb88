"""Brute-force reference implementations of the text and search jobs, checking every request against every document."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import cache

from docviews.catalog.schemas import TEXT_FIELDS
from docviews.jobs.sync_sql import SYNC_GENRES, SYNC_MOVIES, SYNC_PERSONS
from tests.support import plain_records, plain_word_breaks
from tests.support.folders import Dataset
from tests.support.plain_text import term, terms, tokens


def _count_terms(document: dict, field: str, analyzer=terms) -> Counter:
    column, _, subfield = field.partition(".")
    values = (
        document[column] if isinstance(document[column], list) else [document[column]]
    )
    return Counter(
        word
        for value in values
        if value
        for word in analyzer(value[subfield] if subfield else value)
    )


@cache
def _build_term_vectors(dataset: Dataset) -> dict[tuple, dict[str, Counter]]:
    vectors = {}
    for index, fields in TEXT_FIELDS.items():
        documents = dataset.rows(f"stored_{index}")
        for field in fields:
            vectors[index, field] = {
                row["id"]: counts
                for row in documents
                if (counts := _count_terms(row, field))
            }
    return vectors


def _filter_requests(
    dataset: Dataset, kind: str, index: str | None = None, *fields: str
) -> list[dict]:
    return [
        row
        for row in dataset.rows("search_request")
        if row["kind"] == kind
        and index in (None, row["index_name"])
        and (not fields or row["field_name"] in fields)
    ]


def _get_matched_terms(request: dict, counts: Counter) -> set[str]:
    query_terms = set(terms(request["query_text"]))
    matched = query_terms & counts.keys()
    return set() if request["match_all"] and matched != query_terms else matched


def _find_hits(dataset: Dataset, request: dict) -> dict[str, set[str]]:
    vectors = _build_term_vectors(dataset).get(
        (request["index_name"], request["field_name"]), {}
    )
    return {
        id_: matched
        for id_, counts in vectors.items()
        if (matched := _get_matched_terms(request, counts))
    }


def _scores(dataset: Dataset, request: dict) -> dict[str, float]:
    hits = _find_hits(dataset, request)
    if not hits:
        return {}
    vectors = _build_term_vectors(dataset)[request["index_name"], request["field_name"]]
    avg_length = sum(counts.total() for counts in vectors.values()) / len(vectors)
    doc_freq = {
        word: sum(word in counts for counts in vectors.values())
        for word in terms(request["query_text"])
    }

    def score_bm25(word: str, counts: Counter) -> float:
        idf = math.log(
            1 + (len(vectors) - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5)
        )
        return (
            idf
            * 2.2
            * counts[word]
            / (counts[word] + 1.2 * (0.25 + 0.75 * counts.total() / avg_length))
        )

    return {
        id_: sum(score_bm25(word, vectors[id_]) for word in matched)
        for id_, matched in hits.items()
    }


def _top_ten(scores: dict[str, float]):
    return enumerate(
        sorted(scores, key=lambda id_: (-round(scores[id_], 6), id_))[:10], 1
    )


@cache
def edit_distance(first: str, second: str) -> int:
    row = list(range(len(second) + 1))
    for i, left in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, right in enumerate(second, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (left != right))
            )
    return row[-1]


def is_fuzzy_match(query_term: str, word: str) -> bool:
    max_edits = 0 if len(query_term) < 3 else 1 if len(query_term) < 6 else 2
    return (
        abs(len(query_term) - len(word)) <= max_edits
        and edit_distance(query_term, word) <= max_edits
    )


def stem_vocabulary(dataset: Dataset):
    movies = dataset.rows("stored_movies")
    counts = Counter(
        token
        for movie in movies
        for field in ("title", "description")
        for token in tokens(movie[field])
    )
    return [(token, term(token), count) for token, count in counts.items()]


def build_postings(dataset: Dataset):
    for field_key, vectors in _build_term_vectors(dataset).items():
        yield from (
            (*field_key, word, id_, tf)
            for id_, counts in vectors.items()
            for word, tf in counts.items()
        )


def reindex_word_breaks(dataset: Dataset):
    def analyze_unicode(text: str | None) -> list[str]:
        return [
            stem
            for word in plain_word_breaks.words(text)
            if (stem := term(word.lower())) is not None
        ]

    for (index, field), vectors in _build_term_vectors(dataset).items():
        for row in dataset.rows(f"stored_{index}"):
            old, new = vectors.get(row["id"], Counter()), _count_terms(
                row, field, analyze_unicode
            )
            yield from (
                (index, field, w, row["id"], old[w], new[w])
                for w in old | new
                if old[w] != new[w]
            )


def refresh_postings(dataset: Dataset):
    for movie in dataset.query(SYNC_MOVIES).to_pylist():
        for field in TEXT_FIELDS["movies"]:
            old = _build_term_vectors(dataset)["movies", field].get(
                movie["id"], Counter()
            )
            new = _count_terms(movie, field)
            for word in old | new:
                if old[word] != new[word]:
                    yield field, word, movie["id"], old[word], new[word]


def term_statistics(dataset: Dataset):
    for field_key, vectors in _build_term_vectors(dataset).items():
        doc_freq, total_tf = Counter(), Counter()
        for counts in vectors.values():
            doc_freq.update(counts.keys())
            total_tf.update(counts)
        yield from (
            (*field_key, word, doc_freq[word], total_tf[word], len(vectors))
            for word in total_tf
        )


def match_text(dataset: Dataset):
    for request in _filter_requests(dataset, "match"):
        yield from (
            (request["request_id"], id_, len(matched))
            for id_, matched in _find_hits(dataset, request).items()
        )


def search_ranked(dataset: Dataset):
    for request in _filter_requests(dataset, "match"):
        scores = _scores(dataset, request)
        yield from (
            (request["request_id"], rank, id_, scores[id_])
            for rank, id_ in _top_ten(scores)
        )


def search_multi_field(dataset: Dataset):
    for request in _filter_requests(dataset, "match", "movies"):
        by_movie = defaultdict(dict)
        for field in (
            "title",
            "description",
            "director",
            "actors_names",
            "writers_names",
        ):
            for id_, score in _scores(dataset, request | {"field_name": field}).items():
                by_movie[id_][field] = score
        best_scores = {id_: max(scores.values()) for id_, scores in by_movie.items()}
        yield from (
            (request["request_id"], rank, id_, best_scores[id_], sorted(by_movie[id_]))
            for rank, id_ in _top_ten(best_scores)
        )


def match_phrase(dataset: Dataset):
    for request in _filter_requests(
        dataset, "phrase", "movies", "title", "description"
    ):
        phrase = [
            (offset, word)
            for offset, word in enumerate(map(term, tokens(request["query_text"])))
            if word
        ]
        for movie in dataset.rows("stored_movies") if phrase else []:
            terms_by_pos = dict(
                enumerate(map(term, tokens(movie[request["field_name"]])))
            )
            starts = [
                p
                for p in terms_by_pos
                if all(
                    terms_by_pos.get(p + offset - phrase[0][0]) == word
                    for offset, word in phrase
                )
            ]
            if starts:
                yield request["request_id"], movie["id"], len(starts), starts[0]


class _SyncedDataset(Dataset):
    """A dataset whose stored tables reflect a completed sync cycle."""

    @cache
    def rows(self, table: str) -> list[dict]:
        sync_queries = {
            "stored_movies": SYNC_MOVIES,
            "stored_genres": SYNC_GENRES,
            "stored_persons": SYNC_PERSONS,
        }
        return (
            self.query(sync_queries[table]).to_pylist()
            if table in sync_queries
            else super().rows(table)
        )


def sync_and_search(dataset: Dataset):
    synced = _SyncedDataset(dataset.path)
    hits_by_request = defaultdict(list)
    for request in _filter_requests(synced, "match"):
        for id_, score in _scores(synced, request).items():
            hits_by_request[request["request_id"], "match"].append(
                (-round(score, 6), id_, score, None)
            )
    for request_id, id_, n_hits, _ in match_phrase(synced):
        hits_by_request[request_id, "phrase"].append((-n_hits, id_, None, n_hits))
    for (request_id, kind), hits in hits_by_request.items():
        yield from (
            (request_id, id_, kind, rank, *values)
            for rank, (_, id_, *values) in enumerate(sorted(hits), 1)
        )


def match_fuzzy(dataset: Dataset):
    for request in _filter_requests(dataset, "fuzzy", "movies", "title"):
        for id_, counts in _build_term_vectors(dataset)["movies", "title"].items():
            pairs = [
                (query_term, word)
                for query_term in terms(request["query_text"])
                for word in counts
                if is_fuzzy_match(query_term, word)
            ]
            if pairs:
                yield request["request_id"], id_, min(
                    edit_distance(*pair) for pair in pairs
                ), len(dict(pairs))


def search_facets(dataset: Dataset):
    movies = {movie["id"]: movie for movie in dataset.rows("stored_movies")}
    for request in _filter_requests(dataset, "match", "movies"):
        ratings_by_genre = defaultdict(list)
        for id_ in _find_hits(dataset, request):
            for genre in set(movies[id_]["genre"] or []) - {None}:
                ratings_by_genre[genre].append(movies[id_]["imdb_rating"])
        for genre, ratings in ratings_by_genre.items():
            valid = [
                rating
                for rating in ratings
                if rating is not None and not math.isnan(rating)
            ]
            yield request["request_id"], genre, len(ratings), len(valid), (
                sum(valid) / len(valid) if valid else None
            )


def search_person_films(dataset: Dataset):
    movies = {movie["id"]: movie for movie in dataset.rows("stored_movies")}
    films_by_person = {
        person["id"]: set(person["film_ids"] or [])
        for person in dataset.rows("stored_persons")
    }
    for request in _filter_requests(dataset, "match", "persons", "name"):
        persons_by_film = defaultdict(list)
        for person in sorted(_find_hits(dataset, request)):
            for film in films_by_person[person] & movies.keys():
                persons_by_film[film].append(person)
        for film, persons in persons_by_film.items():
            yield request["request_id"], film, movies[film]["title"], movies[film][
                "imdb_rating"
            ], persons


def filter_nested(dataset: Dataset):
    def matches(request: dict, element: dict | None) -> bool:
        text = request["query_text"]
        ref_id = request["ref_id"]
        if element is None or ref_id not in (None, element["id"]):
            return False
        if text is None:
            return ref_id is not None
        if request["field_name"] == "genres":
            return element["name"] == text
        return bool(terms(text)) and set(terms(text)) <= set(terms(element["name"]))

    movies = dataset.rows("stored_movies")
    for request in _filter_requests(
        dataset, "nested", "movies", "actors", "writers", "genres"
    ):
        for movie in movies:
            if count := sum(
                matches(request, element)
                for element in movie[request["field_name"]] or []
            ):
                yield request["request_id"], movie["id"], count


def stream_search_alerts(dataset: Dataset):
    requests = _filter_requests(dataset, "match", "movies", *TEXT_FIELDS["movies"])
    for record_id, movie in plain_records.get_accepted_writes(dataset, "movies"):
        counts = {field: _count_terms(movie, field) for field in TEXT_FIELDS["movies"]}
        for request in requests:
            if _get_matched_terms(request, counts[request["field_name"]]):
                yield request["request_id"], record_id, movie["id"]
