"""A four-film test catalogue, small enough to write every expected value by hand."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tests.support.folders import day


def make_small_tables() -> dict[str, list]:
    """Return tables with a duplicate link, duplicate names, a person in two roles, a dangling link and unlinked entities."""
    return {
        "film_work": [
            ("f1", " Alpha", "first", 8.6, "movie", day(1), day(1)),
            ("f2", "Beta", None, None, "movie", day(1), day(2)),
            ("f3", "alpha", "third", 0.0, "movie", day(1), day(2)),
            ("f4", "Фильм", "книги", 7.0, "movie", day(1), day(5)),
        ],
        "genre": [
            ("g1", "Action", "fast", day(1)),
            ("g2", "Drama", None, day(4)),
            ("g3", "Unused", "", day(6)),
        ],
        "person": [
            ("p1", "Ann Lee", day(1)),
            ("p2", "Ann Lee", day(3)),
            ("p3", "Bo Chan", day(2)),
            ("p4", "No Credits", day(7)),
        ],
        "genre_film_work": [("f1", "g1"), ("f1", "g2"), ("f3", "g2"), ("f4", "g1")],
        "person_film_work": [
            ("f1", "p1", "actor"),
            ("f1", "p1", "actor"),
            ("f1", "p2", "actor"),
            ("f1", "p3", "director"),
            ("f1", "p3", "writer"),
            ("f3", "p3", "actor"),
            ("f4", "p9", "actor"),
        ],
    }


def collect_by_id(documents: DataFrame) -> dict[str, dict]:
    rows = documents.toArrow().to_pylist()
    assert len({row["id"] for row in rows}) == len(rows), "an id occurs twice"
    return {row["id"]: row for row in rows}
