"""A small, hostile catalogue. All of it, the broken JSON included, is made up for the tests."""

from __future__ import annotations

import json
import math
import random
import uuid
from datetime import datetime, timedelta, timezone

from docviews.catalog.schemas import TEXT_FIELDS

WATERMARK = datetime(2025, 4, 5, 23, 59, 0, 123456, tzinfo=timezone.utc)

WORDS = """
    the The a of it's its you star Stars star's STAR’S war wars ponies pony hopping hope agreed relational sky storm
    strom stork ghost train trains Co-pilot's No.9 a.b..c x_y 42 ½ café café İstanbul ΟΔΟΣ straße 𝒜𝒜𝒜 😀
    и не его книги книга книгиs неs Фильмы фильм ёлки красивейшая читавшись "quoted" back\\slash
""".split()
ROLES = (
    ["actor"] * 30
    + ["writer"] * 15
    + ["director"] * 15
    + [None, "", "Actor", " writer ", "genre", "actor\t"]
)
KINDS = [
    "film_work",
    "genre",
    "person",
    "movies",
    "movies",
    "genres",
    "persons",
] * 6 + [None, "Movies"]
RATINGS = [
    None,
    math.nan,
    math.inf,
    0.0,
    -0.0,
    -1.0,
    11.0,
    7.0,
    7.0,
    8.6,
    10.0,
    5.5,
    3.25,
]
TIMESTAMP_STRINGS = """
    2024-03-05|2024-03-05 10:20:30|2024-03-05T10:20:30Z|2020-05-04 03:02:01.000007+00|2024-10-06T02:15:00.5-03:30
    2024-10-06 02:15:00|1500-02-28|March 5 2024|March 05 2024|February 29 2024|February 30 2024|march 5 2024
    Mar 5 2024|March  5 2024|March 0 2024|2023-02-29|2024-13-01|2024-3-5|2024-03-05 24:00:00|2024-03-05 10:20:60
    2024-03-05 10:20|2024-03-05Z|2024-03-05 10:20:30.1234567|2024-03-05 10:20:30+0300|0000-01-01|soon|٢٠٢٤-03-05
    2024-03-05 10:20:30+03:60|2024-03-05 10:20:30+25
""".strip().replace("\n    ", "|").split("|") + ["", " 2024-03-05", "2024-03-05\n"]
INVALID_VALUES = [
    None,
    5,
    1.5,
    True,
    "",
    "7.5",
    "7.",
    "-1",
    "1e3",
    "7\n",
    [],
    [None],
    ["a", 1],
    [["a"]],
    {},
    {"en": "x"},
]
INVALID_VALUES += [
    [{"id": 1}],
    [{"id": "a", "born": None}, "x", None],
    [{"Name": "a"}, {}],
    [[{"deep": 1}]],
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "5",
    '"text"',
    '[{"id": "a"}]',
    '{"id": "a"} x',
    '{"id": "a"}{"id": "b"}',
]
MALFORMED_PAYLOADS += [
    "{'id': 'a'}",
    '{"id": "a"}]',
    '{"id": "a"},1',
    '{"id": "a",}',
    '{"id": "a", "imdb_rating": NaN}',
]


class _RandomDataGenerator(random.Random):
    def uuid(self) -> str:
        return str(uuid.UUID(int=self.getrandbits(128)))

    def maybe(self, value, null_probability: float = 0.1):
        return None if self.random() < null_probability else value

    def text(self, max_words: int = 4):
        words = self.choices(WORDS, k=self.randint(0, max_words))
        return self.maybe(
            "".join(
                word + self.choice([" ", " ", " ", ", ", "\n", "\t ", ". ", "-"])
                for word in words
            )
        )

    def moment(self):
        jitter = [timedelta(microseconds=micros) for micros in (-1, 0, 1)]
        offsets = [
            *jitter,
            *(delta - timedelta(days=1) for delta in jitter),
            timedelta(days=-25_000),
            timedelta(days=40),
        ]
        return self.maybe(
            WATERMARK
            + self.choice(offsets + [timedelta(days=-self.randint(2, 400))] * 24)
        )

    def skewed(self, ids: list[str]):
        """Sample a nullable ID with skew: the first ID is a hot key that receives about a third of the draws."""
        return self.maybe(ids[0] if self.random() < 1 / 3 else self.choice(ids), 0.03)

    def some(self, factory, max_length: int = 4):
        return self.maybe(
            [self.maybe(factory()) for _ in range(self.randint(0, max_length))]
        )


def make_edge_case_tables(seed: str) -> dict[str, list]:
    """Generate rows for every dataset table, with nulls, ties, duplicates, dangling foreign keys and hot keys."""
    rng = _RandomDataGenerator(seed)
    films, genres, persons = ([rng.uuid() for _ in range(n)] for n in (260, 9, 120))
    films[2:10] = ["${x}", "${env:HOME}", "${x}'", "${x}\\", "it's", "a\\'", "\\", "$"]
    films += ["", 'q"\\\n😀', "\uffff", "😀0", persons[1]]

    def sample_ids(ids: list[str]) -> list[str]:
        return [id_ for id_ in ids if id_ == ids[0] or rng.random() < 0.9]

    def make_references(ids: list[str]):
        return rng.some(lambda: {"id": rng.skewed(ids), "name": rng.text(2)})

    def make_document(index_name: str, id_: str) -> dict:
        if index_name == "genres":
            film_ids = rng.some(lambda: rng.choice(films), 60)
            return {
                "id": id_,
                "name": rng.text(2),
                "description": rng.text(),
                "film_ids": film_ids,
            }
        if index_name == "persons":
            roles = rng.some(lambda: rng.choice(ROLES))
            film_ids = rng.some(lambda: rng.skewed(films))
            return {"id": id_, "name": rng.text(2), "role": roles, "film_ids": film_ids}
        name_fields = {
            field: rng.some(lambda: rng.text(2))
            for field in ("director", "actors_names", "writers_names")
        }
        return {
            "id": id_,
            "imdb_rating": rng.choice(RATINGS),
            "genre": rng.some(lambda: rng.choice(["Drama", "drama", "", "Noir"])),
            "genres": make_references(genres),
            "title": rng.text(3),
            "description": rng.text(40),
            **name_fields,
            "actors": make_references(persons),
            "writers": make_references(persons),
        }

    credits = [
        (rng.skewed(films[:150]), rng.skewed(persons[:70]), rng.choice(ROLES))
        for _ in range(700)
    ]
    credits += [(film, persons[2], "actor") for film in films[30:150] + films[-5:]]
    credits += [
        (film, person, "actor")
        for film in films[150:175]
        for person in rng.sample(persons[70:82], 7)
    ]
    credits += [
        (films[180 + (step + 1) // 2], persons[90 + step // 2], "writer")
        for step in range(14)
    ]
    stored_tables = {
        f"stored_{index_name}": [
            make_document(index_name, id_) for id_ in sample_ids(ids)[::2]
        ]
        for index_name, ids in (
            ("movies", films),
            ("genres", genres),
            ("persons", persons),
        )
    }
    stored_tables["stored_movies"][1]["title"] = "Pay ${amount} now"
    ids_by_entity = {"film_work": films, "genre": genres, "person": persons}
    state_keys = [
        "movie_genre_since",
        "movie_person_work_since",
        "movie_film_work_since",
        "genre_film_work_since",
    ]
    return {
        "film_work": [
            (
                id_,
                rng.text(3),
                rng.text(20),
                rng.choice(RATINGS),
                rng.maybe("movie"),
                rng.moment(),
                rng.moment(),
            )
            for id_ in sample_ids(films)
        ],
        "genre": [
            (id_, rng.text(1), rng.text(), rng.moment()) for id_ in sample_ids(genres)
        ],
        "person": [(id_, rng.text(1), rng.moment()) for id_ in sample_ids(persons)],
        "genre_film_work": [
            (rng.maybe(rng.choice(films)), rng.skewed(genres[:-1])) for _ in range(600)
        ],
        "person_film_work": credits,
        "sync_state": [
            (key, WATERMARK)
            for key in [*state_keys, "person_film_work_since", "it's other"]
        ]
        + [
            rng.choice(
                [("genre_genre_since", None), ("person_person_since", WATERMARK)]
            )
        ],
        **stored_tables,
        "change_feed": _make_change_events(rng, ids_by_entity),
        "raw_record": _make_messages(rng, films, make_document),
        "search_request": _make_search_requests(
            rng, stored_tables, persons[0], genres[0]
        ),
        "customer": [(key, rng.text(1), rng.maybe("SEGMENT")) for key in range(-1, 20)],
        "orders": [
            (
                key,
                rng.skewed(list(range(25))),
                rng.maybe("O"),
                rng.choice(RATINGS),
                _make_order_date(rng),
                rng.text(1),
            )
            for key in rng.sample(range(1000), 90)
        ],
    }


def _make_order_date(rng: _RandomDataGenerator):
    return rng.maybe(
        datetime(2000, 1, 1, tzinfo=timezone.utc)
        + timedelta(hours=rng.choice([-900, -1, -1, 0, 900]))
    )


def _make_change_events(
    rng: _RandomDataGenerator, ids_by_entity: dict[str, list[str]]
) -> list[tuple]:
    events = []
    for change_id in range(400):
        entity = rng.choice([*ids_by_entity] * 6 + [None, "studio"])
        event_time = WATERMARK + timedelta(
            seconds=30 * rng.randint(-40, 40), microseconds=rng.choice([0, 0, 1])
        )
        arrival_time = event_time + timedelta(
            seconds=rng.choice([-5, 0, 1, 1, 70, 200_000])
        )
        id_ = rng.skewed(
            ids_by_entity.get(entity, ["x"])[: 2 if entity == "genre" else 30]
        )
        events.append((change_id, entity, id_, rng.maybe(event_time), arrival_time))
    events += rng.choices(events, k=60) + [events[0]] * 200
    rng.shuffle(events)
    return events


def _make_messages(
    rng: _RandomDataGenerator, film_ids: list[str], make_document
) -> list[tuple]:
    def make_raw_id() -> str:
        id_ = rng.uuid()
        variants = [
            id_.upper(),
            "{{" + id_ + "}",
            f"urn:uuid:{{{id_}}}",
            "-".join(id_),
            id_.replace("-", ""),
        ]
        return rng.choice(
            [id_] * 4 + variants + [id_[1:], id_ + "\n", " " + id_, "URN:UUID:" + id_]
        )

    def make_body(kind: str | None) -> dict:
        if kind == "film_work":
            timestamps = {
                name: rng.choice(TIMESTAMP_STRINGS) for name in ("created", "modified")
            }
            return {
                "id": make_raw_id(),
                "description": rng.text(),
                "rating": rng.choice([7, 8.6, 1e30]),
                **timestamps,
            }
        if kind in ("genre", "person"):
            texts = {name: rng.text(2) for name in ("name", "full_name", "description")}
            return {
                "id": make_raw_id(),
                **texts,
                "role": rng.some(lambda: "actor"),
                "film_ids": rng.some(rng.uuid),
            }
        document = make_document(kind, rng.skewed(film_ids[:25]))
        if "imdb_rating" in document:
            document["imdb_rating"] = rng.choice([None, 7, 7.0, "7", "07.50", 8.6])
        return document

    messages = []
    for record_id in rng.sample(range(-50, 5000), 900):
        kind = rng.choice(KINDS)
        fields = [
            (key, value) for key, value in make_body(kind).items() if rng.random() > 0.1
        ]
        fields = [
            (key, rng.choice(INVALID_VALUES) if rng.random() < 0.05 else value)
            for key, value in fields
        ]
        fields += [(key, None) for key in ("Title", "a.b", "") if rng.random() < 0.03]
        rng.shuffle(fields)
        payload = json.dumps(
            dict(fields), ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
        )
        duplicate_key_payload = (
            payload[:-1] + "," + json.dumps(dict(fields[:1]))[1:] if fields else payload
        )
        edge_cases = [
            payload[:-1],
            f" \n{payload}\t",
            duplicate_key_payload,
            rng.choice(MALFORMED_PAYLOADS),
        ]
        messages.append((record_id, kind, rng.choice([payload] * 16 + edge_cases)))
    return messages + [
        (5000 + i, *message[1:]) for i, message in enumerate(messages[:60] * 2)
    ]


def _make_search_requests(
    rng: _RandomDataGenerator, tables: dict[str, list], person_id: str, genre_id: str
) -> list[tuple]:
    targets = [
        (index, field) for index, fields in TEXT_FIELDS.items() for field in fields
    ]
    targets += [("movies", "id"), (None, "title"), ("movies", None)]
    requests = [
        ("match", *target, rng.text(3), rng.choice([True, False, None]), None)
        for target in targets * 4
    ]
    for kind, field in [
        ("phrase", "title"),
        ("phrase", "description"),
        ("fuzzy", "title"),
        ("fuzzy", "description"),
    ]:
        requests += [
            (kind, "movies", field, rng.text(3), True, None) for _ in range(15)
        ]
    for movie in tables["stored_movies"][:12]:
        phrase = " ".join((movie["description"] or "").split()[2:6])
        requests.append(("phrase", "movies", "description", phrase, None, None))
        requests.append(("keyword", "movies", "title.raw", movie["title"], None, None))
        requests.append(("keyword", "movies", "id", movie["id"], None, None))
        requests += [
            ("keyword", index, "film_ids", movie["id"], None, None)
            for index in ("genres", "persons")
        ]
        for field in ("genres", "actors", "writers"):
            element = (movie[field] or [None])[0] or {}
            requests.append(
                (
                    "nested",
                    "movies",
                    field,
                    element.get("name"),
                    None,
                    rng.maybe(element.get("id"), 0.5),
                )
            )
    requests += [
        ("keyword", "movies", "genre", name, None, None) for name in ("Drama", "", None)
    ]
    requests += [
        ("nested", "movies", "actors", text, None, person_id)
        for text in (None, "", "the", "star")
    ]
    for index in ("movies", "genres"):
        requests += [
            ("nested", index, "genres", text, None, genre_id) for text in (None, "")
        ]
    return [(request_id, *request) for request_id, request in enumerate(requests)]
