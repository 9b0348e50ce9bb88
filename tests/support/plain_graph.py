"""Pure-Python reference implementations of the graph jobs, using in-memory adjacency sets."""

from __future__ import annotations

from docviews.jobs.changes_sql import CHANGED_FILMS, CHANGED_PERSONS
from tests.support.folders import Dataset


def compute_hop_distances(adjacency: dict, sources) -> dict:
    distances = dict.fromkeys(sources, 0)
    queue = list(distances)
    for node in queue:
        for neighbor in adjacency[node]:
            if neighbor not in distances:
                distances[neighbor] = distances[node] + 1
                queue.append(neighbor)
    return distances


def components(adjacency: dict) -> list[set]:
    connected_components, visited = [], set()
    for node in adjacency:
        if node not in visited:
            connected_components.append(set(compute_hop_distances(adjacency, [node])))
            visited |= connected_components[-1]
    return connected_components


def page_rank(adjacency: dict, iterations: int = 10) -> dict:
    scores = dict.fromkeys(adjacency, 1.0)
    for _ in range(iterations):
        scores = {
            node: 0.15
            + 0.85
            * sum(scores[neighbor] / len(adjacency[neighbor]) for neighbor in neighbors)
            for node, neighbors in adjacency.items()
        }
    return scores


def _build_adjacency(dataset: Dataset) -> dict:
    adjacency = {
        (entity, row["id"]): set()
        for entity in ("film_work", "person")
        for row in dataset.rows(entity)
    }
    for link in dataset.rows("person_film_work"):
        film = ("film_work", link["film_work_id"])
        person = ("person", link["person_id"])
        if film in adjacency and person in adjacency:
            adjacency[film].add(person)
            adjacency[person].add(film)
    return adjacency


def credit_components(dataset: Dataset):
    for members in components(_build_adjacency(dataset)):
        component_id, n_films = min(members)[1], sum(
            entity == "film_work" for entity, _ in members
        )
        yield from (
            (*node, component_id, n_films, len(members) - n_films) for node in members
        )


def change_distance(dataset: Dataset):
    change_queries = {"film_work": CHANGED_FILMS, "person": CHANGED_PERSONS}
    adjacency = _build_adjacency(dataset)
    sources = [
        (entity, row["id"])
        for entity, sql in change_queries.items()
        for row in dataset.query(sql).to_pylist()
    ]
    distances = compute_hop_distances(adjacency, sources)
    return [(*node, distances.get(node)) for node in adjacency]


def popularity_rank(dataset: Dataset):
    adjacency = _build_adjacency(dataset)
    return [
        (*node, len(adjacency[node]), score)
        for node, score in page_rank(adjacency).items()
    ]
