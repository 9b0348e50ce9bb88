"""The credit network: a bipartite graph of films and persons, with credits as edges."""

from __future__ import annotations

from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docviews.functions.literals import timestamp_literal
from docviews.operators import graph
from docviews.operators.rows import union_tagged
from docviews.operators.similarity import find_similar_sets
from docviews.operators.sizing import measured
from docviews.operators.skew import lookup, filter_links_by_keys
from docviews.sources import Tables
from docviews.storage import stage


class CreditNetwork:
    """Graph of films and persons whose nodes and edges are materialized once.

    Nodes get numeric ids, so iterative algorithms shuffle 8 bytes per id instead of a UUID.
    """

    def __init__(self, tables: Tables):
        entities = {
            name: tables[name].select("id", "modified")
            for name in ("film_work", "person")
        }
        self.nodes = stage(
            union_tagged(entities, "entity").selectExpr(
                "*", "monotonically_increasing_id() AS node"
            )
        )
        films = self.nodes.filter("entity = 'film_work'").selectExpr(
            "id AS film_work_id", "node AS src"
        )
        persons = self.nodes.filter("entity = 'person'").selectExpr(
            "id AS person_id", "node AS dst"
        )
        links = tables["person_film_work"].drop("role")
        credits = lookup(
            lookup(links, persons, "person_id"), films, "film_work_id", like=links
        )
        self.edges = stage(credits.select("src", "dst").distinct())

    def components(self) -> DataFrame:
        """Return each node's connected component, with the component's film and person counts.

        The component id is its smallest film id, or the person id for an isolated person.
        """
        members = stage(
            self.nodes.join(
                graph.connected_components(self.edges), "node", "left"
            ).selectExpr("entity", "id", "coalesce(component, node) AS component")
        )
        component_stats = members.groupBy("component").agg(
            F.expr(
                "coalesce(min(id) FILTER (WHERE entity = 'film_work'), min(id)) AS component_id"
            ),
            F.expr("count_if(entity = 'film_work') AS n_films"),
            F.expr("count_if(entity = 'person') AS n_persons"),
        )
        return lookup(members, measured(component_stats), "component", "left").drop(
            "component"
        )

    def distances_to_edits(
        self, films_since: datetime, persons_since: datetime
    ) -> DataFrame:
        """Return each node's distance in ``hops`` to the nearest recently modified node, or null if unreachable."""
        cutoff_expr = f"IF(entity = 'person', {timestamp_literal(persons_since)}, {timestamp_literal(films_since)})"
        changed = self.nodes.filter(f"modified >= {cutoff_expr}")
        return self.nodes.join(
            graph.hop_distances(self.edges, changed), "node", "left"
        ).select("entity", "id", "hops")

    def popularity(self, iterations: int = 10, damping: float = 0.85) -> DataFrame:
        """Return each node's ``degree`` and PageRank ``score``."""
        return self.nodes.join(
            graph.page_rank(self.edges, iterations, damping), "node", "left"
        ).selectExpr(
            "entity",
            "id",
            "coalesce(degree, 0) AS degree",
            f"coalesce(score, double(1 - {damping})) AS score",
        )


def find_films_with_similar_crews(
    tables: Tables, threshold: Fraction = Fraction(1, 2), min_crew_size: int = 5
) -> DataFrame:
    """Find all film pairs whose crews have a Jaccard similarity of at least ``threshold``.

    Films with fewer than ``min_crew_size`` crew members are excluded.
    """
    credits = tables["person_film_work"].selectExpr(
        "film_work_id AS id", "person_id AS member"
    )
    crews = stage(
        filter_links_by_keys(
            credits, member=tables["person"], id=tables["film_work"]
        ).distinct()
    )
    return find_similar_sets(crews, threshold, min_crew_size).withColumnRenamed(
        "id", "film_id"
    )
