"""Graph analytics on the network of films and their credited persons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docviews.catalog.folder import DataFolder
from docviews.catalog.network import CreditNetwork, find_films_with_similar_crews
from docviews.catalog.views import FILM_EDITS, PERSON_EDITS


def credit_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the credit graph, which can be reindexed independently."""
    return CreditNetwork(DataFolder(spark, data_dir).tables).components()


def change_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hop count from each film or person to the nearest recent edit, to prioritize rechecks."""
    folder = DataFolder(spark, data_dir)
    watermarks = (
        folder.positions[FILM_EDITS.state_key],
        folder.positions[PERSON_EDITS.state_key],
    )
    return CreditNetwork(folder.tables).distances_to_edits(*watermarks)


def popularity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centrality of each film and person in the credit graph, for boosting search results."""
    return CreditNetwork(DataFolder(spark, data_dir).tables).popularity()


def related_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of films with similar crews, for "more like this" recommendations."""
    return find_films_with_similar_crews(DataFolder(spark, data_dir).tables)
