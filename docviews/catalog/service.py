"""Build the catalogue sync job from its source, state and index locations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from docviews.catalog.schemas import SOURCE_TABLES
from docviews.catalog.views import MOVIES, MOVIES_WITH_DIRECTORS, VIEWS
from docviews.plans.index import Index, Subscriber
from docviews.plans.sync import Sync
from docviews.plans.view import View
from docviews.sinks.derived import DerivedTable
from docviews.sinks.positions import PositionStore
from docviews.sources import Source, open_source


def open_sync(
    spark: SparkSession,
    source: str | Source,
    state: str,
    index_root: str,
    views: Sequence[View] = VIEWS,
    strict: bool = False,
    subscribers: Sequence[Subscriber] = (),
    followers: Sequence[DerivedTable] = (),
    on_removal: Sequence[Subscriber] = (),
    **options,
) -> Sync:
    """Create a job that syncs a source (directory or JDBC URL) to indexes and stores its watermarks at ``state``.

    ``options``, such as lookback and policy, are forwarded to ``Sync``.
    """
    if isinstance(source, str):
        source = open_source(spark, source, SOURCE_TABLES)
    indexes = [
        Index(spark, view, index_root, strict, subscribers, followers, on_removal)
        for view in views
    ]
    return Sync(source, PositionStore(spark, state), indexes, **options)


def get_active_views(spark: SparkSession, index_root: str) -> list[View]:
    """Return all three views, using the movies view that matches the stored index's current schema."""
    schema = Index(spark, MOVIES, index_root).documents.snapshot().schema_in_force
    return [
        (
            MOVIES_WITH_DIRECTORS
            if view is MOVIES and "directors" in schema.names
            else view
        )
        for view in VIEWS
    ]
