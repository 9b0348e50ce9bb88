"""Measure the sync workload caused by source changes and find the changes that polling would miss."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docviews.catalog.schemas import ENTITIES
from docviews.catalog.views import MOVIES
from docviews.functions.literals import quoted, quoted_list
from docviews.functions.times import month_start, period_number
from docviews.operators.ordering import add_preceding_max
from docviews.operators.rows import filter_by_keys, union_all, union_tagged
from docviews.operators.sizing import measured
from docviews.operators.skew import lookup, filter_links_by_keys
from docviews.plans.view import Link
from docviews.sinks.positions import Watermarks
from docviews.sources import Tables
from docviews.storage import stage

_IS_KNOWN_ENTITY = f"entity IN ({quoted_list(ENTITIES)})"


def filter_valid_events(feed: DataFrame) -> DataFrame:
    """Return the change events with a known entity type and a non-null id."""
    return feed.filter(f"{_IS_KNOWN_ENTITY} AND id IS NOT NULL")


def compute_edit_fanout(tables: Tables, watermarks: Watermarks) -> DataFrame:
    """Count the films each changed genre or person affects (``n_films``) and those it alone affects (``n_sole``)."""
    changed_ids, affected_links = {}, {}
    for path in MOVIES.paths:
        changed_ids[path.table] = measured(
            path.edits(tables, watermarks[path.state_key]).select("id")
        )
        if path.link:
            links = _select_film_links(tables, path.link)
            affected_links[path.table] = filter_links_by_keys(
                links, id=changed_ids[path.table], film_work_id=tables["film_work"]
            )
    changed_film_ids = changed_ids.pop("film_work")
    causes = stage(union_tagged(affected_links, "entity").distinct())
    sole_causes = (
        causes.groupBy("film_work_id")
        .agg(
            F.expr("count(*) AS n_causes"),
            F.expr("min(entity) AS entity"),
            F.expr("min(id) AS id"),
        )
        .filter("n_causes = 1")
        .join(changed_film_ids.toDF("film_work_id"), "film_work_id", "left_anti")
    )
    partial_counts = [
        union_tagged(changed_ids, "entity").selectExpr(
            "entity", "id", "0 AS n_films", "0 AS n_sole"
        ),
        causes.selectExpr("entity", "id", "1 AS n_films", "0 AS n_sole"),
        sole_causes.selectExpr("entity", "id", "0 AS n_films", "1 AS n_sole"),
    ]
    agg_exprs = F.expr("sum(n_films) AS n_films"), F.expr("sum(n_sole) AS n_sole")
    return union_all(partial_counts).groupBy("entity", "id").agg(*agg_exprs)


def count_rebuilds_per_entity(tables: Tables, events: DataFrame) -> DataFrame:
    """Return ``(entity, id, n_rebuilds)`` for each entity in ``events`` that affects at least one existing film."""
    films = tables["film_work"].selectExpr("id AS film_work_id")
    affected_films = {}
    for path in MOVIES.paths:
        changed_ids = (
            events.filter(f"entity = {quoted(path.table)}").select("id").distinct()
        )
        if path.link:
            links = measured(
                filter_links_by_keys(
                    _select_film_links(tables, path.link), id=changed_ids
                )
            )
            affected_films[path.table] = lookup(links, films, "film_work_id")
        else:
            affected_films[path.table] = filter_by_keys(
                tables["film_work"], changed_ids
            ).selectExpr("id", "id AS film_work_id")
    return (
        union_tagged(affected_films, "entity")
        .distinct()
        .groupBy("entity", "id")
        .agg(F.expr("count(*) AS n_rebuilds"))
    )


def find_events_missed_by_polling(
    feed: DataFrame, interval: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Return late events whose modification time is older than the watermark a poller saved before they arrived."""
    events = (
        filter_valid_events(feed)
        .filter("modified IS NOT NULL")
        .selectExpr(
            "change_id",
            "entity",
            "id",
            "modified",
            f"{period_number('arrived_at', interval)} AS poll",
        )
    )
    polls = events.groupBy("entity", "poll").agg(F.expr("max(modified) AS newest"))
    return (
        lookup(
            events,
            add_preceding_max(polls, "entity", "poll", "newest", "since"),
            ["entity", "poll"],
        )
        .filter("modified < since")
        .selectExpr("change_id", "entity", "id", "modified", "since")
        .distinct()
        .selectExpr("*", "unix_micros(since) - unix_micros(modified) AS behind_us")
    )


def compute_arrival_lag_quantiles(feed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute approximate event lag quantiles per entity and arrival month, with relative rank error 1/accuracy."""
    lags = feed.filter(f"{_IS_KNOWN_ENTITY} AND modified IS NOT NULL").selectExpr(
        "change_id",
        "entity",
        f"{month_start('arrived_at')} AS month_start",
        "unix_micros(arrived_at) - unix_micros(modified) AS lag",
    )
    return (
        lags.distinct()
        .groupBy("entity", "month_start")
        .agg(
            F.expr("count(*) AS n_notices"),
            F.expr(f"approx_percentile(lag, array(0.5, 0.95, 0.99), {accuracy}) AS q"),
            F.expr("max(lag) AS max_us"),
        )
        .selectExpr(
            "* EXCEPT (q, max_us)",
            "q[0] AS p50_us",
            "q[1] AS p95_us",
            "q[2] AS p99_us",
            "max_us",
        )
    )


def estimate_monthly_rebuild_volume(tables: Tables, sketch_bits: int = 14) -> DataFrame:
    """Estimate the distinct films changed in each month (``n_in_month``) and from that month on (``n_since``).

    HyperLogLog sketches (about 0.8% standard error at 14 bits) are merged in descending month order.
    The unpartitioned window processes only one sketch per calendar month, regardless of catalogue size.
    """
    changes = []
    for path in MOVIES.paths:
        edits = (
            tables[path.table].filter("modified IS NOT NULL").select("id", "modified")
        )
        if path.link:
            links = _select_film_links(tables, path.link)
            affected_films = lookup(
                filter_links_by_keys(links, film_work_id=tables["film_work"]),
                edits,
                "id",
                like=links,
            )
            edits = affected_films.selectExpr("film_work_id AS id", "modified")
        changes.append(edits)
    cumulative_window = "ORDER BY month_start DESC ROWS UNBOUNDED PRECEDING"
    return (
        union_all(changes)
        .groupBy(F.expr(f"{month_start('modified')} AS month_start"))
        .agg(F.expr(f"hll_sketch_agg(xxhash64(id), {sketch_bits}) AS films"))
        .selectExpr(
            "month_start",
            "hll_sketch_estimate(films) AS n_in_month",
            f"hll_sketch_estimate(hll_union_agg(films) OVER ({cumulative_window})) AS n_since",
        )
    )


def _select_film_links(tables: Tables, link: Link) -> DataFrame:
    return tables[link.table].selectExpr(f"{link.source} AS id", "film_work_id")
