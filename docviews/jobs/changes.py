"""Jobs that plan the next sync cycle: changed rows, affected documents, batches and watermarks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docviews.catalog import views
from docviews.catalog.folder import DataFolder
from docviews.catalog.work_list import build_work_list, write_extract
from docviews.functions.literals import from_micros
from docviews.operators import batching, changes, rows
from docviews.operators.nesting import collect_children
from docviews.operators.ordering import nulls_last_keys, add_group_row_numbers
from docviews.plans import policies
from docviews.plans.view import (
    ChangePath,
    get_changes_by_path,
    get_affected_keys_by_path,
)
from docviews.session import run_actions_concurrently
from docviews.sinks.positions import PositionStore, collect_watermarks
from docviews.sources import Source, Tables


def changed_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return films modified since the movies index watermark."""
    return DataFolder(spark, data_dir).edits(views.FILM_EDITS)


def changed_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return genres modified since the genres index watermark."""
    return DataFolder(spark, data_dir).edits(views.GENRE_EDITS)


def changed_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return persons modified since the persons index watermark."""
    return DataFolder(spark, data_dir).edits(views.PERSON_EDITS)


def changed_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the changed films, genres and persons, tagging each row with its watermark's state key."""
    folder = DataFolder(spark, data_dir)
    return rows.union_tagged(
        {p.state_key: folder.edits(p) for p in views.PATHS if not p.link}, "state_key"
    )


def films_by_changed_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return films linked to a changed genre, each with its earliest change timestamp."""
    return _load_changed_keys(spark, data_dir, [views.FILMS_BY_GENRE]).drop("state_key")


def films_by_changed_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return films that credit a changed person, each with its earliest change timestamp."""
    return _load_changed_keys(spark, data_dir, [views.FILMS_BY_PERSON]).drop(
        "state_key"
    )


def genres_by_changed_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return genres linked to a changed film, each with its earliest change timestamp."""
    return _load_changed_keys(spark, data_dir, [views.GENRES_BY_FILM]).drop("state_key")


def persons_by_changed_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return persons credited in a changed film, each with their earliest change timestamp."""
    return _load_changed_keys(spark, data_dir, [views.PERSONS_BY_FILM]).drop(
        "state_key"
    )


def propagated_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs affected by each of the four change paths that use a link table."""
    return _load_changed_keys(
        spark, data_dir, [path for path in views.PATHS if path.link]
    )


def ordered_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the affected IDs within each of the seven change paths, oldest change first."""
    return add_group_row_numbers(
        _load_changed_keys(spark, data_dir, views.PATHS),
        ["state_key"],
        ["changed_at", "id"],
    )


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each change path's ordered IDs to consecutive batches of 100."""
    return batching.assign_batches(
        _load_changed_keys(spark, data_dir, views.PATHS), "state_key"
    )


def batch_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per batch, with its IDs and the watermark to resume from."""
    return batching.batch_manifest(assign_batches(spark, data_dir), "state_key")


def keys_by_removed_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored genres and persons that still list a changed film they are no longer linked to."""
    folder = DataFolder(spark, data_dir)
    changes_by_path = get_changes_by_path(
        list(views.FILM_LIST_PATHS.values()), folder.tables, folder.positions
    )
    removed_by_index = {
        name: changes.removed_links(
            path.remembered_reach(folder.stored(name), changes_by_path[path]),
            path.reach(folder.tables, changes_by_path[path]),
        )
        for name, path in views.FILM_LIST_PATHS.items()
    }
    removed_links_df = rows.union_tagged(removed_by_index, "index_name")
    return collect_children(
        removed_links_df, ["index_name", "id"], "lost", "struct(via, changed_at)"
    ).selectExpr(
        "index_name",
        "id",
        "lost.via AS lost_film_ids",
        "array_min(lost.changed_at) AS changed_at",
    )


def affected_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cycle's work list: each entity to rebuild, its earliest change and the paths that affect it."""
    folder = DataFolder(spark, data_dir)
    return rows.union_tagged(_load_work_list(folder, folder.tables), "index_name")


def extract_by_keys(
    spark: SparkSession, data_dir: str, source: Source | None = None
) -> DataFrame:
    """Write and list only the source rows the next cycle needs, reading from ``source`` or the data folder."""
    folder = DataFolder(spark, data_dir)
    tables = source.tables() if source else folder.tables
    return write_extract(
        tables, _load_work_list(folder, tables), f"{folder.output}/extract"
    )


def earliest_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each ID became stale in each index: its earliest change across all current links."""
    folder = DataFolder(spark, data_dir)
    changes_by_path = get_changes_by_path(views.PATHS, folder.tables, folder.positions)
    affected_by_index = {
        view.name: rows.union_all(
            path.reach(folder.tables, changes_by_path[path]) for path in view.paths
        )
        for view in views.VIEWS
    }
    return changes.earliest_change(
        rows.union_tagged(affected_by_index, "index_name"), "index_name"
    )


def restrict_to_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source rows for films that the next cycle would rebuild."""
    folder = DataFolder(spark, data_dir)
    return rows.filter_by_keys(folder.tables["film_work"], folder.due_ids(views.MOVIES))


def ordered_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the entities the next cycle would rebuild in each index, by their own ``modified`` timestamp."""
    folder = DataFolder(spark, data_dir)
    pending_by_index = {
        view.name: rows.filter_by_keys(
            folder.tables[views.ENTITY_TABLES[view.name]].select("id", "modified"),
            folder.due_ids(view),
        )
        for view in views.VIEWS
    }
    return add_group_row_numbers(
        rows.union_tagged(pending_by_index, "index_name"),
        ["index_name"],
        [*nulls_last_keys("modified"), "id"],
    )


def advance_watermarks(
    spark: SparkSession, data_dir: str, policy: str = "high"
) -> DataFrame:
    """Compare each path's next watermark under the "high" and "batch_low" policies, and save the selected one."""
    folder = DataFolder(spark, data_dir)
    previous = folder.positions
    last_batches_df = policies.get_last_batches(views.PATHS, folder.tables, previous)
    high, batches, saved_watermarks = run_actions_concurrently(
        spark,
        lambda: policies.newest_edit(views.PATHS, folder.tables, previous),
        last_batches_df.withColumn("since", F.expr("unix_micros(since)")).collect,
        lambda: collect_watermarks(folder.tables["sync_state"]),
    )
    key_counts = {batch.state_key: batch.n_keys for batch in batches}
    batch_low = {
        **previous,
        **{batch.state_key: from_micros(batch.since) for batch in batches},
    }
    next_watermarks = {"high": high, "batch_low": batch_low}[policy]
    PositionStore(spark, f"{folder.output}/positions").save(
        {**saved_watermarks, **next_watermarks}
    )

    report_rows = [
        (key, previous[key], key_counts.get(key, 0), batch_low[key], high[key])
        for key in previous
    ]
    schema = "state_key STRING, since_before TIMESTAMP, n_keys BIGINT, since_batch_low TIMESTAMP, since_high TIMESTAMP"
    return rows.create_literal_df(spark, report_rows, StructType.fromDDL(schema))


def _load_changed_keys(
    spark: SparkSession, data_dir: str, paths: Sequence[ChangePath]
) -> DataFrame:
    folder = DataFolder(spark, data_dir)
    return get_affected_keys_by_path(paths, folder.tables, folder.positions)


def _load_work_list(folder: DataFolder, tables: Tables) -> dict[str, DataFrame]:
    return build_work_list(
        tables,
        folder.positions,
        {name: folder.stored(name) for name in views.FILM_LIST_PATHS},
    )
