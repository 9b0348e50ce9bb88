"""Find the documents to rebuild in the next sync cycle and extract the source rows they require."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docviews.catalog.views import (
    ENTITY_TABLES,
    PATHS,
    VIEWS,
    filter_entities,
    filter_links,
)
from docviews.operators import changes
from docviews.operators.membership import JoinSplit, should_prefilter, split_by_keys
from docviews.operators.rows import filter_by_keys, union_all, union_tagged
from docviews.operators.short_ids import decode_ids, encode_ids
from docviews.operators.sizing import measured
from docviews.operators.skew import lookup
from docviews.plans.view import View, get_changes_by_path
from docviews.session import run_actions_concurrently, side_by_side
from docviews.sinks.positions import Watermarks
from docviews.sources import Tables, covering
from docviews.storage import ZSTD_WRITE_OPTIONS, stage

# For each source table, the expressions for the manifest's id, other_id and label columns.
MANIFEST_COLUMNS = {
    "film_work": ("id", "string(NULL)", "title"),
    "genre": ("id", "string(NULL)", "name"),
    "person": ("id", "string(NULL)", "full_name"),
    "genre_film_work": ("film_work_id", "genre_id", "string(NULL)"),
    "person_film_work": ("film_work_id", "person_id", "role"),
}


def build_work_list(
    tables: Tables, watermarks: Watermarks, stored_docs: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Return ``(id, changed_at, paths)`` per index for existing entities affected by a change or a removed link."""
    changes_by_path = get_changes_by_path(PATHS, tables, watermarks)

    def find_affected_entities(view: View) -> tuple[str, DataFrame]:
        change_sets = {}
        for path in view.paths:
            current = path.reach(tables, changes_by_path[path])
            if path.listed_in:
                current = measured(current)
                previous = path.remembered_reach(
                    stored_docs[view.name], changes_by_path[path]
                )
                change_sets["removed_link"] = changes.removed_links(previous, current)
            change_sets[path.state_key] = current
        affected = changes.union_change_sets(change_sets)
        return view.name, filter_by_keys(
            affected, covering(tables, ENTITY_TABLES[view.name], "id", affected)
        )

    return dict(
        side_by_side(
            changes_by_path[PATHS[0]].sparkSession, find_affected_entities, VIEWS
        )
    )


def write_extract(
    tables: Tables, keys: Mapping[str, DataFrame], output_dir: str
) -> DataFrame:
    """Write exactly the source rows needed to build each index's ``keys`` to a directory usable as a source.

    A film requires its row, its links and the genres and persons they reference; a genre or person
    requires its row and its links. Returns a manifest of the distinct rows written: ``(table_name, id,
    other_id, label, n_rows, needed_by)``.
    """
    spark = keys["movies"].sparkSession
    keys = dict(
        zip(
            keys,
            side_by_side(spark, lambda ids: stage(ids.select("id")), keys.values()),
        )
    )

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return stage(
            df.select(*tables[name].columns),
            f"{output_dir}/{name}.parquet",
            ZSTD_WRITE_OPTIONS,
        )

    def extract_films() -> dict[str, DataFrame]:
        films = write_table(
            "film_work", filter_entities(tables, "film_work", keys["movies"])
        )
        return {"film_work": films.selectExpr("*", "array('movies') AS needed_by")}

    def extract_entities_and_links(index_name: str) -> dict[str, DataFrame]:
        entity = ENTITY_TABLES[index_name]
        entity_keys = keys[index_name]
        link_table = f"{entity}_film_work"
        key_col = f"{entity}_id"
        film_links = stage(
            filter_links(tables, link_table, "film_work_id", keys["movies"]),
            options=ZSTD_WRITE_OPTIONS,
        )
        other_links = _split_links_by_keys(
            filter_links(tables, link_table, key_col, entity_keys),
            "film_work_id",
            keys["movies"],
        ).others
        links = write_table(link_table, film_links.unionByName(other_links))
        film_matches, entity_only_links = _split_links_by_keys(
            links, "film_work_id", keys["movies"]
        )
        shared_links, film_only_links = _split_links_by_keys(
            film_matches, key_col, entity_keys
        )
        links_by_indexes = {
            ("movies", index_name): shared_links,
            ("movies",): film_only_links,
            (index_name,): entity_only_links,
        }
        tagged_links = union_all(
            df.withColumn("needed_by", F.lit(sorted(names)))
            for names, df in links_by_indexes.items()
        )

        required_ids = union_tagged(
            {
                "movies": film_links.selectExpr(f"{key_col} AS id"),
                index_name: entity_keys,
            },
            "index_name",
        )
        indexes_by_id = stage(
            required_ids.groupBy("id").agg(
                F.expr("sort_array(collect_set(index_name)) AS needed_by")
            )
        )
        return {
            link_table: tagged_links,
            entity: write_table(
                entity, filter_entities(tables, entity, indexes_by_id)
            ).join(indexes_by_id, "id"),
        }

    extracts = run_actions_concurrently(
        spark,
        extract_films,
        lambda: extract_entities_and_links("genres"),
        lambda: extract_entities_and_links("persons"),
    )
    manifests_by_table = {
        name: df.selectExpr(*MANIFEST_COLUMNS[name], "needed_by").toDF(
            "id", "other_id", "label", "needed_by"
        )
        for extract in extracts
        for name, df in extract.items()
    }
    manifest = encode_ids(
        union_tagged(manifests_by_table, "table_name"), "id", "other_id"
    )
    row_counts = decode_ids(
        manifest.groupBy(*manifest.columns).count(), "id", "other_id"
    )
    return row_counts.selectExpr(*manifest.columns[:-1], "count AS n_rows", "needed_by")


def _split_links_by_keys(links: DataFrame, key_col: str, keys: DataFrame) -> JoinSplit:
    """Split links into matched and unmatched rows by whether ``key_col`` is in the staged ``keys``."""
    join_keys = keys.selectExpr(f"id AS {key_col}")
    if should_prefilter(links, join_keys):
        return split_by_keys(links, join_keys, lookup)
    return JoinSplit(
        *(lookup(links, join_keys, key_col, how) for how in ("left_semi", "left_anti"))
    )
