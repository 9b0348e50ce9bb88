"""Reports on the changes a run made to the indexes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docviews.catalog.schemas import DOCUMENT_SCHEMAS
from docviews.catalog.views import digest
from docviews.operators.membership import mark
from docviews.operators.nesting import attach_children, collect_children
from docviews.operators.rows import union_tagged
from docviews.operators.short_ids import (
    decode_ids,
    encode_ids,
    get_encodable_columns,
    decode_id_expr,
)
from docviews.operators.sizing import is_broadcastable, is_expensive_to_shuffle
from docviews.operators.skew import get_hot_key_hashes
from docviews.plans.index import Index
from docviews.storage import ZSTD_WRITE_OPTIONS, exists, stage

DOCUMENT_KEY = ["index_name", "id"]


class RebuiltIdTracker:
    """Subscriber that appends the ids of rebuilt documents to a folder, across any number of cycles or batches."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __call__(self, index_name: str, documents: DataFrame) -> None:
        documents.select("id").write.options(**ZSTD_WRITE_OPTIONS).mode(
            "append"
        ).parquet(f"{self.folder}/{index_name}")

    def read(self) -> dict[str, DataFrame]:
        """Return the ids recorded so far for each index, including duplicates."""
        reader = self.spark.read.schema("id STRING")
        paths = {name: f"{self.folder}/{name}" for name in DOCUMENT_SCHEMAS}
        return {
            name: reader.parquet(*[path] if exists(self.spark, path) else [])
            for name, path in paths.items()
        }


def read_indexes(indexes: Sequence[Index]) -> dict[str, DataFrame]:
    """Return the current documents of each index, keyed by index name."""
    return {index.view.name: index.documents.read() for index in indexes}


def summarize_documents(
    documents: Mapping[str, DataFrame], *extra_cols: str
) -> DataFrame:
    """Return ``(index_name, id, label, n_links)`` and any ``extra_cols`` for the documents of several indexes."""
    summaries = {
        name: df.selectExpr("id", *extra_cols, *digest(name))
        for name, df in documents.items()
    }
    return union_tagged(summaries, "index_name")


def flag_ids(dfs: Mapping[str, DataFrame], flag_col: str) -> DataFrame:
    """Union the ``(index_name, id)`` keys of several indexes, with ``flag_col`` set to true for use in outer joins."""
    return union_tagged(
        {name: df.selectExpr("id", f"true AS {flag_col}") for name, df in dfs.items()},
        "index_name",
    )


def with_outcome_from_ids(documents: DataFrame, **ids: DataFrame) -> DataFrame:
    """Add ``outcome``: the name of the DataFrame in ``ids`` that contains the document's ``id``, or "kept" if none does.

    The id sets must be disjoint. When ``documents`` is large, only ids are shuffled.
    """
    if not is_expensive_to_shuffle(documents):
        outcomes = union_tagged(
            {name: df.select("id") for name, df in ids.items()}, "outcome"
        )
        return documents.join(outcomes, "id", "left").fillna({"outcome": "kept"})
    flagged = documents
    for name, df in ids.items():
        flagged = mark(flagged, stage(df.select("id")), f"_is_{name}")
    when_clauses = " ".join(f"WHEN _is_{name} THEN '{name}'" for name in ids)
    return flagged.selectExpr(
        *documents.columns, f"CASE {when_clauses} ELSE 'kept' END AS outcome"
    )


def with_outcome(
    current: DataFrame, written: DataFrame, previous: DataFrame
) -> DataFrame:
    """Add ``outcome``: "inserted" or "replaced" for the written ids, and "kept" for all others."""
    encodable_cols = get_encodable_columns(
        previous, get_encodable_columns(written, ["id"])
    )
    previous_ids = encode_ids(
        previous.selectExpr("id", "true AS existed"), *encodable_cols
    )
    joined = encode_ids(written.select("id"), *encodable_cols).join(
        previous_ids, "id", "left"
    )
    ids = decode_ids(
        stage(joined) if is_expensive_to_shuffle(current) else joined, *encodable_cols
    )
    return with_outcome_from_ids(
        current, replaced=ids.filter("existed"), inserted=ids.filter("existed IS NULL")
    )


def summarize_outcomes(
    indexes: Sequence[Index],
    written: Mapping[str, DataFrame],
    previous: Mapping[str, DataFrame],
) -> DataFrame:
    """Return the summary and outcome of every document currently in the indexes."""
    dfs = [
        summarize_documents(read_indexes(indexes)),
        flag_ids(written, "is_written"),
        flag_ids(previous, "existed"),
    ]
    outcome_expr = "CASE WHEN count(is_written) = 0 THEN 'kept' WHEN count(existed) = 0 THEN 'inserted' ELSE 'replaced' END"
    aggs = (
        F.expr(f"{outcome_expr} AS outcome"),
        F.expr("max(label) AS label"),
        F.expr("max(n_links) AS n_links"),
    )
    combined = encode_ids(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs), "id"
    )
    # A document's rows come from different files, so map-side partial aggregation would only sort and widen them.
    return decode_ids(
        combined.repartition(*DOCUMENT_KEY).groupBy(*DOCUMENT_KEY).agg(*aggs), "id"
    )


def summarize_lookback(
    written: Mapping[str, DataFrame], due_without_lookback: Mapping[str, DataFrame]
) -> DataFrame:
    """Summarize every written document; ``only_by_lookback`` flags those rebuilt only due to the lookback window."""
    due_ids = encode_ids(flag_ids(due_without_lookback, "was_due"), "id")
    joined = decode_ids(
        encode_ids(summarize_documents(written), "id").join(
            due_ids, DOCUMENT_KEY, "left"
        ),
        "id",
    )
    return joined.selectExpr(
        "* EXCEPT (was_due)", "was_due IS NULL AS only_by_lookback"
    )


def summarize_rebuild(
    rebuilt: Mapping[str, DataFrame],
    previous: Mapping[str, DataFrame],
    entities: Mapping[str, DataFrame],
) -> DataFrame:
    """Classify each old or new id as inserted, replaced, purged or rejected, with the summary of its new document."""
    old_ids, source_ids = (
        encode_ids(flag_ids(*args), "id")
        for args in [(previous, "is_old"), (entities, "in_source")]
    )
    new_summaries = encode_ids(summarize_documents(rebuilt, "true AS is_new"), "id")
    joined = new_summaries.join(
        old_ids.join(source_ids, DOCUMENT_KEY, "left"), DOCUMENT_KEY, "full"
    )
    outcome_expr = "IF(is_new, IF(is_old, 'replaced', 'inserted'), IF(in_source, 'rejected', 'purged')) AS outcome"
    return decode_ids(
        joined.selectExpr(*DOCUMENT_KEY, outcome_expr, "label", "n_links"), "id"
    )


def read_film_references(indexes: Sequence[Index]) -> DataFrame:
    """Read the current ``(index_name, item, id)`` rows from the persisted reverse indexes of the film lists."""
    return union_tagged(
        {index.view.name: index.references["film_ids"].read() for index in indexes},
        "index_name",
    )


def diff_film_references(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two ``read_film_references`` snapshots.

    For each film, return the documents that reference it in ``after`` and the counts of added and removed references.
    """
    pairs = stage(
        encode_ids(
            union_tagged({"start": before, "end": after}, "moment"), "item", "id"
        )
        .groupBy(F.expr("item AS film_id"), "index_name", F.expr("id AS owner"))
        .agg(
            F.expr("bool_or(moment = 'start') AS at_start"),
            F.expr("bool_or(moment = 'end') AS at_end"),
        )
        .withColumnRenamed("film_id", "id")
    )
    counts = pairs.groupBy("id").agg(
        F.expr("count_if(NOT at_start) AS n_added"),
        F.expr("count_if(NOT at_end) AS n_removed"),
    )
    hot_hashes = None if is_broadcastable(pairs) else get_hot_key_hashes(pairs, "id")
    id_lists = [
        collect_children(
            pairs.filter(f"at_end AND index_name = '{name}s'"),
            ["id"],
            f"{name}_ids",
            "owner",
            hot=hot_hashes,
        )
        for name in ("genre", "person")
    ]
    id_list_exprs = [
        f"sort_array(transform({ids}, o -> {decode_id_expr('o')})) AS {ids}"
        for ids in ("genre_ids", "person_ids")
    ]
    return attach_children(counts, *id_lists).selectExpr(
        f"{decode_id_expr('id')} AS film_id", *id_list_exprs, "n_added", "n_removed"
    )
