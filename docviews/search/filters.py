"""Exact keyword matching, nested element filters, and facets and reference expansion for search hits."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docviews.functions import text
from docviews.functions.arrays import evaluate_once
from docviews.functions.literals import quoted, quoted_list
from docviews.operators.nesting import collect_children, explode_list
from docviews.operators.sizing import measured
from docviews.operators.skew import lookup


def explode_keyword_values(
    documents: DataFrame, fields: Mapping[str, str], *passthrough_columns: str
) -> DataFrame:
    """Return one ``(id, field_name, value)`` row per keyword. ``fields`` maps each name to an array expression."""
    stack_args = ", ".join(
        f"{quoted(name)}, CAST({array_expr} AS ARRAY<STRING>)"
        for name, array_expr in fields.items()
    )
    keywords_df = documents.selectExpr(
        "id",
        *passthrough_columns,
        f"stack({len(fields)}, {stack_args}) AS (field_name, keywords)",
    )
    return explode_list(keywords_df, "keywords", "value", *keywords_df.columns[:-1])


def match_keywords(keywords_df: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the keyword rows that exactly match a request's query text, with its ``request_id``.

    ``keywords_df`` is the output of ``explode_keyword_values``, tagged with ``index_name``.
    """
    queries_df = requests.selectExpr(
        "request_id", "index_name", "field_name", "query_text AS value"
    )
    return lookup(
        keywords_df, queries_df, ["index_name", "field_name", "value"]
    ).distinct()


def match_elements(
    documents: DataFrame, fields: Mapping[str, bool], requests: DataFrame
) -> DataFrame:
    """Count the ``(id, name)`` array elements that meet all conditions, as ``n_elements`` per request and document.

    ``fields`` maps each array field to whether its names match by terms (True) or exactly (False).
    Elements and requests are both exploded into match keys (the ``fact`` column), one for the id and
    one per name part. An element matches if it has every key of the request.
    """
    is_tokenized_expr = f"array_contains(array({quoted_list(name for name in fields if fields[name])}), field_name)"

    def explode_match_keys(df: DataFrame) -> DataFrame:
        name_parts_expr = evaluate_once(
            f"IF(name IS NULL, array(), IF({is_tokenized_expr}, {text.distinct_terms('name')}, array(name)))"
        )
        match_keys_expr = "array_compact(array_append(transform(parts, p -> concat('name:', p)), concat('id:', element_id)))"
        return df.selectExpr("*", f"{name_parts_expr} AS parts").selectExpr(
            "*", f"explode({match_keys_expr}) AS fact"
        )

    stack_args = ", ".join(f"{quoted(name)}, {name}" for name in fields)
    elements = (
        documents.selectExpr(
            "id", f"stack({len(fields)}, {stack_args}) AS (field_name, elements)"
        )
        .selectExpr("id", "field_name", "posexplode(elements) AS (place, element)")
        .selectExpr(
            "id",
            "field_name",
            "place",
            "element.id AS element_id",
            "element.name AS name",
        )
    )
    conditions = (
        explode_match_keys(
            requests.selectExpr(
                "request_id", "field_name", "ref_id AS element_id", "query_text AS name"
            )
        )
        .filter("name IS NULL OR size(parts) > 0")
        .selectExpr(
            "request_id",
            "field_name",
            "fact",
            "size(parts) + IF(element_id IS NULL, 0, 1) AS n_required",
        )
    )
    return (
        lookup(explode_match_keys(elements), conditions, ["field_name", "fact"])
        .groupBy("request_id", "id", "place", "n_required")
        .count()
        .filter("count = n_required")
        .groupBy("request_id", "id")
        .agg(F.expr("count(*) AS n_elements"))
    )


def compute_facet_counts(
    hits: DataFrame, documents: DataFrame, facet: str, measure: str
) -> DataFrame:
    """Aggregate hits by request and value of the array column ``facet``.

    Returns ``n_hits``, plus the count (``n_measured``) and ``mean`` of ``measure``, ignoring nulls and NaNs.
    """
    facets = documents.selectExpr(
        "id",
        f"array_distinct(array_compact({facet})) AS facets",
        f"IF(isnan({measure}), NULL, {measure}) AS measure",
    )
    return (
        hits.join(facets, "id")
        .selectExpr("request_id", "explode(facets) AS value", "measure")
        .groupBy("request_id", "value")
        .agg(
            F.expr("count(*) AS n_hits"),
            F.expr("count(measure) AS n_measured"),
            F.expr("avg(measure) AS mean"),
        )
    )


def expand_hit_references(
    hits: DataFrame, documents: DataFrame, list_column: str
) -> DataFrame:
    """For each request, return every ``id`` referenced by its hits, with the ``hit_ids`` that reference it."""
    hit_documents = measured(hits.join(documents.select("id", list_column), "id"))
    references_df = explode_list(
        hit_documents, list_column, "listed_id", "request_id", "id AS hit_id"
    ).dropna(subset="listed_id")
    grouped_df = collect_children(
        references_df, ["request_id", "listed_id"], "hit_ids", "hit_id"
    )
    return grouped_df.withColumnRenamed("listed_id", "id")
