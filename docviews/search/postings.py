"""Build term vectors, postings and term statistics from documents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docviews.functions import text
from docviews.functions.arrays import evaluate_once, value_counts, value_positions
from docviews.functions.literals import quoted
from docviews.operators.rows import union_tagged
from docviews.operators.short_ids import decode_ids, encode_ids, get_encodable_columns

FIELD_KEY = ["index_name", "field_name"]
TERM_KEY = [*FIELD_KEY, "term"]

# Sentinel that no token maps to. Every field with a term gets a posting for it, whose frequency is the field length.
ANY_TERM = ""

# Maps each index name to the names of its text fields.
TextFields = Mapping[str, Sequence[str]]


def extract_field_texts(documents: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return ``(id, field_name, text)`` for the given text fields of each document."""
    field_structs = ", ".join(
        f"struct({quoted(field)}, {_field_text_expr(field)})" for field in fields
    )
    return documents.selectExpr(
        "id",
        f"inline(CAST(array({field_structs}) AS ARRAY<STRUCT<field_name STRING, text STRING>>))",
    )


def get_changed_texts(changes: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the old text (``sign`` -1) and new text (``sign`` 1) of each changed field in ``(id, before, after)``.

    ``is_rewritten`` is false if either text is empty, in which case they cannot share a term.
    """
    stack_rows = (
        f"{quoted(field)}, {_field_text_expr(f'before.{field}')}, {_field_text_expr(f'after.{field}')}"
        for field in fields
    )
    return (
        changes.selectExpr(
            "id",
            f"stack({len(fields)}, {', '.join(stack_rows)}) AS (field_name, old, new)",
        )
        .filter("old != new")
        .selectExpr(
            "id",
            "field_name",
            "old != '' AND new != '' AS is_rewritten",
            "stack(2, -1, old, 1, new) AS (sign, text)",
        )
    )


def text_projection_exprs(fields: Sequence[str]) -> list[str]:
    """Return expressions that project a document to the text of the given fields, preserving their nested paths."""

    def build_child_exprs(prefix: str) -> list[str]:
        child_names = dict.fromkeys(
            field.removeprefix(prefix).partition(".")[0]
            for field in fields
            if field.startswith(prefix)
        )
        return [f"{build_value_expr(prefix + name)} AS {name}" for name in child_names]

    def build_value_expr(path: str) -> str:
        return (
            _field_text_expr(path)
            if path in fields
            else f"struct({', '.join(build_child_exprs(f'{path}.'))})"
        )

    return build_child_exprs("")


def _field_text_expr(field: str) -> str:
    """Return a SQL expression for a field's text. Array elements are joined with newlines, which no token spans."""
    return rf"concat_ws('\n', {field})"


def extract_corpus_texts(
    documents_by_index: Mapping[str, DataFrame], fields: TextFields
) -> DataFrame:
    """Return ``(index_name, id, field_name, text)`` for the given fields across multiple indexes."""
    return union_tagged(
        {
            name: extract_field_texts(documents_by_index[name], fields[name])
            for name in fields
        },
        "index_name",
    )


def build_term_vectors(
    texts: DataFrame, tokenizer: str = text.DEFAULT_TOKENIZER
) -> DataFrame:
    """Replace ``text`` with ``counts`` (terms and their frequencies) and ``length`` (the sum of the frequencies).

    Terms are counted within each row, so indexing needs no shuffle.
    """
    return _build_vectors(
        texts, value_counts(text.terms("text", tokenizer), "term", "tf")
    )


def build_positional_vectors(
    texts: DataFrame, tokenizer: str = text.DEFAULT_TOKENIZER
) -> DataFrame:
    """Build term vectors whose ``counts`` entries also include each term's ``positions``."""
    positions_expr = value_positions(text.terms("text", tokenizer), "term", "positions")
    entry_expr = "named_struct('term', p.term, 'tf', bigint(size(p.positions)), 'positions', p.positions)"
    return _build_vectors(texts, f"transform({positions_expr}, p -> {entry_expr})")


def _build_vectors(texts: DataFrame, counts_expr: str) -> DataFrame:
    counts_df = texts.selectExpr(
        "* EXCEPT (text)", f"{evaluate_once(counts_expr)} AS counts"
    )
    return counts_df.selectExpr(
        "*", "aggregate(counts, 0L, (total, c) -> total + c.tf) AS length"
    )


def postings(vectors: DataFrame) -> DataFrame:
    """Explode each term vector into one row per term, with its ``tf``."""
    return vectors.selectExpr("* EXCEPT (counts)", "inline(counts)")


def build_ranking_postings(vectors: DataFrame) -> DataFrame:
    """Build postings, including the ``ANY_TERM`` postings that provide field statistics for ranking."""
    counts_expr = (
        f"array_append(counts, named_struct('term', {quoted(ANY_TERM)}, 'tf', length))"
    )
    return vectors.selectExpr("* EXCEPT (counts)", f"inline({counts_expr})").filter(
        "tf > 0"
    )


def differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the changed postings, with their values in ``before`` and ``after`` structs (null where absent)."""
    encodable_columns = get_encodable_columns(after, ["id"])
    tagged_postings = encode_ids(
        union_tagged({"before": before, "after": after}, "side"), *encodable_columns
    )
    # A key's two rows are never co-located before the shuffle, so map-side aggregation would only sort and spill.
    return decode_ids(
        _diff_before_after(tagged_postings.repartition(*TERM_KEY, "id")),
        *encodable_columns,
    )


def diff_term_vectors(vectors: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``differences`` in the given columns between the old (``sign`` -1) and new (``sign`` 1) vectors.

    A field's two vectors are co-located before exploding, so its id is shuffled twice rather than once per term.
    """
    postings_df = postings(vectors.repartition("id", "field_name"))
    return _diff_before_after(
        postings_df.selectExpr("IF(sign < 0, 'before', 'after') AS side", *columns)
    )


def _diff_before_after(tagged_postings: DataFrame) -> DataFrame:
    key_columns = [*TERM_KEY, "id"]
    value_expr = f"struct({', '.join(name for name in tagged_postings.columns if name not in (*key_columns, 'side'))})"
    agg_exprs = [
        F.expr(f"max({value_expr}) FILTER (WHERE side = '{side}') AS {side}")
        for side in ("before", "after")
    ]
    return (
        tagged_postings.groupBy(*key_columns)
        .agg(*agg_exprs)
        .filter("NOT before <=> after")
    )


def compute_field_statistics(vectors: DataFrame) -> DataFrame:
    """Compute the document count and mean length per index and field, over documents with a term in that field."""
    agg_exprs = F.expr("count(*) AS field_docs"), F.expr("avg(length) AS mean_length")
    return vectors.filter("length > 0").groupBy(*FIELD_KEY).agg(*agg_exprs)


def build_term_dictionary(vectors: DataFrame) -> DataFrame:
    """Compute each term's ``doc_freq`` and ``total_freq``, joined with its field's statistics."""
    postings_df = postings(vectors)
    frequencies = postings_df.groupBy(*TERM_KEY).agg(
        F.expr("count(*) AS doc_freq"), F.expr("sum(tf) AS total_freq")
    )
    # Safe to broadcast: the statistics have one row per declared field.
    return frequencies.join(F.broadcast(compute_field_statistics(vectors)), FIELD_KEY)


def explode_tokens(texts: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per ``token``, with its zero-based position ``pos``."""
    return texts.selectExpr(
        "* EXCEPT (text)", f"posexplode({text.tokens('text')}) AS (pos, token)"
    )


def extract_content_tokens(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with its ``tokens``, excluding stop words, and the stop word count ``n_removed``."""
    return (
        texts.selectExpr("* EXCEPT (text)", f"{text.tokens('text')} AS words")
        .selectExpr("*", f"filter(words, w -> NOT {text.is_stop_word('w')}) AS tokens")
        .selectExpr(
            "* EXCEPT (words)",
            "CAST(size(words) - size(tokens) AS BIGINT) AS n_removed",
        )
    )


def vocabulary(texts: DataFrame) -> DataFrame:
    """Return each distinct ``token`` with its ``term`` (null for stop words) and ``n_occurrences``."""
    token_counts = explode_tokens(texts).groupBy("token").count()
    return token_counts.selectExpr(
        "token",
        f"{text.tokens_to_terms('array(token)')}[0] AS term",
        "count AS n_occurrences",
    )
