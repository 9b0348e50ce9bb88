"""Replace PII with keyed surrogates, using only Spark expressions and joins.

Texts are scanned once, and only the matched spans are kept. Each distinct entity then gets a candidate
surrogate, a keyed function of the entity and an attempt number, so its mentions are replaced consistently
across documents. A corpus-wide collision check triggers a retry if the candidate is a real value or is
assigned to another entity. Finally, the edits for each distinct text are joined back and applied.
"""

from __future__ import annotations

import hashlib
import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docviews.functions.literals import quoted, quoted_list
from docviews.llm import entities, persons
from docviews.llm.entities import BIRTH_DATE, NAME
from docviews.llm.expressions import let
from docviews.llm.name_words import GIVEN_NAMES, NamePools
from docviews.llm.surrogate_forms import (
    FORMAT_PRESERVING_ATTEMPTS,
    build_name_mapping,
    reserve,
    generate_surrogate,
    format_like_mention,
)
from docviews.operators.rows import union_all
from docviews.operators.sizing import spread
from docviews.operators.skew import salted_join
from docviews.storage import stage, stage_with_cleanup

# Edits are applied by offset, so this join key must be unique per distinct text. A 64-bit hash would risk collisions.
TEXT_KEY = "unhex(left(sha2(text, 256), 32)) AS text_key"

ENTITY_KEY = ["kind", "canonical"]


class Pseudonymiser:
    """Replaces names, dates of birth, addresses, identifiers and secrets with surrogates.

    Covers street, email and network addresses, as well as phone, card, bank account, ID document and
    social security numbers. Names are learned from the corpus itself; see ``persons``.

    Anyone who knows ``key`` can verify guesses of the original values. Its digest appears in the query
    plan, so protect plans and event logs as carefully as the key.
    """

    def __init__(self, key: str, given_names: NamePools = GIVEN_NAMES):
        digest = hashlib.sha256(key.encode())
        self._key = quoted(digest.hexdigest())
        self._swaps = build_name_mapping(given_names, digest.digest())

    def replace(self, docs: DataFrame, count_as: str | None = None) -> DataFrame:
        """Replace PII in ``text``, keeping all rows and columns; ``count_as`` adds a replacement count column.

        Distinct entities get distinct surrogates that match no real value in ``docs``, except where a
        corpus could exhaust the value space. Those cases use a keyed permutation: listed given names are
        permuted within their script and gender, dates of birth within their year, and numbers within
        their format after too many collisions.

        Null texts and texts without mentions are unchanged. No other column is read, so null ids and
        duplicate rows pass through. An existing column with the ``count_as`` name is overwritten.
        """
        edits = stage_with_cleanup(docs.sparkSession, lambda: self._edits(docs))
        keyed_docs = docs.select(F.struct("*").alias("row"), F.expr(TEXT_KEY))
        # Never broadcast the edits: they grow with the corpus. This also keeps the cost of a sample run representative.
        joined = salted_join(keyed_docs, edits.hint("merge"), ["text_key"], "left")
        row = F.col("row").withField(
            "text",
            F.expr(f"IF(edits IS NULL, row.text, {_apply_edits('row.text', 'edits')})"),
        )
        row = (
            row.withField(count_as, F.expr("bigint(coalesce(array_size(edits), 0))"))
            if count_as
            else row
        )
        return joined.select(row.alias("row")).select("row.*")

    def mentions(self, docs: DataFrame) -> DataFrame:
        """Find mentions per distinct text as ``(text_key, start, value, kind, canonical, style)``; ``start`` is in bytes."""
        texts = spread(docs.select("text"))
        matches = texts.selectExpr(TEXT_KEY, f"inline(array({entities.scan('text')}))")
        matches = stage(
            matches.filter("size(coded) + size(words) > 0").dropDuplicates(["text_key"])
        )
        name_mentions = persons.find_name_mentions(
            matches.selectExpr("text_key", "inline(words)"), texts, self._swaps
        )
        return matches.selectExpr("text_key", "inline(coded)").unionByName(
            name_mentions.withColumn("kind", F.lit(NAME))
        )

    def _edits(self, docs: DataFrame) -> DataFrame:
        """Build a sorted ``edits`` array of ``(start, stop, text)`` for each distinct text with mentions."""
        mentions = stage(self.mentions(docs))
        surrogates = stage(
            self._surrogates(
                mentions.groupBy(*ENTITY_KEY).agg(F.expr("min(style) AS style"))
            )
        )
        edit = f"named_struct('start', start, 'stop', start + octet_length(value), 'text', {format_like_mention('surrogate')})"
        edits = salted_join(mentions, surrogates, ENTITY_KEY).selectExpr(
            "text_key", f"{edit} AS edit"
        )
        return edits.groupBy("text_key").agg(
            F.expr("sort_array(collect_list(edit)) AS edits")
        )

    def _surrogates(self, distinct_entities: DataFrame) -> DataFrame:
        """Assign a surrogate to each entity, returning ``(kind, canonical, surrogate)``.

        Each round generates a candidate per pending entity. Candidates that collide with a real value or with a
        reserved or assigned surrogate are rejected, and ties go to the smallest ``canonical``. Reserved surrogates
        are one-to-one and never assigned to other entities, so they are always available as a fallback.
        """
        distinct_entities = stage(
            distinct_entities.selectExpr(
                "*", f"{reserve(self._key, self._swaps)} AS reserve"
            )
        )
        is_permuted = (
            f"reserve IS NOT NULL AND kind IN ({quoted_list([NAME, BIRTH_DATE])})"
        )
        reserved_cols = [*ENTITY_KEY, "reserve AS surrogate"]
        assigned = [distinct_entities.filter(is_permuted).selectExpr(*reserved_cols)]
        pending = distinct_entities.filter(f"NOT ({is_permuted})")
        unavailable = [
            distinct_entities.selectExpr(
                "kind", "explode(array_compact(array(canonical, reserve))) AS surrogate"
            )
        ]
        for attempt in itertools.count():
            if attempt == FORMAT_PRESERVING_ATTEMPTS:
                assigned.append(
                    pending.filter("reserve IS NOT NULL").selectExpr(*reserved_cols)
                )
                pending = pending.filter("reserve IS NULL")
            if pending.isEmpty():
                return union_all(assigned)
            candidates = pending.selectExpr(
                *ENTITY_KEY, f"{generate_surrogate(attempt, self._key)} AS surrogate"
            )
            accepted = stage(
                candidates.unionByName(union_all(unavailable), allowMissingColumns=True)
                .groupBy("kind", "surrogate")
                .agg(
                    F.expr("min(canonical) AS canonical"),
                    F.expr("every(canonical IS NOT NULL) AS is_free"),
                )
                .filter("is_free")
                .drop("is_free")
            )
            unavailable.append(accepted.select("kind", "surrogate"))
            assigned.append(accepted)
            pending = stage(pending.join(accepted, ENTITY_KEY, "left_anti"))


def _apply_edits(text: str, edits: str) -> str:
    """Apply ``edits`` to ``text``, slicing it as binary so that each slice avoids rescanning the preceding text."""
    unchanged = "string(substring(bytes, since + 1, edit.start - since))"
    segment = let(
        f"concat({unchanged}, edit.text)",
        since=f"coalesce(get({edits}, n - 1).stop, 0)",
    )
    suffix = f"string(substring(bytes, element_at({edits}, -1).stop + 1))"
    return let(
        f"concat(array_join(transform({edits}, (edit, n) -> {segment}), ''), {suffix})",
        bytes=f"binary({text})",
    )
