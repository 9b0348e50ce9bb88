"""Small corpora. All their texts, names and addresses are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.folders import make_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Names that the operators use for their internal columns and variables.
CLASHING_COLUMNS = """attempts band block component copies cut digest fingerprint found held_out identity key kind label
    length mask n_tokens names offset part piece row score seed size source_key text_hash verdict weight words
""".split()

VOCABULARIES = {
    "en": "the quick weather of this island is often bright and children with their neighbours walk through old towns",
    "de": "das schnelle wetter dieser insel ist häufig schön und die kinder gehen mit ihren nachbarn durch städte",
    "ru": "погода на этом острове часто бывает ясной и дети вместе с соседями гуляют по старым городам",
}


def generate_text(lang: str, n_words: int, seed: object = 0) -> str:
    return " ".join(
        random.Random(f"{lang} {seed}").choices(VOCABULARIES[lang].split(), k=n_words)
    )


def reference_hash(seed: int, *values: int) -> int:
    """Compute the operators' chained 64-bit hash in pure Python."""
    for value in values:
        seed = ((seed ^ seed >> 29) + value) * 0x9E3779B97F4A7C15 % 2**64
    return seed


def make_edge_case_rows() -> list[tuple]:
    """Return regular documents plus nulls in every column, blank and very long texts, and duplicate texts and rows."""
    regular_rows = [
        (n, generate_text(lang, 30 + n, n), lang, f"s{n % 4}", 0)
        for n, lang in enumerate([*VOCABULARIES] * 8)
    ]
    return [
        *regular_rows,
        *[regular_rows[0]] * 3,
        (1, generate_text("en", 25, "same id"), "en", "s0", 0),
        (30, regular_rows[2][1], "ru", "s1", None),
        (31, None, None, None, None),
        (32, "", "en", "", 0),
        (33, " \t\n\x0b\x0c\r", "en", "s2", 6),
        (34, "12 + 34 = 46", None, "s2", 12),
        (35, "One", None, None, 3),
        (36, generate_text("en", 120_000), "en", "s3", 0),
        (
            37,
            "Ünï cöde  İ <|endoftext|> 😀  \x00 ${x}   It's\n\n the END ",
            "en",
            "s3",
            0,
        ),
        (
            -38,
            f"{generate_text('en', 20)} write to ann.lee@mail.example.org",
            "en",
            None,
            0,
        ),
        (None, generate_text("de", 40, "no id"), "de", "s0", 0),
        (None, None, None, None, None),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build documents from tuples that may omit trailing columns, adding columns with edge-case names and types."""
    extra_columns = dict.fromkeys(CLASHING_COLUMNS, F.lit("extra")) | {
        "a.b c": F.create_map(F.lit(1), F.lit(2))
    }
    return make_df(spark, SCHEMA, rows).select(
        "*", *(value.alias(name) for name, value in extra_columns.items())
    )


def make_docs_from_texts(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return documents(spark, list(enumerate(texts)))


def collect_column(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()
