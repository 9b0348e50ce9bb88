"""Token counting with a cache keyed by content hash and tokenizer version."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from docviews.llm.texts import BlockFunction, map_texts, text_or_empty
from docviews.llm.tokenizer import TokenizerFile
from docviews.operators.membership import prefilter_by_keys
from docviews.operators.rows import create_literal_df
from docviews.operators.sizing import spread
from docviews.operators.skew import lookup
from docviews.storage import delete_staged, exists, stage

CACHE_SCHEMA = StructType(
    [StructField("digest", BinaryType()), StructField("n_tokens", LongType())]
)


class CountCache:
    """Cached token counts for one tokenizer version, stored as an append-only Parquet table under a shared folder."""

    def __init__(self, spark: SparkSession, folder: str, tokenizer: TokenizerFile):
        self.spark = spark
        self.path = f"{folder}/tokenizer={tokenizer.version}"

    def read(self) -> DataFrame:
        """Read the cached ``(digest, n_tokens)`` rows. Concurrent runs may have written duplicates with the same count."""
        if not exists(self.spark, self.path):
            return create_literal_df(self.spark, [], CACHE_SCHEMA)
        return self.spark.read.schema(CACHE_SCHEMA).parquet(self.path)

    def append(self, counts: DataFrame) -> None:
        """Append new counts. Any rows left by a partially failed write are still valid."""
        counts.write.mode("append").parquet(self.path)


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    cache_folder: str,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` for every row, tokenizing only distinct, uncached texts.

    Each text is normalised, then looked up by its SHA-256 digest in the cache for the tokenizer version.
    By default, normalisation only replaces null with the empty string (zero tokens), so counts exactly
    match the tokenizer library's. With ``normalise``, tokens are counted on the normalised text, while
    ``n_bytes`` remains the UTF-8 size of the original.

    Rows with a null or duplicate id are counted like any other. Before the shuffle, a Bloom filter of
    the cache misses prunes cached texts, and the rest are deduplicated within each task. The cache is
    scanned once and is not shuffled for small batches.
    """
    cache = CountCache(docs.sparkSession, cache_folder, tokenizer)
    normalised_text = (
        F.coalesce(normalise(text_or_empty()), F.lit(""))
        if normalise
        else text_or_empty()
    )
    digest = F.unhex(F.sha2(normalised_text, 256)).alias("digest")
    keyed_docs = stage(
        docs.select(
            "doc_id",
            F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
            digest,
        )
    )

    digests = stage(keyed_docs.select("digest").distinct())
    counts = stage(cache.read().join(digests, "digest", "left_semi").distinct())
    cache_misses = stage(digests.join(counts, "digest", "left_anti"))
    if not cache_misses.isEmpty():
        texts = docs.select(digest, normalised_text.alias("text"))
        distinct_texts = (
            texts
            if counts.isEmpty()
            else prefilter_by_keys(texts, cache_misses).candidates
        ).dropDuplicates(["digest"])
        n_tokens = map_texts(
            F.col("text"), lambda: _make_token_counter(tokenizer), "BIGINT"
        ).alias("n_tokens")
        new_counts = stage(
            spread(distinct_texts.join(cache_misses, "digest", "left_semi")).select(
                "digest", n_tokens
            )
        )
        cache.append(new_counts)
        counts = counts.union(new_counts)
    delete_staged(digests, cache_misses)
    return lookup(keyed_docs, counts, "digest").select("doc_id", "n_bytes", "n_tokens")


def _make_token_counter(tokenizer: TokenizerFile) -> BlockFunction:
    encode = tokenizer.encoder()
    return lambda texts: encode(texts).value_lengths().cast(pa.int64())
