"""Near-duplicate clustering with SimHash (Charikar, 2002), using exact search over a Gray-order index.

Fingerprints are deduplicated before the search, then partitioned into buckets of bounded size so that
every near-duplicate pair shares a bucket. Each task indexes its buckets and emits only a spanning set
of the edges it finds.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docviews.llm.arrays import list_parent_indices, find_run_starts
from docviews.llm.gray_index import GrayIndex
from docviews.llm.texts import map_texts, text_or_empty
from docviews.operators.graph import connected_components
from docviews.operators.membership import prefilter_by_keys
from docviews.operators.rows import union_all, union_tagged
from docviews.operators.sizing import spread
from docviews.operators.skew import lookup
from docviews.storage import stage, stage_with_cleanup

HASH_SEED = 42

# Number of shingle hashes to unpack into bits at a time for long texts.
HASH_UNPACK_BATCH_SIZE = 1 << 16

# Target ratio of the maximum bucket size to the average bucket size.
HEADROOM = 4


@dataclass(frozen=True)
class SimHash:
    """SimHash over shingles of ``shingle_words`` words, matching within Hamming distance ``max_distance``.

    ``bucket_size`` limits the number of fingerprints per index. It affects the plan but never the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    bucket_size: int = 1 << 16

    def __post_init__(self):
        if not 0 <= self.max_distance < 32 or self.bucket_size < 2**self.max_distance:
            raise ValueError(
                "max_distance must be from 0 to 31, and bucket_size at least 2 ** max_distance."
            )

    def fingerprint(self) -> Column:
        """Return the ``bigint`` fingerprint of ``text``: the bits set in over half of its XXH64 shingle hashes.

        ASCII letters are lowercased and words are split on ASCII whitespace. Repeated shingles count each time.
        A text with too few words forms a single shingle, and a null or blank text has fingerprint 0.
        """
        compute = partial(_compute_fingerprints, self.shingle_words)
        return map_texts(text_or_empty().cast("binary"), lambda: compute, "BIGINT")

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, fingerprint, component_id)`` per row, labelling each connected component by its minimum id.

        Rows with a null or duplicate id are matched like any other; ``component_id`` is null only if
        every id in the component is null.
        """
        fingerprints = stage(
            spread(docs.select("doc_id", "text")).select(
                "doc_id", self.fingerprint().alias("fingerprint")
            )
        )
        distinct_fingerprints = stage(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
        )
        labelled = stage_with_cleanup(
            docs.sparkSession, partial(self._with_components, distinct_fingerprints)
        )
        min_ids = labelled.groupBy("component").agg(
            F.min("least").alias("component_id")
        )
        component_ids = lookup(labelled, min_ids, "component").select(
            "fingerprint", "component_id"
        )
        return lookup(fingerprints, component_ids, "fingerprint").select(
            "doc_id", "fingerprint", "component_id"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return exactly one row per near-duplicate group, with all its columns: the one with the minimum id.

        Null ids sort last. Ties on id are broken by a hash of the text, and one copy of duplicate rows is kept.
        Text is shuffled only for the rows that ``prefilter_by_keys`` flags as candidates for removal.
        """
        dedup_key = F.concat_ws(" ", "doc_id", F.xxhash64(text_or_empty())).alias(
            "identity"
        )
        sort_key = F.struct(
            F.isnull("doc_id").alias("unnamed"), "doc_id", dedup_key
        ).alias("order")

        def compute_keep_flags() -> DataFrame:
            fingerprints = stage(
                spread(docs.select("doc_id", "text")).select(
                    sort_key, self.fingerprint().alias("fingerprint")
                )
            )
            distinct_fingerprints = stage(
                fingerprints.groupBy("fingerprint").agg(F.min("order").alias("least"))
            )
            representatives = (
                self._with_components(distinct_fingerprints)
                .groupBy("component")
                .agg(F.min("least").alias("order"))
            )
            tagged = union_tagged(
                {
                    "row": fingerprints.select("order"),
                    "first": representatives.select("order"),
                },
                "role",
            )
            return tagged.groupBy("order.identity").agg(
                F.expr("count_if(role = 'row') AS n_rows"),
                F.expr("bool_or(role = 'first') AS is_kept"),
            )

        keep_flags = stage_with_cleanup(docs.sparkSession, compute_keep_flags)
        duplicate_keys = keep_flags.filter("n_rows > 1 OR NOT is_kept").select(
            "identity"
        )
        candidates, passthrough = prefilter_by_keys(
            docs.select(dedup_key, F.struct("*").alias("row")), duplicate_keys
        )
        # Force a sort-merge join: the retained keys grow with the corpus and must not be broadcast.
        retained_keys = keep_flags.filter("is_kept").hint("merge")
        deduplicated = candidates.dropDuplicates(["identity"]).join(
            retained_keys, "identity", "left_semi"
        )
        return passthrough.unionByName(deduplicated).select("row.*")

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return ``(src, dst)`` edges over distinct fingerprints, with the same connectivity as all near-duplicate pairs."""
        buckets = (
            self._buckets(fingerprints)
            .repartition("mask", "pattern")
            .sortWithinPartitions("mask", "pattern")
        )
        return buckets.mapInArrow(
            partial(_search_buckets, self.max_distance, self.bucket_size),
            "src BIGINT, dst BIGINT",
        )

    def _with_components(self, distinct_fingerprints: DataFrame) -> DataFrame:
        labels = connected_components(
            stage(self.links(distinct_fingerprints).distinct())
        ).toDF("fingerprint", "component")
        return distinct_fingerprints.join(labels, "fingerprint", "left").selectExpr(
            "fingerprint", "least", "coalesce(component, fingerprint) AS component"
        )

    def _buckets(self, fingerprints: DataFrame) -> DataFrame:
        """Bucket fingerprints by their masked bits, returning ``(mask, pattern, fingerprint)``.

        If the bits that vary within a bucket are split into ``max_distance + 1`` bands, any near-duplicate
        pair matches on at least one band. Buckets only distribute the work, so the initial bands use just
        enough bits for that. Oversized buckets are split again by the same rule, so no pair is missed and
        no bucket is truncated.
        """
        n_bands = self.max_distance + 1
        varying_bits = "filter(sequence(0, 63), bit -> getbit(varying, bit) = 1)"
        band_bits = f"transform({varying_bits}, (bit, n) -> IF(n % {n_bands} = part, shiftleft(1L, bit), 0L))"
        refined_masks = f"transform(sequence(0, {n_bands - 1}), part -> aggregate({band_bits}, ~varying, (a, b) -> a | b))"
        n_partitions = int(
            fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_bits = max(
            HEADROOM * fingerprints.count() // self.bucket_size, n_partitions
        ).bit_length()
        initial_masks = np.uint64(
            [
                sum(1 << bit for bit in range(band, 64, n_bands)[:n_bits])
                for band in range(n_bands)
            ]
        )

        final_buckets = []
        bucket_key = ["mask", "pattern"]
        pending = fingerprints.select(
            "fingerprint", F.lit(initial_masks.view(np.int64)).alias("masks")
        )
        while True:
            bucketed = pending.selectExpr(
                "explode(masks) AS mask", "fingerprint"
            ).selectExpr("mask", "fingerprint & mask AS pattern", "fingerprint")
            if final_buckets:
                bucketed = stage(bucketed.distinct())
            bucket_stats = bucketed.groupBy(*bucket_key).agg(
                F.expr("count(*) AS size"),
                F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
            )
            oversized = stage(
                bucket_stats.filter(f"size > {self.bucket_size}").selectExpr(
                    *bucket_key, f"{refined_masks} AS masks"
                )
            )
            if oversized.isEmpty():
                return (
                    union_all([*final_buckets, bucketed]).distinct()
                    if final_buckets
                    else bucketed
                )
            final_buckets.append(lookup(bucketed, oversized, bucket_key, "left_anti"))
            pending = lookup(bucketed, oversized, bucket_key)


def _search_buckets(
    max_distance: int, block_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield near-duplicate edges from rows sorted by bucket, indexing them in blocks of whole buckets."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        last_bucket_start = find_run_starts(buffer[0], buffer[1])[-1]
        if last_bucket_start >= block_size:
            yield _find_near_duplicate_edges(
                max_distance, buffer[:, :last_bucket_start]
            )
            buffer = buffer[:, last_bucket_start:]
    if buffer.size:
        yield _find_near_duplicate_edges(max_distance, buffer)


def _find_near_duplicate_edges(max_distance: int, block: np.ndarray) -> pa.RecordBatch:
    masks, patterns, fingerprints = block
    bucket_ids = list_parent_indices(
        np.diff(find_run_starts(masks, patterns), append=len(masks))
    )
    src, dst = GrayIndex(bucket_ids, fingerprints.view(np.uint64)).links(max_distance)
    return pa.record_batch({"src": src.view(np.int64), "dst": dst.view(np.int64)})


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    packed = b"".join(_majority_bits(shingle_words, text) for text in texts.to_pylist())
    return pa.array(np.frombuffer(packed, np.int64))


def _majority_bits(shingle_words: int, text: bytes) -> bytes:
    words = text.lower().split()
    shifted = (
        itertools.islice(words, offset, None)
        for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.uint32)
    for start in range(0, len(hashes), HASH_UNPACK_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[start : start + HASH_UNPACK_BATCH_SIZE].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()
