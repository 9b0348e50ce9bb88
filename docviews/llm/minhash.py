"""One-permutation MinHash document fingerprints, implemented with native Spark expressions.

Each shingle is hashed once: the high bits select its bin, and each bin keeps its minimum hash (Li, Owen
and Zhang, 2012). Each empty bin copies the first non-empty bin in its own probe sequence
(Shrivastava, "Optimal densification for fast and accurate minwise hashing", 2017). Only the lowest
bits of each bin are stored, and the estimate corrects for random collisions (Li and König, 2010).
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docviews.functions.literals import quoted
from docviews.llm.expressions import WORD_PATTERN, let


@dataclass(frozen=True)
class MinHash:
    """MinHash configuration: ``bins`` values of ``bits`` bits over shingles of ``shingle_words`` lower-cased words.

    A text with fewer words is treated as a single shingle. Null, empty and blank texts therefore share
    a fingerprint and have a similarity of 1.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if (
            self.bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8, 16, 32)
            or self.bins * self.bits < 64
        ):
            raise ValueError(
                "bins and bits must be powers of two that fill 64-bit words, with at most 32 bits a bin."
            )

    def fingerprint(self, text_expr: str) -> Column:
        """Compute the fingerprint of a SQL text expression as an array of 64-bit words."""
        bins_per_word = 64 // self.bits
        packed = (
            f"transform(sequence(0, {self.bins // bins_per_word - 1}), word_no -> "
            f"aggregate(slice(dense, word_no * {bins_per_word} + 1, {bins_per_word}), 0L, "
            f"(word, low) -> shiftleft(word, {self.bits}) | (low & {2**self.bits - 1}L)))"
        )
        return F.expr(
            let(
                packed,
                words=f"regexp_extract_all(lower(coalesce({text_expr}, '')), {quoted(WORD_PATTERN)}, 0)",
                hashes=f"sort_array({self._shingle_hashes()})",
                minima=f"filter(hashes, (h, i) -> i = 0 OR {self._bin('h')} != {self._bin('hashes[i - 1]')})",
                filled=f"transform(minima, h -> int({self._bin('h')}))",
                sparse=self._sparse_bins(),
                probes=self._probe_tables(),
                dense=f"transform(sparse, (h, bin) -> coalesce(h, {self._borrowed()}))",
            )
        )

    def likeness(self, left: str, right: str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts' shingle sets from their fingerprints."""
        low_bit_mask = sum(1 << shift for shift in range(0, 64, self.bits))
        diff_bits = " | ".join(
            f"shiftrightunsigned(a ^ b, {shift})" for shift in range(self.bits)
        )
        word_mismatches = (
            f"bit_count({diff_bits})"
            if self.bits == 1
            else f"bit_count(({diff_bits}) & {low_bit_mask}L)"
        )
        n_mismatches = F.expr(
            f"aggregate(zip_with({left}, {right}, (a, b) -> {word_mismatches}), 0, (total, n) -> total + n)"
        )
        similarity = 1 - n_mismatches / (self.bins * (1 - 0.5**self.bits))
        return (similarity + F.abs(similarity)) / 2

    def _shingle_hashes(self) -> str:
        starts = f"sequence(1, greatest(size(words) - {self.shingle_words - 1}, 1))"
        return f"transform({starts}, i -> shiftrightunsigned(xxhash64(slice(words, i, {self.shingle_words})), 1))"

    def _bin(self, shingle_hash: str) -> str:
        return f"shiftright({shingle_hash}, {64 - self.bins.bit_length()})"

    def _sparse_bins(self) -> str:
        """Build SQL for an array of each bin's minimum hash, with null for empty bins."""
        null_array = "array_repeat(CAST(NULL AS BIGINT), {})".format
        padded_bin = f"concat({null_array('bin - coalesce(get(filled, i - 1), -1) - 1')}, array(minima[i]))"
        trailing_nulls = null_array(f"{self.bins - 1} - element_at(filled, -1)")
        return f"concat(flatten(transform(filled, (bin, i) -> {padded_bin})), {trailing_nulls})"

    def _borrowed(self, n_direct_probes: int = 6) -> str:
        """Build SQL that densifies an empty bin with the hash of the first non-empty bin in its probe sequence.

        The first few probes are tried in order. If they all miss, the text has few non-empty bins, so it
        is faster to compute which attempt would reach each of them and take the earliest.
        """
        probe = f"sparse[(probes.start[bin] + {{}} * probes.stride[bin]) & {self.bins - 1}]".format
        attempt = (
            f"((other - probes.start[bin]) * probes.inverse[bin]) & {self.bins - 1}"
        )
        attempts = [
            *range(n_direct_probes),
            f"array_min(transform(filled, other -> {attempt}))",
        ]
        return f"coalesce({', '.join(map(probe, attempts))})"

    def _probe_tables(self) -> str:
        starts, strides = zip(*map(self.probe_sequence, range(self.bins)))
        tables = {
            "start": starts,
            "stride": strides,
            "inverse": [pow(stride, -1, self.bins) for stride in strides],
        }
        return f"struct({', '.join(f'{_array_literal(values)} AS {name}' for name, values in tables.items())})"

    def probe_sequence(self, bin_index: int) -> tuple[int, int]:
        """Return the start and stride of a bin's probe sequence. The stride is odd, so every bin is visited once."""
        digest = hashlib.sha256(b"%d" % bin_index).digest()
        return (
            int.from_bytes(digest[:4]) % self.bins,
            int.from_bytes(digest[4:8]) % self.bins | 1,
        )


def fingerprint_documents(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Add or replace a ``fingerprint`` column computed from each row's text, without a shuffle.

    Only ``text`` is read, so null ids and duplicate rows pass through unchanged.
    """
    return docs.withColumn("fingerprint", minhash.fingerprint("text"))


def as_hex(fingerprint: str) -> Column:
    """Format a fingerprint as a lower-case hexadecimal string."""
    return F.expr(
        f"lower(array_join(transform({fingerprint}, word -> lpad(hex(word), 16, '0')), ''))"
    )


def _array_literal(values) -> str:
    """Build SQL for a constant-folded integer array, which plans much faster than a call with one argument per value."""
    return f"CAST(split('{' '.join(map(str, values))}', ' ') AS ARRAY<INT>)"
