"""Tests for one-permutation MinHash fingerprints against a reference implementation and exact Jaccard similarity."""

import math

import pytest

from docviews.llm.minhash import MinHash, as_hex, fingerprint_documents
from tests.llm.corpus import collect_column, make_docs_from_texts, make_edge_case_rows
from tests.support.compare import get_executed_plan
from tests.support.folders import make_df


def words(start, end):
    return " ".join(f"w{n}" for n in range(start, end))


def reference_fingerprint(minhash, hashes):
    min_by_bin = {}
    for hash_value in sorted(
        (signed_hash % 2**64 >> 1 for signed_hash in hashes), reverse=True
    ):
        min_by_bin[hash_value * minhash.bins >> 63] = hash_value
    bits = ""
    for bin_idx in range(minhash.bins):
        start, stride = minhash.probe_sequence(bin_idx)
        probes = [
            bin_idx,
            *(
                (start + attempt * stride) % minhash.bins
                for attempt in range(minhash.bins)
            ),
        ]
        bits += f"{next(min_by_bin[probe] for probe in probes if probe in min_by_bin):064b}"[
            -minhash.bits :
        ]
    return f"{int(bits, 2):0{len(bits) // 4}x}"


@pytest.mark.parametrize(
    "minhash", [MinHash(), MinHash(64, 1), MinHash(16, 32)], ids=str
)
def test_binning_densification_and_packing_match_reference(spark, minhash):
    docs = make_docs_from_texts(
        spark, [words(0, n) for n in (1, 5, 6, 12, 60, 400, 3000)]
    )
    shingle_expr = "transform(sequence(1, greatest(size(w) - 4, 1)), i -> xxhash64(slice(w, i, 5))) AS hashes"
    hashes = collect_column(
        docs.selectExpr("doc_id", "split(text, ' ') AS w").selectExpr(
            "doc_id", shingle_expr
        ),
        "hashes",
    )
    fingerprints_df = fingerprint_documents(docs, minhash).withColumn(
        "hex", as_hex("fingerprint")
    )
    assert collect_column(fingerprints_df, "hex") == [
        reference_fingerprint(minhash, doc_hashes) for doc_hashes in hashes
    ]


@pytest.mark.parametrize("bits", [1, 4])
def test_jaccard_estimate_is_unbiased_for_short_and_long_texts(spark, bits):
    minhash, n_pairs = MinHash(bits=bits), 60
    rows = [
        (
            size,
            (size - shift) / (size + shift),
            words(start, start + size + 4),
            words(start + shift, start + shift + size + 4),
        )
        for size, shift in [(8, 1), (8, 4), (600, 60), (600, 300)]
        for start in range(0, 1000 * n_pairs, 1000)
    ]
    pairs_df = make_df(
        spark, "size int, jaccard double, a string, b string", rows
    ).repartition(4)
    fingerprints_df = pairs_df.withColumns(
        {name: minhash.fingerprint(name) for name in "ab"}
    )
    means_df = (
        fingerprints_df.withColumn("likeness", minhash.likeness("a", "b"))
        .groupBy("size", "jaccard")
        .avg("likeness")
    )
    assert all(
        math.isclose(jaccard, mean, abs_tol=0.03)
        for _, jaccard, mean in means_df.collect()
    )


def test_edge_case_rows_are_preserved_and_equal_word_sequences_share_fingerprint(odd):
    fingerprints_df = fingerprint_documents(odd)
    assert sorted(fingerprints_df.columns) == sorted(odd.columns)
    assert "Python" not in get_executed_plan(
        fingerprints_df
    ) and "Exchange" not in get_executed_plan(fingerprints_df)
    rows = fingerprints_df.select("text", as_hex("fingerprint")).collect()
    pairs = {(tuple((text or "").split()), fingerprint) for text, fingerprint in rows}
    assert len(rows) == len(make_edge_case_rows()) and len(pairs) == len(
        dict(pairs)
    ) == len({fingerprint for _, fingerprint in pairs})


def test_empty_input_returns_no_rows(empty):
    assert fingerprint_documents(empty).isEmpty()


def test_rejects_non_power_of_two_bin_count():
    with pytest.raises(ValueError, match="powers of two"):
        MinHash(bins=100)
