"""Tests for the Merkle manifest and its versions against in-memory reference trees."""

import pytest
from pyspark.sql import functions as F

from docviews.llm.manifest import LEAF_COLUMNS, Manifest, audit_claims
from tests.llm import plain_merkle
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support.compare import assert_same_rows
from tests.support.folders import make_df

# Row counts fall on and around block boundaries (block size 4). The keys sort differently in UTF-8 and UTF-16.
ROW_COUNTS_BY_LANG = {"": 1, "-": 2, "a": 4, "b": 5, "\uffff": 16, "😀": 17}


def make_rows_by_lang():
    return [
        (100 - n, f"text {n}", lang, "s", n)
        for lang, n_rows in ROW_COUNTS_BY_LANG.items()
        for n in range(n_rows)
    ]


def with_claims(docs):
    claimed_source = F.expr("IF(doc_id % 3 = 1, 'forged', source)")
    return docs.withColumn(
        "claimed", F.struct(*LEAF_COLUMNS).withField("source", claimed_source)
    )


def claim_of(row):
    return (
        (*row[:3], "forged", row[4]) if (row[0] or 0) > 0 and row[0] % 3 == 1 else row
    )


def test_edge_case_proofs_and_roots_match_reference_across_multiple_tiers(cluster_like):
    rows = make_edge_case_rows() + make_rows_by_lang()
    audit_df = audit_claims(with_claims(documents(cluster_like, rows)), block_height=2)
    assert_same_rows(audit_df, plain_merkle.expected_audit_rows(rows, claim_of))


@pytest.mark.parametrize(
    "rows", [[], [(1, "only", "en", "s", 4)]], ids=["empty", "lone leaf"]
)
def test_audit_handles_empty_and_single_row_tables(spark, rows):
    assert_same_rows(
        audit_claims(with_claims(documents(spark, rows))),
        plain_merkle.expected_audit_rows(rows, claim_of),
    )


def test_version_copies_only_edited_path_and_matches_rebuilt_manifest(spark):
    rows = make_rows_by_lang()
    manifest = Manifest.of_documents(documents(spark, rows), block_height=2)
    edited_rows = [*rows[:-1], (rows[-1][0], "rewritten", *rows[-1][2:])]
    edits = [
        (plain_merkle.leaf_of(rows[n]), plain_merkle.leaf_of(edited_rows[-1]))
        for n in (0, -1, -1)
    ]
    versions = manifest.versions(
        make_df(spark, "leaf string, new_leaf string", [*edits, ("absent", "x")])
    )

    # Each version copies two leaves (one in the language tree, one in the top-level tree) and their ancestors.
    assert_same_rows(
        versions.copies.groupBy("version.tree").count(),
        [(":", 2 + 0 + 3), (":😀", 2 + 5 + 3)],
    )
    rebuilt = Manifest.of_documents(documents(spark, edited_rows))
    assert_same_rows(versions.nodes(F.col("version.tree") == ":😀"), rebuilt.nodes())
    assert (
        versions.roots.filter("version.tree = ':😀'").first().root
        == rebuilt.root
        != manifest.root
    )
