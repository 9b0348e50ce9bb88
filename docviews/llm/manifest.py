"""Merkle manifest for a dataset, with a root hash that commits to every row, inclusion proofs and edited versions.

Each language has a tree over its rows sorted by ``doc_id``, and a top tree combines the subroots in byte
order of language. Nulls sort first in both, and ties on id are broken by digest. Every row becomes a
leaf, including duplicates. An empty table has no root, proofs or versions.
Texts are hashed as they are read; only digests are shuffled or written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docviews.llm.hash_forest import MerkleForest, root_from_proof
from docviews.operators.skew import lookup
from docviews.storage import stage

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
NODE_KEY = ["tree", "level", "position"]

# Language trees are named ":<lang>", or "-" for a null language. The top tree's name is the empty string.
TREE_NAME = "coalesce(concat(':', lang), '-') AS tree"


def leaf_digest(struct_name: str | None = None) -> Column:
    """Return the SHA-256 of a row's or struct's ``LEAF_COLUMNS``, each encoded as "<bytes>:<value>", or "-" if null."""
    values = [
        F.col(f"{struct_name}.{name}" if struct_name else name).cast("string")
        for name in LEAF_COLUMNS
    ]
    encoded = [
        F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
        for value in values
    ]
    return F.sha2(F.concat(*encoded), 256)


@dataclass(frozen=True)
class TreeVersions:
    """Copy-on-write trees that each change one manifest leaf. ``version`` is the new leaf's ``(tree, position, digest)``.

    ``copies`` holds only each version's new leaf and its ancestors. All other nodes are shared with
    the manifest and never modified. ``roots`` has the columns ``(version, root)``.
    """

    manifest: Manifest
    copies: DataFrame
    roots: DataFrame

    def nodes(self, version_filter: Column) -> DataFrame:
        """Return all nodes of the single version matching ``version_filter``."""
        changed_nodes = self.copies.filter(version_filter).drop("version")
        return (
            self.manifest.nodes()
            .join(changed_nodes, NODE_KEY, "left_anti")
            .unionByName(changed_nodes)
        )


@dataclass(frozen=True)
class Manifest:
    """Per-language Merkle trees, the top tree that combines them, and its ``root`` hash."""

    languages: MerkleForest
    top: MerkleForest
    root: str | None

    @classmethod
    def of_documents(cls, docs: DataFrame, block_height: int = 8) -> Manifest:
        """Hash every row once and build the trees in blocks of ``2 ** block_height`` nodes."""
        return cls.of_leaves(
            stage(docs.select("doc_id", "lang", leaf_digest().alias("leaf"))),
            block_height,
        )

    @classmethod
    def of_leaves(cls, leaves: DataFrame, block_height: int = 8) -> Manifest:
        """Build a manifest from a materialised ``(doc_id, lang, leaf)`` table."""
        language_trees = MerkleForest.grow(
            leaves.selectExpr(TREE_NAME, "doc_id AS label", "leaf AS digest"),
            block_height,
        )
        subroots = language_trees.roots().selectExpr(
            "'' AS tree", "struct(tree, tier_no) AS label", "digest"
        )
        top_tree = MerkleForest.grow(subroots, block_height)
        return cls(
            language_trees,
            top_tree,
            next((row.digest for row in top_tree.roots().collect()), None),
        )

    def nodes(self) -> DataFrame:
        """Return ``(tree, level, position, digest, left, right)`` per node. Subroots also appear as top tree leaves."""
        return self.languages.nodes().unionByName(self.top.nodes())

    def proofs(self) -> DataFrame:
        """Return ``(doc_id, tree, position, leaf, subroot, proof)`` per row, with an inclusion proof up to the root."""
        proofs = self.languages.proofs(
            above=stage(self.top.proofs().select("label.*", "digest", "proof"))
        )
        return proofs.selectExpr(
            "label AS doc_id",
            "tree",
            "position",
            "digest AS leaf",
            "tree_root AS subroot",
            "proof",
        )

    def versions(self, edits: DataFrame) -> TreeVersions:
        """Create one version per distinct ``(leaf, new_leaf)`` edit and row matching that leaf."""
        leaves = self.languages.leaves().withColumnRenamed("digest", "leaf")
        edited = lookup(
            leaves, stage(edits.select("leaf", "new_leaf").dropna().distinct()), "leaf"
        )
        new_leaves = edited.selectExpr(
            "tree", "position", "new_leaf AS digest"
        ).selectExpr("struct(*) AS version", "*")
        copies, subroots = self.languages.copy_paths(stage(new_leaves))

        positions = stage(self.top.leaves().selectExpr("label.tree", "position"))
        top_copies, roots = self.top.copy_paths(
            lookup(subroots, positions, "tree").withColumn("tree", F.lit(""))
        )
        return TreeVersions(
            self,
            copies.unionByName(top_copies),
            roots.selectExpr("version", "digest AS root"),
        )


def audit_claims(docs: DataFrame, block_height: int = 8) -> DataFrame:
    """Build a manifest of ``docs`` and verify each row's claimed contents, the ``claimed`` struct, against it.

    Returns ``(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified)`` for every row. If a claim
    differs from its row, ``folded_root`` is the edited version's root; otherwise it is recomputed from the proof.
    """
    digest_columns = leaf_digest().alias("leaf"), leaf_digest("claimed").alias(
        "new_leaf"
    )
    digests = stage(docs.select("doc_id", "lang", *digest_columns))
    manifest = Manifest.of_leaves(digests, block_height)
    versions = manifest.versions(digests.filter("new_leaf != leaf"))
    proofs = manifest.proofs().selectExpr(
        "* EXCEPT (proof)",
        "sha2(array_join(proof.sibling, ''), 256) AS proof_sha256",
        f"{root_from_proof('leaf', 'proof')} AS proven_root",
    )
    altered_roots = versions.roots.selectExpr(
        "version.tree", "version.position", "root AS altered_root"
    )
    root = F.lit(manifest.root).cast("string")
    computed_root = F.coalesce("altered_root", "proven_root")
    result_columns = computed_root.alias("folded_root"), (computed_root == root).alias(
        "verified"
    )
    audited = proofs.join(altered_roots, ["tree", "position"], "left")
    return audited.select(
        "doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", *result_columns
    )
