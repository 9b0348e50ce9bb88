"""Binary Merkle trees of any size, built and path-copied in aligned blocks with Spark expressions and joins.

A parent is the SHA-256 of its children's hexadecimal digests. The last node of a level may have no
sibling, and a tree ends at the first level with one node. Each run of ``2 ** height`` nodes that starts at
a multiple of that number is a *block*: one row that holds them and ``height`` levels of their ancestors.
The block roots are the input nodes of the next *tier*. No row, task or key ever holds more than a block.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docviews.llm.expressions import let
from docviews.operators.ordering import add_group_row_numbers
from docviews.operators.rows import union_all
from docviews.operators.skew import lookup
from docviews.storage import stage

# Limit the row group size: blocks are wide rows, and a reader buffers up to a full row group.
WIDE_ROW_OPTIONS = {"parquet.block.size": 16 << 20}

_PROOF_TYPE = "ARRAY<STRUCT<sibling: STRING, is_right: BOOLEAN>>"
_BLOCK_ROOT = "element_at(levels, -1)[0] AS digest"

# Excludes the lowest level of each upper tier, which duplicates the roots of the tier below.
_IS_OWN_NODE = "level = 0 OR `left` IS NOT NULL"


def root_from_proof(digest: str, proof: str) -> str:
    """Build SQL that recomputes the Merkle root from a digest and its inclusion proof."""
    return f"aggregate({proof}, {digest}, (node, step) -> {_hash_pair(*_ordered_children('node', 'step'))})"


@dataclass(frozen=True)
class MerkleForest:
    """Merkle trees stored as materialised tiers of ``(tree, block, width, labels, levels)`` rows.

    ``width`` is the tree's node count at the lowest level of the tier.
    """

    height: int
    tiers: Sequence[DataFrame]

    @classmethod
    def grow(cls, leaves_df: DataFrame, height: int) -> MerkleForest:
        """Build one tree per non-null ``tree`` from ``(tree, label, digest)`` leaves, ordered by label and digest."""
        numbered_df = add_group_row_numbers(
            leaves_df, ["tree"], ["label", "digest"], size="width"
        )
        nodes_df = numbered_df.selectExpr("* EXCEPT (seq)", "seq - 1 AS position")
        tiers = []
        while not tiers or not nodes_df.isEmpty():
            tiers.append(
                stage(_build_blocks(nodes_df, height), options=WIDE_ROW_OPTIONS)
            )
            next_width = f"shiftright(width - 1, {height}) + 1 AS width"
            multi_block_df = tiers[-1].filter(f"width > {1 << height}")
            nodes_df = multi_block_df.selectExpr(
                "tree", "block AS position", "block AS label", next_width, _BLOCK_ROOT
            )
        return cls(height, tiers)

    def roots(self) -> DataFrame:
        """Return ``(tree, tier_no, digest)`` for each tree's root, where ``tier_no`` is the tier containing it."""
        return union_all(
            tier_df.filter(self._is_top).selectExpr(
                "tree", f"{tier_no} AS tier_no", _BLOCK_ROOT
            )
            for tier_no, tier_df in enumerate(self.tiers)
        )

    def leaves(self) -> DataFrame:
        """Return ``(tree, position, label, digest)`` for every leaf."""
        leaf_array = f"transform(labels, (label, slot) -> named_struct({self._member}))"
        return self.tiers[0].selectExpr("tree", f"inline({leaf_array})")

    def nodes(self) -> DataFrame:
        """Return ``(tree, level, position, digest, left, right)`` for every node. Leaves are at level 0."""

        def explode_tier(tier_no: int, tier_df: DataFrame) -> DataFrame:
            left, right = (
                f"get(get(levels, up - 1), 2 * n + {side})" for side in (0, 1)
            )
            position_fields = self._place(
                tier_no, "up", f"shiftleft(block, {self.height} - up) + n"
            )
            node = f"named_struct({position_fields}, 'digest', digest, 'left', {left}, 'right', {right})"
            node_array = f"flatten(transform(levels, (level, up) -> transform(level, (digest, n) -> {node})))"
            return tier_df.selectExpr("tree", f"inline({node_array})").filter(
                _IS_OWN_NODE
            )

        return union_all(map(explode_tier, range(len(self.tiers)), self.tiers))

    def proofs(self, above: DataFrame | None = None) -> DataFrame:
        """Return ``(tree, tree_root, position, label, digest, proof)`` for every leaf.

        An inclusion proof has one ``(sibling, is_right)`` step per level; ``sibling`` is null if there is none.
        ``above`` is the output of ``roots`` plus a ``proof`` column, which is appended to each leaf's proof.
        Proofs propagate top-down between blocks, so leaves are exploded last and never joined.
        """
        roots_df = (
            self.roots().selectExpr("*", f"CAST(array() AS {_PROOF_TYPE}) AS proof")
            if above is None
            else above
        )
        member = f"named_struct({self._member}, 'proof', concat({_proof_steps('slot')}, proof))"
        parent_proof_dfs = []
        for tier_no, tier_df in reversed(list(enumerate(self.tiers))):
            tier_roots_df = roots_df.filter(f"tier_no = {tier_no}").selectExpr(
                "tree", "0L AS block", "digest AS tree_root", "proof"
            )
            blocks_df = tier_df.join(
                union_all([tier_roots_df, *parent_proof_dfs]), ["tree", "block"]
            )
            members_df = blocks_df.selectExpr(
                "tree",
                "tree_root",
                f"inline(transform(labels, (label, slot) -> {member}))",
            )
            parent_proof_dfs = [
                members_df.selectExpr("tree", "position AS block", "tree_root", "proof")
            ]
        return members_df

    def copy_paths(self, edits_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Create a tree version by path copying for each single-leaf edit ``(version, tree, position, digest)``.

        Returns each version's new nodes, in the ``nodes`` layout, and its ``(version, tree, digest)`` root. A
        version copies the edited node's ancestors within one block and shares the other nodes. The block's new
        root becomes the edit for the next tier. Upper blocks are shared by all versions, so they are hot join keys.
        """
        left, right = _ordered_children("element_at(path, -1).digest", "step")
        parent = f"named_struct('digest', {_hash_pair(left, right)}, 'left', {left}, 'right', {right})"
        initial_path = "array(named_struct('digest', digest, 'left', string(NULL), 'right', string(NULL)))"
        steps = _proof_steps(f"int(position % {1 << self.height})")
        path = f"aggregate({steps}, {initial_path}, (path, step) -> array_append(path, {parent})) AS path"
        new_root = "element_at(path, -1).digest AS digest"
        node_dfs = []
        root_dfs = []
        for tier_no, tier_df in enumerate(self.tiers):
            keyed_edits_df = edits_df.selectExpr(
                "*", f"shiftright(position, {self.height}) AS block"
            )
            joined_df = lookup(
                keyed_edits_df, tier_df.drop("labels"), ["tree", "block"]
            )
            paths_df = stage(
                joined_df.selectExpr(
                    "version", "tree", "position", "block", "width", path
                )
            )
            position_fields = self._place(tier_no, "up", "shiftright(position, up)")
            exploded_df = paths_df.selectExpr("*", "posexplode(path) AS (up, node)")
            nodes_df = exploded_df.selectExpr(
                "version", "tree", f"named_struct({position_fields}) AS place", "node"
            )
            node_dfs.append(
                nodes_df.select("version", "tree", "place.*", "node.*").filter(
                    _IS_OWN_NODE
                )
            )
            root_dfs.append(
                paths_df.filter(self._is_top).selectExpr("version", "tree", new_root)
            )
            edits_df = paths_df.filter(f"NOT {self._is_top}").selectExpr(
                "version", "tree", "block AS position", new_root
            )
        return union_all(node_dfs), union_all(root_dfs)

    @property
    def _is_top(self) -> str:
        return f"width <= {1 << self.height}"

    @property
    def _member(self) -> str:
        return f"'position', shiftleft(block, {self.height}) + slot, 'label', label, 'digest', levels[0][slot]"

    def _place(self, tier_no: int, level_offset: str, position: str) -> str:
        return (
            f"'level', {tier_no * self.height} + {level_offset}, 'position', {position}"
        )


def _build_blocks(nodes_df: DataFrame, height: int) -> DataFrame:
    """Group nodes into blocks and compute each block's ancestor levels.

    A tree's only block stops at the root. Any other block gets all ``height`` levels, even if it is nearly empty.
    """
    parent_hash = _hash_pair("level[n]", "get(level, n + 1)")
    parents = let(
        f"transform(sequence(0, size(level) - 1, 2), n -> {parent_hash})",
        level="element_at(levels, -1)",
    )
    n_levels = f"IF(width = 1, 0, least(length(bin(width - 1)), {height}))"
    append_level = f"(levels, unused) -> array_append(levels, {parents})"
    levels = f"aggregate(array_repeat(0, {n_levels}), array(members.digest), {append_level}) AS levels"
    return (
        nodes_df.groupBy(
            "tree", F.expr(f"shiftright(position, {height}) AS block"), "width"
        )
        .agg(
            F.expr(
                "sort_array(collect_list(struct(position, label, digest))) AS members"
            )
        )
        .selectExpr("tree", "block", "width", "members.label AS labels", levels)
    )


def _proof_steps(slot: str) -> str:
    """Build SQL for the inclusion proof from the node at ``slot`` up to its block's root."""
    step = f"named_struct('sibling', get(level, shiftright({slot}, up) ^ 1), 'is_right', bit_get({slot}, up) = 1)"
    return f"transform(slice(levels, 1, size(levels) - 1), (level, up) -> {step})"


def _ordered_children(node: str, step: str) -> tuple[str, str]:
    return (
        f"IF({step}.is_right, {step}.sibling, {node})",
        f"IF({step}.is_right, {node}, {step}.sibling)",
    )


def _hash_pair(left: str, right: str) -> str:
    return f"sha2(concat_ws('', {left}, {right}), 256)"
