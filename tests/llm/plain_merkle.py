"""In-memory reference implementation of the Merkle manifest, built level by level from a list of rows."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    doc_id, text, lang, source, n_chars = row
    values = doc_id, source, lang, n_chars, text
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_tree_levels(nodes: list[str]) -> list[list[str]]:
    upper_levels = (
        build_tree_levels(
            [sha256_hex(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        )
        if len(nodes) > 1
        else []
    )
    return [nodes, *upper_levels]


def compute_proof_and_root(
    levels: list[list[str]], index: int, node: str
) -> tuple[list[str], str]:
    """Return the Merkle proof for the leaf at ``index``, and the root recomputed with ``node`` as that leaf."""
    siblings = []
    for level in levels[:-1]:
        pair = level[index - index % 2 :][:2]
        siblings += pair[: index % 2] + pair[index % 2 + 1 :]
        pair[index % 2] = node
        node, index = sha256_hex(*pair), index // 2
    return siblings, node


def expected_audit_rows(
    rows: list[tuple], get_claimed_row: Callable[[tuple], tuple]
) -> list[tuple]:
    """Return the expected output rows of ``audit_claims``."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0], leaf_of(row))):
        groups[row[2] is not None, (row[2] or "").encode()].append(row)
    trees = [
        (group_rows, build_tree_levels(list(map(leaf_of, group_rows))))
        for _, group_rows in sorted(groups.items())
    ]
    top_levels = build_tree_levels([levels[-1][0] for _, levels in trees])
    audit_rows = []
    for tree_index, (group_rows, levels) in enumerate(trees):
        for leaf_index, row in enumerate(group_rows):
            subtree_proof, subtree_root = compute_proof_and_root(
                levels, leaf_index, leaf_of(get_claimed_row(row))
            )
            top_proof, root = compute_proof_and_root(
                top_levels, tree_index, subtree_root
            )
            audit_rows.append(
                (
                    row[0],
                    leaf_of(row),
                    *levels[-1],
                    *top_levels[-1],
                    sha256_hex(*subtree_proof, *top_proof),
                    root,
                    [root] == top_levels[-1],
                )
            )
    return audit_rows
