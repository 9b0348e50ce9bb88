"""Exact set-similarity self-join using Jaccard similarity."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docviews.operators.nesting import collect_children
from docviews.operators.skew import lookup
from docviews.storage import stage


def find_similar_sets(
    memberships: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return all pairs of sets with similarity >= threshold, as ``(id, other_id, n_shared, similarity)``.

    ``memberships`` must contain distinct ``(id, member)`` rows. There are no false negatives, and a very
    frequent member counts towards similarity without generating every pair of the sets that contain it.
    """
    sets = encode_sets_by_frequency(memberships, min_size)
    return (
        lookup(
            stage(generate_candidate_pairs(sets, threshold, min_size).distinct()),
            sets.toDF("a", "members_a"),
            "a",
        )
        .join(sets.toDF("b", "members_b"), "b")
        .selectExpr(
            "*",
            "CAST(size(array_intersect(members_a, members_b)) AS BIGINT) AS n_shared",
        )
        .filter(f"n_shared >= {_min_overlap_expr(threshold, 'size_a', 'size_b')}")
        .selectExpr(
            "least(a, b) AS id",
            "greatest(a, b) AS other_id",
            "n_shared",
            "n_shared / (size_a + size_b - n_shared) AS similarity",
        )
    )


def generate_candidate_pairs(
    sets: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Return ``(a, b, size_a, size_b)``, with duplicates, for sets that share a signature; ``a`` is the smaller set.

    Uses prefix filtering: the first few members shared by two similar sets lie in a short prefix of each
    (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008). Members are hashed into
    ``n_groups`` groups, and prefixes are long enough to contain ``n_groups + 1`` shared members. By the
    pigeonhole principle two of them fall in the same group, so member pairs within a group serve as signatures.
    A pair is far more selective than either member, and ``n_groups`` grows with the size class, so the number
    of signatures stays linear in the set size.
    """
    size_class_expr = "length(bin({})) - 1".format
    min_match_size = f"greatest({_ceil_product_expr(threshold, 'size')}, {min_size})"
    with_size = sets.selectExpr("id", "members", "size(members) AS size")
    smaller_sets = with_size.selectExpr(
        "*", f"{size_class_expr('size')} AS class", "size AS partner"
    )
    larger_sets = with_size.selectExpr(
        "*",
        f"explode(sequence({size_class_expr(min_match_size)}, {size_class_expr('size')})) AS class",
    ).selectExpr("*", f"greatest({min_match_size}, shiftleft(1, class)) AS partner")

    signatures_a = stage(_generate_signatures(smaller_sets, threshold, min_size)).toDF(
        "a", "size_a", "room_a", "signature"
    )
    signatures_b = stage(_generate_signatures(larger_sets, threshold, min_size)).toDF(
        "b", "size_b", "room_b", "signature"
    )
    return (
        lookup(signatures_a, signatures_b, "signature")
        .filter("size_a < size_b OR (size_a = size_b AND a < b)")
        .filter(
            f"least(room_a, room_b) >= {_min_overlap_expr(threshold, 'size_a', 'size_b')}"
        )
        .select("a", "b", "size_a", "size_b")
    )


def encode_sets_by_frequency(memberships: DataFrame, min_size: int) -> DataFrame:
    """Encode each set of at least ``min_size`` members as an array of numeric codes, sorted by ascending frequency."""
    member_codes = stage(
        memberships.groupBy("member")
        .count()
        .selectExpr("member", "count", "monotonically_increasing_id() AS code")
    )
    sets = collect_children(
        lookup(memberships, member_codes, "member"),
        ["id"],
        "members",
        "struct(count, code)",
    )
    return stage(
        sets.filter(f"size(members) >= {min_size}").selectExpr(
            "id", "members.code AS members"
        )
    )


def _generate_signatures(
    sets: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Generate ``(id, size, room, signature)`` rows, given the size ``class`` and minimum size (``partner``) to match.

    ``room`` is an upper bound on the overlap, assuming the signature is the set's first shared pair. When an
    overlap of one is sufficient, no groups are used and each member is paired with itself.
    """
    class_min_size = f"greatest(shiftleft(1, class), {min_size})"
    class_min_overlap = _min_overlap_expr(threshold, class_min_size, class_min_size)
    prefix = f"slice(members, 1, int(size - {_min_overlap_expr(threshold, 'size', 'partner')} + n_groups + 1))"
    return (
        sets.selectExpr("*", f"({class_min_overlap} + 2) DIV 4 AS n_groups")
        .selectExpr(
            "id",
            "size",
            "class",
            "n_groups",
            f"posexplode({prefix}) AS (place, member)",
        )
        .groupBy(
            "id",
            "size",
            "class",
            "n_groups",
            F.expr("IF(n_groups = 0, member, pmod(hash(member), n_groups))"),
        )
        .agg(F.expr("sort_array(collect_list(struct(place, member))) AS group"))
        .selectExpr(
            "id",
            "size",
            "class",
            "n_groups",
            "group",
            "posexplode(group) AS (n_before, second)",
        )
        .selectExpr(
            "* EXCEPT (group)",
            "explode(slice(group, 1, IF(n_groups = 0, 1, n_before))) AS first",
        )
        .selectExpr(
            "id",
            "size",
            "size - second.place + n_groups AS room",
            "xxhash64(class, first.member, second.member) AS signature",
        )
    )


def _min_overlap_expr(threshold: Fraction, size_a: str, size_b: str) -> str:
    """Return SQL for the minimum overlap that two sets need to reach the similarity threshold."""
    return _ceil_product_expr(threshold / (1 + threshold), f"({size_a} + {size_b})")


def _ceil_product_expr(factor: Fraction, value: str) -> str:
    return f"(({factor.numerator}L * {value} + {factor.denominator - 1}) DIV {factor.denominator})"
