"""SQL expression builders for array columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from docviews.functions.literals import quoted

_RUN_LENGTH = "(e - coalesce(get(ends, n - 1), -1))"


def let(value: str, name: str, body: str) -> str:
    """Evaluate the expensive expression ``value`` once and bind it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def evaluate_once(value: str) -> str:
    """Wrap an expensive expression so that it is evaluated exactly once per row.

    The optimizer inlines a regular column's expression into every filter on that column, but does not
    inline generators. Use this only as a top-level expression in a select list.
    """
    return f"explode(array({value}))"


def sorted_set(values: str) -> str:
    """Return the distinct non-null elements of an array in ascending order."""
    return f"sort_array(array_distinct(array_compact({values})))"


def true_condition_names(conditions: Mapping[str, str]) -> str:
    """Return a sorted array of the names whose condition is true. Null conditions are treated as false."""
    cases = ", ".join(
        f"CASE WHEN {conditions[name]} THEN {quoted(name)} END"
        for name in sorted(conditions)
    )
    return f"array_compact(CAST(array({cases}) AS ARRAY<STRING>))"


def objects_in_role(people: str, role: str) -> str:
    """Return ``(id, name)`` structs for the people with the given role, preserving array order."""
    filtered_expr = f"filter({people}, p -> p.role = {quoted(role)})"
    return f"transform({filtered_expr}, p -> named_struct('id', p.id, 'name', p.name))"


def names_in_role(people: str, role: str) -> str:
    """Return the names of the people with the given role, preserving array order and duplicate names."""
    return f"filter({people}, p -> p.role = {quoted(role)}).name"


def sort_objects(structs: str, fields: Sequence[str]) -> str:
    """Sort an array of structs by ``fields``, each ascending with nulls last."""
    sort_keys = ", ".join(f"o.{field} IS NULL, o.{field}" for field in fields)
    return f"sort_array(transform({structs}, o -> named_struct('key', struct({sort_keys}), 'object', o))).object"


def value_counts(values: str, value_field: str, count_field: str) -> str:
    """Count the occurrences of each distinct non-null array element without a shuffle."""
    struct_expr = f"named_struct({quoted(value_field)}, ordered[e], {quoted(count_field)}, bigint({_RUN_LENGTH}))"
    return let(
        f"sort_array(array_compact({values}))", "ordered", _map_runs(struct_expr)
    )


def value_positions(values: str, value_field: str, positions_field: str) -> str:
    """Return each distinct non-null array element with its zero-based positions in ascending order."""
    indexed_expr = f"filter(transform({values}, (v, i) -> named_struct('value', v, 'place', i)), p -> p.value IS NOT NULL)"
    positions_expr = (
        f"transform(sequence(e + 1 - {_RUN_LENGTH}, e), i -> placed[i].place)"
    )
    runs_expr = _map_runs(
        f"named_struct({quoted(value_field)}, ordered[e], {quoted(positions_field)}, {positions_expr})"
    )
    return let(
        f"sort_array({indexed_expr})",
        "placed",
        let("placed.value", "ordered", runs_expr),
    )


def _map_runs(body: str) -> str:
    """Evaluate ``body`` for each run of equal values in the array ``ordered``, binding ``e`` to the run's last index."""
    run_ends = "array_compact(transform(ordered, (v, i) -> IF(v <=> get(ordered, i + 1), NULL, i)))"
    return let(run_ends, "ends", f"transform(ends, (e, n) -> {body})")
