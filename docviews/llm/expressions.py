"""Building blocks for long SQL expressions."""

from __future__ import annotations

from docviews.functions import arrays

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(body: str, /, **bindings: str) -> str:
    """Bind named expressions in ``body`` so each is evaluated once. Later bindings may reference earlier ones."""
    for name, value in reversed(bindings.items()):
        body = arrays.let(value, name, body)
    return body


def prefix_sums(values: str) -> str:
    """Build SQL for the inclusive prefix sums of a non-empty array.

    Doubling the stride takes O(n log n) steps, whereas appending to an accumulator would take O(n^2).
    """
    strides = f"transform(sequence(0, int(log2(size({values})))), power -> shiftleft(1, power))"
    scan_step = "transform(sums, (so_far, place) -> so_far + coalesce(get(sums, place - stride), 0))"
    return f"aggregate({strides}, {values}, (sums, stride) -> {scan_step})"
