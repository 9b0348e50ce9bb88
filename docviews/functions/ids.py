"""SQL expressions for normalizing entity IDs."""

from __future__ import annotations


def canonical_uuid(text: str) -> str:
    """Normalize a UUID to lowercase 8-4-4-4-12 format, or return null if it is invalid.

    Accepts a ``urn:uuid:`` prefix, surrounding braces, any hyphenation and hex digits in either case.
    """
    stripped = (
        f"replace(btrim(regexp_replace({text}, '^urn:uuid:', ''), '{{}}'), '-', '')"
    )
    hex_digits = rf"lower(regexp_extract({stripped}, r'\A[0-9a-fA-F]{{32}}\z', 0))"
    groups = "(.{8})(.{4})(.{4})(.{4})(.{12})"
    return f"nullif(regexp_replace({hex_digits}, '{groups}', '$1-$2-$3-$4-$5'), '')"
