"""Compact binary encoding of ids to reduce shuffle size.

A UUID string takes 36 bytes and barely benefits from shuffle compression, so canonical UUIDs are encoded as 16 bytes.
Other strings keep their raw bytes, with a padding byte appended to those of 16 bytes or more to prevent collisions.
The encoding preserves equality but not sort order.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The 1-based start position and length, in bytes, of each dash-separated UUID group.
_UUID_BYTE_GROUPS = ((1, 4), (5, 2), (7, 2), (9, 2), (11, 6))
_UUID_DASH_POSITIONS = (9, 14, 19, 24)


def encode_id_expr(id_expr: str) -> str:
    """Return SQL that encodes a string id as compact binary, preserving nulls."""
    raw_bytes = f"binary({id_expr})"
    hex_digits = f"replace({id_expr}, '-', '')"
    has_dashes = f"concat({', '.join(f'substr({raw_bytes}, {pos}, 1)' for pos in _UUID_DASH_POSITIONS)}) = binary('----')"
    has_uuid_format = f"octet_length({id_expr}) = 36 AND {has_dashes} AND octet_length({hex_digits}) = 32 AND lower({id_expr}) = {id_expr}"
    fallback = (
        f"IF(octet_length({id_expr}) < 16, {raw_bytes}, concat({raw_bytes}, X'00'))"
    )
    return f"coalesce(IF({has_uuid_format}, unhex({hex_digits}), NULL), {fallback})"


def decode_id_expr(encoded: str) -> str:
    """Return SQL that decodes a binary id to its original string."""
    groups = ", ".join(
        f"hex(substr({encoded}, {start}, {n_bytes}))"
        for start, n_bytes in _UUID_BYTE_GROUPS
    )
    return f"""CASE WHEN length({encoded}) = 16 THEN lower(concat_ws('-', {groups}))
        WHEN length({encoded}) < 16 THEN string({encoded})
        ELSE string(substr({encoded}, 1, length({encoded}) - 1)) END"""


def get_encodable_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the subset of ``columns`` that have string type and can therefore be encoded."""
    dtypes = dict(df.dtypes)
    return [name for name in columns if dtypes[name] == "string"]


def encode_ids(df: DataFrame, *columns: str) -> DataFrame:
    """Encode the given string columns as compact binary."""
    return (
        df.withColumns({name: F.expr(encode_id_expr(f"`{name}`")) for name in columns})
        if columns
        else df
    )


def decode_ids(df: DataFrame, *columns: str) -> DataFrame:
    """Decode columns encoded by ``encode_ids`` back to strings."""
    return (
        df.withColumns({name: F.expr(decode_id_expr(f"`{name}`")) for name in columns})
        if columns
        else df
    )
