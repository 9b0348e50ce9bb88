"""Render library constants as SQL literals. Use ``lit`` and ``isin`` for values that come from data."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta, timezone

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MICROSECOND = timedelta(microseconds=1)


def quoted(value: str) -> str:
    """Return a SQL string literal. Escapes ``${`` because Spark substitutes ``${...}`` before parsing."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007B")
        + "'"
    )


def quoted_list(values: Iterable[str]) -> str:
    """Return comma-separated string literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(quoted, values))


def timestamp_literal(timestamp: datetime) -> str:
    """Render a timezone-aware datetime as an exact constant that supports predicate pushdown."""
    return f"timestamp_micros({(timestamp - EPOCH) // MICROSECOND})"


def from_micros(micros: int | None) -> datetime | None:
    """Convert a collected ``unix_micros`` value to a UTC datetime, regardless of the local time zone."""
    return None if micros is None else EPOCH + micros * MICROSECOND
