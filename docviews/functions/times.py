"""SQL expressions for timestamps. All functions use UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from docviews.functions.literals import MICROSECOND, quoted_list

MONTH_NAMES = "January February March April May June July August September October November December".split()

_YEAR = r"(?!0000)\d{4}"
_DATE = _YEAR + r"-\d\d-\d\d"
_TIME = r"[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
_OFFSET = r"(Z|[+-]\d\d(:\d\d)?)"
_SPELLED_DATE = rf"({'|'.join(MONTH_NAMES)}) \d\d? {_YEAR}"


def parse_timestamp(text: str) -> str:
    """Parse a string as a timestamp, returning null for unsupported formats or invalid values.

    Accepts ``2024-03-05``, ``2024-03-05 10:00:00`` (optionally with ``T``, fractional seconds and an
    offset) and ``March 5 2024``. The offset defaults to UTC and the time to midnight.
    """
    month, day, year = (f"split_part({text}, ' ', {index})" for index in (1, 2, 3))
    month_number = f"array_position(array({quoted_list(MONTH_NAMES)}), {month})"
    return rf"""try_cast(CASE
        WHEN {text} RLIKE r'\A{_DATE}{_TIME}{_OFFSET}\z' THEN {text}
        WHEN {text} RLIKE r'\A{_DATE}{_TIME}\z' THEN concat({text}, 'Z')
        WHEN {text} RLIKE r'\A{_DATE}\z' THEN concat({text}, 'T00:00:00Z')
        WHEN {text} RLIKE r'\A{_SPELLED_DATE}\z' THEN concat({year}, '-', {month_number}, '-', {day}, 'T00:00:00Z')
    END AS TIMESTAMP)"""


def period_number(timestamp: str, period: timedelta) -> str:
    """Return the number of periods from the Unix epoch to a timestamp, rounded down."""
    micros = f"unix_micros({timestamp})"
    period_micros = period // MICROSECOND
    return f"(({micros} - pmod({micros}, {period_micros})) DIV {period_micros})"


def period_start(timestamp: str, period: timedelta) -> str:
    """Truncate a timestamp to the start of its period, e.g. to the minute."""
    return f"timestamp_micros({period_number(timestamp, period)} * {period // MICROSECOND})"


def month_start(timestamp: str) -> str:
    """Return the first day of a timestamp's calendar month as a date."""
    return f"trunc(date_from_unix_date(CAST({period_number(timestamp, timedelta(days=1))} AS INT)), 'month')"
