"""Spark SQL date and timestamp expressions for ``selectExpr``, ``where`` and ``expr``.

Arguments are column names or SQL expressions. All timestamps are UTC ``timestamp_ntz`` values, and no function here
depends on the session time zone.
"""

from __future__ import annotations

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_ONE_MICRO = "INTERVAL '0.000001' SECOND"

# The feed's ISO 8601 format: date, time, up to six fractional digits, then Z or a UTC offset.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN}T{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d{{1,6}})?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})"


def parse_time(text: str) -> str:
    """Parse an ISO 8601 string to a UTC timestamp; null unless it is valid and exactly matches the feed's format."""
    local_time = f"try_cast(left({text}, length({text}) - 6) AS TIMESTAMP_NTZ)"
    utc_time = f"({local_time} - CAST(right({text}, 6) AS INTERVAL HOUR TO MINUTE))"
    return rf"""CASE WHEN {text} RLIKE r'^{_TIMESTAMP_PATTERN}\z' THEN CASE
        WHEN endswith({text}, 'Z') THEN try_cast(substring_index({text}, 'Z', 1) AS TIMESTAMP_NTZ)
        WHEN {has_four_digit_year(utc_time)} THEN {utc_time}
    END END"""


def has_four_digit_year(value: str) -> str:
    """Check that a timestamp or date has a four-digit year, as required by folder names and Python dates."""
    return f"(year({value}) BETWEEN 1 AND 9999)"


def parse_date(text: str) -> str:
    """Parse a ``YYYY-MM-DD`` string to a date; null for other formats and invalid dates."""
    return rf"CASE WHEN {text} RLIKE r'^{_DATE_PATTERN}\z' THEN try_cast({text} AS DATE) END"


def micros_between(start: str, end: str) -> str:
    return f"((({end}) - ({start})) div {_ONE_MICRO})"


def seconds_between(start: str, end: str) -> str:
    """Return the elapsed seconds, including the fractional part."""
    return f"({micros_between(start, end)} / {MICROS_PER_SECOND}D)"


def to_micros(timestamp: str) -> str:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(_EPOCH, timestamp)


def from_micros(micros: str) -> str:
    return f"({_EPOCH} + ({micros}) * {_ONE_MICRO})"


def floor_div(dividend: str, divisor: int) -> str:
    """Divide integers, rounding towards negative infinity."""
    return f"((({dividend}) - pmod({dividend}, {divisor}L)) div {divisor}L)"


def time_bucket(timestamp: str, width_micros: int) -> str:
    """Return the index of the fixed-width time bucket that contains ``timestamp``."""
    return floor_div(to_micros(timestamp), width_micros)


def bucket_start(timestamp: str, width_micros: int) -> str:
    """Truncate ``timestamp`` to the start of its :func:`time_bucket`."""
    return (
        f"({timestamp} - pmod({to_micros(timestamp)}, {width_micros}L) * {_ONE_MICRO})"
    )


def day_series(start: str, end: str) -> str:
    """Return an array of dates from ``start`` to ``end`` inclusive; null if a bound is null or they are reversed."""
    return f"CASE WHEN {start} <= {end} THEN sequence({start}, {end}) END"
