"""Spark SQL expressions that extract metadata from source file names.

Files are named ``YYYY-MM-DD-H-M-S-events.json`` after the time at which they were closed, using a clock that is
behind UTC.
"""

from __future__ import annotations

from fleetlake.functions.times import parse_date

FILE_CLOCK_LAG_HOURS = 3


def is_json(name: str) -> str:
    """Check for the ``.json`` extension required for ingestion. The match is case-sensitive."""
    return f"endswith({name}, '.json')"


def file_date(name: str) -> str:
    """Parse the file name's date prefix; null if it is missing or invalid."""
    return parse_date(f"left({name}, 10)")


def file_closed_at(name: str) -> str:
    """Return the UTC timestamp at which the file was closed; null unless the whole name matches the pattern."""
    pattern = r"^\d{4}-\d\d-\d\d-(?:[01]?\d|2[0-3])-[0-5]?\d-[0-5]?\d-events\.json\z"
    hour, minute, second = (
        f"int(split_part({name}, '-', {part}))" for part in (4, 5, 6)
    )
    since_midnight = (
        f"make_dt_interval(0, {hour} + {FILE_CLOCK_LAG_HOURS}, {minute}, {second})"
    )
    return f"CASE WHEN {name} RLIKE r'{pattern}' THEN CAST({file_date(name)} AS TIMESTAMP_NTZ) + {since_midnight} END"
