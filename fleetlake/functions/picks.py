"""Spark SQL aggregate expressions that select one row per group.

Unlike a ranking window, they are partially aggregated before the shuffle, so each task shuffles one row per group
regardless of group size. Each returns a struct of ``event_at`` and the given columns, or null if no row qualifies.
Timestamp ties are broken by those columns in order, ascending with nulls first.
"""

from __future__ import annotations

from fleetlake.functions.times import to_micros


def earliest(*columns: str, where: str = "true") -> str:
    return f"min(IF({where}, struct(event_at, {', '.join(columns)}), NULL))"


def latest(*columns: str, where: str = "true") -> str:
    return f"min(IF({where}, struct(-{to_micros('event_at')} AS age, event_at, {', '.join(columns)}), NULL))"


def position_columns(struct_column: str, time_alias: str, prefix: str) -> list[str]:
    """Flatten a selected row's struct into its timestamp, ``<prefix>_latitude`` and ``<prefix>_longitude``."""
    return [
        f"{struct_column}.event_at AS {time_alias}",
        f"{struct_column}.latitude AS {prefix}_latitude",
        f"{struct_column}.longitude AS {prefix}_longitude",
    ]
