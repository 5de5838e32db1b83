"""Per-vehicle trajectory analytics: distances, reporting gaps, position jumps, stops and resampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetlake.functions.geo import (
    distance_between,
    distance_from,
    is_unreachable,
    map_cell,
)
from fleetlake.functions.times import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    floor_div,
    from_micros,
    seconds_between,
    time_bucket,
    to_micros,
)
from fleetlake.models.events import filter_valid_fixes
from fleetlake.models.fact import STORAGE_SORT_ORDER
from fleetlake.models.period_stats import MART_KEY
from fleetlake.models.periods import PERIOD_ID
from fleetlake.operators.frames import with_columns, aggregate_by
from fleetlake.operators.timeline import Timeline, lead_row, lag_row, row_number
from fleetlake.scratch import materialize

POINT_COLUMNS = ("event_at", "latitude", "longitude")

# An interval longer than this between a vehicle's events is a reporting gap.
REPORTING_GAP_SECONDS = 300
# Maximum interval between two fixes at the same position for them to belong to the same stop.
MAX_STOP_GAP_SECONDS = 600

# Slots per vehicle are bounded by the time range, regardless of event volume, so this window cannot skew.
_SLOT_WINDOW_SPEC = "PARTITION BY vehicle_id ORDER BY slot"
# Up to this slot length, the time offset within the slot and the event index can be packed into one 64-bit integer.
_MAX_SLOT_MICROS = 30 * MICROS_PER_MINUTE


def build_track(fact: DataFrame, keys: Sequence[str] = ("vehicle_id",)) -> Timeline:
    """Build an ordered timeline of valid fixes, partitioned by ``keys``."""
    return Timeline.of(
        filter_valid_fixes(fact).select(
            *keys, *STORAGE_SORT_ORDER, "latitude", "longitude"
        ),
        keys,
        STORAGE_SORT_ORDER,
    )


def build_deduplicated_track(fact: DataFrame) -> Timeline:
    """Build each vehicle's timeline of fixes, deduplicated by timestamp, keeping the lowest event index."""
    coordinate_aggs = {
        axis: f"min_by({axis}, event_index)" for axis in ("latitude", "longitude")
    }
    deduplicated = materialize(
        aggregate_by(
            filter_valid_fixes(fact), ["vehicle_id", "event_at"], **coordinate_aggs
        )
    )
    return Timeline.of(deduplicated, ["vehicle_id"], ["event_at"])


def compute_legs(timeline: Timeline) -> DataFrame:
    """Add ``distance_km`` and ``elapsed_seconds`` since the previous fix; both are null for a track's first fix."""
    return with_columns(
        timeline.annotate(before=lag_row(*POINT_COLUMNS)),
        distance_km=distance_from("before"),
        elapsed_seconds=seconds_between("before.event_at", "event_at"),
    )


def compute_travelled_distance(fact: DataFrame) -> DataFrame:
    """Compute the path length and the straight-line distance from first to last fix per vehicle and period."""
    fix_struct = "struct(event_at, event_index, latitude, longitude)"
    period_totals = aggregate_by(
        compute_legs(build_track(fact.filter(f"{PERIOD_ID} IS NOT NULL"), MART_KEY)),
        MART_KEY,
        fixes="count(*)",
        path_km="coalesce(sum(distance_km), 0D)",
        origin=f"min({fix_struct})",
        goal=f"max({fix_struct})",
    )
    return period_totals.selectExpr(
        *MART_KEY,
        "fixes",
        "path_km",
        f"{distance_between('origin', 'goal')} AS straight_km",
    )


def find_position_jumps(fact: DataFrame) -> DataFrame:
    """Return fixes that no road vehicle could have reached from the previous fix in the elapsed time."""
    jumps = compute_legs(build_track(fact)).filter(
        is_unreachable("distance_km", "elapsed_seconds")
    )
    return jumps.select(
        "vehicle_id", *STORAGE_SORT_ORDER, "distance_km", "elapsed_seconds"
    )


def compute_speed_profile(fact: DataFrame, cells_per_degree: int = 64) -> DataFrame:
    """Compute the mean speed per grid cell and hour of day, and its ratio to the cell's all-day mean.

    A leg connects two consecutive fixes with no reporting gap or position jump between them. It is attributed to
    the cell and hour in which it starts.
    """
    legs = with_columns(
        build_deduplicated_track(fact).annotate(after=lead_row(*POINT_COLUMNS)),
        km=distance_from("after"),
        seconds=seconds_between("event_at", "after.event_at"),
        cell_y=map_cell("latitude", cells_per_degree),
        cell_x=map_cell("longitude", cells_per_degree),
        hour_of_day="hour(event_at)",
    )
    keys = ["cell_y", "cell_x", "hour_of_day"]
    hourly_totals = aggregate_by(
        legs.filter(
            f"seconds <= {REPORTING_GAP_SECONDS} AND NOT {is_unreachable('km', 'seconds')}"
        ),
        keys,
        legs="count(*)",
        vehicles="count(DISTINCT vehicle_id)",
        km="sum(km)",
        hours="sum(seconds) / 3600",
    )
    # After aggregation, each cell's window partition has at most 24 rows.
    cell_mean_speed = "(sum(km) OVER (PARTITION BY cell_y, cell_x) / sum(hours) OVER (PARTITION BY cell_y, cell_x))"
    relative_speed = f"try_divide(km / hours, {cell_mean_speed}) AS relative_speed"
    return hourly_totals.selectExpr(
        *keys, "legs", "vehicles", "km / hours AS mean_kmh", relative_speed
    )


def find_reporting_gaps(
    fact: DataFrame, longer_than_seconds: int = REPORTING_GAP_SECONDS
) -> DataFrame:
    """Find reporting gaps between a vehicle's consecutive events, excluding gaps after a deregister event.

    Time slots are no longer than the threshold, so a gap cannot fall within one slot and only the first and last
    event of each slot are needed.
    """
    slots = _get_slot_boundary_events(
        fact, min(longer_than_seconds * MICROS_PER_SECOND, _MAX_SLOT_MICROS)
    )
    with_previous = with_columns(
        slots, before=f"lag(closing) OVER ({_SLOT_WINDOW_SPEC})"
    )
    gaps = with_previous.filter("NOT before.event <=> 'deregister'").selectExpr(
        "vehicle_id",
        "before.event_at AS gap_start",
        "opening.event_at AS gap_end",
        f"{seconds_between('before.event_at', 'opening.event_at')} AS gap_seconds",
        f"before.{PERIOD_ID}",
        "opening.event AS next_event",
    )
    return gaps.filter(f"gap_seconds > {longer_than_seconds}")


def _get_slot_boundary_events(fact: DataFrame, slot_micros: int) -> DataFrame:
    """Return the first (``opening``) and last (``closing``) event per vehicle and time slot.

    Spark uses sort-based aggregation for structs that contain strings. To avoid sorting the whole fact table,
    pre-aggregate with the string columns as grouping keys and the time and index packed into one integer. Only the
    reduced rows are sorted, in the same order that the downstream slot window needs.
    """
    unsigned_index = f"coalesce(event_index + {1 << 31}L, 0)"
    sort_key = f"shiftleft(pmod({to_micros('event_at')}, {slot_micros}), 32) + {unsigned_index}"
    pre_aggregated = aggregate_by(
        with_columns(fact, slot=time_bucket("event_at", slot_micros), place=sort_key),
        ["vehicle_id", "slot", "event", PERIOD_ID],
        opening="struct(min(place) AS place, min(event_at) AS event_at, event)",
        closing=f"struct(max(place) AS place, max(event_at) AS event_at, event, {PERIOD_ID})",
    )
    boundary_aggs = {"opening": "min(opening)", "closing": "max(closing)"}
    return aggregate_by(
        pre_aggregated.repartition("vehicle_id"),
        ["vehicle_id", "slot"],
        **boundary_aggs,
    )


def detect_stops(
    fact: DataFrame, min_seconds: int = 180, max_gap_seconds: int = MAX_STOP_GAP_SECONDS
) -> DataFrame:
    """Return the location and duration of each stop: an uninterrupted run of fixes at exactly the same position.

    Only the first and last fix of each run are kept, and these are then paired.
    """

    def is_same_stop(neighbour: str) -> str:
        within_max_gap = f"abs({seconds_between(f'{neighbour}.event_at', 'event_at')}) <= {max_gap_seconds}"
        same_position = (
            f"{neighbour}.latitude = latitude AND {neighbour}.longitude = longitude"
        )
        return f"coalesce({same_position} AND {within_max_gap}, false)"

    with_neighbours = build_track(fact).annotate(
        before=lag_row(*POINT_COLUMNS),
        after=lead_row(*POINT_COLUMNS),
        place=row_number(),
    )
    boundaries = materialize(
        with_columns(
            with_neighbours,
            continues=is_same_stop("before"),
            goes_on=is_same_stop("after"),
        )
        .filter("continues != goes_on")
        .select("vehicle_id", "place", *POINT_COLUMNS, "goes_on")
    )
    paired = Timeline.of(boundaries, ["vehicle_id"], ["place"]).annotate(
        last_fix=lead_row("event_at", "place")
    )
    stops = paired.filter("goes_on").selectExpr(
        "vehicle_id",
        "event_at AS started_at",
        "last_fix.event_at AS ended_at",
        "latitude",
        "longitude",
        "last_fix.place - place + 1 AS fixes",
        f"{seconds_between('event_at', 'last_fix.event_at')} AS duration_seconds",
    )
    return stops.filter(f"duration_seconds >= {min_seconds}")


def resample(
    fact: DataFrame, max_gap_seconds: int = REPORTING_GAP_SECONDS
) -> DataFrame:
    """Resample to one position per vehicle and minute, interpolating between fixes up to ``max_gap_seconds`` apart.

    Each minute boundary lies between the last fix of an earlier minute and the first fix of the same or a later one.
    """
    with_previous = with_columns(
        _get_minute_boundary_fixes(fact),
        before=f"lag(closing) OVER ({_SLOT_WINDOW_SPEC})",
    )
    covered_minutes = f"""CASE
        WHEN opening.micros - before.micros <= {max_gap_seconds * MICROS_PER_SECOND}
        THEN sequence({floor_div("before.micros", MICROS_PER_MINUTE)} + 1, slot)
        WHEN opening.micros = slot * {MICROS_PER_MINUTE} THEN array(slot)
    END"""
    minutes = with_columns(
        with_previous.selectExpr("*", f"explode({covered_minutes}) AS minute"),
        micros=f"minute * {MICROS_PER_MINUTE}",
    )

    def interpolate(axis: str) -> str:
        fraction = "(micros - before.micros) / (opening.micros - before.micros)"
        interpolated = f"before.{axis} + (opening.{axis} - before.{axis}) * {fraction}"
        return f"IF(micros = opening.micros, opening.{axis}, {interpolated}) AS {axis}"

    return minutes.selectExpr(
        "vehicle_id",
        f"{from_micros('micros')} AS minute_at",
        interpolate("latitude"),
        interpolate("longitude"),
        "micros != opening.micros AS interpolated",
    )


def _get_minute_boundary_fixes(fact: DataFrame) -> DataFrame:
    """Return the ``opening`` and ``closing`` fix per vehicle and minute, breaking ties by lowest event index."""
    fixes = with_columns(
        filter_valid_fixes(fact),
        micros=to_micros("event_at"),
        slot=time_bucket("event_at", MICROS_PER_MINUTE),
    )
    # Packing time and index into one integer sort key, rather than a struct, avoids sort-based aggregation.
    time_key = f"shiftleft(pmod(micros, {MICROS_PER_MINUTE}), 32)"

    def select_fix_by(sort_key: str) -> str:
        fields = (
            f"min_by({name}, {sort_key}) AS {name}"
            for name in ("micros", "latitude", "longitude")
        )
        return f"struct({', '.join(fields)})"

    return aggregate_by(
        fixes,
        ["vehicle_id", "slot"],
        opening=select_fix_by(f"event_index + {time_key}"),
        closing=select_fix_by(f"event_index - {time_key}"),
    )
