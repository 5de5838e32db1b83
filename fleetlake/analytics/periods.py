"""Analytics for the operating-period calendar and for activity within and between periods."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetlake.functions.geo import is_finite
from fleetlake.functions.picks import latest
from fleetlake.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    micros_between,
    seconds_between,
)
from fleetlake.models import lifecycle
from fleetlake.models.events import IS_REGISTER, filter_valid_fixes, filter_updates
from fleetlake.models.period_stats import MART_KEY
from fleetlake.models.periods import PERIOD_ID, assign_period, build_period_calendar
from fleetlake.operators.frames import with_columns, aggregate_by
from fleetlake.operators.intervals import IntervalIndex
from fleetlake.operators.timeline import (
    Timeline,
    max_before,
    partition_aggregate,
    row_number,
    running_max,
)
from fleetlake.scratch import materialize


def find_overlapping_periods(periods: DataFrame, fact: DataFrame) -> DataFrame:
    """Return pairs of overlapping periods with the number of fact rows that fall within both."""
    other_periods = periods.selectExpr(
        f"{PERIOD_ID} AS period_b", "started_at AS b_start", "ended_at AS b_end"
    )
    calendar = build_period_calendar(periods)
    pairs = materialize(
        calendar.join_spans(other_periods, "b_start", "b_end")
        .filter(f"{PERIOD_ID} < period_b")
        .selectExpr(
            f"{PERIOD_ID} AS period_a",
            "period_b",
            "greatest(started_at, b_start) AS overlap_start",
            "least(ended_at, b_end) AS overlap_end",
        )
    )
    # Count each row once, grouped by the intersection of all its periods. An overlap contains a group's rows if it
    # contains that intersection.
    intersection_expr = "IF(count(*) > 1, struct(max(started_at) AS since, min(ended_at) AS until), NULL)"
    labelled_events = calendar.label_points(
        fact.select("event_at"), "event_at", "shared", intersection_expr
    )
    intersection_counts = aggregate_by(
        labelled_events.select("shared.*").filter("since IS NOT NULL"),
        ["since", "until"],
        events="count(*)",
    )
    matches = IntervalIndex.of(pairs, "overlap_start", "overlap_end").join_points(
        intersection_counts, "since"
    )
    pair_counts = aggregate_by(
        matches.filter("until <= overlap_end"),
        ["period_a", "period_b"],
        ambiguous_events="sum(events)",
    )
    return pairs.join(pair_counts, ["period_a", "period_b"], "left").fillna(
        0, ["ambiguous_events"]
    )


def build_vehicle_period_bridge(fact: DataFrame, periods: DataFrame) -> DataFrame:
    """Build the many-to-many vehicle-period bridge table. An event counts towards every period that contains it."""
    events = build_period_calendar(periods).label_points(
        fact.select("vehicle_id", "event_at"),
        "event_at",
        "period_ids",
        f"collect_list({PERIOD_ID})",
    )
    matches = events.selectExpr(
        "vehicle_id",
        "event_at",
        "size(period_ids) > 1 AS is_shared",
        f"explode(period_ids) AS {PERIOD_ID}",
    )
    return aggregate_by(
        matches,
        MART_KEY,
        event_count="count(*)",
        shared_events="count_if(is_shared)",
        first_at="min(event_at)",
        last_at="max(event_at)",
    )


def assign_period_by_registration(fact: DataFrame, periods: DataFrame) -> DataFrame:
    """Label each fact row with its vehicle's latest registration as of the event time, and that registration's period."""
    events = fact.selectExpr(
        "vehicle_id",
        "event",
        "event_at",
        "event_index",
        f"NOT {IS_REGISTER} AS after_registers",
    )
    with_registration = Timeline.of(
        events, ["vehicle_id"], ["event_at", "after_registers", "event_index"]
    ).annotate(registered_at=running_max(lifecycle.REGISTER_TIME))
    event_registrations = with_registration.select(
        "vehicle_id", "event_at", "event_index", "registered_at"
    )
    return assign_period(event_registrations, periods, time="registered_at")


def compute_utilization(fact: DataFrame, periods: DataFrame) -> DataFrame:
    """Compute the closed-shift time within each period and the mean number of vehicles on shift."""
    nonempty_periods = periods.filter("started_at < ended_at").select(
        PERIOD_ID, "started_at", "ended_at"
    )
    shifts = lifecycle.build_shifts(
        fact.filter("event IN ('register', 'deregister')")
    ).selectExpr("vehicle_id", "started_at AS shift_start", "ended_at AS shift_end")
    # Shifts last hours, so most fall into a single one-day bucket.
    calendar = IntervalIndex.of(
        nonempty_periods, "started_at", "ended_at", MICROS_PER_DAY
    )
    period_shifts = calendar.join_spans(shifts, "shift_start", "shift_end")
    overlap_micros = micros_between(
        "greatest(started_at, shift_start)", "least(ended_at, shift_end)"
    )
    by_vehicle = aggregate_by(
        period_shifts, MART_KEY, micros=f"sum({overlap_micros})"
    ).filter("micros > 0")
    total_seconds = f"sum(double(micros)) / {MICROS_PER_SECOND}"
    by_period = aggregate_by(
        by_vehicle, [PERIOD_ID], vehicles="count(*)", vehicle_seconds=total_seconds
    )
    mean_fleet_size = f"least(vehicle_seconds / {seconds_between('started_at', 'ended_at')}, vehicles)"
    utilization = nonempty_periods.join(by_period, PERIOD_ID, "left").fillna(
        0, ["vehicles", "vehicle_seconds"]
    )
    return utilization.selectExpr(
        PERIOD_ID, "vehicles", "vehicle_seconds", f"{mean_fleet_size} AS mean_fleet"
    )


def find_off_period_activity(periods: DataFrame, fact: DataFrame) -> DataFrame:
    """Find gaps between periods and count the updates strictly inside them, which are excluded from the mart."""
    valid_periods = periods.filter("started_at <= ended_at").selectExpr(
        "started_at", "ended_at", "'all' AS calendar"
    )
    with_gap_start = Timeline.of(
        valid_periods, ["calendar"], ["started_at", "ended_at"]
    ).annotate(gap_start=max_before("ended_at"))
    gaps = materialize(
        with_gap_start.filter("gap_start < started_at").selectExpr(
            "gap_start", "started_at AS gap_end"
        )
    )
    gap_updates = (
        IntervalIndex.of(gaps, "gap_start", "gap_end")
        .join_points(filter_updates(fact).select("vehicle_id", "event_at"), "event_at")
        .filter("gap_start < event_at AND event_at < gap_end")
    )
    activity = aggregate_by(
        gap_updates,
        ["gap_start"],
        updates="count(*)",
        vehicles="count(DISTINCT vehicle_id)",
    )
    return gaps.join(activity, "gap_start", "left").fillna(0, ["updates", "vehicles"])


def get_period_end_positions(
    fact: DataFrame, periods: DataFrame, max_age_seconds: int = 900
) -> DataFrame:
    """Return each vehicle's latest fix in the ``max_age_seconds`` leading up to the end of each period."""
    lookback_windows = periods.selectExpr(
        PERIOD_ID, f"ended_at - INTERVAL {max_age_seconds} SECONDS AS since", "ended_at"
    )
    recent_fixes = IntervalIndex.of(lookback_windows, "since", "ended_at").join_points(
        filter_valid_fixes(fact).drop(PERIOD_ID), "event_at"
    )
    latest_fixes = aggregate_by(
        recent_fixes,
        [*MART_KEY, "ended_at"],
        fix=latest("event_index", "latitude", "longitude"),
    )
    return latest_fixes.selectExpr(
        PERIOD_ID,
        "vehicle_id",
        "fix.event_at AS fix_at",
        "fix.latitude",
        "fix.longitude",
        f"{seconds_between('fix.event_at', 'ended_at')} AS age_seconds",
    )


def summarize_fleet(mart: DataFrame, periods: DataFrame) -> DataFrame:
    """Aggregate the mart by period, including periods missing from ``periods``.

    The median is exact. It is computed from ranked rows, so a period's distances are never collected in memory.
    """
    distances = mart.selectExpr(
        PERIOD_ID,
        "vehicle_id",
        f"IF({is_finite('distance_km')}, distance_km, NULL) AS km",
    )
    ranked = Timeline.of(distances, [PERIOD_ID], ["km", "vehicle_id"]).annotate(
        place=row_number(),
        unmeasured=partition_aggregate("sum", "int(km IS NULL)"),
        members=partition_aggregate("sum", "1"),
    )
    # Null distances sort first, so the median lies halfway between the first non-null row and the last row.
    is_median_row = "abs(2 * place - (unmeasured + 1 + members)) <= 1"
    summary = aggregate_by(
        ranked,
        [PERIOD_ID],
        vehicles="count(*)",
        measured="count(km)",
        total_km="sum(km)",
        mean_km="avg(km)",
        median_km=f"avg(IF({is_median_row}, km, NULL))",
        max_km="max(km)",
    )
    return (
        periods.select(PERIOD_ID, "started_at")
        .join(summary, PERIOD_ID, "full")
        .fillna(0, ["vehicles", "measured"])
    )


def get_top_vehicles(mart: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` vehicles by distance in each period, with their share of the period's total distance."""
    distances = mart.filter(is_finite("distance_km")).select(*MART_KEY, "distance_km")
    # Spark applies the row_number limit in each task before the shuffle, so even a large period shuffles few rows.
    rank_expr = f"row_number() OVER (PARTITION BY {PERIOD_ID} ORDER BY distance_km DESC, vehicle_id)"
    top_vehicles = with_columns(distances, place=rank_expr).filter(f"place <= {top_n}")
    totals = aggregate_by(distances, [PERIOD_ID], total_km="sum(distance_km)")
    return top_vehicles.join(totals, PERIOD_ID).selectExpr(
        PERIOD_ID,
        "place",
        "vehicle_id",
        "distance_km",
        "try_divide(distance_km, total_km) AS share",
    )
