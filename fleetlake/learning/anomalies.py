"""Anomaly scoring and ranking of vehicle-days within each organization."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetlake.analytics.tracks import REPORTING_GAP_SECONDS, MAX_STOP_GAP_SECONDS
from fleetlake.functions.geo import distance_from, is_unreachable, is_valid_position
from fleetlake.functions.times import seconds_between
from fleetlake.models.events import IS_UPDATE
from fleetlake.models.fact import STORAGE_SORT_ORDER
from fleetlake.operators.frames import (
    with_columns,
    null_safe_join,
    materialize_lookup,
    aggregate_by,
)
from fleetlake.operators.timeline import Timeline, max_before, lag_row, row_number
from fleetlake.scratch import materialize

VEHICLE_DAY_KEY = ("organization_id", "vehicle_id", "event_date")
MEASURES = ("distance_km", "stopped_minutes", "gaps", "jumps")

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Lower bound on the scale: in a low-variance fleet, a z-score of 1 still requires a change of about a third.
_MIN_DEVIATION = 0.3


def compute_daily_features(fact: DataFrame) -> DataFrame:
    """Compute distance (excluding jumps), stopped time, and reporting gap and position jump counts per vehicle-day."""
    is_fix = f"{IS_UPDATE} AND {is_valid_position()}"
    events = fact.select(
        *VEHICLE_DAY_KEY, *STORAGE_SORT_ORDER, "event", "latitude", "longitude"
    )
    with_previous = Timeline.of(
        events, ["vehicle_id", "event_date"], STORAGE_SORT_ORDER
    ).annotate(
        before=lag_row("event_at", "event"),
        fix_before=max_before(
            f"IF({is_fix}, struct(event_at, event_index, latitude, longitude), NULL)"
        ),
    )
    legs = with_columns(
        with_previous,
        km=f"IF({is_fix}, {distance_from('fix_before')}, NULL)",
        seconds=seconds_between("fix_before.event_at", "event_at"),
    )
    gap_seconds = seconds_between("before.event_at", "event_at")
    is_gap = (
        f"{gap_seconds} > {REPORTING_GAP_SECONDS} AND NOT before.event <=> 'deregister'"
    )
    daily_features = aggregate_by(
        legs,
        ["vehicle_id", "event_date"],
        organization_id="min_by(organization_id, IF(organization_id IS NULL, NULL, struct(event_at, event_index)))",
        distance_km=f"sum(IF(NOT {is_unreachable('km', 'seconds')}, km, 0D))",
        stopped_minutes=f"sum(IF(km = 0 AND seconds <= {MAX_STOP_GAP_SECONDS}, seconds, 0D)) / 60",
        gaps=f"count_if({is_gap})",
        jumps=f"count_if({is_unreachable('km', 'seconds')})",
    )
    return daily_features.select(*VEHICLE_DAY_KEY, *MEASURES)


def score_vehicle_days(fact: DataFrame) -> DataFrame:
    """Return each vehicle-day's measures, anomaly ``score``, top contributing measure and fleet rank (``place``).

    A vehicle-day is assigned to the first non-null organization reported that day. Each measure is log-transformed
    and converted to a robust z-score using the organization's median and interquartile range, so outliers cannot
    mask themselves by shifting the baseline. Distance is two-sided; the other measures count only when high. The
    score is the Euclidean norm of these z-scores: values of about 3 or more are worth investigating.
    """
    daily_features = materialize(compute_daily_features(fact))
    quartiles = {
        f"usual_{measure}": f"approx_percentile(log1p({measure}), array(0.25, 0.5, 0.75))"
        for measure in MEASURES
    }
    baselines = materialize_lookup(
        aggregate_by(daily_features, ["organization_id"], **quartiles)
    )
    with_baselines = null_safe_join(daily_features, baselines, ["organization_id"])

    def deviation(measure: str) -> str:
        scale = f"greatest((usual_{measure}[2] - usual_{measure}[0]) / {_NORMAL_IQR}D, {_MIN_DEVIATION}D)"
        z_score = f"(log1p({measure}) - usual_{measure}[1]) / {scale}"
        return (
            f"abs({z_score})"
            if measure == "distance_km"
            else f"greatest({z_score}, 0D)"
        )

    contributions = ", ".join(
        f"struct({deviation(measure)} AS deviation, '{measure}' AS name)"
        for measure in MEASURES
    )
    scored = with_columns(
        with_baselines,
        score=f"sqrt({' + '.join(f'pow({deviation(measure)}, 2)' for measure in MEASURES)})",
        main_reason=f"IF(score > 0, greatest({contributions}).name, NULL)",
    )
    with_sort_key = materialize(
        scored.selectExpr(
            *daily_features.columns, "score", "main_reason", "-score AS ordinariness"
        )
    )
    ranking = Timeline.of(
        with_sort_key, ["organization_id"], ["ordinariness", "vehicle_id", "event_date"]
    )
    return ranking.annotate(place=row_number()).drop("ordinariness")
