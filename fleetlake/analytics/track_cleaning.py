"""Outlier filtering and simplification of daily tracks. Both are sequential, so they run in NumPy on sorted slices."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from itertools import cycle

from pyspark.sql import DataFrame

from fleetlake.analytics import kernels
from fleetlake.analytics.tracks import build_track
from fleetlake.functions.geo import (
    KM_PER_DEGREE,
    POSITION_SLACK_KM,
    SECONDS_PER_KM_AT_TOP_SPEED,
)
from fleetlake.functions.times import micros_between
from fleetlake.models.events import filter_valid_fixes
from fleetlake.models.fact import STORAGE_SORT_ORDER
from fleetlake.operators.frames import (
    broadcast_if_small,
    with_columns,
    materialize_lookup,
    aggregate_by,
)
from fleetlake.operators.timeline import SLICE, IS_SLICE_START, Timeline, row_number
from fleetlake.scratch import materialize
from fleetlake.session import MIN_SLICE_ROWS

DAILY_TRACK_KEY = ("vehicle_id", "event_date")

_SLICE_KEY = [*DAILY_TRACK_KEY, SLICE]
_MICROS_OF_DAY = micros_between("CAST(event_date AS TIMESTAMP_NTZ)", "event_at")
_POINT_EXPR = f"array(double({_MICROS_OF_DAY}), latitude, longitude)"
_SPEED_CONSTRAINT = kernels.SpeedConstraint(
    KM_PER_DEGREE, POSITION_SLACK_KM, SECONDS_PER_KM_AT_TOP_SPEED
)
_FILTER_RESULT_SCHEMA = (
    f"vehicle_id string, event_date date, {SLICE} int, anchor array<double>, "
    "fixes bigint, accepted bigint, clean_km double, exit array<double>"
)
_FIX_COLUMNS = ("vehicle_id", *STORAGE_SORT_ORDER, "latitude", "longitude")
_VERTEX_EXPR = "struct(place, longitude AS x, latitude AS y)"
_SEGMENT_KEY = [*DAILY_TRACK_KEY, "head"]


def filter_outliers(fact: DataFrame) -> DataFrame:
    """Compute each daily track's fix counts and distance, rejecting fixes unreachable from the last accepted one.

    Slices of a very large track are filtered in parallel, each assuming that the preceding fix was accepted. Slices
    where that assumption fails are reprocessed with a corrected anchor until convergence, so the result is exact.
    """
    timeline = build_track(fact, DAILY_TRACK_KEY)
    slice_stats = (
        _filter_until_converged(timeline)
        if timeline.hot_slices
        else _walk(timeline, _POINT_EXPR)
    )
    return aggregate_by(
        slice_stats,
        DAILY_TRACK_KEY,
        fixes="sum(fixes)",
        accepted="sum(accepted)",
        clean_km="sum(clean_km)",
    )


def _walk(timeline: Timeline, anchor: str) -> DataFrame:
    """Return one row of speed-filter results per slice, starting from ``anchor`` evaluated on its first row."""
    sorted_points = timeline.in_order().selectExpr(
        *_SLICE_KEY,
        f"IF({IS_SLICE_START}, {anchor}, NULL) AS anchor",
        f"{_MICROS_OF_DAY} AS micros",
        "latitude",
        "longitude",
    )
    return sorted_points.mapInArrow(
        partial(kernels.walk_slices, reach=_SPEED_CONSTRAINT), _FILTER_RESULT_SCHEMA
    )


def _filter_until_converged(timeline: Timeline) -> DataFrame:
    hot_rows = materialize(timeline.hot_rows())

    def filter_from_anchors(candidate_anchors: DataFrame) -> DataFrame:
        anchor_lookup = broadcast_if_small(
            candidate_anchors.select(*_SLICE_KEY, "guess"), timeline.hot_slices
        )
        return _walk(
            timeline.enrich(lambda _: hot_rows.join(anchor_lookup, _SLICE_KEY)),
            f"coalesce(guess, {_POINT_EXPR})",
        )

    track_window = f"PARTITION BY {', '.join(DAILY_TRACK_KEY)} ORDER BY {SLICE}"
    last_fixes = aggregate_by(
        hot_rows,
        _SLICE_KEY,
        exit=f"max_by({_POINT_EXPR}, struct(event_at, event_index))",
    )
    slice_stats = materialize(
        filter_from_anchors(
            with_columns(last_fixes, guess=f"lag(exit) OVER ({track_window})")
        )
    )

    # Forward-fill the anchor across slices with no accepted fixes, so one correction propagates past all of them.
    preceding_window = (
        f"{track_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    expected_anchor = (
        f"last(IF(accepted > 0, exit, NULL), true) OVER ({preceding_window})"
    )
    # If a device alternates between two positions, a wrong anchor carries over to the next slice, and corrections would
    # advance one slice per pass. So every third pass restarts all unconverged slices from the last confirmed position.
    confirmed_anchor = (
        f"first(IF(guess != anchor, guess, NULL), true) OVER ({track_window})"
    )
    for restart_from_confirmed in cycle((False, True, False)):
        with_expected_anchor = with_columns(slice_stats, guess=expected_anchor)
        stale_slices = with_expected_anchor.filter("guess != anchor")
        if stale_slices.isEmpty():
            break
        if restart_from_confirmed:
            unconverged_slices = with_columns(
                with_expected_anchor, confirmed=confirmed_anchor
            ).filter("confirmed IS NOT NULL")
            stale_slices = with_columns(
                unconverged_slices, guess="array(guess[0], confirmed[1], confirmed[2])"
            )
        slice_stats = materialize(
            slice_stats.join(stale_slices, _SLICE_KEY, "left_anti").unionByName(
                filter_from_anchors(stale_slices)
            )
        )
    return _walk(
        timeline.enrich(lambda df: df.filter(f"{SLICE} = 0")), _POINT_EXPR
    ).unionByName(slice_stats)


def simplify_tracks(fact: DataFrame, tolerance_degrees: float = 0.002) -> DataFrame:
    """Simplify each daily track with Douglas-Peucker. Every dropped fix is within tolerance of the simplified line.

    For tracks too long for one task, the initial splits run as Spark aggregations. They select the same fixes as a
    single task would, so the result does not depend on input or cluster size.
    """
    max_fixes = MIN_SLICE_ROWS.of(fact.sparkSession)
    points = filter_valid_fixes(fact).select(*_FIX_COLUMNS, "event_date")
    long_tracks = materialize(
        points.groupBy(*DAILY_TRACK_KEY)
        .count()
        .filter(f"count > {max_fixes}")
        .drop("count")
    )
    if not (num_long_tracks := long_tracks.count()):
        return _simplify_lines(points, DAILY_TRACK_KEY, tolerance_degrees)
    short_track_points, long_track_points = (
        points.join(
            broadcast_if_small(long_tracks, num_long_tracks), list(DAILY_TRACK_KEY), how
        )
        for how in ("left_anti", "left_semi")
    )
    segments = _simplify_lines(
        _split_long_tracks(long_track_points, max_fixes, tolerance_degrees),
        _SEGMENT_KEY,
        tolerance_degrees,
    )
    return _simplify_lines(
        short_track_points, DAILY_TRACK_KEY, tolerance_degrees
    ).union(segments.distinct())


def _simplify_lines(
    points: DataFrame, line: Sequence[str], tolerance: float
) -> DataFrame:
    """Simplify each polyline, identified by the key columns in ``line``, within a single task."""
    is_first = f"row_number() OVER (PARTITION BY {', '.join(line)} ORDER BY {', '.join(STORAGE_SORT_ORDER)}) = 1"
    sorted_points = (
        with_columns(points, is_first=is_first)
        .sortWithinPartitions(*line, *STORAGE_SORT_ORDER)
        .select(*_FIX_COLUMNS, "is_first")
    )
    return sorted_points.mapInArrow(
        partial(kernels.simplify_lines, tolerance=tolerance), sorted_points.schema
    ).select(*_FIX_COLUMNS)


def _split_long_tracks(
    points: DataFrame, max_fixes: int, tolerance: float
) -> DataFrame:
    """Split tracks at Douglas-Peucker vertices into ``head``-to-``tail`` segments of at most ``max_fixes`` fixes.

    A split point belongs to both adjacent segments. Segments already within tolerance keep only their endpoints.
    """
    numbered_points = materialize(
        Timeline.of(points, DAILY_TRACK_KEY, STORAGE_SORT_ORDER).annotate(
            place=row_number()
        )
    )
    endpoints = aggregate_by(
        numbered_points,
        DAILY_TRACK_KEY,
        head=f"min({_VERTEX_EXPR})",
        tail=f"max({_VERTEX_EXPR})",
    )
    pending_points = numbered_points.join(
        materialize_lookup(endpoints), list(DAILY_TRACK_KEY)
    )

    dx = "(tail.x - head.x)"
    dy = "(tail.y - head.y)"
    px = "(longitude - head.x)"
    py = "(latitude - head.y)"
    projection = f"least(greatest(try_divide({px} * {dx} + {py} * {dy}, {dx} * {dx} + {dy} * {dy}), 0D), 1D)"
    split_priority = "struct(error, -abs(2 * place - head.place - tail.place), -place)"
    subsegments_expr = """filter(
        array(struct(head, cut AS tail), struct(cut AS head, tail)),
        half -> place BETWEEN half.head.place AND half.tail.place)"""
    completed_segments = []
    while True:
        residuals = with_columns(
            with_columns(pending_points, along=projection),
            ex=f"{px} - along * {dx}",
            ey=f"{py} - along * {dy}",
        )
        segment_stats = aggregate_by(
            with_columns(residuals, error="ex * ex + ey * ey"),
            _SEGMENT_KEY,
            is_straight=f"max(error) <= {tolerance * tolerance!r}D",
            is_short=f"count(*) <= {max_fixes}",
            cut=f"max_by({_VERTEX_EXPR}, {split_priority})",
        )
        segment_stats = materialize_lookup(segment_stats)
        points_with_stats = pending_points.join(segment_stats, _SEGMENT_KEY)
        completed_segments.append(
            points_with_stats.filter(
                "IF(is_straight, place IN (head.place, tail.place), is_short)"
            )
        )
        if segment_stats.filter("NOT (is_straight OR is_short)").isEmpty():
            return reduce(DataFrame.unionByName, completed_segments)
        to_split = points_with_stats.filter("NOT (is_straight OR is_short)")
        pending_points = materialize(
            to_split.selectExpr(*numbered_points.columns, f"inline({subsegments_expr})")
        )
