"""Vehicle encounter detection using a spatiotemporal distance join.

Fixes are bucketed by time and by an Earth-centred 3D grid, which has no discontinuity at the poles or the antimeridian.
A vehicle's fixes in each cell are split chronologically into segments of bounded size (the ``stay`` column). Segments
of different vehicles are paired by bounding box. If two boxes are entirely within range, every pair of fixes matches
and the count is the product of the segment sizes; only the remaining pairs are compared fix by fix. Hot cells are
salted to spread them across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetlake.functions.geo import EARTH_RADIUS_KM, distance
from fleetlake.functions.times import MICROS_PER_SECOND, from_micros, to_micros
from fleetlake.models.events import filter_valid_fixes
from fleetlake.operators.frames import with_columns, materialize_lookup, aggregate_by
from fleetlake.operators.timeline import Timeline, row_number
from fleetlake.scratch import materialize

MAX_FIXES_PER_SEGMENT = 64
SEGMENTS_PER_SALT_BUCKET = 64

_AXES = "txyz"
_CELL_COLUMNS = [f"cell_{axis}" for axis in _AXES]
_SEGMENT_KEY = [*_CELL_COLUMNS, "vehicle", "stay"]
_FIX_COLUMNS = ["micros", "latitude", "longitude"]
_SEARCH_RADII_PER_CELL = 4
# The maximum per-axis distance between matching fixes, and the distance within which a match is guaranteed. Both are
# in cell units and include a margin for rounding error.
_SEARCH_RADIUS = f"{1 / _SEARCH_RADII_PER_CELL + 1e-6!r}D"
_GUARANTEED_MATCH_RADIUS = f"{0.99 / _SEARCH_RADII_PER_CELL!r}D"


def find_encounters(
    fact: DataFrame, within_km: float = 0.1, within_seconds: int = 30
) -> DataFrame:
    """Return vehicle pairs with fixes within both the distance and time thresholds, and their match counts."""
    within_micros = within_seconds * MICROS_PER_SECOND
    fixes = with_columns(
        filter_valid_fixes(fact), vehicle="vehicle_id", micros=to_micros("event_at")
    ).select("vehicle", *_FIX_COLUMNS)
    gridded_fixes = _assign_grid_cells(
        fixes,
        _SEARCH_RADII_PER_CELL * within_km,
        _SEARCH_RADII_PER_CELL * within_micros,
    )
    numbered_fixes = Timeline.of(
        gridded_fixes, [*_CELL_COLUMNS, "vehicle"], _FIX_COLUMNS
    ).annotate(place=row_number())
    points = materialize(
        with_columns(
            numbered_fixes, stay=f"(place - 1) div {MAX_FIXES_PER_SEGMENT}"
        ).drop("place")
    )
    pairs = materialize(_find_nearby_segment_pairs(points, within_micros))

    def lower_vehicle_expr(name: str) -> str:
        return f"IF(vehicle_one < vehicle_other, {name}_one, {name}_other)"

    vehicle_exprs = (
        "least(vehicle_one, vehicle_other)",
        "greatest(vehicle_one, vehicle_other)",
    )
    guaranteed_matches = pairs.filter("is_sure").selectExpr(
        *vehicle_exprs,
        "size_one * size_other",
        lower_vehicle_expr("min_micros"),
        lower_vehicle_expr("max_micros"),
    )
    candidates = pairs.filter("NOT is_sure")
    for side in ("one", "other"):
        candidates = candidates.join(
            _add_column_suffix(points.select(*_SEGMENT_KEY, *_FIX_COLUMNS), side),
            [f"{name}_{side}" for name in _SEGMENT_KEY],
        )
    distance_expr = distance(
        "latitude_one", "longitude_one", "latitude_other", "longitude_other"
    )
    verified_matches = candidates.filter(
        f"abs(micros_one - micros_other) <= {within_micros} AND {distance_expr} <= {within_km!r}D"
    )
    encounters = guaranteed_matches.union(
        verified_matches.selectExpr(
            *vehicle_exprs,
            "1L",
            lower_vehicle_expr("micros"),
            lower_vehicle_expr("micros"),
        )
    )
    return aggregate_by(
        encounters.toDF("vehicle_a", "vehicle_b", "meetings", "since", "until"),
        ["vehicle_a", "vehicle_b"],
        meetings="sum(meetings)",
        first_at=from_micros("min(since)"),
        last_at=from_micros("max(until)"),
    )


def _add_column_suffix(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(*(f"{name}_{suffix}" for name in df.columns))


def _assign_grid_cells(
    points: DataFrame, cell_size_km: float, cell_size_micros: int
) -> DataFrame:
    """Add t/x/y/z coordinates in cell units and their cell indices. Chord length is a lower bound on arc length."""
    radius = f"{EARTH_RADIUS_KM / cell_size_km!r}D"
    projected_points = with_columns(
        points,
        t=f"micros / {cell_size_micros}D",
        x=f"{radius} * cos(radians(latitude)) * cos(radians(longitude))",
        y=f"{radius} * cos(radians(latitude)) * sin(radians(longitude))",
        z=f"{radius} * sin(radians(latitude))",
    )
    return with_columns(
        projected_points, **{f"cell_{axis}": f"floor({axis})" for axis in _AXES}
    )


def _find_nearby_segment_pairs(points: DataFrame, within_micros: int) -> DataFrame:
    """Return unique segment pairs (``one``, ``other``) from different vehicles with bounding boxes within range.

    ``is_sure`` marks pairs where even the farthest corners of the two boxes are within range.
    """
    bbox_aggs = {
        f"{bound}_{axis}": f"{bound}({axis})"
        for axis in (*_AXES, "micros")
        for bound in ("min", "max")
    }
    segments = materialize(
        aggregate_by(points, _SEGMENT_KEY, size="count(*)", **bbox_aggs)
    )
    probes = _add_column_suffix(segments, "one")
    for axis in _AXES:
        cell_range = f"sequence(floor(min_{axis}_one - {_SEARCH_RADIUS}), floor(max_{axis}_one + {_SEARCH_RADIUS}))"
        probes = probes.selectExpr("*", f"explode({cell_range}) AS cell_{axis}_other")

    # To avoid duplicate pairs, probe only from the lower cell or, within a cell, from the lower vehicle ID.
    source_cell_columns, target_cell_columns = (
        [f"{name}_{side}" for name in _CELL_COLUMNS] for side in ("one", "other")
    )
    cell_comparison = f"array({', '.join(source_cell_columns)}) {{}} array({', '.join(target_cell_columns)})"
    is_canonical_pair = f"IF({cell_comparison.format('=')}, vehicle_one < vehicle_other, vehicle_one != vehicle_other)"
    is_within_range = " AND ".join(
        f"greatest(min_{axis}_one - max_{axis}_other, min_{axis}_other - max_{axis}_one) <= {_SEARCH_RADIUS}"
        for axis in _AXES
    )
    pairs = _salted_join(
        probes.filter(cell_comparison.format("<=")),
        _add_column_suffix(segments, "other"),
        target_cell_columns,
    )

    def max_distance_expr(axis: str) -> str:
        return f"greatest(max_{axis}_one - min_{axis}_other, max_{axis}_other - min_{axis}_one)"

    diagonal = (
        f"sqrt({' + '.join(f'pow({max_distance_expr(axis)}, 2)' for axis in 'xyz')})"
    )
    return pairs.filter(f"{is_canonical_pair} AND {is_within_range}").selectExpr(
        *(
            f"{name}_{side}"
            for name in (*_SEGMENT_KEY, "size", "min_micros", "max_micros")
            for side in ("one", "other")
        ),
        f"{max_distance_expr('micros')} <= {within_micros} AND {diagonal} <= {_GUARANTEED_MATCH_RADIUS} AS is_sure",
    )


def _salted_join(
    probes: DataFrame, segments: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join on the cell key, salting the segments in hot cells and replicating each probe to every salt bucket."""
    bucket_counts = aggregate_by(
        segments, join_keys, shares=f"ceil(count(*) / {SEGMENTS_PER_SALT_BUCKET})"
    )
    hot_cells = materialize_lookup(bucket_counts.filter("shares > 1"))
    num_buckets = "coalesce(shares, 1)"
    salted_segments = with_columns(
        segments.join(hot_cells, join_keys, "left"),
        share=f"pmod(xxhash64(vehicle_other, stay_other), {num_buckets})",
    )
    replicated_probes = probes.join(hot_cells, join_keys, "left").selectExpr(
        "*", f"explode(sequence(0, {num_buckets} - 1)) AS share"
    )
    return replicated_probes.drop("shares").join(
        salted_segments.drop("shares"), [*join_keys, "share"]
    )
