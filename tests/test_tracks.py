"""Compare the sequential track and spatial algorithms with point-by-point reference implementations."""

from __future__ import annotations

import math
from itertools import combinations, groupby, pairwise
from random import Random

import pytest

from fleetlake.analytics import track_cleaning
from fleetlake.analytics.encounters import find_encounters
from fleetlake.analytics.places import label_zones
from fleetlake.analytics.track_cleaning import filter_outliers, simplify_tracks
from fleetlake.functions.geo import KM_PER_DEGREE
from fleetlake.queries import movement, shared_sql
from fleetlake.session import MIN_SLICE_ROWS, configured
from tests.support import (
    SMALL_SLICES_CONF,
    assert_same_rows,
    at,
    connect_duckdb,
    make_updates_df,
    frame,
    collect_sorted_rows,
)

TOLERANCE = 0.002


def kilometres(fix_a: tuple, fix_b: tuple) -> float:
    def to_unit_vector(latitude: float, longitude: float) -> tuple:
        lat_rad = math.radians(latitude)
        lon_rad = math.radians(longitude)
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    return (
        math.degrees(
            2
            * math.asin(
                math.dist(to_unit_vector(*fix_a[-2:]), to_unit_vector(*fix_b[-2:])) / 2
            )
        )
        * KM_PER_DEGREE
    )


def distance_to_segment(point: tuple, start: tuple, end: tuple) -> float:
    offset, direction = (
        complex(*fix[-2:]) - complex(*start[-2:]) for fix in (point, end)
    )
    segment_fraction = min(max((offset / direction).real, 0), 1) if direction else 0
    return abs(offset - segment_fraction * direction)


def douglas_peucker_size(track: list[tuple]) -> int:
    if len(track) <= 2:
        return len(track)
    max_error, split_index = max(
        (distance_to_segment(track[i], track[0], track[-1]), i)
        for i in range(1, len(track) - 1)
    )
    if max_error <= TOLERANCE:
        return 2
    return (
        douglas_peucker_size(track[: split_index + 1])
        + douglas_peucker_size(track[split_index:])
        - 1
    )


@pytest.fixture(params=["whole tracks", "sliced tracks"])
def small_batches(request, spark):
    """Use small Arrow batches so tracks span many of them, with and without track slicing."""
    if request.param == "sliced tracks":
        request.getfixturevalue("small_slices")
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 17}):
        yield


@pytest.mark.usefixtures("small_batches")
def test_outlier_filter_compares_against_last_accepted_fix(spark):
    rng, fixes, expected = Random(0), [], []
    for vehicle, fix_count in [("hot", 500), *((f"cold-{i}", i) for i in range(1, 20))]:
        track, drift = [], 0.0
        for step in range(fix_count):
            drift = rng.choice([0.0, 0.0, 0.02, 0.3]) if rng.random() < 0.1 else drift
            track.append((vehicle, 10 * step, 50 + step / 1000 + drift, 8.0))
        accepted_fixes = track[:1]
        for fix in track[1:]:
            if (
                kilometres(accepted_fixes[-1], fix)
                <= 1 + (fix[1] - accepted_fixes[-1][1]) / 18
            ):
                accepted_fixes.append(fix)
        fixes += track
        expected.append(
            (
                vehicle,
                fix_count,
                len(accepted_fixes),
                sum(
                    (kilometres(*segment) for segment in pairwise(accepted_fixes)), 0.0
                ),
            )
        )
    assert_same_rows(
        filter_outliers(make_updates_df(spark, fixes)).drop("event_date"), expected
    )


@pytest.mark.usefixtures("small_batches")
@pytest.mark.parametrize("source", ["export", "odd_export"])
def test_simplified_tracks_stay_within_tolerance_and_point_limit(
    request, spark, source
):
    export_dir = request.getfixturevalue(source)
    columns = "vehicle_id, event_at, event_index, latitude, longitude"
    fixes = (
        connect_duckdb(export_dir)
        .sql(f"SELECT {columns} FROM {shared_sql.FIXES} ORDER BY ALL")
        .fetchall()
    )
    rows = collect_sorted_rows(movement.track_simplify(spark, export_dir))
    retained_fixes, max_points = set(rows), 0
    assert len(retained_fixes) == len(rows) and retained_fixes <= set(fixes)
    for _, daily_fixes in groupby(fixes, key=lambda fix: (fix[0], fix[1].date())):
        track = list(daily_fixes)
        retained_indices = [i for i, fix in enumerate(track) if fix in retained_fixes]
        assert (retained_indices[0], retained_indices[-1]) == (0, len(track) - 1)
        for start, end in pairwise(retained_indices):
            assert all(
                distance_to_segment(fix, track[start], track[end]) <= TOLERANCE + 1e-12
                for fix in track[start:end]
            )
        max_points += 1.5 * douglas_peucker_size(track)
    assert len(retained_fixes) <= max_points


def test_simplified_tracks_are_independent_of_partitioning(spark):
    rng = Random(0)
    straight = [("straight", step, step / 1000, step / 500) for step in range(600)]
    zigzag = [("zigzag", step, step % 3 % 2, step % 3 // 2) for step in range(200)]
    winding = [
        ("winding", step, math.sin(step / 40) / 10, step / 900 + rng.gauss(0, 5e-4))
        for step in range(600)
    ]
    fact_df = make_updates_df(spark, straight + zigzag + winding)
    baseline_rows = collect_sorted_rows(simplify_tracks(fact_df))
    assert [
        sum(row[0] == vehicle for row in baseline_rows)
        for vehicle in ("straight", "zigzag")
    ] == [2, 200]
    for num_partitions, rows_per_task in ((2, 150), (12, 40)):
        with configured(
            spark,
            {
                "spark.sql.shuffle.partitions": num_partitions,
                MIN_SLICE_ROWS.key: rows_per_task,
            },
        ):
            assert_same_rows(simplify_tracks(fact_df), baseline_rows)


def test_outlier_filter_converges_in_few_passes_for_oscillating_positions(
    spark, monkeypatch
):
    walk_calls = []
    original_walk = track_cleaning._walk
    monkeypatch.setattr(
        track_cleaning,
        "_walk",
        lambda *args: walk_calls.append(args) or original_walk(*args),
    )
    fixes = [
        ("flipping", step, 50.0, 8.0 if step % 5 == 0 else 40.0) for step in range(4000)
    ]
    with configured(spark, SMALL_SLICES_CONF):
        assert_same_rows(
            filter_outliers(make_updates_df(spark, fixes)).drop("event_date"),
            [("flipping", 4000, 800, 0.0)],
        )
    assert walk_calls[0][0].hot_slices > 50 and len(walk_calls) <= 5


def test_zones_are_merged_across_tiles(spark):
    rng = Random(0)
    cells = {
        (y, x) for y in range(-20, 20) for x in range(-20, 20) if rng.random() < 0.38
    }
    expected, unvisited = [], set(cells)
    while unvisited:
        zone = [unvisited.pop()]
        for y, x in zone:
            neighbours = unvisited & {
                (y + dy, x + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)
            }
            unvisited -= neighbours
            zone += neighbours
        expected += [(*cell, 3, *min(zone), len(zone)) for cell in zone]
    busy_cells_df = frame(
        spark,
        {"cell_y": "int", "cell_x": "int", "vehicles": "bigint"},
        [(*cell, 3) for cell in cells],
    )
    assert_same_rows(label_zones(busy_cells_df, tile_sides=(4, 16)), expected)


def test_encounters_are_found_across_spatial_and_time_boundaries(spark):
    rng = Random(0)

    def jitter_position(latitude: float, longitude: float) -> tuple[float, float]:
        jittered_longitude = longitude + rng.uniform(-0.003, 0.003) / math.cos(
            math.radians(latitude)
        )
        return (
            min(latitude + rng.uniform(-0.003, 0.003), 90.0),
            (jittered_longitude + 180) % 360 - 180,
        )

    positions = [(0.0, 0.0), (-33.0, 180.0), (89.999, 0.0)] * 200
    fixes = [
        (
            rng.choice("aaabcdef"),
            rng.randrange(-200, 200, 10),
            *jitter_position(*position),
        )
        for position in positions
    ]
    fixes += fixes[:50]
    encounters = sorted(
        (fix_a[0], fix_b[0], at(fix_a[1]))
        for fix_a in fixes
        for fix_b in fixes
        if fix_a[0] < fix_b[0]
        and abs(fix_a[1] - fix_b[1]) <= 30
        and kilometres(fix_a, fix_b) <= 0.1
    )
    timestamps_by_pair = {
        pair: [row[2] for row in rows]
        for pair, rows in groupby(encounters, key=lambda row: row[:2])
    }
    expected = [
        (*pair, len(timestamps), timestamps[0], timestamps[-1])
        for pair, timestamps in timestamps_by_pair.items()
    ]
    assert_same_rows(find_encounters(make_updates_df(spark, fixes)), expected)


def test_encounter_counts_are_exact_for_dense_fixes_and_many_colocated_vehicles(spark):
    fix_count, max_step_gap = 10_000, 3000
    parked_fixes = [
        (vehicle, step / 100, 10.0, 10.0)
        for vehicle in "ab"
        for step in range(fix_count)
    ]
    colocated_fixes = [(f"c{i:03}", 0, 20.0, 20.0) for i in range(150)]
    encounter_count = sum(
        min(step + max_step_gap, fix_count - 1) - max(step - max_step_gap, 0) + 1
        for step in range(fix_count)
    )
    expected = [
        (fix_a[0], fix_b[0], 1, at(0), at(0))
        for fix_a, fix_b in combinations(colocated_fixes, 2)
    ]
    assert_same_rows(
        find_encounters(make_updates_df(spark, parked_fixes + colocated_fixes)),
        [("a", "b", encounter_count, at(0), at(99.99)), *expected],
    )
