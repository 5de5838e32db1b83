"""Test models, analytics and data quality checks on small, hand-calculated examples of boundary conditions."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from fleetlake import schemas
from fleetlake.analytics import fleet, periods, places, tracks
from fleetlake.analytics.estimates import find_heavy_hitter_vehicles
from fleetlake.models.events import (
    clean_records,
    select_period_records,
    select_vehicle_events,
)
from fleetlake.models.lifecycle import build_shifts, trim_to_shifts
from fleetlake.models.periods import build_period_versions
from fleetlake.models.vehicles import build_lenient_vehicles
from fleetlake.plans.dry_run import plan_requests
from fleetlake.quality import layers
from tests.support import DAY, assert_same_rows, at, make_updates_df, frame, record

ONE_DEGREE_KM = 111.18957696
NAN = float("nan")


def date_at_offset(days: int) -> date:
    return DAY + timedelta(days)


def make_event(
    vehicle: str,
    seconds: float,
    kind: str | None = "update",
    *position: float,
    **overrides: object,
) -> dict:
    """Build a fact row. If ``event_index`` is omitted, :func:`make_fact_df` assigns it from the row order."""
    base_row = {
        "vehicle_id": vehicle,
        "event_at": at(seconds),
        "event_date": at(seconds).date(),
        "event": kind,
    }
    return base_row | dict(zip(("latitude", "longitude"), position)) | overrides


def make_fact_df(spark, *rows: dict):
    flags = {name: False for name in schemas.VEHICLES_EVENTS if name.startswith("is_")}
    return frame(
        spark,
        schemas.VEHICLES_EVENTS,
        (flags | {"event_index": n} | row for n, row in enumerate(rows, 1)),
    )


def make_periods_df(spark, **bounds_by_period: tuple):
    rows = (
        (
            period_id,
            "org",
            at(0),
            *(None if bound is None else at(bound) for bound in bounds),
        )
        for period_id, bounds in bounds_by_period.items()
    )
    return frame(spark, schemas.OPERATING_PERIODS, rows)


def make_op_stats_df(spark, **distances_by_period: dict):
    rows = (
        {"operating_period_id": period, "vehicle_id": vehicle, "distance_km": distance}
        for period, distances in distances_by_period.items()
        for vehicle, distance in distances.items()
    )
    return frame(spark, schemas.VEHICLES_OP_STATS, rows)


def make_raw_df(spark, *records: dict):
    return frame(
        spark,
        schemas.RAW_RECORDS,
        [
            (*raw_record.values(), f"{n % 2}.json")
            for n, raw_record in enumerate(records)
        ],
    )


@pytest.fixture(scope="module")
def calendar(spark):
    """Return six periods: two sharing a boundary, one nested, one after a gap, and two with null or reversed bounds."""
    return make_periods_df(
        spark,
        op_99=(0, 100),
        op_100=(100, 200),
        op_7=(150, 160),
        op_8=(300, 400),
        op_1=(50, None),
        op_2=(290, 210),
    )


class TestPeriods:
    def test_overlaps_include_shared_boundaries_and_nested_periods(
        self, spark, calendar
    ):
        fact_df = make_fact_df(
            spark,
            make_event("a", 100),
            make_event("a", 100, None),
            make_event("a", 99),
            make_event("a", 161),
        )
        expected = [
            ("op_100", "op_99", at(100), at(100), 2),
            ("op_100", "op_7", at(150), at(160), 0),
        ]
        assert_same_rows(periods.find_overlapping_periods(calendar, fact_df), expected)

    def test_bridge_counts_event_in_every_matching_period(self, spark, calendar):
        fact_df = make_fact_df(
            spark, make_event("a", 0), make_event("a", 100), make_event("a", 250)
        )
        expected = [
            ("a", "op_99", 2, 1, at(0), at(100)),
            ("a", "op_100", 1, 1, at(100), at(100)),
        ]
        assert_same_rows(
            periods.build_vehicle_period_bridge(fact_df, calendar), expected
        )

    def test_registration_applies_inclusively_and_picks_lexicographically_smallest_period_id(
        self, spark, calendar
    ):
        event_specs = [
            (50, "update"),
            (100, "update"),
            (100, "register"),
            (120, "deregister"),
            (350, "update"),
        ]
        result_df = periods.assign_period_by_registration(
            make_fact_df(spark, *(make_event("a", *spec) for spec in event_specs)),
            calendar,
        )
        expected = [
            (1, None, None),
            *((index, at(100), "op_100") for index in (2, 3, 4, 5)),
        ]
        assert_same_rows(result_df.drop("vehicle_id", "event_at"), expected)

    def test_utilization_excludes_open_shifts_and_zero_length_overlaps(
        self, spark, calendar
    ):
        event_specs = [
            ("a", 50, "register"),
            ("a", 60, "register"),
            ("a", 150, "deregister"),
            ("open", 0, "register"),
        ]
        expected = [
            ("op_99", 1, 50.0, 0.5),
            ("op_100", 1, 50.0, 0.5),
            ("op_7", 0, 0.0, 0.0),
            ("op_8", 0, 0.0, 0.0),
        ]
        assert_same_rows(
            periods.compute_utilization(
                make_fact_df(spark, *(make_event(*spec) for spec in event_specs)),
                calendar,
            ),
            expected,
        )

    def test_off_period_activity_excludes_period_boundaries(self, spark, calendar):
        fact_df = make_fact_df(
            spark,
            *(make_event("a", seconds) for seconds in (200, 201, 201, 300)),
            make_event("b", 250, "UPDATE"),
        )
        assert_same_rows(
            periods.find_off_period_activity(calendar, fact_df),
            [(at(200), at(300), 2, 1)],
        )

    def test_period_end_position_may_be_exactly_900_seconds_old(self, spark):
        updates = [
            ("a", 100, 1, 1),
            ("b", 99.5, 1, 1),
            ("c", 1000, 2, 2),
            ("c", 1000, 1, 1),
            ("c", 1001, 3, 3),
        ]
        result_df = periods.get_period_end_positions(
            make_updates_df(spark, updates), make_periods_df(spark, op=(None, 1000))
        )
        assert_same_rows(
            result_df,
            [
                ("op", "a", at(100), 1.0, 1.0, 900.0),
                ("op", "c", at(1000), 2.0, 2.0, 0.0),
            ],
        )

    def test_fleet_summary_and_top_vehicles_ignore_null_and_nan_distances(self, spark):
        mart_df = make_op_stats_df(
            spark,
            op={"b": 4, "B": 4, "c": 2, "d": 0, "e": None, "f": NAN},
            unknown={"a": 0},
        )
        assert_same_rows(
            periods.summarize_fleet(
                mart_df, make_periods_df(spark, op=(0, 1), unused=(5, 6))
            ),
            [
                ("op", at(0), 6, 4, 10.0, 2.5, 3.0, 4.0),
                ("unknown", None, 1, 1, 0.0, 0.0, 0.0, 0.0),
                ("unused", at(5), 0, 0, None, None, None, None),
            ],
        )
        expected_top_vehicles = [
            ("op", 1, "B", 4.0, 0.4),
            ("op", 2, "b", 4.0, 0.4),
            ("op", 3, "c", 2.0, 0.2),
        ]
        assert_same_rows(
            periods.get_top_vehicles(mart_df),
            [*expected_top_vehicles, ("unknown", 1, "a", 0.0, None)],
        )


class TestTracks:
    def test_round_trip_has_path_distance_but_zero_straight_line_distance(self, spark):
        rows = [
            make_event("a", n, "update", latitude, 0, operating_period_id="op")
            for n, latitude in enumerate((0, 1, 91, 0))
        ]
        result_df = tracks.compute_travelled_distance(
            make_fact_df(spark, *rows, make_event("a", 9, "update", 5, 5))
        )
        assert_same_rows(result_df, [("a", "op", 3, 2 * ONE_DEGREE_KM, 0.0)])

    def test_one_degree_move_is_position_jump_in_1983_seconds_but_not_1984(self, spark):
        fact_df = make_updates_df(
            spark, [("a", 0, 0, 0), ("a", 1984, 1, 0), ("a", 1984 + 1983, 2, 0)]
        )
        assert_same_rows(
            tracks.find_position_jumps(fact_df),
            [("a", at(3967), 3, ONE_DEGREE_KM, 1983.0)],
        )

    def test_reporting_gaps_exclude_intervals_of_exactly_300_seconds_or_after_deregister(
        self, spark
    ):
        event_specs = [
            (0, "update"),
            (300, "deregister"),
            (300, None),
            (600.5, "deregister"),
            (9000, "register"),
        ]
        result_df = tracks.find_reporting_gaps(
            make_fact_df(spark, *(make_event("a", *spec) for spec in event_specs))
        )
        assert_same_rows(
            result_df, [("a", at(300), at(600.5), 300.5, None, "deregister")]
        )

    def test_reporting_gaps_must_exceed_custom_threshold(self, spark):
        fact_df = make_fact_df(
            spark,
            *(
                make_event("a", seconds, "update")
                for seconds in (0, 3000, 7000, 14200, 21401)
            ),
        )
        result_df = tracks.find_reporting_gaps(fact_df, longer_than_seconds=7200)
        assert_same_rows(
            result_df, [("a", at(14200), at(21401), 7201.0, None, "update")]
        )

    def test_stops_require_180_seconds_and_allow_gaps_up_to_600_seconds(self, spark):
        offsets_by_vehicle = {"long": (0, 600, 1201, 1381), "short": (0, 179)}
        fact_df = make_updates_df(
            spark,
            [
                (vehicle, seconds, 1, 2)
                for vehicle, offsets in offsets_by_vehicle.items()
                for seconds in offsets
            ],
        )
        expected = [
            ("long", at(0), at(600), 1.0, 2.0, 2, 600.0),
            ("long", at(1201), at(1381), 1.0, 2.0, 2, 180.0),
        ]
        assert_same_rows(tracks.detect_stops(fact_df), expected)

    def test_resample_interpolates_gaps_up_to_300_seconds(self, spark):
        fact_df = make_updates_df(
            spark, [("a", 0, 0, 0), ("a", 0, 9, 9), ("a", 300, 5, 10), ("a", 601, 6, 6)]
        )
        expected = [
            ("a", at(60 * minute), 1.0 * minute, 2.0 * minute, 0 < minute < 5)
            for minute in range(6)
        ]
        assert_same_rows(tracks.resample(fact_df), expected)

    def test_speed_profile_includes_stationary_legs_and_excludes_gaps_and_jumps(
        self, spark
    ):
        moving_updates = [
            ("a", 3500, 0, 0),
            ("a", 3500, 9, 9),
            ("a", 3800, 0.01, 0),
            ("a", 4101, 0, 0),
            ("a", 4102, 5, 5),
        ]
        stationary_updates = [
            ("b", 3600, 0, 0),
            ("b", 3900, 0, 0),
            ("c", 0, -0.001, 0),
            ("c", 1, -0.001, 0),
        ]
        expected = [
            (0, 0, 0, 1, 1, 0.12 * ONE_DEGREE_KM, 2.0),
            (0, 0, 1, 1, 1, 0.0, 0.0),
            (-1, 0, 0, 1, 1, 0.0, None),
        ]
        assert_same_rows(
            tracks.compute_speed_profile(
                make_updates_df(spark, moving_updates + stationary_updates)
            ),
            expected,
        )


class TestFleetsAndPlaces:
    def test_rollup_distinguishes_null_organization_from_subtotal(self, spark):
        fact_df = make_fact_df(
            spark,
            make_event("a", 0, operating_period_id="op"),
            make_event("a", 1, "register", organization_id="org"),
        )
        null_org_counts = (1, 1, 1, 1)
        org_counts = (1, 0, 0, 1)
        total_counts = (2, 1, 1, 1)
        assert_same_rows(
            fleet.build_activity_rollup(fact_df),
            [
                ("organization_day", None, DAY, *null_org_counts),
                ("organization_day", "org", DAY, *org_counts),
                ("organization", None, None, *null_org_counts),
                ("organization", "org", None, *org_counts),
                ("day", None, DAY, *total_counts),
                ("total", None, None, *total_counts),
            ],
        )

    def test_peak_concurrency_uses_inclusive_bounds_and_reports_earliest_peak(
        self, spark
    ):
        event_specs = [("a", 0), ("a", 10), ("b", 10), ("b", 30), ("c", 20), ("d", 31)]
        result_df = fleet.compute_peak_concurrency(
            make_fact_df(spark, *(make_event(*spec) for spec in event_specs))
        )
        assert_same_rows(result_df, [(None, DAY, 4, 2, at(10))])

    def test_heavy_hitters_include_vehicle_at_exactly_one_percent(self, spark):
        vehicle_ids = ["loud"] * 197 + ["edge"] * 2 + ["quiet", None]
        raw_df = make_raw_df(
            spark,
            *(
                record(None, vehicle_id, None) | {"organization_id": None}
                for vehicle_id in vehicle_ids
            ),
        )
        assert_same_rows(
            find_heavy_hitter_vehicles(raw_df),
            [(None, "loud", 197, 200), (None, "edge", 2, 200)],
        )

    def test_heatmap_cells_floor_negative_coordinates(self, spark):
        fact_df = make_updates_df(
            spark, [("a", 0, -0.001, 0.02), ("a", 5, -0.1, 0.02), ("b", 9, NAN, 0)]
        )
        expected = [
            (8, -1, 0, 2, 1, at(5)),
            (64, -1, 1, 1, 1, at(0)),
            (64, -7, 1, 1, 1, at(5)),
        ]
        assert_same_rows(places.build_heatmap(fact_df, levels=(8, 64)), expected)

    def test_flow_shares_sum_to_one_per_origin(self, spark):
        trips = [("a", 10, 1), ("a", 21, 1), ("b", 20, 1), ("c", 0, 0), ("d", 5, 91)]
        rows = [
            (vehicle, "op", at(0), 0, 0, at(seconds), latitude, 0)
            for vehicle, seconds, latitude in trips
        ]
        result_df = places.compute_origin_destination_flows(
            frame(spark, schemas.VEHICLES_OP_STATS, rows)
        )
        assert_same_rows(
            result_df, [(0, 0, 64, 0, 3, 2, 17.0, 0.75), (0, 0, 0, 0, 1, 1, 0.0, 0.25)]
        )


class TestLifecycles:
    @pytest.fixture
    def events(self, spark):
        event_specs = [
            (0, "update"),
            (10, "update"),
            (10, "register"),
            (15, "register"),
            (20, "deregister"),
            (20, "update"),
        ]
        event_specs += [
            (25, "update"),
            (30, "deregister"),
            (30, "register"),
            (40, "register"),
            (50, "update"),
        ]
        return make_fact_df(
            spark,
            *(make_event("a", *spec, spec[0], 0) for spec in event_specs),
            make_event("b", 0, "heartbeat"),
        )

    def test_shift_bounds_are_inclusive(self, events):
        expected_offsets = (10, 10, 15, 20, 20, 30, 30, 40, 50)
        assert_same_rows(
            trim_to_shifts(events).select("event_at"), zip(map(at, expected_offsets))
        )
        expected = [
            ("a", at(10), at(20), 10.0, 2),
            ("a", at(30), at(30), 0.0, 0),
            ("a", at(40), None, None, 1),
        ]
        assert_same_rows(build_shifts(events), expected)

    def test_lenient_vehicles_have_nulls_for_missing_events(self, events):
        expected_vehicle_a = (
            "a",
            None,
            at(10),
            at(30),
            at(0),
            0.0,
            0.0,
            at(50),
            50.0,
            0.0,
            False,
        )
        assert_same_rows(
            build_lenient_vehicles(events),
            [expected_vehicle_a, ("b", *[None] * 9, False)],
        )

    def test_creates_new_period_version_only_when_bounds_change(self, spark):
        def make_period_record(seconds: int, finish: str) -> dict:
            return record(
                "create",
                "op",
                f"{at(seconds).isoformat()}Z",
                start="2024-03-05T00:00:00Z",
                finish=finish,
            )

        valid_finish = "2024-03-05T00:01:00Z"
        record_specs = [
            (1, "never"),
            (2, ""),
            (3, ""),
            (3, valid_finish),
            (4, valid_finish),
        ]
        raw_df = make_raw_df(
            spark, *(make_period_record(*spec) for spec in record_specs)
        )
        expected = [
            ("op", 1, at(0), None, at(1), at(3)),
            ("op", 2, at(0), at(60), at(3), None),
        ]
        assert_same_rows(
            build_period_versions(select_period_records(clean_records(raw_df))),
            expected,
        )


class TestAudits:
    def test_day_coverage_reports_loaded_missing_or_pending(self, spark):
        record_specs = [(0, "vehicle"), (0, "operating_period"), (2, "Vehicle")]
        raw_df = frame(
            spark,
            schemas.RAW_LAYER,
            [
                {"event_date": date_at_offset(offset), "on_entity": entity}
                for offset, entity in record_specs
            ],
        )
        expected = [
            (DAY, 2, 1, 1, "loaded"),
            (date_at_offset(1), 0, 0, 0, "missing"),
            (date_at_offset(2), 1, 0, 0, "pending"),
        ]
        assert_same_rows(
            layers.compute_day_coverage(
                raw_df, make_fact_df(spark, make_event("a", 0), make_event("a", 86_400))
            ),
            expected,
        )

    def test_duplicate_detection_normalizes_timestamps_and_treats_nan_as_null(
        self, spark
    ):
        utc_ts = "2024-03-05T00:00:00Z"
        offset_ts = "2024-03-05T01:00:00.000+01:00"
        records = [
            record("update", "a", ts, latitude, 1)
            for ts, latitude in ((utc_ts, NAN), (offset_ts, None), (utc_ts, 1))
        ]
        events_df = select_vehicle_events(
            clean_records(
                make_raw_df(spark, *records, record("register", "a", utc_ts))
            ),
            "source_file",
        )
        assert_same_rows(
            layers.find_duplicate_deliveries(events_df),
            [("a", "update", at(0), 3, 2, 2)],
        )

    def test_reconciliation_compares_ids_exactly(self, spark):
        raw_df = make_fact_df(
            spark, make_event("a", 0), make_event("a", 1), make_event("b ", 0)
        )
        fact_df = make_fact_df(
            spark, make_event("a", 5), make_event("b", 0), make_event("a", 86_400)
        )
        assert_same_rows(
            layers.reconcile(raw_df, fact_df),
            [(DAY, 3, 2, 1, 1, 1), (date_at_offset(1), 0, 1, 0, 0, 1)],
        )

    def test_detects_integrity_violations_and_mart_drift(self, spark):
        flags = dict.fromkeys(
            ("is_first_update", "is_first_op_update", "is_last_op_update"), True
        )
        pairs = [("a", "op"), ("a", "lost"), ("b", "op")]
        rows = [
            make_event(vehicle, 0, "update", 1, 1, operating_period_id=period, **flags)
            for vehicle, period in pairs
        ]
        fact_df = make_fact_df(spark, *rows, make_event("b", 1), make_event("b", 1))
        stored_distances = [("a", "op", 0.0005), ("b", "op", 0.5), ("c", "gone", 0)]
        mart_df = frame(
            spark,
            schemas.VEHICLES_OP_STATS,
            [(*row[:2], at(0), 1, 1, at(0), 1, 1, row[2]) for row in stored_distances],
        )
        vehicles_df = frame(spark, schemas.VEHICLES, [("a",), ("c",), ("d",)])
        assert dict(
            layers.check_integrity(
                make_periods_df(spark, op=(0, 1)), fact_df, vehicles_df, mart_df
            ).collect()
        ) == {
            "fact_vehicle_unknown": 3,
            "fact_period_unknown": 1,
            "fact_first_flag_repeated": 1,
            "vehicle_without_events": 2,
            "mart_period_unknown": 1,
            "mart_pair_not_in_fact": 1,
            "fact_pair_not_in_mart": 1,
        }
        expected_drift = [
            ("a", "lost", "missing", None, 0.0),
            ("b", "op", "stale", 0.5, 0.0),
            ("c", "gone", "orphaned", 0.0, None),
        ]
        assert_same_rows(layers.detect_mart_drift(mart_df, fact_df), expected_drift)

    def test_plan_requests_returns_first_validation_error_or_load_window(self, spark):
        raw_df = frame(
            spark,
            schemas.RAW_LAYER,
            [{"event_date": date_at_offset(offset)} for offset in (0, 0, 1, 3)],
        )
        null_plan_fields = (None,) * 4
        expected_plans = {
            ("Reload", "bad", None, None): ("mode", *null_plan_fields),
            ("reload", "2024-02-30", "2024-03-05", None): ("dates", *null_plan_fields),
            ("full_refresh", None, None, '"true"'): ("drop_tables", *null_plan_fields),
            ("full_refresh", "ignored", None, "true"): (None, None, None, 3, 4),
            ("reload", "2024-03-01", "2024-03-05", "false"): (
                None,
                date_at_offset(-4),
                DAY,
                1,
                2,
            ),
            ("reload", "2024-03-06", "2024-03-05", "false"): (
                None,
                date_at_offset(1),
                DAY,
                0,
                0,
            ),
            ("incremental", None, None, "false"): (
                None,
                date_at_offset(1),
                date_at_offset(3),
                2,
                2,
            ),
            ("incremental", None, None, "true"): (
                None,
                date_at_offset(3),
                date_at_offset(3),
                1,
                1,
            ),
        }
        requests_df = frame(
            spark,
            schemas.RUN_REQUESTS,
            [
                (request_id, date_at_offset(4), *params)
                for request_id, params in enumerate(expected_plans)
            ],
        )
        expected = [
            (request_id, *plan)
            for request_id, plan in enumerate(expected_plans.values())
        ]
        assert_same_rows(
            plan_requests(requests_df, raw_df, last_loaded_day=DAY), expected
        )
