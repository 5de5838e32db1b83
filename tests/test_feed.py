"""Tests for the feed's data quality checks, using inputs small enough to verify by hand."""

from __future__ import annotations

import json
from datetime import date

from fleetlake.plans.loads import land_files
from fleetlake.quality.feed import (
    compute_delivery_delays,
    build_file_inventory,
    find_rejected_lines,
    find_unlanded_records,
)
from fleetlake.quality.schema_drift import profile_fields
from fleetlake.schemas import FEED_LINES
from fleetlake.sources.lake import Lake
from fleetlake.window import ALL_DAYS, DateWindow
from tests.support import DAY, assert_same_rows, at, frame, record


def test_field_profile_distinguishes_types_and_expands_only_known_objects(spark):
    lines = [
        '{"event": "12", "data": {"id": 12, "location": {"lat": "1.5", "lng": -1e999}}}',
        '{"event":1,"event":null,"data":"{\\"id\\":1}","more":{"hidden":1},"a\\":5,":[true]}',
        '{"data":[{"id":"x"}],"data.id":false}',
        # Intentionally malformed: a leading zero, an unescaped tab in a string, and trailing text.
        '{"event":01}',
        '{"event":"a\tb"}',
        '{"event":"a"} 1',
        '{"event":"a"}],"x":[1',
    ]
    profile_df = profile_fields(
        frame(spark, FEED_LINES, [("events.json", line) for line in lines])
    )
    assert_same_rows(
        profile_df.drop("file_count"),
        [
            ("event", "string", 1, True),
            ("event", "null", 1, True),
            ("data", "object", 1, True),
            ("data", "string", 1, False),
            ("data", "array", 1, False),
            ("data.id", "number", 1, False),
            ("data.id", "boolean", 1, False),
            ("data.location", "object", 1, True),
            ("data.location.lat", "string", 1, False),
            ("data.location.lng", "number", 1, True),
            ("more", "object", 1, False),
            ('a":5,', "array", 1, False),
        ],
    )


def make_feed_lines_df(spark, lines_by_file: dict[str, list]):
    file_line_pairs = [
        (name, line) for name, lines in lines_by_file.items() for line in lines
    ]
    rows = [
        (name, line if isinstance(line, str) else json.dumps(line))
        for name, line in file_line_pairs
    ]
    return frame(spark, FEED_LINES, rows)


def make_register_records(*days: int) -> list[dict]:
    return [record("register", "bus", f"2024-03-{day:02}T10:00:00Z") for day in days]


def make_file_name(day: int) -> str:
    return f"2024-03-{day:02}-9-0-0-events.json"


def march_date(day: int) -> date:
    return date(2024, 3, day)


def test_rejection_reason_is_first_failed_check(spark):
    # These lines are intentionally invalid.
    invalid_lines = [
        "{",
        record("update", None, "noon"),
        record("update", None, "2024-03-05T10:00:00Z"),
    ]
    invalid_lines.append(make_register_records(5)[0] | {"on": "Vehicle"})
    lines_df = make_feed_lines_df(
        spark,
        {"a.json": [*invalid_lines, " \t", *make_register_records(5)], "a.JSON": ["{"]},
    )
    assert_same_rows(
        find_rejected_lines(lines_df).select("reason"),
        zip(["malformed", "bad_time", "no_id", "unknown_entity"]),
    )


def test_inventory_counts_records_outside_file_date(spark):
    lines_df = make_feed_lines_df(
        spark,
        {
            make_file_name(5): [*make_register_records(5, 6, 6), ""],
            "notes.txt": make_register_records(5),
            "empty.json": [""],
        },
    )
    assert_same_rows(
        build_file_inventory(lines_df),
        [
            (make_file_name(5), True, DAY, 4, 3, 2, at(36_000), at(122_400)),
            ("notes.txt", False, None, 1, 1, None, at(36_000), at(36_000)),
            ("empty.json", True, None, 1, 0, None, None, None),
        ],
    )


def test_record_is_late_only_after_two_hours_and_missed_only_after_one_day(spark):
    file_names = (
        make_file_name(5),
        "2024-03-05-9-0-1-events.json",
        make_file_name(6),
        make_file_name(7),
        "manual.json",
    )
    assert_same_rows(
        compute_delivery_delays(
            make_feed_lines_df(
                spark, dict.fromkeys(file_names, make_register_records(5))
            )
        ),
        [(DAY, 4, 3, 1, 180_000.0)],
    )


def test_recommended_reload_backfills_missing_records_without_data_loss(
    spark, tmp_path
):
    landed_files = {
        make_file_name(5): make_register_records(5),
        make_file_name(7): make_register_records(7),
        make_file_name(10): make_register_records(7),
        "manual.json": make_register_records(20),
    }
    lake = Lake(spark, str(tmp_path))
    land_files(make_feed_lines_df(spark, landed_files), lake, ALL_DAYS)
    lines_df = make_feed_lines_df(
        spark,
        landed_files
        | {
            make_file_name(8): make_register_records(5, 5),
            make_file_name(20): make_register_records(20),
            "extra.json": make_register_records(25),
        },
    )
    undated_file_rows = [
        (march_date(day), 1, 1, "full_refresh", None, None, 0) for day in (20, 25)
    ]
    assert_same_rows(
        find_unlanded_records(lines_df, lake.raw.read()),
        [(DAY, 2, 1, "reload", DAY, march_date(9), 0), *undated_file_rows],
    )

    land_files(lines_df, lake, DateWindow(DAY, march_date(9)))
    assert_same_rows(
        lake.raw.read().groupBy("event_date").count(),
        [(DAY, 3), (march_date(7), 2), (march_date(20), 1)],
    )
    assert_same_rows(
        find_unlanded_records(lines_df, lake.raw.read()), undated_file_rows
    )
    land_files(lines_df, lake, ALL_DAYS)
    assert (
        lake.raw.read().count() == lines_df.count()
        and find_unlanded_records(lines_df, lake.raw.read()).isEmpty()
    )


def test_reload_is_not_recommended_when_landed_files_are_missing(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    land_files(
        make_feed_lines_df(spark, {make_file_name(5): make_register_records(5, 5, 1)}),
        lake,
        ALL_DAYS,
    )
    recommendations_df = find_unlanded_records(
        make_feed_lines_df(spark, {make_file_name(6): make_register_records(5)}),
        lake.raw.read(),
    )
    assert_same_rows(recommendations_df, [(DAY, 1, 1, "restore_files", DAY, DAY, 2)])
