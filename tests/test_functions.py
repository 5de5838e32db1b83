"""Tests for the timestamp, file name, JSON parsing and distance functions against known values."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from fleetlake.functions import files, geo, records, times
from fleetlake.session import configured
from tests.support import evaluate_expression, frame

TIMESTAMP_CASES = {
    "2024-03-05T10:00:00Z": datetime(2024, 3, 5, 10),
    "2024-03-10T02:30:00.5Z": datetime(2024, 3, 10, 2, 30, 0, 500_000),
    "2024-03-05T00:10:00.123456+05:30": datetime(2024, 3, 4, 18, 40, 0, 123_456),
    "2024-02-29T23:45:00-00:30": datetime(2024, 3, 1, 0, 15),
    "2023-02-29T10:00:00Z": None,
    "0001-01-01T00:00:00+01:00": None,
    "9999-12-31T23:59:59-01:00": None,
    "2024-03-05T24:00:00Z": None,
    "2024-03-05T10:00:60Z": None,
    "2024-03-05T10:00:00.1234567Z": None,
    "2024-03-05T10:00:00+0100": None,
    "2024-03-05T10:00:00Z\n": None,
    "2024-03-05 10:00:00Z": None,
    "2024-03-05T10:00:00": None,
    "": None,
    None: None,
}

WELL_FORMED = [
    "{}",
    ' {"event":null,"data":null}\t',
    '{"data":{"id":"123","location":{"lat":1,"lng":-2.5e1}}}',
    '{"event":"true","on":"{}","data":{"id":"[1]"}}',
    '{"extra":{"id":7,"event":[]},"Event":1}',
]
# Intentionally malformed records.
MALFORMED = [
    '{"event":"update"',
    '{"event":"update"} trailing',
    "{},{}",
    "[{}]",
    "null",
    "{'event':'update'}",
    '{"event":true}',
    '{"\\u0065vent":1}',
    '{"at":1e999}',
    # JSON injection attempts that close the parser's wrapper array or object.
    '{"event":"update"}],"x":[1',
    '{"event":"update"}],"closed":true} junk',
    '{"event":"update"},{"event":"seal"}]} junk',
    '{}],"items":[{"event":"update"}',
    '{"data":"text"}',
    '{"data":{"id":-17}}',
    '{"data":{"start":{}}}',
    '{"data":{"location":{"lat":"1.5"}}}',
    '{"data":{"location":{"lat":NaN}}}',
    '{"data":{"location":{"lat":"NaN"}}}',
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_timestamps_are_parsed_strictly_in_any_session_time_zone(spark, zone):
    with configured(spark, {"spark.sql.session.timeZone": zone}):
        assert (
            evaluate_expression(spark, times.parse_time("text"), TIMESTAMP_CASES)
            == TIMESTAMP_CASES
        )


def test_time_buckets_round_down_before_1970(spark):
    expected = {
        "1969-12-31 23:59:59.999999": -1,
        "1970-01-01 00:00:59.999999": 0,
        "1970-01-01 00:01:00": 1,
    }
    bucket_expr = times.time_bucket(
        "CAST(text AS TIMESTAMP_NTZ)", times.MICROS_PER_MINUTE
    )
    assert evaluate_expression(spark, bucket_expr, expected) == expected


def test_day_series_is_null_for_reversed_range(spark):
    expected = {"2024-02-29": [date(2024, 2, 29), date(2024, 3, 1)], "2024-03-02": None}
    assert (
        evaluate_expression(
            spark, times.day_series("date(text)", "DATE '2024-03-01'"), expected
        )
        == expected
    )


def test_extracts_metadata_from_file_names(spark):
    expected = {
        "2024-03-05-22-7-3-events.json": (
            True,
            date(2024, 3, 5),
            datetime(2024, 3, 6, 1, 7, 3),
        ),
        "2024-03-05-24-0-0-events.json": (True, date(2024, 3, 5), None),
        "2024-02-30-1-0-0-events.json": (True, None, None),
        "2024-03-05-1-0-0-events.JSON": (False, date(2024, 3, 5), None),
        "notes.json.tmp": (False, None, None),
    }
    metadata_exprs = ", ".join(
        build_expr("text")
        for build_expr in (files.is_json, files.file_date, files.file_closed_at)
    )
    assert evaluate_expression(spark, f"struct({metadata_exprs})", expected) == expected


def test_only_well_formed_records_are_parsed(spark):
    accepted = evaluate_expression(
        spark, f"{records.parse_record('text')} IS NOT NULL", WELL_FORMED + MALFORMED
    )
    assert accepted == {
        **dict.fromkeys(WELL_FORMED, True),
        **dict.fromkeys(MALFORMED, False),
    }


def test_rejects_array_with_any_malformed_element(spark):
    valid_json = ",".join(WELL_FORMED)
    expected = {
        "[]": 0,
        f"[{valid_json}]": len(WELL_FORMED),
        "": None,
        "{}": None,
        "[][]": None,
    }
    expected |= {
        f"[{valid_json},{malformed_json}]": None
        for malformed_json in MALFORMED
        if malformed_json != "{},{}"
    }
    assert (
        evaluate_expression(
            spark, f"array_size({records.parse_record_array('text')})", expected
        )
        == expected
    )


@pytest.mark.parametrize(
    ("unit", "per_degree"),
    [("K", 111.18957696), ("N", 59.997756), ("M", 69.09), ("k", 69.09)],
)
def test_distance_expression_and_sql_function_match_known_values(
    spark, unit, per_degree
):
    degrees_apart = {
        (0.0, 0.0, 0.0, 1.0): 1,
        (0.0, 179.5, 0.0, -179.5): 1,
        (52.5, 13.4, -52.5, -166.6): 180,
        (52.5, 13.4, 52.5000001, 13.4): 1e-7,
        (52.5, 13.4, 52.5, 13.4): 0,
        (None, 1.0, 1.0, 1.0): None,
        (1.0, 1.0, 1.0, math.inf): None,
        (1.0, math.nan, 1.0, 1.0): None,
    }
    geo.register_distance_function(spark)
    distances_df = frame(
        spark, dict.fromkeys("abcd", "double"), degrees_apart
    ).selectExpr(
        geo.distance(*"abcd", unit),
        geo.distance(*"cdab", unit),
        f"great_circle_distance(a, b, c, d, '{unit}')",
    )
    for distances, degrees in zip(
        distances_df.collect(), degrees_apart.values(), strict=True
    ):
        expected = (
            None
            if degrees is None
            else pytest.approx(degrees * per_degree, rel=1e-6, abs=0)
        )
        assert list(distances) == [expected] * 3


def test_array_parser_rejects_json_injection(spark):
    bodies = ['[{}]],"x":[1', '[{}],[{"event":"seal"}]]} junk', '[]],"items":[[{}]']
    assert evaluate_expression(
        spark, records.parse_record_array("text"), bodies
    ) == dict.fromkeys(bodies)
