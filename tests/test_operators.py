"""Tests that the skew-safe operators match plain window functions and nested-loop joins."""

from __future__ import annotations

from datetime import datetime
from random import Random

import pytest

from fleetlake.operators import timeline
from fleetlake.operators.frames import with_columns
from fleetlake.operators.intervals import IntervalIndex
from fleetlake.operators.timeline import SLICE, Timeline
from fleetlake.session import configured
from tests.support import (
    SMALL_SLICES_CONF,
    assert_same_rows,
    at,
    frame,
    collect_sorted_rows,
)

WINDOW_TEMPLATE = "OVER (PARTITION BY key ORDER BY step, value ROWS BETWEEN UNBOUNDED PRECEDING AND {})"
MEASURES = {
    "place": (
        timeline.row_number(),
        "bigint(row_number() OVER (PARTITION BY key ORDER BY step, value))",
    ),
    "total": (
        timeline.running_sum("value"),
        f"sum(value) {WINDOW_TEMPLATE.format('CURRENT ROW')}",
    ),
    "record": (
        timeline.running_max("value"),
        f"max(value) {WINDOW_TEMPLATE.format('CURRENT ROW')}",
    ),
    "old_record": (
        timeline.max_before("value"),
        f"max(value) {WINDOW_TEMPLATE.format('1 PRECEDING')}",
    ),
    "least": (
        timeline.partition_aggregate("min", "step"),
        "min(step) OVER (PARTITION BY key)",
    ),
    "of_kind": (
        timeline.partition_aggregate("sum", "value", per="kind"),
        "sum(value) OVER (PARTITION BY key, kind)",
    ),
    "before": (
        timeline.lag_row("step"),
        "lag(struct(step)) OVER (PARTITION BY key ORDER BY step, value)",
    ),
    "after": (
        timeline.lead_row("step"),
        "lead(struct(step)) OVER (PARTITION BY key ORDER BY step, value)",
    ),
}


def make_skewed_df(spark, hot_key: str | None, num_duplicates: int):
    rng = Random(0)
    keys = [hot_key] * 300 + [f"cold-{i % 40}" for i in range(200)]
    rows = [(key, rng.choice([None, *range(60)]), rng.randrange(1000)) for key in keys]
    df = frame(
        spark,
        {"key": "string", "step": "int", "value": "int"},
        rows + [(hot_key, 30, 7)] * num_duplicates,
    )
    return with_columns(df, kind="nullif(value % 3, 0)")


@pytest.mark.usefixtures("small_slices")
@pytest.mark.parametrize(("hot_key", "copies"), [("hot", 0), (None, 0), ("it's", 250)])
def test_hot_key_is_split_and_matches_plain_window(spark, hot_key, copies):
    df = make_skewed_df(spark, hot_key, copies)
    sliced = Timeline.of(df, ["key"], ["step", "value"])
    max_slice_size = (
        sliced.rows.groupBy("key", SLICE).count().selectExpr("max(count)").first()[0]
    )
    assert max_slice_size < (500 + copies) / 6

    actual_df = sliced.annotate(
        **{name: measure for name, (measure, _) in MEASURES.items()}
    )
    expected_df = with_columns(
        df, **{name: window_expr for name, (_, window_expr) in MEASURES.items()}
    )
    assert_same_rows(
        actual_df.select(*expected_df.columns), collect_sorted_rows(expected_df)
    )


def test_keys_below_skew_threshold_are_not_split(spark):
    assert (
        Timeline.of(
            make_skewed_df(spark, "hot", 0), ["key"], ["step", "value"]
        ).hot_slices
        == 0
    )


def test_plan_stays_small_with_thousands_of_slices(spark, capsys):
    df = spark.range(20_000).selectExpr("id div 20000 AS key", "id AS step")
    with configured(spark, SMALL_SLICES_CONF | {"spark.sql.shuffle.partitions": 1000}):
        sliced = Timeline.of(df, ["key"], ["step"])
        numbered_df = sliced.annotate(place=timeline.row_number())
        assert (
            sliced.hot_slices > 3000
            and numbered_df.filter("place != step + 1").isEmpty()
        )
    numbered_df.explain()
    assert len(capsys.readouterr().out) < 20_000


INTERVALS = [
    ("b", at(0), at(7200)),
    ("a", at(7200), at(9000)),
    ("c", at(100), at(200)),
    ("instant", at(20_000), at(20_000)),
    ("reversed", at(500), at(400)),
    ("open", at(0), None),
    ("endless", at(50_000), datetime(9999, 12, 31)),
]
POINTS = [
    None,
    *(
        at(boundary + offset)
        for boundary in (0, 100, 450, 7200, 9000, 20_000, 50_000)
        for offset in (-1e-6, 0, 1e-6)
    ),
]


def find_overlapping_intervals(
    start: datetime | None, end: datetime | None
) -> list[str]:
    valid_intervals = (
        interval for interval in INTERVALS if interval[2] and interval[1] <= interval[2]
    )
    return [
        name
        for name, since, until in valid_intervals
        if start and since <= end and start <= until
    ]


@pytest.fixture(params=["broadcast", "shuffled"])
def calendar(request, spark) -> IntervalIndex:
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcasts")
    schema = {"name": "string", "since": "timestamp_ntz", "until": "timestamp_ntz"}
    return IntervalIndex.of(frame(spark, schema, INTERVALS), "since", "until")


def test_points_match_intervals_with_inclusive_bounds(spark, calendar):
    points_df = frame(spark, {"time": "timestamp_ntz"}, zip(POINTS))
    labeled_df = calendar.label_points(points_df, "time", "lowest", "min(name)")
    assert_same_rows(
        labeled_df,
        [
            (time, min(find_overlapping_intervals(time, time), default=None))
            for time in POINTS
        ],
    )
    joined_df = calendar.join_points(points_df, "time").select("time", "name")
    assert_same_rows(
        joined_df,
        [
            (time, name)
            for time in POINTS
            for name in find_overlapping_intervals(time, time)
        ],
    )


def test_join_spans_matches_each_overlapping_interval_once(spark, calendar):
    spans = [
        (at(-10), at(0)),
        (at(150), at(8000)),
        (at(9001), at(19_999)),
        (at(0), datetime(2030, 1, 1)),
    ]
    spans_df = frame(spark, {"start": "timestamp_ntz", "stop": "timestamp_ntz"}, spans)
    joined_df = calendar.join_spans(spans_df, "start", "stop")
    expected = [
        (*span, name) for span in spans for name in find_overlapping_intervals(*span)
    ]
    assert_same_rows(joined_df.select("start", "stop", "name"), expected)
