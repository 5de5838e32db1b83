"""Operating periods: dimension table, version history and period lookup by timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetlake.operators.frames import aggregate_by
from fleetlake.operators.intervals import IntervalIndex
from fleetlake.operators.timeline import Timeline, lead_row, lag_row, row_number
from fleetlake.schemas import OPERATING_PERIODS, content_columns
from fleetlake.scratch import materialize

PERIOD_ID = "operating_period_id"


def build_periods(period_records: DataFrame) -> DataFrame:
    """Return the latest record for each period, breaking ties by the greatest start, end and organization."""
    latest_expr = "max(struct(created_at, started_at, ended_at, organization_id))"
    periods = aggregate_by(period_records, [PERIOD_ID], latest=latest_expr).select(
        PERIOD_ID, "latest.*"
    )
    return periods.select(*content_columns(OPERATING_PERIODS))


def build_period_calendar(periods: DataFrame) -> IntervalIndex:
    return IntervalIndex.of(
        periods.select(PERIOD_ID, "started_at", "ended_at"), "started_at", "ended_at"
    )


def assign_period(
    df: DataFrame,
    periods: DataFrame,
    time: str = "event_at",
    output_col: str = PERIOD_ID,
) -> DataFrame:
    """Add the id of the period containing ``time`` (bounds inclusive): the lowest if several match, null if none do.

    Periods apply to all organizations, regardless of which one created them.
    """
    return build_period_calendar(periods).label_points(
        df, time, output_col, f"min({PERIOD_ID})"
    )


def build_period_versions(period_records: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each period, starting a new version whenever its bounds change."""
    max_bounds_expr = "max(struct(started_at, ended_at))"
    deduped = materialize(
        aggregate_by(period_records, [PERIOD_ID, "created_at"], bounds=max_bounds_expr)
    )
    with_previous = Timeline.of(deduped, [PERIOD_ID], ["created_at"]).annotate(
        before=lag_row("bounds")
    )
    changes = materialize(
        with_previous.filter("NOT bounds <=> before.bounds").drop("before")
    )
    versions = Timeline.of(changes, [PERIOD_ID], ["created_at"]).annotate(
        number=row_number(), after=lead_row("created_at")
    )
    return versions.selectExpr(
        PERIOD_ID,
        "int(number) AS version_no",
        "bounds.*",
        "created_at AS valid_from",
        "after.created_at AS valid_to",
    )
