"""Dry run of submitted run parameters: validate each request and report how much data it would load."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from fleetlake.functions.times import day_series, parse_date
from fleetlake.operators.frames import with_columns, aggregate_by
from fleetlake.plans.request import INCREMENTAL, MODES, RELOAD
from fleetlake.scratch import materialize

_FIRST_ERROR = f"""CASE
    WHEN NOT coalesce(run_mode IN {MODES}, false) THEN 'mode'
    WHEN run_mode = '{RELOAD}' AND (from_day IS NULL OR to_day IS NULL) THEN 'dates'
    WHEN NOT coalesce(drop_tables IN ('true', 'false'), false) THEN 'drop_tables'
END"""


def plan_requests(
    requests: DataFrame, raw: DataFrame, last_loaded_day: date | None
) -> DataFrame:
    """Return each request's first validation ``error``, or its load window with raw-layer day and record counts."""
    daily_counts = materialize(aggregate_by(raw, ["event_date"], records="count(*)"))
    first_day, last_day = map(
        _date_literal,
        daily_counts.selectExpr("min(event_date)", "max(event_date)").first(),
    )
    # Clamping each window to the raw layer's date range turns the range join into an equi-join of bounded size.
    days_expr = day_series(
        f"greatest(window_start, {first_day})", f"least(window_end, {last_day})"
    )
    requested_days = _with_windows(requests, last_loaded_day).selectExpr(
        "*",
        f"explode_outer(IF(error IS NULL AND {first_day} IS NOT NULL, {days_expr}, NULL)) AS event_date",
    )
    return aggregate_by(
        requested_days.join(daily_counts, "event_date", "left"),
        ["request_id", "error", "window_start", "window_end"],
        raw_days="IF(error IS NULL, count(records), NULL)",
        raw_records="IF(error IS NULL, coalesce(sum(records), 0), NULL)",
    )


def _with_windows(requests: DataFrame, last_loaded_day: date | None) -> DataFrame:
    def build_mode_case(reload_expr: str, incremental_expr: str) -> str:
        cases = f"WHEN '{RELOAD}' THEN {reload_expr} WHEN '{INCREMENTAL}' THEN {incremental_expr}"
        return f"IF(error IS NULL, CASE run_mode {cases} END, NULL)"

    parsed = with_columns(
        requests, from_day=parse_date("reload_from"), to_day=parse_date("reload_to")
    )
    first_unloaded_day = (
        f"IF(drop_tables = 'false', {_date_literal(last_loaded_day)} + 1, NULL)"
    )
    return with_columns(
        with_columns(parsed, error=_FIRST_ERROR),
        window_start=build_mode_case(
            "from_day", f"coalesce({first_unloaded_day}, run_date - 1)"
        ),
        window_end=build_mode_case("to_day", "run_date - 1"),
    )


def _date_literal(day: date | None) -> str:
    return f"DATE '{day}'" if day else "CAST(NULL AS DATE)"
