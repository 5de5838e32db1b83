"""Audits of the delivered files: file inventory, rejected lines and late-arriving data."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import date

from pyspark.sql import DataFrame, Row

from fleetlake.functions.files import file_closed_at, file_date, is_json
from fleetlake.functions.records import is_blank
from fleetlake.functions.times import seconds_between
from fleetlake.operators.frames import with_columns, with_column_once, aggregate_by
from fleetlake.sources.landing import (
    BAD_TIME,
    FILE_DATE_SLACK_DAYS,
    MALFORMED,
    filter_event_files,
    parse_lines,
)

LATE_AFTER_SECONDS = 7200

_ADVICE_SCHEMA = """event_date date, missing_records bigint, missing_files bigint, advice string, reload_from date,
    reload_to date, records_at_risk bigint"""


def find_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return non-blank event-file lines that cannot be loaded into the warehouse, with the first rejection reason."""
    reason_expr = f"""CASE
        WHEN record IS NULL THEN '{MALFORMED}'
        WHEN event_at IS NULL THEN '{BAD_TIME}'
        WHEN record.data.id IS NULL THEN 'no_id'
        WHEN NOT coalesce(record.`on` IN ('vehicle', 'operating_period'), false) THEN 'unknown_entity'
    END"""
    parsed = parse_lines(filter_event_files(lines).filter(f"NOT {is_blank('line')}"))
    return parsed.selectExpr("file_name", "line", f"{reason_expr} AS reason").filter(
        "reason IS NOT NULL"
    )


def _count_by_file_and_day(lines: DataFrame) -> DataFrame:
    """Count lines per file and event date. The date is null for lines that are malformed or lack a valid timestamp."""
    return aggregate_by(
        with_columns(parse_lines(lines), event_date="date(event_at)"),
        ["file_name", "event_date"],
        line_count="count(*)",
        first_at="min(event_at)",
        last_at="max(event_at)",
    )


def build_file_inventory(lines: DataFrame) -> DataFrame:
    """Summarize each file, regardless of extension, and count records whose event date differs from the file's date."""
    daily_counts = with_columns(
        _count_by_file_and_day(lines),
        is_json=is_json("file_name"),
        file_date=file_date("file_name"),
    )
    return aggregate_by(
        daily_counts,
        ["file_name", "is_json", "file_date"],
        line_count="sum(line_count)",
        timed_records="sum(IF(event_date IS NULL, 0, line_count))",
        other_day_records="IF(file_date IS NULL, NULL, sum(IF(event_date != file_date, line_count, 0)))",
        first_at="min(first_at)",
        last_at="max(last_at)",
    )


def compute_delivery_delays(lines: DataFrame) -> DataFrame:
    """Compute delivery delays per event date, using the close timestamp in each file name.

    ``missed_records`` counts records in files that a single-day load would skip; they need a wider reload window.
    """
    parsed = with_column_once(
        parse_lines(filter_event_files(lines)), "closed_at", file_closed_at("file_name")
    )
    records = with_columns(
        parsed.filter("event_at IS NOT NULL AND closed_at IS NOT NULL"),
        event_date="date(event_at)",
        delay=seconds_between("event_at", "closed_at"),
    )
    return aggregate_by(
        records,
        ["event_date"],
        records="count(*)",
        late_records=f"count_if(delay > {LATE_AFTER_SECONDS})",
        missed_records=f"count_if(date(left(file_name, 10)) > event_date + {FILE_DATE_SLACK_DAYS})",
        max_delay_seconds="max(delay)",
    )


def find_unlanded_records(lines: DataFrame, raw: DataFrame) -> DataFrame:
    """Find dates for which event files hold more records than were landed from them, and recommend a safe recovery.

    A reload overwrites each partition in its window from the files dated within the window or one day either side.
    ``reload_from`` to ``reload_to`` is therefore the smallest window around the date that reads all source files of
    all its partitions. Both are null if one of those files is undated, since only a full refresh reads such files.

    ``advice`` is the run mode to use, ``reload`` or ``full_refresh``, unless that run would delete ``records_at_risk``:
    landed records no longer present in any delivered file. In that case it is ``restore_files``, and the files must be
    restored before the run.
    """
    join_keys = ["event_date", "file_name"]
    delivered_counts = _count_by_file_and_day(filter_event_files(lines)).filter(
        "event_date IS NOT NULL"
    )
    landed_counts = aggregate_by(
        raw.withColumnRenamed("source_file", "file_name"), join_keys, landed="count(*)"
    )
    joined = with_columns(
        delivered_counts.join(landed_counts, join_keys, "full").fillna(0),
        file_date=f"IF(line_count > 0, {file_date('file_name')}, NULL)",
    )
    summaries = aggregate_by(
        joined,
        ["event_date"],
        missing_records="sum(greatest(line_count - landed, 0))",
        missing_files="count_if(line_count > landed)",
        at_risk="IF(sum(line_count) > 0, sum(greatest(landed - line_count, 0)), 0)",
        has_undated="bool_or(line_count > 0 AND file_date IS NULL)",
        needs_from=f"least(event_date, min(file_date) + {FILE_DATE_SLACK_DAYS})",
        needs_to=f"greatest(event_date, max(file_date) - {FILE_DATE_SLACK_DAYS})",
    )
    # Safe to collect: there is one row per day regardless of the record count.
    daily_rows = sorted(summaries.collect())
    advice = [
        (*row[:3], *_recommend_recovery(daily_rows, row.event_date))
        for row in daily_rows
        if row.missing_records
    ]
    return lines.sparkSession.createDataFrame(advice, _ADVICE_SCHEMA)


def _recommend_recovery(
    daily_rows: list[Row], incomplete_day: date
) -> tuple[str, date | None, date | None, int]:
    dates = [row.event_date for row in daily_rows]
    window = None
    required_window = (incomplete_day, incomplete_day)
    while window != required_window:
        window = required_window
        affected_rows = daily_rows[
            bisect_left(dates, window[0]) : bisect_right(dates, window[1])
        ]
        required_window = min(row.needs_from for row in affected_rows), max(
            row.needs_to for row in affected_rows
        )
    run_mode = "reload"
    if any(row.has_undated for row in affected_rows):
        run_mode, window, affected_rows = "full_refresh", (None, None), daily_rows
    records_at_risk = sum(row.at_risk for row in affected_rows)
    return "restore_files" if records_at_risk else run_mode, *window, records_at_risk
