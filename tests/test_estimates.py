"""Tests that approximate aggregates stay within their documented error bounds."""

from __future__ import annotations

import math

from fleetlake.queries import reports, reports_sql
from tests.support import connect_duckdb, collect_sorted_rows


def test_approx_active_vehicles_are_within_five_percent(spark, export):
    exact = {
        row[:2]: row[2:]
        for row in connect_duckdb(export)
        .sql(reports_sql.EXACT_ACTIVE_VEHICLES)
        .fetchall()
    }
    estimated = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(reports.approx_active_vehicles(spark, export))
    }
    assert estimated.keys() == exact.keys()
    for key, counts in exact.items():
        for estimate, count in zip(estimated[key], counts):
            assert estimate >= 1 and abs(estimate - count) <= max(2, 0.05 * count)


def test_interval_quantile_rank_error_is_within_half_a_percent(spark, export):
    exact = dict(
        connect_duckdb(export).sql(reports_sql.SORTED_REPORT_INTERVALS).fetchall()
    )
    estimated = collect_sorted_rows(
        reports.approx_report_interval_quantiles(spark, export)
    )
    assert {row[0]: row[1] for row in estimated} == {
        key: len(intervals) for key, intervals in exact.items()
    }
    for organization, count, *values in estimated:
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert (
                exact[organization][min_rank - 1]
                <= value
                <= exact[organization][max_rank - 1]
            )
