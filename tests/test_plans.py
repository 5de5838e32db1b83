"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re
from datetime import date

import pytest

from fleetlake.models.events import clean_records, select_vehicle_events
from fleetlake.models.fact import build_fact
from fleetlake.models.period_stats import build_period_stats
from fleetlake.models.periods import assign_period
from fleetlake.models.vehicles import build_vehicles
from fleetlake.operators.frames import materialize_lookup
from fleetlake.queries import audits, movement, reports
from fleetlake.session import MAX_BROADCAST_ROWS, configured
from fleetlake.sources.export import Export
from fleetlake.sources.landing import filter_event_files, read_landing_folder
from fleetlake.sources.tables import ChangeLogTable
from fleetlake.window import DateWindow
from tests.support import write_landing_file, frame, count_rows_read

SLOW_OPERATORS = re.compile("NestedLoop|CartesianProduct|EvalPython")


@pytest.fixture
def plan_of(capsys):
    def explain_and_check(df) -> str:
        df.explain("formatted")
        plan = capsys.readouterr().out
        assert not SLOW_OPERATORS.search(plan)
        return plan

    return explain_and_check


@pytest.fixture
def tables(spark, export) -> Export:
    return Export(spark, export)


def extract_shuffle_keys(plan: str) -> list[str]:
    """Return the first partitioning key of each hash shuffle in the plan."""
    return re.findall(r"Arguments: hashpartitioning\((\w+)", plan)


def test_build_fact_shuffles_events_once_and_broadcasts_small_periods_table(
    tables, plan_of
):
    plan = plan_of(
        build_fact(
            select_vehicle_events(clean_records(tables.raw_records())), tables.periods()
        )
    )
    assert extract_shuffle_keys(plan) == ["vehicle_id"]
    assert "BroadcastHashJoin LeftOuter" in plan


@pytest.mark.usefixtures("no_broadcasts")
def test_large_periods_table_uses_sort_merge_join(tables, plan_of):
    plan = plan_of(assign_period(tables.fact().select("event_at"), tables.periods()))
    assert "Broadcast" not in plan and "SortMergeJoin LeftOuter" in plan


@pytest.mark.parametrize(
    ("size", "join"),
    [(0, "BroadcastHashJoin"), (3, "BroadcastHashJoin"), (4, "SortMergeJoin")],
)
def test_materialize_lookup_selects_join_strategy_without_rescan(
    spark, plan_of, size, join
):
    df = frame(spark, {"id": "bigint"}, [(None,)] * size)
    lookups = []
    with configured(spark, {MAX_BROADCAST_ROWS.key: 3}):
        assert (
            count_rows_read(spark, lambda: lookups.append(materialize_lookup(df))) == 0
        )
    assert join in plan_of(spark.range(9).join(lookups[0], "id"))


def test_change_log_table_joins_on_key_without_extra_shuffle(spark, tmp_path, plan_of):
    table = ChangeLogTable(
        spark, str(tmp_path), {"value": "int", "id": "bigint"}, ["id"]
    )
    table.apply(frame(spark, table.schema, [(1, 1)]), 0)
    assert table.read().columns == ["value", "id"]
    assert extract_shuffle_keys(
        plan_of(table.read().join(spark.range(9), "id", "full"))
    ) == ["id", "id"]


@pytest.mark.parametrize("build", [build_vehicles, build_period_stats])
def test_dimension_and_mart_use_single_filtered_scan_and_partial_aggregation(
    tables, plan_of, build
):
    plan = plan_of(build(tables.fact()))
    assert extract_shuffle_keys(plan) == ["vehicle_id"] and "partial_min" in plan
    assert (
        len(re.findall(r"PushedFilters: .*EqualTo\(is_first", plan))
        == plan.count("ReadSchema")
        == 1
    )


def test_scan_prunes_nested_columns_and_pushes_down_filter(spark, export, plan_of):
    plan = plan_of(audits.lifecycle_violations(spark, export))
    assert (
        "ReadSchema: struct<event:string,on_entity:string,at_text:string,data:struct<id:string>>"
        in plan
    )
    assert "EqualTo(on_entity,vehicle)" in plan


def test_reporting_gaps_sorts_once_after_aggregation(spark, export, plan_of):
    operators = re.findall(
        r"^\(\d+\) (\w+)", plan_of(movement.reporting_gaps(spark, export)), re.MULTILINE
    )
    assert operators.count("Sort") == 1
    assert (
        operators.index("HashAggregate")
        < operators.index("Exchange")
        < operators.index("Sort")
    )


def test_top_n_limit_is_applied_before_shuffle(spark, export, plan_of):
    assert re.search(
        r"row_number\(\), 3, Partial",
        plan_of(reports.top_vehicles_per_period(spark, export)),
    )


@pytest.mark.parametrize(
    "query",
    [movement.vehicle_encounters, reports.period_overlaps, reports.period_utilization],
)
def test_distance_and_range_joins_are_equi_joins(spark, export, plan_of, query):
    assert re.search("HashJoin|SortMergeJoin", plan_of(query(spark, export)))


def test_files_outside_date_window_are_pruned(spark, tmp_path):
    for day in (1, 4, 5, 6, 9):
        write_landing_file(tmp_path, f"2024-03-0{day}-0-0-0-events.json", ["{}"])
    lines_df = filter_event_files(
        read_landing_folder(spark, str(tmp_path)),
        DateWindow(date(2024, 3, 5), date(2024, 3, 5)),
    )
    for day in (1, 9):
        (tmp_path / f"2024-03-0{day}-0-0-0-events.json").unlink()
    assert lines_df.count() == 3
