"""End-to-end tests for the refresh job, using real landing files and a dataset small enough to verify by hand."""

from __future__ import annotations

import json
import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from fleetlake import cli, scratch
from fleetlake.models.events import clean_records
from fleetlake.plans import loads
from fleetlake.plans.maintenance import describe_snapshots, restore_warehouse
from fleetlake.plans.refresh import RefreshJob
from fleetlake.plans.request import FULL_REFRESH, INCREMENTAL, RELOAD, RunRequest
from fleetlake.schemas import RAW_RECORDS, VEHICLES_EVENTS
from fleetlake.session import KEY_BUCKETS, configured
from fleetlake.sources.array_objects import write_array_objects
from fleetlake.sources.lake import Lake
from fleetlake.sources.landing import read_landing_folder
from fleetlake.sources.warehouse import (
    CORE_TABLES,
    FACT,
    MART,
    PERIODS,
    TABLES,
    VEHICLES,
    Warehouse,
)
from fleetlake.window import DateWindow
from tests.support import (
    assert_same_rows,
    write_landing_file,
    files_under,
    frame,
    record,
    collect_sorted_rows,
    count_rows_read,
)

ONE_DEGREE_KM = 111.18957696


def make_timestamp(day: int, clock: str) -> str:
    return f"2024-03-{day:02}T{clock}:00Z"


def make_shift_records(vehicle: str, day: int, hour: str = "10") -> list[dict]:
    """Build the records for a short shift with a consistent lifecycle, moving the vehicle one degree north."""
    return [
        record("register", vehicle, make_timestamp(day, f"{hour}:00")),
        record("update", vehicle, make_timestamp(day, f"{hour}:10"), 0, 0),
        record("update", vehicle, make_timestamp(day, f"{hour}:20"), 1, 0),
        record("deregister", vehicle, make_timestamp(day, f"{hour}:30")),
    ]


FILES = {
    "2024-03-05-5-0-0-events.json": [
        record(
            "create",
            "op_9",
            make_timestamp(5, "06:00"),
            start=make_timestamp(5, "01:00"),
            finish=make_timestamp(5, "02:00"),
        ),
        record(
            "revise",
            "op_9",
            make_timestamp(5, "07:00"),
            start=make_timestamp(5, "08:00"),
            finish=make_timestamp(5, "12:00"),
        ),
        record(
            "create",
            "op_10",
            make_timestamp(5, "07:00"),
            start=make_timestamp(5, "12:00"),
            finish=make_timestamp(5, "13:00"),
        ),
        record(
            "create",
            "op_11",
            make_timestamp(5, "07:00"),
            start=make_timestamp(6, "00:00"),
            finish=make_timestamp(9, "00:00"),
        ),
    ],
    "2024-03-05-12-0-0-events.json": [
        record("update", "bus", make_timestamp(5, "08:00"), 10, 0),
        record("register", "bus", make_timestamp(5, "08:00")),
        record("register", "bus", make_timestamp(5, "09:00")),
        record("update", "bus", make_timestamp(5, "11:00"), 12, 0),
        record("update", "bus", make_timestamp(5, "12:00"), 13, 0),
        record("update", "bus", make_timestamp(5, "14:00"), 14, 0),
        record("deregister", "bus", make_timestamp(5, "15:00")),
        record("register", "parked", make_timestamp(5, "08:00")),
        record("deregister", "parked", make_timestamp(5, "09:00")),
        *make_shift_records("never registered", 5)[1:],
        *make_shift_records("still driving", 5)[:-1],
        # A blank line and two intentionally invalid lines.
        "",
        '{"event":"upd',
        record("update", "bus", "yesterday"),
    ],
    # The file name's timestamp is late on March 5, but its events are dated March 6.
    "2024-03-05-23-0-0-events.json": make_shift_records("night owl", 6, "01"),
    "2024-03-06-12-0-0 a+b.json": make_shift_records("taxi", 6),
    "2024-03-06-12-0-0-events.json.tmp": make_shift_records("half uploaded", 6),
}
EXPECTED_MART_ROWS = [
    ("bus", "op_9", 2 * ONE_DEGREE_KM),
    ("bus", "op_10", 0.0),
    ("night owl", "op_11", ONE_DEGREE_KM),
    ("taxi", "op_11", ONE_DEGREE_KM),
]


class PipelineEnvironment:
    """Test environment with a landing folder, a lake and a warehouse under one root directory."""

    def __init__(self, spark, root: Path):
        self.spark, self.root = spark, root
        self.lake = Lake(spark, str(root / "lake"))
        self.warehouse = Warehouse(spark, str(root / "warehouse"))

    def run(self, request: RunRequest):
        lines_df = read_landing_folder(self.spark, str(self.root / "landing"))
        return RefreshJob(self.lake, self.warehouse, lines_df).run(request)

    def command(
        self, *args: str, folders: tuple[str, ...] = ("landing", "lake", "warehouse")
    ) -> None:
        cli.main([*args, *(f"--{folder}={self.root / folder}" for folder in folders)])

    def distances(self):
        return self.warehouse.table(MART).select(
            "vehicle_id", "operating_period_id", "distance_km"
        )


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> PipelineEnvironment:
    """Return a shared environment after its initial full refresh. Tests must not modify it."""
    env = PipelineEnvironment(spark, tmp_path_factory.mktemp("site"))
    for file_name, lines in FILES.items():
        write_landing_file(env.root / "landing", file_name, lines)
    env.command(
        "refresh",
        "--mode=full_refresh",
        "--run-date=2024-03-07",
        "--database=telemetry",
    )
    return env


@pytest.fixture
def site(spark, loaded, tmp_path) -> PipelineEnvironment:
    return PipelineEnvironment(spark, shutil.copytree(loaded.root, tmp_path / "site"))


def test_partitions_records_by_event_date_and_quarantines_bad_lines(loaded):
    counts_by_file_df = (
        loaded.lake.raw.read(DateWindow(start=date(2024, 3, 6)))
        .groupBy("source_file")
        .count()
    )
    assert_same_rows(
        counts_by_file_df,
        [("2024-03-05-23-0-0-events.json", 4), ("2024-03-06-12-0-0 a+b.json", 4)],
    )
    quarantined_df = loaded.lake.read_quarantine("lines").select("file_name", "reason")
    assert_same_rows(
        quarantined_df,
        [
            ("2024-03-05-12-0-0-events.json", reason)
            for reason in ("malformed", "bad_time")
        ],
    )


def test_keeps_latest_record_per_period(loaded):
    revised_df = loaded.warehouse.table(PERIODS, "operating_period_id = 'op_9'")
    assert_same_rows(
        revised_df.selectExpr("hour(created_at)", "hour(started_at)", "hour(ended_at)"),
        [(7, 8, 12)],
    )


def test_assigns_event_index_period_and_flags(loaded):
    flags_expr = "concat(int(is_first_update), int(is_last_update), int(is_first_op_update), int(is_last_op_update))"
    bus_df = loaded.warehouse.table(FACT, "vehicle_id = 'bus'")
    assert_same_rows(
        bus_df.selectExpr("event_index", "event", "operating_period_id", flags_expr),
        [
            (1, "register", "op_9", "0000"),
            (2, "update", "op_9", "1010"),
            (3, "register", "op_9", "0000"),
            (4, "update", "op_9", "0001"),
            (5, "update", "op_10", "0011"),
            (6, "update", None, "0100"),
            (7, "deregister", None, "0000"),
        ],
    )


def test_fact_requires_consistent_lifecycle_and_dimension_requires_updates(loaded):
    fact_ids_df = loaded.warehouse.table(FACT).select("vehicle_id").distinct()
    assert_same_rows(fact_ids_df, zip(["bus", "parked", "night owl", "taxi"]))
    vehicles_df = loaded.warehouse.sql(
        f"SELECT vehicle_id, hour(registered_at), last_location_latitude FROM {VEHICLES}"
    )
    assert_same_rows(
        vehicles_df, [("bus", 8, 14.0), ("night owl", 1, 1.0), ("taxi", 10, 1.0)]
    )


def test_mart_contains_straight_line_distance_per_period(loaded):
    assert_same_rows(loaded.distances(), EXPECTED_MART_ROWS)


def test_snapshots_match_tables_and_rows_share_load_timestamp(loaded):
    for name in CORE_TABLES:
        assert loaded.lake.copy_dates(name) == [date(2024, 3, 7)]
        assert_same_rows(
            loaded.lake.read_copies(name).drop("run_date"),
            collect_sorted_rows(loaded.warehouse.table(name)),
        )
    timestamps_sql = " UNION ".join(
        f"SELECT last_updated_at FROM {name}" for name in TABLES
    )
    assert loaded.warehouse.sql(timestamps_sql).count() == 1


def test_published_tables_are_readable_from_catalog(spark, loaded):
    for name in TABLES:
        table_df = loaded.warehouse.table(name)
        assert_same_rows(
            spark.table(f"telemetry.{name}").select(*table_df.columns),
            collect_sorted_rows(table_df),
        )


def test_failed_quality_checks_log_warnings(loaded, caplog):
    with loads.checked_batch(loaded.lake.raw.read()):
        warnings = [" ".join(message.split()[:4]) for message in caplog.messages]
    assert warnings == ["period_event: 1 of 4", "lifecycle: 2 of 6"]


def make_raw_df(spark, records: list[dict]):
    return frame(
        spark, RAW_RECORDS, [(*event.values(), "file") for event in records]
    ).coalesce(1)


def test_load_periods_skips_data_pages_without_period_records(spark, tmp_path):
    env = PipelineEnvironment(spark, tmp_path)
    run = RunRequest(RELOAD, "2024-03-08", "2024-03-05", "2024-03-05").begin()
    events = [
        *make_shift_records("bus", 5),
        record("open", "north", make_timestamp(5, "10:00")) | {"on": "depot"},
    ] * 10_000
    with loads.checked_batch(
        make_raw_df(spark, [*FILES["2024-03-05-5-0-0-events.json"], *events])
    ) as batch:
        assert (
            0
            < count_rows_read(
                spark, lambda: loads.load_periods(run, batch, env.lake, env.warehouse)
            )
            < len(events)
        )
    assert env.warehouse.table(PERIODS).count() == 3


@pytest.mark.parametrize(
    "entities",
    [[], [None], [None, "", "Operating_Period", "vehicle", "operating_period"] * 2],
)
def test_batch_keeps_all_records_regardless_of_entity_type(spark, entities):
    # Synthetic records with null IDs and unexpected entity types.
    raw_df = make_raw_df(
        spark,
        [
            record(None, None, make_timestamp(5, "10:00")) | {"on": entity}
            for entity in entities
        ],
    )
    with loads.checked_batch(raw_df) as batch:
        assert_same_rows(
            batch.records,
            collect_sorted_rows(
                clean_records(raw_df).drop("source_file", "event_date")
            ),
        )
        assert (batch.size, batch.about_periods.count()) == (
            len(entities),
            entities.count("operating_period"),
        )


def test_refresh_does_not_rescan_newly_ingested_raw_data(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: str(tmp_path / "scratch"))
    env = PipelineEnvironment(spark, tmp_path)
    events = make_shift_records("still driving", 5)[:-1] * 300
    write_landing_file(tmp_path / "landing", "2024-03-05-12-0-0-events.json", events)
    # Expect four scans: one to parse the lines, and one each for the raw layer, the quality checks and the fact table.
    assert count_rows_read(
        spark, lambda: env.run(RunRequest(FULL_REFRESH, "2024-03-07"))
    ) == 4 * len(events)
    assert env.lake.raw.read().count() == len(events) and not list(
        (tmp_path / "scratch").iterdir()
    )


@pytest.mark.parametrize("vehicles", [[], ["van"]])
def test_full_refresh_includes_raw_partitions_without_landing_files(
    spark, site, vehicles
):
    write_landing_file(
        site.root / "recent",
        "events.json",
        [event for vehicle in vehicles for event in make_shift_records(vehicle, 6)],
    )
    lines_df = read_landing_folder(spark, str(site.root / "recent"))
    RefreshJob(site.lake, site.warehouse, lines_df).run(
        RunRequest(FULL_REFRESH, "2024-03-08", drop_tables=True)
    )
    second_day_rows = [
        (vehicle, "op_11", ONE_DEGREE_KM) for vehicle in vehicles
    ] or EXPECTED_MART_ROWS[2:]
    assert_same_rows(site.distances(), EXPECTED_MART_ROWS[:2] + second_day_rows)
    assert site.warehouse.table(FACT).count() == 9 + 4 * len(second_day_rows)


def test_custom_raw_source_overrides_ingested_records(spark, loaded, tmp_path):
    env = PipelineEnvironment(spark, tmp_path)
    write_landing_file(
        tmp_path / "landing", "events.json", make_shift_records("van", 6)
    )
    job = RefreshJob(
        env.lake,
        env.warehouse,
        read_landing_folder(spark, f"{tmp_path}/landing"),
        loaded.lake.raw.read,
    )
    job.run(RunRequest(FULL_REFRESH, "2024-03-08"))
    assert_same_rows(env.distances(), EXPECTED_MART_ROWS)
    assert env.lake.raw.read().count() == 4


def test_resumed_run_matches_uninterrupted_run_on_edge_cases(spark, tmp_path, caplog):
    # Synthetic edge cases: nulls, unusual strings, extreme numbers and a truncated line.
    edge_cases = [
        *(
            event
            for vehicle in (None, "", 'a"\n\0', "\ud800")
            for event in make_shift_records(vehicle, 5)
        ),
        record(None, "", make_timestamp(5, "10:15")) | {"organization_id": None},
        record("update", "", make_timestamp(5, "10:15")) | {"on": None},
        record("update", "", make_timestamp(5, "10:15")) | {"data": None},
        record("update", "", "2024-03-06T00:15:00.000001+14:00", -0.0, 5e-324),
        json.dumps(record("update", "", make_timestamp(5, "10:16"), 77, 0)).replace(
            "77", "1e999"
        ),
        record(
            "create",
            "op_0",
            "0001-01-01T00:00:00Z",
            start="dawn",
            finish=make_timestamp(5, "12:00"),
        ),
        '{"event":"upd',
    ]
    write_landing_file(
        tmp_path / "landing",
        "events.json",
        [*FILES["2024-03-05-5-0-0-events.json"], *edge_cases] * 2,
    )
    lines_df = read_landing_folder(spark, str(tmp_path / "landing"))
    request = RunRequest(FULL_REFRESH, "2024-03-07")

    def run_pipeline(*stop_steps: str) -> tuple[list, list[str]]:
        env = PipelineEnvironment(spark, tmp_path / stop_steps[0])
        caplog.clear()
        for step in stop_steps:
            RefreshJob(env.lake, env.warehouse, lines_df).run(request, stop_after=step)
        return [
            collect_sorted_rows(env.warehouse.table(name).drop("last_updated_at"))
            for name in TABLES
        ], caplog.messages

    tables, warnings = run_pipeline("mart")
    assert all(tables) and warnings
    assert run_pipeline("raw", "mart") == (tables, warnings)


def test_reload_is_idempotent_and_leaves_other_partitions_unchanged(site):
    write_landing_file(
        site.root / "landing",
        "2024-03-07-0-0-0-events.json",
        make_shift_records("late", 6),
    )
    other_partitions = [
        site.root / table / "event_date=2024-03-05"
        for table in ("lake/raw", f"warehouse/{FACT}")
    ]
    files_before = list(map(files_under, other_partitions))
    mart_files = files_under(site.root / "warehouse" / MART)
    for _ in range(2):
        site.run(RunRequest(RELOAD, "2024-03-08", "2024-03-06", "2024-03-06"))
        assert_same_rows(
            site.distances(), [*EXPECTED_MART_ROWS, ("late", "op_11", ONE_DEGREE_KM)]
        )
        assert site.warehouse.table(FACT, "event_date = '2024-03-06'").count() == 12
    assert list(map(files_under, other_partitions)) == files_before
    assert (
        len(mart_files.items() - files_under(site.root / "warehouse" / MART).items())
        == 1
        < len(mart_files)
    )


def test_run_failing_after_fact_load_resumes_with_original_window(site, monkeypatch):
    def fail(*_) -> None:
        raise InterruptedError

    write_landing_file(
        site.root / "landing",
        "2024-03-08-12-0-0-events.json",
        make_shift_records("van", 8),
    )
    request = RunRequest(INCREMENTAL, "2024-03-09")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(loads, "load_vehicles", fail)
        site.run(request)
    assert site.warehouse.fact.last_day() == date(2024, 3, 8)

    assert site.run(request).window == DateWindow(date(2024, 3, 7), date(2024, 3, 8))
    assert_same_rows(
        site.distances(), [*EXPECTED_MART_ROWS, ("van", "op_11", ONE_DEGREE_KM)]
    )
    files_after_resume = files_under(site.root, "*")
    assert site.run(request).window.is_empty
    assert files_under(site.root, "*") == files_after_resume


def test_window_without_records_leaves_tables_unchanged(site):
    files_before = files_under(site.root / "warehouse")
    site.run(RunRequest(RELOAD, "2024-03-08", "2024-01-01", "2024-01-31"))
    assert files_under(site.root / "warehouse") == files_before


def test_drop_tables_clears_previous_loads_and_lenient_keeps_incomplete_lifecycles(
    site,
):
    site.command("refresh", "--run-date=2024-03-06", "--drop-tables", "--lenient")
    incomplete_lifecycle_rows = [
        (vehicle, "op_9", ONE_DEGREE_KM)
        for vehicle in ("never registered", "still driving")
    ]
    assert_same_rows(
        site.distances(), EXPECTED_MART_ROWS[:2] + incomplete_lifecycle_rows
    )


def test_fail_on_bad_lines_aborts_before_writing_and_does_not_block_next_run(site):
    files_before = files_under(site.root)
    with pytest.raises(PySparkException, match="line in 2024-03-05-12-0-0-events.json"):
        site.command(
            "refresh",
            "--mode=reload",
            "--from=2024-03-05",
            "--to=2024-03-05",
            "--fail-on-bad-lines",
        )
    assert files_under(site.root) == files_before
    site.run(
        RunRequest(RELOAD, "2024-03-08", "2024-03-05", "2024-03-05", last_step="raw")
    )
    assert (
        site.lake.read_quarantine("lines")
        .filter("load = '2024-03-05_2024-03-05'")
        .count()
        == 2
    )


def test_cli_rejects_invalid_parameters_before_creating_files(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        PipelineEnvironment(spark, tmp_path).command(
            "refresh", "--mode=reload", "--from=2024-03-05"
        )
    assert "reload_to must be a date" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_repair_reassigns_events_of_deleted_period_and_is_idempotent(site, capsys):
    site.warehouse.periods.replace(
        site.warehouse.table(PERIODS, "operating_period_id != 'op_10'")
    )
    for moved_count, renumbered_count in ((1, 2), (0, 0)):
        site.command("repair", "--rebuild-mart", folders=("warehouse",))
        assert (
            capsys.readouterr().out
            == f"{moved_count} rows moved to another period, {renumbered_count} rows renumbered\n"
        )
    assert_same_rows(
        site.distances(), [("bus", "op_9", 3 * ONE_DEGREE_KM), *EXPECTED_MART_ROWS[2:]]
    )


def test_legacy_raw_load_reads_only_objects_in_date_window(spark, loaded, tmp_path):
    env = PipelineEnvironment(spark, tmp_path)
    arrays_dir = tmp_path / "arrays"
    write_array_objects(loaded.lake.raw.read(), str(arrays_dir), records_per_object=5)
    # Both objects are intentionally truncated.
    for day in ("2024-03-05", "2024-03-06"):
        write_landing_file(arrays_dir / day, "data-99.json", ['[{"event":'])
    reload_args = ("--mode=reload", "--from=2024-03-01", "--to=2024-03-05")
    env.command(
        "refresh",
        *reload_args,
        f"--raw-arrays={arrays_dir}",
        folders=("lake", "warehouse"),
    )
    assert_same_rows(env.distances(), EXPECTED_MART_ROWS[:2])
    assert_same_rows(
        env.lake.read_quarantine("objects").select("object_key"),
        [("2024-03-05/data-99.json",)],
    )


def test_rebuild_mart_overwrites_only_periods_in_date_range(site, capsys):
    site.warehouse.fact.rewrite(
        site.warehouse.fact.days(), lambda df: df.filter("vehicle_id = 'taxi'")
    )
    files_before = files_under(site.root)
    with pytest.raises(SystemExit):
        site.command(
            "rebuild-mart",
            "--from=2024-03-06",
            "--to=2024-03-05",
            folders=("warehouse",),
        )
    assert (
        "before it starts" in capsys.readouterr().err
        and files_under(site.root) == files_before
    )

    site.command("rebuild-mart", "--from=2024-03-06", folders=("warehouse",))
    assert_same_rows(site.distances(), [*EXPECTED_MART_ROWS[:2], EXPECTED_MART_ROWS[3]])
    assert len(files_before.items() - files_under(site.root).items()) == 1
    site.command("rebuild-mart", folders=("warehouse",))
    assert_same_rows(site.distances(), EXPECTED_MART_ROWS[3:])


def test_retention_preserves_referential_integrity(site):
    def collect_ids(table: str) -> set[str]:
        return {row[0] for row in collect_sorted_rows(site.warehouse.table(table))}

    recent_bus_df = site.warehouse.table(MART, "vehicle_id = 'taxi'").replace(
        {"taxi": "bus", "op_11": "op_9"}
    )
    site.warehouse.mart.upsert(recent_bus_df)
    retained_partitions = [
        site.root / table / "event_date=2024-03-06"
        for table in ("lake/raw", f"warehouse/{FACT}")
    ]
    files_before = list(map(files_under, retained_partitions))
    site.command("retain", "--keep-from=2024-03-06", folders=("lake", "warehouse"))
    assert list(
        map(files_under, retained_partitions)
    ) == files_before and not files_under(site.root, "event_date=2024-03-05/part-*")
    assert_same_rows(
        site.distances(), [("bus", "op_9", ONE_DEGREE_KM), *EXPECTED_MART_ROWS[2:]]
    )
    assert (collect_ids(VEHICLES), collect_ids(PERIODS)) == (
        {"bus", "night owl", "taxi"},
        {"op_9", "op_11"},
    )

    files_after_retention = files_under(site.root)
    site.command("retain", "--keep-from=2024-03-06", folders=("lake", "warehouse"))
    assert files_under(site.root) == files_after_retention
    site.command("retain", "--keep-from=2025-01-01", folders=("lake", "warehouse"))
    assert not any(map(collect_ids, TABLES)) and all(
        table.exists() for table in site.warehouse.tables.values()
    )


def test_restore_rolls_back_to_run_date_with_new_bucket_count(spark, site):
    original_rows = {
        name: collect_sorted_rows(site.warehouse.table(name)) for name in CORE_TABLES
    }
    write_landing_file(
        site.root / "landing",
        "2024-03-07-0-0-0-events.json",
        make_shift_records("late", 6),
    )
    site.run(RunRequest(RELOAD, "2024-03-08", "2024-03-06", "2024-03-06"))
    site.warehouse.publish("restored")
    snapshots_df = describe_snapshots(site.lake).selectExpr(
        "table_name", "day(run_date)", "row_count", "distinct_ids"
    )
    first_run_snapshots = [(PERIODS, 7, 3, 3), (FACT, 7, 17, 4), (VEHICLES, 7, 3, 3)]
    assert_same_rows(
        snapshots_df,
        [
            *first_run_snapshots,
            (PERIODS, 8, 0, 0),
            (FACT, 8, 12, 3),
            (VEHICLES, 8, 3, 3),
        ],
    )
    all_files = files_under(site.root)
    lake_files = files_under(site.root / "lake")
    with pytest.raises(SystemExit):
        site.command("restore", "--as-of=2024-03-06", folders=("lake", "warehouse"))
    assert files_under(site.root) == all_files

    with configured(spark, {KEY_BUCKETS.key: 3}):
        site.command(
            "restore",
            "--as-of=2024-03-07",
            "--database=restored",
            folders=("lake", "warehouse"),
        )
    restored_env = PipelineEnvironment(spark, site.root)
    assert {
        name: collect_sorted_rows(restored_env.warehouse.table(name))
        for name in CORE_TABLES
    } == original_rows
    assert_same_rows(restored_env.distances(), EXPECTED_MART_ROWS)
    assert (
        files_under(site.root / "lake") == lake_files
        and "bucket_of_3" in spark.table(f"restored.{VEHICLES}").columns
    )
    restored_env.warehouse.drop("restored")
    assert not spark.catalog.listTables("restored") and not files_under(
        site.root / "warehouse"
    )


def write_fact_snapshot(
    env: PipelineEnvironment, run_day: int, event_days: list[int | None]
) -> None:
    """Write a fact snapshot to the lake with one row per entry in ``event_days``, using ``run_day`` as the event index."""
    rows = [
        {"event_index": run_day, "event_date": day and date(2024, 3, day)}
        for day in event_days
    ]
    env.lake.write_copy(
        FACT, date(2024, 3, run_day), frame(env.spark, VEHICLES_EVENTS, rows)
    )


@pytest.mark.parametrize("large_copy", [10, 11])
def test_restore_scans_oldest_and_superseded_snapshots_at_most_once(
    spark, tmp_path, large_copy
):
    env = PipelineEnvironment(spark, tmp_path)
    num_rows = 500
    for run_day, event_day in ((10, 4), (11, 5), (12, 5)):
        write_fact_snapshot(
            env, run_day, [event_day] * (num_rows if run_day == large_copy else 1)
        )
    assert (
        0
        < count_rows_read(
            spark, lambda: restore_warehouse(env.lake, env.warehouse, date(2024, 3, 12))
        )
        < 2 * num_rows
    )
    source_snapshots_df = (
        env.warehouse.table(FACT)
        .selectExpr("day(event_date)", "event_index")
        .distinct()
    )
    assert_same_rows(source_snapshots_df, [(4, 10), (5, 12)])


def test_restore_replaces_whole_partitions_keeps_duplicates_and_drops_null_dates(
    spark, tmp_path
):
    env = PipelineEnvironment(spark, tmp_path)
    for run_day, event_days in {
        10: [1, 1, 2, 3, None],
        11: [2, 2, 3, None],
        12: [],
        13: [3, 4],
        14: [1],
    }.items():
        write_fact_snapshot(env, run_day, event_days)
    expected = {
        10: [(1, 10), (1, 10), (2, 10), (3, 10)],
        13: [(1, 10), (1, 10), (2, 11), (2, 11), (3, 13), (4, 13)],
    }
    for as_of, rows in expected.items():
        restore_warehouse(env.lake, env.warehouse, date(2024, 3, as_of))
        assert_same_rows(
            env.warehouse.table(FACT).selectExpr("day(event_date)", "event_index"), rows
        )


def test_watch_ingests_each_landing_file_exactly_once(spark, loaded, tmp_path):
    env = PipelineEnvironment(spark, tmp_path)
    for file_names in (list(FILES)[:2], list(FILES)[2:]):
        for file_name in file_names:
            write_landing_file(tmp_path / "landing", file_name, FILES[file_name])
        env.command("watch", "--once", folders=("landing", "lake", "checkpoint"))
    assert_same_rows(env.lake.raw.read(), collect_sorted_rows(loaded.lake.raw.read()))
    assert env.lake.read_quarantine("lines").count() == 2


def test_cli_sql_list_and_query_commands(spark, loaded, export, tmp_path, capsys):
    loaded.command(
        "sql",
        f"SELECT max_by(vehicle_id, distance_km) FROM {MART}",
        folders=("warehouse",),
    )
    assert "|bus " in capsys.readouterr().out
    cli.main(["list"])
    assert "displacement_units" in capsys.readouterr().out
    cli.main(
        ["query", "quality_report", f"--export={export}", f"--output={tmp_path}/report"]
    )
    assert spark.read.parquet(f"{tmp_path}/report").count() == 6
