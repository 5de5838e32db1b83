"""Streaming results match batch results despite out-of-order records and a batch replayed after a crash."""

from __future__ import annotations

import time
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from fleetlake import scratch
from fleetlake.models.events import (
    clean_records,
    select_period_records,
    select_vehicle_events,
)
from fleetlake.models.fact import build_fact
from fleetlake.models.periods import build_periods
from fleetlake.queries import streams
from fleetlake.schemas import OPERATING_PERIODS, RAW_RECORDS
from fleetlake.sources.landing import read_landing_records, stream_landing_folder
from fleetlake.sources.warehouse import FACT, Warehouse
from fleetlake.streaming.fact import _Refresher, refresh_fact_continuously
from fleetlake.streaming.replay import Job
from fleetlake.streaming.spells import alert_table, raise_silence_alerts
from fleetlake.streaming.vehicle_state import position_table, track_latest_positions
from tests.exact_queries import EQUIVALENT_SQL
from tests.support import (
    DAY,
    assert_matches_sql,
    assert_same_rows,
    at,
    write_landing_file,
    files_under,
    frame,
    record,
    collect_sorted_rows,
    count_rows_read,
)

STREAMING_QUERIES = [
    query for query in EQUIVALENT_SQL if query.__module__ == streams.__name__
]


class Feeder:
    """Run a streaming job one micro-batch at a time, restarting from its checkpoint for each batch."""

    def __init__(self, spark, base_dir: Path, schema, job: Job):
        self.spark, self.inbox = spark, base_dir / "inbox"
        self.inbox.mkdir()
        stream_df = spark.readStream.schema(schema).parquet(str(self.inbox))
        self.writer = job(stream_df, str(base_dir / "checkpoint")).trigger(
            availableNow=True
        )

    def put(self, arrow_table) -> None:
        pq.write_table(
            arrow_table, self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet"
        )

    def catch_up(self) -> None:
        self.writer.start().awaitTermination()

    def send(self, *records: dict) -> None:
        self.put(
            frame(
                self.spark,
                RAW_RECORDS,
                [(*raw_record.values(), "file") for raw_record in records],
            ).toArrow()
        )
        self.catch_up()


def make_raw_record_runner(spark, base_dir: Path, job: Job) -> Feeder:
    return Feeder(spark, base_dir, frame(spark, RAW_RECORDS, []).schema, job)


def time_text(seconds: float) -> str:
    return f"{at(seconds).isoformat()}Z"


def replay_shuffled_with_crash(df: DataFrame, job: Job, base_dir: Path) -> None:
    runner = Feeder(df.sparkSession, base_dir, df.schema, job)
    arrow_table = df.toArrow()
    early_indices, late_indices = np.array_split(
        np.random.default_rng(0).permutation(len(arrow_table)), 2
    )
    runner.put(arrow_table.take(early_indices))
    runner.catch_up()
    runner.put(arrow_table.take(late_indices))
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        runner.catch_up()
    runner.catch_up()


def inject_batch_failure(foreach_batch):
    """Wrap foreachBatch so the second batch fails once, after its writes finish but before Spark commits it."""

    def foreach_batch_with_failure(
        writer: DataStreamWriter, process_batch
    ) -> DataStreamWriter:
        failing_batch_ids = {1}

        def process_and_fail_once(batch_df: DataFrame, batch_id: int) -> None:
            process_batch(batch_df, batch_id)
            if batch_id in failing_batch_ids:
                failing_batch_ids.clear()
                raise InterruptedError("simulated crash")

        return foreach_batch(writer, process_and_fail_once)

    return foreach_batch_with_failure


class TestShuffledArrivalAndAReplayedBatch:
    @pytest.fixture(scope="class")
    @staticmethod
    def check(spark, odd_export, tmp_path_factory):
        stream_dirs = [tmp_path_factory.mktemp("stream") for _ in STREAMING_QUERIES]

        def replay(df: DataFrame, _file_column: str, job: Job, **_) -> None:
            replay_shuffled_with_crash(df, job, stream_dirs.pop())

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(
                DataStreamWriter,
                "foreachBatch",
                inject_batch_failure(DataStreamWriter.foreachBatch),
            )
            patch.setattr(streams, "replay", replay)
            yield lambda query: assert_matches_sql(
                query(spark, odd_export), odd_export, EQUIVALENT_SQL[query]
            )

    @pytest.mark.parametrize("query", STREAMING_QUERIES)
    def test_matches_equivalent_sql(self, outcomes, query):
        outcomes[query].result()


def test_stream_reads_directly_from_landing_folder(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    positions = position_table(spark, str(tmp_path / "positions"))
    write_landing_file(
        landing_dir,
        "2024-03-05-0-0-0-events.json",
        [record("update", "bus", time_text(60), 2, 2), ""],
    )
    write_landing_file(
        landing_dir,
        "2024-03-06-0-0-0-events.json",
        [record("update", "bus", time_text(0), 1, 1)],
    )
    events_df = select_vehicle_events(
        clean_records(
            read_landing_records(
                stream_landing_folder(spark, str(landing_dir), max_files_per_batch=1)
            )
        )
    )
    writer = track_latest_positions(events_df, positions, str(tmp_path / "checkpoint"))
    writer.trigger(availableNow=True).start().awaitTermination()
    assert_same_rows(positions.read(), [("bus", at(60), 2.0, 2.0, "org")])


def test_fact_stream_inserts_updates_and_deletes_rows(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    runner = make_raw_record_runner(
        spark,
        tmp_path,
        lambda raw_df, checkpoint: refresh_fact_continuously(
            clean_records(raw_df), warehouse, checkpoint
        ),
    )

    def read_fact() -> DataFrame:
        return warehouse.fact.read().select("event_index", "operating_period_id")

    runner.send(
        record("register", "bus", time_text(0)),
        record("deregister", "bus", time_text(90_000)),
    )
    assert_same_rows(read_fact(), [(1, None), (2, None)])
    runner.send(
        record(
            "create",
            "op_1",
            time_text(99_000),
            start=time_text(0),
            finish=time_text(60),
        )
    )
    assert_same_rows(read_fact(), [(1, "op_1"), (2, None)])
    runner.send(record("update", "bus", time_text(200_000), 1, 1))
    assert_same_rows(read_fact(), [])


def test_new_shift_rewrites_only_affected_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: str(tmp_path / "scratch"))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    seconds_per_day = 86_400
    runner = make_raw_record_runner(
        spark,
        tmp_path,
        lambda raw_df, checkpoint: refresh_fact_continuously(
            clean_records(raw_df), warehouse, checkpoint
        ),
    )

    def make_shift(vehicle: str, day: int) -> list[dict]:
        event_types = ("register", "update", "update", "deregister")
        return [
            record(
                event_type, vehicle, time_text(day * seconds_per_day + step), 1, step
            )
            for step, event_type in enumerate(event_types)
        ]

    def make_period(period_id: str, start_day: int, end_day: int) -> dict:
        return record(
            "create",
            period_id,
            time_text(0),
            start=time_text(start_day * seconds_per_day),
            finish=time_text(end_day * seconds_per_day + 1),
        )

    def send_and_get_rewritten_days(*records: dict) -> list[int]:
        files_before = files_under(tmp_path / "warehouse" / FACT)
        runner.send(*records)
        assert not list((tmp_path / "scratch").iterdir())
        cleaned_df = clean_records(spark.read.parquet(str(runner.inbox)))
        expected_df = build_fact(
            select_vehicle_events(cleaned_df),
            build_periods(select_period_records(cleaned_df)),
        )
        assert_same_rows(
            warehouse.fact.read().drop("last_updated_at"),
            collect_sorted_rows(expected_df),
        )
        new_files = (
            files_under(tmp_path / "warehouse" / FACT).keys() - files_before.keys()
        )
        return sorted(
            {
                (date.fromisoformat(file.parent.name[-10:]) - DAY).days
                for file in new_files
            }
        )

    history = [
        event
        for vehicle in ("bus", "van")
        for day in (0, 1, 2, 3, 5)
        for event in make_shift(vehicle, day)
    ]
    assert send_and_get_rewritten_days(
        make_period("op_1", 1, 5), *history, *make_shift("van", 6)
    ) == [0, 1, 2, 3, 5, 6]
    assert send_and_get_rewritten_days(*make_shift("bus", 8)) == [5, 8]
    assert send_and_get_rewritten_days(*make_shift("bus", 4)) == [4, 5, 8]
    assert send_and_get_rewritten_days(
        make_period("op_0", 5, 5), make_period("op_2", 8, 8)
    ) == [3, 4, 5, 8]


def test_fact_stream_compares_only_partitions_with_unchanged_row_counts(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    compared_dates = []
    runner = make_raw_record_runner(
        spark,
        tmp_path,
        lambda raw_df, checkpoint: refresh_fact_continuously(
            clean_records(raw_df), warehouse, checkpoint
        ),
    )
    original_group_by = type(spark.range(0)).groupBy

    def spy_group_by(df: DataFrame, *keys):
        if "is_last_update" in keys:
            compared_dates.extend(row.event_date for row in df.collect())
        return original_group_by(df, *keys)

    monkeypatch.setattr(type(spark.range(0)), "groupBy", spy_group_by)
    for start in (0, 86_400):
        shift_events = enumerate(("register", "update", "deregister"), start)
        runner.send(
            *(
                record(event_type, "bus", time_text(second), 1, 1)
                for second, event_type in shift_events
            )
        )
    assert compared_dates == [DAY] * 6
    flags_df = warehouse.fact.read().select("event_index", "is_last_update")
    assert_same_rows(flags_df, [(index, index == 5) for index in range(1, 7)])


@pytest.mark.parametrize(("last_event", "passes"), [("update", 3), ("deregister", 7)])
def test_fact_stream_limits_scans_per_batch(
    spark, tmp_path, monkeypatch, last_event, passes
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    rows_read = []
    original_apply = _Refresher.apply
    monkeypatch.setattr(
        _Refresher,
        "apply",
        lambda *args: rows_read.append(
            count_rows_read(spark, lambda: original_apply(*args))
        ),
    )
    runner = make_raw_record_runner(
        spark,
        tmp_path,
        lambda raw_df, checkpoint: refresh_fact_continuously(
            clean_records(raw_df), warehouse, checkpoint
        ),
    )
    event_types = ("register", *["update"] * 998, last_event)
    events = [
        record(event_type, "bus", time_text(second), 1, 1)
        for second, event_type in enumerate(event_types)
    ]
    runner.send(
        record(
            "create", "op_1", time_text(0), start=time_text(0), finish=time_text(60)
        ),
        *events,
    )
    assert 0 < sum(rows_read) // len(events) <= passes


def test_fact_stream_handles_nulls_duplicates_and_batches_without_valid_records(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    runner = make_raw_record_runner(
        spark,
        tmp_path,
        lambda raw_df, checkpoint: refresh_fact_continuously(
            clean_records(raw_df), warehouse, checkpoint
        ),
    )
    # Synthetic records with a missing ID, an invalid timestamp or reversed period bounds.
    invalid_records = [
        record("register", None, time_text(0)),
        record("update", "bus", "noon"),
    ]
    reversed_period = record(
        "create", "op_1", time_text(9), start=time_text(60), finish=time_text(0)
    )
    shift_events = [
        record(event_type, "bus", time_text(second))
        for second, event_type in enumerate(("register", None, "deregister"))
    ]
    period = record(
        "create", "op_1", time_text(0), start=time_text(0), finish=time_text(60)
    )
    batches = [
        (invalid_records, 0, None),
        ([*shift_events, period] * 2, 6, "op_1"),
        (invalid_records, 6, "op_1"),
        ([reversed_period], 6, None),
    ]
    for records, expected_count, period_id in batches:
        runner.send(*records)
        fact_df = warehouse.fact.read().select("event_index", "operating_period_id")
        assert_same_rows(
            fact_df, [(index + 1, period_id) for index in range(expected_count)]
        )
    assert_same_rows(
        warehouse.periods.read().select("started_at", "ended_at"), [(at(60), at(0))]
    )


class SilenceAlertHarness:
    """Run the silence alert job with a test-controlled clock."""

    def __init__(self, spark, base_dir: Path):
        self.table = alert_table(spark, str(base_dir / "alerts"))
        self.seconds = 0
        self.feeder = make_raw_record_runner(spark, base_dir, self.job)

    def job(self, raw_df: DataFrame, checkpoint: str) -> DataStreamWriter:
        events_df = select_vehicle_events(clean_records(raw_df))
        return raise_silence_alerts(
            events_df, self.table, checkpoint, clock=lambda: at(self.seconds)
        )

    def alerts_at(self, seconds: int, *records: dict) -> DataFrame:
        self.seconds = seconds
        if records:
            self.feeder.send(*records)
        else:
            time.sleep(1)
            self.feeder.catch_up()
        return self.table.read().drop("event_date")


def test_alert_is_raised_cleared_and_retracted(spark, tmp_path):
    harness = SilenceAlertHarness(spark, tmp_path)
    first_batch = record("register", "bus", time_text(-200)), record(
        "update", "unregistered", time_text(-900)
    )
    assert harness.alerts_at(100, *first_batch).isEmpty()
    raised_df = harness.alerts_at(101, record("update", "unregistered", time_text(101)))
    assert_same_rows(raised_df, [("bus", at(-200), at(100), None)])
    cleared_df = harness.alerts_at(200, record("update", "bus", time_text(200)))
    assert_same_rows(cleared_df, [("bus", at(-200), at(100), at(200))])
    assert harness.alerts_at(210, record("update", "bus", time_text(-1))).isEmpty()


def test_future_timestamps_do_not_advance_clock_and_idle_stream_raises_alerts(
    spark, tmp_path
):
    harness = SilenceAlertHarness(spark, tmp_path)
    seconds_per_month = 30 * 86_400
    register_events = [
        record("register", vehicle, time_text(0)) for vehicle in ("bus", "fast clock")
    ]
    assert harness.alerts_at(
        30, *register_events, record("update", "fast clock", "2031-01-01T00:00:00Z")
    ).isEmpty()
    active_alerts = [
        ("bus", at(0), at(300), None),
        ("fast clock", at(30), at(330), None),
    ]
    assert_same_rows(harness.alerts_at(seconds_per_month), active_alerts)
    # This late deregister event falls within the history that the previous batch already summarized.
    assert_same_rows(
        harness.alerts_at(
            seconds_per_month, record("deregister", "bus", time_text(10))
        ),
        active_alerts[1:],
    )
    assert_same_rows(harness.alerts_at(seconds_per_month + 1), active_alerts[1:])


def test_streaming_queries_handle_boundary_conditions(spark, tmp_path):
    """The later of two deliveries contains a duplicate and an event that merges two sessions."""
    early_records = [
        record("register", "bus", time_text(0)),
        record("update", "bus", time_text(300), 2, 0),
        record("update", "bus", time_text(1500), 3, 0),
        record("register", "van", time_text(0)),
        record("update", "van", time_text(301), 1, 1),
        record("deregister", "van", time_text(902)),
    ]
    late_records = [
        early_records[1],
        record("update", "bus", time_text(300), 1, 0),
        record("update", "bus", time_text(900)),
    ]
    records_by_file = {
        "2024-03-05-0-0-0-events.json": early_records,
        "2024-03-06-0-0-0-events.json": late_records,
        "2024-03-07.json": late_records[:1],
    }
    raw_df = frame(
        spark,
        RAW_RECORDS,
        [
            (*raw_record.values(), filename)
            for filename, records in records_by_file.items()
            for raw_record in records
        ],
    )
    raw_df.write.parquet(f"{tmp_path}/raw_events.parquet")
    periods = [
        ("op_99", None, at(0), at(300), at(1500)),
        ("op_100", None, at(0), at(301), at(900)),
    ]
    frame(spark, OPERATING_PERIODS, periods).write.parquet(
        f"{tmp_path}/stored_periods.parquet"
    )

    full_windows = [("org", at(start), 7, 2, 1) for start in (-1800, -900, 0)]
    expected = {
        streams.stream_first_fix_delay: [
            ("bus", at(0), at(300), 300.0),
            ("van", at(0), None, None),
        ],
        streams.stream_activity_sessions: [
            ("bus", at(0), at(1500), 7, True),
            ("van", at(0), at(301), 2, True),
            ("van", at(902), at(902), 1, False),
        ],
        streams.stream_lifecycle_status: [
            ("bus", "active", at(0), at(1500), 7, False),
            ("van", "signed_off", at(902), at(902), 3, True),
        ],
        streams.stream_window_activity: [
            ("org", at(-2700), 5, 2, 0),
            *full_windows,
            ("org", at(900), 2, 1, 1),
        ],
        streams.stream_period_stats: [
            ("bus", "op_99", at(300), 1.0, 0.0, at(1500), 3.0, 0.0, 2 * 111.18957696),
            ("bus", "op_100", at(900), None, None, at(900), None, None, None),
            ("van", "op_100", at(301), 1.0, 1.0, at(301), 1.0, 1.0, 0.0),
        ],
        streams.stream_deduplicate: [
            ("bus", "register", at(0), "org", None, None),
            ("bus", "update", at(300), "org", 1.0, 0.0),
            ("bus", "update", at(300), "org", 2.0, 0.0),
            ("bus", "update", at(900), "org", None, None),
            ("bus", "update", at(1500), "org", 3.0, 0.0),
            ("van", "register", at(0), "org", None, None),
            ("van", "update", at(301), "org", 1.0, 1.0),
            ("van", "deregister", at(902), "org", None, None),
        ],
    }
    for query, expected_rows in expected.items():
        assert_same_rows(query(spark, str(tmp_path)), expected_rows)
