"""Table writes modify only the targeted data, recover from failures and are safe to retry."""

from __future__ import annotations

import json
import re
import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from fleetlake import filesystem, scratch
from fleetlake.models.events import flatten
from fleetlake.operators.frames import with_columns
from fleetlake.plans.sandbox import Sandbox
from fleetlake.scratch import materialize, scope, staged
from fleetlake.sources.array_objects import (
    import_array_objects,
    read_array_objects,
    write_array_objects,
)
from fleetlake.sources.export import Export
from fleetlake.sources.lake import Lake
from fleetlake.sources.tables import (
    ChangeLogTable,
    DailyTable,
    BucketedTable,
    Table,
    collect_distinct_dates,
)
from fleetlake.window import DateWindow
from tests.support import assert_same_rows, files_under, frame, collect_sorted_rows

DAILY_SCHEMA = {"name": "string", "event_date": "date"}
BUCKETED_SCHEMA = {"name": "string", "part": "int", "value": "int"}
MONDAY, TUESDAY, FRIDAY = (date(2024, 3, day) for day in (4, 5, 8))


@pytest.fixture
def daily(spark, tmp_path) -> DailyTable:
    table = DailyTable(spark, str(tmp_path), DAILY_SCHEMA)
    table.replace(
        frame(spark, DAILY_SCHEMA, [("a", MONDAY), ("b", TUESDAY), ("c", TUESDAY)])
    )
    return table


def test_missing_table_reads_as_empty_with_declared_schema(spark, tmp_path):
    table = DailyTable(spark, str(tmp_path / "absent"), DAILY_SCHEMA)
    assert table.read().dtypes == list(DAILY_SCHEMA.items())
    assert table.read().isEmpty() and table.last_day() is None


def test_replace_partitions_preserves_other_partition_files(spark, tmp_path, daily):
    monday_files = files_under(tmp_path / f"event_date={MONDAY}")
    daily.replace_partitions(
        frame(spark, DAILY_SCHEMA, [("d", TUESDAY), ("e", FRIDAY)])
    )
    assert files_under(tmp_path / f"event_date={MONDAY}") == monday_files
    assert_same_rows(
        daily.read(DateWindow(TUESDAY, FRIDAY)), [("d", TUESDAY), ("e", FRIDAY)]
    )
    assert len(daily.read(DateWindow(MONDAY, MONDAY)).inputFiles()) == 1


def test_replace_removes_all_existing_partitions(spark, daily):
    daily.replace(frame(spark, DAILY_SCHEMA, [("d", MONDAY)]))
    assert_same_rows(daily.read(), [("d", MONDAY)])
    assert daily.last_day() == MONDAY
    daily.replace(frame(spark, DAILY_SCHEMA, []))
    assert daily.read().isEmpty() and daily.last_day() is None


def test_failed_write_leaves_table_unchanged(daily):
    rows_before = collect_sorted_rows(daily.read())
    with pytest.raises(PySparkException, match="lost"):
        daily.replace(
            with_columns(
                daily.read(), name="IF(name = 'c', string(raise_error('lost')), name)"
            )
        )
    assert_same_rows(daily.read(), rows_before)


def test_retrying_interrupted_append_writes_rows_exactly_once(
    spark, daily, monkeypatch
):
    batch_df = frame(spark, DAILY_SCHEMA, [("a", MONDAY), ("e", FRIDAY)])
    rows_before = collect_sorted_rows(daily.read())
    original_move_files = filesystem.move_files

    def move_files_and_fail(*args) -> None:
        original_move_files(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "move_files", move_files_and_fail)
        daily.append_once(batch_df, "batch-1")
    for _ in range(2):
        daily.append_once(batch_df, "batch-1")
    assert_same_rows(daily.read(), rows_before + collect_sorted_rows(batch_df))


def test_upsert_replaces_whole_rows_and_rewrites_only_affected_buckets(spark, tmp_path):
    existing_rows = [(name, part, 1) for name in (None, *"abcdefgh") for part in (1, 2)]
    BucketedTable(
        spark, str(tmp_path), BUCKETED_SCHEMA, ["name", "part"], "name", buckets=5
    ).replace(frame(spark, BUCKETED_SCHEMA, existing_rows))
    files_before = files_under(tmp_path)

    reopened_table = BucketedTable(
        spark, str(tmp_path), BUCKETED_SCHEMA, ["name", "part"], "name", buckets=64
    )
    changes = [("a", 1, None), ("a", 3, 9), (None, 2, 9)]
    for _ in range(2):
        reopened_table.upsert(frame(spark, BUCKETED_SCHEMA, changes))
        assert_same_rows(
            reopened_table.read(),
            {row[:2]: row for row in existing_rows + changes}.values(),
        )
    assert (
        len(files_before.items() - files_under(tmp_path).items())
        <= 2
        < len(files_before)
    )


@pytest.mark.parametrize("job", ["upsert", "compact"])
def test_crash_during_partition_swap_loses_no_rows(spark, tmp_path, monkeypatch, job):
    table = DailyTable(spark, str(tmp_path), DAILY_SCHEMA, keys=["name", "event_date"])
    for token in "ab":
        table.append_once(
            frame(spark, DAILY_SCHEMA, [(token, MONDAY), (token, TUESDAY)]), token
        )
    incoming_rows = [("a", MONDAY), ("c", MONDAY)] if job == "upsert" else []
    expected = {*collect_sorted_rows(table.read()), *incoming_rows}

    def run_job() -> None:
        (
            table.upsert(frame(spark, DAILY_SCHEMA, incoming_rows))
            if incoming_rows
            else table.compact(rows_per_file=10)
        )

    def delete_partition_and_fail(*_) -> None:
        shutil.rmtree(tmp_path / f"event_date={MONDAY}")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_overwrite", delete_partition_and_fail)
        run_job()
    for _ in range(2):
        run_job()
        assert_same_rows(table.read(), expected)


def test_recover_completes_interrupted_revision_for_selected_partitions_only(
    spark, tmp_path, daily, monkeypatch
):
    revised_df = frame(
        spark, DAILY_SCHEMA, [("x", MONDAY), ("y", TUESDAY), ("z", FRIDAY)]
    )
    monday_files = files_under(tmp_path / f"event_date={MONDAY}")

    def delete_partition_and_fail(*_) -> None:
        shutil.rmtree(tmp_path / f"event_date={TUESDAY}")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_overwrite", delete_partition_and_fail)
        daily.revise(
            revised_df,
            lambda staged_df: collect_distinct_dates(staged_df.filter("name > 'x'")),
            lambda existing_df: existing_df.filter("name = 'b'"),
        )
    daily.recover()
    assert_same_rows(
        daily.read(), [("a", MONDAY), ("b", TUESDAY), ("y", TUESDAY), ("z", FRIDAY)]
    )
    assert files_under(tmp_path / f"event_date={MONDAY}") == monday_files


def test_compaction_limits_file_size_and_count_and_skips_compact_partitions(
    spark, tmp_path
):
    table = DailyTable(spark, str(tmp_path), DAILY_SCHEMA, file_format="json")
    table.replace(
        frame(spark, DAILY_SCHEMA, [("same", MONDAY)] * 95 + [("tidy", FRIDAY)] * 10)
    )
    for token in "abc":
        table.append_once(
            frame(spark, DAILY_SCHEMA, [(token, TUESDAY), (None, TUESDAY)]), token
        )
    rows_before = collect_sorted_rows(table.read())
    friday_files = files_under(tmp_path / f"event_date={FRIDAY}")

    assert table.compact(rows_per_file=10) == [str(MONDAY), str(TUESDAY)]
    assert_same_rows(table.read(), rows_before)
    monday_row_counts, tuesday_row_counts = (
        [
            len(file.read_text().splitlines())
            for file in files_under(tmp_path / f"event_date={day}")
        ]
        for day in (MONDAY, TUESDAY)
    )
    assert (
        max(monday_row_counts) <= 10
        and len(monday_row_counts) <= 20
        and tuesday_row_counts == [6]
    )
    compacted_files = files_under(tmp_path)
    assert friday_files.items() <= compacted_files.items()
    assert (
        table.compact(rows_per_file=10) == []
        and files_under(tmp_path) == compacted_files
    )


def test_compaction_shuffles_only_small_partitions(spark, tmp_path, monkeypatch):
    table = DailyTable(spark, str(tmp_path), DAILY_SCHEMA, file_format="json")
    for token in "abc":
        table.append_once(
            frame(
                spark, DAILY_SCHEMA, [(token, MONDAY)] * 101 + [(token, TUESDAY)] * 2
            ),
            token,
        )
    rows_before = collect_sorted_rows(table.read())
    shuffled_dates = []
    original_repartition = type(table.read()).repartition

    def spy_repartition(df, *keys):
        shuffled_dates.extend(row.event_date for row in df.collect())
        return original_repartition(df, *keys)

    monkeypatch.setattr(type(table.read()), "repartition", spy_repartition)
    assert table.compact(rows_per_file=10) == [str(MONDAY), str(TUESDAY)]
    assert shuffled_dates == [TUESDAY] * 6
    assert_same_rows(table.read(), rows_before)
    assert table.compact(rows_per_file=10) == []


def test_sandbox_deliveries_are_small_and_compact_to_plain_json(
    spark, tmp_path, monkeypatch, odd_export
):
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: str(tmp_path))
    sandbox = Sandbox(spark, odd_export)
    sandbox.restore_raw_as_delivered()
    delivered_bytes = sum(
        file.stat().st_size for file in files_under(tmp_path, "[0-9]*-part-*")
    )
    sandbox.lake.raw.compact(rows_per_file=50)
    compacted_files = list(tmp_path.rglob("event_date=*/part-*.json"))
    assert (
        0 < delivered_bytes < sum(file.stat().st_size for file in compacted_files) / 2
    )
    assert all(
        json.loads(line)["source_file"]
        for file in compacted_files
        for line in file.read_bytes().splitlines()
    )
    assert_same_rows(
        flatten(sandbox.lake.raw.read()),
        collect_sorted_rows(flatten(sandbox.export.raw_layer())),
    )


def test_change_log_writes_only_changes_and_merges_once_per_cycle(spark, tmp_path):
    table = ChangeLogTable(spark, str(tmp_path), BUCKETED_SCHEMA, ["name"], slots=3)
    expected = {}
    batches = [
        (0, [None, *"abcdef"]),
        (1, "a"),
        (2, "ag"),
        (3, "b"),
        (3, "b"),
        (4, [None]),
        (5, ""),
        (0, "a"),
    ]
    for batch_id, names in batches:
        changes, files_before = {
            name: (name, batch_id, None) for name in names
        }, files_under(tmp_path)
        table.apply(frame(spark, BUCKETED_SCHEMA, changes.values()), batch_id)
        assert_same_rows(table.read(), (expected := expected | changes).values())
        rows_written = sum(
            pq.read_metadata(file).num_rows
            for file in files_under(tmp_path).keys() - files_before.keys()
        )
        assert rows_written == len(changes if batch_id % 3 else expected)


def test_lake_rejects_unknown_layer(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown layer"):
        Lake(spark, str(tmp_path)).layer_path("marts")


def test_array_objects_round_trip(spark, tmp_path, odd_export):
    raw_df = Export(spark, odd_export).raw_layer()
    output_dir = str(tmp_path / "arrays")
    write_array_objects(raw_df, output_dir, records_per_object=100)
    object_keys = [
        path.relative_to(output_dir).as_posix()
        for path in tmp_path.glob("arrays/*/[!.]*")
    ]
    assert "2024-03-07/data-2.json" in object_keys
    assert all(
        re.fullmatch(r"\d{4}-\d\d-\d\d/data-\d+\.json", key) for key in object_keys
    )
    events_df = import_array_objects(
        read_array_objects(spark, output_dir), Lake(spark, str(tmp_path / "lake"))
    )
    assert events_df.selectExpr("max(element_no)").first()[0] == 100
    expected_df = raw_df.select(
        "event",
        "on_entity",
        "event_at",
        "organization_id",
        "data.id",
        "data.location.lng",
    )
    columns = (
        "event",
        "event_entity_type",
        "event_at",
        "organization_id",
        "entity_id",
        "longitude",
    )
    assert_same_rows(events_df.select(*columns), collect_sorted_rows(expected_df))


def test_staged_deletes_only_its_own_files_on_exit(spark):
    outer_df = materialize(spark.range(3))
    with staged(spark.range(3)) as staged_df:
        staged_file = staged_df.inputFiles()[0]
    assert not filesystem.exists(spark, staged_file)
    assert outer_df.count() == 3


def test_scope_deletes_only_its_own_scratch_files_on_exit(spark):
    outer_df = materialize(spark.range(3))
    with scope(), staged(outer_df):
        inner_file = materialize(outer_df).inputFiles()[0]
    assert not filesystem.exists(spark, inner_file) and outer_df.count() == 3


def test_list_names_preserves_special_characters_and_skips_hidden_files(
    spark, tmp_path
):
    assert (
        filesystem.list_names(spark, str(tmp_path))
        == filesystem.list_names(spark, f"{tmp_path}/missing")
        == []
    )
    names = ["a b", "a%20b", "a,b", "day=1", "two\nlines", "what?#"]
    for name in (*names, "_SUCCESS", ".hidden"):
        (tmp_path / name).touch()
    assert filesystem.list_names(spark, str(tmp_path)) == names
