"""Micro-batch helpers shared by all streaming jobs.

A job takes a streaming DataFrame, its tables and a checkpoint directory, and returns a ``DataStreamWriter``; the caller
sets the trigger and starts it. Records can arrive days late and must still be processed, so no job sets a watermark.
State that grows with fleet size is kept in Spark's state store. State that grows over time is kept in tables, where a
batch rewrites only the affected date partitions. Batches are idempotent, so replaying one creates no duplicates.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from fleetlake import filesystem
from fleetlake.scratch import scope, staged
from fleetlake.sources.tables import ChangeLogTable


def for_each_batch(
    stream: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, str], object],
    reduce: Callable[[DataFrame], DataFrame] = lambda df: df,
    output_mode: str = "append",
) -> DataStreamWriter:
    """Call ``process_batch`` with each micro-batch, after ``reduce``, and an idempotency token stable across replays.

    The batch is materialized once and passed in the caller's session, since the stream's session disables adaptive
    query execution. Scratch directories are removed when the batch completes.
    """
    spark = stream.sparkSession

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(filesystem.read_text(spark, f"{checkpoint}/metadata"))[
            "id"
        ]
        with scope(), staged(reduce(batch_df), spark) as staged_df:
            process_batch(staged_df, f"{stream_id}-{batch_id}")

    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle_batch)
    )


def parse_batch_id(batch_token: str) -> int:
    return int(batch_token.rpartition("-")[2])


def upsert_aggregates(
    aggregates: DataFrame, table: ChangeLogTable, checkpoint: str
) -> DataStreamWriter:
    """Keep a table in sync with a streaming aggregation by upserting only the groups each batch changes."""
    return for_each_batch(
        aggregates,
        checkpoint,
        lambda changed_df, batch_token: table.apply(
            changed_df, parse_batch_id(batch_token)
        ),
        output_mode="update",
    )
