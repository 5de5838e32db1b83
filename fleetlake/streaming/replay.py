"""Replay an exported table through a streaming job, to test the job or backfill its tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from fleetlake import filesystem
from fleetlake.functions.files import file_date
from fleetlake.operators.frames import with_columns, repartition_if_small
from fleetlake.scratch import new_folder
from fleetlake.session import SHUFFLE_PARTITIONS, configured

Job = Callable[[DataFrame, str], DataStreamWriter]


def replay(df: DataFrame, file_column: str, job: Job, deliveries: int = 2) -> None:
    """Replay ``df`` unchanged in up to ``deliveries`` batches, ordered by file date and without splitting files.

    ``job`` takes the stream and a checkpoint directory. Its query is started for each batch and stops once it has
    caught up, so every batch after the first is a restart from the checkpoint.
    """
    spark = df.sparkSession
    root = new_folder(spark)
    batched_df = with_columns(
        repartition_if_small(df),
        delivery=_build_batch_number_expr(df, file_column, deliveries),
    )
    batched_df.write.partitionBy("delivery").parquet(f"{root}/outbox")

    filesystem.make_folder(spark, f"{root}/inbox")
    stream = (
        spark.readStream.schema(df.schema)
        .option("recursiveFileLookup", "true")
        .parquet(f"{root}/inbox")
    )
    writer = job(stream, f"{root}/checkpoint").trigger(availableNow=True)
    # Cap the state store partitions: Spark never coalesces them, and each one writes files in every batch.
    max_partitions = max(
        spark.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    )
    state_partition_conf = {
        SHUFFLE_PARTITIONS.key: min(SHUFFLE_PARTITIONS.of(spark), max_partitions)
    }
    for batch_dir in (f"delivery={batch_number}" for batch_number in range(deliveries)):
        if filesystem.exists(spark, f"{root}/outbox/{batch_dir}"):
            filesystem.rename(
                spark, f"{root}/outbox/{batch_dir}", f"{root}/inbox/{batch_dir}"
            )
            with configured(spark, state_partition_conf):
                query = writer.start()
            query.awaitTermination()


def _build_batch_number_expr(df: DataFrame, file_column: str, deliveries: int) -> str:
    """Build a SQL expression that assigns files to batches roughly evenly. File names sort by their date prefix."""
    percentiles = ", ".join(
        f"{batch_number / deliveries!r}D" for batch_number in range(deliveries)
    )
    quantiles_expr = (
        f"approx_percentile({file_date(file_column)}, array({percentiles}))"
    )
    start_dates = (
        df.select(file_column).distinct().selectExpr(quantiles_expr).first()[0] or []
    )
    return " + ".join(
        ["0", *(f"IF({file_column} >= '{day}', 1, 0)" for day in start_dates[1:])]
    )
