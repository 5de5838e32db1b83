"""Small DataFrame helpers shared across layers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from fleetlake.schemas import Schema
from fleetlake.scratch import materialize
from fleetlake.session import MAX_BROADCAST_ROWS


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in schema.items()
    )
    return spark.sql(f"SELECT {columns} WHERE false")


def with_columns(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns from SQL expressions."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def with_column_once(rows: DataFrame, name: str, expression: str) -> DataFrame:
    """Add a column from an expensive expression, evaluating it only once per row.

    Catalyst inlines a regular projection into every downstream filter that references it. Wrapping the expression
    in a generator prevents this.
    """
    return rows.selectExpr("*", f"explode(array({expression})) AS {name}")


def aggregate_by(rows: DataFrame, keys: Sequence[str], **aggregates: str) -> DataFrame:
    """Group by ``keys`` (empty for a global aggregation) and compute named SQL aggregates."""
    return rows.groupBy(*keys).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in aggregates.items())
    )


def observe_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an observation that collects named SQL aggregates on write, avoiding an extra pass.

    Write the returned DataFrame unmodified before reading the metrics: the observation blocks until then.
    """
    observation = Observation()
    return (
        rows.observe(
            observation,
            *(F.expr(expr).alias(name) for name, expr in aggregates.items()),
        ),
        observation,
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from the left side."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    return left.join(
        right.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())


def fits_broadcast(rows: DataFrame, row_bound: int) -> bool:
    return row_bound <= MAX_BROADCAST_ROWS.of(rows.sparkSession)


def broadcast_if_small(rows: DataFrame, row_bound: int) -> DataFrame:
    """Hint a broadcast join if ``row_bound``, a guaranteed maximum row count, is within the limit, else sort-merge.

    A sort-merge input is materialized first, since Spark splits a skewed join only if neither side ends in an aggregate.
    """
    return (
        broadcast(rows)
        if fits_broadcast(rows, row_bound)
        else materialize(rows).hint("merge")
    )


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a lookup table and broadcast it if its row count is within the limit."""
    rows, observation = observe_metrics(rows, size="count(*)")
    lookup_df = materialize(rows)
    return (
        broadcast(lookup_df)
        if fits_broadcast(lookup_df, observation.get["size"])
        else lookup_df.hint("merge")
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are left unchanged."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or rows.rdd.getNumPartitions() > parallelism:
        return rows
    # Count files rather than splits: a Parquet file's read parallelism is limited by its number of row groups.
    return (
        rows if len(rows.inputFiles()) >= parallelism else rows.repartition(parallelism)
    )
