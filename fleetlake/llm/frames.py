"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    least,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    when,
)

from fleetlake.operators.frames import fits_broadcast
from fleetlake.scratch import materialize
from fleetlake.session import SHUFFLE_PARTITIONS, Setting

# With this set to N, a group is hot if it has over 1/N of the rows, so at most N are hot. Hot groups are broadcast.
MAX_HOT_GROUPS = Setting("spark.fleetlake.llm.hotGroups", 20_000)
_MEMBERS_PER_REPLICA = 16


def sanitize_text(name: str = "text") -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 bytes with replacement characters."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias(name)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(col("doc_id").cast("long"), sanitize_text())


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the row count allows, else a sort-merge join. Expects materialized, fixed-width rows."""
    return broadcast(df) if fits_broadcast(df, df.count()) else df.hint("merge")


def semi_join_documents(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep documents whose id is in the materialized ``ids``. Text is shuffled only if ``ids`` cannot be broadcast."""
    return documents.join(
        broadcast_if_small(ids.select("doc_id")), "doc_id", "left_semi"
    ).select(documents["*"])


def anti_join_documents(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop documents whose id is in the materialized ``ids``. This is the complement of :func:`semi_join_documents`."""
    return documents.join(
        broadcast_if_small(ids.select("doc_id")), "doc_id", "left_anti"
    ).select(documents["*"])


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Deduplicate on ``doc_id``, dropping null ids and keeping the row with the lexicographically greatest text.

    If the ids are already unique, this costs one pass over them and shuffles no text.
    """
    valid_docs = documents.filter(col("doc_id").isNotNull())
    duplicate_ids = (
        valid_docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return valid_docs
    duplicate_ids = materialize(duplicate_ids)
    rows = semi_join_documents(valid_docs, duplicate_ids).select(
        "doc_id", "text", struct("*").alias("row")
    )
    deduped = rows.groupBy("doc_id").agg(
        max_by("row", struct("text", col("row").cast("string"))).alias("row")
    )
    return anti_join_documents(valid_docs, duplicate_ids).union(deduped.select("row.*"))


def join_groups(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], scatter_by: str = "doc_id"
) -> DataFrame:
    """Left join ``groups`` onto ``df``, avoiding skew from large groups.

    ``groups`` must be a narrow, materialized DataFrame with one row per key and the group's row count in ``members``.
    """
    if fits_broadcast(groups, groups.count()):
        return df.join(broadcast(groups), list(keys), "left")
    return join_many_groups(df, groups, keys, scatter_by)


def find_hot_groups(groups: DataFrame) -> DataFrame:
    """Filter the materialized ``groups`` to those with a disproportionate share of the total ``members``."""
    total = groups.agg(F.sum("members")).first()[0] or 0
    return groups.filter(
        col("members") > total // MAX_HOT_GROUPS.of(groups.sparkSession)
    )


def join_many_groups(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], scatter_by: str = "doc_id"
) -> DataFrame:
    """Implement :func:`join_groups` when ``groups`` is too large to broadcast.

    Only hot groups are broadcast. Their rows are salted by ``scatter_by`` in the shuffle join for the other groups.
    """
    keys = list(keys)
    value_cols = [name for name in groups.columns if name not in keys]
    hot = find_hot_groups(groups).select(*keys, struct(*value_cols).alias("_hot"))
    # This salt is always 0. A literal would be constant-folded into a filter and dropped from the shuffle keys.
    others = groups.select(
        *keys,
        (col("members") < 0).cast("int").alias("_salt"),
        struct(*value_cols).alias("_other"),
    )
    return (
        df.join(broadcast(hot), keys, "left")
        .withColumn(
            "_salt", when(col("_hot").isNull(), 0).otherwise(F.hash(scatter_by))
        )
        .join(others.hint("merge"), [*keys, "_salt"], "left")
        .select(
            *df.columns,
            *(
                coalesce(f"_hot.{name}", f"_other.{name}").alias(name)
                for name in value_cols
            ),
        )
    )


def replica_count(spark: SparkSession) -> Column:
    """Return the replication factor for a group's canonical row, to spread its ``members`` comparisons across tasks."""
    return least(
        ceil(col("members") / _MEMBERS_PER_REPLICA),
        lit(8 * SHUFFLE_PARTITIONS.of(spark)),
    )


def aggregate_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Materialize duplicate keys with their row count (``members``) and ``aggregates``, for :func:`join_groups`."""
    return materialize(
        df.groupBy(*keys)
        .agg(count("*").alias("members"), *aggregates)
        .filter("members > 1")
    )


def get_rows_with_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return rows with a duplicate key, each with its group's ``members`` count and ``aggregates``."""
    return join_groups(
        df, aggregate_duplicate_keys(df, keys, *aggregates), keys
    ).filter(col("members").isNotNull())
