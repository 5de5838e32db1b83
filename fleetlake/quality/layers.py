"""Audits and reconciliation of the raw layer and the warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from fleetlake.functions.times import day_series, parse_time
from fleetlake.models.events import IS_UPDATE
from fleetlake.models.period_stats import MART_KEY, build_period_stats
from fleetlake.models.periods import PERIOD_ID
from fleetlake.operators.frames import with_columns, aggregate_by
from fleetlake.schemas import VEHICLES_OP_STATS, content_columns
from fleetlake.scratch import materialize


def count_landed_records(
    raw: DataFrame, keys: list[str], **extra_aggs: str
) -> DataFrame:
    """Group raw records by ``keys`` and return the record count, any ``extra_aggs`` and the event time range."""
    parsed = with_columns(raw, event_at=parse_time("at_text"))
    return aggregate_by(
        parsed,
        keys,
        records="count(*)",
        **extra_aggs,
        first_at="min(event_at)",
        last_at="max(event_at)",
    )


def compute_day_coverage(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Classify each day in the raw layer's date range as ``missing``, ``loaded`` into the fact table or ``pending``."""
    count_exprs = {
        "records": "count(*)",
        "vehicle_records": "count_if(on_entity = 'vehicle')",
        "period_records": "count_if(on_entity = 'operating_period')",
    }
    landed_counts = materialize(aggregate_by(raw, ["event_date"], **count_exprs))
    date_range = aggregate_by(
        landed_counts, [], first_day="min(event_date)", last_day="max(event_date)"
    )
    date_spine = date_range.selectExpr(
        f"explode({day_series('first_day', 'last_day')}) AS event_date"
    )
    loaded_days = fact.selectExpr("event_date", "true AS is_loaded").distinct()
    return (
        date_spine.join(landed_counts, "event_date", "left")
        .join(loaded_days, "event_date", "left")
        .selectExpr(
            "event_date",
            *(f"coalesce({name}, 0) AS {name}" for name in count_exprs),
            "CASE WHEN records IS NULL THEN 'missing' WHEN is_loaded THEN 'loaded' ELSE 'pending' END AS status",
        )
    )


def find_duplicate_deliveries(events: DataFrame) -> DataFrame:
    """Find duplicate events by vehicle, event type and timestamp. Multiple ``positions`` indicate a conflict.

    Duplicates are rare, so a first pass finds candidates by shuffling only a hash of each event key. The expensive
    distinct counts then run on the candidates alone, grouped by the full key to resolve hash collisions.
    """
    event_keys = ["vehicle_id", "event", "event_at"]
    hashed = with_columns(events, event_hash=f"xxhash64({', '.join(event_keys)})")
    duplicate_hashes = materialize(
        hashed.groupBy("event_hash").count().filter("count > 1").drop("count")
    )
    candidate_counts = aggregate_by(
        hashed.join(duplicate_hashes, "event_hash", "left_semi"),
        event_keys,
        copies="count(*)",
        files="count(DISTINCT source_file)",
        positions="count(DISTINCT struct(latitude, longitude))",
    )
    return candidate_counts.filter("copies > 1")


def reconcile(events: DataFrame, fact: DataFrame) -> DataFrame:
    """Reconcile raw vehicle events with the fact table by day, counting rows and matched and unmatched vehicles."""
    combined = events.selectExpr(
        "date(event_at) AS event_date", "vehicle_id", "true AS is_raw"
    ).unionByName(fact.selectExpr("event_date", "vehicle_id", "false AS is_raw"))
    vehicle_counts = aggregate_by(
        combined,
        ["event_date", "vehicle_id"],
        in_raw="count_if(is_raw)",
        in_fact="count_if(NOT is_raw)",
    )
    return aggregate_by(
        vehicle_counts,
        ["event_date"],
        raw_rows="sum(in_raw)",
        fact_rows="sum(in_fact)",
        vehicles_in_both="count_if(in_raw > 0 AND in_fact > 0)",
        vehicles_raw_only="count_if(in_fact = 0)",
        vehicles_fact_only="count_if(in_raw = 0)",
    )


def summarize_fact_by_day(fact: DataFrame) -> DataFrame:
    """Return summary statistics for each event date in the fact table."""
    return aggregate_by(
        fact,
        ["event_date"],
        fact_rows="count(*)",
        vehicles="count(DISTINCT vehicle_id)",
        rows_in_period=f"count({PERIOD_ID})",
        first_updates="count_if(is_first_update)",
        max_event_index="max(event_index)",
    )


def check_integrity(
    periods: DataFrame, fact: DataFrame, vehicles: DataFrame, mart: DataFrame
) -> DataFrame:
    """Run seven integrity checks for orphaned keys, duplicate first-update flags and pairs missing from the mart.

    The fact table is scanned once and aggregated to one row per vehicle-period pair before any comparison.
    """
    fact_counts = fact.selectExpr(
        *MART_KEY,
        "1 AS fact_rows",
        f"int({IS_UPDATE}) AS updates",
        "int(is_first_update) AS firsts",
    )
    mart_counts = mart.selectExpr(*MART_KEY, "1 AS mart_rows")
    pair_counts = materialize(
        _union_and_sum([fact_counts, mart_counts], list(MART_KEY))
    )

    by_vehicle = _union_and_sum(
        [pair_counts.drop(PERIOD_ID), vehicles.selectExpr("vehicle_id", "1 AS known")],
        ["vehicle_id"],
    )
    in_period = pair_counts.filter(f"{PERIOD_ID} IS NOT NULL")
    by_period = _union_and_sum(
        [in_period.drop("vehicle_id"), periods.selectExpr(PERIOD_ID, "1 AS known")],
        [PERIOD_ID],
    )
    reports = (
        _count_check_violations(
            by_vehicle,
            fact_vehicle_unknown="IF(known = 0, fact_rows, 0)",
            fact_first_flag_repeated="int(firsts > 1)",
            vehicle_without_events="IF(fact_rows = 0, known, 0)",
        ),
        _count_check_violations(
            by_period,
            fact_period_unknown="IF(known = 0, fact_rows, 0)",
            mart_period_unknown="IF(known = 0, mart_rows, 0)",
        ),
        _count_check_violations(
            in_period,
            mart_pair_not_in_fact="IF(fact_rows = 0, mart_rows, 0)",
            fact_pair_not_in_mart="int(updates > 0 AND mart_rows = 0)",
        ),
    )
    return reduce(DataFrame.unionByName, reports)


def detect_mart_drift(
    mart: DataFrame, fact: DataFrame, tolerance_km: float = 0.001
) -> DataFrame:
    """Return the mart rows that a full refresh from the fact table would change.

    Upserts never delete, so the mart drifts over time. A vehicle-period pair is ``missing`` if absent from the mart,
    ``orphaned`` if the fact table no longer produces it, or ``stale`` if a timestamp, coordinate or distance differs.
    """
    endpoint_columns = ", ".join(
        name
        for name in content_columns(VEHICLES_OP_STATS)
        if name.startswith(("first_", "last_"))
    )

    def select_for_diff(df: DataFrame, alias: str) -> DataFrame:
        return df.selectExpr(
            *MART_KEY,
            f"struct({endpoint_columns}) AS {alias}",
            f"distance_km AS {alias}_km",
        )

    same_distance = f"coalesce(abs(stored_km - rebuilt_km) <= {tolerance_km!r}D, stored_km <=> rebuilt_km)"
    status_expr = f"""CASE WHEN stored IS NULL THEN 'missing' WHEN rebuilt IS NULL THEN 'orphaned'
        WHEN NOT (stored <=> rebuilt AND {same_distance}) THEN 'stale' END"""
    joined = select_for_diff(mart, "stored").join(
        select_for_diff(build_period_stats(fact), "rebuilt"), list(MART_KEY), "full"
    )
    return joined.selectExpr(
        *MART_KEY, f"{status_expr} AS status", "stored_km", "rebuilt_km"
    ).filter("status IS NOT NULL")


def _union_and_sum(dfs: list[DataFrame], keys: list[str]) -> DataFrame:
    """Union DataFrames of counts and sum them by key. This acts as a full outer join without the risk of skew."""
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    sum_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name in combined.columns
        if name not in keys
    }
    return aggregate_by(combined, keys, **sum_exprs)


def _count_check_violations(df: DataFrame, **checks: str) -> DataFrame:
    totals = aggregate_by(
        df, [], **{name: f"coalesce(sum({expr}), 0)" for name, expr in checks.items()}
    )
    return totals.unpivot([], list(checks), "check_name", "violations")
