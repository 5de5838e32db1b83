"""Forecast each organization's active vehicles for every hour of a week.

The week is modeled as 48 slots: 24 weekday hours and 24 weekend hours. A slot's baseline is the organization's
overall mean times the global daily and weekly seasonality. The organization's slot mean is shrunk towards that
baseline according to its signal-to-noise ratio (empirical Bayes), so a large or very regular fleet keeps its own
profile while a small one falls back to the global profile.
"""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

from pyspark.sql import DataFrame

from fleetlake.functions.times import MICROS_PER_HOUR, bucket_start
from fleetlake.learning.holdout import TEST_DAYS, Holdout
from fleetlake.operators.frames import with_columns, aggregate_by
from fleetlake.scratch import materialize

_HOURS_PER_DAY = 24
_SLOT_EXPR = f"hour(hour_at) + IF(weekday(hour_at) >= 5, {_HOURS_PER_DAY}, 0)"
# Global seasonality stays close to flat until about this many vehicle hours have been observed.
_FLAT_PRIOR_VEHICLE_HOURS = 500


def forecast_active_vehicles(fact_df: DataFrame) -> DataFrame:
    """Return each organization's actual and predicted vehicle counts for the 168 hours of the holdout week."""
    holdout = Holdout.of(fact_df)
    bucketed_df = with_columns(
        fact_df.filter("organization_id IS NOT NULL"),
        hour_at=bucket_start("event_at", MICROS_PER_HOUR),
    )
    hourly_df = materialize(
        aggregate_by(
            bucketed_df,
            ["organization_id", "hour_at"],
            actual_vehicles="count(DISTINCT vehicle_id)",
        )
    )
    slot_forecast_df = _fit(
        with_columns(
            hourly_df.filter(f"NOT {holdout.is_test('hour_at')}"), slot=_SLOT_EXPR
        ),
        holdout,
    )

    test_start = f"TIMESTAMP_NTZ '{holdout.test_start} 00:00:00'"
    hours_expr = f"transform(sequence(0, {TEST_DAYS * _HOURS_PER_DAY - 1}), passed -> {test_start} + make_dt_interval(0, passed))"
    forecast_df = slot_forecast_df.selectExpr(
        "*", f"explode({hours_expr}) AS hour_at"
    ).filter(f"slot = {_SLOT_EXPR}")
    actual_df = hourly_df.filter(holdout.is_test("hour_at"))
    return forecast_df.join(
        actual_df, ["organization_id", "hour_at"], "left"
    ).selectExpr(
        "organization_id",
        "hour_at",
        "coalesce(actual_vehicles, 0) AS actual_vehicles",
        "predicted_vehicles",
    )


def _fit(train_df: DataFrame, holdout: Holdout) -> DataFrame:
    """Return one prediction per organization and slot. Hours missing from the training data count as zero vehicles."""
    weekend_days = sum(
        (holdout.first_day + timedelta(days=day)).weekday() >= 5
        for day in range(holdout.training_days)
    )
    day_counts = (holdout.training_days - weekend_days, weekend_days)
    seasonality = _compute_global_seasonality(
        dict(aggregate_by(train_df, ["slot"], total="sum(actual_vehicles)").collect()),
        day_counts,
    )

    # Add a zero row for every organization and slot so that slots with no activity are forecast too.
    organizations_df = train_df.select("organization_id").distinct()
    zeros_df = organizations_df.selectExpr(
        "*",
        f"explode(sequence(0, {2 * _HOURS_PER_DAY - 1})) AS slot",
        "0L AS actual_vehicles",
    )
    sums_df = aggregate_by(
        train_df.drop("hour_at").unionByName(zeros_df),
        ["organization_id", "slot"],
        total="sum(actual_vehicles)",
        squares="sum(pow(actual_vehicles, 2))",
    )
    org_window = "OVER (PARTITION BY organization_id ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    with_days_df = with_columns(
        sums_df, days=f"IF(slot < {_HOURS_PER_DAY}, {day_counts[0]}, {day_counts[1]})"
    )
    factor_literals = ", ".join(f"{factor!r}D" for factor in seasonality)
    squared_deviations_expr = "squares - try_divide(pow(total, 2), days)"
    stats_df = with_columns(
        with_days_df,
        own="try_divide(total, days)",
        common=f"sum(total) {org_window} / sum(days) {org_window} * array({factor_literals})[slot]",
        variance=f"try_divide(sum({squared_deviations_expr}) {org_window}, sum(greatest(days - 1, 0)) {org_window})",
    )
    with_noise_df = with_columns(
        stats_df,
        noise="try_divide(greatest(variance, 0D), IF(variance IS NULL, NULL, days))",
    )
    with_signal_df = with_columns(
        with_noise_df,
        signal=f"greatest(avg(pow(own - common, 2) - noise) {org_window}, 0D)",
    )
    adjustment_expr = (
        "coalesce(try_divide(signal, signal + noise) * (own - common), 0D)"
    )
    return with_signal_df.selectExpr(
        "organization_id",
        "slot",
        f"greatest(common + {adjustment_expr}, 0D) AS predicted_vehicles",
    )


def _compute_global_seasonality(
    slot_totals: dict[int, int], day_counts: tuple[int, int]
) -> list[float]:
    """Return each slot's activity relative to the mean across all fleets: hour-of-day factor times day-type factor."""
    by_hour, by_day_type = Counter(), Counter()
    for slot, total in slot_totals.items():
        by_hour[slot % _HOURS_PER_DAY] += total
        by_day_type[slot // _HOURS_PER_DAY] += total
    prior = _FLAT_PRIOR_VEHICLE_HOURS
    grand_total = sum(slot_totals.values())

    def compute_factor(observed: int, time_fraction: float) -> float:
        return (
            (observed / time_fraction + prior) / (grand_total + prior)
            if time_fraction
            else 1.0
        )

    return [
        compute_factor(by_hour[hour], 1 / _HOURS_PER_DAY)
        * compute_factor(
            by_day_type[day_type], day_counts[day_type] / max(sum(day_counts), 1)
        )
        for day_type in (0, 1)
        for hour in range(_HOURS_PER_DAY)
    ]
