"""Predict a vehicle's next reported position using dead reckoning with a learned gain.

Constant-velocity extrapolation overshoots because vehicles turn and stop. The model learns the fraction of the
extrapolated displacement that is actually traveled, per feature bucket (speed and prediction horizon). It uses the
median for robustness to position outliers, and shrinks it towards the default gain when a bucket has few examples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from fleetlake.analytics.tracks import (
    POINT_COLUMNS,
    REPORTING_GAP_SECONDS,
    build_deduplicated_track,
)
from fleetlake.functions.geo import distance_from
from fleetlake.functions.times import seconds_between
from fleetlake.learning.holdout import Holdout
from fleetlake.operators.frames import with_columns, aggregate_by
from fleetlake.operators.timeline import lead_row, lag_row
from fleetlake.scratch import materialize

# Both features use a clamped log2 scale, so there are at most 11 x 9 buckets.
_FEATURE_BUCKETS = {
    "speed_class": f"int(least(log2(1 + 3600 * {distance_from('before')} / seconds_behind), 10))",
    "horizon_class": "int(least(greatest(round(log2(seconds_ahead / seconds_behind)), -4), 4))",
}
_DEFAULT_GAIN = 1.0
# Weight of the default gain, in examples, when it is averaged with a bucket's median.
_PRIOR_EXAMPLES = 3


def predict_next_positions(fact_df: DataFrame) -> DataFrame:
    """Return the actual and predicted position of each holdout GPS fix that closely follows two earlier fixes."""
    is_test = Holdout.of(fact_df).is_test("target.event_at")
    steps_df = materialize(_steps(fact_df))
    # The gain table has one row per feature bucket, so it is small enough to broadcast.
    test_df = steps_df.filter(is_test).join(
        broadcast(_fit(steps_df.filter(f"NOT {is_test}"))),
        list(_FEATURE_BUCKETS),
        "left",
    )
    gain_expr = f"coalesce(gain, {_DEFAULT_GAIN}D)"
    return test_df.selectExpr(
        "vehicle_id",
        *(f"target.{column}" for column in POINT_COLUMNS),
        f"least(greatest(latitude + {gain_expr} * north, -90D), 90D) AS predicted_latitude",
        f"{_wrap_longitude(f'longitude + {gain_expr} * east')} AS predicted_longitude",
    )


def _wrap_longitude(longitude: str) -> str:
    return f"({longitude} - 360 * round(({longitude}) / 360))"


def _steps(fact_df: DataFrame) -> DataFrame:
    """Return each GPS fix with the next fix (``target``) and its extrapolated displacement (``north``, ``east``)."""
    track_df = build_deduplicated_track(fact_df).annotate(
        before=lag_row(*POINT_COLUMNS), target=lead_row(*POINT_COLUMNS)
    )
    intervals_df = with_columns(
        track_df,
        seconds_behind=seconds_between("before.event_at", "event_at"),
        seconds_ahead=seconds_between("event_at", "target.event_at"),
    ).filter(
        f"seconds_behind <= {REPORTING_GAP_SECONDS} AND seconds_ahead <= {REPORTING_GAP_SECONDS}"
    )
    return with_columns(
        intervals_df,
        north="(latitude - before.latitude) * seconds_ahead / seconds_behind",
        east=f"{_wrap_longitude('longitude - before.longitude')} * seconds_ahead / seconds_behind",
        **_FEATURE_BUCKETS,
    ).select(
        "vehicle_id",
        "latitude",
        "longitude",
        "target",
        "north",
        "east",
        *_FEATURE_BUCKETS,
    )


def _fit(steps_df: DataFrame) -> DataFrame:
    """Estimate the gain per feature bucket from a histogram with bin width 0.01, which is compact and deterministic."""
    lon_scale_expr = "pow(cos(radians(latitude)), 2)"
    dot_product_expr = f"(target.latitude - latitude) * north + {_wrap_longitude('target.longitude - longitude')} * east * {lon_scale_expr}"
    gains_df = with_columns(
        steps_df,
        gain=f"try_divide({dot_product_expr}, north * north + east * east * {lon_scale_expr})",
    ).filter("gain IS NOT NULL")
    binned_df = with_columns(
        gains_df, hundredths="int(round(100 * least(greatest(gain, -2), 2)))"
    )
    histogram_df = aggregate_by(
        binned_df, [*_FEATURE_BUCKETS, "hundredths"], examples="count(*)"
    )
    median_expr = "percentile(hundredths, 0.5, examples) / 100"
    smoothed_gain_expr = f"(sum(examples) * {median_expr} + {_PRIOR_EXAMPLES * _DEFAULT_GAIN}D) / (sum(examples) + {_PRIOR_EXAMPLES})"
    return aggregate_by(histogram_df, list(_FEATURE_BUCKETS), gain=smoothed_gain_expr)
