"""Estimate the probability that a vehicle fails the lifecycle check, using only features of its update events.

A device with dropouts, missing positions or late-arriving events also tends to lose register and deregister events.
A logistic regression weights these risk indicators. It is cross-fitted to avoid label leakage: vehicles are assigned
to folds, and each fold is scored by a model trained on the others.
"""

from __future__ import annotations

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from fleetlake.analytics.tracks import REPORTING_GAP_SECONDS
from fleetlake.functions.files import file_date
from fleetlake.functions.times import seconds_between
from fleetlake.models.events import IS_UPDATE
from fleetlake.models.lifecycle import IS_CONSISTENT, LIFECYCLE_AGGREGATES
from fleetlake.operators.frames import with_columns, aggregate_by
from fleetlake.operators.timeline import Timeline, max_before
from fleetlake.scratch import materialize, staged
from fleetlake.session import run_concurrently

# A reporting gap at least this long is treated as a break between shifts rather than a dropout.
_SHIFT_BREAK_SECONDS = 3600
# Pseudo-count of clean updates that smooths the rates, so vehicles with few updates do not get extreme values.
_SMOOTHING_UPDATES = 10
_RISK_INDICATORS = {
    "dropouts": f"pause > {REPORTING_GAP_SECONDS} AND pause < {_SHIFT_BREAK_SECONDS}",
    "lost_positions": "latitude IS NULL OR longitude IS NULL",
    "late_deliveries": "is_late",
}
_FEATURES = (
    "ln(updates)",
    "1 / updates",
    *(f"sqrt({name} / (updates + {_SMOOTHING_UPDATES}))" for name in _RISK_INDICATORS),
)
_REGULARIZATION = 0.01


def score_lifecycle_risk(events_df: DataFrame, num_folds: int = 3) -> DataFrame:
    """Return the label and a ``risk`` from 0 to 1 for each vehicle with an update. Requires a ``source_file`` column."""
    vehicles_df = with_columns(
        _build_vehicle_features(events_df),
        fold=f"int(pmod(xxhash64(vehicle_id), {num_folds}))",
    )
    fold_labels = {
        tuple(row)
        for row in vehicles_df.select("fold", "is_inconsistent").distinct().collect()
    }

    def build_fold_clause(fold: int) -> str:
        has_both_labels = (
            len({label for other_fold, label in fold_labels if other_fold != fold}) == 2
        )
        return f"WHEN {fold} THEN {_fit(vehicles_df.filter(f'fold != {fold}')) if has_both_labels else '0.5D'}"

    fold_clauses = run_concurrently(
        events_df.sparkSession,
        [partial(build_fold_clause, fold) for fold in range(num_folds)],
    )
    return vehicles_df.selectExpr(
        "vehicle_id",
        "is_inconsistent",
        f"CASE fold {' '.join(fold_clauses)} END AS risk",
    )


def _build_vehicle_features(events_df: DataFrame) -> DataFrame:
    """Return one row per vehicle, with a label derived from all its events and features from its updates only."""
    is_late_expr = f"{file_date('source_file')} > date(event_at) AS is_late"
    with staged(
        events_df.selectExpr(
            "vehicle_id", "event", "event_at", "latitude", "longitude", is_late_expr
        )
    ) as staged_df:
        annotated_df = Timeline.of(staged_df, ["vehicle_id"], ["event_at"]).annotate(
            update_before=max_before(f"IF({IS_UPDATE}, event_at, NULL)")
        )
        counts_df = aggregate_by(
            with_columns(
                annotated_df, pause=seconds_between("update_before", "event_at")
            ),
            ["vehicle_id"],
            updates=f"count_if({IS_UPDATE})",
            **{
                name: f"count_if({IS_UPDATE} AND ({condition}))"
                for name, condition in _RISK_INDICATORS.items()
            },
            **LIFECYCLE_AGGREGATES,
        )
        features_df = counts_df.filter("updates > 0").selectExpr(
            "vehicle_id",
            f"NOT {IS_CONSISTENT} AS is_inconsistent",
            f"array({', '.join(_FEATURES)}) AS symptoms",
        )
        return materialize(features_df)


def _fit(train_df: DataFrame) -> str:
    """Fit a logistic regression and return it as a SQL expression, so scoring stays in JVM-generated code."""
    examples_df = with_columns(train_df, label="double(is_inconsistent)").withColumn(
        "features", array_to_vector("symptoms")
    )
    model = LogisticRegression(
        regParam=_REGULARIZATION, tol=1e-4, family="binomial"
    ).fit(examples_df)
    terms = " + ".join(
        f"{float(weight)!r}D * symptoms[{index}]"
        for index, weight in enumerate(model.coefficients)
    )
    return f"1 / (1 + exp(-({model.intercept!r}D + {terms})))"
