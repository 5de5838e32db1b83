"""Tests for ML model quality on held-out data and for data leakage."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from fleetlake.learning.anomalies import score_vehicle_days
from fleetlake.learning.depots import find_depots
from fleetlake.learning.forecast import forecast_active_vehicles
from fleetlake.learning.lifecycle_risk import score_lifecycle_risk
from fleetlake.learning.next_position import predict_next_positions
from fleetlake.models.events import clean_records, select_vehicle_events
from fleetlake.operators.frames import with_columns
from fleetlake.queries import predictions, shared_sql
from fleetlake.sources.export import Export
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_updates_df,
    collect_sorted_rows,
)

START_POSITIONS_SQL = f"""
    SELECT organization_id, latitude, longitude
    FROM {shared_sql.select_first_per_key(shared_sql.FIXES, "vehicle_id, event_date", "true", "event_at, event_index")}
    WHERE organization_id IS NOT NULL
"""
HOURLY_VEHICLES_SQL = """
    SELECT organization_id, date_trunc('hour', event_at), count(DISTINCT vehicle_id)
    FROM stored_events WHERE organization_id IS NOT NULL GROUP BY ALL
"""
TARGETS_SQL = f"""
    SELECT vehicle_id, event_at, latitude, longitude, lag(latitude) OVER track, lag(longitude) OVER track
    FROM {shared_sql.select_first_per_key(shared_sql.FIXES, "vehicle_id, event_at", "true", "event_index")}
    WINDOW track AS (PARTITION BY vehicle_id ORDER BY event_at)
    QUALIFY event_at - lag(event_at) OVER track <= INTERVAL 300 SECOND
        AND lag(event_at) OVER track - lag(event_at, 2) OVER track <= INTERVAL 300 SECOND
        AND event_date >= (SELECT max(event_date) - 6 FROM stored_events)
"""
LAST_WEEK_FILTER = "event_date >= DATE '2024-03-04'"


def check_clusters(clusters: list[tuple], start_positions: list[tuple]) -> None:
    positions_by_org = defaultdict(list)
    for organization, *position in start_positions:
        positions_by_org[organization].append(position)
    assert {row[0] for row in clusters} == positions_by_org.keys()
    for organization, positions in positions_by_org.items():
        org_clusters = sorted(row[1:] for row in clusters if row[0] == organization)
        points, centroids = np.array(positions), np.array(
            [row[1:3] for row in org_clusters]
        )
        assert [row[0] for row in org_clusters] == list(
            range(1, min(8, len(np.unique(points, axis=0))) + 1)
        )
        assert centroids.tolist() == sorted(centroids.tolist())
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        labels = squared_distances.argmin(axis=1)
        assert np.bincount(labels).tolist() == [row[3] for row in org_clusters]
        assert all(
            np.hypot(*(points[labels == i].mean(axis=0) - centroid)) <= 0.001
            for i, centroid in enumerate(centroids)
        )
        assert (
            squared_distances.min(axis=1).sum()
            <= ((points - points.mean(axis=0)) ** 2).sum() / 4 + 1e-12
        )


def test_depot_clustering_converges(spark, export):
    check_clusters(
        collect_sorted_rows(predictions.depot_clusters(spark, export)),
        connect_duckdb(export).sql(START_POSITIONS_SQL).fetchall(),
    )


def test_depot_clustering_uses_all_start_positions_for_large_fleet(spark):
    rng = np.random.default_rng(0)
    depots = rng.normal((52.5, 13.4), 0.1, (7, 2))
    positions = [
        *(rng.choice(depots, 6000) + rng.normal(0, 0.002, (6000, 2))).tolist(),
        [0.0, 0.0],
    ]
    clusters = collect_sorted_rows(
        find_depots(
            make_updates_df(
                spark, [(str(i), 0, *position) for i, position in enumerate(positions)]
            )
        )
    )
    check_clusters(clusters, [("org", *position) for position in positions])
    assert ("org", 1, 0.0, 0.0, 1) in clusters


def test_small_fleet_gets_one_depot_per_distinct_start_position(spark):
    fixes = [
        ("a", 0, 1.0, 1.0),
        ("b", 0, 1.0, 1.0),
        ("c", 0, 2.0, 0.0),
        ("c", 60, 9.0, 9.0),
        ("d", 0, None, 1.0),
    ]
    assert_same_rows(
        find_depots(make_updates_df(spark, fixes)),
        [("org", 1, 1.0, 1.0, 2), ("org", 2, 2.0, 0.0, 1)],
    )


@pytest.mark.parametrize(
    ("scale", "allowed"), [("sf0.001", 1.05), ("sf0.01", 1.05), ("sf0.1", 0.95)]
)
def test_forecast_error_against_training_mean_baseline(
    spark, data_root, scale, allowed
):
    export = f"{data_root}/{scale}"
    forecast = predictions.active_fleet_forecast(spark, export).toPandas()
    counts = connect_duckdb(export).sql(HOURLY_VEHICLES_SQL).fetchall()
    hourly = pd.DataFrame(counts, columns=["organization", "hour", "vehicles"])
    test_start = hourly["hour"].max().normalize() - pd.Timedelta(days=6)
    training_hours = (test_start - hourly["hour"].min().normalize()) / pd.Timedelta(
        hours=1
    )
    training_means = (
        hourly[hourly["hour"] < test_start].groupby("organization")["vehicles"].sum()
        / training_hours
    )
    actual_counts = hourly.set_index(["organization", "hour"])["vehicles"].to_dict()

    assert forecast.groupby("organization_id")[
        "hour_at"
    ].nunique().to_dict() == dict.fromkeys(training_means.index, 168)
    keys = zip(forecast["organization_id"], forecast["hour_at"])
    assert forecast["actual_vehicles"].tolist() == [
        actual_counts.get(key, 0) for key in keys
    ]
    assert (forecast["predicted_vehicles"] >= 0).all()
    error = np.linalg.norm(forecast["predicted_vehicles"] - forecast["actual_vehicles"])
    assert error <= allowed * np.linalg.norm(
        forecast["organization_id"].map(training_means) - forecast["actual_vehicles"]
    )


def test_forecast_has_no_leakage_from_test_week(spark, export):
    fact_df = Export(spark, export).fact()
    perturbed_df = with_columns(
        fact_df, vehicle_id=f"IF({LAST_WEEK_FILTER}, string(event_index), vehicle_id)"
    )
    original, perturbed = (
        collect_sorted_rows(forecast_active_vehicles(df).drop("actual_vehicles"))
        for df in (fact_df, perturbed_df)
    )
    assert original == perturbed


def test_next_position_outperforms_last_position_baseline(spark, export):
    targets = {
        row[:2]: row[2:] for row in connect_duckdb(export).sql(TARGETS_SQL).fetchall()
    }
    predicted = collect_sorted_rows(predictions.next_position_model(spark, export))
    assert {row[:2]: row[2:4] for row in predicted} == {
        key: row[:2] for key, row in targets.items()
    }

    def median_error(rows: list[tuple]) -> float:
        latitude, longitude, predicted_latitude, predicted_longitude = np.array(rows).T
        east_error = (predicted_longitude - longitude) * np.cos(np.radians(latitude))
        return np.median(np.hypot(predicted_latitude - latitude, east_error))

    assert median_error([row[2:] for row in predicted]) <= 0.6 * median_error(
        list(targets.values())
    )


def test_next_position_has_no_target_leakage(spark):
    def predict(target_latitude: float) -> list[tuple]:
        fixes = [
            ("a", 0, 1.0, 179.998),
            ("a", 30, 1.001, 179.9995),
            ("a", 60, target_latitude, -179.999),
        ]
        fact_df = make_updates_df(spark, fixes)
        return collect_sorted_rows(
            predict_next_positions(fact_df).select(
                "predicted_latitude", "predicted_longitude"
            )
        )

    assert predict(1.002) == predict(50.0) == [pytest.approx((1.002, -179.999))]


def test_lifecycle_risk_ranks_inconsistent_vehicles_higher(spark, data_root):
    export = f"{data_root}/sf0.1"
    scores = predictions.lifecycle_risk_model(spark, export).toPandas()
    labels = connect_duckdb(export).sql(
        f"""SELECT vehicle_id, bad_start OR bad_end FROM {shared_sql.lifecycles(shared_sql.VEHICLE_EVENTS)}
        WHERE vehicle_id IN (SELECT vehicle_id FROM {shared_sql.VEHICLE_EVENTS} WHERE event = 'update')"""
    )
    assert dict(zip(scores["vehicle_id"], scores["is_inconsistent"])) == dict(
        labels.fetchall()
    )
    assert scores["risk"].between(0, 1).all()
    positive_scores, negative_scores = (
        scores["risk"][scores["is_inconsistent"] == label].to_numpy()
        for label in (True, False)
    )
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.6


def test_lifecycle_risk_has_no_label_leakage(spark, export):
    events_df = select_vehicle_events(
        clean_records(Export(spark, export).raw_records()), "source_file"
    )
    vehicle, _, risk = (
        score_lifecycle_risk(events_df)
        .where("NOT is_inconsistent")
        .orderBy("vehicle_id")
        .first()
    )
    missing_register_df = events_df.where(
        f"NOT (vehicle_id = '{vehicle}' AND event <=> 'register')"
    )
    rescored = (
        score_lifecycle_risk(missing_register_df)
        .where(f"vehicle_id = '{vehicle}'")
        .first()
    )
    assert tuple(rescored) == (vehicle, True, pytest.approx(risk))


def test_injected_anomalies_rank_highest_in_fleet(spark):
    def make_track(
        vehicle: str,
        step: float = 0.002,
        interval_seconds: int = 30,
        jitter: float = 0.0,
    ) -> list[tuple]:
        return [
            (vehicle, i * interval_seconds, 50 + i * step + jitter * (i % 2), 8.0)
            for i in range(40)
        ]

    normal_fixes = [
        fix
        for i in range(12)
        for fix in make_track(f"usual-{i}", step=0.002 + i / 100_000)
    ]
    anomalous_fixes = (
        make_track("jumpy", jitter=1.0)
        + make_track("silent", interval_seconds=400)
        + make_track("parked", step=0.0, interval_seconds=240)
    )
    ranked = (
        score_vehicle_days(make_updates_df(spark, normal_fixes + anomalous_fixes))
        .orderBy("place")
        .collect()
    )
    assert [row.place for row in ranked] == list(range(1, 16))
    reasons = {row.vehicle_id: row.main_reason for row in ranked[:3]}
    assert reasons == {"jumpy": "jumps", "silent": "gaps", "parked": "stopped_minutes"}
    assert ranked[2].score > 3 > ranked[3].score


def test_every_vehicle_day_is_scored(spark, export):
    vehicle_days = (
        connect_duckdb(export)
        .sql("SELECT DISTINCT vehicle_id, event_date FROM stored_events")
        .fetchall()
    )
    scored_df = predictions.vehicle_anomaly_scores(spark, export).where(
        "score >= 0 AND NOT isnan(score)"
    )
    assert_same_rows(scored_df.select("vehicle_id", "event_date"), vehicle_days)
