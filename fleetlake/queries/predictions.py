"""Queries that train machine learning models on the export and return their predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.learning.anomalies import score_vehicle_days
from fleetlake.learning.depots import find_depots
from fleetlake.learning.forecast import forecast_active_vehicles
from fleetlake.learning.lifecycle_risk import score_lifecycle_risk
from fleetlake.learning.next_position import predict_next_positions
from fleetlake.models.events import clean_records, select_vehicle_events
from fleetlake.sources.export import Export


def depot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vehicles' daily start positions into at most eight depots per organization."""
    return find_depots(Export(spark, data_dir).fact())


def active_fleet_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast hourly vehicle counts per organization for the last week, trained on prior weeks."""
    return forecast_active_vehicles(Export(spark, data_dir).fact())


def next_position_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last week's actual positions with predictions based on each vehicle's previous two fixes."""
    return predict_next_positions(Export(spark, data_dir).fact())


def lifecycle_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's predicted risk of failing the lifecycle check and the actual outcome."""
    return score_lifecycle_risk(
        select_vehicle_events(
            clean_records(Export(spark, data_dir).raw_records()), "source_file"
        )
    )


def vehicle_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vehicle-days by anomaly score within each organization."""
    return score_vehicle_days(Export(spark, data_dir).fact())
