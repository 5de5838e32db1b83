"""Vehicle track and geospatial reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.analytics import places, track_cleaning, tracks
from fleetlake.analytics.encounters import find_encounters
from fleetlake.models.events import clean_records, select_vehicle_events
from fleetlake.sources.export import Export


def travelled_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the path length and straight-line distance per vehicle and operating period."""
    return tracks.compute_travelled_distance(Export(spark, data_dir).fact())


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reporting gaps longer than five minutes, excluding those that follow a deregister event."""
    return tracks.find_reporting_gaps(Export(spark, data_dir).fact())


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positions too far from the previous fix to be reachable in the elapsed time."""
    return tracks.find_position_jumps(Export(spark, data_dir).fact())


def vehicle_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stops where a vehicle was stationary for at least three minutes."""
    return tracks.detect_stops(Export(spark, data_dir).fact())


def track_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each vehicle's track to one position per minute boundary."""
    return tracks.resample(Export(spark, data_dir).fact())


def track_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of each daily track after dropping unreachable positions as outliers."""
    return track_cleaning.filter_outliers(Export(spark, data_dir).fact())


def track_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each daily track to the points needed to preserve its shape."""
    return track_cleaning.simplify_tracks(Export(spark, data_dir).fact())


def road_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean vehicle speed per grid cell and hour of day."""
    return tracks.compute_speed_profile(Export(spark, data_dir).fact())


def position_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw layer's updates and vehicles per grid cell at three zoom levels."""
    return places.build_heatmap(
        select_vehicle_events(clean_records(Export(spark, data_dir).raw_records()))
    )


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flows between grid cells, based on each vehicle's first and last position in a period."""
    return places.compute_origin_destination_flows(Export(spark, data_dir).mart())


def hotspot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent high-traffic grid cells into zones."""
    return places.find_hotspot_zones(Export(spark, data_dir).fact())


def vehicle_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicle pairs with positions within 100 metres and 30 seconds of each other."""
    return find_encounters(Export(spark, data_dir).fact())
