"""Spark SQL expressions for positions and great-circle distances. Arguments are column names or SQL expressions."""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

# Unit conversions: one degree of arc is 60 minutes of 1.1515 statute miles; K is kilometres, N nautical miles.
MILES_PER_DEGREE = 60 * 1.1515
UNITS_PER_MILE = {"K": 1.609344, "N": 0.8684}

KM_PER_DEGREE = MILES_PER_DEGREE * UNITS_PER_MILE["K"]
EARTH_RADIUS_KM = math.degrees(KM_PER_DEGREE)

# A road vehicle covers at most a kilometre in 18 seconds (200 km/h); a 1 km tolerance allows for position noise.
SECONDS_PER_KM_AT_TOP_SPEED = 18
POSITION_SLACK_KM = 1

DISTANCE_FUNCTION = "great_circle_distance"


def nan_to_null(value: str) -> str:
    return f"nanvl({value}, NULL)"


def is_finite(value: str) -> str:
    """Return false for NaN and infinities, and null for null. Relies on Spark ordering NaN above infinity."""
    return f"(abs({value}) < double('inf'))"


def is_valid_position(latitude: str = "latitude", longitude: str = "longitude") -> str:
    """Check that both coordinates are non-null and in range."""
    return f"({latitude} BETWEEN -90 AND 90 AND {longitude} BETWEEN -180 AND 180)"


def map_cell(coordinate: str, cells_per_degree: int) -> str:
    return f"int(floor({coordinate} * {cells_per_degree}))"


def arc_degrees(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return the central angle between two points in degrees; null unless all coordinates are finite.

    The haversine formula gives exactly 0 for identical points and stays accurate at short distances, where the law
    of cosines loses precision. Clamping handles rounding errors for antipodal points and out-of-range latitudes.
    """
    haversine = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )
    all_finite = " AND ".join(
        is_finite(coordinate) for coordinate in (lat1, lon1, lat2, lon2)
    )
    return f"CASE WHEN {all_finite} THEN degrees(2 * asin(sqrt(least(greatest({haversine}, 0D), 1D)))) END"


def distance(lat1: str, lon1: str, lat2: str, lon2: str, unit: str = "K") -> str:
    """Return the great-circle distance in kilometres (``K``), nautical miles (``N``) or otherwise statute miles."""
    return f"({arc_degrees(lat1, lon1, lat2, lon2)} * {MILES_PER_DEGREE * UNITS_PER_MILE.get(unit, 1.0)!r}D)"


def distance_between(point1: str, point2: str) -> str:
    """Return the distance in kilometres between two struct columns with ``latitude`` and ``longitude`` fields."""
    return distance(
        f"{point1}.latitude",
        f"{point1}.longitude",
        f"{point2}.latitude",
        f"{point2}.longitude",
    )


def distance_from(point: str) -> str:
    """Return the distance in kilometres from the struct column ``point`` to the current row's position."""
    return distance(f"{point}.latitude", f"{point}.longitude", "latitude", "longitude")


def is_unreachable(distance_km: str, elapsed_seconds: str) -> str:
    """Check whether the distance exceeds what a road vehicle could cover in the elapsed time."""
    return f"({distance_km} > {POSITION_SLACK_KM} + {elapsed_seconds} / {SECONDS_PER_KM_AT_TOP_SPEED})"


def register_distance_function(spark: SparkSession) -> None:
    """Register :func:`distance` as the SQL function ``great_circle_distance(lat1, lon1, lat2, lon2, unit)``."""
    unit_cases = " ".join(
        f"WHEN '{unit}' THEN {factor!r}D" for unit, factor in UNITS_PER_MILE.items()
    )
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {DISTANCE_FUNCTION}(
            lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE, unit STRING DEFAULT 'M'
        ) RETURNS DOUBLE
        RETURN {distance("lat1", "lon1", "lat2", "lon2", "M")} * CASE unit {unit_cases} ELSE 1D END
        """)
