"""Depot detection by k-means clustering of each organization's daily vehicle start positions.

All organizations are clustered at once. Each one's centroids are initialized from a grid aggregate of all its start
positions. Lloyd's algorithm then runs on the exact positions, as a join and an aggregation, until convergence.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from fleetlake.analytics import kernels
from fleetlake.models.events import filter_valid_fixes
from fleetlake.operators.frames import broadcast_if_small, with_columns, aggregate_by
from fleetlake.scratch import materialize

ORGANIZATION_KEY = "organization_id"

# Grid resolution: cells per standard deviation near the mean, and cells per e-fold increase in distance farther out.
_CELLS_PER_DEVIATION = 128
_CELLS_PER_E_FOLD = 16
_CONVERGENCE_TOLERANCE_DEGREES = 0.0005
_CENTROIDS_SCHEMA = f"{ORGANIZATION_KEY} string, centres array<struct<latitude:double,longitude:double>>"


def find_depots(fact: DataFrame, max_depots: int = 8) -> DataFrame:
    """Find up to ``max_depots`` non-empty clusters of starts per organization, numbered by latitude, then longitude."""
    positions = materialize(_count_start_positions(fact))
    org_stats = materialize(
        aggregate_by(
            positions,
            [ORGANIZATION_KEY],
            positions="count(*)",
            mean_latitude=_weighted_mean("latitude"),
            mean_longitude=_weighted_mean("longitude"),
            mean_square=_weighted_mean("pow(latitude, 2) + pow(longitude, 2)"),
        )
    )
    org_count = org_stats.count()
    cells = _aggregate_to_grid(
        positions.join(broadcast_if_small(org_stats, org_count), ORGANIZATION_KEY)
    )
    initial_centroids = cells.groupBy(ORGANIZATION_KEY).applyInPandas(
        lambda pdf: kernels.init_centroids(pdf, max_depots), _CENTROIDS_SCHEMA
    )
    centroids = initial_centroids.join(
        org_stats.selectExpr(
            ORGANIZATION_KEY, f"least(positions, {max_depots}) AS wanted"
        ),
        ORGANIZATION_KEY,
    )

    converged = []
    while True:
        clusters = materialize(
            _assign_clusters(
                positions.join(
                    broadcast_if_small(centroids, org_count), ORGANIZATION_KEY
                )
            )
        )
        converged.append(clusters.where("is_settled"))
        unconverged = clusters.where("NOT is_settled")
        if unconverged.isEmpty():
            break
        # Reseed a missing or empty cluster at the start position farthest from its assigned centroid.
        next_centroids = (
            "IF(size(found) < wanted, array_append(found.mean, worst), found.mean)"
        )
        centroids = unconverged.selectExpr(
            ORGANIZATION_KEY, "wanted", f"{next_centroids} AS centres"
        )

    numbered = reduce(DataFrame.unionByName, converged).selectExpr(
        ORGANIZATION_KEY, "posexplode(found) AS (place, cluster)"
    )
    return numbered.selectExpr(
        ORGANIZATION_KEY,
        "place + 1 AS cluster_no",
        "cluster.centre.latitude AS centre_latitude",
        "cluster.centre.longitude AS centre_longitude",
        "cluster.starts",
    )


def _weighted_mean(value: str) -> str:
    return f"sum(starts * ({value})) / sum(starts)"


def _count_start_positions(fact: DataFrame) -> DataFrame:
    """Count how often each position is a vehicle's first fix of the day, grouped by that fix's organization."""
    first_fix = (
        f"min(struct(event_at, event_index, {ORGANIZATION_KEY}, latitude, longitude))"
    )
    starts = aggregate_by(
        filter_valid_fixes(fact), ["vehicle_id", "event_date"], fix=first_fix
    ).select("fix.*")
    starts_with_org = starts.where(f"{ORGANIZATION_KEY} IS NOT NULL")
    return aggregate_by(
        starts_with_org, [ORGANIZATION_KEY, "latitude", "longitude"], starts="count(*)"
    )


def _aggregate_to_grid(positions: DataFrame) -> DataFrame:
    """Compute the mean start position and ``weight`` per cell of a grid centred on each organization's mean.

    Cells widen with distance from the mean. None of n points can be more than sqrt(n) standard deviations away, so
    the grid has only a few hundred cells per axis even for trillions of points.
    """
    stddev = "sqrt(greatest(mean_square - pow(mean_latitude, 2) - pow(mean_longitude, 2), 1e-10D))"
    scale = f"{_CELLS_PER_DEVIATION / _CELLS_PER_E_FOLD}D / {stddev}"
    axes = ("latitude", "longitude")
    cell_columns = {
        f"{axis}_cell": f"floor({_CELLS_PER_E_FOLD} * asinh(({axis} - mean_{axis}) * {scale}))"
        for axis in axes
    }
    means = {axis: _weighted_mean(axis) for axis in axes}
    return aggregate_by(
        with_columns(positions, **cell_columns),
        [ORGANIZATION_KEY, *cell_columns],
        **means,
        weight="sum(starts)",
    )


def _assign_clusters(positions: DataFrame) -> DataFrame:
    """Assign positions to the nearest centroid. Return one row per organization with sorted clusters in ``found``."""
    squared_distance = (
        "pow(centre.latitude - latitude, 2) + pow(centre.longitude - longitude, 2)"
    )
    distances = (
        f"transform(centres, centre -> struct({squared_distance} AS away, centre))"
    )
    assignments = with_columns(positions, nearest=f"array_min({distances})").selectExpr(
        "*", "nearest.*"
    )
    clusters = aggregate_by(
        assignments,
        [ORGANIZATION_KEY, "wanted", "centre"],
        members="sum(starts)",
        mean=f"struct({_weighted_mean('latitude')} AS latitude, {_weighted_mean('longitude')} AS longitude)",
        farthest="max(struct(away, struct(latitude, longitude) AS position))",
    )
    centroid_shift = (
        "hypot(mean.latitude - centre.latitude, mean.longitude - centre.longitude)"
    )
    return aggregate_by(
        clusters,
        [ORGANIZATION_KEY, "wanted"],
        found="sort_array(collect_list(struct(centre, mean, members AS starts)))",
        worst="max(farthest).position",
        is_settled=f"count(*) = wanted AND max({centroid_shift}) <= {_CONVERGENCE_TOLERANCE_DEGREES}",
    )
