"""NumPy kernels for inherently sequential steps. Each runs inside a single task on bounded input.

The module is pickled by value, so executors do not need the package installed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_POINT_COLUMNS = ["micros", "latitude", "longitude"]
# Number of candidate points checked per iteration after a position jump.
_LOOKAHEAD = 8


@dataclass(frozen=True)
class SpeedConstraint:
    """Limit on how far a vehicle can travel in a given time. Points are (microseconds, latitude, longitude) rows."""

    km_per_degree: float
    slack_km: float
    seconds_per_km: float

    def kilometres(self, origin: np.ndarray, target: np.ndarray) -> np.ndarray:
        delta_lat = np.radians(target[..., 1] - origin[..., 1])
        delta_lon = np.radians(target[..., 2] - origin[..., 2])
        cos_lat_product = np.cos(np.radians(origin[..., 1])) * np.cos(
            np.radians(target[..., 1])
        )
        haversine = (
            np.sin(delta_lat / 2) ** 2 + cos_lat_product * np.sin(delta_lon / 2) ** 2
        )
        return (
            np.degrees(2 * np.arcsin(np.sqrt(np.clip(haversine, 0, 1))))
            * self.km_per_degree
        )

    def allows(
        self, origin: np.ndarray, target: np.ndarray, distance_km: np.ndarray
    ) -> np.ndarray:
        return (
            distance_km
            <= self.slack_km
            + (target[..., 0] - origin[..., 0]) / 1e6 / self.seconds_per_km
        )


def filter_reachable_points(
    points: np.ndarray,
    track_starts: np.ndarray,
    anchors: np.ndarray,
    reach: SpeedConstraint,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Accept each point reachable from the last accepted one, in concatenated tracks starting at ``track_starts``.

    Each track starts from its anchor. Returns the accepted point count, the distance along those points and the last
    accepted point per track. The loop is vectorized across tracks: each iteration finds the next reachable point,
    then accepts all points up to the next position jump.
    """
    step_km = reach.kilometres(points[:-1], points[1:])
    is_valid_step = np.append(False, reach.allows(points[:-1], points[1:], step_km))
    is_valid_step[track_starts] = False
    jump_indices = np.append(np.flatnonzero(~is_valid_step), len(points))
    cumulative_km = np.cumsum(np.append(0.0, step_km) * is_valid_step)

    accepted_counts = np.zeros(len(track_starts), np.int64)
    distance_km = np.zeros(len(track_starts))
    anchors = anchors.copy()
    cursors = track_starts.copy()
    track_ends = np.append(track_starts[1:], len(points))
    while (active_tracks := np.flatnonzero(cursors < track_ends)).size:
        candidates = np.minimum(
            cursors[active_tracks, None] + np.arange(_LOOKAHEAD),
            track_ends[active_tracks, None] - 1,
        )
        candidate_km = reach.kilometres(
            anchors[active_tracks, None], points[candidates]
        )
        is_reachable = reach.allows(
            anchors[active_tracks, None], points[candidates], candidate_km
        )
        cursors[active_tracks] += _LOOKAHEAD

        matched_rows = np.flatnonzero(is_reachable.any(axis=1))
        first_match = (matched_rows, is_reachable[matched_rows].argmax(axis=1))
        tracks = active_tracks[matched_rows]
        run_start = candidates[first_match]
        run_end = (
            jump_indices[np.searchsorted(jump_indices, run_start, side="right")] - 1
        )
        accepted_counts[tracks] += run_end - run_start + 1
        distance_km[tracks] += candidate_km[first_match] + (
            cumulative_km[run_end] - cumulative_km[run_start]
        )
        anchors[tracks], cursors[tracks] = points[run_end], run_end + 1
    return accepted_counts, distance_km, anchors


def walk_slices(
    batches: Iterable[pa.RecordBatch], reach: SpeedConstraint
) -> Iterator[pa.RecordBatch]:
    """Apply the speed filter to every slice of a sorted stream, holding only one batch in memory.

    A slice starts at a row with a non-null ``anchor``, its initial reference point. That row is emitted with the point
    columns replaced by ``fixes`` (point count), ``accepted`` (accepted count), ``clean_km`` (distance along the
    accepted points) and ``exit`` (final reference point).
    """
    pending_slice = None
    for batch in filter(len, batches):
        points = np.column_stack(
            [batch[name].to_numpy() for name in _POINT_COLUMNS]
        ).astype(float)
        slice_starts = np.flatnonzero(
            batch["anchor"].is_valid().to_numpy(zero_copy_only=False)
        )
        slices = pa.Table.from_batches(
            [batch.take(slice_starts).drop_columns(_POINT_COLUMNS)]
        )
        anchors = batch["anchor"].flatten().to_numpy().reshape(-1, len(_POINT_COLUMNS))
        if pending_slice:
            # The previous batch's last slice continues up to this batch's first anchor.
            slice_starts = np.append(0, slice_starts)
            anchors = np.vstack([pending_slice["exit"].to_pylist(), anchors])
            slices = pa.concat_tables(
                [pending_slice.select(slices.column_names), slices]
            )
        accepted_counts, distance_km, exit_points = filter_reachable_points(
            points, slice_starts, anchors, reach
        )
        totals = {
            "fixes": np.diff(slice_starts, append=len(points)),
            "accepted": accepted_counts,
            "clean_km": distance_km,
        }
        for name, values in totals.items():
            values[0] += pending_slice[name][0].as_py() if pending_slice else 0
            slices = slices.append_column(name, pa.array(values))
        offsets = np.arange(0, exit_points.size + 1, len(_POINT_COLUMNS))
        slices = slices.append_column(
            "exit", pa.ListArray.from_arrays(offsets, exit_points.ravel())
        ).combine_chunks()
        yield from slices.slice(0, len(slices) - 1).to_batches()
        pending_slice = slices.slice(len(slices) - 1)
    if pending_slice:
        yield from pending_slice.to_batches()


def douglas_peucker(
    x: np.ndarray, y: np.ndarray, line_starts: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the points to keep in concatenated polylines starting at ``line_starts``.

    Each iteration splits all segments that exceed the tolerance. Ties for the farthest point go to the one nearest
    the middle, which avoids splitting a zigzag one point at a time.
    """
    keep_mask = np.zeros(len(x), dtype=bool)
    keep_mask[line_starts] = keep_mask[line_starts - 1] = True
    candidates = np.flatnonzero(~keep_mask)
    while candidates.size:
        vertices = np.flatnonzero(keep_mask)
        segment_ids = np.searchsorted(vertices, candidates)
        start = vertices[segment_ids - 1]
        end = vertices[segment_ids]
        dx = x[end] - x[start]
        dy = y[end] - y[start]
        px = x[candidates] - x[start]
        py = y[candidates] - y[start]
        length_sq = dx * dx + dy * dy
        projection = np.clip(
            np.divide(
                px * dx + py * dy,
                length_sq,
                out=np.zeros_like(length_sq),
                where=length_sq > 0,
            ),
            0,
            1,
        )
        error_sq = (px - projection * dx) ** 2 + (py - projection * dy) ** 2

        segment_starts = np.flatnonzero(np.diff(segment_ids, prepend=-1))
        max_error_sq = np.repeat(
            np.maximum.reduceat(error_sq, segment_starts),
            np.diff(segment_starts, append=len(error_sq)),
        )
        needs_split = max_error_sq > tolerance * tolerance
        farthest = np.flatnonzero((error_sq == max_error_sq) & needs_split)
        farthest = farthest[
            np.lexsort(
                (np.abs(2 * candidates - start - end)[farthest], segment_ids[farthest])
            )
        ]
        keep_mask[
            candidates[farthest[np.diff(segment_ids[farthest], prepend=-1) != 0]]
        ] = True
        candidates = candidates[needs_split & ~keep_mask[candidates]]
    return keep_mask


def simplify_lines(
    batches: Iterable[pa.RecordBatch], tolerance: float
) -> Iterator[pa.RecordBatch]:
    """Simplify the polylines in a sorted stream, where ``is_first`` marks the start of each one.

    The last polyline of a batch is buffered until it is complete, so each polyline must fit in memory.
    """

    def simplify_table(lines: pa.Table) -> list[pa.RecordBatch]:
        if not lines.num_rows:
            return []
        line_starts = np.union1d([0], np.flatnonzero(lines["is_first"].to_numpy()))
        keep_mask = douglas_peucker(
            lines["longitude"].to_numpy(),
            lines["latitude"].to_numpy(),
            line_starts,
            tolerance,
        )
        return lines.filter(keep_mask).to_batches()

    pending_line = None
    for batch in batches:
        table = pa.Table.from_batches(
            [*(pending_line.to_batches() if pending_line else []), batch]
        )
        last_line_start = np.flatnonzero(table["is_first"].to_numpy()).max(initial=0)
        yield from simplify_table(table.slice(0, last_line_start))
        pending_line = table.slice(last_line_start)
    if pending_line:
        yield from simplify_table(pending_line)


def merge_touching(cells: pd.DataFrame) -> pd.DataFrame:
    """Merge the zones of adjacent cells with union-find. ``merged`` is the lowest zone ID in a cell's component."""
    cells = cells.sort_values(["cell_y", "cell_x"])
    row_stride = 1 << 32
    cell_keys = cells["cell_y"].to_numpy(np.int64) * row_stride + cells[
        "cell_x"
    ].to_numpy(np.int64)
    zones, zone_indices = np.unique(cells["zone"].to_numpy(), return_inverse=True)
    neighbour_keys = (
        cell_keys[:, None] + np.array([1, row_stride - 1, row_stride, row_stride + 1])
    ).ravel()
    neighbour_indices = np.minimum(
        np.searchsorted(cell_keys, neighbour_keys), len(cell_keys) - 1
    )
    neighbour_exists = cell_keys[neighbour_indices] == neighbour_keys
    src = np.repeat(zone_indices, 4)[neighbour_exists]
    dst = zone_indices[neighbour_indices[neighbour_exists]]

    root = np.arange(len(zones))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return cells.assign(merged=zones[root[zone_indices]])[
        ["cell_y", "cell_x", "vehicles", "zone", "merged"]
    ]


def weighted_k_means(
    points: np.ndarray, weights: np.ndarray, k: int, n_init: int = 4
) -> np.ndarray:
    """Return up to ``k`` centroids for distinct points: the best of ``n_init`` Lloyd runs with k-means++ seeding."""
    if len(points) <= k:
        return points
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return (points[:, :1] - centroids[:, 0]) ** 2 + (
            points[:, 1:] - centroids[:, 1]
        ) ** 2

    def fit_once() -> tuple[float, np.ndarray]:
        centroids = points[[rng.choice(len(points), p=weights / weights.sum())]]
        while len(centroids) < k:
            sampling_weights = (
                weights * squared_distances(centroids).min(axis=1)
                + np.finfo(float).tiny
            )
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(
                            len(points), p=sampling_weights / sampling_weights.sum()
                        )
                    ],
                ]
            )
        previous_cost = np.inf
        distances = squared_distances(centroids)
        while (cost := float(weights @ distances.min(axis=1))) < previous_cost:
            labels = distances.argmin(axis=1)
            cluster_weights = np.bincount(labels, weights, k)[:, None]
            weighted_sums = np.column_stack(
                [
                    np.bincount(labels, weights * coordinates, k)
                    for coordinates in points.T
                ]
            )
            centroids = np.divide(
                weighted_sums,
                cluster_weights,
                out=centroids.copy(),
                where=cluster_weights > 0,
            )
            previous_cost = cost
            distances = squared_distances(centroids)
        return cost, centroids

    return min((fit_once() for _ in range(n_init)), key=lambda result: result[0])[1]


def init_centroids(cells: pd.DataFrame, k: int) -> pd.DataFrame:
    """Return one row with an organization's initial centroids, fitted to weighted cells summarizing its positions."""
    cells = cells.sort_values(["latitude", "longitude"])
    centroids = weighted_k_means(
        cells[["latitude", "longitude"]].to_numpy(), cells["weight"].to_numpy(float), k
    )
    centroid_records = [
        {"latitude": latitude, "longitude": longitude}
        for latitude, longitude in centroids
    ]
    return pd.DataFrame(
        {
            "organization_id": cells["organization_id"].iloc[:1].to_list(),
            "centres": [centroid_records],
        }
    )
