"""Geospatial analytics: heatmaps, hotspot zones and origin-destination flows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetlake.analytics import kernels
from fleetlake.functions.geo import map_cell, is_valid_position
from fleetlake.functions.times import floor_div, seconds_between
from fleetlake.models.events import filter_valid_fixes
from fleetlake.operators.frames import with_columns, aggregate_by
from fleetlake.scratch import materialize

CELL_COLUMNS = ("cell_y", "cell_x")

# Side lengths, in cells, of the square tiles used to merge zones before a final pass over the whole grid.
_TILE_SIZES = (512, 8192)


def _with_cells(df: DataFrame, cells_per_degree: int) -> DataFrame:
    return with_columns(
        df,
        cell_y=map_cell("latitude", cells_per_degree),
        cell_x=map_cell("longitude", cells_per_degree),
    )


def build_heatmap(
    events: DataFrame, levels: tuple[int, ...] = (8, 64, 512)
) -> DataFrame:
    """Compute fix and exact vehicle counts per grid cell at each resolution in ``levels`` (cells per degree).

    Events are aggregated once at the finest resolution and then rolled up to the coarser ones, so each level must be
    the finest divided by a power of two.
    """
    finest_level = max(levels)
    if any(
        finest_level % level or (finest_level // level).bit_count() != 1
        for level in levels
    ):
        raise ValueError(f"levels must differ by powers of two, not {levels}")
    visits = aggregate_by(
        _with_cells(filter_valid_fixes(events), finest_level),
        [*CELL_COLUMNS, "vehicle_id"],
        updates="count(*)",
        last_seen_at="max(event_at)",
    )
    bit_shifts = {level: (finest_level // level).bit_length() - 1 for level in levels}
    stack_args = ", ".join(
        f"{level}, cell_y >> {shift}, cell_x >> {shift}"
        for level, shift in bit_shifts.items()
    )
    cells_expr = (
        f"stack({len(bit_shifts)}, {stack_args}) AS (cells_per_degree, cell_y, cell_x)"
    )
    return aggregate_by(
        visits.selectExpr(cells_expr, "vehicle_id", "updates", "last_seen_at"),
        ["cells_per_degree", *CELL_COLUMNS],
        updates="sum(updates)",
        vehicles="count(DISTINCT vehicle_id)",
        last_seen_at="max(last_seen_at)",
    )


def compute_origin_destination_flows(
    mart: DataFrame, cells_per_degree: int = 64
) -> DataFrame:
    """Count trips from a vehicle's first to its last cell in a period, with each route's share of its origin's trips."""
    endpoint_prefixes = {"from": "first_op_update", "to": "last_op_update"}
    cell_exprs = {
        f"{endpoint}_{axis}": map_cell(f"{prefix}_{coordinate}", cells_per_degree)
        for endpoint, prefix in endpoint_prefixes.items()
        for axis, coordinate in (("y", "latitude"), ("x", "longitude"))
    }
    has_valid_endpoints = " AND ".join(
        is_valid_position(f"{prefix}_latitude", f"{prefix}_longitude")
        for prefix in endpoint_prefixes.values()
    )
    trips = with_columns(mart.where(has_valid_endpoints), **cell_exprs)
    routes = aggregate_by(
        trips,
        list(cell_exprs),
        trips="count(*)",
        vehicles="count(DISTINCT vehicle_id)",
        mean_seconds=f"avg({seconds_between('first_op_update_at', 'last_op_update_at')})",
    )
    origins = aggregate_by(trips, ["from_y", "from_x"], departures="count(*)")
    return routes.join(origins, ["from_y", "from_x"]).selectExpr(
        *routes.columns, "trips / departures AS origin_share"
    )


def find_hotspot_zones(
    fact: DataFrame, min_vehicles: int = 3, cells_per_degree: int = 512
) -> DataFrame:
    """Return cells visited by at least ``min_vehicles`` vehicles, each labelled with its zone of adjacent cells."""
    cell_counts = aggregate_by(
        _with_cells(filter_valid_fixes(fact), cells_per_degree),
        CELL_COLUMNS,
        vehicles="count(DISTINCT vehicle_id)",
    )
    return label_zones(cell_counts.where(f"vehicles >= {min_vehicles}"))


def label_zones(
    cells: DataFrame, tile_sides: tuple[int, ...] = _TILE_SIZES
) -> DataFrame:
    """Label the connected components of grid cells. A zone is identified by its first cell in row-major order.

    Each tile is labelled independently. Only its boundary cells pass to the next larger tile, where their zones are
    merged. Task input is therefore bounded by the grid, and the number of passes does not depend on a zone's shape.
    """
    # A zone ID packs a cell's row and column so that IDs sort in row-major order.
    x_offset = 1 << 31
    pending_cells = with_columns(
        cells, zone=f"shiftleft(bigint(cell_y), 32) + cell_x + {x_offset}L"
    )
    labelled_cells = None
    for tile_size in (*tile_sides, None):
        tiled_cells = with_columns(
            pending_cells,
            **{
                f"tile_{axis}": (
                    floor_div(f"cell_{axis}", tile_size) if tile_size else "0L"
                )
                for axis in "yx"
            },
        )
        components = materialize(
            tiled_cells.groupBy("tile_y", "tile_x").applyInPandas(
                kernels.merge_touching,
                "cell_y int, cell_x int, vehicles bigint, zone bigint, merged bigint",
            )
        )
        merged_cells = components.selectExpr(
            *CELL_COLUMNS, "vehicles", "merged AS zone"
        )
        if labelled_cells is None:
            labelled_cells = merged_cells
        else:
            zone_mapping = (
                components.where("zone != merged").select("zone", "merged").distinct()
            )
            labelled_cells = with_columns(
                labelled_cells.join(zone_mapping, "zone", "left"),
                zone="coalesce(merged, zone)",
            ).drop("merged")
        if tile_size is None:
            break
        pending_cells = merged_cells.where(
            " OR ".join(f"pmod({axis} + 1, {tile_size}) <= 1" for axis in CELL_COLUMNS)
        )
        if pending_cells.isEmpty():
            break
    zone_sizes = aggregate_by(labelled_cells, ["zone"], zone_cells="count(*)")
    return labelled_cells.join(zone_sizes, "zone").selectExpr(
        *CELL_COLUMNS,
        "vehicles",
        "int(zone >> 32) AS zone_y",
        f"int(pmod(zone, {2 * x_offset}L) - {x_offset}L) AS zone_x",
        "zone_cells",
    )
