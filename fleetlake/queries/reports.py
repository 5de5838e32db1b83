"""Reports on operating periods, organizations and fleets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.analytics import estimates, fleet, periods
from fleetlake.scratch import new_folder
from fleetlake.sources.export import Export
from fleetlake.sources.tables import DailyTable
from fleetlake.sources.warehouse import TABLES, run_sql


def period_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overlapping period pairs and the number of fact rows that match both periods."""
    export = Export(spark, data_dir)
    return periods.find_overlapping_periods(export.periods(), export.fact())


def vehicle_period_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a bridge table linking each vehicle to every period that contains one of its events."""
    export = Export(spark, data_dir)
    return periods.build_vehicle_period_bridge(export.fact(), export.periods())


def period_by_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event to the period in which its vehicle last registered, as of the event time."""
    export = Export(spark, data_dir)
    return periods.assign_period_by_registration(export.fact(), export.periods())


def period_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total time vehicles were registered in each period."""
    export = Export(spark, data_dir)
    return periods.compute_utilization(export.fact(), export.periods())


def off_period_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps between periods with their update and vehicle counts."""
    export = Export(spark, data_dir)
    return periods.find_off_period_activity(export.periods(), export.fact())


def positions_at_period_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest position as of each period's end for vehicles that were still reporting."""
    export = Export(spark, data_dir)
    return periods.get_period_end_positions(export.fact(), export.periods())


def period_fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet size and the total, mean, median and maximum distance per period."""
    export = Export(spark, data_dir)
    return periods.summarize_fleet(export.mart(), export.periods())


def top_vehicles_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three vehicles by straight-line distance in each period."""
    return periods.get_top_vehicles(Export(spark, data_dir).mart())


def star_sql_report(
    spark: SparkSession,
    data_dir: str,
    query: str = fleet.UPDATES_BY_OWNER_AND_PERIOD_DAY,
) -> DataFrame:
    """Run SQL on the warehouse tables; by default, count updates per owning organization and period start date."""
    export = Export(spark, data_dir)
    return run_sql(spark, {name: export.table(name) for name in TABLES}, query)


def displacement_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance between each vehicle's first and last position in miles, kilometres and nautical miles."""
    return fleet.compute_displacements(Export(spark, data_dir).vehicles())


def organization_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and vehicles per organization and day, with subtotals."""
    return fleet.build_activity_rollup(Export(spark, data_dir).fact())


def fleet_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrently active vehicles and its timestamp per organization and day."""
    return fleet.compute_peak_concurrency(Export(spark, data_dir).fact())


def approx_active_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate 1-day and 7-day active vehicle counts per organization."""
    sketch_table = DailyTable(spark, new_folder(spark), estimates.DAILY_SKETCHES_SCHEMA)
    sketch_table.replace_partitions(
        estimates.build_daily_vehicle_sketches(Export(spark, data_dir).fact())
    )
    return estimates.estimate_active_vehicles(sketch_table.read())


def approx_report_interval_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of the interval between updates per organization."""
    return estimates.estimate_report_interval_quantiles(Export(spark, data_dir).fact())


def approx_chatty_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: vehicles that account for at least 1% of their organization's records."""
    return estimates.find_heavy_hitter_vehicles(Export(spark, data_dir).raw_records())
