"""Data quality audits of the raw layer and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.models.events import clean_records, select_vehicle_events
from fleetlake.models.lifecycle import find_inconsistent_vehicles
from fleetlake.quality import checks, layers
from fleetlake.scratch import materialize
from fleetlake.sources.export import Export


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all load-time data quality checks on the raw layer and log warnings for violations."""
    report = materialize(
        checks.count_violations(clean_records(Export(spark, data_dir).raw_records()))
    )
    checks.log_violations(report)
    return report


def lifecycle_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicles that a full load of the fact table would drop, with the reason."""
    return find_inconsistent_vehicles(
        select_vehicle_events(clean_records(Export(spark, data_dir).raw_records()))
    )


def repeated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate vehicle events, whether their positions match or conflict."""
    return layers.find_duplicate_deliveries(
        select_vehicle_events(
            clean_records(Export(spark, data_dir).raw_records()), "source_file"
        )
    )


def raw_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each day is missing from the raw layer, pending, or loaded into the fact table."""
    export = Export(spark, data_dir)
    return layers.compute_day_coverage(export.raw_layer(), export.fact())


def raw_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw layer with the fact table by day."""
    export = Export(spark, data_dir)
    return layers.reconcile(
        select_vehicle_events(clean_records(export.raw_records())), export.fact()
    )


def warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count integrity violations across the fact table, dimensions and mart."""
    export = Export(spark, data_dir)
    return layers.check_integrity(
        export.periods(), export.fact(), export.vehicles(), export.mart()
    )


def mart_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, orphaned or stale rows by comparing the stored mart with a rebuild from the fact table."""
    export = Export(spark, data_dir)
    return layers.detect_mart_drift(export.mart(), export.fact())
