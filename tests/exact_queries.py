"""Map each query with an exact expected result to its equivalent DuckDB SQL."""

from fleetlake.queries import (
    audits,
    audits_sql,
    ingestion,
    ingestion_sql,
    jobs,
    jobs_sql,
    models,
    models_sql,
    movement,
    movement_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
)

EQUIVALENT_SQL = {
    ingestion.ingest_full_refresh: ingestion_sql.LANDED_RECORDS,
    ingestion.ingest_reload: ingestion_sql.RELOADED_RAW_LAYER,
    ingestion.ingest_incremental: ingestion_sql.NEWLY_LANDED_DAYS,
    ingestion.raw_array_import: ingestion_sql.ARRAY_ELEMENTS,
    ingestion.raw_array_export: ingestion_sql.ARRAY_OBJECTS_PER_DAY,
    ingestion.reload_advice: ingestion_sql.UNLANDED_DAYS,
    ingestion.feed_rejects: ingestion_sql.REJECTED_LINES,
    ingestion.feed_file_inventory: ingestion_sql.FILE_INVENTORY,
    ingestion.feed_schema_drift: ingestion_sql.FIELD_PROFILE,
    ingestion.late_records_by_day: ingestion_sql.DELIVERY_DELAYS,
    models.clean_events: models_sql.CLEAN_EVENTS,
    models.periods_full_refresh: models_sql.REBUILT_PERIODS,
    models.periods_upsert: models_sql.MERGED_PERIODS,
    models.period_history: models_sql.PERIOD_VERSIONS,
    models.vehicle_events_full_refresh: models_sql.REBUILT_FACT,
    models.vehicle_events_lenient: models_sql.LENIENT_FACT,
    models.vehicle_events_reload: models_sql.RELOADED_FACT,
    models.vehicles_full_refresh: models_sql.REBUILT_VEHICLES,
    models.vehicles_upsert: models_sql.MERGED_VEHICLES,
    models.vehicles_lenient: models_sql.LENIENT_VEHICLES,
    models.period_stats_full_refresh: models_sql.REBUILT_MART,
    models.period_stats_upsert: models_sql.MERGED_MART,
    models.lifecycle_trim: models_sql.EVENTS_WHILE_REGISTERED,
    models.vehicle_shifts: models_sql.SHIFTS,
    jobs.warehouse_full_refresh: jobs_sql.MART_FROM_FILES,
    jobs.warehouse_reload: jobs_sql.MART_AFTER_RELOAD,
    jobs.warehouse_incremental: jobs_sql.VEHICLES_AFTER_INCREMENTAL_RUN,
    jobs.warehouse_restart: jobs_sql.MART_AFTER_UNINTERRUPTED_RUN,
    jobs.warehouse_daily_catch_up: jobs_sql.FACT_DAYS_AFTER_CATCH_UP,
    jobs.warehouse_reset: jobs_sql.RESET_ROW_COUNTS,
    jobs.warehouse_from_raw_arrays: jobs_sql.MART_AFTER_LOADING_ARRAYS,
    jobs.warehouse_restore: jobs_sql.RESTORED_MART,
    jobs.mart_range_rebuild: jobs_sql.MART_WITH_REBUILT_RANGE,
    jobs.warehouse_retention: jobs_sql.RETENTION_ROW_COUNTS,
    jobs.run_request_plan: jobs_sql.REQUEST_PLANS,
    jobs.core_lake_snapshot: jobs_sql.SNAPSHOT_SUMMARY,
    jobs.fact_period_backfill: jobs_sql.REASSIGNED_ROWS,
    jobs.fact_renumber: jobs_sql.RENUMBERED_ROWS,
    audits.quality_report: audits_sql.CHECK_COUNTS,
    audits.lifecycle_violations: audits_sql.INCONSISTENT_VEHICLES,
    audits.repeated_events: audits_sql.DUPLICATE_DELIVERIES,
    audits.raw_day_coverage: audits_sql.DAY_COVERAGE,
    audits.raw_fact_reconciliation: audits_sql.RAW_FACT_RECONCILIATION,
    audits.warehouse_integrity: audits_sql.INTEGRITY_VIOLATIONS,
    audits.mart_drift: audits_sql.DRIFTED_MART_ROWS,
    reports.period_overlaps: reports_sql.OVERLAPPING_PERIODS,
    reports.vehicle_period_bridge: reports_sql.VEHICLES_IN_PERIODS,
    reports.period_by_registration: reports_sql.PERIOD_OF_LAST_REGISTER,
    reports.period_utilization: reports_sql.SHIFT_TIME_PER_PERIOD,
    reports.off_period_activity: reports_sql.ACTIVITY_BETWEEN_PERIODS,
    reports.positions_at_period_end: reports_sql.LAST_FIX_OF_PERIOD,
    reports.period_fleet_summary: reports_sql.DISTANCES_PER_PERIOD,
    reports.top_vehicles_per_period: reports_sql.FARTHEST_VEHICLES,
    reports.star_sql_report: reports_sql.UPDATES_PER_OWNER_AND_PERIOD_DAY,
    reports.displacement_units: reports_sql.DISPLACEMENTS,
    reports.organization_activity_rollup: reports_sql.ACTIVITY_WITH_SUBTOTALS,
    reports.fleet_peak_concurrency: reports_sql.DAILY_PEAKS,
    reports.approx_chatty_vehicles: reports_sql.HEAVY_HITTER_VEHICLES,
    movement.travelled_distance: movement_sql.DRIVEN_DISTANCES,
    movement.reporting_gaps: movement_sql.REPORTING_GAPS,
    movement.position_jumps: movement_sql.POSITION_JUMPS,
    movement.vehicle_stops: movement_sql.STOPS,
    movement.track_resample: movement_sql.POSITIONS_PER_MINUTE,
    movement.track_outlier_filter: movement_sql.CLEANED_TRACKS,
    movement.road_speed_profile: movement_sql.SPEEDS_PER_CELL_AND_HOUR,
    movement.position_heatmap: movement_sql.HEATMAP,
    movement.origin_destination_flows: movement_sql.FLOWS,
    movement.hotspot_zones: movement_sql.ZONES,
    movement.vehicle_encounters: movement_sql.ENCOUNTERS,
    streams.stream_ingest: streams_sql.RECORDS_PER_DAY_AND_FILE,
    streams.stream_deduplicate: streams_sql.DISTINCT_EVENTS,
    streams.stream_fact_refresh: models_sql.REBUILT_FACT,
    streams.stream_period_stats: streams_sql.MART_OF_ALL_UPDATES,
    streams.stream_latest_position: streams_sql.LATEST_POSITIONS,
    streams.stream_lifecycle_status: streams_sql.LIFECYCLE_STATUSES,
    streams.stream_window_activity: streams_sql.SLIDING_WINDOWS,
    streams.stream_first_fix_delay: streams_sql.FIRST_FIX_DELAYS,
    streams.stream_activity_sessions: streams_sql.SESSIONS,
    streams.stream_silence_alerts: streams_sql.INACTIVITY_ALERTS,
}
