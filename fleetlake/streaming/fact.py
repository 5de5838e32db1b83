"""Incremental streaming refresh of the period dimension and fact table, equivalent to a full refresh of all records."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from fleetlake.models.events import (
    IS_PERIOD,
    IS_UPDATE,
    IS_USABLE,
    IS_VEHICLE,
    MODEL_COLUMNS,
    select_period_records,
    select_vehicle_events,
)
from fleetlake.models.fact import build_lenient_fact
from fleetlake.models.lifecycle import IS_CONSISTENT, LIFECYCLE_TIMES
from fleetlake.models.period_stats import MART_KEY
from fleetlake.models.periods import PERIOD_ID, build_periods
from fleetlake.operators.frames import (
    with_columns,
    observe_metrics,
    materialize_lookup,
    aggregate_by,
)
from fleetlake.plans.request import with_audit_column, utc_now
from fleetlake.schemas import AUDIT_COLUMN, EVENT_LOG, VEHICLES_EVENTS, content_columns
from fleetlake.scratch import materialize
from fleetlake.session import run_concurrently
from fleetlake.sources.tables import (
    ChangeLogTable,
    DailyTable,
    collect_distinct_dates,
    build_date_filter,
)
from fleetlake.sources.warehouse import Warehouse
from fleetlake.streaming.batches import parse_batch_id, for_each_batch
from fleetlake.window import DateWindow

_TIMESTAMP_AGGREGATES = {
    **LIFECYCLE_TIMES,
    "last_update_at": ("max", f"IF({IS_UPDATE}, event_at, NULL)"),
}
_LIFECYCLE_SCHEMA = {
    "vehicle_id": "string",
    **dict.fromkeys(_TIMESTAMP_AGGREGATES, "timestamp_ntz"),
}
_MERGE_FUNCTIONS = {"min": "least", "max": "greatest"}
_FACT_COLUMNS = content_columns(VEHICLES_EVENTS)


def refresh_fact_continuously(
    cleaned_df: DataFrame, warehouse: Warehouse, checkpoint: str
) -> DataStreamWriter:
    """Refresh the fact rows of the vehicles affected by each batch of cleaned records.

    A vehicle is affected if it has a new event or its lifecycle overlaps a period whose bounds changed. If it has rows
    both before and after the batch, it is rebuilt only from the first date that can differ, continuing its event index.
    It loses all its rows if its lifecycle opens, and gains them if it closes. Only changed date partitions are written.
    """
    refresher = _Refresher(
        warehouse,
        log=DailyTable(warehouse.spark, f"{checkpoint}/events", EVENT_LOG),
        lifecycles=ChangeLogTable(
            warehouse.spark,
            f"{checkpoint}/lifecycles",
            _LIFECYCLE_SCHEMA,
            ["vehicle_id"],
        ),
    )
    usable_df = cleaned_df.filter(
        f"{IS_USABLE} AND ({IS_VEHICLE} OR {IS_PERIOD})"
    ).select(*MODEL_COLUMNS, "event_date")
    return for_each_batch(usable_df, checkpoint, refresher.apply)


@dataclass(frozen=True)
class _PeriodChanges:
    """The date ranges affected by a batch's changes to the operating periods."""

    spans: dict[
        date, date
    ]  # start date -> latest end date, over the old and new versions of changed periods
    all_spans: dict[date, date]  # the same mapping for all periods, changed or not

    @classmethod
    def between(cls, before: DataFrame, after: DataFrame) -> _PeriodChanges:
        version_columns = [PERIOD_ID, "started_at", "ended_at"]
        versions = (
            before.select(*version_columns)
            .union(after.select(*version_columns))
            .filter("started_at <= ended_at")
        )
        rows = aggregate_by(
            with_columns(
                versions.groupBy(*version_columns).count(), first_day="date(started_at)"
            ),
            ["first_day"],
            last_changed="max(IF(count = 1, date(ended_at), NULL))",
            last_day="max(date(ended_at))",
        ).collect()
        return cls(
            spans={row.first_day: row.last_changed for row in rows if row.last_changed},
            all_spans={row.first_day: row.last_day for row in rows},
        )

    @property
    def was_out(self) -> str:
        """SQL predicate that is true if a lifecycle overlaps the date range of a changed period."""
        span_literals = ", ".join(
            f"array(DATE '{start}', DATE '{end}')" for start, end in self.spans.items()
        )
        overlaps = "span -> date(first_at) <= span[1] AND date(last_at) >= span[0]"
        return (
            f"exists(array({span_literals}), {overlaps})" if span_literals else "false"
        )

    def first_day_touched(self, first_new_event_date: date | None) -> date:
        """Return the first date with new events or period changes, moved back to the start of any period covering it."""
        first_change_date = min([first_new_event_date or date.max, *self.spans])
        return min(
            [
                first_change_date,
                *(
                    start
                    for start, end in self.all_spans.items()
                    if end >= first_change_date
                ),
            ]
        )


@dataclass(frozen=True)
class _Refresher:
    warehouse: Warehouse
    log: DailyTable  # all vehicle events, since the fact table excludes vehicles with an open lifecycle
    lifecycles: (
        ChangeLogTable  # per-vehicle timestamps for the lifecycle consistency check
    )

    def apply(self, batch_df: DataFrame, batch_token: str) -> None:
        for table in (self.warehouse.periods, self.warehouse.fact, self.lifecycles):
            table.recover()
        batch_events = select_vehicle_events(batch_df, "event_date")
        batch_periods = materialize(build_periods(select_period_records(batch_df)))

        def detect_changes() -> tuple[DataFrame, DataFrame, date]:
            existing_periods = self.warehouse.periods.read().drop(AUDIT_COLUMN)
            periods = materialize(
                build_periods(existing_periods.unionByName(batch_periods))
            )
            period_changes = _PeriodChanges.between(existing_periods, periods)
            affected_df, observation = observe_metrics(
                self._affected(batch_events, period_changes),
                first_day="date(min(news_at))",
            )
            vehicles = materialize(affected_df)
            return (
                periods,
                vehicles,
                period_changes.first_day_touched(observation.get["first_day"]),
            )

        append_events = partial(self.log.append_once, batch_events, batch_token)
        (periods, vehicles, earliest_date), _ = run_concurrently(
            self.warehouse.spark, [detect_changes, append_events]
        )
        self._rebuild(_get_rebuild_ranges(vehicles, earliest_date), periods)
        # Write periods and lifecycles last, so replaying an interrupted batch still detects the changes.
        self.warehouse.periods.upsert(
            with_audit_column(
                periods.join(batch_periods, PERIOD_ID, "left_semi"), utc_now()
            )
        )
        self.lifecycles.apply(
            vehicles.filter("news_at IS NOT NULL"), parse_batch_id(batch_token)
        )

    def _affected(
        self, batch_events: DataFrame, period_changes: _PeriodChanges
    ) -> DataFrame:
        """Return each affected vehicle's updated lifecycle, with its earliest event time in the batch as ``news_at``.

        If it already had fact rows, ``ended_at`` is the time of its last stored update, falling back to its last event.
        """
        ended_at_expr = f"IF({IS_CONSISTENT}, coalesce(last_update_at, last_at), NULL)"
        stored_df = with_columns(self.lifecycles.read(), ended_at=ended_at_expr)
        batch_aggs = {
            f"new_{name}": f"{function}({value})"
            for name, (function, value) in _TIMESTAMP_AGGREGATES.items()
        }
        batch_lifecycles = aggregate_by(
            batch_events, ["vehicle_id"], **batch_aggs, news_at="min(event_at)"
        )
        affected_df = stored_df.join(batch_lifecycles, "vehicle_id", "full").filter(
            f"news_at IS NOT NULL OR {period_changes.was_out}"
        )
        merge_exprs = {
            name: f"{_MERGE_FUNCTIONS[function]}({name}, new_{name})"
            for name, (function, _) in _TIMESTAMP_AGGREGATES.items()
        }
        return with_columns(affected_df, **merge_exprs).drop(*batch_aggs)

    def _rebuild(self, rebuild_ranges: DataFrame, periods: DataFrame) -> None:
        """Replace the fact rows of each vehicle in ``rebuild_ranges`` from its ``since`` date onward."""
        rebuild_ranges, observation = observe_metrics(
            rebuild_ranges, start="min(since)", end="max(until)"
        )
        vehicles = materialize_lookup(rebuild_ranges)
        window = DateWindow(**observation.get)
        if window.start is None:
            return
        fact = self.warehouse.fact

        def filter_to_rebuild_range(df: DataFrame) -> DataFrame:
            return df.join(vehicles, "vehicle_id").filter("event_date >= since")

        def get_unaffected_rows(stored_df: DataFrame) -> DataFrame:
            return stored_df.join(vehicles, "vehicle_id", "left").filter(
                "since IS NULL OR event_date < since"
            )

        def rebuild_fact_rows() -> tuple[DataFrame, dict[date, int]]:
            events = materialize(
                filter_to_rebuild_range(self.log.read(window))
                .filter("has_rows")
                .select(*EVENT_LOG)
            )
            # Each event produces one fact row on the same date, so these are also the fact row counts.
            row_counts = dict(events.groupBy("event_date").count().collect())
            return (
                build_lenient_fact(events, periods, row_bound=sum(row_counts.values())),
                row_counts,
            )

        old_df = filter_to_rebuild_range(fact.read(window)).select(*_FACT_COLUMNS)
        (rebuilt_df, row_counts), old_summary = run_concurrently(
            fact.spark, [rebuild_fact_rows, partial(_TailSummary.of, old_df)]
        )
        get_changed_days = partial(
            _find_changed_days, old_df, old_summary.sizes, new_sizes=row_counts
        )
        fact.revise(
            with_audit_column(_align_rebuilt_rows(rebuilt_df, old_summary), utc_now()),
            get_changed_days,
            get_unaffected_rows,
        )


@dataclass(frozen=True)
class _TailSummary:
    """Single-pass summary of each vehicle's tail: its fact rows in the rebuild range, before the batch is applied.

    The event index gives the number of preceding rows. If the tail has updates but not the first, that precedes it too.
    """

    vehicles: DataFrame  # per vehicle, the rows before the tail (``skipped``) and whether any is an update (``has_begun``)
    pairs: DataFrame  # (vehicle, period) pairs whose first update precedes the tail
    sizes: dict[date, int]  # row count per date

    @classmethod
    def of(cls, old: DataFrame) -> _TailSummary:
        daily_stats = aggregate_by(
            old,
            [*MART_KEY, "event_date"],
            size="count(*)",
            skipped="min(event_index) - 1",
            has_updates=f"any({IS_UPDATE})",
            has_first="any(is_first_update)",
            has_first_of_period="any(is_first_op_update)",
        )
        daily_stats = materialize(daily_stats)
        has_earlier_update = "any(has_updates) AND NOT any(has_first)"
        vehicles = aggregate_by(
            daily_stats,
            ["vehicle_id"],
            skipped="min(skipped)",
            has_begun=has_earlier_update,
        )
        vehicle_periods = aggregate_by(
            daily_stats.filter("has_updates"),
            MART_KEY,
            has_begun_period="NOT any(has_first_of_period)",
        )
        row_counts = dict(
            aggregate_by(daily_stats, ["event_date"], size="sum(size)").collect()
        )
        return cls(
            materialize_lookup(vehicles),
            materialize_lookup(vehicle_periods.filter("has_begun_period")),
            row_counts,
        )


def _find_changed_days(
    old: DataFrame,
    old_sizes: dict[date, int],
    new: DataFrame,
    new_sizes: dict[date, int],
) -> set[date]:
    """Return the dates on which two sets of fact rows differ. Rows are compared only where the row counts match."""
    changed_dates = {day for day, _ in old_sizes.items() ^ new_sizes.items()}
    if same_count_dates := old_sizes.keys() - changed_dates:
        combined_df = old.union(new.select(*old.columns)).filter(
            build_date_filter(same_count_dates)
        )
        changed_dates |= collect_distinct_dates(
            combined_df.groupBy(*old.columns).count().filter("count = 1")
        )
    return changed_dates


def _align_rebuilt_rows(rebuilt_df: DataFrame, old: _TailSummary) -> DataFrame:
    """Adjust the event index and first-update flags of rebuilt rows for the rows that precede them, based on ``old``."""
    return with_columns(
        rebuilt_df.join(old.vehicles, "vehicle_id", "left").join(
            old.pairs, list(MART_KEY), "left"
        ),
        event_index="event_index + coalesce(skipped, 0)",
        is_first_update="is_first_update AND has_begun IS NOT TRUE",
        is_first_op_update="is_first_op_update AND has_begun_period IS NOT TRUE",
    ).select(*_FACT_COLUMNS)


def _get_rebuild_ranges(vehicles: DataFrame, earliest_date: date) -> DataFrame:
    """Return the rebuild range (``since`` to ``until``) and ``has_rows`` for each vehicle that had or has fact rows.

    Before the first new event or changed period, only a last-update flag can change: the vehicle's own, or that of a
    period extending to that point, which starts on or after ``earliest_date``. The range is wide enough to cover both.
    """
    is_incremental = f"ended_at IS NOT NULL AND {IS_CONSISTENT}"
    return vehicles.filter(f"ended_at IS NOT NULL OR {IS_CONSISTENT}").selectExpr(
        "vehicle_id",
        f"greatest(date(first_at), IF({is_incremental}, least(date(ended_at), DATE '{earliest_date}'), NULL)) AS since",
        "date(last_at) AS until",
        f"{IS_CONSISTENT} AS has_rows",
    )
