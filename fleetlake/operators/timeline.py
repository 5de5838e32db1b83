"""Skew-tolerant window functions: row numbers, lag/lead, and running and whole-partition aggregates.

A regular window sends all rows of a key to one task. :class:`Timeline` detects hot keys from a small sample and
range-partitions each into slices of roughly equal size. The window then runs per slice. Contributions from other
slices are aggregated to one row per slice and joined back, so the result is identical to that of a regular window
and the rows are still shuffled only once::

    Timeline.of(fact, ["vehicle_id"], ["event_at"]).annotate(row_num=row_number(), previous=lag_row("event_at"))
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from fleetlake.operators.frames import (
    broadcast_if_small,
    with_columns,
    with_column_once,
    null_safe_join,
    aggregate_by,
)
from fleetlake.scratch import materialize
from fleetlake.session import MIN_SLICE_ROWS, SHUFFLE_PARTITIONS

SLICE = "_slice"
IS_SLICE_START = "_starts_slice"

_IS_HOT = "_is_hot"
_ROW_ID = "_row_id"
_ROW_NUMBER = "_row_number"
_SLICES_PER_SHUFFLE_PARTITION = 4
# Below this many slices, sorting the input in one task is faster than computing slice boundaries.
_MIN_SLICES = 8
_MAX_SLICES = 32_768
_SAMPLES_PER_SLICE = 32

_RUNNING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class WindowMeasure:
    """A window expression ``function(value)`` and the rules for merging its results across slices.

    The function is evaluated twice: over the rows within each slice, and over a key's per-slice summaries.
    """

    function: str
    value: str
    reducer: str  # aggregate function that summarizes a slice
    frame: str = ""  # window frame over rows
    carry_frame: str = ""  # window frame over slices
    combine: str = (
        "coalesce({own}, {carried})"  # merges the within-slice and cross-slice results
    )
    per: str | None = None  # additional partition column within the key
    by_position: bool = (
        False  # whether the reducer compares rows by sort key rather than by value
    )


def lag_row(*columns: str) -> WindowMeasure:
    """Return the previous row's ``columns`` as a struct, or null for a key's first row."""
    return WindowMeasure(
        "lag", f"struct({', '.join(columns)})", "max", by_position=True
    )


def lead_row(*columns: str) -> WindowMeasure:
    """Return the next row's ``columns`` as a struct, or null for a key's last row."""
    return WindowMeasure(
        "lead", f"struct({', '.join(columns)})", "min", by_position=True
    )


def running_sum(value: str) -> WindowMeasure:
    """Return the cumulative sum up to and including the current row. ``value`` must not be null."""
    return WindowMeasure(
        "sum",
        value,
        "sum",
        _RUNNING_FRAME,
        _PRECEDING_FRAME,
        combine="{own} + coalesce({carried}, 0)",
    )


def row_number() -> WindowMeasure:
    return running_sum("1L")


def running_max(value: str) -> WindowMeasure:
    """Return the maximum non-null value up to and including the current row."""
    return WindowMeasure(
        "max",
        value,
        "max",
        _RUNNING_FRAME,
        _PRECEDING_FRAME,
        combine="greatest({own}, {carried})",
    )


def max_before(value: str, per: str | None = None) -> WindowMeasure:
    """Return the maximum non-null value over the preceding rows."""
    return replace(running_max(value), frame=_PRECEDING_FRAME, per=per)


def partition_aggregate(
    function: str, value: str, per: str | None = None
) -> WindowMeasure:
    """Return the ``min``, ``max`` or ``sum`` over the entire window partition."""
    return WindowMeasure(
        function,
        value,
        function,
        _UNBOUNDED_FRAME,
        _UNBOUNDED_FRAME,
        combine="coalesce({carried}, {own})",
        per=per,
    )


@dataclass(frozen=True)
class Timeline:
    """Rows ordered per key by ``order`` (ascending, nulls first). Rows with equal sort keys must be interchangeable."""

    rows: DataFrame  # includes the slice id: 0 for unsplit keys, ascending from 1 for hot keys
    keys: tuple[str, ...]
    order: tuple[str, ...]
    hot_slices: int = 0  # total number of slices across all hot keys

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_bound: int | None = None,
    ) -> Timeline:
        """Count and sample ``df`` to find slice boundaries. The input is rescanned, so materialize it if costly.

        Pass ``row_bound``, a known upper bound on the row count, to skip the count.
        """
        keys, order = tuple(keys), tuple(order)
        row_count = df.count() if row_bound is None else row_bound
        boundaries = _SliceBoundaries.sampled(df, keys, order, row_count)
        if boundaries and boundaries.has_repeats:
            # Duplicates of one row span several slices, so a materialized row id is needed as a tie-breaker.
            df = materialize(df.withColumn(_ROW_ID, monotonically_increasing_id()))
            order += (_ROW_ID,)
            boundaries = _SliceBoundaries.sampled(df, keys, order, row_count)
        if not boundaries:
            return cls(with_columns(df, **{SLICE: "0"}), keys, order)
        return cls(
            boundaries.number_slices(df, keys, order), keys, order, boundaries.slices
        )

    def enrich(self, add_columns: Callable[[DataFrame], DataFrame]) -> Timeline:
        """Return a copy with additional columns. Use this for lookups that should not be recomputed during sampling."""
        return replace(self, rows=add_columns(self.rows))

    def hot_rows(self) -> DataFrame:
        """Return the rows of the hot keys that were split into slices."""
        return self.rows.filter(_IS_HOT if self.hot_slices else "false")

    def in_order(self) -> DataFrame:
        """Return rows for per-partition processing: each slice is contiguous and sorted, with its first row flagged."""
        df = with_columns(
            self._within_slices({}), **{IS_SLICE_START: f"{_ROW_NUMBER} = 1"}
        )
        return df.sortWithinPartitions(*self.keys, SLICE, *self.order)

    def annotate(self, **measures: WindowMeasure) -> DataFrame:
        """Return the rows with one additional column per window measure."""
        df = self._within_slices(measures)
        if self.hot_slices:
            df = self._across_slices(df, measures)
        return df.drop(SLICE, _IS_HOT, _ROW_ID, _ROW_NUMBER)

    def _within_slices(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        partition_clause = "PARTITION BY " + ", ".join((*self.keys, SLICE))
        slice_window = f"{partition_clause} ORDER BY {', '.join(self.order)}"
        # Order subpartitioned windows by row number so that all measures break ties consistently.
        slice_exprs = {_ROW_NUMBER: f"row_number() OVER ({slice_window})"}
        subpartition_exprs = {}
        for name, measure in measures.items():
            window = (
                f"{partition_clause}, {measure.per} ORDER BY {_ROW_NUMBER}"
                if measure.per
                else slice_window
            )
            expression = (
                f"{measure.function}({measure.value}) OVER ({window} {measure.frame})"
            )
            (subpartition_exprs if measure.per else slice_exprs)[name] = expression
        return with_columns(
            with_columns(self.rows, **slice_exprs), **subpartition_exprs
        )

    def _across_slices(
        self, df: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        """Merge the partial results in each slice of a hot key with the carryover from its other slices."""
        subpartition_cols = sorted(
            {measure.per for measure in measures.values() if measure.per}
        )
        sort_key = f"struct({', '.join(self.order)})"
        aggregates = {}
        for name, measure in measures.items():
            value = (
                f"struct({sort_key}, {measure.value} AS value)"
                if measure.by_position
                else measure.value
            )
            aggregates[name] = f"{measure.reducer}({value})"
        summaries = aggregate_by(
            self.hot_rows(), [*self.keys, SLICE, *subpartition_cols], **aggregates
        )
        row_bound = self.hot_slices
        if subpartition_cols:
            # The number of subpartitions has no known upper bound, so count them.
            summaries = materialize(summaries)
            row_bound = summaries.count()

        for per in dict.fromkeys(measure.per for measure in measures.values()):
            keys = [*self.keys, per] if per else list(self.keys)
            carryover = _compute_slice_carryover(
                summaries,
                keys,
                {name: m for name, m in measures.items() if m.per == per},
            )
            df = null_safe_join(
                df, broadcast_if_small(carryover, row_bound), [*keys, SLICE], "left"
            )
        merge_exprs = {
            name: measure.combine.format(own=name, carried=f"_{name}")
            for name, measure in measures.items()
        }
        return with_columns(df, **merge_exprs).drop(*(f"_{name}" for name in measures))


def _compute_slice_carryover(
    summaries: DataFrame, keys: list[str], measures: dict[str, WindowMeasure]
) -> DataFrame:
    """For each key and slice, compute the contribution of the key's other slices to each measure as ``_<name>``."""
    slices = aggregate_by(
        summaries,
        [*keys, SLICE],
        **{name: f"{m.reducer}({name})" for name, m in measures.items()},
    )
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {SLICE}"
    carryover_exprs = (
        f"{measure.function}({name}{'.value' if measure.by_position else ''}) "
        f"OVER ({window} {measure.carry_frame}) AS _{name}"
        for name, measure in measures.items()
    )
    return slices.selectExpr(*keys, SLICE, *carryover_exprs)


@dataclass(frozen=True)
class _SliceBoundaries:
    """Range boundaries for splitting hot keys into slices. They affect only load balancing, never the result."""

    table: DataFrame  # one row per hot key, with _cuts holding its boundary sort keys in ascending order
    slices: int
    most_per_key: int
    has_repeats: bool

    @classmethod
    def sampled(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], row_count: int
    ) -> _SliceBoundaries | None:
        """Use a bounded sample to estimate boundaries for every key that exceeds one shuffle partition."""
        possible_slices = row_count // MIN_SLICE_ROWS.of(df.sparkSession)
        if possible_slices < _MIN_SLICES:
            return None
        num_partitions = SHUFFLE_PARTITIONS.of(df.sparkSession)
        num_slices = min(
            possible_slices, _SLICES_PER_SHUFFLE_PARTITION * num_partitions, _MAX_SLICES
        )
        sample_size = min(num_slices * _SAMPLES_PER_SLICE, row_count)
        stride = sample_size // num_slices

        sample = df.select(*keys, *order).sample(sample_size / row_count, seed=0)
        window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"
        ranked = with_columns(
            sample,
            _passed=f"row_number() OVER ({window}) - 1",
            _size=f"count(*) OVER ({window} {_UNBOUNDED_FRAME})",
        )
        split_points = ranked.filter(
            f"_size > {sample_size // num_partitions} AND _passed > 0 AND _passed % {stride} = 0"
        )
        table = materialize(
            aggregate_by(
                split_points,
                keys,
                _cuts=f"sort_array(collect_list(struct({', '.join(order)})))",
            )
        )
        has_duplicates = (
            "size(array_distinct(transform(_cuts, cut -> xxhash64(cut)))) < size(_cuts)"
        )
        stats = table.selectExpr(
            "sum(size(_cuts) + 1)", "max(size(_cuts))", f"bool_or({has_duplicates})"
        ).first()
        return cls(table, *stats) if stats[0] else None

    def number_slices(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> DataFrame:
        """Assign each row a slice id by binary search over its key's boundaries."""
        joined = null_safe_join(
            df, broadcast_if_small(self.table, self.slices), keys, "left"
        )
        sort_key = f"IF(_cuts IS NULL, NULL, struct({', '.join(order)}))"
        df = with_columns(
            joined, _position=sort_key, _passed="0", **{_IS_HOT: "_cuts IS NOT NULL"}
        )
        for step in (2**bit for bit in reversed(range(self.most_per_key.bit_length()))):
            df = with_columns(
                df,
                _passed=f"_passed + IF(get(_cuts, _passed + {step - 1}) <= _position, {step}, 0)",
            )
        # Catalyst inlines the projections behind a join key, which would double the expression size at each step.
        return with_column_once(df, SLICE, f"_passed + int({_IS_HOT})").drop(
            "_cuts", "_position", "_passed"
        )
