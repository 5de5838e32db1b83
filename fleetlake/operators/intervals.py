"""Range joins between a large DataFrame and a table of closed intervals, implemented as equi-joins on time buckets.

Each interval is exploded into the buckets it overlaps, so a row is compared only with the intervals in its own
bucket. The interval table is broadcast if its measured size is within the limit, and shuffled otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetlake.functions.times import MICROS_PER_HOUR, floor_div, to_micros
from fleetlake.operators.frames import (
    broadcast_if_small,
    with_columns,
    fits_broadcast,
    aggregate_by,
)

# Buckets are sized so the total interval duration fits in this many, which caps the fan-out of very long intervals.
_BUCKET_BUDGET = 50_000


@dataclass(frozen=True)
class IntervalIndex:
    """Time-bucketed index of closed intervals. Intervals with null or reversed bounds never match."""

    intervals: (
        DataFrame  # input columns, plus the bounds in microseconds as _from and _to
    )
    bucket_micros: int
    piece_bound: int  # upper bound on the number of (interval, bucket) pairs

    @classmethod
    def of(
        cls,
        intervals: DataFrame,
        start: str,
        end: str,
        min_bucket_micros: int = MICROS_PER_HOUR,
    ) -> IntervalIndex:
        """Build an index with buckets sized for ``intervals``. The input is rescanned, so materialize it if costly."""
        valid_df = with_columns(
            intervals, _from=to_micros(start), _to=to_micros(end)
        ).filter("_from <= _to")
        count, total_micros = valid_df.selectExpr(
            "count(*)", "coalesce(sum(double(_to - _from)), 0D)"
        ).first()
        bucket_micros = max(min_bucket_micros, int(total_micros / _BUCKET_BUDGET))
        row_bound = int(total_micros / bucket_micros) + 1 + 2 * count
        # Coalescing a broadcastable interval table to one partition lets it be prepared without a shuffle.
        can_broadcast = fits_broadcast(valid_df, row_bound)
        return cls(
            valid_df.coalesce(1) if can_broadcast else valid_df,
            bucket_micros,
            row_bound,
        )

    def join_points(self, df: DataFrame, time_col: str) -> DataFrame:
        """Inner join each row to every interval that contains its ``time_col``."""
        return self._look_up(
            df, time_col, self._pieces(self.intervals), self.piece_bound, "inner"
        )

    def label_points(
        self, df: DataFrame, time_col: str, output_col: str, agg_expr: str
    ) -> DataFrame:
        """Add ``output_col``, an aggregate over the intervals containing each row's ``time_col`` (null if none do).

        ``agg_expr`` is a SQL aggregate such as ``min(id)``. It is precomputed on the interval table for each segment
        with a constant set of active intervals, so overlapping intervals never duplicate input rows.
        """
        bucketed = self._pieces(self.intervals)
        boundaries = bucketed.selectExpr(
            "_bucket", "explode(array(_from, _to + 1)) AS _edge"
        ).distinct()
        segments = with_columns(
            boundaries,
            _until="lead(_edge) OVER (PARTITION BY _bucket ORDER BY _edge) - 1",
        )
        covered_segments = segments.join(bucketed, "_bucket").filter(
            "_edge BETWEEN _from AND _to"
        )
        labelled = aggregate_by(
            covered_segments, ["_bucket", "_edge", "_until"], **{output_col: agg_expr}
        )
        labelled = labelled.withColumnsRenamed({"_edge": "_from", "_until": "_to"})
        return self._look_up(df, time_col, labelled, 2 * self.piece_bound, "left")

    def join_spans(self, spans: DataFrame, start: str, end: str) -> DataFrame:
        """Return one row for each overlapping (span, interval) pair."""
        valid_spans = with_columns(
            spans, _from=to_micros(start), _to=to_micros(end)
        ).filter("_from <= _to")
        bucketed_spans = self._pieces(valid_spans).withColumnsRenamed(
            {"_from": "_span_from", "_to": "_span_to"}
        )
        return (
            bucketed_spans.join(
                broadcast_if_small(self._pieces(self.intervals), self.piece_bound),
                "_bucket",
            )
            .filter("_span_from <= _to AND _from <= _span_to")
            # A pair can match in several buckets. Deduplicate by keeping the bucket where the overlap starts.
            .filter(
                f"_bucket = {floor_div('greatest(_from, _span_from)', self.bucket_micros)}"
            )
            .drop("_bucket", "_from", "_to", "_span_from", "_span_to")
        )

    def _pieces(self, intervals: DataFrame) -> DataFrame:
        first_bucket, last_bucket = (
            floor_div(bound, self.bucket_micros) for bound in ("_from", "_to")
        )
        return intervals.selectExpr(
            "*", f"explode(sequence({first_bucket}, {last_bucket})) AS _bucket"
        )

    def _look_up(
        self,
        df: DataFrame,
        time_col: str,
        lookup_df: DataFrame,
        row_bound: int,
        how: str,
    ) -> DataFrame:
        points = with_columns(df, _point=to_micros(time_col))
        condition = expr(
            f"{floor_div('_point', self.bucket_micros)} = _bucket AND _point >= _from AND _point <= _to"
        )
        joined = points.join(broadcast_if_small(lookup_df, row_bound), condition, how)
        return joined.drop("_point", "_bucket", "_from", "_to")
