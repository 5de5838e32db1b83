"""The date range processed by a run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta


def add_days(day: date, days: int) -> date:
    """Add ``days`` to a date, clamping the result between ``date.min`` and ``date.max``."""
    return date.fromordinal(
        min(max(day.toordinal() + days, date.min.toordinal()), date.max.toordinal())
    )


@dataclass(frozen=True)
class DateWindow:
    """Inclusive date range from ``start`` to ``end``. ``None`` means unbounded; reversed bounds give an empty range."""

    start: date | None = None
    end: date | None = None

    @classmethod
    def catching_up(cls, last_loaded: date | None, run_date: date) -> DateWindow:
        """Return the dates after ``last_loaded`` and before ``run_date``, or only the previous day on a first load."""
        yesterday = run_date - timedelta(days=1)
        return cls(
            yesterday if last_loaded is None else add_days(last_loaded, 1), yesterday
        )

    def __contains__(self, day: date) -> bool:
        return (self.start or date.min) <= day <= (self.end or date.max)

    def holds_prefix(self, name: str) -> bool:
        """Return whether the date prefix of ``name`` falls within the window, compared lexicographically."""
        return str(self.start or "") <= name[:10] and (
            self.end is None or name[:10] <= str(self.end)
        )

    @property
    def is_empty(self) -> bool:
        return self.start is not None and self.end is not None and self.start > self.end

    @property
    def label(self) -> str:
        """A label for the window that is safe to use as a directory name."""
        return f"{self.start or 'first'}_{self.end or 'last'}"

    def widened(self, days: int) -> DateWindow:
        if self.is_empty:
            return self
        return DateWindow(
            self.start and add_days(self.start, -days),
            self.end and add_days(self.end, days),
        )

    def condition(self, date_expr: str = "event_date") -> str:
        """Build a SQL predicate on a date. Literal bounds allow partition pruning and predicate pushdown."""
        bounds = ((">=", self.start), ("<=", self.end))
        return (
            " AND ".join(
                f"{date_expr} {op} DATE '{bound}'" for op, bound in bounds if bound
            )
            or "true"
        )

    def prefix_condition(self, string_expr: str) -> str:
        """Build a pushdown-friendly SQL predicate that matches any string starting with a date in the window."""
        exclusive_end = None if self.end in (None, date.max) else add_days(self.end, 1)
        bounds = ((">=", self.start), ("<", exclusive_end))
        return (
            " AND ".join(
                f"{string_expr} {op} '{bound}'" for op, bound in bounds if bound
            )
            or "true"
        )


ALL_DAYS = DateWindow()
