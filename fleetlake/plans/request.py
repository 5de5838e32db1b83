"""Run parameters: validate an operator's request and resolve it into a run."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame

from fleetlake.operators.frames import with_columns
from fleetlake.schemas import AUDIT_COLUMN
from fleetlake.window import ALL_DAYS, DateWindow

# The run modes.
RELOAD = "reload"
INCREMENTAL = "incremental"
FULL_REFRESH = "full_refresh"
MODES = (RELOAD, INCREMENTAL, FULL_REFRESH)

# The steps of a run, in order.
STEPS = ("set_up", "raw", "periods", "fact", "vehicles", "mart")


class InvalidRequest(ValueError):
    """A run parameter is missing or invalid."""


def steps_through(last_step: str) -> tuple[str, ...]:
    if last_step not in STEPS:
        raise InvalidRequest(
            f"a step must be one of {', '.join(STEPS)}, not {last_step!r}"
        )
    return STEPS[: STEPS.index(last_step) + 1]


def parse_date_param(name: str, value: object) -> date:
    """Parse the value of parameter ``name``, which must be a date or a ``YYYY-MM-DD`` string."""
    if type(value) is date:
        return value
    if isinstance(value, str) and re.fullmatch(r"\d{4}-\d\d-\d\d", value, re.ASCII):
        try:
            return date.fromisoformat(value)
        except ValueError as error:
            raise InvalidRequest(
                f"{name} is not a day of the calendar: {value!r}"
            ) from error
    raise InvalidRequest(f"{name} must be a date written YYYY-MM-DD, not {value!r}")


def parse_date_window(start: object, end: object) -> DateWindow:
    """Parse two dates or date strings into a window. A ``None`` bound leaves that side unbounded."""
    window = DateWindow(
        *(
            None if day is None else parse_date_param("a bound of the range", day)
            for day in (start, end)
        )
    )
    if window.is_empty:
        raise InvalidRequest(f"the range ends on {end}, before it starts on {start}")
    return window


@dataclass(frozen=True)
class RunRequest:
    """The parameters of one run, validated on construction so that an invalid request fails before any write.

    ``reload`` loads the days from ``reload_from`` to ``reload_to``. ``incremental`` loads the days after the fact
    table's latest date, up to the day before ``run_date``. ``full_refresh`` rebuilds the warehouse from all data.
    Dates may be passed as strings. ``drop_tables`` empties the warehouse first, and ``strict`` applies the lifecycle
    check. If ``keep_bad_lines`` is false, an unparseable line fails the run instead of being quarantined.
    ``last_step`` ends the run early when downstream tables are not needed.
    """

    mode: str
    run_date: date
    reload_from: date | None = None
    reload_to: date | None = None
    drop_tables: bool = False
    strict: bool = True
    keep_bad_lines: bool = True
    last_step: str = STEPS[-1]

    def __post_init__(self) -> None:
        if self.mode not in MODES:
            raise InvalidRequest(
                f"mode must be one of {', '.join(MODES)}, not {self.mode!r}"
            )
        object.__setattr__(
            self, "run_date", parse_date_param("run_date", self.run_date)
        )
        for name in ("reload_from", "reload_to"):
            object.__setattr__(
                self,
                name,
                (
                    parse_date_param(name, getattr(self, name))
                    if self.mode == RELOAD
                    else None
                ),
            )
        steps_through(self.last_step)
        for name in ("drop_tables", "strict", "keep_bad_lines"):
            if not isinstance(getattr(self, name), bool):
                raise InvalidRequest(
                    f"{name} must be true or false, not {getattr(self, name)!r}"
                )

    @property
    def starts_afresh(self) -> bool:
        """Whether the run discards all existing warehouse data."""
        return self.drop_tables or self.mode == FULL_REFRESH

    def begin(
        self, get_last_loaded_day: Callable[[], date | None] = lambda: None
    ) -> Run:
        """Resolve the window and return the run.

        Only an incremental run that keeps the tables looks up the fact table's latest date.
        """
        if self.mode == FULL_REFRESH:
            return Run(self, ALL_DAYS)
        if self.mode == RELOAD:
            return Run(self, DateWindow(self.reload_from, self.reload_to))
        return Run(
            self,
            DateWindow.catching_up(
                None if self.drop_tables else get_last_loaded_day(), self.run_date
            ),
        )


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def with_audit_column(df: DataFrame, timestamp: datetime) -> DataFrame:
    """Set the audit column to ``timestamp``."""
    return with_columns(df, **{AUDIT_COLUMN: f"TIMESTAMP_NTZ '{timestamp}'"})


@dataclass(frozen=True)
class Run:
    """A request with its window and start time. Both are resolved once, so every step uses the same values."""

    request: RunRequest
    window: DateWindow
    started_at: datetime = field(default_factory=utc_now)

    @property
    def is_full_refresh(self) -> bool:
        return self.request.mode == FULL_REFRESH
