"""The end-to-end batch job: land delivered files in the raw layer, then load periods, fact, vehicles and mart."""

from __future__ import annotations

import logging
from collections.abc import Callable
from contextlib import ExitStack
from functools import cache

from pyspark.sql import DataFrame

from fleetlake.plans import loads
from fleetlake.plans.journal import Journal, RunProgress
from fleetlake.plans.request import STEPS, Run, RunRequest, steps_through
from fleetlake.scratch import scope
from fleetlake.sources.lake import Lake
from fleetlake.sources.warehouse import Warehouse
from fleetlake.window import DateWindow

log = logging.getLogger(__name__)


class RefreshJob:
    """Brings a lake and a warehouse up to date.

    ``lines`` holds the lines read from the landing folder; if omitted, the raw layer is assumed to be loaded already.
    ``read_raw`` optionally reads a window's raw records from a source other than the lake.
    """

    def __init__(
        self,
        lake: Lake,
        warehouse: Warehouse,
        lines: DataFrame | None = None,
        read_raw: Callable[[DateWindow], DataFrame] | None = None,
    ):
        self.lake = lake
        self.warehouse = warehouse
        self.lines = lines
        self.read_raw = read_raw or lake.raw.read
        self.loads_from_lake = read_raw is None
        self.journal = Journal.of(warehouse)

    def run(self, request: RunRequest, stop_after: str = STEPS[-1]) -> Run:
        """Execute a request up to and including the step ``stop_after``.

        Resubmitting the request of a stopped or failed run resumes it with its original window. Any other request
        completes that run first, unless it had not started loading tables or the new request resets the warehouse.
        """
        allowed_steps = steps_through(stop_after)
        self.warehouse.recover()
        interrupted = self.journal.unfinished()
        if interrupted and interrupted.run.request == request:
            return self._advance(interrupted, allowed_steps)
        if (
            interrupted
            and "raw" not in interrupted.remaining
            and not request.starts_afresh
        ):
            self._advance(interrupted, STEPS)

        run = request.begin(self.warehouse.fact.last_day)
        if run.window.is_empty:
            log.info("the window %s holds no day: nothing to load", run.window.label)
            self.warehouse.set_up(request.drop_tables)
            if request.starts_afresh:
                self.journal.abandon()
            return run
        progress = RunProgress(run, steps_through(request.last_step))
        self.journal.record(progress)
        return self._advance(progress, allowed_steps)

    def _advance(self, progress: RunProgress, allowed_steps: tuple[str, ...]) -> Run:
        run, lake, warehouse = progress.run, self.lake, self.warehouse
        with scope(), ExitStack() as stack:
            landing_result = None

            def load_raw() -> None:
                nonlocal landing_result
                landing_result = self._land(
                    run, keep_in=stack if self.loads_from_lake else None
                )

            @cache
            def get_batch() -> loads.Batch:
                return stack.enter_context(
                    loads.checked_batch(self.read_raw(run.window), landing_result)
                )

            actions = {
                "set_up": lambda: warehouse.set_up(run.request.drop_tables),
                "raw": load_raw,
                "periods": lambda: loads.load_periods(
                    run, get_batch(), lake, warehouse
                ),
                "fact": lambda: loads.load_fact(
                    run, get_batch(), warehouse.periods.read(), lake, warehouse
                ),
                "vehicles": lambda: loads.load_vehicles(
                    run, warehouse.fact.read(run.window), lake, warehouse
                ),
                "mart": lambda: loads.load_mart(
                    run, warehouse.fact.read(run.window), warehouse
                ),
            }
            for step_number, step in enumerate(progress.remaining, start=1):
                if step not in allowed_steps:
                    break
                log.info("%s %s: %s", run.request.mode, run.window.label, step)
                actions[step]()
                self.journal.record(RunProgress(run, progress.remaining[step_number:]))
        return run

    def _land(self, run: Run, keep_in: ExitStack | None) -> loads.LandingResult | None:
        if self.lines is None:
            return None
        return loads.land_files(
            self.lines, self.lake, run.window, run.request.keep_bad_lines, keep_in
        )
