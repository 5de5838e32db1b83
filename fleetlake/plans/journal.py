"""The run journal, which persists a run's progress so that it can be resumed after an interruption.

An incremental run derives its window from the fact table's high-water mark, which the run itself advances. Without
the journal, retrying a half-finished run would find nothing to load, and the dimension and mart would miss those days.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from datetime import date, datetime

from pyspark.sql import SparkSession

from fleetlake import filesystem
from fleetlake.plans.request import Run, RunRequest
from fleetlake.sources.warehouse import Warehouse
from fleetlake.window import DateWindow


@dataclass(frozen=True)
class RunProgress:
    """A run and its remaining steps."""

    run: Run
    remaining: tuple[str, ...]


class Journal:
    """An append-only folder of sequentially numbered entries. The latest entry holds the current state."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @classmethod
    def of(cls, warehouse: Warehouse) -> Journal:
        return cls(warehouse.spark, f"{warehouse.root}/journal")

    def abandon(self) -> None:
        """Close any unfinished run so that it is not resumed. Used once its target tables have been dropped."""
        if interrupted := self.unfinished():
            self.record(RunProgress(interrupted.run, ()))

    def record(self, progress: RunProgress) -> None:
        sequence_number = len(filesystem.list_names(self.spark, self.folder)) + 1
        entry = json.dumps(asdict(progress), default=str)
        filesystem.write_text_atomically(
            self.spark, self.folder, f"{sequence_number:09d}.json", entry
        )

    def unfinished(self) -> RunProgress | None:
        """Return the latest run's progress if it has remaining steps, otherwise ``None``."""
        file_names = filesystem.list_names(self.spark, self.folder)
        if not file_names:
            return None
        entry = json.loads(
            filesystem.read_text(self.spark, f"{self.folder}/{file_names[-1]}")
        )
        if not entry["remaining"]:
            return None
        saved_run = entry["run"]
        window = DateWindow(
            **{
                bound: day and date.fromisoformat(day)
                for bound, day in saved_run["window"].items()
            }
        )
        run = Run(
            RunRequest(**saved_run["request"]),
            window,
            datetime.fromisoformat(saved_run["started_at"]),
        )
        return RunProgress(run, tuple(entry["remaining"]))
