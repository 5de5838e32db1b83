"""Registry of the predefined queries, keyed by name for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetlake.queries import (
    audits,
    ingestion,
    jobs,
    models,
    movement,
    predictions,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        ingestion,
        models,
        jobs,
        audits,
        reports,
        movement,
        streams,
        predictions,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
