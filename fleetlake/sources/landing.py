"""Read and parse the newline-delimited JSON source files in the landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.functions.files import file_date, is_json
from fleetlake.functions.records import is_blank, parse_record
from fleetlake.functions.times import parse_time
from fleetlake.operators.frames import with_column_once, repartition_if_small
from fleetlake.schemas import RAW_LAYER
from fleetlake.window import ALL_DAYS, DateWindow

# File name timestamps are behind UTC, so a day's records may be in files named for an adjacent day.
FILE_DATE_SLACK_DAYS = 1

MALFORMED = "malformed"
BAD_TIME = "bad_time"


def _select_lines_with_file_name(text_df: DataFrame) -> DataFrame:
    # Spark reports the name URI-encoded. Escape literal plus signs so url_decode does not turn them into spaces.
    return text_df.selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "value AS line",
    )


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files as ``file_name`` and ``line``. Filtering on ``file_name`` prunes files without opening them."""
    return _select_lines_with_file_name(
        spark.read.option("recursiveFileLookup", "true").text(folder)
    )


def stream_landing_folder(
    spark: SparkSession, folder: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Like :func:`read_landing_folder`, but stream event files as they arrive."""
    reader = spark.readStream.option("recursiveFileLookup", "true").option(
        "pathGlobFilter", "*.json"
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return _select_lines_with_file_name(reader.text(folder))


def filter_event_files(lines: DataFrame, window: DateWindow = ALL_DAYS) -> DataFrame:
    """Keep lines from the files needed to load ``window``. An unbounded window also includes undated files."""
    file_window = window.widened(FILE_DATE_SLACK_DAYS)
    filters = (
        is_json("file_name"),
        file_window.prefix_condition("file_name"),
        file_window.condition(file_date("file_name")),
    )
    return lines.filter(" AND ".join(filters))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed ``record`` (null if malformed) and its ``event_at`` (null if invalid) to each line."""
    records_df = with_column_once(
        repartition_if_small(lines), "record", parse_record("line")
    )
    return with_column_once(records_df, "event_at", parse_time("record.at"))


def sort_out(lines: DataFrame, keep_bad_lines: bool = True) -> DataFrame:
    """Parse and validate non-blank lines, returning raw-layer rows with an ``event_at`` timestamp.

    Lines that are malformed or have an invalid timestamp get a ``reason`` and keep their text in ``line``; both are
    null for valid lines. If ``keep_bad_lines`` is false, an invalid line fails the job instead.
    """
    reason_expr = f"CASE WHEN record IS NULL THEN '{MALFORMED}' WHEN event_at IS NULL THEN '{BAD_TIME}' END"
    error_expr = (
        f"raise_error(concat({reason_expr}, ' line in ', file_name, ': ', line))"
    )
    return parse_lines(lines.filter(f"NOT {is_blank('line')}")).selectExpr(
        "record.event",
        "record.`on` AS on_entity",
        "record.at AS at_text",
        "record.data",
        "record.organization_id",
        "file_name AS source_file",
        "event_at",
        "date(event_at) AS event_date",
        f"{reason_expr} AS reason",
        f"IF(event_at IS NULL, {'line' if keep_bad_lines else f'string({error_expr})'}, NULL) AS line",
    )


def read_landing_records(lines: DataFrame) -> DataFrame:
    """Return valid event records in the raw-layer schema, for jobs that read directly from the landing folder."""
    return (
        sort_out(filter_event_files(lines)).filter("reason IS NULL").select(*RAW_LAYER)
    )


def get_quarantined_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that :func:`sort_out` flagged as invalid."""
    return validated_df.filter("reason IS NOT NULL").selectExpr(
        "source_file AS file_name", "line", "reason"
    )
