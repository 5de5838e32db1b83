"""Detect schema drift by comparing the feed's observed fields and JSON types with the declared schema.

Lines differ mostly in their values, so values are masked first and only the few distinct masked lines per file are
parsed. Objects are parsed as string maps, where a string value is indistinguishable from a number or an object. Every
string is therefore prefixed with ``s`` so that a value's type can be inferred from its first character.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetlake.functions.records import DECLARED_FIELDS, parse_strict_json
from fleetlake.operators.frames import (
    with_columns,
    with_column_once,
    repartition_if_small,
    aggregate_by,
)
from fleetlake.sources.landing import filter_event_files

_JSON_OBJECT_TYPE = "map<string,string>"
# Replace simple values that follow a key with a placeholder of the same type. Masking never changes JSON validity.
_VALUE_MASKS = {
    r'":(?<=\w":) ?"[^"\\\x00-\x1f]*+"': '":""',
    r'":(?<=\w":) ?-?(?:0|[1-9]\d*+)(?:\.\d++)?(?=[,}])': '":0',
}
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_JSON_TYPES_BY_FIRST_CHAR = {
    "s": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def profile_fields(lines: DataFrame) -> DataFrame:
    """Return one row per field and JSON type in the event files, flagging whether the declared schema covers it.

    Only the top-level record, ``data`` and ``data.location`` are expanded; other nested values count as one field.
    """
    mask_expr = "line"
    for pattern, placeholder in _VALUE_MASKS.items():
        mask_expr = f"regexp_replace({mask_expr}, r'{pattern}', '{placeholder}')"
    masked_lines = with_columns(
        repartition_if_small(filter_event_files(lines)), skeleton=mask_expr
    )
    distinct_lines = aggregate_by(
        masked_lines, ["file_name", "skeleton"], copies="count(*)"
    )
    field_counts = aggregate_by(
        _extract_fields(distinct_lines),
        ["field_path", "json_type"],
        line_count="sum(copies)",
        file_count="count(DISTINCT file_name)",
    )
    declared_cases = " ".join(
        f"WHEN '{path}' THEN json_type IN ('{type_name}', 'null')"
        for path, type_name in DECLARED_FIELDS.items()
    )
    return with_columns(
        field_counts, declared=f"CASE field_path {declared_cases} ELSE false END"
    )


def _extract_fields(masked_lines: DataFrame) -> DataFrame:
    """Explode each masked line into one row per distinct ``field_path`` and ``json_type``."""
    prefixed_json = f"""regexp_replace(skeleton, r'{_JSON_STRING_PATTERN}', '"s$1"')"""
    df = _with_entries(
        masked_lines, "record", parse_strict_json(prefixed_json, _JSON_OBJECT_TYPE)
    )
    for parent, child in (("record", "data"), ("data", "location")):
        child_json = f"get(filter({parent}, entry -> entry.key = 's{child}'), 0).value"
        df = _with_entries(df, child, f"from_json({child_json}, '{_JSON_OBJECT_TYPE}')")

    type_cases = " ".join(
        f"WHEN '{first_char}' THEN '{type_name}'"
        for first_char, type_name in _JSON_TYPES_BY_FIRST_CHAR.items()
    )
    json_type = (
        f"CASE left(coalesce(entry.value, 'null'), 1) {type_cases} ELSE 'number' END"
    )
    field_arrays = (
        f"""coalesce(transform({level}, entry -> struct(
            concat('{prefix}', substr(entry.key, 2)) AS field_path, {json_type} AS json_type)), array())"""
        for level, prefix in (
            ("record", ""),
            ("data", "data."),
            ("location", "data.location."),
        )
    )
    return df.selectExpr(
        "file_name",
        "copies",
        f"inline(array_distinct(concat({', '.join(field_arrays)})))",
    )


def _with_entries(df: DataFrame, column: str, map_expr: str) -> DataFrame:
    """Add a parsed JSON object's entries as an array column, keeping the last entry for each duplicate key."""
    later_keys = "slice(map_keys(object), position + 2, size(object))"
    entries = f"filter(map_entries(object), (entry, position) -> NOT array_contains({later_keys}, entry.key))"
    return with_column_once(
        with_column_once(df, "object", map_expr), column, entries
    ).drop("object")
