"""Spark SQL expressions for strict parsing of JSON event records.

A record is well formed if it is a single JSON object whose known fields are absent, null or of their declared type.
Spark's parser is more permissive in two ways: it ignores trailing content after the first value, and it coerces any
value to a string in string fields. This module rejects both, so a malformed line is never partially accepted.
"""

from __future__ import annotations

import secrets

# The known fields of a record and their JSON types.
DECLARED_FIELDS = {
    "event": "string",
    "on": "string",
    "at": "string",
    "data": "object",
    "data.id": "string",
    "data.location": "object",
    "data.location.lat": "number",
    "data.location.lng": "number",
    "data.location.at": "string",
    "data.start": "string",
    "data.finish": "string",
    "organization_id": "string",
}

_TEXT_FIELDS = [
    f"`{path.replace('.', '`.`')}`"
    for path, json_type in DECLARED_FIELDS.items()
    if json_type == "string"
]
# Matches an object, array, boolean or number that Spark has coerced to a string.
_NON_STRING_PATTERN = r'^(?:["{\[]|(?:true|false|[-+.\deE]+)\z)'
# The sentinel is random so that input data cannot spoof the parts of the envelope that contain it.
_SENTINEL = f"seal{secrets.token_hex(8)}"
_PARSER_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'corrupt')"""


def _build_struct_type(string_type: str, parent: str = "") -> str:
    """Build the struct type of the record, or of the object at ``parent``, using ``string_type`` for string fields."""
    scalar_types = {"string": string_type, "number": "double"}
    fields = [
        f"`{path.rpartition('.')[2]}`:{scalar_types.get(json_type) or _build_struct_type(string_type, path)}"
        for path, json_type in DECLARED_FIELDS.items()
        if path.rpartition(".")[0] == parent
    ]
    return f"struct<{','.join(fields)}>"


def parse_strict_json(text: str, schema: str, is_array: bool = False) -> str:
    """Parse ``text`` as ``schema``, or an array of it; null unless it is exactly one JSON value of that type.

    The text is wrapped in an envelope array, followed by a sentinel. The sentinel parses as the second and last
    element only if the text has no unclosed delimiters, does not close the envelope, and has no trailing content.
    """
    sentinel_json = f'{{"event":"{_SENTINEL}"}}'
    item_type, sentinel_json = (
        (f"array<{schema}>", f"[{sentinel_json}]")
        if is_array
        else (schema, sentinel_json)
    )
    wrapped = f"""concat('{{"{_SENTINEL}":[', {text}, ',{sentinel_json}]}}')"""
    envelope = f"from_json({wrapped}, '{_SENTINEL} array<{item_type}>, corrupt string', {_PARSER_OPTIONS})"
    has_sentinel = f"size(it.{_SENTINEL}) = 2 AND contains(string(get(it.{_SENTINEL}, 1)['event']), '{_SENTINEL}')"
    return _bind_once(
        envelope,
        "it",
        f"IF(it.corrupt IS NULL AND {has_sentinel}, it.{_SENTINEL}[0], NULL)",
    )


def _bind_once(value: str, name: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _may_be_mistyped(record: str) -> str:
    """Check whether any string field of a parsed record may have been coerced from another type."""
    conditions = (
        f"{record}.{path} RLIKE r'{_NON_STRING_PATTERN}'" for path in _TEXT_FIELDS
    )
    return f"coalesce({' OR '.join(conditions)}, false)"


def _has_valid_string_types(record: str) -> str:
    """Check that a record's string fields, parsed as variants, contain only strings or nulls."""
    conditions = (
        f"coalesce(schema_of_variant({record}.{path}), 'VOID') IN ('STRING', 'VOID')"
        for path in _TEXT_FIELDS
    )
    return f"({record} IS NOT NULL AND {' AND '.join(conditions)})"


def parse_record(text: str) -> str:
    """Parse a record into a struct; null if malformed. Only possibly mistyped records are reparsed to check types."""
    has_valid_types = _bind_once(
        parse_strict_json(text, _build_struct_type("variant")),
        "typed",
        _has_valid_string_types("typed"),
    )
    validated = (
        f"IF(NOT {_may_be_mistyped('parsed')} OR {has_valid_types}, parsed, NULL)"
    )
    return _bind_once(
        parse_strict_json(text, _build_struct_type("string")), "parsed", validated
    )


def parse_record_array(text: str) -> str:
    """Parse a JSON array of records into an array of structs; null if the array or any record is malformed."""
    variants = parse_strict_json(text, _build_struct_type("variant"), is_array=True)
    passes_precheck = (
        f"forall(parsed, item -> item IS NOT NULL AND NOT {_may_be_mistyped('item')})"
    )
    has_valid_types = f"forall({variants}, typed -> {_has_valid_string_types('typed')})"
    records = parse_strict_json(text, _build_struct_type("string"), is_array=True)
    return _bind_once(
        records, "parsed", f"IF({passes_precheck} OR {has_valid_types}, parsed, NULL)"
    )


def is_blank(line: str) -> str:
    return rf"({line} RLIKE r'^[ \t]*\z')"
