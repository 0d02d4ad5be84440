"""Helpers for strict ``from_json`` parsing without loss of numeric precision."""

import secrets
from collections.abc import Sequence

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

# Randomized per process to prevent accidental or malicious collisions with document content.
ITEMS, _END, _MARK = (f"_{secrets.token_hex(7)}_" for _ in range(3))

_STRING_PATTERN = r'"[^"\\]*(?:\\.[^"\\]*)*+"'
_BEFORE_FLOAT_PATTERN = rf"""(?:[^"0-9-]+|{_STRING_PATTERN}|-?[0-9]++(?![.eE]))*+"""
_FLOAT_SUFFIX_PATTERN = r"(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?=\s*+[,}\]])"
_FLOAT_PATTERN = rf"-?(?:0|[1-9][0-9]*+){_FLOAT_SUFFIX_PATTERN}"

# Java regex matches an explicit character list faster than a range. Group 1 captures the character
# before the number, unless the number directly follows a key.
_FLOAT_CANDIDATE_PATTERN = (
    r"[-0123456789](?<=[:,\[ \t\r\n].)"
    r'(?>(?<=\w": ?.)|(?<!\w\s.)(?<=([\s\S]).))'
    rf"(?:(?<=-)[0-9])?+(?:(?<=0)|(?<=[1-9])[0-9]*+)(?=[.eE]){_FLOAT_SUFFIX_PATTERN}"
)


def parse_strict(text: str, schema: str) -> str:
    """Parse with ``from_json``, rejecting single quotes and ``NaN``."""
    return f"from_json({text}, '{schema}', {_STRICT_JSON_OPTIONS})"


def parse_with_sentinel(text: str, fields: Sequence[str] = ()) -> str:
    """Parse ``text`` as the first element of an ``ITEMS`` array, followed by a sentinel.

    On its own, ``from_json`` ignores trailing content after the first value. Here it reaches the
    sentinel only if there is none. ``fields`` are the struct fields to read, e.g. ``"id: string"``.
    """
    item_schema = ", ".join([*fields, f"{_END}: boolean"])
    wrapped = f"""concat('{{"{ITEMS}":[', {text}, ',{{"{_END}":true}}]}}')"""
    return parse_strict(
        wrapped, f"{ITEMS} array<struct<{item_schema}>>, _corrupt_record string"
    )


def is_single_object(items: str) -> str:
    """Check that ``ITEMS`` from ``parse_with_sentinel`` holds just one object and the sentinel."""
    return (
        f"(size({items}) <=> 2 AND get({items}, 0) IS NOT NULL"
        f" AND get({items}, 1).{_END} IS NOT NULL)"
    )


def protect_numbers(text: str) -> str:
    """Quote every number with a fraction or an exponent as a marker-prefixed string.

    The parser would lose precision by reading these as doubles; strings and integers stay exact.

    A number directly after a key cannot be inside a string, so a simple regex search handles most
    documents. Any other match triggers a fallback scan that skips over string literals, at twice
    the cost.
    """
    pattern = rf"\G({_BEFORE_FLOAT_PATTERN})({_FLOAT_PATTERN})"
    slow_path = f"""regexp_replace({text}, r'{pattern}', '$1"{_MARK}$2"')"""
    fast_path = (
        f"""regexp_replace({text}, r'{_FLOAT_CANDIDATE_PATTERN}', '"{_MARK}$1$0"')"""
    )
    is_ambiguous = f"_marked RLIKE '{_MARK}[^-0-9]'"
    return f"transform(array({fast_path}), _marked -> if({is_ambiguous}, {slow_path}, _marked))[0]"


def restore_number(value: str) -> str:
    """Strip the ``protect_numbers`` marker from a parsed ``value`` that is expected to be numeric."""
    return f"replace({value}, '{_MARK}')"


def restore_numbers(value: str, data_type: str = "string") -> str:
    """Undo ``protect_numbers`` in a parsed string, or in the string values of an array or map."""
    if data_type == "array<string>":
        return f"transform({value}, item -> {restore_numbers('item')})"
    if data_type == "map<string,string>":
        return f"transform_values({value}, (name, item) -> {restore_numbers('item')})"
    if data_type != "string":
        return value
    unquoted = f"""regexp_replace({value}, '"{_MARK}([^"]*)"', '$1')"""
    return f"if(contains({value}, '{_MARK}'), {restore_number(unquoted)}, {value})"


def as_json_values(items: str, text: str, key: str) -> str:
    """Re-encode as JSON each element of ``items``, the ``array<string>`` at ``key`` in ``text``.

    The parser unquotes strings and converts JSON nulls to SQL nulls. The second parse needed to
    recover the types runs only for arrays that may contain non-object elements.
    """
    variants = f"try_variant_get(try_parse_json({text}), '$.{key}', 'array<variant>')"
    return f"""CASE
        WHEN forall({items}, item -> startswith(item, '{{')) AND NOT contains({text}, '"{{')
        THEN {items}
        ELSE zip_with({items}, coalesce({variants}, array()), (item, typed) ->
            if(schema_of_variant(typed) = 'STRING', to_json(typed), coalesce(item, 'null')))
    END"""


def append_json_field(text: str, key: str, value: str) -> str:
    """Append a field to compact JSON ``text`` if it is an object; leave other values unchanged."""
    field_json = f"to_json(named_struct('{key}', {value}))"
    return f"""CASE
        WHEN {text} = '{{}}' THEN {field_json}
        WHEN startswith({text}, '{{')
        THEN concat(left({text}, length({text}) - 1), ',', substr({field_json}, 2))
        ELSE {text}
    END"""


def blank_strings(text: str) -> str:
    """Replace string values in well-formed JSON ``text`` with empty strings, preserving keys."""
    body_pattern = r'(?:[^"\\]++|\\.)*+'
    return rf"""regexp_replace({text}, r'("{body_pattern}"\s*+:)|("){body_pattern}(")', '$1$2$3')"""


def shape(text: str) -> str:
    """Infer the schema of JSON ``text``; return null if it is malformed or has duplicate keys."""
    wrapped = f"""concat('{{"_item":', {text}, ',"{_END}":true}}')"""
    return f"schema_of_variant(try_parse_json({wrapped}))"
