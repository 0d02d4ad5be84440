"""Parse JSON documents into typed columns and explode JSON arrays into documents."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from carbonloom.functions import json_text
from carbonloom.functions.casts import CASTS


@dataclass(frozen=True)
class Field:
    """A column to extract: its name, Spark type and dotted JSON ``path`` (defaults to the name)."""

    name: str
    type: str = "string"
    path: str | None = None

    @property
    def keys(self) -> list[str]:
        return (self.path or self.name).split(".")

    @property
    def bad_flag(self) -> str:
        """Name of the column where ``parse_json_fields`` flags a present but invalid number."""
        return f"bad_{self.name}"


def _build_nested_schema(fields: Sequence[Field], depth: int = 0) -> list[str]:
    """Build the nested DDL schema for ``fields``. Numbers are read as strings for strict casting."""
    ddl_fields = []
    for key in dict.fromkeys(field.keys[depth] for field in fields):
        matching = [field for field in fields if field.keys[depth] == key]
        if len(matching[0].keys) > depth + 1:
            data_type = (
                f"struct<{', '.join(_build_nested_schema(matching, depth + 1))}>"
            )
        else:
            data_type = "string" if matching[0].type in CASTS else matching[0].type
        ddl_fields.append(f"`{key}`: {data_type}")
    return ddl_fields


def _with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Add expensive columns through a generator so that each is evaluated once.

    With a plain projection, predicate pushdown would copy the expressions into downstream filters.
    """
    struct_fields = ", ".join(f"{expr} AS {name}" for name, expr in columns.items())
    return df.selectExpr("*", f"inline(array(struct({struct_fields})))")


def _with_parsed_document(
    df: DataFrame, json_col: str, fields: Sequence[Field], exact: bool
) -> DataFrame:
    """Add ``_document``, a struct of raw field values that is null unless ``json_col`` is one object."""
    schema = _build_nested_schema(fields)
    parse_expr = json_text.parse_with_sentinel(
        json_text.protect_numbers(json_col) if exact else json_col, schema
    )
    is_well_formed = "_framed._corrupt_record IS NULL"
    if not all(ddl_field.endswith(": string") for ddl_field in schema):
        # The parser also flags type mismatches as corrupt, so recheck the few flagged rows.
        is_well_formed += (
            f" OR {json_text.parse_with_sentinel(json_col)}._corrupt_record IS NULL"
        )
    items = f"_framed.{json_text.ITEMS}"
    is_object = f"{json_text.is_single_object(items)} AND ({is_well_formed})"
    parsed = df.selectExpr("*", f"{parse_expr} AS _framed")
    return _with_columns_evaluated_once(
        parsed, {"_document": f"if({is_object}, {items}[0], NULL)"}
    )


def parse_json_fields(
    df: DataFrame, json_col: str, fields: Sequence[Field], exact: bool = True
) -> DataFrame:
    """Parse ``json_col`` once and add ``is_object`` plus a column for each of ``fields``.

    Missing, null or invalid values become null without affecting other fields. All fields are null
    unless the input is exactly one JSON object. Fields replace columns of the same name. Numbers
    keep full precision; callers that only count elements can set ``exact=False`` to save a pass.
    """
    new_cols = {"is_object": "_document IS NOT NULL"}
    raw_numbers, cast_exprs = {}, {}
    for field in fields:
        expr = ".".join(["_document", *(f"`{key}`" for key in field.keys)])
        if field.type in CASTS:
            number_col = f"_{field.name}"
            raw_numbers[f"{number_col}_digits"] = json_text.restore_number(expr)
            cast_exprs[number_col] = CASTS[field.type](f"{number_col}_digits")
            new_cols[field.bad_flag] = f"{expr} IS NOT NULL AND {number_col} IS NULL"
            new_cols[field.name] = number_col
        else:
            new_cols[field.name] = (
                json_text.restore_numbers(expr, field.type) if exact else expr
            )

    parsed = _with_parsed_document(df, json_col, fields, exact and bool(fields))
    if cast_exprs:
        parsed = parsed.selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in raw_numbers.items())
        )
        parsed = _with_columns_evaluated_once(parsed, cast_exprs)
    other_cols = [name for name in df.columns if name not in new_cols]
    return parsed.selectExpr(
        *other_cols, *(f"{expr} AS {name}" for name, expr in new_cols.items())
    )


def explode_documents(
    df: DataFrame, json_col: str, key: str, otherwise: str = "NULL"
) -> DataFrame:
    """Explode the JSON array under ``key``, replacing ``json_col`` with ``pos`` and ``raw_data``.

    Each element is emitted as JSON with all its fields and full numeric precision. If there is no
    such array, the SQL expression ``otherwise`` is used as a fallback.
    """
    parsed = json_text.parse_strict(
        json_text.protect_numbers(json_col), f"{key} array<string>"
    )
    elements = json_text.as_json_values("_elements", json_col, key)
    other_cols = [name for name in df.columns if name != json_col]
    return (
        _with_columns_evaluated_once(
            df, {"_elements": f"coalesce({parsed}.{key}, {otherwise})"}
        )
        .selectExpr(*other_cols, f"posexplode({elements}) AS (pos, _element)")
        .selectExpr(
            *other_cols, "pos", f"{json_text.restore_numbers('_element')} AS raw_data"
        )
    )
