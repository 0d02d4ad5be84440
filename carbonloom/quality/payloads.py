"""Data profiling for raw bronze documents."""

from pyspark.sql import DataFrame

from carbonloom.functions import json_text
from carbonloom.operators.documents import Field, parse_json_fields
from carbonloom.operators.keys import aggregate


def count_landed(factors: DataFrame, estimates: DataFrame) -> DataFrame:
    """Count ingested factors per requested sector and in total, and ingested estimates in total.

    ``other_sector_records`` counts factors whose sector differs from the requested sector.
    """
    fields = [Field("requested_sector", path="_sector"), Field("sector")]
    sector_counts = aggregate(
        parse_json_fields(factors, "raw_data", fields),
        ["requested_sector"],
        "count(*) AS records",
        "count_if(requested_sector IS NOT NULL AND NOT sector <=> requested_sector)"
        " AS other_sector_records",
    )
    factor_totals = sector_counts.selectExpr(
        "'all_factors'",
        "NULL",
        "zeroifnull(sum(records))",
        "zeroifnull(sum(other_sector_records))",
    )
    estimate_totals = estimates.selectExpr(
        "'all_estimates'", "NULL", "count(*)", "NULL"
    )
    return (
        sector_counts.selectExpr("'sector' AS scope", "*")
        .union(factor_totals)
        .union(estimate_totals)
    )


def _json_entries_sql(json_expr: str) -> str:
    """Return SQL for a JSON object's entries as strings, keeping the last of any duplicate keys."""
    entries = f"map_entries({json_text.parse_strict(json_expr, 'map<string,string>')})"
    is_last = "NOT array_contains(slice(entries.key, i + 2, size(entries)), entry.key)"
    return f"transform(array({entries}), entries -> filter(entries, (entry, i) -> {is_last}))[0]"


# Infers a value's JSON type. Assumes the document's string values were replaced with empty strings.
_JSON_TYPE = """CASE
    WHEN value IS NULL THEN 'null'
    WHEN value = '' THEN 'string'
    WHEN value IN ('true', 'false') THEN 'boolean'
    WHEN startswith(value, '{') THEN 'object'
    WHEN startswith(value, '[') THEN 'array'
    ELSE 'number'
END"""


def profile_keys(bronze: DataFrame) -> DataFrame:
    """Count documents per ``path`` and ``json_type``, with first and last seen timestamps.

    Paths are at most two levels deep. Documents are grouped by JSON shape, and only one sample per
    shape is flattened. If the shape is null (e.g. due to a duplicate key), the raw text is used.
    """
    shape_expr = f"coalesce({json_text.shape('raw_data')}, raw_data)"
    shapes = aggregate(
        bronze.selectExpr("raw_data", "fetched_at", f"sha1({shape_expr}) AS shape"),
        ["shape"],
        "any_value(raw_data) AS example",
        "count(*) AS documents",
        "min(fetched_at) AS first_seen",
        "max(fetched_at) AS last_seen",
    )
    summary_cols = ["shape", "documents", "first_seen", "last_seen"]
    top_level_entries = (
        parse_json_fields(shapes, "example", [])
        .filter("is_object")
        .selectExpr(
            *summary_cols,
            f"inline({_json_entries_sql(json_text.blank_strings('example'))})",
        )
    )
    nested_entries_expr = f"""transform(if(startswith(value, '{{'), {_json_entries_sql("value")}, array()),
        entry -> struct(concat(key, '.', entry.key) AS key, entry.value AS value))"""
    paths = (
        top_level_entries.selectExpr(
            *summary_cols,
            f"inline(array_prepend({nested_entries_expr}, struct(key, value)))",
        )
        .selectExpr(*summary_cols, "key AS path", f"{_JSON_TYPE} AS json_type")
        .distinct()
    )
    return aggregate(
        paths,
        ["path", "json_type"],
        "sum(documents) AS documents",
        "min(first_seen) AS first_seen",
        "max(last_seen) AS last_seen",
    )
