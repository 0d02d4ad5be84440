"""Helpers for passing input columns through an operator without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct

_SAMPLE_BUCKETS = 2**40


def _as_column(value: str | Column) -> Column:
    return expr(value) if isinstance(value, str) else value


def wrap(df: DataFrame, **derived_cols: str | Column) -> DataFrame:
    """Nest all columns in the struct ``row`` and add ``derived_cols`` computed from them.

    This keeps an operator's intermediate column names from colliding with the input's.
    """
    columns = (_as_column(value).alias(name) for name, value in derived_cols.items())
    return df.select(struct("*").alias("row"), *columns)


def unwrap(df: DataFrame, **results: str | Column) -> DataFrame:
    """Restore the input columns and append ``results``, replacing columns of the same name."""
    passthrough_cols = [
        name for name in df.schema["row"].dataType.names if name.lower() not in results
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols),
        *(_as_column(value).alias(name) for name, value in results.items()),
    )


def hash_sample_predicate(key: str, fraction: str | float) -> str:
    """Build a SQL predicate that deterministically samples about ``fraction`` of ``key`` values."""
    return f"pmod(xxhash64('sample', {key}), {_SAMPLE_BUCKETS}L) < double({fraction}) * {_SAMPLE_BUCKETS}L"
