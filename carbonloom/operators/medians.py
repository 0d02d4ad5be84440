"""Distributed exact medians that never collect a group's values into a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from carbonloom.operators.keys import aggregate
from carbonloom.operators.ordering import running_totals


def exact_medians(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the ``median`` and ``value_count`` of the non-null values of ``column`` per group.

    Spark's built-in ``median`` holds all of a group's distinct values in one task's memory. This
    instead counts each distinct value, ranks the values across tasks and keeps the middle one or two.
    """
    counts = aggregate(
        df.filter(f"{column} IS NOT NULL"), [*keys, column], "count(*) AS copies"
    )
    middle = running_totals(counts, {"rows": "copies"}, [column], keys).filter(
        "2 * rows_so_far >= rows_in_all AND 2 * (rows_so_far - copies) <= rows_in_all"
    )
    return aggregate(
        middle, keys, f"avg({column}) AS median", "max(rows_in_all) AS value_count"
    )
