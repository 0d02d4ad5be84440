"""Helpers for aggregating, ranking and joining rows by key."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, row_number

# The largest rank limit that Spark, by default, applies before a shuffle.
MAX_RANK_LIMIT = 1000


def aggregate(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and evaluate the given SQL aggregate expressions."""
    return df.groupBy(*keys).agg(*map(expr, agg_exprs))


def union_all(dfs: Iterable[DataFrame], fill: bool = False) -> DataFrame:
    """Union DataFrames by column name. If ``fill`` is set, missing columns are filled with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=fill), dfs
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], count: int = 1
) -> DataFrame:
    """Return the first ``count`` rows per key, ranked by ``order_by``.

    For ``count`` up to ``MAX_RANK_LIMIT``, Spark plans a ``WindowGroupLimit`` before the shuffle,
    so each map task emits at most ``count`` rows per key, however many duplicates it reads.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(f"_rank <= {count:d}").drop("_rank")


def join_nullsafe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the join key columns from ``left``.

    Unless one side is small enough to broadcast, null-safe equality forces a dedicated shuffle on
    both sides. Adaptive query execution (AQE) needs that plan shape to split skewed partitions.
    """
    renamed = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {right_key}" for key, right_key in renamed.items()
    )
    return left.join(right.withColumnsRenamed(renamed), expr(condition), how).drop(
        *renamed.values()
    )
