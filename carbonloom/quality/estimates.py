"""Reconcile silver estimates with the factor catalog and detect outliers among facts."""

from pyspark.sql import DataFrame

from carbonloom.functions.measures import IMPLIED_FACTOR_EXPR
from carbonloom.operators.keys import aggregate, join_nullsafe
from carbonloom.operators.medians import exact_medians
from carbonloom.plans.requests import (
    CAN_REQUEST,
    REQUEST_KEYS,
    assign_chunks,
    deduplicate_requests,
    find_unestimated_factors,
)
from carbonloom.runtime import materialize
from carbonloom.settings import DEFAULT_OPTIONS, ExtractOptions

PEER_KEYS = ["country_name", "emission_factor_name", "co2e_unit", "activity_unit"]


def find_shared_requests(estimates: DataFrame, factors: DataFrame) -> DataFrame:
    """Find requests shared by multiple factors. The API returns only one factor per request."""
    estimated = estimates.selectExpr("factor_id", "true AS is_estimated")
    return aggregate(
        factors.filter(CAN_REQUEST).join(estimated, "factor_id", "left"),
        REQUEST_KEYS,
        "count(*) AS factor_count",
        "count(is_estimated) AS estimated_count",
        "count(DISTINCT source) AS source_count",
        "min(factor_id) AS first_factor_id",
    ).filter("factor_count > 1")


def plan_backlog(
    estimates: DataFrame, factors: DataFrame, options: ExtractOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Chunk the deduplicated requests for energy factors without an estimate, oldest first."""
    requests = deduplicate_requests(find_unestimated_factors(estimates, factors))
    return assign_chunks(requests, ["first_bronze_id"], [], options.chunk_size).drop(
        "row_no"
    )


def find_mismatches(estimates: DataFrame, factors: DataFrame) -> DataFrame:
    """Return one row per field that differs between an estimate and its catalog factor."""
    fields = ["activity_id", "name", "region", "source", "year"]
    struct_expr = f"struct({', '.join(fields)})"
    joined = factors.selectExpr("factor_id", f"{struct_expr} AS listed").join(
        estimates.withColumnRenamed("emission_factor_name", "name").selectExpr(
            "factor_id", f"{struct_expr} AS quoted"
        ),
        "factor_id",
    )
    stack_args = ", ".join(
        f"'{name}', string(listed.{name}), string(quoted.{name})" for name in fields
    )
    return joined.selectExpr(
        "factor_id",
        f"stack({len(fields)}, {stack_args}) AS (field, factor_value, estimate_value)",
    ).filter("NOT factor_value <=> estimate_value")


def compare_with_published(
    estimates: DataFrame, factors: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Compare implied and published factors using a relative ``tolerance``, and set ``verdict`` to
    ``agrees``, ``differs`` or ``other_unit``."""
    published = factors.selectExpr("factor_id", "unit", "factor AS published")
    implied = estimates.selectExpr(
        "factor_id",
        f"{IMPLIED_FACTOR_EXPR} AS implied",
        "concat(co2e_unit, '/', activity_unit) AS per",
    )
    # Allow for floating-point rounding so that a difference of exactly the tolerance still agrees.
    threshold = tolerance * (1 + 1e-12)
    verdict_expr = f"""CASE
        WHEN (unit = per) IS NOT TRUE THEN 'other_unit'
        WHEN abs(implied - published) <= {threshold!r}D * abs(double(published)) THEN 'agrees'
        ELSE 'differs'
    END"""
    return (
        published.join(implied, "factor_id")
        .filter("published IS NOT NULL AND implied IS NOT NULL")
        .selectExpr(
            "factor_id", "unit", "published", "implied", f"{verdict_expr} AS verdict"
        )
    )


def find_outliers(
    facts: DataFrame, max_ratio: float = 5, min_peers: int = 5
) -> DataFrame:
    """Find facts whose implied factor is an outlier within their peer group.

    Outliers are above ``median * max_ratio`` or below ``median / max_ratio``.
    """
    positive_facts = materialize(
        facts.filter("co2e > 0 AND activity_value > 0").selectExpr(
            "source_system_key", *PEER_KEYS, f"{IMPLIED_FACTOR_EXPR} AS implied"
        )
    )
    peer_medians = exact_medians(positive_facts, PEER_KEYS, "implied").filter(
        f"value_count >= {min_peers:d}"
    )
    direction_expr = f"""CASE
        WHEN implied > median * {max_ratio!r} THEN 'high'
        WHEN implied < median / {max_ratio!r} THEN 'low'
    END"""
    return (
        join_nullsafe(positive_facts, peer_medians, PEER_KEYS)
        .selectExpr(
            "source_system_key",
            "implied",
            "median AS peer_median",
            "value_count AS peer_count",
            f"{direction_expr} AS direction",
        )
        .filter("direction IS NOT NULL")
    )
