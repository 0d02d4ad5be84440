"""Detect upstream changes to factors and estimates that keep-first deduplication hides."""

from pyspark.sql import DataFrame

from carbonloom.functions.arrays import names_where
from carbonloom.operators.keys import aggregate, first_per_key
from carbonloom.operators.ordering import collapse_value_runs
from carbonloom.plans.feeds import FACTORS, IS_VALID, Feed
from carbonloom.runtime import materialize

_FACTOR_CONTENT = f"struct({', '.join(FACTORS.content)})"


def find_conflicts(df: DataFrame, feed: Feed) -> DataFrame:
    """Find ids with conflicting valid rows and count the rows that differ from the retained one."""
    versions = materialize(
        aggregate(
            df.filter(IS_VALID),
            feed.columns,
            "count(*) AS copies",
            "min(bronze_id) AS first_id",
        ).select("factor_id", "copies", "first_id")
    )
    totals = aggregate(
        versions, ["factor_id"], "sum(copies) AS copies", "count(*) AS versions"
    )
    first_two_versions = aggregate(
        first_per_key(versions, ["factor_id"], ["first_id"], count=2),
        ["factor_id"],
        "min(first_id) AS kept_bronze_id",
        "min_by(copies, first_id) AS kept_copies",
        "max(first_id) AS first_ignored_id",
    )
    return (
        totals.filter("versions > 1")
        .join(first_two_versions, "factor_id")
        .selectExpr(
            f"'{feed.name}' AS feed",
            "factor_id",
            "copies",
            "versions",
            "kept_bronze_id",
            "copies - kept_copies AS ignored_rows",
            "first_ignored_id",
        )
    )


def build_factor_history(factor_rows: DataFrame) -> DataFrame:
    """Build SCD Type 2 factor history in fetch order. Reverting to old values is a new version."""
    valid_factors = factor_rows.filter(IS_VALID).selectExpr(
        "*", f"{_FACTOR_CONTENT} AS content"
    )
    return collapse_value_runs(
        valid_factors, "factor_id", "fetched_at", "bronze_id", "content"
    ).selectExpr(
        "factor_id",
        "int(run_no) AS version_no",
        "content.*",
        "starts AS valid_from",
        "ends AS valid_to",
        "row_count AS sightings",
    )


def diff_catalogs(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Classify each factor as ``added``, ``not_seen``, ``changed`` or ``same`` in ``incoming``."""
    joined = existing.selectExpr("factor_id", f"{_FACTOR_CONTENT} AS old").join(
        incoming.selectExpr("factor_id", f"{_FACTOR_CONTENT} AS new"),
        "factor_id",
        "full",
    )
    change_expr = """CASE
        WHEN old IS NULL THEN 'added'
        WHEN new IS NULL THEN 'not_seen'
        WHEN old <=> new THEN 'same'
        ELSE 'changed'
    END"""
    change_predicates = {
        name: f"change = 'changed' AND NOT old.{name} <=> new.{name}"
        for name in FACTORS.content
    }
    return joined.selectExpr("*", f"{change_expr} AS change").selectExpr(
        "factor_id", "change", f"{names_where(change_predicates)} AS changed_fields"
    )
