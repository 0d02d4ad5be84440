"""Time series analysis of implied factors, and activity alias resolution."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from carbonloom.operators.components import connected_components
from carbonloom.operators.keys import aggregate, join_nullsafe
from carbonloom.plans.report import REPORT_KEYS
from carbonloom.runtime import materialize

# A series has one report row per year, regardless of the number of underlying facts.
SERIES_KEYS = [key for key in REPORT_KEYS if key != "year"]


def year_over_year_change(report: DataFrame) -> DataFrame:
    """Compare each implied factor with its value in the series' previous reported year."""
    over_clause = f"OVER (PARTITION BY {', '.join(SERIES_KEYS)} ORDER BY year)"
    return (
        report.filter("avg_factor IS NOT NULL")
        .selectExpr(
            *REPORT_KEYS,
            "avg_factor",
            f"lag(year) {over_clause} AS previous_year",
            f"lag(avg_factor) {over_clause} AS previous_factor",
        )
        .selectExpr("*", "try_divide(avg_factor, previous_factor) AS factor_ratio")
    )


def fit_trends(report: DataFrame, min_years: int = 3) -> DataFrame:
    """Fit a least-squares line to each series' implied factors and forecast one year ahead."""
    trends = aggregate(
        report.filter("avg_factor IS NOT NULL"),
        SERIES_KEYS,
        "int(count(*)) AS year_count",
        "max(year) AS last_year",
        "if(min(avg_factor) = max(avg_factor), 0, regr_slope(avg_factor, year)) AS slope",
        "avg(year) AS mean_year",
        "avg(avg_factor) AS mean_factor",
    )
    return (
        trends.filter(f"year_count >= {min_years:d}")
        .selectExpr(
            "*", "mean_factor + slope * (last_year - mean_year + 1) AS next_factor"
        )
        .drop("mean_year", "mean_factor")
    )


def group_aliases(factors: DataFrame) -> DataFrame:
    """Group activity ids that are transitively linked by a shared name.

    Each id gets an edge only to the minimum id with the same name. This yields the same connected
    components as linking all pairs, with just one edge per id and name.
    """
    alias_expr = (
        f"nullif(translate(trim(name), '{ascii_uppercase}', '{ascii_lowercase}'), '')"
    )
    aliases = factors.filter("activity_id IS NOT NULL").selectExpr(
        "activity_id", f"{alias_expr} AS alias"
    )
    alias_counts = materialize(
        aggregate(aliases, ["activity_id", "alias"], "count(*) AS factors")
    )

    valid_aliases = alias_counts.filter("alias IS NOT NULL")
    min_ids = aggregate(valid_aliases, ["alias"], "min(activity_id) AS smallest")
    edges = join_nullsafe(valid_aliases, min_ids, ["alias"]).select(
        "activity_id", "smallest"
    )
    components = connected_components(edges).withColumnRenamed("node", "activity_id")

    activities = (
        aggregate(alias_counts, ["activity_id"], "sum(factors) AS factors")
        .join(components, "activity_id", "left")
        .selectExpr(
            "activity_id", "coalesce(component, activity_id) AS group_id", "factors"
        )
    )
    group_counts = aggregate(
        activities,
        ["group_id"],
        "count(*) AS group_activities",
        "sum(factors) AS group_factors",
    )
    return join_nullsafe(activities.drop("factors"), group_counts, ["group_id"])
