"""The emissions report and the dashboard queries built on it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from carbonloom.functions.measures import (
    MEAN_CO2E_EXPR,
    MEAN_FACTOR_EXPR,
    MERGE_AGG_EXPRS,
    PARTIAL_AGG_EXPRS,
)
from carbonloom.operators.keys import aggregate, join_nullsafe
from carbonloom.settings import DEFAULT_SELECTION, Selection

CHART_KEYS = ["sector_name", "year", "country_name"]
REPORT_KEYS = [
    "country_name",
    "sector_name",
    "year",
    "emission_factor_name",
    "co2e_unit",
    "activity_unit",
]
REPORT_COLUMNS = [
    *REPORT_KEYS,
    f"{MEAN_CO2E_EXPR} AS avg_co2e",
    "min_co2e",
    "max_co2e",
    f"{MEAN_FACTOR_EXPR} AS avg_factor",
    "record_count",
]


def build_report(facts: DataFrame) -> DataFrame:
    """Compute the mean, minimum and maximum CO2e and the mean implied factor per report group."""
    return aggregate(facts, REPORT_KEYS, *PARTIAL_AGG_EXPRS).selectExpr(*REPORT_COLUMNS)


def report_sql(fact_table: str) -> str:
    """Return view SQL equivalent to ``build_report`` over the table or view ``fact_table``."""
    keys = ", ".join(REPORT_KEYS)
    totals_sql = f"SELECT {keys}, {', '.join(PARTIAL_AGG_EXPRS)} FROM {fact_table} GROUP BY {keys}"
    return f"SELECT {', '.join(REPORT_COLUMNS)} FROM ({totals_sql})"


def slice_report(
    report: DataFrame, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Filter the report by the selected countries, sector and year, with predicate pushdown."""
    return report.filter(
        col("country_name").isin(list(selection.countries))
        & (col("sector_name") == selection.sector)
        & (col("year") == selection.year)
    )


def build_chart_bars(
    report: DataFrame, keys: Sequence[str], *extra_aggs: str
) -> DataFrame:
    """Compute each chart bar as the unweighted mean of group means, ignoring units."""
    return aggregate(
        report,
        keys,
        "avg(avg_co2e) AS avg_co2e",
        "count(*) AS report_rows",
        *extra_aggs,
    )


def list_filter_options(report: DataFrame) -> DataFrame:
    """List the distinct countries, sectors and years in a single pass over the report."""
    facet_values = report.selectExpr(
        "stack(3, 'country', country_name, 'sector', sector_name, 'year', string(year))"
        " AS (facet, value)"
    )
    # Only the distinct years share a window partition; every other value gets its own.
    sort_order_expr = """row_number() OVER (
        PARTITION BY facet, if(facet = 'year', NULL, value) ORDER BY try_cast(value AS int))"""
    return aggregate(
        facet_values, ["facet", "value"], "count(*) AS report_rows"
    ).selectExpr("*", f"if(facet = 'year', {sort_order_expr}, NULL) AS sort_order")


def _explode_selections(selections: DataFrame) -> DataFrame:
    """Explode selections by country, dropping rows with a null chart key as they cannot match."""
    exploded = selections.selectExpr("*", "explode(country_names) AS country_name")
    return exploded.drop("country_names").dropna(subset=CHART_KEYS)


def build_selection_charts(report: DataFrame, selections: DataFrame) -> DataFrame:
    """Build chart data per selection, with one placeholder row for a selection with no matches.

    Bars are aggregated once before the join, so each selected country matches at most one row.
    """
    matched = join_nullsafe(
        _explode_selections(selections),
        build_chart_bars(report, CHART_KEYS),
        CHART_KEYS,
    )
    bars = matched.dropDuplicates(["selection_id", "country_name"])
    return (
        selections.select("selection_id")
        .distinct()
        .join(bars, "selection_id", "left")
        .selectExpr(
            "selection_id",
            "country_name",
            "avg_co2e",
            "coalesce(report_rows, 0) AS report_rows",
        )
    )


def find_unmatched_selections(facts: DataFrame, selections: DataFrame) -> DataFrame:
    """Count selections for each sector, year and country combination with no matching facts."""
    selection_counts = aggregate(
        _explode_selections(selections),
        CHART_KEYS,
        "count(DISTINCT selection_id) AS selections",
        "max(chosen_at) AS last_chosen",
    )
    return selection_counts.join(
        facts.select(*CHART_KEYS).distinct(), CHART_KEYS, "left_anti"
    )


def roll_up(facts: DataFrame) -> DataFrame:
    """Roll up CO2e per unit from country, sector and year (``level`` 3) to the total (level 0)."""
    keys = ["co2e_unit", "country_name", "sector_name", "year"]
    partial_aggs = aggregate(facts, [*keys, "emission_factor_name"], *PARTIAL_AGG_EXPRS)
    measures = [
        "int(3 - bit_count(grouping_id())) AS level",
        "count(DISTINCT emission_factor_name) AS factor_names",
        *MERGE_AGG_EXPRS,
    ]
    return (
        partial_aggs.groupingSets(
            [keys[:size] for size in range(1, len(keys) + 1)], *keys
        )
        .agg(*map(expr, measures))
        .selectExpr(
            "level",
            *keys,
            "record_count",
            "factor_names",
            f"{MEAN_CO2E_EXPR} AS avg_co2e",
            "min_co2e",
            "max_co2e",
        )
    )
