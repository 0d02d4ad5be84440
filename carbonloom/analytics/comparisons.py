"""CO2e comparisons across activities, regions and countries."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, expr, from_json, lit

from carbonloom.functions.measures import (
    IMPLIED_FACTOR_EXPR,
    MEAN_CO2E_EXPR,
    MEAN_FACTOR_EXPR,
    MERGE_AGG_EXPRS,
    PARTIAL_AGG_EXPRS,
)
from carbonloom.operators.keys import aggregate
from carbonloom.operators.medians import exact_medians
from carbonloom.plans.report import CHART_KEYS, REPORT_KEYS
from carbonloom.runtime import materialize
from carbonloom.settings import UNKNOWN_COUNTRY

# Conversion factors to kilograms and kilowatt-hours, keyed by lowercase unit symbol.
_KG_PER_UNIT = {"g": 0.001, "kg": 1.0, "t": 1000.0}
_KWH_PER_UNIT = {
    "kwh": 1.0,
    "mwh": 1e3,
    "gwh": 1e6,
    "mj": 1 / 3.6,
    "gj": 1e3 / 3.6,
    "tj": 1e6 / 3.6,
    "mmbtu": 293.07107,
}


def back_calculate_factors(estimates: DataFrame) -> DataFrame:
    """Compute the implied factor per activity and year as the mean of ``co2e / activity_value``."""
    keys = ["activity_id", "year", "co2e_unit", "activity_unit"]
    min_max_exprs = [
        f"min({IMPLIED_FACTOR_EXPR}) AS min_factor",
        f"max({IMPLIED_FACTOR_EXPR}) AS max_factor",
    ]
    return aggregate(estimates, keys, *PARTIAL_AGG_EXPRS, *min_max_exprs).selectExpr(
        *keys,
        "record_count AS estimate_count",
        "factor_count AS ratio_count",
        f"{MEAN_FACTOR_EXPR} AS avg_factor",
        "min_factor",
        "max_factor",
    )


def compare_regions(estimates: DataFrame) -> DataFrame:
    """Find the min and max CO2e regions per activity and year, breaking ties by lowest code."""
    keys = ["activity_id", "year", "co2e_unit"]
    region_stats = aggregate(
        estimates.dropna(subset=[*keys, "region", "co2e"]),
        [*keys, "region"],
        "min(co2e) AS lowest",
        "max(co2e) AS highest",
    )
    extremes = aggregate(
        region_stats,
        keys,
        "count(*) AS region_count",
        "min_by(region, struct(lowest, region)) AS lowest_region",
        "min(lowest) AS lowest_co2e",
        "min_by(region, struct(0 - highest, region)) AS highest_region",
        "max(highest) AS highest_co2e",
    )
    return extremes.filter("region_count > 1").selectExpr(
        "*",
        "if(lowest_co2e > 0, double(highest_co2e) / double(lowest_co2e), NULL) AS spread",
    )


def rank_countries(facts: DataFrame) -> DataFrame:
    """Rank countries by the chart's mean CO2e in kg, ascending, and include the fact-level mean."""
    valid_facts = facts.filter(
        (col("co2e_unit") == "kg") & (col("country_name") != UNKNOWN_COUNTRY)
    )
    partial_aggs = aggregate(
        valid_facts.filter("co2e IS NOT NULL"), REPORT_KEYS, *PARTIAL_AGG_EXPRS
    )
    country_stats = aggregate(
        partial_aggs,
        CHART_KEYS,
        f"avg({MEAN_CO2E_EXPR}) AS chart_co2e",
        *MERGE_AGG_EXPRS,
    )
    # Each window partition has one row per country, so the country lookup bounds its size.
    partition_clause = "PARTITION BY sector_name, year"
    return country_stats.selectExpr(
        *CHART_KEYS,
        "chart_co2e",
        f"{MEAN_CO2E_EXPR} AS fact_co2e",
        "co2e_count AS fact_count",
        f"rank() OVER ({partition_clause} ORDER BY chart_co2e) AS country_rank",
        f"int(count(*) OVER ({partition_clause})) AS country_count",
    )


def _convert_units(
    amount_col: str, unit_col: str, conversion_factors: Mapping[str, float]
) -> str:
    cases = " ".join(
        f"WHEN '{symbol}' THEN {factor!r}D"
        for symbol, factor in conversion_factors.items()
    )
    return f"double({amount_col}) * CASE lower(trim({unit_col})) {cases} END"


def intensity_per_kwh(facts: DataFrame) -> DataFrame:
    """Compute the median kg of CO2e per kWh by country and year, after normalizing units.

    Unlike the chart, this does not mix tonnes with kilograms and is robust to outliers.
    ``converted`` counts the facts that have both measures in known units.
    """
    keys = ["country_name", "year"]
    co2e_kg = _convert_units("co2e", "co2e_unit", _KG_PER_UNIT)
    energy_kwh = _convert_units("activity_value", "activity_unit", _KWH_PER_UNIT)
    rates = materialize(
        facts.selectExpr(*keys, f"try_divide({co2e_kg}, {energy_kwh}) AS rate")
    )
    counts = aggregate(
        rates, keys, "count(*) AS fact_count", "count(rate) AS converted"
    )
    medians = exact_medians(rates, keys, "rate").selectExpr(
        *keys, "median AS kg_per_kwh"
    )
    return counts.join(medians, keys, "left")


def rollup_by_region(facts: DataFrame) -> DataFrame:
    """Roll up CO2e by region hierarchy: ``DE-KP-07`` counts toward ``DE``, ``DE-KP`` and itself.

    Facts are pre-aggregated by region code, so only the aggregates are exploded to parent regions.
    """
    keys = ["year", "co2e_unit"]
    by_code = aggregate(
        facts.selectExpr("*", "upper(region_code) AS code"),
        ["code", *keys],
        *PARTIAL_AGG_EXPRS,
    )
    exploded = by_code.selectExpr(
        "*", "explode(sequence(0, regexp_count(code, '-'))) AS depth"
    )
    return aggregate(
        exploded.selectExpr("*", "substring_index(code, '-', depth + 1) AS area"),
        ["area", *keys, "depth"],
        "sum(if(area = code, record_count, 0)) AS own_facts",
        *MERGE_AGG_EXPRS,
    ).selectExpr(
        "area",
        *keys,
        "depth",
        "record_count AS fact_count",
        "own_facts",
        f"{MEAN_CO2E_EXPR} AS avg_co2e",
    )


def adjust_for_activity_mix(facts: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute each country's CO2e index, both raw and adjusted for its activity mix.

    Log CO2e is modelled as a factor name effect plus a country effect, fitted by alternating least
    squares. Facts are pre-aggregated to one row per name with an array of country totals, so each
    iteration scans those rows and shuffles only per-country sums. The model has one coefficient
    per row of the country lookup.
    """
    valid_facts = facts.filter(
        "co2e_unit = 'kg' AND co2e > 0 AND emission_factor_name IS NOT NULL"
    )
    name_country_stats = aggregate(
        valid_facts,
        ["emission_factor_name", "country_name"],
        "count(*) AS n",
        "sum(ln(co2e)) AS y",
    )
    name_stats = materialize(
        aggregate(
            name_country_stats,
            ["emission_factor_name"],
            "collect_list(struct(country_name, n, y)) AS cells",
            "sum(n) AS name_n",
            "sum(y) AS name_y",
        ).drop("emission_factor_name")
    )

    country_effect_sum = "aggregate(cells, 0D, (sum, c) -> sum + c.n * zeroifnull(effects[c.country_name]))"
    effects = expr("CAST(map() AS map<string,double>)")
    for _ in range(iterations):
        fitted = (
            name_stats.withColumn("effects", effects)
            .selectExpr(
                "cells", f"(name_y - {country_effect_sum}) / name_n AS name_effect"
            )
            .selectExpr("inline(cells)", "name_effect")
        )
        coefficients = aggregate(
            fitted, ["country_name"], "sum(y - n * name_effect) / sum(n)"
        ).collect()
        # Pass all coefficients as one literal, which Spark constant-folds into a map.
        effects = from_json(lit(json.dumps(dict(coefficients))), "map<string,double>")

    global_mean = name_stats.selectExpr("sum(name_y) / sum(name_n)").scalar()
    country_stats = aggregate(
        name_stats.selectExpr("inline(cells)"),
        ["country_name"],
        "sum(n) AS fact_count",
        "sum(y) / sum(n) AS mean",
    )
    return country_stats.select(
        "country_name",
        "fact_count",
        exp(col("mean") - global_mean).alias("raw_index"),
        exp(effects[col("country_name")]).alias("adjusted_index"),
    )
