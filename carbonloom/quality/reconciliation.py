"""Row reconciliation, lineage and coverage checks across layers."""

from pyspark.sql import DataFrame

from carbonloom.operators.keys import aggregate, join_nullsafe
from carbonloom.plans.feeds import IS_VALID
from carbonloom.plans.requests import IS_ENERGY
from carbonloom.plans.silver import country_code_sql, first_valid
from carbonloom.plans.snapshot import Catalog
from carbonloom.plans.star import classify_estimates, match_estimates


def _count_bronze_outcomes(df: DataFrame, stage: str) -> DataFrame:
    """Count rows by outcome. One valid row is kept per id, so counting ids avoids deduplicating."""
    status_counts = aggregate(
        df, ["status"], "count(*) AS total", "count(DISTINCT factor_id) AS ids"
    )
    outcomes_expr = f"""stack(2,
        if({IS_VALID}, 'kept', status), if({IS_VALID}, ids, total),
        'duplicate', if({IS_VALID}, total - ids, 0)) AS (outcome, row_count)"""
    return status_counts.selectExpr(f"'{stage}' AS stage", outcomes_expr).filter(
        "row_count > 0"
    )


def reconcile_layers(factor_rows: DataFrame, estimate_rows: DataFrame) -> DataFrame:
    """Count bronze rows as kept, duplicate or rejected, and silver estimates by load outcome."""
    outcomes = classify_estimates(first_valid(estimate_rows), *Catalog.of(factor_rows))
    silver_counts = aggregate(outcomes, ["outcome"], "count(*) AS row_count")
    return (
        _count_bronze_outcomes(factor_rows, "bronze_factors")
        .union(_count_bronze_outcomes(estimate_rows, "bronze_estimates"))
        .union(silver_counts.selectExpr("'silver_estimates'", "*"))
    )


def find_unmatched_estimates(estimates: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the silver estimates that produce no fact, each with its first exclusion reason."""
    return (
        classify_estimates(estimates, *catalog)
        .filter("outcome <> 'loaded'")
        .selectExpr(
            "factor_id", "outcome AS reason", "region_code AS region", "year", "co2e"
        )
    )


def trace_fact_lineage(factor_rows: DataFrame, estimate_rows: DataFrame) -> DataFrame:
    """Trace each fact to its bronze factor and estimate, and count the valid copies of each."""
    catalog = Catalog.of(factor_rows)
    estimate_fields = "bronze_id AS estimate_bronze_id, fetched_at AS estimate_fetched_at, region, year"
    estimates = aggregate(
        estimate_rows.filter(IS_VALID),
        ["factor_id"],
        f"min_by(struct({estimate_fields}), bronze_id) AS kept",
        "count(*) AS estimate_copies",
    ).select("factor_id", "kept.*", "estimate_copies")
    factor_counts = aggregate(
        factor_rows.filter(IS_VALID), ["factor_id"], "count(*) AS factor_copies"
    )
    factor_lineage = catalog.factors.selectExpr(
        "factor_id",
        "source",
        "bronze_id AS factor_bronze_id",
        "fetched_at AS factor_fetched_at",
    )
    facts = match_estimates(estimates, *catalog).join(factor_counts, "factor_id")
    return facts.join(factor_lineage, "factor_id").select(
        "source_system_key",
        "source",
        "factor_bronze_id",
        "factor_fetched_at",
        "factor_copies",
        "estimate_bronze_id",
        "estimate_fetched_at",
        "estimate_copies",
    )


def measure_coverage(estimates: DataFrame, catalog: Catalog) -> DataFrame:
    """Count total, energy, estimated and reported factors, with coverage, by country and sector."""
    outcomes = classify_estimates(estimates, *catalog).select("factor_id", "outcome")
    factors = catalog.factors.join(outcomes, "factor_id", "left")
    keyed_factors = factors.withColumnRenamed("region", "region_code")
    counts = aggregate(
        join_nullsafe(keyed_factors, catalog.regions, ["region_code"], "left"),
        ["country_name", "sector"],
        "count(*) AS factors",
        f"count_if({IS_ENERGY}) AS energy_factors",
        f"count_if({IS_ENERGY} AND outcome IS NOT NULL) AS estimated",
        f"count_if({IS_ENERGY} AND outcome = 'loaded') AS reported",
    )
    return counts.selectExpr("*", "try_divide(reported, energy_factors) AS coverage")


def explain_unknown_regions(
    regions: DataFrame, countries: DataFrame, factors: DataFrame, facts: DataFrame
) -> DataFrame:
    """List region codes that match no country, with factor and fact counts and a suggested match."""
    unmatched = regions.selectExpr(
        "region_code", f"{country_code_sql('region_code')} AS alpha_2"
    ).join(countries, "alpha_2", "left_anti")
    suggested_code_expr = "upper(regexp_substr(region_code, '[A-Za-z]+'))"
    factor_regions = factors.selectExpr("region AS region_code")
    factor_counts = aggregate(factor_regions, ["region_code"], "count(*) AS factors")
    return (
        unmatched.selectExpr("region_code", f"{suggested_code_expr} AS alpha_2")
        .join(countries, "alpha_2", "left")
        .join(factor_counts, "region_code", "left")
        .join(
            aggregate(facts, ["region_code"], "count(*) AS facts"),
            "region_code",
            "left",
        )
        .selectExpr(
            "region_code",
            "coalesce(factors, 0) AS factor_count",
            "coalesce(facts, 0) AS fact_count",
            "country_name AS suggested_country",
        )
    )
