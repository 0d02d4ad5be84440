"""Build star schema facts by joining estimates to factors and dimensions.

Regions, sectors and years are derived from the data, so no broadcast hints are used. Spark
broadcasts a join side if its measured size allows, and otherwise shuffles and splits skewed keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, expr, lit

from carbonloom.operators.keys import join_nullsafe
from carbonloom.settings import SOURCE_SYSTEM_CODE

FACT_COLUMNS = [
    "source_system_key",
    "region_code",
    "country_name",
    "sector_name",
    "year",
    "emission_factor_name",
    "co2e",
    "co2e_unit",
    "activity_value",
    "activity_unit",
]

# Rejection reason -> column that must be non-null to load a fact. The first failure is reported.
_FACT_REQUIREMENTS = {
    "no_factor": "_has_factor",
    "no_region": "_has_region",
    "no_sector": "sector_name",
    "no_year": "_has_year",
}


def sector_members(factors: DataFrame) -> DataFrame:
    """Return the distinct sectors in ``factors``, including null if present."""
    return factors.selectExpr("sector AS sector_name").distinct()


def year_members(factors: DataFrame) -> DataFrame:
    """Return the distinct non-null years in ``factors``."""
    return factors.select("year").dropna().distinct()


def build_lineage_columns(natural_key: str, source_code: str) -> dict[str, Column]:
    """Build the source lineage columns for a gold row. A null key yields ``<source_code>.``."""
    key = expr(f"coalesce(string({natural_key}), '')")
    return {
        "source_system_key": concat(lit(f"{source_code}."), key),
        "source_system_code": lit(source_code),
    }


def _look_up(
    estimates: DataFrame, factors: DataFrame, regions: DataFrame, years: DataFrame
) -> DataFrame:
    """Left-join estimates to the factor, region and year lookups.

    Name and sector come from the factor; region and year come from the estimate.
    """
    factor_lookup = factors.selectExpr(
        "factor_id",
        "name AS emission_factor_name",
        "sector AS sector_name",
        "1 AS _has_factor",
    )
    joined = (
        estimates.drop("emission_factor_name")
        .withColumnRenamed("region", "region_code")
        .join(factor_lookup, "factor_id", "left")
    )
    # Neither lookup has a null join key, so a null region or year still matches nothing.
    joined = join_nullsafe(
        joined, regions.selectExpr("*", "1 AS _has_region"), ["region_code"], "left"
    )
    return join_nullsafe(
        joined, years.selectExpr("*", "1 AS _has_year"), ["year"], "left"
    )


def match_estimates(
    estimates: DataFrame,
    factors: DataFrame,
    regions: DataFrame,
    years: DataFrame,
    source_code: str = SOURCE_SYSTEM_CODE,
) -> DataFrame:
    """Return the estimates that qualify as facts, with all columns of ``regions`` and ``years``."""
    return (
        _look_up(estimates, factors, regions, years)
        .filter(
            " AND ".join(
                f"{column} IS NOT NULL" for column in _FACT_REQUIREMENTS.values()
            )
        )
        .drop("_has_factor", "_has_region", "_has_year")
        .withColumns(build_lineage_columns("factor_id", source_code))
    )


def classify_estimates(
    estimates: DataFrame, factors: DataFrame, regions: DataFrame, years: DataFrame
) -> DataFrame:
    """Add each estimate's fact load ``outcome``: ``loaded`` or the rejection reason."""
    when_clauses = " ".join(
        f"WHEN {column} IS NULL THEN '{reason}'"
        for reason, column in _FACT_REQUIREMENTS.items()
    )
    return (
        _look_up(estimates, factors, regions, years)
        .selectExpr("*", f"CASE {when_clauses} ELSE 'loaded' END AS outcome")
        .drop("_has_factor", "_has_region", "_has_year")
    )
