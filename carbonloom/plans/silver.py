"""Build silver tables from parsed documents, deduplicated by factor id or region code."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from carbonloom.operators.keys import first_per_key
from carbonloom.plans.feeds import IS_VALID
from carbonloom.settings import UNKNOWN_COUNTRY


def first_valid(
    df: DataFrame, order_cols: Sequence[str | Column] = ("bronze_id",)
) -> DataFrame:
    """Return the first valid row for each factor id, in ingestion order by default."""
    return first_per_key(df.filter(IS_VALID), ["factor_id"], order_cols)


def extract_region_codes(factor_rows: DataFrame) -> DataFrame:
    """Return distinct non-null region codes from all factor rows, even invalid or duplicate ones."""
    return factor_rows.selectExpr("region AS region_code").dropna().distinct()


def country_code_sql(region_col: str) -> str:
    """Return SQL extracting a region's candidate country code, e.g. ``US`` from ``us-ca``."""
    return f"upper(substring_index({region_col}, '-', 1))"


def map_regions_to_countries(
    region_codes: DataFrame, countries: DataFrame
) -> DataFrame:
    """Look up ``country_name`` by ``region_code``. Aggregates like ``GLOBAL`` map to unknown."""
    return (
        region_codes.selectExpr(
            "region_code", f"{country_code_sql('region_code')} AS alpha_2"
        )
        .join(countries, "alpha_2", "left")
        .withColumn("country_name", coalesce("country_name", lit(UNKNOWN_COUNTRY)))
        .select("region_code", "country_name")
    )
