"""Single-pass approximate aggregations and sampling, with fixed-size state per group."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from carbonloom.functions.dates import utc_week_start
from carbonloom.operators.documents import parse_json_fields
from carbonloom.operators.keys import MAX_RANK_LIMIT, aggregate, first_per_key
from carbonloom.operators.ordering import number_rows
from carbonloom.plans.feeds import FACTORS
from carbonloom.runtime import materialize

# 2 ** 14 registers give a standard error of 0.8%.
_HLL_BITS = 14


def catalog_growth(bronze_factors: DataFrame) -> DataFrame:
    """Estimate weekly (UTC) and cumulative distinct factor ids per sector with HyperLogLog.

    The cumulative counts merge the weekly sketches, so each id is read only once.
    """
    factor_ids = (
        parse_json_fields(bronze_factors, "raw_data", FACTORS.pick("factor_id"))
        .filter("factor_id IS NOT NULL")
        .selectExpr(
            "sector", f"{utc_week_start('fetched_at')} AS week_start", "factor_id"
        )
    )
    weekly_sketches = aggregate(
        factor_ids,
        ["sector", "week_start"],
        "count(*) AS records",
        # Hash the ids first, because the sketch would otherwise skip empty strings.
        f"hll_sketch_agg(xxhash64(factor_id), {_HLL_BITS}) AS ids",
    )
    cumulative_sketch = (
        "hll_union_agg(ids) OVER (PARTITION BY sector ORDER BY week_start)"
    )
    return weekly_sketches.selectExpr(
        "sector",
        "week_start",
        "records",
        "hll_sketch_estimate(ids) AS week_factors",
        f"hll_sketch_estimate({cumulative_sketch}) AS total_factors",
    )


def co2e_quantiles(facts: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of CO2e per sector, year and unit."""
    keys = ["sector_name", "year", "co2e_unit"]
    accuracy = math.ceil(1 / rank_error)
    return aggregate(
        facts.filter("co2e IS NOT NULL"),
        keys,
        "count(*) AS value_count",
        f"percentile_approx(double(co2e), array(0.05, 0.5, 0.95), {accuracy}) AS p",
    ).selectExpr(*keys, "value_count", "p[0] AS p05", "p[1] AS p50", "p[2] AS p95")


def frequent_activities(
    bronze_estimates: DataFrame, min_support: float = 0.01
) -> DataFrame:
    """Return all activities whose fraction of the estimates is at least ``min_support``.

    Activities below half that threshold are never returned. The frequent-items sketch is sized to
    keep the frequency error well below ``min_support / 4``.
    """
    top_k = math.ceil(2 / min_support)
    max_items_tracked = math.ceil(50 / min_support)
    summary = bronze_estimates.filter("activity_id IS NOT NULL").selectExpr(
        f"approx_top_k(activity_id, {top_k}, {max_items_tracked}) AS top",
        "count(*) AS total_rows",
    )
    counts = summary.selectExpr(
        "inline(top) AS (activity_id, approx_rows)", "total_rows"
    )
    return counts.filter(f"approx_rows >= {0.75 * min_support!r} * total_rows")


def sample_for_audit(facts: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Sample up to ``size`` facts per sector, with a sampling ``weight`` for extrapolation.

    Selects the facts with the lowest seeded hash, so input order and partitioning do not matter.
    """
    population = materialize(
        facts.select("source_system_key", "sector_name", "region_code", "year", "co2e")
    )
    hashed = population.withColumn("lot", xxhash64(lit(seed), "source_system_key"))
    order_by = ["lot", "source_system_key"]
    if size <= MAX_RANK_LIMIT:
        sampled = first_per_key(hashed, ["sector_name"], order_by, size)
    else:
        sampled = number_rows(hashed, order_by, ["sector_name"]).filter(
            f"row_no <= {size:d}"
        )
    sector_counts = aggregate(population, ["sector_name"], "count(*) AS sector_facts")
    return sampled.join(sector_counts, "sector_name").selectExpr(
        *population.columns,
        "sector_facts",
        f"sector_facts / least(sector_facts, {size:d}) AS weight",
    )
