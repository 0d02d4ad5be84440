"""Predefined analytical queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from carbonloom.analytics import (
    comparisons,
    factor_model,
    sector_model,
    series,
    sketches,
)
from carbonloom.plans.feeds import ESTIMATES, FACTORS
from carbonloom.plans.snapshot import Snapshot
from carbonloom.sources.dataset import Dataset


def implied_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-calculate the implied emission factor per activity and year from the estimates."""
    return comparisons.back_calculate_factors(
        Snapshot(spark, data_dir).silver(ESTIMATES)
    )


def cross_region_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest- and highest-CO2e regions per activity and year, with their spread."""
    return comparisons.compare_regions(Snapshot(spark, data_dir).silver(ESTIMATES))


def country_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by mean CO2e within each sector and year."""
    return comparisons.rank_countries(Snapshot(spark, data_dir).facts)


def energy_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median kg of CO2e per kWh by country and year, after normalizing units."""
    return comparisons.intensity_per_kwh(Snapshot(spark, data_dir).facts)


def region_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate CO2e at each level of the region hierarchy; the report shows only countries."""
    return comparisons.rollup_by_region(Snapshot(spark, data_dir).facts)


def country_adjusted_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's effect on CO2e, controlling for its reported activity mix."""
    return comparisons.adjust_for_activity_mix(Snapshot(spark, data_dir).facts)


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each series' implied factor since its previous reported year."""
    return series.year_over_year_change(Snapshot(spark, data_dir).report)


def intensity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each series' implied factor and forecast one year ahead."""
    return series.fit_trends(Snapshot(spark, data_dir).report)


def activity_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ids of activities that were renamed or renumbered over time."""
    return series.group_aliases(Snapshot(spark, data_dir).silver(FACTORS))


def approx_catalog_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and cumulative distinct factor counts per sector."""
    return sketches.catalog_growth(Dataset(spark, data_dir).bronze(FACTORS))


def approx_co2e_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate CO2e percentiles per sector and year, as a robust complement to the means."""
    return sketches.co2e_quantiles(Snapshot(spark, data_dir).facts)


def approx_frequent_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activities with the most estimate requests, with approximate counts."""
    return sketches.frequent_activities(Dataset(spark, data_dir).table("raw_estimates"))


def audit_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of facts, stratified by sector, for manual audit."""
    return sketches.sample_for_audit(Snapshot(spark, data_dir).facts, size, seed)


def sector_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each factor's sector from its name, to fill missing sectors and flag wrong ones."""
    snapshot = Snapshot(spark, data_dir)
    return sector_model.suggest_and_report(snapshot.silver(FACTORS), snapshot.sectors)


def sector_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sector model's held-out accuracy with a majority-class baseline."""
    snapshot = Snapshot(spark, data_dir)
    suggestions = sector_model.suggest_sectors(
        snapshot.silver(FACTORS), snapshot.sectors
    )
    return sector_model.compute_held_out_accuracy(suggestions)


def hidden_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the implied factor for every energy factor, with or without a valid estimate."""
    snapshot = Snapshot(spark, data_dir)
    return factor_model.predict_and_report(
        snapshot.silver(FACTORS), snapshot.silver(ESTIMATES)
    )


def factor_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the factor model's held-out error with a per-unit median baseline."""
    snapshot = Snapshot(spark, data_dir)
    predictions = factor_model.predict_factors(
        snapshot.silver(FACTORS), snapshot.silver(ESTIMATES)
    )
    return factor_model.compute_held_out_error(predictions)
