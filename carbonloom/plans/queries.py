"""Predefined parsing, request and report queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from carbonloom.operators.documents import parse_json_fields
from carbonloom.plans import report, requests
from carbonloom.plans.feeds import ESTIMATES, FACTORS
from carbonloom.plans.snapshot import Snapshot
from carbonloom.runtime import materialize
from carbonloom.settings import (
    DEFAULT_OPTIONS,
    DEFAULT_SELECTION,
    ExtractOptions,
    Selection,
)
from carbonloom.sources.dataset import Dataset


def parse_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse factor documents into typed columns with a validation status, keeping duplicates."""
    return (
        Snapshot(spark, data_dir)
        .rows(FACTORS)
        .select("bronze_id", "status", *FACTORS.columns)
    )


def parse_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten estimates into typed columns with a validation status, keeping duplicates."""
    parsed = Snapshot(spark, data_dir).rows(ESTIMATES)
    return parsed.select("bronze_id", "status", *ESTIMATES.columns)


def _load_energy_factors(dataset: Dataset) -> DataFrame:
    columns = ["unit_type", *requests.REQUEST_KEYS]
    factors = parse_json_fields(
        dataset.bronze(FACTORS), "raw_data", FACTORS.pick(*columns)
    )
    return materialize(factors.filter(requests.IS_ENERGY).select("bronze_id", *columns))


def estimate_requests(
    spark: SparkSession, data_dir: str, options: ExtractOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Build the standard estimate request for each bronze energy factor with an activity id."""
    factors = _load_energy_factors(Dataset(spark, data_dir))
    requests.report_missing_activities(factors)
    return requests.build_requests(factors, options).select(
        "bronze_id",
        "activity_id",
        "data_version",
        "region",
        "year",
        "energy",
        "energy_unit",
        "request_json",
    )


def request_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the estimate requests into one chunk per API call, in ingestion order."""
    chunks = requests.chunk_requests(
        _load_energy_factors(Dataset(spark, data_dir)), ["bronze_id"]
    )
    return chunks.selectExpr(
        "chunk_no",
        "request_count",
        "array_min(requests.bronze_id) AS first_bronze_id",
        "array_max(requests.bronze_id) AS last_bronze_id",
        "requests.activity_id AS activity_ids",
    )


def report_slice(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the report rows that match a dashboard selection."""
    return report.slice_report(Snapshot(spark, data_dir).report, selection)


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the countries, sectors and years available as dashboard filters."""
    return report.list_filter_options(Snapshot(spark, data_dir).report)


def selection_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard chart data for each user selection."""
    snapshot = Snapshot(spark, data_dir)
    return report.build_selection_charts(
        snapshot.report, snapshot.table("dashboard_selections")
    )


def unserved_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find selected filter combinations with no matching facts, to show what to extract next."""
    snapshot = Snapshot(spark, data_dir)
    return report.find_unmatched_selections(
        snapshot.facts, snapshot.table("dashboard_selections")
    )


def report_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate CO2e by country, sector and year with subtotals, separately for each CO2e unit."""
    return report.roll_up(Snapshot(spark, data_dir).facts)
