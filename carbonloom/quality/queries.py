"""Predefined data quality checks over a directory of input tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from carbonloom.operators.keys import union_all
from carbonloom.plans.feeds import ESTIMATES, FACTORS, FEEDS, parse_documents
from carbonloom.plans.silver import first_valid
from carbonloom.plans.snapshot import Catalog, Snapshot
from carbonloom.quality import changes, estimates, payloads, reconciliation
from carbonloom.quality.calls import summarise_call_health
from carbonloom.runtime import materialize, run_concurrently
from carbonloom.settings import REPLAY_OPTIONS
from carbonloom.sources.client import ESTIMATE_PAUSE, SEARCH_PAUSE
from carbonloom.sources.dataset import Dataset
from carbonloom.sources.paging import LANDING_ORDER, PagedSearch
from carbonloom.sources.replies import ESTIMATE, SEARCH


def api_call_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise failed calls, repeated calls and rate-limit violations for each run."""
    dataset = Dataset(spark, data_dir)
    param_cols = ["data_version", "access_type"]
    search_health = summarise_call_health(
        dataset.search_responses, SEARCH, SEARCH_PAUSE, param_cols
    )
    return search_health.union(
        summarise_call_health(dataset.estimate_responses, ESTIMATE, ESTIMATE_PAUSE)
    )


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ingested factors per requested sector and in total, and ingested estimates in total."""
    dataset = Dataset(spark, data_dir)
    return payloads.count_landed(
        dataset.bronze(FACTORS), dataset.table("raw_estimates")
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types in each feed's documents, and when each was first seen."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        payloads.profile_keys(dataset.bronze(feed)).selectExpr(
            f"'{feed.name}' AS feed", "*"
        )
        for feed in FEEDS
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ids in each feed whose duplicate documents have conflicting values."""
    snapshot = Snapshot(spark, data_dir)
    return union_all(
        changes.find_conflicts(snapshot.rows(feed), feed) for feed in FEEDS
    )


def factor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each factor's version history, with validity periods, from its bronze documents."""
    return changes.build_factor_history(Snapshot(spark, data_dir).rows(FACTORS))


def catalog_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the factors from saved runs, not yet ingested, with those in silver."""
    snapshot = Snapshot(spark, data_dir)
    search = PagedSearch(snapshot.search_responses, snapshot.sectors, REPLAY_OPTIONS)
    position_expr = f"struct({', '.join(LANDING_ORDER)}, pos) AS position"
    records = search.records(search.sound_pages()).selectExpr("raw_data", position_expr)
    incoming_factors = first_valid(parse_documents(records, FACTORS), ["position"])
    return changes.diff_catalogs(snapshot.silver(FACTORS), incoming_factors)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze rows and silver estimates by processing outcome."""
    snapshot = Snapshot(spark, data_dir)
    parsed_feeds = run_concurrently(
        spark, *(partial(materialize, snapshot.rows(feed)) for feed in FEEDS)
    )
    return reconciliation.reconcile_layers(*parsed_feeds)


def unmatched_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver estimates excluded from the fact load, with the reason for each."""
    snapshot = Snapshot(spark, data_dir)
    return reconciliation.find_unmatched_estimates(
        snapshot.silver(ESTIMATES), Catalog.of(snapshot.factor_rows)
    )


def fact_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each fact back to its bronze source documents."""
    snapshot = Snapshot(spark, data_dir)
    return reconciliation.trace_fact_lineage(
        snapshot.factor_rows, snapshot.rows(ESTIMATES)
    )


def estimate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the report's coverage of the catalog, by country and sector."""
    snapshot = Snapshot(spark, data_dir)
    return reconciliation.measure_coverage(snapshot.silver(ESTIMATES), snapshot.catalog)


def unknown_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the region codes that the report maps to the unknown country."""
    snapshot = Snapshot(spark, data_dir)
    return reconciliation.explain_unknown_regions(
        snapshot.catalog.regions,
        snapshot.countries,
        snapshot.catalog.factors,
        snapshot.facts,
    )


def redundant_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find estimate requests shared by multiple factors."""
    snapshot = Snapshot(spark, data_dir)
    return estimates.find_shared_requests(
        snapshot.silver(ESTIMATES), snapshot.silver(FACTORS)
    )


def estimate_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan backfill requests for the energy factors that have no estimate."""
    snapshot = Snapshot(spark, data_dir)
    return estimates.plan_backlog(snapshot.silver(ESTIMATES), snapshot.silver(FACTORS))


def estimate_factor_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find factor fields whose values differ between the estimates and the catalog."""
    snapshot = Snapshot(spark, data_dir)
    return estimates.find_mismatches(
        snapshot.silver(ESTIMATES), snapshot.silver(FACTORS)
    )


def implied_vs_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare back-calculated factors with the catalog's published values, where available."""
    snapshot = Snapshot(spark, data_dir)
    return estimates.compare_with_published(
        snapshot.silver(ESTIMATES), snapshot.silver(FACTORS)
    )


def estimate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts whose implied factor is an outlier in its peer group, e.g. due to a unit error."""
    return estimates.find_outliers(Snapshot(spark, data_dir).facts)
