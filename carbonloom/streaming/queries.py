"""Queries that replay a dataset's tables through a streaming job and return the result."""

from pyspark.sql import DataFrame, SparkSession

from carbonloom.jobs.gold import load_dimensions
from carbonloom.jobs.refresh import read_materialized_charts
from carbonloom.jobs.transform import load_silver
from carbonloom.operators.keys import union_all
from carbonloom.plans.feeds import ESTIMATES, FACTORS, parse_documents
from carbonloom.plans.star import FACT_COLUMNS
from carbonloom.settings import REPLAY_OPTIONS
from carbonloom.sources.dataset import Dataset
from carbonloom.streaming import loads, monitors
from carbonloom.streaming.replay import StreamReplay, run_replay
from carbonloom.warehouse import tables
from carbonloom.warehouse.catalog import Warehouse
from carbonloom.warehouse.revisions import VersionedTable


def stream_bronze_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream estimate responses into bronze, once per chunk, and return the landed estimates."""
    warehouse = Warehouse.scratch(spark)
    calls = StreamReplay(Dataset(spark, data_dir).estimate_responses, "call_id")
    run_replay(loads.land_responses(warehouse, calls.stream), calls)
    return parse_documents(
        warehouse.read(tables.BRONZE_ESTIMATES), ESTIMATES
    ).selectExpr(
        "run_id", "chunk_no", "pos", "origin_id AS call_id", "activity_id", "factor_id"
    )


def stream_silver_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream factors into silver and the region lookup, and return them with country names."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    factors = StreamReplay(dataset.bronze(FACTORS), "bronze_id")
    run_replay(
        loads.maintain_silver_factors(warehouse, factors.stream, dataset.countries),
        factors,
    )
    regions = warehouse.read(tables.REGIONS).withColumnRenamed("region_code", "region")
    return (
        warehouse.read(tables.SILVER[FACTORS])
        .join(regions, "region", "left")
        .select(*FACTORS.columns, "bronze_id", "country_name")
    )


def stream_silver_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streamed estimate's outcome from silver, the duplicate log or quarantine."""
    warehouse = Warehouse.scratch(spark)
    estimates = StreamReplay(Dataset(spark, data_dir).bronze(ESTIMATES), "bronze_id")
    run_replay(loads.route_estimates(warehouse, estimates.stream), estimates)
    outputs = {
        "'kept'": warehouse.read(tables.SILVER[ESTIMATES]),
        "'duplicate'": warehouse.read(tables.DUPLICATE_ESTIMATES),
        "reason": parse_documents(
            warehouse.read(tables.QUARANTINE[ESTIMATES]), ESTIMATES
        ),
    }
    return union_all(
        df.selectExpr("bronze_id", f"{outcome_expr} AS outcome", "factor_id", "co2e")
        for outcome_expr, df in outputs.items()
    )


def stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build facts from both streams, staging estimates until factor, region and year arrive."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    factors = StreamReplay(dataset.bronze(FACTORS), "bronze_id")
    estimates = StreamReplay(dataset.bronze(ESTIMATES), "bronze_id")
    job = loads.maintain_star_schema(
        warehouse, factors.stream, estimates.stream, dataset.countries
    )
    run_replay(job, factors, estimates)
    return warehouse.facts().select(*FACT_COLUMNS)


def stream_live_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the charts for all sectors and years, refreshed from streamed estimates."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    load_silver(warehouse, {FACTORS: dataset.bronze(FACTORS)}, dataset.countries)
    load_dimensions(warehouse)
    estimates = StreamReplay(dataset.bronze(ESTIMATES), "bronze_id")
    run_replay(loads.maintain_charts(warehouse, estimates.stream), estimates)
    return read_materialized_charts(warehouse)


def stream_ingest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and reject rate of streamed estimates per ten-minute fetch time window."""
    warehouse = Warehouse.scratch(spark)
    estimates = StreamReplay(Dataset(spark, data_dir).bronze(ESTIMATES), "bronze_id")
    job = monitors.monitor_rejects(warehouse, estimates.stream)
    run_replay(job, estimates, partitions=monitors.STATE_PARTITIONS)
    return VersionedTable(warehouse, tables.INGEST_WINDOWS).read()


def stream_load_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sector's extraction sessions, derived from streamed fetch timestamps."""
    warehouse = Warehouse.scratch(spark)
    factors = StreamReplay(
        Dataset(spark, data_dir).table("raw_factors").drop("raw_data"), "bronze_id"
    )
    job = monitors.monitor_sessions(warehouse, factors.stream)
    run_replay(job, factors, partitions=monitors.STATE_PARTITIONS)
    return VersionedTable(warehouse, tables.LOAD_SESSIONS).read()


def stream_scan_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream search responses and return each sector scan's status and pending page, if any."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    responses = StreamReplay(dataset.search_responses, "response_id")
    job = monitors.monitor_scans(
        warehouse, responses.stream, dataset.sectors, REPLAY_OPTIONS
    )
    run_replay(job, responses)
    return VersionedTable(warehouse, tables.SCAN_STATUS).read()
