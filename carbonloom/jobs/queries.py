"""Initial-load queries that run a job against a scratch warehouse and return the result."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from carbonloom.jobs.catch_up import catch_up_from_responses
from carbonloom.jobs.dashboard import publish_dashboard, read_dashboard, run_dashboard
from carbonloom.jobs.extract import FAILED_CALL_COLUMNS, run_extract
from carbonloom.jobs.gold import load_dimension, run_gold
from carbonloom.jobs.landing import copy_documents, land_pages
from carbonloom.jobs.restatement import run_restatement
from carbonloom.jobs.stages import run_stages
from carbonloom.jobs.strict import run_strict_load
from carbonloom.jobs.transform import (
    load_silver,
    merge_regions,
    quarantine,
    run_transform,
)
from carbonloom.operators.documents import parse_json_fields
from carbonloom.operators.keys import aggregate, union_all
from carbonloom.plans.feeds import ESTIMATES, FACTORS, FEEDS, Feed, parse_documents
from carbonloom.plans.star import FACT_COLUMNS
from carbonloom.runtime import materialize, run_concurrently, scratch_path
from carbonloom.settings import (
    DEFAULT_SELECTION,
    REPLAY_OPTIONS,
    SOURCE_SYSTEM_CODE,
    ExtractOptions,
    Selection,
)
from carbonloom.sources.dataset import Dataset
from carbonloom.sources.paging import PagedSearch
from carbonloom.sources.service import SavedService
from carbonloom.warehouse import tables
from carbonloom.warehouse.catalog import Warehouse
from carbonloom.warehouse.inventory import count_rows
from carbonloom.warehouse.tables import Table


def _build_bronze_warehouse(dataset: Dataset, warehouse: Warehouse) -> Warehouse:
    copy_tasks = [
        partial(copy_documents, warehouse, feed, dataset.bronze(feed)) for feed in FEEDS
    ]
    run_concurrently(dataset.spark, *copy_tasks)
    return warehouse


def _build_silver_warehouse(dataset: Dataset) -> Warehouse:
    warehouse = Warehouse.scratch(dataset.spark)
    load_silver(
        warehouse, {feed: dataset.bronze(feed) for feed in FEEDS}, dataset.countries
    )
    return warehouse


def _build_feed_warehouse(dataset: Dataset, feed: Feed) -> Warehouse:
    warehouse = Warehouse.scratch(dataset.spark)
    load_silver(warehouse, {feed: dataset.bronze(feed)})
    return warehouse


def _build_regions_warehouse(dataset: Dataset) -> Warehouse:
    warehouse = Warehouse.scratch(dataset.spark)
    factors_df = parse_json_fields(
        dataset.bronze(FACTORS), "raw_data", FACTORS.pick("region")
    )
    merge_regions(warehouse, factors_df, dataset.countries)
    return warehouse


def _build_gold_warehouse(
    dataset: Dataset, source_code: str = SOURCE_SYSTEM_CODE
) -> Warehouse:
    warehouse = _build_silver_warehouse(dataset)
    run_gold(warehouse, source_code)
    return warehouse


def _build_full_warehouse(dataset: Dataset) -> Warehouse:
    warehouse = _build_bronze_warehouse(dataset, Warehouse.scratch(dataset.spark))
    run_stages(warehouse, ["transform", "gold"], countries=dataset.countries)
    return warehouse


def _build_replay_service(dataset: Dataset) -> SavedService:
    return SavedService(dataset.search_responses, dataset.estimate_responses)


def extract_job(
    spark: SparkSession, data_dir: str, options: ExtractOptions = REPLAY_OPTIONS
) -> DataFrame:
    """Replay the saved extraction runs and return each run's status and ingested row counts."""
    dataset = Dataset(spark, data_dir)
    runs_df = run_extract(
        Warehouse.scratch(spark),
        _build_replay_service(dataset),
        dataset.sectors,
        options,
    )
    return runs_df.drop("missing_activity_ids", "capped_scans", *FAILED_CALL_COLUMNS)


def extract_failure_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each saved extraction run succeeds and, if not, which call failed."""
    dataset = Dataset(spark, data_dir)
    runs_df = run_extract(
        Warehouse.scratch(spark),
        _build_replay_service(dataset),
        dataset.sectors,
        REPLAY_OPTIONS,
    )
    return runs_df.selectExpr(
        "run_id", "status = 'complete' AS succeeded", *FAILED_CALL_COLUMNS
    )


def bronze_factors_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load factors from the saved runs into bronze and return them with their lineage."""
    dataset = Dataset(spark, data_dir)
    search = PagedSearch(dataset.search_responses, dataset.sectors, REPLAY_OPTIONS)
    bronze_df = land_pages(
        Warehouse.scratch(spark), search.responses, search.sound_pages()
    )
    return parse_json_fields(
        bronze_df, "raw_data", FACTORS.pick("factor_id", "name")
    ).select(
        "run_id",
        "requested_sector",
        "page",
        "pos",
        "bronze_id",
        "sector",
        "factor_id",
        "name",
    )


def bronze_estimates_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load estimates from complete saved runs into bronze and return them with their lineage."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    run_extract(
        warehouse, _build_replay_service(dataset), dataset.sectors, REPLAY_OPTIONS
    )
    bronze_df = warehouse.read(tables.BRONZE_ESTIMATES)
    return parse_json_fields(bronze_df, "raw_data", ESTIMATES.pick("factor_id")).select(
        "run_id", "chunk_no", "pos", "bronze_id", "activity_id", "factor_id"
    )


def silver_regions_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the lookup mapping each region code in the factors to its country."""
    return _build_regions_warehouse(Dataset(spark, data_dir)).read(tables.REGIONS)


def silver_factors_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the silver factors, keeping the first valid document per factor ID."""
    warehouse = _build_feed_warehouse(Dataset(spark, data_dir), FACTORS)
    return warehouse.read(tables.SILVER[FACTORS]).select(*FACTORS.columns, "bronze_id")


def silver_estimates_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the silver estimates, keeping the first valid estimate per factor ID."""
    warehouse = _build_feed_warehouse(Dataset(spark, data_dir), ESTIMATES)
    return warehouse.read(tables.SILVER[ESTIMATES]).select(
        *ESTIMATES.columns, "bronze_id"
    )


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine both feeds' invalid documents and return them unmodified, with the reasons."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)

    def quarantine_feed(feed: Feed) -> DataFrame:
        quarantine(warehouse, feed, parse_documents(dataset.bronze(feed), feed))
        quarantined_df = warehouse.read(tables.QUARANTINE[feed]).drop("checksum")
        return quarantined_df.selectExpr(f"'{feed.name}' AS feed", "*")

    return union_all(
        run_concurrently(spark, *(partial(quarantine_feed, feed) for feed in FEEDS))
    )


def strict_load_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict load of each feed and return the daily validation results and insert counts."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)

    def load_feed(feed: Feed) -> DataFrame:
        daily_results_df = run_strict_load(warehouse, feed, dataset.bronze(feed))
        return daily_results_df.selectExpr(f"'{feed.name}' AS feed", "*")

    return union_all(
        run_concurrently(spark, *(partial(load_feed, feed) for feed in FEEDS))
    )


def transform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows that the transform stage writes to the three silver tables."""
    warehouse = _build_silver_warehouse(Dataset(spark, data_dir))
    columns_by_table = {
        tables.REGIONS: ["region_code", "country_name", "region_code", "NULL", "NULL"],
        tables.SILVER[FACTORS]: ["factor_id", "name", "region", "year", "factor"],
        tables.SILVER[ESTIMATES]: [
            "factor_id",
            "emission_factor_name",
            "region",
            "year",
            "co2e",
        ],
    }
    return union_all(
        warehouse.read(table)
        .selectExpr(f"'{table.name}'", *columns)
        .toDF("table_name", "row_key", "label", "region", "year", "amount")
        for table, columns in columns_by_table.items()
    )


def _load_and_read_dimension(
    warehouse: Warehouse, dimension: Table, source_code: str
) -> DataFrame:
    load_dimension(warehouse, dimension, source_code)
    return warehouse.read(dimension).drop("created", "modified")


def region_dim_load(
    spark: SparkSession, data_dir: str, source_code: str = SOURCE_SYSTEM_CODE
) -> DataFrame:
    """Load and return the region dimension."""
    warehouse = _build_regions_warehouse(Dataset(spark, data_dir))
    return _load_and_read_dimension(warehouse, tables.REGION_DIM, source_code)


def sector_dim_load(
    spark: SparkSession, data_dir: str, source_code: str = SOURCE_SYSTEM_CODE
) -> DataFrame:
    """Load and return the sector dimension."""
    warehouse = _build_feed_warehouse(Dataset(spark, data_dir), FACTORS)
    return _load_and_read_dimension(warehouse, tables.SECTOR_DIM, source_code)


def year_dim_load(
    spark: SparkSession, data_dir: str, source_code: str = SOURCE_SYSTEM_CODE
) -> DataFrame:
    """Load and return the year dimension."""
    warehouse = _build_feed_warehouse(Dataset(spark, data_dir), FACTORS)
    return _load_and_read_dimension(warehouse, tables.YEAR_DIM, source_code)


def emissions_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the facts, with region, country, sector and year from the dimensions."""
    facts_df = _build_gold_warehouse(Dataset(spark, data_dir)).facts()
    return facts_df.select("fact_id", *FACT_COLUMNS, "source_system_code")


def gold_job(
    spark: SparkSession, data_dir: str, source_code: str = SOURCE_SYSTEM_CODE
) -> DataFrame:
    """Return each row written by the gold stage, with the number of facts that reference it."""
    warehouse = _build_gold_warehouse(Dataset(spark, data_dir), source_code)
    facts_df = warehouse.read(tables.FACT)

    def select_summary(
        table: Table, df: DataFrame, count_expr: str, id_column: str
    ) -> DataFrame:
        return df.selectExpr(
            f"'{table.name}' AS table_name",
            f"string({table.key[0]}) AS natural_key",
            "source_system_key",
            f"{count_expr} AS fact_count",
            f"bigint({id_column}) AS row_id",
        )

    summary_dfs = [select_summary(tables.FACT, facts_df, "1L", "fact_id")]
    for dimension in tables.DIMENSIONS.values():
        id_column = f"{dimension.name}_id"
        fact_counts_df = aggregate(facts_df, [id_column], "count(*) AS uses")
        dimension_df = warehouse.read(dimension).join(fact_counts_df, id_column, "left")
        summary_dfs.append(
            select_summary(dimension, dimension_df, "coalesce(uses, 0)", id_column)
        )
    return union_all(summary_dfs)


def emissions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report of CO2e and implied factor by country, sector, year, name and units."""
    return _build_gold_warehouse(Dataset(spark, data_dir)).report()


def dashboard_job(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the dashboard chart data for mean CO2e by country."""
    return run_dashboard(
        _build_gold_warehouse(Dataset(spark, data_dir)), selection
    ).chart


def dashboard_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all dashboard pages and read back the options, tables, charts and no-data notices."""
    output_dir = scratch_path(spark, "dashboard")
    publish_dashboard(_build_gold_warehouse(Dataset(spark, data_dir)), output_dir)
    return read_dashboard(spark, output_dir)


def estimate_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill estimates and return each request with its saved response and backfill results."""
    dataset = Dataset(spark, data_dir)
    responses_df = dataset.table("request_replies")
    return catch_up_from_responses(
        _build_full_warehouse(dataset), responses_df, dataset.countries
    )


def fact_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fact present before or after a restatement, with the action applied to it."""
    dataset = Dataset(spark, data_dir)
    warehouse = _build_full_warehouse(dataset)
    join_key, *value_columns = FACT_COLUMNS

    def read_facts_as_struct(alias: str) -> DataFrame:
        return warehouse.facts().selectExpr(
            join_key, f"struct({', '.join(value_columns)}) AS {alias}"
        )

    old_df = materialize(read_facts_as_struct("old"))
    actions_df = run_restatement(warehouse, dataset.countries)
    return (
        actions_df.join(old_df, join_key, "left")
        .join(read_facts_as_struct("new"), join_key, "left")
        .selectExpr("*", "coalesce(new, old) AS shown")
        .selectExpr(join_key, "action", "shown.*", "old.co2e AS old_co2e")
    )


def end_to_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed bronze, replay the saved runs through all stages, and return the report."""
    dataset = Dataset(spark, data_dir)
    warehouse = _build_bronze_warehouse(dataset, Warehouse.scratch(spark))
    return run_stages(
        warehouse,
        service=_build_replay_service(dataset),
        sectors=dataset.sectors,
        countries=dataset.countries,
        options=REPLAY_OPTIONS,
    )


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table and view row counts after initial setup, and after a load and a second setup."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.setup()
    initial_counts_df = materialize(
        count_rows(warehouse).withColumnRenamed("row_count", "rows_at_start")
    )
    run_transform(_build_bronze_warehouse(dataset, warehouse), dataset.countries)
    run_gold(warehouse)
    warehouse.setup()
    final_counts_df = count_rows(warehouse).withColumnRenamed(
        "row_count", "rows_at_end"
    )
    return initial_counts_df.join(final_counts_df, ["layer", "object_name", "kind"])
