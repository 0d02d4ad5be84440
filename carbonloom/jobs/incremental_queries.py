"""Predefined two-batch scenarios that demonstrate incremental loads into existing tables.

Batch 1 contains the documents fetched before ``cutoff``, and batch 2 contains the rest.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from carbonloom.jobs.compaction import count_files, run_compaction
from carbonloom.jobs.corrections import apply_corrections, get_current_factors
from carbonloom.jobs.extract import resume_search
from carbonloom.jobs.gold import load_dimensions, run_gold
from carbonloom.jobs.landing import copy_documents, land_documents
from carbonloom.jobs.refresh import refresh_report, read_materialized_report
from carbonloom.jobs.transform import load_silver, run_transform
from carbonloom.operators.documents import parse_json_fields
from carbonloom.operators.keys import aggregate, join_nullsafe, union_all
from carbonloom.operators.ordering import build_range_predicates
from carbonloom.plans.feeds import ESTIMATES, FACTORS, FEEDS, Feed
from carbonloom.plans.star import FACT_COLUMNS
from carbonloom.runtime import materialize, run_concurrently
from carbonloom.settings import REPLAY_OPTIONS
from carbonloom.sources.dataset import Dataset
from carbonloom.sources.paging import PAGE_KEYS, filter_by_version_and_access
from carbonloom.sources.service import SavedService
from carbonloom.warehouse import tables
from carbonloom.warehouse.catalog import Warehouse
from carbonloom.warehouse.inventory import (
    count_changes_since,
    count_rows,
    record_fingerprints,
)

CUTOFF = datetime(2025, 4, 1, tzinfo=UTC)

Batch = dict[Feed, DataFrame]


def split_batches(
    dataset: Dataset, cutoff: datetime = CUTOFF, feeds: Sequence[Feed] = FEEDS
) -> tuple[Batch, Batch]:
    """Split the bronze documents into those fetched before ``cutoff`` and the rest."""
    is_before_cutoff = col("fetched_at") < cutoff
    bronze = {feed: dataset.bronze(feed) for feed in feeds}
    return (
        {
            feed: documents.filter(is_before_cutoff)
            for feed, documents in bronze.items()
        },
        {
            feed: documents.filter(~is_before_cutoff)
            for feed, documents in bronze.items()
        },
    )


def load_batch(warehouse: Warehouse, batch: Batch, countries: DataFrame) -> datetime:
    """Merge a batch into silver and gold, and return the ``created`` timestamp of the new rows."""
    load_time = datetime.now(UTC)
    load_silver(warehouse, batch, countries, load_time)
    run_gold(warehouse, at=load_time)
    return load_time


def _batch_no(first_load_time: datetime) -> Column:
    """Derive the batch number of each row from its ``created`` audit timestamp."""
    return when(col("created") == first_load_time, 1).otherwise(2)


def silver_incremental_merge(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return both silver tables after two batches, with the batch that inserted each row."""
    first_batch, second_batch = split_batches(Dataset(spark, data_dir), cutoff)
    warehouse = Warehouse.scratch(spark)
    first_load_time = datetime.now(UTC)
    load_silver(warehouse, first_batch, at=first_load_time)
    load_silver(warehouse, second_batch)

    def read_silver(feed: Feed, name_column: str, amount_column: str) -> DataFrame:
        df = warehouse.read(tables.SILVER[feed]).withColumn(
            "batch", _batch_no(first_load_time)
        )
        return df.selectExpr(
            f"'{feed.name}' AS feed",
            "factor_id",
            "batch",
            "bronze_id",
            f"{name_column} AS name",
            "region",
            "year",
            f"{amount_column} AS amount",
        )

    return read_silver(FACTORS, "name", "factor").union(
        read_silver(ESTIMATES, "emission_factor_name", "co2e")
    )


def fact_incremental_merge(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the facts after two batches; a batch 1 estimate may not match until batch 2."""
    dataset = Dataset(spark, data_dir)
    first_batch, second_batch = split_batches(dataset, cutoff)
    warehouse = Warehouse.scratch(spark)
    batch_no = _batch_no(load_batch(warehouse, first_batch, dataset.countries))
    load_batch(warehouse, second_batch, dataset.countries)
    estimates = warehouse.read(tables.SILVER[ESTIMATES]).select(
        "factor_id", batch_no.alias("estimate_batch")
    )
    facts = warehouse.facts().withColumn("fact_batch", batch_no)
    return facts.join(estimates, "factor_id").select(
        *FACT_COLUMNS, "estimate_batch", "fact_batch"
    )


def dimension_key_stability(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the surrogate key of every dimension member before and after batch 2."""
    dataset = Dataset(spark, data_dir)
    first_batch, second_batch = split_batches(dataset, cutoff, [FACTORS])
    warehouse = Warehouse.scratch(spark)

    def load_and_get_ids(batch: Batch, id_alias: str) -> DataFrame:
        load_silver(warehouse, batch, dataset.countries)
        load_dimensions(warehouse)
        return union_all(
            warehouse.read(dimension).selectExpr(
                f"'{name}' AS dimension",
                f"string({dimension.key[0]}) AS natural_key",
                f"{dimension.name}_id AS {id_alias}",
            )
            for name, dimension in tables.DIMENSIONS.items()
        )

    ids_before = materialize(load_and_get_ids(first_batch, "id_before"))
    ids_after = load_and_get_ids(second_batch, "id_after")
    join_keys = ["dimension", "natural_key"]
    return join_nullsafe(ids_after, ids_before, join_keys, "left").selectExpr(
        *join_keys,
        "if(id_before IS NULL, 2, 1) AS first_batch",
        "id_before",
        "id_after",
    )


def factor_corrections_upsert(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the current factors after two batches of corrections, with batch 2's upsert action."""
    first_batch, second_batch = split_batches(
        Dataset(spark, data_dir), cutoff, [FACTORS]
    )
    warehouse = Warehouse.scratch(spark)
    apply_corrections(warehouse, first_batch[FACTORS])
    actions = apply_corrections(warehouse, second_batch[FACTORS])
    return (
        get_current_factors(warehouse)
        .join(actions, "factor_id", "left")
        .fillna("absent", "action")
    )


def bronze_truncate_reload(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Truncate bronze and load batch 2 with IDs restarting at 1; silver retains both batches."""
    first_batch, second_batch = split_batches(
        Dataset(spark, data_dir), cutoff, [FACTORS]
    )
    warehouse = Warehouse.scratch(spark)
    first_load_time = datetime.now(UTC)
    copy_documents(warehouse, FACTORS, first_batch[FACTORS])
    load_silver(
        warehouse, {FACTORS: warehouse.read(tables.BRONZE_FACTORS)}, at=first_load_time
    )

    warehouse.truncate("bronze")
    land_documents(warehouse, FACTORS, second_batch[FACTORS])
    bronze = warehouse.read(tables.BRONZE_FACTORS)
    load_silver(warehouse, {FACTORS: bronze})

    silver = warehouse.read(tables.SILVER[FACTORS]).select(
        "factor_id", _batch_no(first_load_time).alias("silver_batch")
    )
    documents = parse_json_fields(bronze, "raw_data", FACTORS.pick("factor_id"))
    return join_nullsafe(documents, silver, ["factor_id"], "left").selectExpr(
        "bronze_id AS new_bronze_id",
        "origin_id AS old_bronze_id",
        "factor_id",
        "silver_batch",
    )


def layer_reset_rebuild(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the report after replacing bronze with batch 2 and rebuilding silver and gold."""
    dataset = Dataset(spark, data_dir)
    first_batch, second_batch = split_batches(dataset, cutoff)
    warehouse = Warehouse.scratch(spark)

    def replace_bronze(batch: Batch) -> None:
        warehouse.truncate("bronze")
        run_concurrently(
            spark,
            *(partial(copy_documents, warehouse, *item) for item in batch.items()),
        )

    def build_silver_and_gold() -> None:
        run_transform(warehouse, dataset.countries)
        run_gold(warehouse)

    replace_bronze(first_batch)
    build_silver_and_gold()
    replace_bronze(second_batch)
    warehouse.reset("gold")
    warehouse.reset("silver")
    build_silver_and_gold()
    return warehouse.report()


def report_incremental_refresh(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the materialized report after refreshing it for batch 2, with each row's change."""
    dataset = Dataset(spark, data_dir)
    first_batch, second_batch = split_batches(dataset, cutoff)
    warehouse = Warehouse.scratch(spark)
    load_batch(warehouse, first_batch, dataset.countries)
    refresh_report(warehouse)
    load_batch(warehouse, second_batch, dataset.countries)
    previous_watermark = refresh_report(warehouse)

    change_expr = """CASE added_records
        WHEN 0 THEN 'unchanged' WHEN record_count THEN 'inserted' ELSE 'updated' END"""
    added_records = expr(f"if(last_fact_id > {previous_watermark}, added_records, 0)")
    report = (
        read_materialized_report(warehouse)
        .withColumn("added_records", added_records)
        .drop("last_fact_id")
    )
    return report.selectExpr("*", f"{change_expr} AS change")


def warehouse_compaction(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    file_bytes: int | None = None,
) -> DataFrame:
    """Return each table's row and file counts before and after compaction.

    Batch 1 is ingested as three small loads before compaction, and batch 2 is loaded afterwards.
    """
    dataset = Dataset(spark, data_dir)
    first_batch, second_batch = split_batches(dataset, cutoff)
    warehouse = Warehouse.scratch(spark)

    def load_all_layers(batch: Batch) -> None:
        run_concurrently(
            spark,
            *(partial(copy_documents, warehouse, *item) for item in batch.items()),
        )
        run_transform(warehouse, dataset.countries)
        run_gold(warehouse)

    for predicates in zip(
        *(build_range_predicates(first_batch[feed], "bronze_id", 3) for feed in FEEDS)
    ):
        load_all_layers(
            {
                feed: first_batch[feed].filter(predicate)
                for feed, predicate in zip(FEEDS, predicates)
            }
        )
    fingerprints = record_fingerprints(warehouse)
    file_counts_before = count_files(warehouse)
    run_compaction(warehouse, file_bytes)
    compaction_stats = materialize(
        count_changes_since(warehouse, fingerprints)
        .join(file_counts_before.toDF("table_name", "files_before"), "table_name")
        .join(count_files(warehouse), "table_name")
    )
    load_all_layers(second_batch)
    final_row_counts = count_rows(warehouse).filter("kind = 'table'")
    return compaction_stats.join(
        final_row_counts, expr("table_name = layer || '.' || object_name")
    ).selectExpr(
        "table_name",
        "rows_before",
        "rows_now AS rows_after",
        "rows_changed",
        "row_count AS rows_final",
        "files_before",
        "files AS files_after",
    )


def extract_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages stored by two attempts: the first without retries, the second with them."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    responses = filter_by_version_and_access(dataset.search_responses)
    first_response_ids = aggregate(
        responses, PAGE_KEYS, "min(response_id) AS response_id"
    )
    first_responses = responses.join(first_response_ids, "response_id", "left_semi")
    resume_search(
        warehouse, SavedService(first_responses), dataset.sectors, REPLAY_OPTIONS
    )
    resume_search(warehouse, SavedService(responses), dataset.sectors, REPLAY_OPTIONS)
    return warehouse.read(tables.STORED_PAGES).select(
        *PAGE_KEYS, "attempt", "response_id", "records"
    )
