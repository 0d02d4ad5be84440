"""Streaming loads for the bronze, silver and gold layers and the charts.

Duplicates and join matches can arrive arbitrarily late, so state cannot be expired by a watermark.
Previously seen records are looked up in the warehouse tables to avoid an unbounded state store.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from carbonloom.jobs.gold import load_dimensions, load_facts
from carbonloom.jobs.landing import land_estimates
from carbonloom.jobs.refresh import refresh_charts
from carbonloom.jobs.transform import load_silver, merge_rows, parse_batch
from carbonloom.operators.keys import aggregate, join_nullsafe, union_all
from carbonloom.plans.feeds import ESTIMATES, FACTORS, IS_VALID
from carbonloom.runtime import materialize, run_concurrently, scratch_scope
from carbonloom.settings import SOURCE_SYSTEM_CODE
from carbonloom.sources.replies import (
    ESTIMATE,
    get_first_usable_responses,
    summarise_calls,
)
from carbonloom.warehouse import tables
from carbonloom.warehouse.arrivals import PendingLoads
from carbonloom.warehouse.catalog import Warehouse
from carbonloom.warehouse.spans import RunRange, create_run_range_tables


def land_responses(warehouse: Warehouse, calls: DataFrame) -> DataStreamWriter:
    """Land each chunk's first usable response in bronze and record failed calls separately."""
    bronze_table = tables.BRONZE_ESTIMATES
    answered_table = tables.ANSWERED_CHUNKS
    warehouse.create(bronze_table)
    create_run_range_tables(warehouse, answered_table, tables.FAILED_CALLS)
    chunk_keys = list(ESTIMATE.request)

    def write_failed_calls(
        batch: DataFrame, summaries: DataFrame, runs: RunRange
    ) -> None:
        failed_ids = summaries.filter("failure IS NOT NULL").select("call_id")
        failed_calls = join_nullsafe(batch, failed_ids, ["call_id"], "left_semi")
        runs.insert_absent(
            tables.FAILED_CALLS, failed_calls.dropDuplicates(["call_id"])
        )

    def write_bronze(batch: DataFrame, summaries: DataFrame, runs: RunRange) -> None:
        # Catch up on bronze loads whose chunks are not marked as answered. These exist only if the
        # job stopped between the two writes below, or if another job landed estimates.
        pending = PendingLoads(warehouse, bronze_table, warehouse.notes(answered_table))
        if pending.loads:
            landed_chunks = aggregate(
                pending.rows().filter("pos = 0"),
                chunk_keys,
                "min(origin_id) AS call_id",
            )
            RunRange(warehouse, landed_chunks).insert_absent(
                answered_table, landed_chunks
            )
        responses = get_first_usable_responses(
            summaries.filter("failure IS NULL"), ESTIMATE
        )
        new_responses = materialize(
            responses.join(runs.read(answered_table), chunk_keys, "left_anti")
        )
        land_estimates(warehouse, batch, new_responses)
        runs.append(answered_table, new_responses)
        warehouse.keep_notes(
            answered_table, PendingLoads(warehouse, bronze_table, {}).bookmark
        )

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            summaries = materialize(summarise_calls(batch))
            runs = RunRange(warehouse, summaries)
            steps = (
                partial(step, batch, summaries, runs)
                for step in (write_failed_calls, write_bronze)
            )
            run_concurrently(warehouse.spark, *steps)

    return calls.writeStream.foreachBatch(process_batch)


def maintain_silver_factors(
    warehouse: Warehouse, factors: DataFrame, countries: DataFrame
) -> DataStreamWriter:
    """Incrementally update the silver factors, region lookup and quarantine tables."""
    warehouse.create(tables.SILVER[FACTORS], tables.REGIONS)
    return factors.writeStream.foreachBatch(
        lambda batch, _batch_id: load_silver(warehouse, {FACTORS: batch}, countries)
    )


def route_estimates(warehouse: Warehouse, estimates: DataFrame) -> DataStreamWriter:
    """Route each estimate to exactly one table: silver, the duplicate log or quarantine."""
    silver_table = tables.SILVER[ESTIMATES]
    duplicates_table = tables.DUPLICATE_ESTIMATES
    warehouse.create(silver_table, duplicates_table, tables.QUARANTINE[ESTIMATES])

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        with parse_batch(warehouse.spark, batch, ESTIMATES) as parsed:
            merge_rows(warehouse, ESTIMATES, parsed)
            # Older files contain only lower IDs, so scans can skip them using min/max statistics.
            is_recent = col("bronze_id") >= parsed.agg(F.min("bronze_id")).first()[0]
            routed_keys = union_all(
                warehouse.read(table).filter(is_recent).select(*duplicates_table.key)
                for table in (silver_table, duplicates_table)
            )
            duplicates = parsed.filter(IS_VALID).join(
                routed_keys, list(duplicates_table.key), "left_anti"
            )
            warehouse.append(duplicates_table, duplicates)

    return estimates.writeStream.foreachBatch(process_batch)


def maintain_star_schema(
    warehouse: Warehouse,
    factors: DataFrame,
    estimates: DataFrame,
    countries: DataFrame,
    source_code: str = SOURCE_SYSTEM_CODE,
) -> DataStreamWriter:
    """Incrementally update the silver and gold layers from both feeds.

    The two streams run as one query so that each table has a single writer. An estimate is staged
    in a table until its factor, region and year have arrived.
    """
    warehouse.setup("silver", "gold")
    streams = {FACTORS: factors, ESTIMATES: estimates}
    combined_stream = union_all(
        stream.selectExpr(
            f"'{feed.name}' AS feed", "bronze_id", "raw_data", "fetched_at"
        )
        for feed, stream in streams.items()
    )

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        batches_by_feed = {
            feed: batch.filter(f"feed = '{feed.name}'") for feed in streams
        }
        load_silver(warehouse, batches_by_feed, countries)
        load_dimensions(warehouse, source_code)
        load_facts(warehouse, source_code)

    return combined_stream.writeStream.foreachBatch(process_batch)


def maintain_charts(
    warehouse: Warehouse, estimates: DataFrame, source_code: str = SOURCE_SYSTEM_CODE
) -> DataStreamWriter:
    """Refresh the materialized charts each micro-batch, using existing factors and dimensions."""
    warehouse.setup("silver", "gold")

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        load_silver(warehouse, {ESTIMATES: batch})
        load_facts(warehouse, source_code)
        refresh_charts(warehouse)

    return estimates.writeStream.foreachBatch(process_batch)
