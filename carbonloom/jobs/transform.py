"""Transform stage: load bronze documents into silver and quarantine invalid ones."""

from collections.abc import Mapping
from contextlib import AbstractContextManager
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from carbonloom.plans.feeds import FACTORS, FEEDS, IS_VALID, Feed, parse_documents
from carbonloom.plans.silver import (
    first_valid,
    map_regions_to_countries,
    extract_region_codes,
)
from carbonloom.runtime import ZSTD_WRITE_OPTIONS, run_concurrently, staged
from carbonloom.warehouse.arrivals import PendingLoads
from carbonloom.warehouse.catalog import Warehouse, build_audit_columns
from carbonloom.warehouse.tables import BRONZE, QUARANTINE, REGIONS, SILVER


def parse_batch(
    spark: SparkSession, documents: DataFrame, feed: Feed
) -> AbstractContextManager[DataFrame]:
    """Parse and stage a batch once for all target tables. Only invalid rows retain ``raw_data``."""
    rows = parse_documents(documents, feed).selectExpr(
        "bronze_id",
        "fetched_at",
        "status",
        "bad_fields",
        *feed.columns,
        f"if({IS_VALID}, NULL, raw_data) AS raw_data",
    )
    return staged(spark, rows, **ZSTD_WRITE_OPTIONS)


def quarantine(warehouse: Warehouse, feed: Feed, rows: DataFrame) -> None:
    """Quarantine invalid ``rows`` with their rejection reason, skipping any already quarantined."""
    warehouse.create(QUARANTINE[feed])
    rejected_df = rows.filter(f"NOT {IS_VALID}").selectExpr(
        "*", "status AS reason", "xxhash64(raw_data, fetched_at) AS checksum"
    )
    warehouse.insert_absent(QUARANTINE[feed], rejected_df)


def merge_regions(
    warehouse: Warehouse, factor_rows: DataFrame, countries: DataFrame
) -> None:
    """Insert new region codes and their country names into silver."""
    warehouse.create(REGIONS)
    warehouse.insert_absent(
        REGIONS, map_regions_to_countries(extract_region_codes(factor_rows), countries)
    )


def _insert_new_valid_rows(
    warehouse: Warehouse, feed: Feed, rows: DataFrame, at: datetime | None
) -> None:
    """Insert the first valid row for each new ID.

    A key-only anti join detects batches with no new IDs, which avoids shuffling their full rows.
    """
    table = SILVER[feed]
    if warehouse.loads(table):
        keys_df = rows.filter(IS_VALID).select(*table.key).distinct()
        if keys_df.join(
            warehouse.read_by_key(table), list(table.key), "left_anti"
        ).isEmpty():
            return
    warehouse.make_room(table, rows)
    warehouse.insert_absent(
        table, first_valid(rows).withColumns(build_audit_columns(at))
    )


def merge_rows(
    warehouse: Warehouse,
    feed: Feed,
    rows: DataFrame,
    countries: DataFrame | None = None,
    at: datetime | None = None,
) -> None:
    """Insert the first valid row for each new ID into silver, and quarantine invalid rows.

    For the factors feed, also insert new regions if ``countries`` is given.
    """
    warehouse.create(SILVER[feed])
    tasks = [
        partial(_insert_new_valid_rows, warehouse, feed, rows, at),
        partial(quarantine, warehouse, feed, rows),
    ]
    if feed == FACTORS and countries is not None:
        tasks.insert(0, partial(merge_regions, warehouse, rows, countries))
    run_concurrently(warehouse.spark, *tasks)


def load_silver(
    warehouse: Warehouse,
    batch: Mapping[Feed, DataFrame],
    countries: DataFrame | None = None,
    at: datetime | None = None,
) -> None:
    """Merge a batch of bronze documents into silver, using ``at`` as the audit timestamp."""
    at = at or datetime.now(UTC)
    warehouse.create(*(SILVER[feed] for feed in batch))

    def load_feed(feed: Feed) -> None:
        with parse_batch(warehouse.spark, batch[feed], feed) as rows:
            merge_rows(warehouse, feed, rows, countries, at)

    run_concurrently(warehouse.spark, *(partial(load_feed, feed) for feed in batch))


def run_transform(
    warehouse: Warehouse, countries: DataFrame, at: datetime | None = None
) -> None:
    """Incrementally load silver from the bronze tables.

    Only unprocessed loads are read. Bookmarks are committed last, so if a run is interrupted at
    any point, the next run completes the work.
    """
    warehouse.setup("bronze", "silver")
    pending_by_feed = {
        feed: PendingLoads(warehouse, BRONZE[feed], warehouse.notes(SILVER[feed]))
        for feed in FEEDS
    }
    batch = {
        feed: pending.rows()
        for feed, pending in pending_by_feed.items()
        if pending.loads
    }
    if batch:
        load_silver(warehouse, batch, countries, at)
    for feed in batch:
        warehouse.keep_notes(SILVER[feed], pending_by_feed[feed].bookmark)
