"""Streaming monitors for an extraction in progress.

Documents can arrive months late and must still be counted, so the windows have no watermark. State
is only a few counters per window, so it grows with the time range rather than the data volume.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import window
from pyspark.sql.streaming import DataStreamWriter

from carbonloom.operators.keys import aggregate, join_nullsafe
from carbonloom.plans.feeds import ESTIMATES, parse_documents
from carbonloom.runtime import scratch_scope
from carbonloom.settings import DEFAULT_OPTIONS, ExtractOptions
from carbonloom.sources.paging import (
    SCAN_KEYS,
    filter_by_version_and_access,
    summarise_scans,
    evaluate_pagination,
)
from carbonloom.sources.replies import summarise_calls
from carbonloom.warehouse import tables
from carbonloom.warehouse.catalog import Warehouse
from carbonloom.warehouse.revisions import VersionedTable
from carbonloom.warehouse.spans import RunRange, create_run_range_tables

# The state is small, so a few partitions suffice. Partial aggregation runs before the shuffle, at
# full read parallelism.
STATE_PARTITIONS = 4


def monitor_rejects(
    warehouse: Warehouse, estimates: DataFrame, window_minutes: int = 10
) -> DataStreamWriter:
    """Track total and rejected estimate counts per tumbling window of fetch time."""
    table = VersionedTable(warehouse, tables.INGEST_WINDOWS)
    windows = aggregate(
        parse_documents(estimates, ESTIMATES),
        [window("fetched_at", f"{window_minutes:d} minutes")],
        "count(*) AS records",
        "count_if(status = 'malformed_json') AS malformed",
        "count_if(status = 'null_id') AS null_ids",
        "count_if(status = 'bad_cast') AS bad_casts",
    ).selectExpr(
        "*",
        "window.start AS window_start",
        "(malformed + null_ids + bad_casts) / records AS reject_rate",
    )
    writer = windows.writeStream.outputMode("update")
    return writer.foreachBatch(lambda updates, _batch_id: table.upsert(updates))


def _merge_periods_into_sessions(windows: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each sector's windows into sessions where fetches are at most ``gap_minutes`` apart."""
    over_clause = "OVER (PARTITION BY sector ORDER BY first_fetched)"
    is_same_session = f"first_fetched <= lag(last_fetched) {over_clause} + INTERVAL {gap_minutes:d} MINUTES"
    sessionized = windows.selectExpr(
        "*", f"if({is_same_session}, 0, 1) AS opens"
    ).selectExpr("*", f"sum(opens) {over_clause} AS session_no")
    return aggregate(
        sessionized,
        ["sector", "session_no"],
        "min(first_fetched) AS first_fetched",
        "max(last_fetched) AS last_fetched",
        "sum(records) AS records",
        "min(lowest_bronze_id) AS lowest_bronze_id",
        "max(highest_bronze_id) AS highest_bronze_id",
    )


def monitor_sessions(
    warehouse: Warehouse, factors: DataFrame, gap_minutes: int = 30
) -> DataStreamWriter:
    """Track each sector's extraction sessions, split by inactivity longer than ``gap_minutes``.

    Rows are pre-aggregated into tumbling windows as long as the gap, so no window spans two
    sessions. Unlike a session window, this reduces a skewed sector's rows before the shuffle.
    """
    table = VersionedTable(warehouse, tables.LOAD_SESSIONS)
    windows = aggregate(
        factors,
        ["sector", window("fetched_at", f"{gap_minutes:d} minutes")],
        "min(fetched_at) AS first_fetched",
        "max(fetched_at) AS last_fetched",
        "count(*) AS records",
        "min(bronze_id) AS lowest_bronze_id",
        "max(bronze_id) AS highest_bronze_id",
    )
    return windows.writeStream.outputMode("complete").foreachBatch(
        lambda all_windows, _batch_id: table.replace(
            _merge_periods_into_sessions(all_windows, gap_minutes)
        )
    )


def monitor_scans(
    warehouse: Warehouse,
    responses: DataFrame,
    sectors: DataFrame,
    options: ExtractOptions = DEFAULT_OPTIONS,
) -> DataStreamWriter:
    """Track whether each scan is complete and, if not, which page it is waiting for.

    A summary of every call is stored, and the scans affected by a micro-batch are recomputed from
    those summaries. The result is therefore independent of the arrival order of pages and retries.
    """
    create_run_range_tables(warehouse, tables.SEARCH_CALLS)
    table = VersionedTable(warehouse, tables.SCAN_STATUS)

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        summaries = summarise_calls(batch, options).dropDuplicates(["response_id"])
        runs = RunRange(warehouse, batch)
        runs.insert_absent(tables.SEARCH_CALLS, summaries)
        stored = runs.read(tables.SEARCH_CALLS)
        calls = join_nullsafe(
            stored, batch.select(*SCAN_KEYS).distinct(), SCAN_KEYS, "left_semi"
        )
        with scratch_scope(warehouse.spark):
            scans = summarise_scans(
                evaluate_pagination(calls, sectors, options.record_cap)
            )
            status = scans.selectExpr(
                "*",
                "stop_reason <> 'failed' AS complete",
                "if(stop_reason = 'failed', pages_read + 1, NULL) AS waiting_for",
            )
            table.upsert(status)

    return filter_by_version_and_access(responses, options).writeStream.foreachBatch(
        process_batch
    )
