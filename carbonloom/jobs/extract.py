"""Extraction job: search every sector, land the factors, then estimate the energy factors."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from carbonloom.jobs.landing import land_estimates, land_pages
from carbonloom.operators.keys import aggregate, join_nullsafe
from carbonloom.plans.requests import LACKS_ACTIVITY, chunk_requests
from carbonloom.runtime import materialize
from carbonloom.settings import DEFAULT_OPTIONS, ExtractOptions
from carbonloom.sources.paging import PAGE_KEYS, PagedSearch
from carbonloom.sources.replies import SEARCH, join_chunk_responses, join_selected_calls
from carbonloom.sources.service import Service
from carbonloom.warehouse import tables
from carbonloom.warehouse.catalog import Warehouse
from carbonloom.warehouse.revisions import VersionedTable

log = logging.getLogger(__name__)

# Columns describing the first required call in a failed run that got no usable response.
FAILED_CALL_COLUMNS = ["feed", "sector", "call_no", "tries", "http_status", "cause"]

_MAX_REPORTED_FAILURES = 20


class ExtractionFailed(Exception):
    """Raised when some runs did not complete. Any data that could be landed is already stored."""


def store_chunks(
    warehouse: Warehouse, factors: DataFrame, options: ExtractOptions
) -> DataFrame:
    """Store the request chunks for each ``run_id``'s energy ``factors``, in ``bronze_id`` order."""
    table = tables.REQUEST_CHUNKS
    warehouse.create(table)
    chunks = chunk_requests(factors, ["bronze_id"], ["run_id"], options)
    return warehouse.read(table, warehouse.append(table, chunks))


def extract_estimates(
    warehouse: Warehouse,
    service: Service,
    factors: DataFrame,
    options: ExtractOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Request estimates for the energy ``factors`` of each run, and land the responses.

    Requests are stored before they are sent. A run's estimates are landed only if all its chunks
    succeed. Returns ``requests``, ``estimates_landed`` and the first ``failed_chunk`` per run.
    """
    chunks = store_chunks(warehouse, factors, options)
    calls = service.estimate(chunks)
    responses = materialize(join_chunk_responses(chunks.drop("request_body"), calls))
    failed_run_ids = responses.filter("call_id IS NULL").select("run_id").distinct()
    complete_run_responses = join_nullsafe(
        responses, failed_run_ids, ["run_id"], "left_anti"
    )
    landed_estimates = land_estimates(warehouse, calls, complete_run_responses)
    failed_chunk_expr = (
        "struct(chunk_no AS call_no, coalesce(tries, 0) AS tries, last_status)"
    )
    return aggregate(
        responses,
        ["run_id"],
        "sum(request_count) AS requests",
        f"min({failed_chunk_expr}) FILTER (WHERE call_id IS NULL) AS failed_chunk",
    ).join(
        aggregate(landed_estimates, ["run_id"], "count(*) AS estimates_landed"),
        "run_id",
        "left",
    )


def record_runs(warehouse: Warehouse, runs: DataFrame) -> DataFrame:
    """Store and log the outcome of ``runs``. Counts default to 0 for stages a run did not reach."""
    table = tables.EXTRACTION_RUNS
    warehouse.create(table)
    if "failed_page" not in runs.columns:
        failed_page_schema = (
            "struct<sector: string, call_no: int, tries: bigint, last_status: int>"
        )
        runs = runs.withColumn("failed_page", lit(None).cast(failed_page_schema))
    outcome_exprs = {
        "status": """nvl2(failed_page, 'search_failed',
            nvl2(failed_chunk, 'estimates_failed', 'complete'))""",
        "feed": "nvl2(failed_page, 'search', nvl2(failed_chunk, 'estimate', NULL))",
        "sector": "failed_page.sector",
        "call_no": "coalesce(failed_page.call_no, failed_chunk.call_no)",
        "tries": "coalesce(failed_page.tries, failed_chunk.tries)",
        "http_status": "coalesce(failed_page.last_status, failed_chunk.last_status)",
    }
    cause_expr = """CASE
        WHEN feed IS NULL THEN NULL
        WHEN tries = 0 THEN 'no_call'
        WHEN http_status IS NULL THEN 'timeout'
        WHEN http_status <> 200 THEN 'http_error'
        ELSE 'bad_body'
    END AS cause"""
    count_exprs = {
        name: f"coalesce({name}, 0)" if name in runs.columns else "0"
        for name in table.types
        if name not in ("status", *FAILED_CALL_COLUMNS)
    }
    outcomes = runs.selectExpr(
        *(f"{sql} AS {name}" for name, sql in (count_exprs | outcome_exprs).items())
    )
    recorded_runs = warehouse.read(
        table, warehouse.append(table, outcomes.selectExpr("*", cause_expr))
    )
    _log_run_outcomes(recorded_runs)
    return recorded_runs


def _log_run_outcomes(runs: DataFrame) -> None:
    agg_exprs = ("count(*)", "sum(missing_activity_ids)", "count_if(capped_scans > 0)")
    for status, run_count, missing_id_count, capped_run_count in aggregate(
        runs, ["status"], *agg_exprs
    ).collect():
        level = logging.INFO if status == "complete" else logging.WARNING
        log.log(level, "%d runs %s", run_count, status)
        if missing_id_count:
            log.warning(
                "%d energy factors of %s runs have no activity id",
                missing_id_count,
                status,
            )
        if capped_run_count:
            log.warning(
                "%d %s runs reached the record cap and may lack records",
                capped_run_count,
                status,
            )


def require_success(runs: DataFrame) -> None:
    """Raise ``ExtractionFailed`` with details of the failed calls if any run is incomplete."""
    failed_runs = runs.filter("status <> 'complete'").select(
        "run_id", *FAILED_CALL_COLUMNS
    )
    if failed_count := failed_runs.count():
        failure_details = (
            " ".join(
                f"{name}={value}"
                for name, value in run.asDict().items()
                if value is not None
            )
            for run in failed_runs.orderBy("run_id").take(_MAX_REPORTED_FAILURES)
        )
        table_name = tables.EXTRACTION_RUNS.label
        raise ExtractionFailed(
            "\n".join(
                [
                    f"{failed_count} runs failed; all are in {table_name}",
                    *failure_details,
                ]
            )
        )


def _finish_runs(
    warehouse: Warehouse,
    service: Service,
    runs: DataFrame,
    factors: DataFrame,
    options: ExtractOptions,
) -> DataFrame:
    """Fetch estimates for the ``factors`` landed by ``runs``, and record each run's outcome."""
    factor_counts = aggregate(
        factors,
        ["run_id"],
        "count(*) AS factors_landed",
        "count(DISTINCT factor_id) AS distinct_factors",
        f"count_if({LACKS_ACTIVITY}) AS missing_activity_ids",
    )
    estimate_stats = extract_estimates(warehouse, service, factors, options)
    outcomes = runs.join(factor_counts, "run_id", "left").join(
        estimate_stats, "run_id", "left"
    )
    return record_runs(warehouse, outcomes)


def run_extract(
    warehouse: Warehouse,
    service: Service,
    sectors: DataFrame,
    options: ExtractOptions = DEFAULT_OPTIONS,
    resumable: bool = False,
) -> DataFrame:
    """Run the full extraction, and return each run's status, landed row counts and failed call.

    The status is ``complete``, ``estimates_failed`` (factors are kept) or ``search_failed``
    (nothing is landed). A failed run does not block the others. If ``resumable`` is set, its
    fetched pages are checkpointed for ``resume_extract``. The result is also stored in bronze.
    """
    search = PagedSearch(service.search(sectors, options), sectors, options)
    if resumable:
        _checkpoint_search_attempt(
            warehouse, search, search.runs().filter("failed_page IS NOT NULL")
        )
    factors = land_pages(warehouse, search.responses, search.sound_pages())
    return _finish_runs(warehouse, service, search.runs(), factors, options)


def _checkpoint_search_attempt(
    warehouse: Warehouse, search: PagedSearch, runs: DataFrame | None = None
) -> None:
    """Checkpoint a search's fetched pages and scan progress, optionally limited to ``runs``.

    An attempt is committed once its progress is stored. If it fails before then, the retry reuses
    the same attempt number.
    """
    table = tables.STORED_PAGES
    progress = VersionedTable(warehouse, tables.SCAN_PROGRESS)
    warehouse.create(table)
    attempt = progress.revision + 1
    fetched_pages, scans = (
        search.pages().select(*PAGE_KEYS, "response_id", "copies", "records"),
        search.scans(),
    )
    if runs is not None:
        fetched_pages, scans = (
            df.join(runs, "run_id", "left_semi") for df in (fetched_pages, scans)
        )
    uncommitted_partitions = [
        part for part in warehouse.partitions(table) if int(part["attempt"]) == attempt
    ]
    warehouse.forget_partitions(table, uncommitted_partitions)
    pages = join_selected_calls(search.responses, fetched_pages, SEARCH)
    warehouse.append(table, pages.withColumn("attempt", lit(attempt)))
    progress.upsert(scans)


def resume_search(
    warehouse: Warehouse,
    service: Service,
    sectors: DataFrame,
    options: ExtractOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Make one attempt at the scans that the checkpoint does not mark as finished.

    Fetched pages are stored in full and never refetched. Returns the scans that are still
    unfinished.
    """
    _attempt_search(warehouse, service, sectors, options)
    progress = VersionedTable(warehouse, tables.SCAN_PROGRESS)
    unfinished_scans = progress.read().filter("stop_reason = 'failed'")
    if unfinished_count := unfinished_scans.count():
        log.warning(
            "%d scans are unfinished after attempt %d",
            unfinished_count,
            progress.revision,
        )
    return unfinished_scans


def _attempt_search(
    warehouse: Warehouse, service: Service, sectors: DataFrame, options: ExtractOptions
) -> PagedSearch:
    progress = VersionedTable(warehouse, tables.SCAN_PROGRESS)
    checkpoint = progress.read() if progress.revision else None
    search = PagedSearch(
        service.search(sectors, options, checkpoint), sectors, options, checkpoint
    )
    _checkpoint_search_attempt(warehouse, search)
    return search


def resume_extract(
    warehouse: Warehouse,
    service: Service,
    run_id: int,
    sectors: DataFrame,
    options: ExtractOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Resume a failed run using a ``service`` configured for it, and return its new outcome.

    Stored pages are not refetched, and landed factors are not written again. A complete run is
    left unchanged.
    """
    run_filter = col("run_id") == run_id
    warehouse.create(tables.EXTRACTION_RUNS, tables.BRONZE_FACTORS)
    run_history = warehouse.read(tables.EXTRACTION_RUNS).filter(run_filter)
    if not (completed_run := run_history.filter("status = 'complete'")).isEmpty():
        return completed_run
    if not (
        landed_factors := warehouse.read(tables.BRONZE_FACTORS).filter(run_filter)
    ).isEmpty():
        run = run_history.selectExpr(
            f"{run_id:d}L AS run_id", "max(capped_scans) AS capped_scans"
        )
        return _finish_runs(warehouse, service, run, landed_factors, options)
    if run_history.isEmpty():
        raise ExtractionFailed(f"there is no run {run_id} to resume")

    search = _attempt_search(warehouse, service, sectors, options)
    progress = VersionedTable(warehouse, tables.SCAN_PROGRESS).read().filter(run_filter)
    if unfinished_count := progress.filter("stop_reason = 'failed'").count():
        raise ExtractionFailed(
            f"run {run_id} still has {unfinished_count} unfinished scans"
        )
    pages = (
        warehouse.read(tables.STORED_PAGES)
        .filter(run_filter)
        .select(*search.responses.columns)
    )
    full_search = PagedSearch(pages, sectors, options)
    factors = land_pages(warehouse, pages, full_search.sound_pages())
    return _finish_runs(warehouse, service, full_search.runs(), factors, options)
