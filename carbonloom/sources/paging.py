"""Pagination of search results, evaluated for all scans at once.

A scan paginates through one sector in one run. It starts at page 1 and stops after the first page
that reaches the record cap (if set), reaches the reported total or is empty. A scan fails if a
required page has no usable response.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from carbonloom.operators.keys import aggregate, join_nullsafe
from carbonloom.operators.ordering import running_totals
from carbonloom.runtime import materialize
from carbonloom.settings import DEFAULT_OPTIONS, ExtractOptions
from carbonloom.sources.replies import (
    SEARCH,
    get_first_usable_responses,
    explode_response_documents,
    summarise_calls,
)

log = logging.getLogger(__name__)

SCAN_KEYS = ["run_id", "sector"]
PAGE_KEYS = [*SCAN_KEYS, "page"]
ORDER_IN_RUN = ["scan_order", "sector", "page"]
LANDING_ORDER = ["run_id", *ORDER_IN_RUN]


def filter_by_version_and_access(
    responses: DataFrame, options: ExtractOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Filter search calls to the configured data version and access type."""
    return responses.filter(
        (col("data_version") == options.data_version)
        & (col("access_type") == options.access_type)
    )


def with_progress(df: DataFrame, progress: DataFrame | None) -> DataFrame:
    """Drop the rows of finished scans; add ``pages_before`` and ``records_before`` to the rest."""
    if progress is None:
        return df.selectExpr("*", "0 AS pages_before", "0L AS records_before")
    prior_progress = progress.selectExpr(
        *SCAN_KEYS,
        "pages_read AS pages_before",
        "records AS records_before",
        "stop_reason <> 'failed' AS _finished",
    )
    return (
        join_nullsafe(df, prior_progress, SCAN_KEYS, "left")
        .filter("_finished IS NOT TRUE")
        .drop("_finished")
        .fillna(0, ["pages_before", "records_before"])
    )


def evaluate_pagination(
    summaries: DataFrame,
    sectors: DataFrame,
    record_cap: int | None = None,
    progress: DataFrame | None = None,
) -> DataFrame:
    """Return one row per requested page, with ``is_read`` flagging the pages its scan reads.

    Those pages have ``total_so_far``, and ``stop_reason`` if the scan ends there. If ``progress``
    is given, scans resume from their recorded position.
    """
    pages = with_progress(
        get_first_usable_responses(summaries, SEARCH).join(sectors, "sector"), progress
    )
    has_new_response = "response_id IS NOT NULL AND page > pages_before"
    increments = {
        "pages": f"int({has_new_response})",
        "records": f"if({has_new_response}, records, 0)",
    }
    stop_reason_expr = f"""CASE
        WHEN NOT no_gap THEN NULL
        WHEN total_so_far >= {record_cap or "NULL"} THEN 'cap'
        WHEN total_so_far >= coalesce(total_results, 0) THEN 'total'
        WHEN records = 0 THEN 'empty'
    END"""
    page_totals = (
        running_totals(pages, increments, ["page"], SCAN_KEYS)
        .selectExpr(
            *pages.columns,
            f"{has_new_response} AND page = pages_before + pages_so_far AS no_gap",
            "records_before + records_so_far AS total_so_far",
        )
        .selectExpr("*", f"{stop_reason_expr} AS stop_reason")
    )
    last_pages = aggregate(
        page_totals.filter("stop_reason IS NOT NULL"),
        SCAN_KEYS,
        "min(page) AS last_page",
    )
    return (
        join_nullsafe(page_totals, last_pages, SCAN_KEYS, "left")
        .selectExpr("*", "no_gap AND page <= coalesce(last_page, page) AS is_read")
        .drop("no_gap", "last_page")
    )


def summarise_scans(pages: DataFrame, *extra_aggs: str) -> DataFrame:
    """Compute ``pages_read``, ``records``, ``stop_reason`` and ``unread_pages`` for each scan."""
    return aggregate(
        pages,
        SCAN_KEYS,
        "max(if(is_read, page, pages_before)) AS pages_read",
        "max(if(is_read, total_so_far, records_before)) AS records",
        "coalesce(max(stop_reason) FILTER (WHERE is_read), 'failed') AS stop_reason",
        "int(count_if(response_id IS NOT NULL AND NOT is_read)) AS unread_pages",
        *extra_aggs,
    )


def find_active_scans(pages: DataFrame) -> DataFrame:
    """Return the progress of scans that read every requested page and met no stop condition."""
    scans = aggregate(
        pages,
        SCAN_KEYS,
        "every(is_read AND stop_reason IS NULL) AS goes_on",
        "max(page) AS pages_read",
        "max(total_so_far) AS records",
        "max_by(total_results, page) AS total_results",
    )
    return scans.filter("goes_on").selectExpr("*", "string(NULL) AS stop_reason")


def plan_next_pages(
    scans: DataFrame, options: ExtractOptions, growth_factor: int = 16
) -> DataFrame:
    """Plan the next pages for the scans from ``find_active_scans``, using their reported totals.

    A total may be heavily overstated, so each round plans up to at most ``growth_factor`` times the
    pages already read. The client skips a scan's remaining pages after the first empty one.
    """
    remaining_records = (
        f"least(total_results, {options.record_cap or 'NULL'}) - records"
    )
    required_pages = f"pages_read + ceil(({remaining_records}) / {options.page_size:d})"
    last_page = f"least({required_pages}, {growth_factor:d}L * pages_read)"
    return scans.selectExpr(
        *SCAN_KEYS, f"explode(sequence(pages_read + 1, int({last_page}))) AS page"
    )


class PagedSearch:
    """Exposes search responses as pages and records, for the given sectors and options."""

    def __init__(
        self,
        responses: DataFrame,
        sectors: DataFrame,
        options: ExtractOptions = DEFAULT_OPTIONS,
        progress: DataFrame | None = None,
    ) -> None:
        self.responses = filter_by_version_and_access(responses, options)
        summaries = summarise_calls(self.responses, options)
        self._walk = materialize(
            evaluate_pagination(summaries, sectors, options.record_cap, progress)
        )
        count_exprs = (
            "count_if(total_results IS NULL)",
            "count_if(stop_reason = 'cap')",
        )
        num_missing_total, num_capped = (
            self._walk.filter("is_read").selectExpr(*count_exprs).first()
        )
        if num_missing_total:
            log.warning(
                "%d scans ended on a page without %s",
                num_missing_total,
                options.total_field,
            )
        if num_capped:
            log.warning(
                "%d scans stopped at the cap of %d records",
                num_capped,
                options.record_cap,
            )

    def scans(self) -> DataFrame:
        """Return each scan's progress and stop reason."""
        return summarise_scans(self._walk).drop("unread_pages")

    def runs(self) -> DataFrame:
        """Return each run's ``capped_scans`` and its first failed scan's ``failed_page``, if any."""
        attempts_expr = "struct(page, tries, last_status)"
        scans = summarise_scans(
            self._walk,
            "max(scan_order) AS scan_order",
            f"min({attempts_expr}) FILTER (WHERE NOT is_read AND page > pages_before) AS unread",
        ).selectExpr("*", "if(unread.page = pages_read + 1, unread, NULL) AS needed")
        failed_page_expr = """struct(scan_order, sector, pages_read + 1 AS call_no,
            coalesce(needed.tries, 0) AS tries, needed.last_status AS last_status)"""
        return aggregate(
            scans,
            ["run_id"],
            "count_if(stop_reason = 'cap') AS capped_scans",
            f"min({failed_page_expr}) FILTER (WHERE stop_reason = 'failed') AS failed_page",
        )

    def pages(self) -> DataFrame:
        """Return the pages read, including those before a failure."""
        return self._walk.filter("is_read").select(
            *PAGE_KEYS,
            "scan_order",
            "response_id",
            "copies",
            "records",
            "total_so_far",
            "total_results",
        )

    def sound_pages(self) -> DataFrame:
        """Return the pages from runs with no failed scans."""
        failed_runs = self.scans().filter("stop_reason = 'failed'").select("run_id")
        return self.pages().join(failed_runs, "run_id", "left_anti")

    def records(self, pages: DataFrame) -> DataFrame:
        """Explode ``pages`` into one row per record, with ``pos`` and ``raw_data``."""
        return explode_response_documents(self.responses, pages, SEARCH)
