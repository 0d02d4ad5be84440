"""Extraction metrics per search page and per estimate chunk."""

from pyspark.sql import DataFrame

from carbonloom.operators.documents import parse_json_fields
from carbonloom.operators.keys import aggregate
from carbonloom.operators.ordering import running_totals
from carbonloom.plans.feeds import ESTIMATES, FACTORS
from carbonloom.sources.paging import PAGE_KEYS, SCAN_KEYS, PagedSearch
from carbonloom.sources.replies import (
    ESTIMATE,
    join_chunk_responses,
    explode_response_documents,
)

CHUNK_KEYS = list(ESTIMATE.request)


def number_scan_records(search: PagedSearch) -> DataFrame:
    """Return the ``factor_id`` of every record read, with its ``record_no`` within the scan."""
    records = parse_json_fields(
        search.records(search.pages()), "raw_data", FACTORS.pick("factor_id")
    )
    return records.selectExpr(
        *PAGE_KEYS, "pos", "total_so_far - records + pos + 1 AS record_no", "factor_id"
    )


def summarise_page_progress(search: PagedSearch) -> DataFrame:
    """Return the fetched, cumulative, new-id and remaining record counts for each page read."""
    factor_ids = number_scan_records(search).filter("factor_id IS NOT NULL")
    first_seen_pages = aggregate(
        factor_ids, [*SCAN_KEYS, "factor_id"], "min(page) AS page"
    )
    new_id_counts = aggregate(first_seen_pages, PAGE_KEYS, "count(*) AS new_ids")
    remaining_expr = "greatest(total_results, total_so_far) - total_so_far"
    return (
        search.pages()
        .join(new_id_counts, PAGE_KEYS, "left")
        .selectExpr(
            *PAGE_KEYS,
            "records AS fetched",
            "total_so_far",
            "coalesce(new_ids, 0) AS new_ids",
            f"if(total_results IS NULL, NULL, {remaining_expr}) AS remaining",
        )
    )


def summarise_chunk_outcomes(chunks: DataFrame, calls: DataFrame) -> DataFrame:
    """Count the results, rejected requests and unanswered requests in each request chunk.

    A response may omit results, so requests are matched by activity id rather than by position.
    """
    requested = chunks.selectExpr(
        *CHUNK_KEYS, "request_count", "requests.activity_id AS asked"
    )
    responses = running_totals(
        join_chunk_responses(requested, calls).fillna(0, "records"),
        {"total": "records"},
        ["chunk_no"],
        ["run_id"],
    )
    documents = explode_response_documents(
        calls, responses.select(*CHUNK_KEYS, "call_id", "copies"), ESTIMATE
    )
    results = aggregate(
        parse_json_fields(
            documents, "raw_data", ESTIMATES.pick("factor_id", "activity_id")
        ),
        CHUNK_KEYS,
        "count_if(factor_id IS NULL) AS refusals",
        "collect_set(activity_id) AS returned",
    )
    unanswered_expr = (
        "size(filter(asked, id -> array_contains(returned, id) IS NOT TRUE))"
    )
    return responses.join(results, CHUNK_KEYS, "left").selectExpr(
        "run_id",
        "int(chunk_no) AS chunk_no",
        "request_count",
        "call_id",
        "records AS result_count",
        "coalesce(refusals, 0) AS refusals",
        f"bigint({unanswered_expr}) AS unanswered",
        "total_so_far",
    )
