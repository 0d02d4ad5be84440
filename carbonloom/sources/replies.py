"""Select responses from an endpoint's saved API calls and extract their documents.

Response bodies are large, so selection runs on a narrow summary of each call. A body is shuffled
only if the selected calls are too many to broadcast, or if its call has duplicate rows.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from carbonloom.operators.documents import Field, explode_documents, parse_json_fields
from carbonloom.operators.keys import aggregate
from carbonloom.plans.feeds import ESTIMATES, FACTORS, Feed
from carbonloom.settings import DEFAULT_OPTIONS, ExtractOptions

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Endpoint:
    """An API endpoint, with its call ID column and request key columns."""

    name: str
    call_id: str
    request: tuple[str, ...]
    feed: Feed

    @property
    def table(self) -> str:
        """The name of the dataset table that stores this endpoint's calls."""
        return f"{self.name}_responses"


SEARCH = Endpoint("search", "response_id", ("run_id", "sector", "page"), FACTORS)
ESTIMATE = Endpoint("estimate", "call_id", ("run_id", "chunk_no"), ESTIMATES)


def summarise_calls(
    calls: DataFrame, options: ExtractOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Replace ``body`` with ``records``, ``total_results`` and ``failure`` (null if usable)."""
    envelope_fields = [
        Field("results", "array<string>"),
        Field("total_results", "bigint", options.total_field),
    ]
    failure_expr = """CASE
        WHEN http_status IS NULL THEN 'no_answer'
        WHEN http_status <> 200 THEN 'http_error'
        WHEN NOT is_object THEN 'unreadable_body'
    END"""
    return (
        parse_json_fields(calls, "body", envelope_fields, exact=False)
        .selectExpr(
            "*",
            "coalesce(array_size(results), 0L) AS records",
            f"{failure_expr} AS failure",
        )
        .drop("body", "results", "is_object")
    )


def report_failures(summaries: DataFrame, endpoint: Endpoint) -> dict[str, int]:
    """Count failed calls by failure type and log a warning if there are any."""
    failed = (
        summaries.filter("failure IS NOT NULL")
        .select("failure", endpoint.call_id)
        .distinct()
    )
    counts = dict(failed.groupBy("failure").count().collect())
    if counts:
        log.warning("unusable %s calls: %s", endpoint.name, counts)
    return counts


def get_first_usable_responses(summaries: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return the summary of the earliest usable call for each request, or nulls if all failed.

    ``copies`` is the number of times that call was saved. ``tries`` counts all calls made for the
    request, and ``last_status`` is the HTTP status of the latest one.
    """
    call_columns = [
        endpoint.call_id,
        "http_status",
        "failure",
        "records",
        "total_results",
    ]
    calls = aggregate(
        summaries, [*endpoint.request, *call_columns], "count(*) AS copies"
    )
    response_struct = f"struct({endpoint.call_id}, records, total_results, copies)"
    return aggregate(
        calls,
        endpoint.request,
        f"min(if(failure IS NULL, {response_struct}, NULL)) AS reply",
        "count(*) AS tries",
        f"max_by(http_status, {endpoint.call_id}) AS last_status",
    ).select(*endpoint.request, "reply.*", "tries", "last_status")


def join_selected_calls(
    calls: DataFrame, selected: DataFrame, endpoint: Endpoint
) -> DataFrame:
    """Join the ``selected`` responses to their full call rows, returning one row per call.

    Only the few selected calls with duplicate rows have their bodies shuffled for deduplication.
    """
    join_keys = [endpoint.call_id, *endpoint.request]
    joined = calls.filter("http_status = 200").join(selected, join_keys)
    return joined.filter("copies = 1").union(
        joined.filter("copies > 1").dropDuplicates(join_keys)
    )


def explode_response_documents(
    calls: DataFrame, selected: DataFrame, endpoint: Endpoint
) -> DataFrame:
    """Explode ``selected`` responses into one row per result, adding ``pos`` and ``raw_data``."""
    bodies = calls.select(
        endpoint.call_id, *endpoint.request, "http_status", "fetched_at", "body"
    )
    responses = join_selected_calls(bodies, selected, endpoint).drop("http_status")
    return explode_documents(responses, "body", "results")


def join_chunk_responses(chunks: DataFrame, calls: DataFrame) -> DataFrame:
    """Add ``call_id`` and ``records`` from each chunk's response, or nulls if none is usable."""
    responses = get_first_usable_responses(summarise_calls(calls), ESTIMATE).drop(
        "total_results"
    )
    return chunks.join(responses, list(ESTIMATE.request), "left")
