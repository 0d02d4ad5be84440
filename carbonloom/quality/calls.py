"""Health metrics for the API calls made during extraction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from carbonloom.operators.documents import parse_json_fields
from carbonloom.operators.keys import aggregate
from carbonloom.sources.replies import Endpoint


def _count_rate_limit_violations(calls: DataFrame, pause: float) -> DataFrame:
    """Count the calls in each run made less than ``pause`` seconds after the previous call.

    Calls are grouped into time buckets of ``pause`` seconds. Every call after the first in a bucket
    is a violation, and the first depends only on the previous bucket, which avoids sorting a run.
    """
    pause_micros = round(pause * 1_000_000)
    call_times = calls.selectExpr("run_id", "unix_micros(fetched_at) AS at")
    buckets = aggregate(
        call_times.selectExpr("*", f"at - pmod(at, {pause_micros}) AS slot"),
        ["run_id", "slot"],
        "count(*) AS calls",
        "min(at) AS opens",
        "max(at) AS closes",
    )
    adjacent_buckets = buckets.selectExpr(
        "run_id",
        f"stack(2, slot, calls, opens, NULL, slot + {pause_micros}, NULL, NULL, closes)"
        " AS (slot, calls, opens, previous)",
    )
    bucket_violations = aggregate(
        adjacent_buckets,
        ["run_id", "slot"],
        f"max(calls) - if(max(opens) - max(previous) < {pause_micros}, 0, 1) AS hasty",
    )
    return aggregate(bucket_violations, ["run_id"], "sum(hasty) AS hasty_calls")


def summarise_call_health(
    responses: DataFrame,
    endpoint: Endpoint,
    pause: float,
    extra_request_keys: Sequence[str] = (),
) -> DataFrame:
    """Count total, failed, throttled and duplicate calls and rate limit violations per run.

    ``extra_request_keys`` are columns that identify a request in addition to the endpoint's own.
    """
    request_keys = [*endpoint.request, *extra_request_keys]
    calls = responses.select(
        endpoint.call_id, *request_keys, "http_status", "fetched_at"
    ).distinct()
    counts = aggregate(
        calls,
        ["run_id"],
        "count(*) AS calls",
        "count_if(http_status = 429) AS throttled_calls",
        f"count(*) - count(DISTINCT {', '.join(request_keys)}) AS repeat_calls",
        "min(fetched_at) AS first_call",
        "max(fetched_at) AS last_call",
    )
    is_failed = "NOT (http_status <=> 200 AND is_object)"
    failures = aggregate(
        parse_json_fields(responses, "body", []),
        ["run_id"],
        f"count(DISTINCT if({is_failed}, {endpoint.call_id}, NULL)) AS failed_calls",
    )
    return (
        counts.join(failures, "run_id")
        .join(_count_rate_limit_violations(calls, pause), "run_id")
        .selectExpr(
            f"'{endpoint.name}' AS feed",
            "run_id",
            "calls",
            "failed_calls",
            "throttled_calls",
            "repeat_calls",
            "hasty_calls",
            "first_call",
            "last_call",
        )
    )
