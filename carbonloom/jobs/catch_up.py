"""Backfill estimates for the silver energy factors that do not have one yet.

Requests are deduplicated before they are sent. Each response is attributed to the factor ID it
contains, regardless of which request produced it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from carbonloom.jobs.extract import extract_estimates, record_runs, store_chunks
from carbonloom.jobs.gold import run_gold
from carbonloom.jobs.landing import land_numbered_documents, with_extracted_fields
from carbonloom.jobs.transform import run_transform
from carbonloom.operators.documents import parse_json_fields
from carbonloom.operators.keys import aggregate, first_per_key, join_nullsafe
from carbonloom.plans.feeds import ESTIMATES, FACTORS
from carbonloom.plans.requests import (
    REQUEST_KEYS,
    assign_chunks,
    deduplicate_requests,
    find_unestimated_factors,
)
from carbonloom.runtime import materialize
from carbonloom.settings import DEFAULT_OPTIONS, SOURCE_SYSTEM_CODE, ExtractOptions
from carbonloom.sources.service import LiveService
from carbonloom.warehouse.catalog import Warehouse
from carbonloom.warehouse.tables import FACT, SILVER


def _get_pending_factors(warehouse: Warehouse) -> DataFrame:
    pending_factors = find_unestimated_factors(
        warehouse.read(SILVER[ESTIMATES]), warehouse.read(SILVER[FACTORS])
    )
    return pending_factors.select("factor_id", "bronze_id", *REQUEST_KEYS)


def _requests_to_factors(requests: DataFrame, run_id: int | None) -> DataFrame:
    """Convert deduplicated requests to the factor schema that the extraction job expects."""
    factors = requests.selectExpr(*REQUEST_KEYS, "first_bronze_id AS bronze_id")
    return factors.withColumns(
        {"unit_type": lit("Energy"), "run_id": lit(run_id).cast("long")}
    )


def run_catch_up(
    warehouse: Warehouse,
    service: LiveService,
    options: ExtractOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Fetch and land missing estimates from the live service in one run, and return its outcome."""
    requests = _requests_to_factors(
        deduplicate_requests(_get_pending_factors(warehouse)), service.run_id
    )
    return record_runs(
        warehouse, extract_estimates(warehouse, service, requests, options)
    )


def get_first_usable_responses(
    responses: DataFrame, options: ExtractOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the earliest usable saved response for each individual request matching ``options``."""
    matching_responses = responses.filter(
        (col("data_version") == options.data_version)
        & (col("energy") == options.energy)
        & (col("energy_unit") == options.energy_unit)
        & (col("http_status") == 200)
    )
    usable_responses = parse_json_fields(
        matching_responses, "body", ESTIMATES.pick("factor_id")
    ).filter("is_object")
    return first_per_key(usable_responses, REQUEST_KEYS, ["reply_id"]).selectExpr(
        *REQUEST_KEYS,
        "reply_id",
        "factor_id AS answered_factor_id",
        "body",
        "fetched_at",
    )


def catch_up_from_responses(
    warehouse: Warehouse,
    responses: DataFrame,
    countries: DataFrame,
    options: ExtractOptions = DEFAULT_OPTIONS,
    source_code: str = SOURCE_SYSTEM_CODE,
) -> DataFrame:
    """Backfill missing estimates from saved ``responses``, then update silver and gold.

    Returns every request with its response, if any, and the number of its pending factors that now
    have an estimate (``gained_estimates``) or a fact (``gained_facts``). A request without a
    response does not block the others.
    """
    pending_factors = materialize(_get_pending_factors(warehouse))
    backlog = assign_chunks(
        deduplicate_requests(pending_factors),
        ["first_bronze_id"],
        [],
        options.chunk_size,
    )
    store_chunks(warehouse, _requests_to_factors(backlog, None), options)
    usable_responses = get_first_usable_responses(responses, options)
    request_results = materialize(
        join_nullsafe(backlog, usable_responses, REQUEST_KEYS, "left")
    )
    documents = request_results.filter("reply_id IS NOT NULL").selectExpr(
        "row_no", "body AS raw_data", "fetched_at", "reply_id AS origin_id"
    )
    land_numbered_documents(
        warehouse,
        ESTIMATES,
        with_extracted_fields(documents, ESTIMATES),
        request_results.count(),
    )
    run_transform(warehouse, countries)
    run_gold(warehouse, source_code)

    for record_type, table in {"estimate": SILVER[ESTIMATES], "fact": FACT}.items():
        existing_keys = warehouse.read(table).selectExpr(
            "factor_id", f"true AS has_{record_type}"
        )
        pending_factors = pending_factors.join(existing_keys, "factor_id", "left")
    count_exprs = (
        "count(has_estimate) AS gained_estimates",
        "count(has_fact) AS gained_facts",
    )
    output_columns = [
        *REQUEST_KEYS,
        "chunk_no",
        "waiting_factors",
        "reply_id",
        "answered_factor_id",
    ]
    backfill_counts = aggregate(pending_factors, REQUEST_KEYS, *count_exprs)
    return join_nullsafe(
        request_results.select(*output_columns), backfill_counts, REQUEST_KEYS
    )
