"""Build estimate requests for energy factors and split them into chunks for API calls."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, struct, to_json, transform

from carbonloom.operators.keys import aggregate
from carbonloom.operators.ordering import number_rows
from carbonloom.settings import DEFAULT_OPTIONS, ExtractOptions

log = logging.getLogger(__name__)

# Requests do not include a factor id, so different factors can produce identical requests.
REQUEST_KEYS = ["activity_id", "region", "year"]

IS_ENERGY = "unit_type = 'Energy'"
CAN_REQUEST = f"{IS_ENERGY} AND activity_id IS NOT NULL"
LACKS_ACTIVITY = f"{IS_ENERGY} AND activity_id IS NULL"

_KEEP_NULLS = {"ignoreNullFields": "false"}


def _build_request_struct(factor: Column, options: ExtractOptions) -> Column:
    selector = struct(
        factor["activity_id"].alias("activity_id"),
        lit(options.data_version).alias("data_version"),
        factor["region"].alias("region"),
        factor["year"].alias("year"),
    )
    parameters = struct(
        lit(options.energy).alias("energy"),
        lit(options.energy_unit).alias("energy_unit"),
    )
    return struct(selector.alias("emission_factor"), parameters.alias("parameters"))


def build_requests(
    factors: DataFrame, options: ExtractOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Filter to energy factors with an activity id and add their ``request_json``."""
    return factors.filter(CAN_REQUEST).withColumns(
        {
            "data_version": lit(options.data_version),
            "energy": lit(options.energy),
            "energy_unit": lit(options.energy_unit),
            "request_json": to_json(
                _build_request_struct(struct(*REQUEST_KEYS), options), _KEEP_NULLS
            ),
        }
    )


def report_missing_activities(factors: DataFrame) -> int:
    """Count energy factors missing the activity id a request needs, and warn if there are any."""
    missing_count = factors.filter(LACKS_ACTIVITY).count()
    if missing_count:
        log.warning(
            "%d energy factors have no activity id and get no estimate", missing_count
        )
    return missing_count


def find_unestimated_factors(estimates: DataFrame, factors: DataFrame) -> DataFrame:
    """Return the silver energy factors that have an activity id but no silver estimate."""
    return factors.filter(CAN_REQUEST).join(estimates, "factor_id", "left_anti")


def deduplicate_requests(pending_factors: DataFrame) -> DataFrame:
    """Return one row per distinct request, with its factor count and earliest bronze id."""
    measures = ("count(*) AS waiting_factors", "min(bronze_id) AS first_bronze_id")
    return aggregate(pending_factors, REQUEST_KEYS, *measures)


def assign_chunks(
    requests: DataFrame,
    order_cols: Sequence[str],
    group_cols: Sequence[str],
    chunk_size: int,
) -> DataFrame:
    """Add ``row_no`` and a 0-based ``chunk_no`` that increments every ``chunk_size`` rows."""
    numbered = number_rows(requests, order_cols, group_cols)
    return numbered.selectExpr("*", f"(row_no - 1) DIV {chunk_size:d} AS chunk_no")


def chunk_requests(
    factors: DataFrame,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    options: ExtractOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Split the requests for ``factors`` into consecutive chunks, keeping duplicates.

    Returns one row per ``group_cols`` and ``chunk_no``, with ``request_count``, the sorted
    ``requests`` (each including its ``order_cols``) and the ``request_body`` for the API call.
    """
    requests = factors.filter(CAN_REQUEST).select(
        *group_cols, *order_cols, *REQUEST_KEYS
    )
    struct_fields = ", ".join(["row_no", *order_cols, *REQUEST_KEYS])
    chunks = aggregate(
        assign_chunks(requests, order_cols, group_cols, options.chunk_size),
        [*group_cols, "chunk_no"],
        "int(count(*)) AS request_count",
        f"sort_array(collect_list(struct({struct_fields}))) AS requests",
    )
    body = transform("requests", lambda factor: _build_request_struct(factor, options))
    return chunks.withColumn("request_body", to_json(body, _KEEP_NULLS))
