"""Append documents to bronze without validation or deduplication.

Each landing function writes one load and returns its rows as stored.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, expr

from carbonloom.functions.json_text import append_json_field
from carbonloom.operators.documents import parse_json_fields
from carbonloom.operators.ordering import number_ids, running_totals
from carbonloom.plans.feeds import ESTIMATES, FACTORS, Feed
from carbonloom.runtime import materialize
from carbonloom.sources.paging import LANDING_ORDER
from carbonloom.sources.replies import (
    ESTIMATE,
    SEARCH,
    Endpoint,
    explode_response_documents,
)
from carbonloom.warehouse.catalog import Warehouse
from carbonloom.warehouse.tables import BRONZE


def copy_documents(
    warehouse: Warehouse, feed: Feed, documents: DataFrame, last_id: int | None = None
) -> DataFrame:
    """Land documents with their existing ``bronze_id``, which must not exceed ``last_id``."""
    table = BRONZE[feed]
    warehouse.create(table)
    provided_columns = {*documents.columns, "loaded_at"}
    null_exprs = [
        f"NULL AS {name}" for name in table.types if name not in provided_columns
    ]
    df = documents.selectExpr("*", *null_exprs).withColumn(
        "loaded_at", current_timestamp()
    )
    return warehouse.read(table, warehouse.append(table, df, last_id))


def land_numbered_documents(
    warehouse: Warehouse, feed: Feed, documents: DataFrame, row_count: int
) -> DataFrame:
    """Land documents with IDs set to the last stored ID plus ``row_no`` (1 to ``row_count``)."""
    warehouse.create(BRONZE[feed])
    last_id = warehouse.last_id(BRONZE[feed])
    documents_with_ids = documents.withColumn("bronze_id", last_id + col("row_no"))
    return copy_documents(warehouse, feed, documents_with_ids, last_id + row_count)


def land_documents(warehouse: Warehouse, feed: Feed, documents: DataFrame) -> DataFrame:
    """Land documents with the next available IDs, ordered by their original IDs (``origin_id``).

    Only the IDs are sorted and numbered; the documents are joined back afterwards.
    """
    source_documents = documents.drop("origin_id").withColumnRenamed(
        "bronze_id", "origin_id"
    )
    return land_numbered_documents(
        warehouse,
        feed,
        number_ids(source_documents, "origin_id"),
        source_documents.count(),
    )


def with_extracted_fields(documents: DataFrame, feed: Feed) -> DataFrame:
    """Extract the ``raw_data`` fields that the bronze schema also exposes as columns."""
    return parse_json_fields(documents, "raw_data", feed.pick(*BRONZE[feed].types))


def _extract_numbered_documents(
    calls: DataFrame, responses: DataFrame, endpoint: Endpoint, order_by: list[str]
) -> tuple[DataFrame, int]:
    """Return the documents in ``responses`` and their total count.

    Each document's ``row_no`` is derived from the running total of records per response.
    """
    record_counts = responses.select(*order_by, endpoint.call_id, "copies", "records")
    # Materialize so Spark knows this side's size before it starts shuffling the response bodies.
    offsets = materialize(
        running_totals(record_counts, {"records": "records"}, order_by)
    )
    documents = explode_response_documents(calls, offsets, endpoint).selectExpr(
        "*",
        "records_so_far - records + pos + 1 AS row_no",
        f"{endpoint.call_id} AS origin_id",
    )
    total_row = offsets.select("records_in_all").first()
    return documents, total_row.records_in_all if total_row else 0


def land_pages(
    warehouse: Warehouse, responses: DataFrame, pages: DataFrame
) -> DataFrame:
    """Land the factors from search ``pages``, tagging each with the requested sector."""
    records, row_count = _extract_numbered_documents(
        responses, pages, SEARCH, LANDING_ORDER
    )
    tagged_records = records.withColumnRenamed("sector", "requested_sector").withColumn(
        "raw_data", expr(append_json_field("raw_data", "_sector", "requested_sector"))
    )
    return land_numbered_documents(
        warehouse, FACTORS, with_extracted_fields(tagged_records, FACTORS), row_count
    )


def land_estimates(
    warehouse: Warehouse, calls: DataFrame, responses: DataFrame
) -> DataFrame:
    """Land the results from estimate ``responses``, including errors for rejected requests."""
    results, row_count = _extract_numbered_documents(
        calls, responses, ESTIMATE, ["run_id", "chunk_no"]
    )
    return land_numbered_documents(
        warehouse, ESTIMATES, with_extracted_fields(results, ESTIMATES), row_count
    )
