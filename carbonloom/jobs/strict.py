"""Strict silver loads that reject an entire daily batch if any of its documents is invalid."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from carbonloom.functions.dates import utc_date
from carbonloom.jobs.transform import parse_batch
from carbonloom.operators.keys import aggregate
from carbonloom.plans.feeds import IS_VALID, Feed
from carbonloom.plans.silver import first_valid
from carbonloom.runtime import materialize
from carbonloom.warehouse.catalog import Warehouse, build_audit_columns
from carbonloom.warehouse.tables import SILVER

_LOAD_DATE_EXPR = f"{utc_date('fetched_at')} AS load_date"


def run_strict_load(
    warehouse: Warehouse, feed: Feed, documents: DataFrame
) -> DataFrame:
    """Load the UTC days whose documents are all valid, and return each day's validation result.

    Days are validated independently, so a single merge that keeps each ID's row from the earliest
    accepted day is equivalent to loading the days sequentially.
    """
    loaded_at = datetime.now(UTC)
    warehouse.create(SILVER[feed])
    with parse_batch(warehouse.spark, documents, feed) as parsed_df:
        dated_df = parsed_df.selectExpr("*", _LOAD_DATE_EXPR)
        validation_df = materialize(
            aggregate(
                dated_df,
                ["load_date"],
                "count(*) AS row_count",
                f"count_if(NOT {IS_VALID}) AS bad_rows",
                f"min(bronze_id) FILTER (WHERE NOT {IS_VALID}) AS first_bad_id",
                f"every({IS_VALID}) AS accepted",
            )
        )
        accepted_df = dated_df.join(
            validation_df.filter("accepted"), "load_date", "left_semi"
        )
        deduplicated_df = first_valid(accepted_df, ["load_date", "bronze_id"])
        warehouse.insert_absent(
            SILVER[feed], deduplicated_df.withColumns(build_audit_columns(loaded_at))
        )

    inserted_df = (
        warehouse.read(SILVER[feed])
        .filter(col("created") == loaded_at)
        .selectExpr(_LOAD_DATE_EXPR)
    )
    insert_counts_df = aggregate(inserted_df, ["load_date"], "count(*) AS inserted")
    return validation_df.join(insert_counts_df, "load_date", "left").fillna(
        0, "inserted"
    )
