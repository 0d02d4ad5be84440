"""Restate the star schema with upstream corrections that first-write-wins loads ignore.

Facts are recomputed from the most recently fetched valid document per factor ID, and the fact table
is replaced atomically. Silver retains the first document for each ID.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, when

from carbonloom.jobs.gold import (
    FACTOR_DIMENSION_BUILDERS,
    FACT_ELIGIBILITY_FILTER,
    add_members,
    load_dimension,
    with_dimension_ids,
)
from carbonloom.jobs.refresh import truncate_materialized_views
from carbonloom.jobs.transform import run_transform
from carbonloom.operators.keys import first_per_key, union_all
from carbonloom.operators.ordering import number_keys
from carbonloom.plans.feeds import FEEDS, IS_VALID, Feed, parse_documents
from carbonloom.plans.star import build_lineage_columns, year_members
from carbonloom.runtime import materialize, run_concurrently
from carbonloom.settings import SOURCE_SYSTEM_CODE
from carbonloom.warehouse.catalog import Warehouse, build_audit_columns
from carbonloom.warehouse.tables import (
    BRONZE,
    FACT,
    REGION_DIM,
    SILVER,
    WITHDRAWN_FACTS,
    YEAR_DIM,
)

_METADATA_COLUMNS = ["fact_id", "created", "modified"]
_CONTENT_COLUMNS = [name for name in FACT.types if name not in _METADATA_COLUMNS]


def _get_current_rows(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Return the latest valid row per factor ID, including silver in case bronze was truncated."""
    columns = [*feed.columns, "fetched_at", "bronze_id"]
    valid_bronze_df = parse_documents(warehouse.read(BRONZE[feed]), feed).filter(
        IS_VALID
    )
    combined_df = union_all(
        df.select(*columns) for df in (valid_bronze_df, warehouse.read(SILVER[feed]))
    )
    latest_first = [desc("fetched_at"), desc("bronze_id")]
    return materialize(first_per_key(combined_df, ["factor_id"], latest_first))


def _build_current_facts(
    warehouse: Warehouse, source_code: str, at: datetime
) -> DataFrame:
    """Insert missing dimension members, then build facts from the latest valid documents."""
    spark = warehouse.spark
    factors_df, estimates_df = run_concurrently(
        spark, *(partial(_get_current_rows, warehouse, feed) for feed in FEEDS)
    )
    run_concurrently(
        spark,
        partial(load_dimension, warehouse, REGION_DIM, source_code, at),
        *(
            partial(
                add_members,
                warehouse,
                dimension,
                build_members(factors_df),
                source_code,
                at,
            )
            for dimension, build_members in FACTOR_DIMENSION_BUILDERS.items()
        ),
    )
    years_df = warehouse.read(YEAR_DIM).join(
        year_members(factors_df), "year", "left_semi"
    )
    facts_df = with_dimension_ids(warehouse, estimates_df, factors_df, years_df).filter(
        FACT_ELIGIBILITY_FILTER
    )
    return facts_df.withColumns(build_lineage_columns("factor_id", source_code))


def _apply_fact_changes(
    warehouse: Warehouse, diff_df: DataFrame, other_sources_df: DataFrame, at: datetime
) -> None:
    """Apply ``diff_df``, preserving facts from other sources. The fact table is written last."""
    warehouse.create(WITHDRAWN_FACTS)
    withdrawn_df = diff_df.filter("action = 'withdrawn'").select("old.*")
    warehouse.insert_absent(WITHDRAWN_FACTS, withdrawn_df)
    truncate_materialized_views(warehouse)

    modified_expr = when(col("action") == "updated", at).otherwise(col("modified"))
    retained_df = diff_df.filter("action IN ('updated', 'unchanged')").withColumn(
        "modified", modified_expr
    )
    new_df = diff_df.filter("action = 'inserted'")
    numbered_df, insert_count = number_keys(
        new_df, "factor_id", warehouse.bucket_count(FACT)
    )
    inserted_df = numbered_df.withColumns(
        {"fact_id": warehouse.last_id(FACT) + col("row_no"), **build_audit_columns(at)}
    )
    restated_dfs = (
        df.select(*_METADATA_COLUMNS, "new.*") for df in (retained_df, inserted_df)
    )
    warehouse.rewrite(
        FACT, union_all([other_sources_df, *restated_dfs]), new_ids=insert_count
    )


def run_restatement(
    warehouse: Warehouse, countries: DataFrame, source_code: str = SOURCE_SYSTEM_CODE
) -> DataFrame:
    """Update, insert and withdraw facts to match the latest valid documents.

    Returns the ``action`` for each ``source_system_key``, including ``unchanged``. Retained facts
    keep their IDs and ``created`` timestamps, and later gold loads do not reinsert withdrawn facts.
    The fact table is not rewritten if there are no changes.
    """
    at = datetime.now(UTC)
    run_transform(warehouse, countries, at)
    warehouse.setup("gold")
    content_expr = f"struct({', '.join(_CONTENT_COLUMNS)})"
    new_df = _build_current_facts(warehouse, source_code, at).selectExpr(
        "factor_id", f"{content_expr} AS new"
    )
    existing_df = warehouse.read(FACT)
    matches_source = col("source_system_code").eqNullSafe(source_code)
    old_df = existing_df.filter(matches_source).selectExpr(
        "factor_id", *_METADATA_COLUMNS, f"{content_expr} AS old"
    )
    action_expr = """CASE
        WHEN old IS NULL THEN 'inserted'
        WHEN new IS NULL THEN 'withdrawn'
        WHEN old <=> new THEN 'unchanged'
        ELSE 'updated'
    END AS action"""
    diff_df = materialize(
        old_df.join(new_df, "factor_id", "full").selectExpr("*", action_expr)
    )
    if not diff_df.filter("action <> 'unchanged'").isEmpty():
        _apply_fact_changes(warehouse, diff_df, existing_df.filter(~matches_source), at)
    return diff_df.selectExpr(
        "coalesce(new, old).source_system_key AS source_system_key", "action"
    )
