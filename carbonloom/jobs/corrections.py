"""Maintain a factor table with the upstream corrections that silver's keep-first rule ignores."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from carbonloom.jobs.transform import quarantine, parse_batch
from carbonloom.plans.feeds import FACTORS
from carbonloom.plans.silver import first_valid
from carbonloom.runtime import materialize
from carbonloom.warehouse.catalog import Warehouse
from carbonloom.warehouse.revisions import VersionedTable
from carbonloom.warehouse.tables import CURRENT_FACTORS


def get_current_factors(warehouse: Warehouse) -> DataFrame:
    """Return the latest values of each factor; ``created`` and ``modified`` are fetch times."""
    return VersionedTable(warehouse, CURRENT_FACTORS).read()


def apply_corrections(warehouse: Warehouse, documents: DataFrame) -> DataFrame:
    """Upsert the most recently fetched valid document per factor ID and return its ``action``.

    The action is ``inserted``, ``updated`` or ``unchanged``. Unchanged rows are not written.
    """
    table = VersionedTable(warehouse, CURRENT_FACTORS)
    content_expr = f"struct({', '.join(FACTORS.content)})"
    existing_factors = table.read().selectExpr(
        "factor_id", f"{content_expr} AS stored", "created"
    )
    action_expr = f"""CASE
        WHEN stored IS NULL THEN 'inserted'
        WHEN stored <=> {content_expr} THEN 'unchanged'
        ELSE 'updated'
    END"""
    with parse_batch(warehouse.spark, documents, FACTORS) as parsed_factors:
        quarantine(warehouse, FACTORS, parsed_factors)
        latest_factors = first_valid(
            parsed_factors, [desc("fetched_at"), desc("bronze_id")]
        )
        classified_factors = materialize(
            latest_factors.join(existing_factors, "factor_id", "left").selectExpr(
                *FACTORS.columns,
                "coalesce(created, fetched_at) AS created",
                "fetched_at AS modified",
                f"{action_expr} AS action",
            )
        )
    table.upsert(classified_factors.filter("action <> 'unchanged'"))
    return classified_factors.select("factor_id", "action")
