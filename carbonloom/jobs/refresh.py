"""Incremental refresh of the materialized report and charts.

Fact IDs increase monotonically, and each materialized row stores the highest ID it includes. Each
table therefore carries its own high-water mark for the next refresh, preventing double counting.
"""

from pyspark.sql import DataFrame

from carbonloom.functions.measures import MERGE_AGG_EXPRS, PARTIAL_AGG_EXPRS
from carbonloom.operators.keys import aggregate
from carbonloom.plans.report import (
    CHART_KEYS,
    REPORT_COLUMNS,
    REPORT_KEYS,
    build_chart_bars,
)
from carbonloom.warehouse.catalog import Warehouse
from carbonloom.warehouse.revisions import VersionedTable
from carbonloom.warehouse.tables import CHARTS, REPORT_TOTALS

_LAST_FACT_ID_EXPR = "max(last_fact_id) AS last_fact_id"


def read_materialized_report(
    warehouse: Warehouse, matching: DataFrame | None = None
) -> DataFrame:
    """Read the report as of the last refresh.

    ``added_records`` is the number of facts added in each group's most recent update.
    """
    totals_df = VersionedTable(warehouse, REPORT_TOTALS).read(matching)
    return totals_df.selectExpr(*REPORT_COLUMNS, "added_records", "last_fact_id")


def refresh_report(warehouse: Warehouse) -> int:
    """Merge new facts into the affected groups and return the previous fact ID high-water mark."""
    table = VersionedTable(warehouse, REPORT_TOTALS)
    watermark = table.highest("last_fact_id")
    new_totals_df = aggregate(
        warehouse.facts(after=watermark),
        REPORT_KEYS,
        *PARTIAL_AGG_EXPRS,
        "count(*) AS added_records",
        "max(fact_id) AS last_fact_id",
    )
    existing_totals_df = table.read(matching=new_totals_df.select(*REPORT_KEYS)).drop(
        "added_records"
    )
    combined_df = new_totals_df.unionByName(
        existing_totals_df, allowMissingColumns=True
    )
    table.upsert(
        aggregate(
            combined_df,
            REPORT_KEYS,
            *MERGE_AGG_EXPRS,
            "sum(added_records) AS added_records",
            _LAST_FACT_ID_EXPR,
        )
    )
    return watermark


def read_materialized_charts(warehouse: Warehouse) -> DataFrame:
    """Read the chart bars for all sectors, years and countries as of the last refresh."""
    return VersionedTable(warehouse, CHARTS).read().drop("last_fact_id")


def refresh_charts(warehouse: Warehouse) -> None:
    """Refresh the materialized report, then recompute the chart bars whose report rows changed."""
    refresh_report(warehouse)
    table = VersionedTable(warehouse, CHARTS)
    watermark = table.highest("last_fact_id")
    changed_df = (
        VersionedTable(warehouse, REPORT_TOTALS)
        .versions()
        .filter(f"last_fact_id > {watermark}")
    )
    affected_df = read_materialized_report(
        warehouse, matching=changed_df.select(*CHART_KEYS).distinct()
    )
    table.upsert(
        build_chart_bars(
            affected_df,
            CHART_KEYS,
            "sum(record_count) AS record_count",
            _LAST_FACT_ID_EXPR,
        )
    )


def truncate_materialized_views(warehouse: Warehouse) -> None:
    """Truncate the materialized charts and report so that the next refresh is a full rebuild."""
    for table in filter(warehouse.exists, (CHARTS, REPORT_TOTALS)):
        warehouse.empty(table)
