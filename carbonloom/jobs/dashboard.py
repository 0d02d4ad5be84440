"""Build the dashboard data for one filter selection, or publish it in full for other tools."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from carbonloom.operators.keys import union_all
from carbonloom.plans.report import (
    CHART_KEYS,
    build_chart_bars,
    list_filter_options,
    slice_report,
)
from carbonloom.runtime import materialize, run_concurrently
from carbonloom.settings import DEFAULT_SELECTION, Selection
from carbonloom.warehouse.catalog import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Dashboard:
    """The filter ``options``, the selected report ``rows``, and the ``chart`` sorted by country."""

    options: DataFrame
    rows: DataFrame
    chart: DataFrame
    is_empty: bool

    def write(self, output_dir: str) -> None:
        """Write all three DataFrames in full as new Parquet tables under ``output_dir``."""
        _write_parts(output_dir, option=self.options, table=self.rows, chart=self.chart)


def _write_parts(output_dir: str, **parts: DataFrame) -> None:
    write_tasks = [
        partial(df.write.parquet, f"{output_dir}/{name}") for name, df in parts.items()
    ]
    run_concurrently(parts["option"].sparkSession, *write_tasks)


def run_dashboard(
    warehouse: Warehouse, selection: Selection = DEFAULT_SELECTION
) -> Dashboard:
    """Query the reporting view for one ``selection``. An empty result is not an error."""
    report = warehouse.report()
    filtered_report = materialize(slice_report(report, selection))
    is_empty = filtered_report.isEmpty()
    if is_empty:
        log.warning("the report has no rows for %s", selection)
    chart = build_chart_bars(filtered_report, ["country_name"]).orderBy("country_name")
    return Dashboard(list_filter_options(report), filtered_report, chart, is_empty)


def _find_empty_pages(report: DataFrame, filtered_report: DataFrame) -> DataFrame:
    """Return the selectable (sector, year) pairs that have no rows in ``filtered_report``."""
    years = report.agg(collect_set("year")).scalar()
    sectors_with_years = (
        report.select("sector_name").distinct().withColumn("years", years)
    )
    all_pages = sectors_with_years.selectExpr("sector_name", "explode(years) AS year")
    return all_pages.join(
        filtered_report.select(*all_pages.columns).distinct(),
        all_pages.columns,
        "left_anti",
    )


def publish_dashboard(
    warehouse: Warehouse, output_dir: str, countries: Collection[str] | None = None
) -> None:
    """Write all dashboard pages as new Parquet tables, optionally filtered to ``countries``.

    ``option`` holds all filter options, regardless of the selection. A page is a selectable
    (sector, year) pair. Its report rows go to ``table`` and its bars to ``chart``; empty pages are
    listed in ``no_data``.
    """
    report = materialize(warehouse.report())
    filtered_report = (
        report
        if countries is None
        else report.filter(col("country_name").isin([*countries]))
    )
    chart = build_chart_bars(filtered_report, CHART_KEYS).drop("report_rows")
    empty_pages = _find_empty_pages(report, filtered_report)
    _write_parts(
        output_dir,
        option=list_filter_options(report),
        table=filtered_report,
        chart=chart,
        no_data=empty_pages,
    )


def read_dashboard(spark: SparkSession, dashboard_dir: str) -> DataFrame:
    """Read a published dashboard as one DataFrame: ``part``, then report columns where present."""
    part_names = ("table", "chart", "no_data", "option")
    parts = {name: spark.read.parquet(f"{dashboard_dir}/{name}") for name in part_names}
    parts["option"] = parts["option"].selectExpr(
        "if(facet = 'country', value, NULL) AS country_name",
        "if(facet = 'sector', value, NULL) AS sector_name",
        "int(if(facet = 'year', value, NULL)) AS year",
    )
    labeled_parts = (
        df.selectExpr(f"'{name}' AS part", "*") for name, df in parts.items()
    )
    return union_all(labeled_parts, fill=True)
