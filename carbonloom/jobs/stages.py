"""Orchestration of the extract, transform and gold stages."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from carbonloom.jobs.extract import run_extract
from carbonloom.jobs.gold import run_gold
from carbonloom.jobs.transform import run_transform
from carbonloom.settings import DEFAULT_OPTIONS, SOURCE_SYSTEM_CODE, ExtractOptions
from carbonloom.sources.service import Service
from carbonloom.warehouse.catalog import Warehouse

STAGES = ("extract", "transform", "gold")


def run_stages(
    warehouse: Warehouse,
    stages: Collection[str] = STAGES,
    *,
    service: Service | None = None,
    sectors: DataFrame | None = None,
    countries: DataFrame | None = None,
    options: ExtractOptions = DEFAULT_OPTIONS,
    source_code: str = SOURCE_SYSTEM_CODE,
) -> DataFrame:
    """Create missing tables, run the selected stages (all by default), and return the report.

    A failed extraction run is recorded in bronze and does not block downstream stages.
    """
    if unknown_stages := set(stages) - set(STAGES):
        raise ValueError(
            f"unknown stages {sorted(unknown_stages)}; choose from {STAGES}"
        )
    if "extract" in stages and (service is None or sectors is None):
        raise ValueError("the extract stage needs a service and sectors")
    if "transform" in stages and countries is None:
        raise ValueError("the transform stage needs countries")

    warehouse.setup()
    if "extract" in stages:
        run_extract(warehouse, service, sectors, options)
    if "transform" in stages:
        run_transform(warehouse, countries)
    if "gold" in stages:
        run_gold(warehouse, source_code)
    return warehouse.report()
