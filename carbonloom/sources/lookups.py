"""Sector and country lookup tables used to configure the jobs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from carbonloom.settings import SECTORS
from carbonloom.sources.dataset import SCHEMAS


def list_sectors(spark: SparkSession, names: Iterable[str] = SECTORS) -> DataFrame:
    """Return the sectors to extract, deduplicated and numbered in input order."""
    rows = [
        (name, scan_order)
        for scan_order, name in enumerate(dict.fromkeys(names), start=1)
    ]
    return spark.createDataFrame(rows, SCHEMAS["sectors"])


def read_countries(spark: SparkSession, path: str) -> DataFrame:
    """Read ``alpha_2`` and ``country_name`` from Parquet or from iso-codes' ``iso_3166-1.json``."""
    if not path.endswith(".json"):
        return spark.read.schema(SCHEMAS["countries"]).parquet(path)
    iso_codes = spark.read.json(
        path, "`3166-1` array<struct<alpha_2: string, name: string>>", multiLine=True
    )
    return iso_codes.selectExpr("inline(`3166-1`) AS (alpha_2, country_name)")
