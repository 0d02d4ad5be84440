"""Export of denormalized facts for other teams, as Parquet partitioned by year.

Each publication of a year is written to its own ``year=2021/publication=<name>`` partition. It is
committed once listed in the ``manifest`` table, where a year's highest ``export_no`` is current.
Any later job can therefore replace a year atomically for readers, without deleting files.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from carbonloom.functions.casts import AMOUNT_TYPE
from carbonloom.operators.keys import aggregate
from carbonloom.plans.star import FACT_COLUMNS
from carbonloom.runtime import isolated_commit_options

EXPORT_SCHEMA = (
    "source_system_key string, region_code string, country_name string, sector_name string, "
    f"year int, emission_factor_name string, co2e {AMOUNT_TYPE}, co2e_unit string, "
    f"activity_value {AMOUNT_TYPE}, activity_unit string, export_no int"
)

# ``publication`` is null for a year that was published with no facts.
_MANIFEST_SCHEMA = "year int, export_no int, publication string"


def _read_manifest(spark: SparkSession, export_dir: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{export_dir}/manifest")


def _write_facts(facts: DataFrame, export_dir: str, export_no: int, mode: str) -> str:
    """Write ``facts`` as a new publication and return its name.

    Rebalancing produces one file for a small year and still splits a large year across tasks.
    """
    publication = f"{export_no}-{uuid.uuid4().hex}"
    metadata_cols = {"export_no": lit(export_no), "publication": lit(publication)}
    rebalanced = (
        facts.select(*FACT_COLUMNS).hint("rebalance", "year").withColumns(metadata_cols)
    )
    rebalanced.write.options(**isolated_commit_options()).parquet(
        export_dir, mode, ["year", "publication"]
    )
    return publication


def _append_to_manifest(
    years: DataFrame, export_dir: str, export_no: int, publication: str | None
) -> None:
    metadata_cols = {
        "export_no": lit(export_no),
        "publication": lit(publication).cast("string"),
    }
    entries = years.repartition(1).withColumns(metadata_cols)
    entries.write.options(**isolated_commit_options()).parquet(
        f"{export_dir}/manifest", mode="append"
    )


def publish_facts(facts: DataFrame, export_dir: str) -> None:
    """Publish ``facts`` as export 1 in ``export_dir``, which must not exist yet."""
    publication = _write_facts(facts, export_dir, 1, "errorifexists")
    exported_facts = facts.sparkSession.read.schema(EXPORT_SCHEMA).parquet(export_dir)
    _append_to_manifest(
        exported_facts.select("year").distinct(), export_dir, 1, publication
    )


def republish_year(facts: DataFrame, export_dir: str, year: int) -> None:
    """Replace one year of an export with that year's ``facts``, even if there are none."""
    spark = facts.sparkSession
    year_facts = facts.filter(col("year") == year)
    export_no = (
        _read_manifest(spark, export_dir).agg(F.max("export_no")).first()[0] or 1
    ) + 1
    publication = (
        None
        if year_facts.isEmpty()
        else _write_facts(year_facts, export_dir, export_no, "append")
    )
    _append_to_manifest(
        spark.sql(f"SELECT int({year:d}) AS year"), export_dir, export_no, publication
    )


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the current publication of each year. Filters on ``year`` use partition pruning."""
    latest = aggregate(
        _read_manifest(spark, export_dir), ["year"], "max_by(publication, export_no)"
    )
    paths = [
        f"{export_dir}/year={year}/publication={name}"
        for year, name in latest.collect()
        if name
    ]
    reader = spark.read.schema(EXPORT_SCHEMA).option("basePath", export_dir)
    return reader.parquet(*paths).select(*FACT_COLUMNS, "export_no")
