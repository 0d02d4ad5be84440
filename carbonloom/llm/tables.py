"""Schemas and reader for the corpus tables, each stored in a folder as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from carbonloom.runtime import repartition_small_scan

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, repartitioning by id if it is too small to give each core an input split."""
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    return repartition_small_scan(df, SCHEMAS[name].split()[0])
