"""Read and write files that each contain one JSON array of factor documents."""

import math

from pyspark.sql import DataFrame, SparkSession

from carbonloom.operators.documents import Field, explode_documents, parse_json_fields
from carbonloom.operators.keys import aggregate
from carbonloom.plans.feeds import FACTORS

# Factor document fields that are not included in silver.
DETAIL_FIELDS = (
    Field("source_dataset"),
    Field("source_link"),
    Field("source_lca_activity"),
    Field("year_released", "int"),
    Field("region_name"),
    Field("description"),
    Field("access_type"),
    Field("uncertainty", "double"),
    Field("factor_calculation_method"),
    Field("factor_calculation_origin"),
    Field("supported_calculation_methods", "array<string>"),
    Field("scopes", "array<string>"),
    Field("data_quality_flags", "array<string>"),
    Field("co2e_total", "double", "constituent_gases.co2e_total"),
    Field("co2e_other", "double", "constituent_gases.co2e_other"),
    Field("co2", "double", "constituent_gases.co2"),
    Field("ch4", "double", "constituent_gases.ch4"),
    Field("n2o", "double", "constituent_gases.n2o"),
    Field("additional_indicators", "map<string,string>"),
    Field("data_version_status", path="data_version.status"),
    Field("version_status", path="data_version_information.status"),
)


def write_array_files(
    bronze: DataFrame, output_dir: str, documents_per_file: int = 2000
) -> None:
    """Write the documents that are JSON objects, unchanged, to array files in a new directory.

    The file count scales with the table, and hashing the unique ``bronze_id`` spreads rows evenly.
    """
    num_files = max(1, math.ceil(bronze.count() / documents_per_file))
    documents = parse_json_fields(bronze, "raw_data", []).filter("is_object")
    json_arrays = aggregate(
        documents.selectExpr(
            "raw_data", f"pmod(xxhash64(bronze_id), {num_files}) AS file_no"
        ),
        ["file_no"],
        r"concat('[\n', array_join(collect_list(raw_data), ',\n'), '\n]') AS content",
    )
    json_arrays.select("content").write.option("maxRecordsPerFile", 1).text(output_dir)


def read_array_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per document, with ``file``, ``pos``, ``raw_data`` and all known fields, typed.

    An invalid value becomes null without affecting other fields. A file that is not a JSON array
    raises an error naming the file, since its documents would otherwise be silently dropped.
    """
    files = spark.read.text(input_dir, wholetext=True).selectExpr(
        "_metadata.file_path AS file",
        """concat('{"documents":', value, '}') AS content""",
    )
    documents = explode_documents(
        files,
        "content",
        "documents",
        otherwise="raise_error(concat('not a JSON array: ', file))",
    )
    return parse_json_fields(documents, "raw_data", FACTORS.fields + DETAIL_FIELDS)
