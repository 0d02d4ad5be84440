"""Access to a directory of input tables, each stored as ``<name>.parquet``."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonloom.plans.feeds import Feed
from carbonloom.runtime import isolated_commit_options, repartition_small_scan

SCHEMAS = {
    "raw_factors": "bronze_id bigint, sector string, raw_data string, fetched_at timestamp",
    "raw_estimates": "bronze_id bigint, activity_id string, raw_data string, fetched_at timestamp",
    "search_responses": (
        "response_id bigint, run_id bigint, sector string, page int, results_per_page int, "
        "data_version string, access_type string, http_status int, body string, "
        "fetched_at timestamp"
    ),
    "estimate_responses": (
        "call_id bigint, run_id bigint, chunk_no int, http_status int, body string, "
        "fetched_at timestamp"
    ),
    "request_replies": (
        "reply_id bigint, activity_id string, region string, year int, data_version string, "
        "energy int, energy_unit string, http_status int, body string, fetched_at timestamp"
    ),
    "dashboard_selections": (
        "selection_id bigint, country_names array<string>, sector_name string, year int, "
        "chosen_at timestamp"
    ),
    "countries": "alpha_2 string, country_name string",
    "sectors": "sector string, scan_order int",
}


class Dataset:
    """Lazily reads the input tables in ``folder`` with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def last_call(self, name: str, id_col: str) -> int:
        """Return the maximum id in an API call table, or 0 if empty. Create the table if missing."""
        empty_df = self.spark.createDataFrame([], SCHEMAS[name]).limit(0)
        empty_df.write.parquet(self.path(name), mode="ignore")
        return self.table(name).agg(F.max(id_col)).first()[0] or 0

    def append_calls(self, name: str, calls: DataFrame) -> None:
        """Append API call records to a table, preserving their ids."""
        calls.write.options(**isolated_commit_options()).parquet(
            self.path(name), mode="append"
        )

    def bronze(self, feed: Feed) -> DataFrame:
        """Read a feed's raw documents from its bronze table."""
        return repartition_small_scan(self.table(f"raw_{feed.name}"), "bronze_id")

    @cached_property
    def search_responses(self) -> DataFrame:
        return repartition_small_scan(self.table("search_responses"), "response_id")

    @cached_property
    def estimate_responses(self) -> DataFrame:
        return repartition_small_scan(self.table("estimate_responses"), "call_id")

    @cached_property
    def countries(self) -> DataFrame:
        return self.table("countries")

    @cached_property
    def sectors(self) -> DataFrame:
        return self.table("sectors")
