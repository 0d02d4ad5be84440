"""Predefined queries that run the sources and sinks over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from carbonloom.operators.documents import parse_json_fields
from carbonloom.plans.feeds import ESTIMATES, FACTORS
from carbonloom.plans.requests import CAN_REQUEST, REQUEST_KEYS, chunk_requests
from carbonloom.plans.snapshot import Snapshot
from carbonloom.runtime import materialize, scratch_path
from carbonloom.settings import REPLAY_OPTIONS, ExtractOptions
from carbonloom.sources import replies
from carbonloom.sources.accounting import (
    summarise_chunk_outcomes,
    number_scan_records,
    summarise_page_progress,
)
from carbonloom.sources.dataset import Dataset
from carbonloom.sources.export import publish_facts, read_export, republish_year
from carbonloom.sources.factor_files import read_array_files, write_array_files
from carbonloom.sources.paging import (
    ORDER_IN_RUN,
    PAGE_KEYS,
    PagedSearch,
    filter_by_version_and_access,
)
from carbonloom.sources.replies import SEARCH


def _build_search(
    dataset: Dataset, options: ExtractOptions = REPLAY_OPTIONS
) -> PagedSearch:
    return PagedSearch(dataset.search_responses, dataset.sectors, options)


def search_page_read(
    spark: SparkSession, data_dir: str, options: ExtractOptions = REPLAY_OPTIONS
) -> DataFrame:
    """Read records from all saved search pages with a usable response, ignoring pagination rules."""
    responses = filter_by_version_and_access(
        Dataset(spark, data_dir).search_responses, options
    )
    summaries = materialize(replies.summarise_calls(responses, options))
    replies.report_failures(summaries, SEARCH)
    records = replies.explode_response_documents(
        responses, replies.get_first_usable_responses(summaries, SEARCH), SEARCH
    )
    factor_cols = ["factor_id", "name", "region"]
    return parse_json_fields(records, "raw_data", FACTORS.pick(*factor_cols)).select(
        *PAGE_KEYS, "pos", "response_id", "total_results", *factor_cols
    )


def paged_scan(
    spark: SparkSession, data_dir: str, options: ExtractOptions = REPLAY_OPTIONS
) -> DataFrame:
    """Return the pagination progress and stop reason for each run and sector."""
    return _build_search(Dataset(spark, data_dir), options).scans()


def capped_scan(spark: SparkSession, data_dir: str, record_cap: int = 60) -> DataFrame:
    """Return a trial extraction's records, stopping each sector on the page that reaches the cap."""
    options = ExtractOptions(record_cap=record_cap)
    return number_scan_records(_build_search(Dataset(spark, data_dir), options))


def ingest_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count, running total and number of new ids for each page of each scan."""
    return summarise_page_progress(_build_search(Dataset(spark, data_dir)))


def batch_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each run's request chunks and summarise their outcomes from saved estimate calls."""
    dataset = Dataset(spark, data_dir)
    search = _build_search(dataset)
    records = search.records(search.sound_pages())
    factors = parse_json_fields(
        records, "raw_data", FACTORS.pick("unit_type", *REQUEST_KEYS)
    )
    eligible_factors = materialize(factors.filter(CAN_REQUEST).drop("raw_data"))
    chunks = chunk_requests(eligible_factors, [*ORDER_IN_RUN, "pos"], ["run_id"])
    return summarise_chunk_outcomes(chunks, dataset.estimate_responses)


def factor_files_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write factor documents to JSON array files and read them back with their nested fields."""
    output_dir = scratch_path(spark, "factor-files")
    write_array_files(Dataset(spark, data_dir).bronze(FACTORS), output_dir)
    return read_array_files(spark, output_dir).selectExpr(
        "factor_id",
        "source_dataset",
        "year_released",
        "uncertainty",
        "scopes",
        "data_quality_flags",
        "co2",
        "ch4",
        "version_status",
        "sort_array(array_distinct(map_keys(additional_indicators))) AS indicator_names",
    )


def fact_export(spark: SparkSession, data_dir: str, year: int = 2021) -> DataFrame:
    """Publish all facts partitioned by year, republish ``year`` and read the export back."""
    facts = materialize(Snapshot(spark, data_dir).facts)
    export_dir = scratch_path(spark, "fact-export")
    publish_facts(facts, export_dir)
    republish_year(facts, export_dir, year)
    return read_export(spark, export_dir)
