"""Test streaming jobs with late data, redelivery and mid-batch failures."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from carbonloom.jobs.gold import load_dimensions
from carbonloom.jobs.refresh import read_materialized_charts
from carbonloom.jobs.transform import load_silver
from carbonloom.plans.feeds import ESTIMATES, FACTORS
from carbonloom.sources.lookups import list_sectors
from carbonloom.streaming import loads, monitors
from carbonloom.streaming.replay import StreamReplay, process_available_data, run_replay
from carbonloom.warehouse import tables
from carbonloom.warehouse.catalog import Warehouse
from carbonloom.warehouse.revisions import VersionedTable
from tests.builders import (
    time_at,
    bronze,
    estimate,
    make_estimate_call,
    factor,
    make_df,
    make_page,
    collect_sorted_rows,
    make_search_call,
    table,
    unreadable,
)


class FileStreamSource:
    """A streaming source backed by a Parquet directory and seeded with the DataFrame ``first``."""

    def __init__(self, path, first):
        self.folder = str(path)
        self.add(first)
        self.stream = first.sparkSession.readStream.schema(first.schema).parquet(
            self.folder
        )

    def add(self, df):
        df.write.parquet(self.folder, mode="append")


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a function that runs a streaming job on all available data.

    If ``fail_on`` is set, the job first fails just before appending to that table,
    then restarts from its checkpoint.
    """

    def run_job(job, fail_on=None):
        checkpoint_dir = str(tmp_path / "checkpoint")
        if fail_on:
            original_append = Warehouse.append

            def append_or_fail(warehouse, target, *args):
                assert target != fail_on, "killed for the test"
                return original_append(warehouse, target, *args)

            with monkeypatch.context() as patch:
                patch.setattr(Warehouse, "append", append_or_fail)
                with pytest.raises(
                    StreamingQueryException, match="killed for the test"
                ):
                    process_available_data(spark, job, checkpoint_dir)
        process_available_data(spark, job, checkpoint_dir)

    return run_job


def test_replay_delivers_every_row_once_and_in_order(spark):
    replay = StreamReplay(spark.range(90), "id")
    batches = []
    job = replay.stream.writeStream.foreachBatch(
        lambda df, _: batches.append(collect_sorted_rows(df))
    )
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    run_replay(job, replay, partitions=1)
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
    assert len(batches) == 3
    assert [id for batch in batches for (id,) in batch] == list(range(90))


def test_each_chunk_is_landed_exactly_once(spark, warehouse, tmp_path, run):
    initial_calls = [
        make_estimate_call(1, 0, {"results": [estimate("a"), {"error": "no_match"}]}),
        make_estimate_call(2, 1, {"results": []}),
        make_estimate_call(3, 2, None, status=None),
    ]
    source = FileStreamSource(
        tmp_path / "in", table(spark, "estimate_responses", initial_calls * 2)
    )
    job = loads.land_responses(warehouse, source.stream)
    run(job, fail_on=tables.ANSWERED_CHUNKS)
    retry_calls = [
        make_estimate_call(4 + n, n, {"results": [estimate(f"retry{n}")]})
        for n in range(3)
    ]
    source.add(table(spark, "estimate_responses", initial_calls + retry_calls))
    with unreadable(warehouse.read(tables.BRONZE_ESTIMATES).inputFiles()):
        run(job)
    landed_rows = collect_sorted_rows(
        warehouse.read(tables.BRONZE_ESTIMATES), "bronze_id", "activity_id"
    )
    assert landed_rows == [(1, "act-a"), (2, None), (3, "act-retry2")]
    assert collect_sorted_rows(warehouse.read(tables.FAILED_CALLS), "call_id") == [(3,)]


def test_each_estimate_is_routed_to_exactly_one_output(spark, warehouse, tmp_path, run):
    source = FileStreamSource(
        tmp_path / "in", bronze(spark, [estimate("a"), estimate("a"), estimate(None)])
    )
    job = loads.route_estimates(warehouse, source.stream)
    run(job, fail_on=tables.DUPLICATE_ESTIMATES)
    source.add(bronze(spark, [estimate("a"), estimate("b")], 4, time_at(days=-300)))
    run(job)
    outputs = (
        tables.SILVER[ESTIMATES],
        tables.DUPLICATE_ESTIMATES,
        tables.QUARANTINE[ESTIMATES],
    )
    routed_ids = [
        collect_sorted_rows(warehouse.read(output), "bronze_id") for output in outputs
    ]
    assert routed_ids == [[(1,), (5,)], [(2,), (4,)], [(3,)]]


def test_estimate_is_joined_to_late_arriving_factor(
    spark, warehouse, countries, tmp_path, run
):
    factor_source = FileStreamSource(tmp_path / "factors", bronze(spark, []))
    estimate_source = FileStreamSource(
        tmp_path / "estimates", bronze(spark, [estimate("a"), estimate("never")])
    )
    job = loads.maintain_star_schema(
        warehouse, factor_source.stream, estimate_source.stream, countries
    )
    run(job)
    assert warehouse.facts().isEmpty()
    factor_source.add(bronze(spark, [factor("a")]))
    run(job, fail_on=tables.FACT)
    assert collect_sorted_rows(warehouse.facts(), "factor_id", "country_name") == [
        ("a", "United States")
    ]


def test_charts_do_not_double_count_estimates_after_restart(
    spark, warehouse, countries, tmp_path, run
):
    load_silver(
        warehouse, {FACTORS: bronze(spark, [factor("a"), factor("b")])}, countries
    )
    load_dimensions(warehouse)
    source = FileStreamSource(
        tmp_path / "in", bronze(spark, [estimate("a", 100), estimate("b", 300)])
    )
    run(loads.maintain_charts(warehouse, source.stream), fail_on=tables.CHARTS)
    assert collect_sorted_rows(read_materialized_charts(warehouse)) == [
        ("Energy", 2021, "United States", 200, 1, 2)
    ]


def test_late_rows_are_counted_in_their_event_time_window(
    spark, warehouse, tmp_path, run
):
    source = FileStreamSource(tmp_path / "in", bronze(spark, [estimate("a")]))
    source.add(bronze(spark, [estimate("b")], 2, time_at(days=90)))
    job = monitors.monitor_rejects(warehouse, source.stream)
    run(job, fail_on=tables.INGEST_WINDOWS)
    source.add(bronze(spark, [estimate(None)], 3, time_at(minutes=10, microseconds=-1)))
    run(job)
    assert collect_sorted_rows(
        VersionedTable(warehouse, tables.INGEST_WINDOWS).read()
    ) == [
        (time_at(), 2, 0, 1, 0, 0.5),
        (time_at(days=90), 1, 0, 0, 0, 0),
    ]


def test_late_row_merges_two_sessions(spark, warehouse, tmp_path, run):
    times = [
        time_at(),
        time_at(minutes=60),
        time_at(minutes=90, microseconds=1),
        time_at(minutes=30),
    ]
    rows = [(n, None, "{}", time) for n, time in enumerate(times)]
    source = FileStreamSource(tmp_path / "in", table(spark, "raw_factors", rows[:3]))
    job = monitors.monitor_sessions(warehouse, source.stream)
    sessions = VersionedTable(warehouse, tables.LOAD_SESSIONS)
    run(job)
    assert sessions.read().count() == 3
    source.add(table(spark, "raw_factors", rows[3:]))
    run(job)
    assert collect_sorted_rows(sessions.read()) == [
        (None, times[0], times[1], 3, 0, 3),
        (None, times[2], times[2], 1, 2, 2),
    ]


def test_out_of_order_pages_are_buffered_and_earliest_response_is_used(
    spark, warehouse, tmp_path, run
):
    source = FileStreamSource(tmp_path / "in", table(spark, "search_responses", []))
    job = monitors.monitor_scans(warehouse, source.stream, list_sectors(spark))

    def ingest_and_get_status(*calls):
        source.add(table(spark, "search_responses", calls))
        run(job)
        return collect_sorted_rows(
            VersionedTable(warehouse, tables.SCAN_STATUS)
            .read()
            .drop("run_id", "sector")
        )

    second_page_call = make_search_call(9, 2, make_page(2, 4))
    assert ingest_and_get_status(second_page_call) == [(0, 0, False, 1, 1)]
    assert ingest_and_get_status(
        make_search_call(8, 1, make_page(2, 4)), second_page_call
    ) == [(2, 4, True, None, 0)]
    assert ingest_and_get_status(make_search_call(1, 1, make_page(1, 4))) == [
        (2, 3, False, 3, 0)
    ]
    with unreadable(warehouse.read(tables.SEARCH_CALLS).inputFiles()):
        assert (1, 1, True, None, 0) in ingest_and_get_status(
            make_search_call(20, 1, make_page(1, 1), run=2)
        )


def test_calls_from_multiple_runs_are_written_to_one_file_per_batch(
    spark, warehouse, tmp_path, run
):
    initial_calls = [make_search_call(n, 1, make_page(1, 2), run=n) for n in range(40)]
    source = FileStreamSource(
        tmp_path / "in", table(spark, "search_responses", initial_calls)
    )
    job = monitors.monitor_scans(warehouse, source.stream, list_sectors(spark))
    run(job, fail_on=tables.SCAN_STATUS)
    source.add(
        table(
            spark,
            "search_responses",
            [initial_calls[7], make_search_call(50, 2, make_page(1, 2), run=7)],
        )
    )
    run(job)
    stored_df = warehouse.read(tables.SEARCH_CALLS)
    assert (stored_df.count(), len(stored_df.inputFiles())) == (41, 2)
    status_df = VersionedTable(warehouse, tables.SCAN_STATUS).read()
    assert collect_sorted_rows(status_df, "run_id", "complete") == [
        (n, n == 7) for n in range(40)
    ]


def test_calls_partitioned_by_run_id_are_still_counted(spark, warehouse, tmp_path, run):
    schema = tables.SEARCH_CALLS.schema.split(", first_run")[0]
    run_partitioned_table = replace(
        tables.SEARCH_CALLS, schema=schema, partitioned_by=("run_id",)
    )
    warehouse.create(run_partitioned_table)
    warehouse.append(
        run_partitioned_table,
        make_df(spark, schema, [(1, 1, "Energy", 1, 200, None, 1, 2)]),
    )
    second_page_df = table(
        spark, "search_responses", [make_search_call(2, 2, make_page(1, 2))]
    )
    run(
        monitors.monitor_scans(
            warehouse,
            FileStreamSource(tmp_path / "in", second_page_df).stream,
            list_sectors(spark),
        )
    )
    status_df = VersionedTable(warehouse, tables.SCAN_STATUS).read()
    assert collect_sorted_rows(status_df, "pages_read", "complete") == [(2, True)]


def test_chunks_and_failures_from_multiple_runs_are_written_to_one_file_per_table(
    spark, warehouse, tmp_path, run
):
    successful_calls = [
        make_estimate_call(n, 0, {"results": [estimate("a")]}, run=n) for n in range(40)
    ]
    failed_calls = [
        make_estimate_call(40 + n, 1, None, run=n, status=500) for n in range(40)
    ]
    source = FileStreamSource(
        tmp_path / "in",
        table(spark, "estimate_responses", successful_calls + failed_calls),
    )
    job = loads.land_responses(warehouse, source.stream)
    run(job)
    retry_call = make_estimate_call(99, 0, {"results": [estimate("b")]}, run=7)
    source.add(table(spark, "estimate_responses", [retry_call, failed_calls[9]]))
    run(job)
    for stored_df in map(warehouse.read, (tables.ANSWERED_CHUNKS, tables.FAILED_CALLS)):
        assert (stored_df.count(), len(stored_df.inputFiles())) == (40, 1)
    landed_df = warehouse.read(tables.BRONZE_ESTIMATES)
    assert collect_sorted_rows(landed_df, "run_id", "origin_id") == [
        (n, n) for n in range(40)
    ]
