"""Test the shuffle volume, write volume and parallelism of loads on synthetic documents."""

from pathlib import Path

import pyarrow.parquet as pq

from carbonloom.jobs import transform
from carbonloom.jobs.compaction import run_compaction
from carbonloom.jobs.landing import copy_documents
from carbonloom.operators.ordering import number_ids
from carbonloom.plans.feeds import FACTORS
from carbonloom.streaming.replay import StreamReplay, run_replay
from carbonloom.warehouse import tables
from carbonloom.warehouse.inventory import count_changes_since, record_fingerprints
from tests.builders import bronze, estimate, factor, make_df, collect_sorted_rows


def read_parquet_footers(df):
    return [
        pq.read_metadata(Path(file.removeprefix("file://"))) for file in df.inputFiles()
    ]


def test_large_load_uses_zstd_compression(spark, warehouse):
    documents_df = spark.range(10**6).selectExpr("id AS bronze_id", "'{}' AS raw_data")
    landed_df = copy_documents(warehouse, FACTORS, documents_df)
    assert {
        footer.row_group(0).column(2).compression
        for footer in read_parquet_footers(landed_df)
    } == {"ZSTD"}


def test_number_ids_does_not_shuffle_rows(spark, any_size, capsys):
    ids = [-(2**63), -65, -64, -1, *range(200), 255, 256, 10**12, 2**63 - 1]
    numbered_df = number_ids(
        make_df(spark, "id bigint", [(id,) for id in reversed(ids)]), "id"
    )
    assert collect_sorted_rows(numbered_df) == [(id, n) for n, id in enumerate(ids, 1)]
    numbered_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_batch_of_existing_ids_is_validated_without_deduplication(
    spark, warehouse, countries, monkeypatch
):
    transform.load_silver(warehouse, {FACTORS: bronze(spark, [factor("a")])}, countries)
    monkeypatch.delattr(transform, "first_valid")
    second_batch_df = bronze(
        spark, [factor("a", region="DE"), factor("b", year="soon")], first_id=2
    )
    transform.load_silver(warehouse, {FACTORS: second_batch_df}, countries)
    assert collect_sorted_rows(warehouse.read(tables.SILVER[FACTORS]), "bronze_id") == [
        (1,)
    ]
    assert collect_sorted_rows(
        warehouse.read(tables.QUARANTINE[FACTORS]), "bronze_id"
    ) == [(3,)]
    assert collect_sorted_rows(warehouse.read(tables.REGIONS), "region_code") == [
        ("DE",),
        ("US",),
    ]


def test_fingerprints_detect_null_position_change_and_removed_duplicate(
    spark, warehouse
):
    warehouse.setup()
    regions = tables.REGIONS
    warehouse.append(
        regions, make_df(spark, regions.schema, [("a", None), ("b", "x"), ("b", "x")])
    )
    fingerprints = record_fingerprints(warehouse)
    warehouse.rewrite(
        regions, make_df(spark, regions.schema, [(None, "a"), ("b", "x"), ("bx", "")])
    )
    assert collect_sorted_rows(count_changes_since(warehouse, fingerprints))[-1] == (
        "silver.regions",
        3,
        3,
        2,
    )


def make_large_documents(spark):
    """Return a single-partition DataFrame of about 25 MB that compresses poorly."""
    return spark.range(200_000, numPartitions=1).selectExpr(
        "id AS bronze_id",
        "sha2(string(id), 512) AS raw_data",
        "timestamp_seconds(0) AS fetched_at",
    )


def count_nonempty_partitions(df):
    return df.selectExpr("spark_partition_id()").distinct().count()


def test_replay_slice_written_by_one_task_is_read_in_parallel(spark):
    replay = StreamReplay(make_large_documents(spark), "bronze_id", slices=1)
    task_counts = []
    job = replay.stream.writeStream.foreachBatch(
        lambda df, _: task_counts.append(count_nonempty_partitions(df))
    )
    run_replay(job, replay)
    assert len(task_counts) == 1 and task_counts[0] >= 3


def test_load_written_by_one_task_is_read_in_parallel(spark, warehouse):
    assert (
        count_nonempty_partitions(
            copy_documents(warehouse, FACTORS, make_large_documents(spark))
        )
        >= 3
    )


def test_load_after_compaction_is_written_in_parallel(warehouse, load, configure):
    configure({"autoBroadcastJoinThreshold": "-1"})
    ids = [f"f{n}" for n in range(30)]
    load(map(factor, ids[:10]), map(estimate, ids[:10]))
    run_compaction(warehouse)
    load(map(factor, ids), map(estimate, ids))
    for table in (*tables.SILVER.values(), tables.FACT):
        assert warehouse.bucket_count(table) == 1
        latest_files_df = warehouse.files(table).filter(
            f"load_id = '{warehouse.loads(table)[-1]}'"
        )
        assert latest_files_df.count() == warehouse.buckets
        assert collect_sorted_rows(warehouse.read(table), "factor_id") == [
            (id,) for id in sorted(ids)
        ]
    assert collect_sorted_rows(warehouse.facts(), "fact_id") == [
        (n,) for n in range(1, 31)
    ]
