"""Tests for sharding by rendezvous hashing."""

import zlib
from collections import Counter

import pytest

from carbonloom.llm.queries import rendezvous_shards
from carbonloom.llm.sharding import (
    assign_shards,
    find_reassigned_records,
    shard_expr,
    write_shards,
)
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    assert_native_plan,
    documents,
    with_clashing_columns,
)


@pytest.fixture
def records(spark):
    return spark.range(20_000).toDF("doc_id")


def assert_gapless(sharded_df):
    sizes = Counter(shard for (shard,) in collect_sorted_rows(sharded_df, "shard"))
    expected = [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]
    assert collect_sorted_rows(sharded_df, "shard", "slot") == expected


def test_shard_sizes_match_weights_regardless_of_partitioning(records):
    sharded_df = assign_shards(records, [1, 0, 3, 6])
    fractions = {
        shard: count / 20_000
        for shard, count in collect_sorted_rows(sharded_df.groupBy("shard").count())
    }
    assert fractions == pytest.approx({0: 0.1, 2: 0.3, 3: 0.6}, abs=0.015)
    assert_gapless(sharded_df)
    assert collect_sorted_rows(
        assign_shards(records.repartition(7), [1, 0, 3, 6])
    ) == collect_sorted_rows(sharded_df)
    assert_native_plan(sharded_df)


def test_resharding_moves_records_only_to_or_from_the_changed_shard(records):
    reassigned = collect_sorted_rows(
        find_reassigned_records(records, [1] * 9, [1] * 10), "new_shard"
    )
    assert set(reassigned) == {(9,)} and len(reassigned) == pytest.approx(2000, rel=0.1)
    assert set(
        collect_sorted_rows(
            find_reassigned_records(records, [1, 2, 1], [1, 0, 1]), "old_shard"
        )
    ) == {(1,)}
    assert set(
        collect_sorted_rows(
            find_reassigned_records(records, [1, 2, 1], [5, 2, 1]), "new_shard"
        )
    ) == {(0,)}


def test_hot_key_stays_in_one_shard(records):
    sharded_df = assign_shards(
        records.selectExpr("*", "least(doc_id, 50) AS site"), [1] * 4, "site"
    )
    assert sharded_df.filter("site = 50").select("shard").distinct().count() == 1
    assert_gapless(sharded_df)


def test_handles_null_and_duplicate_ids_clashing_columns_and_empty_input(spark):
    ids = [(None,), (None,), (1,), (1,), (2,)]
    docs = with_clashing_columns(make_df(spark, "doc_id bigint", ids))
    sharded_df = assign_shards(docs, [1, 1])
    assert sharded_df.count() == 5
    assert_gapless(sharded_df)
    assert_columns_preserved(sharded_df, "shard", "slot")
    assert assign_shards(docs.limit(0), [1]).isEmpty()


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("nan")], [float("inf")]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        shard_expr("doc_id", weights)


def test_texts_round_trip_through_parquet_and_match_checksums(spark, tmp_path):
    docs = documents(spark, EDGE_CASE_TEXTS)
    write_shards(assign_shards(docs, [1] * 24), str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    stored_rows = collect_sorted_rows(stored_df, "doc_id", "text", "shard", "slot")
    assert [row[1] for row in stored_rows] == EDGE_CASE_TEXTS

    docs.write.parquet(str(tmp_path / "documents.parquet"))
    checksums_df = rendezvous_shards(spark, str(tmp_path))
    assert collect_sorted_rows(
        checksums_df, "doc_id", "size", "text_crc32", "shard", "slot"
    ) == [
        (id, len(raw := (text or "").encode()) + 8, zlib.crc32(raw), shard, slot)
        for id, text, shard, slot in stored_rows
    ]
    assert checksums_df.filter("grown_shard NOT IN (shard, 24)").isEmpty()
