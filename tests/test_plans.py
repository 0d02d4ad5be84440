"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from carbonloom.jobs import gold
from carbonloom.jobs.landing import copy_documents, land_documents, land_pages
from carbonloom.jobs.transform import load_silver
from carbonloom.operators.keys import aggregate, join_nullsafe
from carbonloom.operators.ordering import build_range_predicates
from carbonloom.plans.feeds import ESTIMATES, FACTORS
from carbonloom.plans.report import slice_report
from carbonloom.plans.snapshot import Snapshot
from carbonloom.runtime import materialize, repartition_small_scan, staged
from carbonloom.sources.dataset import Dataset
from carbonloom.sources.paging import PagedSearch
from carbonloom.warehouse.tables import BRONZE_FACTORS
from tests.builders import (
    ESTIMATE_DOCUMENTS,
    FACTOR_DOCUMENTS,
    bronze,
    collect_sorted_rows,
    unreadable,
)


@pytest.fixture
def plan_of(capsys, configure):
    configure({"maxMetadataStringLength": "1000"})

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def test_documents_are_parsed_once_and_deduplicated_before_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(Snapshot(spark, data_dir).silver(ESTIMATES))
    assert plan.count("StructField(emission_factor,") == 1
    shuffle_index = plan.index("Exchange hashpartitioning(factor_id")
    assert "row_number(), 1, Partial" in plan[shuffle_index:]


def test_input_with_enough_partitions_is_not_repartitioned(spark):
    df = spark.range(100, numPartitions=64)
    assert repartition_small_scan(df, "id") is df


def test_join_to_own_aggregate_splits_skewed_partition(spark, configure, plan_of):
    configure(
        {
            "autoBroadcastJoinThreshold": "-1",
            "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(50_000).selectExpr("id", "if(id % 50 = 0, id, NULL) AS key")
    joined_df = join_nullsafe(
        skewed_df, aggregate(skewed_df, ["key"], "min(id) AS lowest"), ["key"]
    )
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in plan_of(joined_df)


def test_gold_uses_bucketed_scans_and_filter_pushdown(
    spark, warehouse, countries, configure, plan_of, monkeypatch
):
    batch = {
        FACTORS: bronze(spark, FACTOR_DOCUMENTS),
        ESTIMATES: bronze(spark, ESTIMATE_DOCUMENTS),
    }
    load_silver(warehouse, batch, countries)
    gold.run_gold(warehouse)
    plan = plan_of(slice_report(warehouse.report()))
    assert all(
        f in plan
        for f in ("In(country_name", "EqualTo(sector_name", "EqualTo(year,2021)")
    )

    configure({"autoBroadcastJoinThreshold": "-1"})
    plans = []

    def capture_plan_and_stage(spark, df):
        plans.append(plan_of(df))
        return staged(spark, df)

    monkeypatch.setattr(gold, "staged", capture_plan_and_stage)
    gold.load_facts(warehouse, source_code="other")
    assert plans[0].count("Bucketed: true") == 3
    assert "hashpartitioning(factor_id" not in plans[0]
    gold.load_facts(warehouse, source_code="other")
    assert (
        plans[1].count("Bucketed: true")
        == plans[1].count("hashpartitioning(factor_id")
        == 1
    )


def test_only_selected_response_bodies_with_duplicates_are_shuffled(
    spark, data_dir, plan_of
):
    dataset = Dataset(spark, data_dir)
    search = PagedSearch(dataset.table("search_responses"), dataset.sectors)
    plan = plan_of(search.records(materialize(search.sound_pages())))
    assert plan.count("Exchange hashpartitioning") == 1
    shuffle_subplan = plan[plan.index("Exchange hashpartitioning") :]
    assert (
        "BroadcastHashJoin" in shuffle_subplan
        and "GreaterThan(copies,1)" in shuffle_subplan
    )


def test_next_bronze_id_is_assigned_without_scanning_bronze(spark, warehouse):
    copy_documents(warehouse, FACTORS, bronze(spark, FACTOR_DOCUMENTS[:2], first_id=70))
    copy_documents(warehouse, FACTORS, bronze(spark, FACTOR_DOCUMENTS[:2], first_id=5))
    with unreadable(warehouse.read(BRONZE_FACTORS).inputFiles()):
        landed_df = land_documents(
            warehouse, FACTORS, bronze(spark, FACTOR_DOCUMENTS[:1])
        )
        assert collect_sorted_rows(landed_df, "bronze_id") == [(72,)]


def test_snapshot_facts_avoid_repeated_factor_deduplication_and_skewed_shuffles(
    spark, data_dir, configure, plan_of
):
    configure({"autoBroadcastJoinThreshold": "32k"})
    plan = plan_of(Snapshot(spark, data_dir).facts)
    assert plan.count("Window [") == 1
    assert not re.search(r"hashpartitioning\((coalesce\()?(region|year)", plan)


def test_replay_range_predicates_are_pushed_down(spark, data_dir, plan_of):
    estimates_df = Dataset(spark, data_dir).table("raw_estimates")
    plan = plan_of(
        estimates_df.filter(build_range_predicates(estimates_df, "bronze_id", 3)[1])
    )
    assert (
        "GreaterThanOrEqual(bronze_id" in plan and "LessThanOrEqual(bronze_id" in plan
    )


def test_land_pages_does_not_shuffle_response_bodies(
    spark, warehouse, data_dir, plan_of, monkeypatch
):
    dataset = Dataset(spark, data_dir)
    search = PagedSearch(dataset.table("search_responses"), dataset.sectors)
    plans = []
    monkeypatch.setattr(
        warehouse, "append", lambda _, df, last_id: plans.append(plan_of(df))
    )
    land_pages(warehouse, search.responses, search.sound_pages())
    assert plans[0].count("Exchange hashpartitioning") == 1
    assert plans[0].count("Inner, BuildRight") == 2
