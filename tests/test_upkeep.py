"""Test bucketing, compaction, restatement, catch-up loads and publishing on synthetic documents."""

from pathlib import Path

import pytest
from pyspark import SparkContext

from carbonloom.jobs.catch_up import catch_up_from_responses
from carbonloom.jobs.compaction import compact_table, count_files, run_compaction
from carbonloom.jobs.dashboard import publish_dashboard, read_dashboard
from carbonloom.jobs.gold import run_gold
from carbonloom.jobs.landing import copy_documents
from carbonloom.jobs.refresh import refresh_charts, read_materialized_charts
from carbonloom.jobs.restatement import run_restatement
from carbonloom.jobs.transform import load_silver
from carbonloom.plans.feeds import FACTORS
from carbonloom.warehouse import tables
from carbonloom.warehouse.arrivals import PendingLoads
from carbonloom.warehouse.catalog import BUCKETS_SETTING, Warehouse
from carbonloom.warehouse.inventory import count_changes_since, record_fingerprints
from tests.builders import (
    time_at,
    bronze,
    estimate,
    factor,
    make_response,
    collect_sorted_rows,
    table,
)

SILVER_FACTORS = tables.SILVER[FACTORS]


def test_bucket_count_uses_config_and_ignores_default_parallelism(spark, monkeypatch):
    default_buckets = Warehouse(spark).buckets
    monkeypatch.setattr(SparkContext, "defaultParallelism", 997)
    assert Warehouse(spark).buckets == default_buckets
    session = spark.newSession()
    session.conf.set(BUCKETS_SETTING, 13)
    scratch_warehouse = Warehouse.scratch(session)
    scratch_warehouse.create(tables.FACT)
    assert scratch_warehouse.bucket_count(tables.FACT) == 13


def test_oversized_batch_increases_bucket_count(spark, warehouse):
    warehouse.file_bytes = 8000
    load_silver(warehouse, {FACTORS: bronze(spark, [factor("first")])})
    [original_row] = collect_sorted_rows(warehouse.read(SILVER_FACTORS))
    assert warehouse.bucket_count(SILVER_FACTORS) == 2
    large_batch = [factor(id, "Later") for id in ["first", *map(str, range(8000))]]
    load_silver(warehouse, {FACTORS: bronze(spark, large_batch)})
    assert warehouse.bucket_count(SILVER_FACTORS) > 4
    stored_rows = collect_sorted_rows(warehouse.read(SILVER_FACTORS))
    assert len(stored_rows) == 8001 and original_row in stored_rows


def test_compaction_preserves_rows_and_allows_subsequent_loads(warehouse, load):
    load([factor("a")], [estimate("a"), estimate("waits")])
    load([factor("b", region="DE"), factor("c")], [estimate("b"), estimate("c")])
    fingerprints = record_fingerprints(warehouse)
    files = list(Path(warehouse.location).rglob("*.parquet"))
    run_compaction(warehouse)
    assert set(collect_sorted_rows(count_files(warehouse), "files")) == {(1,)}
    changes = collect_sorted_rows(
        count_changes_since(warehouse, fingerprints),
        "rows_now - rows_before",
        "rows_changed",
    )
    assert set(changes) == {(0, 0)} and all(file.exists() for file in files)
    assert not PendingLoads(
        warehouse, tables.BRONZE_FACTORS, warehouse.notes(SILVER_FACTORS)
    ).loads

    compact_table(warehouse, tables.FACT, file_bytes=1000)
    assert warehouse.bucket_count(tables.FACT) > 2
    assert collect_sorted_rows(
        load([factor("a", "Repeat"), factor("waits")]), "record_count"
    ) == [(4,)]
    assert collect_sorted_rows(warehouse.facts(), "fact_id", "factor_id")[-1] == (
        4,
        "waits",
    )
    assert warehouse.last_id(tables.BRONZE_FACTORS) == 5


def test_compaction_does_not_rewrite_large_files_from_earlier_loads(spark, warehouse):
    bronze_table = tables.BRONZE_FACTORS
    large_df = copy_documents(
        warehouse, FACTORS, bronze(spark, map(factor, range(5000))).coalesce(1)
    )
    [large_file] = large_df.inputFiles()
    for id in (6000, 7000):
        copy_documents(warehouse, FACTORS, bronze(spark, [factor(id)], first_id=id))
    rows_before = collect_sorted_rows(warehouse.read(bronze_table))
    compact_table(warehouse, bronze_table, file_bytes=50_000)
    files = warehouse.read(bronze_table).inputFiles()
    assert len(files) == 2 and large_file in files
    assert (
        collect_sorted_rows(warehouse.read(bronze_table)) == rows_before
        and warehouse.last_id(bronze_table) == 7000
    )


def test_rewrite_failure_during_table_swap_loses_no_data(spark, warehouse, monkeypatch):
    load_silver(warehouse, {FACTORS: bronze(spark, [factor("a")])})
    rows_before = collect_sorted_rows(warehouse.read(SILVER_FACTORS))
    original_alter = Warehouse._alter

    def fail_on_rename(self, table, clause):
        original_alter(self, table, 1 / 0 if clause.startswith("RENAME") else clause)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Warehouse, "_alter", fail_on_rename)
        warehouse.reshape(SILVER_FACTORS, 5)
    warehouse.setup("silver")
    assert collect_sorted_rows(warehouse.read(SILVER_FACTORS)) == rows_before


def test_restatement_updates_inserts_and_withdraws_facts(warehouse, load, countries):
    ids = ["same", "fixed", "lost"]
    initial_factors = [
        *map(factor, ids),
        factor("found", sector=None),
        factor("dated", year=2019),
    ]
    load(
        initial_factors, [*map(estimate, [*ids, "found"]), estimate("dated", year=2019)]
    )
    updated_factors = [
        factor("lost", sector=None),
        factor("found", sector="New"),
        factor("dated"),
    ]
    load(
        updated_factors,
        [estimate("fixed", 600), estimate("same", "400.0")],
        time_at(days=1),
    )
    load([], [estimate("fixed", 999)], time_at(days=-1))
    refresh_charts(warehouse)

    def get_audit_fields():
        facts = collect_sorted_rows(
            warehouse.facts(), "factor_id", "fact_id", "created", "modified"
        )
        return {id: fields for id, *fields in facts}

    before = get_audit_fields()
    assert collect_sorted_rows(run_restatement(warehouse, countries)) == [
        ("upstream.dated", "withdrawn"),
        ("upstream.fixed", "updated"),
        ("upstream.found", "inserted"),
        ("upstream.lost", "withdrawn"),
        ("upstream.same", "unchanged"),
    ]
    after = get_audit_fields()
    assert set(after) == {"same", "fixed", "found"} and after["found"][0] == 5
    assert after["same"] == before["same"] and after["fixed"][:2] == before["fixed"][:2]
    assert after["fixed"][2] > before["fixed"][2]
    refresh_charts(warehouse)
    for result_df in (warehouse.report(), read_materialized_charts(warehouse)):
        assert collect_sorted_rows(result_df, "sector_name", "avg_co2e") == [
            ("Energy", 500),
            ("New", 400),
        ]

    run_gold(warehouse)
    assert set(
        collect_sorted_rows(run_restatement(warehouse, countries), "action")
    ) == {("unchanged",)}
    assert get_audit_fields() == after


def test_catch_up_attributes_response_to_returned_factor_id(
    spark, warehouse, load, countries
):
    shared_activity_factors = [
        factor(id, activity_id="shared", region=None) for id in ("t1", "t2")
    ]
    load(
        [*shared_activity_factors, *map(factor, ["asked", "named", "refused", "done"])],
        [estimate("done")],
    )
    responses = [
        make_response(1, "shared", estimate("t1"), region=None, status=500),
        make_response(2, "shared", estimate("t1"), region=None, energy=5),
        *[make_response(3, "shared", estimate("t2", region=None), region=None)] * 2,
        make_response(4, "shared", estimate("t1"), region=None),
        make_response(5, "act-refused", {"error": "no_match"}),
        make_response(6, "act-asked", "[]"),
        make_response(7, "act-asked", estimate("named")),
    ]
    requests_df = catch_up_from_responses(
        warehouse, table(spark, "request_replies", responses), countries
    )
    assert collect_sorted_rows(requests_df.drop("region", "year", "chunk_no")) == [
        ("act-asked", 1, 7, "named", 0, 0),
        ("act-named", 1, None, None, 1, 1),
        ("act-refused", 1, 5, None, 0, 0),
        ("shared", 2, 3, "t2", 1, 0),
    ]
    landed_rows = collect_sorted_rows(
        warehouse.read(tables.BRONZE_ESTIMATES), "bronze_id", "origin_id"
    )
    assert [origin_id for _, origin_id in landed_rows] == [1, 3, 7, 5]


def test_dashboard_page_has_table_and_chart_or_no_data_notice(
    spark, warehouse, load, tmp_path
):
    factors = [
        factor("a"),
        factor("b", "Steam"),
        factor("c", "Rail", "Transport", "FR", 2022),
    ]
    load(
        factors, [estimate("a", 100), estimate("b", None), estimate("c", 7, "FR", 2022)]
    )
    publish_dashboard(warehouse, str(tmp_path / "pages"), ["United States"])
    columns = ["part", "country_name", "sector_name", "year", "avg_co2e"]
    assert collect_sorted_rows(
        read_dashboard(spark, str(tmp_path / "pages")), *columns
    ) == [
        ("chart", "United States", "Energy", 2021, 100),
        ("no_data", None, "Energy", 2022, None),
        ("no_data", None, "Transport", 2021, None),
        ("no_data", None, "Transport", 2022, None),
        ("option", "France", None, None, None),
        ("option", "United States", None, None, None),
        ("option", None, "Energy", None, None),
        ("option", None, "Transport", None, None),
        ("option", None, None, 2021, None),
        ("option", None, None, 2022, None),
        ("table", "United States", "Energy", 2021, 100),
        ("table", "United States", "Energy", 2021, None),
    ]
