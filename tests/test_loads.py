"""Tests for the silver and gold loads, using a synthetic catalog."""

from decimal import Decimal
from pathlib import Path

import pytest

from carbonloom.jobs import gold, transform
from carbonloom.jobs.corrections import apply_corrections, get_current_factors
from carbonloom.jobs.dashboard import run_dashboard
from carbonloom.jobs.gold import run_gold
from carbonloom.jobs.landing import land_documents
from carbonloom.jobs.refresh import (
    refresh_charts,
    read_materialized_charts,
    read_materialized_report,
)
from carbonloom.jobs.stages import run_stages
from carbonloom.jobs.strict import run_strict_load
from carbonloom.plans.feeds import ESTIMATES, FACTORS
from carbonloom.plans.snapshot import Catalog
from carbonloom.quality.integrity import check_warehouse
from carbonloom.quality.reconciliation import find_unmatched_estimates
from carbonloom.settings import Selection
from carbonloom.warehouse import tables
from carbonloom.warehouse.catalog import Warehouse
from carbonloom.warehouse.inventory import (
    count_changes_since,
    count_rows,
    record_fingerprints,
)
from tests.builders import (
    ESTIMATE_DOCUMENTS,
    FACTOR_DOCUMENTS,
    time_at,
    bronze,
    estimate,
    factor,
    collect_sorted_rows,
    unreadable,
)


def test_initial_load_produces_expected_report_and_chart(warehouse, load):
    report = load(FACTOR_DOCUMENTS, ESTIMATE_DOCUMENTS)
    small_co2e = Decimal("0.0004")
    assert collect_sorted_rows(report.drop("co2e_unit")) == [
        (
            "Canada",
            "Energy",
            2021,
            "Grid",
            "kWh",
            0.0004,
            small_co2e,
            small_co2e,
            pytest.approx(4e-7),
            1,
        ),
        ("France", "Transport", 2022, "Truck", "kWh", 10, 10, 10, None, 1),
        (
            "United States",
            "Energy",
            2021,
            "Grid",
            "kWh",
            300,
            200,
            400,
            pytest.approx(0.3),
            2,
        ),
        ("United States", "Energy", 2021, "Steam", "MMBTU", 100, 100, 100, 25, 1),
        ("Unknown", "Energy", 2021, "Grid", "kWh", 500, 500, 500, 0.5, 1),
    ]

    dashboard = run_dashboard(warehouse)
    assert dashboard.chart.collect() == [
        ("Canada", 0.0004, 1),
        ("United States", 200, 2),
    ]
    years = dashboard.options.filter("facet = 'year'")
    assert collect_sorted_rows(years, "sort_order", "value") == [
        (1, "2021"),
        (2, "2022"),
    ]
    assert not dashboard.is_empty
    assert run_dashboard(warehouse, Selection(countries=())).is_empty
    assert run_dashboard(warehouse, Selection(sector="energy")).is_empty

    catalog_tables = (tables.SILVER[FACTORS], tables.REGIONS, tables.YEAR_DIM)
    catalog = Catalog(*map(warehouse.read, catalog_tables))
    unmatched_df = find_unmatched_estimates(
        warehouse.read(tables.SILVER[ESTIMATES]), catalog
    )
    assert collect_sorted_rows(unmatched_df, "factor_id", "reason") == [
        ("f7", "no_sector"),
        ("f8", "no_region"),
        ("f9", "no_year"),
        ("fX", "no_factor"),
    ]


def test_rerun_appends_to_bronze_and_is_idempotent_downstream(warehouse, load):
    load(FACTOR_DOCUMENTS, ESTIMATE_DOCUMENTS)
    before = record_fingerprints(warehouse)
    load(FACTOR_DOCUMENTS, ESTIMATE_DOCUMENTS)
    assert collect_sorted_rows(count_changes_since(warehouse, before)) == [
        ("bronze.emission_factors", 11, 22, 0),
        ("bronze.estimates", 12, 24, 0),
        ("gold.emission_factors_fact", 6, 6, 0),
        ("gold.region_dim", 7, 7, 0),
        ("gold.sector_dim", 3, 3, 0),
        ("gold.year_dim", 2, 2, 0),
        ("silver.emission_factors", 9, 9, 0),
        ("silver.estimates", 10, 10, 0),
        ("silver.regions", 7, 7, 0),
    ]


def test_later_batch_adds_dimension_members_and_loads_pending_estimates(
    warehouse, load, in_blocks
):
    load(FACTOR_DOCUMENTS, ESTIMATE_DOCUMENTS)
    before = record_fingerprints(warehouse)
    new_factor = factor("new", region="AU", year=2019)
    load([factor("f1", "Corrected"), factor("fX", sector=""), new_factor])

    assert count_changes_since(warehouse, before).filter("rows_changed > 0").isEmpty()
    regions = warehouse.read(tables.REGION_DIM)
    assert collect_sorted_rows(regions, "region_dim_id", "region_code")[-1] == (8, "AU")
    sectors = warehouse.read(tables.SECTOR_DIM).filter(
        "source_system_key = 'upstream.'"
    )
    assert collect_sorted_rows(sectors, "sector_name") == [("",), (None,)]
    facts = collect_sorted_rows(warehouse.facts(), "fact_id", "factor_id")
    assert [fact_id for fact_id, _ in facts] == list(range(1, 9))
    assert {factor_id for _, factor_id in facts[6:]} == {"fX", "f9"}
    assert check_warehouse(warehouse).isEmpty()


def test_transform_reads_only_new_loads(spark, warehouse, countries, monkeypatch):
    batches = []
    monkeypatch.setattr(
        transform, "load_silver", lambda _, batch, *args: batches.append(batch)
    )
    for id in ("a", "b"):
        land_documents(warehouse, FACTORS, bronze(spark, [factor(id)]))
        transform.run_transform(warehouse, countries)
        transform.run_transform(warehouse, countries)
    assert [collect_sorted_rows(batch[FACTORS], "bronze_id") for batch in batches] == [
        [(1,)],
        [(2,)],
    ]


def test_incremental_gold_load_processes_only_new_and_pending_estimates(
    warehouse, load, monkeypatch
):
    load([factor("a"), factor("b")], [estimate("a"), estimate("waits")])
    old_files = {
        file
        for table in (tables.SILVER[ESTIMATES], tables.FACT)
        for file in warehouse.read(table).inputFiles()
    }
    processed_ids = []
    original_with_dimension_ids = gold.with_dimension_ids

    def spy(warehouse, estimates, *args):
        processed_ids.extend(collect_sorted_rows(estimates, "factor_id"))
        return original_with_dimension_ids(warehouse, estimates, *args)

    monkeypatch.setattr(gold, "with_dimension_ids", spy)
    transform.load_silver(
        warehouse, {ESTIMATES: bronze(warehouse.spark, [estimate("b")])}
    )
    with unreadable(old_files):
        run_gold(warehouse)
    assert processed_ids == [("b",), ("waits",)]
    assert collect_sorted_rows(
        warehouse.read(tables.WAITING_ESTIMATES), "factor_id"
    ) == [("waits",)]
    assert collect_sorted_rows(warehouse.facts(), "fact_id", "factor_id") == [
        (1, "a"),
        (2, "b"),
    ]


def test_gold_load_recovers_from_partial_fact_write(warehouse, load, monkeypatch):
    load([factor("first")], [estimate("first"), estimate("f0")])
    original_append = Warehouse.append

    def append_with_partial_failure(self, table, df, last_id=None):
        if table == tables.FACT:
            original_append(self, table, df.filter("fact_id <= 4"))
            raise ZeroDivisionError
        return original_append(self, table, df, last_id)

    ids = [f"f{n}" for n in range(6)]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Warehouse, "append", append_with_partial_failure)
        load([*map(factor, ids)], [*map(estimate, ids)])
    partial_rows = collect_sorted_rows(warehouse.read(tables.FACT))
    run_gold(warehouse)
    facts = warehouse.read(tables.FACT)
    assert len(partial_rows) == 4 and collect_sorted_rows(facts)[:4] == partial_rows
    assert collect_sorted_rows(facts, "fact_id") == [(id,) for id in range(1, 8)]
    assert collect_sorted_rows(facts, "factor_id") == [(id,) for id in [*ids, "first"]]


def test_pending_estimate_removed_by_reset_is_not_loaded(warehouse, load):
    load([factor("a")], [estimate("a"), estimate("gone")])
    warehouse.truncate("bronze")
    warehouse.reset("silver")
    load([factor("a"), factor("gone"), factor("b")], [estimate("a"), estimate("b")])
    assert collect_sorted_rows(warehouse.facts(), "fact_id", "factor_id") == [
        (1, "a"),
        (2, "b"),
    ]


def test_quarantine_deduplicates_documents_after_ids_restart(spark, warehouse):
    # Intentionally malformed JSON.
    for text in ("{bad", "{bad", "{worse"):
        transform.load_silver(warehouse, {FACTORS: bronze(spark, [text])})
    rejected = collect_sorted_rows(
        warehouse.read(tables.QUARANTINE[FACTORS]), "bronze_id", "raw_data"
    )
    assert rejected == [(1, "{bad"), (1, "{worse")]


@pytest.mark.parametrize("clear", ["truncate", "reset"])
def test_clearing_layer_restarts_ids_and_preserves_files_and_other_layers(
    spark, warehouse, load, clear
):
    getattr(warehouse, clear)("gold")
    load([factor("f1")], [estimate("f1")])
    before = record_fingerprints(warehouse)
    files = list(Path(warehouse.location).rglob("*.parquet"))
    getattr(warehouse, clear)("gold")
    getattr(warehouse, clear)("bronze")
    assert files and all(file.exists() for file in files)
    counts = set(collect_sorted_rows(count_rows(warehouse), "layer", "row_count"))
    assert counts == {("bronze", 0), ("silver", 1), ("gold", 0)}

    run_gold(warehouse, source_code="other")
    land_documents(warehouse, FACTORS, bronze(spark, [factor("f2")], first_id=50))
    assert collect_sorted_rows(warehouse.facts(), "fact_id", "source_system_key") == [
        (1, "other.f1")
    ]
    assert collect_sorted_rows(
        warehouse.read(tables.BRONZE_FACTORS), "bronze_id", "origin_id"
    ) == [(1, 50)]
    assert (
        count_changes_since(warehouse, before).filter("rows_changed = 1").count() == 6
    )


def test_strict_load_rejects_entire_utc_day_with_invalid_rows(spark, warehouse):
    batches = [
        bronze(
            spark,
            [factor("a", "refused"), factor(None), factor("b", year="x")],
            1,
            time_at(),
        ),
        bronze(
            spark, [factor("a", "first"), factor("a", "repeat")], 20, time_at(hours=12)
        ),
        bronze(spark, [factor("a", "late"), factor("b", "new")], 10, time_at(hours=36)),
    ]
    results = run_strict_load(
        warehouse, FACTORS, batches[0].union(batches[1]).union(batches[2])
    )
    assert collect_sorted_rows(results) == [
        (time_at().date(), 3, 2, 2, False, 0),
        (time_at(days=1).date(), 2, 0, None, True, 1),
        (time_at(days=2).date(), 2, 0, None, True, 1),
    ]
    assert collect_sorted_rows(warehouse.read(tables.SILVER[FACTORS]), "name") == [
        ("first",),
        ("new",),
    ]


def test_corrections_upsert_only_new_or_changed_rows(spark, warehouse):
    apply_corrections(
        warehouse, bronze(spark, [factor("same", factor=1), factor("fixed")])
    )
    corrections = [factor("same", factor="1.0"), factor("fixed", None), factor("new")]
    batch = bronze(spark, corrections, 10, time_at(days=1))
    assert collect_sorted_rows(apply_corrections(warehouse, batch)) == [
        ("fixed", "updated"),
        ("new", "inserted"),
        ("same", "unchanged"),
    ]
    assert set(collect_sorted_rows(apply_corrections(warehouse, batch), "action")) == {
        ("unchanged",)
    }
    assert collect_sorted_rows(
        get_current_factors(warehouse), "factor_id", "name", "created", "modified"
    ) == [
        ("fixed", None, time_at(), time_at(days=1)),
        ("new", "Grid", time_at(days=1), time_at(days=1)),
        ("same", "Grid", time_at(), time_at()),
    ]


def test_refresh_counts_each_fact_once_and_sums_exactly(warehouse, load):
    def load_amounts(amounts):
        load(
            [factor(id, None) for id in amounts],
            [estimate(*pair) for pair in amounts.items()],
        )
        refresh_charts(warehouse)

    load_amounts({f"up{n}": 9e17 for n in range(200)} | {"small": 0.25})
    load_amounts({f"down{n}": -9e17 for n in range(200)})
    refresh_charts(warehouse)
    report = warehouse.report()
    assert collect_sorted_rows(
        read_materialized_report(warehouse).select(report.columns).drop("avg_factor")
    ) == collect_sorted_rows(report.drop("avg_factor"))
    expected_row = ("Energy", 2021, "United States", 0.25 / 401, 1, 401)
    assert collect_sorted_rows(read_materialized_charts(warehouse)) == [expected_row]


def test_stages_validate_inputs_before_writing(warehouse):
    for stages in (["extract"], ["transform"], ["polish"]):
        with pytest.raises(ValueError):
            run_stages(warehouse, stages)
    assert not warehouse.exists(tables.FACT)
