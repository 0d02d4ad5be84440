"""Test queries against hand-computed results. All documents, including invalid ones, are synthetic."""

import json

import pyarrow.parquet as pq
import pytest

from carbonloom.analytics import queries as analytics
from carbonloom.plans import queries as plans
from carbonloom.quality import queries as quality
from carbonloom.sources import queries as sources
from carbonloom.sources.dataset import SCHEMAS
from tests.builders import (
    COUNTRIES,
    ESTIMATE_DOCUMENTS,
    FACTOR_DOCUMENTS,
    arrow_table,
    to_json_text,
    time_at,
    estimate,
    make_estimate_call,
    factor,
    make_page,
    collect_sorted_rows,
    make_search_call,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a query runner that assigns documents ids from 1 and fetch times decreasing hourly."""

    def to_raw_rows(docs):
        return [
            (id, None, to_json_text(doc), time_at(hours=-id))
            for id, doc in enumerate(docs, 1)
        ]

    def approx_if_float(value):
        return (
            pytest.approx(value, rel=1e-9, abs=1e-15)
            if isinstance(value, float)
            else value
        )

    def run_query(query, factors=(), estimates=(), columns=(), **extra_tables):
        inputs = {
            "raw_factors": to_raw_rows(factors),
            "raw_estimates": to_raw_rows(estimates),
        }
        inputs |= {
            "countries": COUNTRIES,
            "sectors": [("Energy", 2), ("Water", 1)],
            **extra_tables,
        }
        for name, rows in inputs.items():
            pq.write_table(
                arrow_table(SCHEMAS[name], rows), tmp_path / f"{name}.parquet"
            )
        return [
            tuple(map(approx_if_float, row))
            for row in collect_sorted_rows(query(spark, str(tmp_path)), *columns)
        ]

    return run_query


def with_factor_fields(document, **overrides):
    return {**document, "emission_factor": document["emission_factor"] | overrides}


def make_fact_builder(
    co2e, region="US", year=2021, name="Grid", sector="Energy", **estimate_kwargs
):
    return lambda id: (
        factor(id, name, sector, region, year),
        estimate(id, co2e, region, year, **estimate_kwargs),
    )


def documents(*fact_builders):
    """Build the factor and estimate documents from the given fact builders."""
    return zip(*(build(f"f{n}") for n, build in enumerate(fact_builders)))


def test_implied_vs_published_one_percent_tolerance_is_inclusive(run):
    cases = {
        "above": (1, 1010, "kg/kWh", "agrees"),
        "below": (0.1, 99, "kg/kWh", "agrees"),
        "beyond": (1, 1010.001, "kg/kWh", "differs"),
        "case": (1, 1000, "kg/KWH", "other_unit"),
        "negative": (-2, -2020, "kg/kWh", "agrees"),
        "no unit": (1, 1000, None, "other_unit"),
        "short": (1, 989.999, "kg/kWh", "differs"),
        "tiny": (4e-7, 0.000404, "kg/kWh", "agrees"),
        "unknown": (1, None, "kg/kWh", None),
        "unpublished": (None, 1000, "kg/kWh", None),
        "zero": (0, 0, "kg/kWh", "agrees"),
    }
    factors = [factor(id, factor=case[0], unit=case[2]) for id, case in cases.items()]
    estimates = [estimate(id, case[1]) for id, case in cases.items()]
    actual = run(
        quality.implied_vs_published, factors, estimates, ["factor_id", "verdict"]
    )
    assert actual == [(id, case[3]) for id, case in cases.items() if case[3]]


def test_implied_factor_is_mean_of_ratios(run):
    amounts = {
        "a": (400, 1000),
        "b": (10, 10),
        "c": (None, 1),
        "d": (5, 0),
        "e": (-200, 1000),
    }
    estimates = [
        with_factor_fields(estimate(id, co2e, value=value), activity_id="x")
        for id, (co2e, value) in amounts.items()
    ]
    estimates += [
        estimates[1],
        with_factor_fields(estimate("f", None), activity_id="X"),
    ]
    estimates += [
        with_factor_fields(estimate("g", 0.0004, year=None), activity_id=None)
    ]
    assert run(analytics.implied_factor, [], estimates) == [
        ("X", 2021, "kg", "kWh", 1, 0, None, None, None),
        ("x", 2021, "kg", "kWh", 5, 3, 0.4, -0.2, 1),
        (None, None, "kg", "kWh", 1, 1, 4e-7, 4e-7, 4e-7),
    ]


def test_country_ranking_assigns_same_rank_to_ties(run):
    us_facts = [
        make_fact_builder(100),
        make_fact_builder(300, "US-CA"),
        make_fact_builder(500, name="Steam"),
        make_fact_builder(None, name="Steam"),
    ]
    excluded_facts = [
        make_fact_builder(1, "GLOBAL"),
        make_fact_builder(1, "BE", co2e_unit="t"),
        make_fact_builder(None, "NA"),
    ]
    docs = documents(
        *us_facts,
        make_fact_builder(350, "DE"),
        make_fact_builder(10, "FR"),
        make_fact_builder(900, "CA"),
        *excluded_facts,
    )
    assert [row[2:] for row in run(analytics.country_ranking, *docs)] == [
        ("Canada", 900, 900, 1, 4, 4),
        ("France", 10, 10, 1, 1, 4),
        ("Germany", 350, 350, 1, 2, 4),
        ("United States", 350, 300, 3, 2, 4),
    ]


def test_country_adjusted_intensity_controls_for_activity_mix(run):
    shared_activity_facts = [
        make_fact_builder(1),
        make_fact_builder(100, name="Steam"),
        make_fact_builder(4, "DE"),
        make_fact_builder(400, "DE", name="Steam"),
    ]
    excluded_facts = [
        make_fact_builder(0),
        make_fact_builder(-5),
        make_fact_builder(9, name=None),
        make_fact_builder(9, "BE", co2e_unit="KG"),
    ]
    docs = documents(
        *shared_activity_facts,
        make_fact_builder(640, "GLOBAL", name="Smelter"),
        *excluded_facts,
    )
    assert run(analytics.country_adjusted_intensity, *docs) == [
        ("Germany", 2, 1, 2),
        ("United States", 2, 0.25, 0.5),
        ("Unknown", 1, 16, 1),
    ]


def test_year_over_year_compares_with_last_reported_year(run):
    co2e_by_year = {2018: 0, 2019: None, 2020: 200, 2023: 100}
    series = [
        make_fact_builder(co2e, year=year, name=None)
        for year, co2e in co2e_by_year.items()
    ]
    columns = ["year", "avg_factor", "previous_year", "previous_factor", "factor_ratio"]
    assert run(
        analytics.year_over_year,
        *documents(*series, make_fact_builder(7, name="")),
        columns,
    ) == [
        (2018, 0, None, None, None),
        (2020, 0.2, 2018, 0, None),
        (2021, 0.007, None, None, None),
        (2023, 0.1, 2020, 0.2, 0.5),
    ]


def test_intensity_trend_requires_three_years_and_allows_negative_forecast(run):
    series = {
        "Falling": [(2019, 350), (2020, 200), (2020, 300), (2022, 50)],
        "Flat": [(2019, 100), (2020, 100), (2021, 100)],
        "Short": [(2019, 1), (2020, 2), (2021, None)],
    }
    facts = [
        make_fact_builder(co2e, "US", year, name)
        for name in series
        for year, co2e in series[name]
    ]
    columns = [
        "emission_factor_name",
        "year_count",
        "last_year",
        "slope",
        "next_factor",
    ]
    assert run(analytics.intensity_trend, *documents(*facts), columns) == [
        ("Falling", 3, 2022, -0.1, -0.05),
        ("Flat", 3, 2021, 0, 0.1),
    ]


def test_energy_intensity_is_median_after_unit_conversion(run):
    docs = documents(
        make_fact_builder(400),
        make_fact_builder(0.2, value=1, unit="MWh", co2e_unit="t"),
        make_fact_builder(100, value=3.6, unit="MJ", co2e_unit="g"),
        make_fact_builder(9000, co2e_unit=" KG "),
        make_fact_builder(5, value=0),
        make_fact_builder(5, "DE", unit="km"),
    )
    assert run(analytics.energy_intensity, *docs) == [
        ("Germany", 2021, 1, 0, None),
        ("United States", 2021, 5, 4, 0.3),
    ]


CHART_FACTS = [
    make_fact_builder(100),
    make_fact_builder(300),
    make_fact_builder(500, name="Steam"),
    make_fact_builder(None, "DE"),
]
SELECTIONS = [
    *[
        (
            1,
            ["United States", "United States", "Germany", "France", None],
            "Energy",
            2021,
            time_at(),
        )
    ]
    * 2,
    (2, [], "Energy", 2021, time_at()),
    (3, None, "Energy", 2021, time_at()),
    (4, ["united states", "France"], "Energy", 2021, time_at(days=1)),
    (5, ["United States"], None, 2021, time_at()),
]


def test_selection_charts_returns_country_rows_or_one_placeholder_row(run):
    assert run(
        plans.selection_charts,
        *documents(*CHART_FACTS),
        dashboard_selections=SELECTIONS,
    ) == [
        (1, "Germany", None, 1),
        (1, "United States", 350, 2),
        *((id, None, None, 0) for id in (2, 3, 4, 5)),
    ]


def test_unserved_choices_count_each_selection_once(run):
    assert run(
        plans.unserved_choices,
        *documents(*CHART_FACTS),
        dashboard_selections=SELECTIONS,
    ) == [
        ("Energy", 2021, "France", 2, time_at(days=1)),
        ("Energy", 2021, "united states", 1, time_at(days=1)),
    ]


def test_report_rollup_subtotals_average_facts_per_unit(run):
    facts = [
        make_fact_builder(1),
        make_fact_builder(2),
        make_fact_builder(6, year=2022, name="grid"),
    ]
    facts.append(make_fact_builder(None, name=None, co2e_unit=None))
    kg_stats = (3, 2, 3, 1, 6)
    null_unit_stats = (1, 0, None, None, None)
    country = "United States"
    assert run(plans.report_rollup, *documents(*facts)) == [
        (0, "kg", None, None, None, *kg_stats),
        (0, None, None, None, None, *null_unit_stats),
        (1, "kg", country, None, None, *kg_stats),
        (1, None, country, None, None, *null_unit_stats),
        (2, "kg", country, "Energy", None, *kg_stats),
        (2, None, country, "Energy", None, *null_unit_stats),
        (3, "kg", country, "Energy", 2021, 2, 1, 1.5, 1, 2),
        (3, "kg", country, "Energy", 2022, 1, 1, 6, 6, 6),
        (3, None, country, "Energy", 2021, *null_unit_stats),
    ]


def test_catalog_diff_compares_with_first_valid_new_record(run):
    def make_search_body(*records):
        return {"total_results": len(records), "results": records}

    stored_factors = [factor("same", None, factor=1), factor("changed"), factor("gone")]
    water_body = make_search_body(
        factor("changed", year="x"), factor("changed", "grid", region=None)
    )
    energy_body = make_search_body(
        factor("changed"), factor("same", None, factor="1.0"), factor("Same")
    )
    calls = [
        make_search_call(1, 1, energy_body),
        make_search_call(2, 1, water_body, sector="Water"),
        make_search_call(
            3, 1, {"total_results": 2, "results": [factor("of a failed run")]}, run=2
        ),
    ]
    assert run(quality.catalog_diff, stored_factors, search_responses=calls) == [
        ("Same", "added", []),
        ("changed", "changed", ["name", "region"]),
        ("gone", "not_seen", []),
        ("same", "same", []),
    ]


def test_duplicates_conflict_only_if_typed_values_differ(run):
    equivalent_factors = [
        factor("a", factor=1),
        factor("a", year=" 2021", factor="1.0", unread=True),
    ]
    conflicting_factors = [
        factor("b", year="x"),
        *(factor("b", name) for name in ("", "", None, "x", None)),
    ]
    estimates = [estimate("a", 1), estimate("a", 2), estimate("b")]
    assert run(
        quality.duplicate_conflicts, equivalent_factors + conflicting_factors, estimates
    ) == [
        ("estimates", "a", 2, 2, 1, 1, 2),
        ("factors", "b", 5, 3, 4, 3, 6),
    ]


def test_fact_lineage_uses_lowest_valid_id_not_earliest_fetch_time(run):
    factors = [
        factor("a", year="x"),
        factor("a", source="First"),
        factor("a", source="Second"),
    ]
    estimates = [estimate("a"), estimate("a", "n/a"), estimate("unmatched")]
    assert run(quality.fact_lineage, factors, estimates) == [
        ("upstream.a", "First", 2, time_at(hours=-2), 2, 1, time_at(hours=-1), 1)
    ]


def test_estimate_coverage_counts_each_stage_from_factors_to_facts(run):
    factors = [*FACTOR_DOCUMENTS, factor("unasked")]
    assert run(quality.estimate_coverage, factors, ESTIMATE_DOCUMENTS) == [
        ("Canada", "Energy", 1, 1, 1, 1, 1),
        ("France", "Transport", 1, 0, 0, 0, None),
        ("France", None, 1, 1, 1, 0, 0),
        ("United States", "Energy", 5, 5, 4, 3, 0.6),
        ("Unknown", "Energy", 1, 1, 1, 1, 1),
        (None, "Energy", 1, 1, 1, 0, 0),
    ]


def test_unknown_regions_suggests_country_from_first_letters(run):
    region_codes = [" us", "US_N", "US_N", "-US", "GLOBAL", "", "US-CA"]
    factors = [
        *(factor(n, region=code) for n, code in enumerate(region_codes)),
        factor(0, region="USA"),
    ]
    assert run(quality.unknown_regions, factors, [estimate(6, region="GLOBAL")]) == [
        ("", 1, 0, None),
        (" us", 1, 0, "United States"),
        ("-US", 1, 0, "United States"),
        ("GLOBAL", 1, 1, None),
        ("USA", 0, 0, None),
        ("US_N", 2, 0, "United States"),
    ]


def test_redundant_requests_groups_factors_with_null_region(run):
    source_by_id = {"a": "S", "B": "S", "c": None}
    factors = [
        factor(id, region=None, activity_id="x", source=source_by_id[id])
        for id in source_by_id
    ]
    factors.append(factors[0] | {"id": "d", "region": ""})
    factors.append(factors[0] | {"id": "e", "unit_type": "Mass"})
    factors += [factor(id, activity_id=None) for id in ("f", "g")]
    actual = run(quality.redundant_requests, factors, [estimate("a"), estimate("a")])
    assert actual == [("x", None, 2021, 3, 1, 1, "B")]


def test_estimate_backlog_splits_requests_into_chunks_of_100(run):
    same_activity_factors = [
        factor(id, activity_id="act-0") for id in ("estimated", "twin")
    ]
    factors = [
        same_activity_factors[0],
        *map(factor, range(101)),
        same_activity_factors[1],
        factor("x", activity_id=None),
    ]
    columns = ["first_bronze_id", "activity_id", "waiting_factors", "chunk_no"]
    actual = run(quality.estimate_backlog, factors, [estimate("estimated")], columns)
    assert actual[0] == (2, "act-0", 2, 0)
    assert actual[99:] == [(101, "act-99", 1, 0), (102, "act-100", 1, 1)]


def test_estimate_factor_mismatch_returns_one_row_per_mismatched_field(run):
    estimates = [
        with_factor_fields(estimate("same"), name="Grid"),
        estimate("unpaired"),
    ]
    estimates.append(
        with_factor_fields(
            estimate("off", region="us", year=None), name="Grid ", source=""
        )
    )
    assert run(
        quality.estimate_factor_mismatch, [factor("same"), factor("off")], estimates
    ) == [
        ("off", "name", "Grid", "Grid "),
        ("off", "region", "US", "us"),
        ("off", "source", None, ""),
        ("off", "year", "2021", None),
    ]


def test_layer_reconciliation_accounts_for_every_row(run):
    factors = ["{cut", factor("f1", year="x"), *FACTOR_DOCUMENTS]
    counts = {}
    for stage, outcome, count in run(
        quality.layer_reconciliation, factors, ESTIMATE_DOCUMENTS
    ):
        counts.setdefault(stage, {})[outcome] = count
    assert counts == {
        "bronze_factors": dict(
            kept=9, duplicate=1, null_id=1, bad_cast=1, malformed_json=1
        ),
        "bronze_estimates": dict(kept=10, duplicate=1, null_id=1),
        "silver_estimates": dict(
            loaded=6, no_factor=1, no_region=1, no_sector=1, no_year=1
        ),
    }


def test_ingest_progress_counts_id_as_new_once_per_scan(run):
    second_page = {
        "total_results": 9,
        "results": [*map(factor, ["f1", "F1", "F1", None])],
    }
    pages = [make_page(2, 9), second_page, make_page(0, 5), make_page(1, 9)]
    calls = [make_search_call(n, n, body) for n, body in enumerate(pages, start=1)]
    calls.append(make_search_call(5, 1, make_page(2, None), sector="Water"))
    assert run(sources.ingest_progress, search_responses=calls + calls[:1]) == [
        (1, "Energy", 1, 2, 2, 2, 7),
        (1, "Energy", 2, 4, 6, 1, 3),
        (1, "Energy", 3, 0, 6, 0, 0),
        (1, "Water", 1, 2, 2, 2, None),
    ]


def test_batch_estimate_matches_results_to_requests_by_activity_not_position(run):
    results = [estimate("f7"), estimate("f7"), {"error": "no_match"}, estimate("f150")]
    estimate_calls = [
        make_estimate_call(1, 0, '{"results": ['),
        *[make_estimate_call(2, 0, {"results": results})] * 2,
        make_estimate_call(3, 0, {"results": []}),
        make_estimate_call(4, 1, {"results": results}, status=429),
        make_estimate_call(5, 2, {"results": [estimate("f200")]}),
        make_estimate_call(6, 3, {"results": results}),
    ]
    search_calls = [make_search_call(1, 1, make_page(201, 201))]
    assert run(
        sources.batch_estimate,
        search_responses=search_calls,
        estimate_responses=estimate_calls,
    ) == [
        (1, 0, 100, 2, 4, 1, 99, 4),
        (1, 1, 100, None, 0, 0, 100, 4),
        (1, 2, 1, 5, 1, 0, 0, 5),
    ]


def test_estimate_requests_includes_every_energy_document_with_activity_id(run):
    eligible_factors = [
        factor(None, sector="Water", year=" 2020 "),
        *[factor("a", region=None, year=2.5)] * 2,
    ]
    skipped_factors = [
        factor("b", unit_type="energy"),
        factor("c", activity_id=None),
        "{cut",
    ]
    actual = run(plans.estimate_requests, eligible_factors + skipped_factors)
    assert [row[:-1] for row in actual] == [
        (1, "act-None", "20.20", "US", 2020, 1000, "kWh"),
        *((id, "act-a", "20.20", None, None, 1000, "kWh") for id in (2, 3)),
    ]
    selector = {
        "activity_id": "act-a",
        "data_version": "20.20",
        "region": None,
        "year": None,
    }
    assert json.loads(actual[1][-1]) == {
        "emission_factor": selector,
        "parameters": {"energy": 1000, "energy_unit": "kWh"},
    }
