"""Tests for pagination, request chunking and bronze ingestion, using synthetic saved API calls."""

import json

import pytest

from carbonloom.jobs.extract import (
    FAILED_CALL_COLUMNS,
    ExtractionFailed,
    require_success,
    resume_extract,
    resume_search,
    run_extract,
)
from carbonloom.plans.feeds import FACTORS, parse_documents
from carbonloom.plans.requests import chunk_requests
from carbonloom.settings import ExtractOptions
from carbonloom.sources.lookups import list_sectors
from carbonloom.sources.paging import PagedSearch
from carbonloom.sources.replies import SEARCH, report_failures, summarise_calls
from carbonloom.sources.service import SavedService
from carbonloom.warehouse import tables
from carbonloom.warehouse.revisions import VersionedTable
from tests.builders import (
    bronze,
    estimate,
    make_estimate_call,
    factor,
    make_page,
    collect_sorted_rows,
    make_search_call,
    table,
)


def test_each_scan_ends_on_first_matching_stop_condition(spark, any_size, caplog):
    scans = {
        "total": (
            [
                make_page(50, 120),
                make_page(5, 120),
                make_page(4, 59),
                make_page(9, 120),
            ],
            (3, 59, "total"),
        ),
        "no total": ([make_page(50, None), make_page(50, 120)], (1, 50, "total")),
        "fractional total": ([make_page(5, 120.5), make_page(5, 120)], (1, 5, "total")),
        "empty": (
            [make_page(50, 120), make_page(0, 120), make_page(9, 120)],
            (2, 50, "empty"),
        ),
        "no array": ([{"total_results": 9, "results": "none"}], (1, 0, "empty")),
        "cap": (
            [make_page(50, 100), make_page(50, 100), make_page(20, 120)],
            (2, 100, "cap"),
        ),
        "gap": ([make_page(50, 120), None, make_page(20, 120)], (1, 50, "failed")),
        "cut off": (['{"total_results": 1, "results": [{"id"'], (0, 0, "failed")),
    }
    pages = [
        (n, body, name)
        for name, scan in scans.items()
        for n, body in enumerate(scan[0])
    ]
    calls = [
        make_search_call(id, n + 1, body, sector=name)
        for id, (n, body, name) in enumerate(pages)
    ]
    calls += [
        calls[0],
        make_search_call(-1, 1, make_page(1, 1), sector="total", status=500),
        make_search_call(-2, 1, make_page(1, 1), sector="total", version="19"),
        make_search_call(90, 1, make_page(1, 1), sector="total"),
        make_search_call(91, 0, make_page(1, 1), sector="total"),
        make_search_call(92, 61, make_page(1, 1), sector="gap"),
        make_search_call(93, 1, make_page(1, 1), sector="unlisted"),
    ]
    responses = table(spark, "search_responses", calls)
    search = PagedSearch(
        responses, list_sectors(spark, scans), ExtractOptions(record_cap=60)
    )

    actual = {
        sector: tuple(outcome)
        for _, sector, *outcome in collect_sorted_rows(search.scans())
    }
    assert actual == {name: outcome for name, (_, outcome) in scans.items()}
    assert "2 scans ended on a page without total_results" in caplog.text
    failures = report_failures(summarise_calls(responses), SEARCH)
    assert failures == {"http_error": 1, "unreadable_body": 2}


@pytest.mark.parametrize("count, sizes", [(0, []), (100, [100]), (250, [100, 100, 50])])
def test_requests_are_chunked_in_order(spark, in_blocks, count, sizes):
    skipped = [factor("x", unit_type="energy"), factor("y", activity_id=None)]
    documents = skipped + [factor(n, region=None, year=" 2020") for n in range(count)]
    options = ExtractOptions(data_version="7", energy=5, energy_unit="MJ")
    factors = parse_documents(bronze(spark, documents), FACTORS)
    chunks = chunk_requests(factors, ["bronze_id"], options=options)
    bodies = [
        json.loads(body)
        for _, body in collect_sorted_rows(chunks, "chunk_no", "request_body")
    ]
    assert [len(body) for body in bodies] == sizes
    selector = {"data_version": "7", "region": None, "year": 2020}
    assert [request for body in bodies for request in body] == [
        {
            "emission_factor": {"activity_id": f"act-{n}", **selector},
            "parameters": {"energy": 5, "energy_unit": "MJ"},
        }
        for n in range(count)
    ]


def test_runs_succeed_or_fail_independently(spark, warehouse, in_blocks, caplog):
    water_results = [
        factor("w", sector="Waste", unknown=None),
        None,
        factor("n", activity_id=None),
    ]
    search_calls = [
        make_search_call(1, 1, make_page(2, 2)),
        make_search_call(
            2, 1, {"total_results": 3, "results": water_results}, sector="Water"
        ),
        make_search_call(3, 1, make_page(3, 3), run=2),
        make_search_call(4, 1, make_page(1, 1), run=3),
        make_search_call(5, 1, None, run=3, sector="Water", status=None),
    ]
    estimate_calls = [
        make_estimate_call(1, 1, {"results": [estimate("w")]}),
        make_estimate_call(2, 0, {"results": [estimate("f0"), {"error": "no_match"}]}),
        make_estimate_call(3, 2, {"results": [estimate("surplus")]}),
        make_estimate_call(4, 0, {"results": [estimate("f0")]}, run=2),
    ]
    service = SavedService(
        table(spark, "search_responses", search_calls),
        table(spark, "estimate_responses", estimate_calls),
    )
    sectors = list_sectors(spark, ["Water", "Energy"])
    runs = run_extract(warehouse, service, sectors, ExtractOptions(chunk_size=2))

    assert collect_sorted_rows(runs, "run_id", *FAILED_CALL_COLUMNS) == [
        (1, None, None, None, None, None, None),
        (2, "estimate", None, 1, 0, None, "no_call"),
        (3, "search", "Water", 1, 1, None, "timeout"),
    ]
    with pytest.raises(
        ExtractionFailed, match="(?s)2 runs failed.*run_id=3.*sector=Water"
    ):
        require_success(runs)
    require_success(runs.filter("run_id = 1"))
    assert collect_sorted_rows(runs.drop("capped_scans", *FAILED_CALL_COLUMNS)) == [
        (1, "complete", 5, 4, 3, 3, 1),
        (2, "estimates_failed", 3, 3, 3, 0, 0),
        (3, "search_failed", 0, 0, 0, 0, 0),
    ]
    assert "1 runs search_failed" in caplog.text and "no activity id" in caplog.text
    factors = collect_sorted_rows(
        warehouse.read(tables.BRONZE_FACTORS), "bronze_id", "sector", "raw_data"
    )
    assert [row[0] for row in factors] == list(range(1, 9))
    assert (factors[0][1], json.loads(factors[0][2])) == (
        "Waste",
        {**water_results[0], "_sector": "Water"},
    )
    assert factors[1] == (2, None, "null")
    estimates = collect_sorted_rows(
        warehouse.read(tables.BRONZE_ESTIMATES), "bronze_id", "activity_id"
    )
    assert estimates == [(1, "act-f0"), (2, None), (3, "act-w")]


def test_resume_after_crash_does_not_duplicate_pages(spark, warehouse, monkeypatch):
    calls = [make_search_call(n, n, make_page(2, 6)) for n in (1, 2, 3)]
    sectors = list_sectors(spark, ["Energy"])

    def run_attempt(*search_calls):
        service = SavedService(table(spark, "search_responses", search_calls))
        return collect_sorted_rows(resume_search(warehouse, service, sectors))

    assert run_attempt(calls[0], calls[2]) == [(1, "Energy", 1, 2, "failed")]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(VersionedTable, "upsert", lambda *_: 1 / 0)
        run_attempt(*calls)
    assert run_attempt(*calls[1:]) == []
    assert run_attempt(*calls) == []
    stored_pages = warehouse.read(tables.STORED_PAGES)
    assert collect_sorted_rows(stored_pages, "page", "attempt") == [
        (1, 1),
        (2, 2),
        (3, 2),
    ]


def saved(spark, search_calls, estimate_calls=()):
    return SavedService(
        table(spark, "search_responses", search_calls),
        table(spark, "estimate_responses", estimate_calls),
    )


def test_record_cap_is_opt_in_and_capped_scans_are_reported(spark, warehouse, caplog):
    assert ExtractOptions().record_cap is None
    calls = [make_search_call(n, n, make_page(1, 9, n)) for n in range(1, 10)]
    service = saved(spark, calls, [make_estimate_call(1, 0, {})])
    run_extract(
        warehouse,
        service,
        list_sectors(spark, ["Energy"]),
        ExtractOptions(record_cap=1),
    )
    runs = warehouse.read(tables.EXTRACTION_RUNS)
    assert collect_sorted_rows(runs, "status", "factors_landed", "capped_scans") == [
        ("complete", 1, 1)
    ]
    assert (
        "1 scans stopped at the cap" in caplog.text
        and "may lack records" in caplog.text
    )


def test_failed_run_reports_last_attempt_of_first_failed_required_call(
    spark, warehouse
):
    search_calls = [
        make_search_call(1, 1, None, status=500),
        make_search_call(2, 1, make_page(1, 2), sector="Water"),
        *[make_search_call(3, 2, None, sector="Water", status=429)] * 2,
        make_search_call(4, 2, '{"results": [', sector="Water"),
        make_search_call(5, 2, make_page(1, 2), sector="Water", version="19"),
        make_search_call(6, 1, make_page(1, 3), run=2),
        make_search_call(7, 3, None, run=2, status=502),
        make_search_call(8, 1, None, run=3, status=None),
        make_search_call(9, 1, make_page(1, 1), run=3),
    ]
    estimate_calls = [
        make_estimate_call(n, 0, "{}", 3, status)
        for n, status in enumerate([None, 401])
    ]
    sectors = list_sectors(spark, ["Water", "Energy"])
    runs = run_extract(warehouse, saved(spark, search_calls, estimate_calls), sectors)
    assert collect_sorted_rows(runs, "run_id", *FAILED_CALL_COLUMNS) == [
        (1, "search", "Water", 2, 2, 200, "bad_body"),
        (2, "search", "Energy", 2, 0, None, "no_call"),
        (3, "estimate", None, 0, 2, 401, "http_error"),
    ]


def test_resumed_run_completes_without_duplicates_or_precision_loss(spark, warehouse):
    numeric_fields = (
        '"uncertainty":0.12345678901234567891,"co2":123456789012345678.25,"ch4":1e400'
    )
    last_page = f'{{"total_results": 3, "results": [{{{numeric_fields}}}]}}'
    sectors = list_sectors(spark, ["Energy"])
    run_extract(
        warehouse,
        saved(spark, [make_search_call(1, 1, make_page(2, 3))]),
        sectors,
        resumable=True,
    )

    def resume(search_calls, estimate_calls=()):
        runs = resume_extract(
            warehouse, saved(spark, search_calls, estimate_calls), 1, sectors
        )
        return collect_sorted_rows(runs, "status", "factors_landed", "estimates_landed")

    with pytest.raises(ExtractionFailed, match="no run 2"):
        resume_extract(warehouse, saved(spark, []), 2, sectors)
    with pytest.raises(ExtractionFailed, match="1 unfinished"):
        resume([make_search_call(2, 2, None, status=500)])
    assert resume([make_search_call(3, 2, last_page)]) == [("estimates_failed", 3, 0)]
    assert (
        resume([], [make_estimate_call(1, 0, last_page)])
        == resume([])
        == [("complete", 3, 1)]
    )
    factors = collect_sorted_rows(
        warehouse.read(tables.BRONZE_FACTORS), "bronze_id", "raw_data"
    )
    assert len(factors) == 3 and factors[-1] == (
        3,
        f'{{{numeric_fields},"_sector":"Energy"}}',
    )
    assert collect_sorted_rows(warehouse.read(tables.BRONZE_ESTIMATES), "raw_data") == [
        (f"{{{numeric_fields}}}",)
    ]
