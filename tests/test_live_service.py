"""Tests for the live client with a stubbed HTTP transport. Tokens and responses are synthetic."""

import io
import json
import random
from dataclasses import replace
from itertools import pairwise
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qs, urlsplit
from urllib.request import Request

import pytest
from pyspark import cloudpickle

from carbonloom.jobs.catch_up import run_catch_up
from carbonloom.jobs.extract import run_extract
from carbonloom.jobs.transform import run_transform
from carbonloom.quality.calls import summarise_call_health
from carbonloom.settings import DEFAULT_OPTIONS, ExtractOptions
from carbonloom.sources import client
from carbonloom.sources.client import ServiceClient
from carbonloom.sources.dataset import Dataset
from carbonloom.sources.lookups import list_sectors
from carbonloom.sources.paging import PagedSearch
from carbonloom.sources.replies import SEARCH
from carbonloom.sources.service import LiveService
from carbonloom.warehouse.tables import BRONZE_ESTIMATES, BRONZE_FACTORS
from tests import fake_service
from tests.builders import make_df, make_page, collect_sorted_rows

URL = "https://service.invalid/v1"
PAGE = {"run_id": 1, "sector": "Farming/Fishing", "page": 2}
FAKE_CLIENT = ServiceClient(
    URL,
    search_pause=0,
    estimate_pause=0,
    token=fake_service.token,
    send=fake_service.send,
)

cloudpickle.register_pickle_by_value(fake_service)


class ScriptedTransport:
    """Stub transport that returns the given responses in order and records each request."""

    def __init__(self, *responses):
        self.answers = iter(responses)
        self.sent = []

    def __call__(self, request, timeout):
        self.sent.append((request, timeout))
        response = next(self.answers)
        return response if isinstance(response, tuple) else (200, json.dumps(response))


class FakeClock:
    """Clock whose ``sleep`` advances time without blocking, adding up to ``jitter`` seconds."""

    def __init__(self):
        self.now = 1000.01
        self.jitter = 0
        self.rng = random.Random(1)

    def time(self):
        return self.now

    def sleep(self, seconds):
        self.now += seconds + self.rng.uniform(0, self.jitter)


@pytest.fixture
def clock(monkeypatch):
    monkeypatch.setattr(client, "time", FakeClock())
    monkeypatch.setenv(client.TOKEN_ENV_VAR, fake_service.token())
    return client.time


def get_call_intervals(calls):
    timestamps = sorted(call["fetched_at"] for call in calls)
    return [
        (later - earlier).total_seconds() for earlier, later in pairwise(timestamps)
    ]


def test_search_sends_token_and_parameters(clock):
    transport = ScriptedTransport(make_page(50, 120))
    [call] = ServiceClient(URL, callers=1, send=transport).search(
        [PAGE], 0, DEFAULT_OPTIONS
    )
    assert call["http_status"] == 200
    [(request, timeout)] = transport.sent
    assert (request.get_method(), timeout) == ("GET", 30)
    assert request.get_header("Authorization") == f"Bearer {fake_service.token()}"
    assert urlsplit(request.full_url).path == "/v1/search"
    assert parse_qs(urlsplit(request.full_url).query) == {
        "sector": ["Farming/Fishing"],
        "page": ["2"],
        "results_per_page": ["50"],
        "data_version": ["20.20"],
        "access_type": ["public"],
    }


@pytest.mark.parametrize(
    "answers",
    [[(429, "{}"), (200, "{cut"), (200, "{}")], [(None, None)] * 3, [(401, "{}")]],
)
def test_retries_only_transient_failures(clock, answers):
    service_client = ServiceClient(URL, callers=1, send=ScriptedTransport(*answers))
    calls = list(service_client.search([PAGE, {**PAGE, "page": 3}], 0, DEFAULT_OPTIONS))
    assert [(call["http_status"], call["body"]) for call in calls] == answers
    assert all(
        interval >= min_backoff
        for interval, min_backoff in zip(get_call_intervals(calls), [0.2, 0.4])
    )


def test_callers_respect_shared_rate_limit_despite_sleep_jitter(clock):
    transport = ScriptedTransport(*[{"results": []}] * 200)
    chunks = [{"run_id": 1, "chunk_no": n, "request_body": "[]"} for n in range(50)]
    calls = []
    for caller_index in range(4):
        clock.now, clock.jitter = 1000.01, 0.3
        calls += ServiceClient(URL, callers=4, send=transport).estimate(
            chunks, caller_index
        )
    request, timeout = transport.sent[0]
    assert (request.get_method(), request.full_url) == ("POST", f"{URL}/estimate/batch")
    assert (request.data, timeout) == (b"[]", 60)
    assert len(calls) == 200 and 0.5 <= min(get_call_intervals(calls)) < 0.625


def test_parallel_search_does_not_exceed_rate_limit(spark):
    service = LiveService(
        replace(FAKE_CLIENT, search_pause=client.SEARCH_PAUSE), run_id=1
    )
    calls = service.search(
        list_sectors(spark, ["A", "B", "C", "D", "E", "F"]), DEFAULT_OPTIONS
    )
    health = summarise_call_health(calls, SEARCH, client.SEARCH_PAUSE)
    assert collect_sorted_rows(health, "calls", "hasty_calls") == [(12, 0)]


@pytest.mark.parametrize(
    "error, expected",
    [
        (HTTPError(URL, 502, "", {}, io.BytesIO(b"down")), (502, "down")),
        (URLError("unreachable"), (None, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_network_errors_are_returned_instead_of_raised(monkeypatch, error, expected):
    def raise_error(request, timeout):
        raise error

    monkeypatch.setattr(client, "urlopen", raise_error)
    assert client.send_over_http(Request(URL), 1) == expected


def test_batched_search_fetches_required_pages_without_duplicates(spark):
    sectors = list_sectors(
        spark, ["Energy", "Large", "Boastful", "Down", "Halted", "Done"]
    )
    progress = make_df(
        spark,
        "run_id bigint, sector string, pages_read int, records bigint, stop_reason string",
        [(1, "Halted", 1, 2, "failed"), (1, "Done", 2, 3, "total")],
    )
    options = ExtractOptions(page_size=2)
    calls = LiveService(FAKE_CLIENT, run_id=1).search(sectors, options, progress)
    call_counts = dict(collect_sorted_rows(calls.groupBy("sector").count()))
    assert call_counts == {
        "Energy": 2,
        "Large": 21,
        "Boastful": 2 + FAKE_CLIENT.callers,
        "Down": 3,
        "Halted": 1,
    }
    assert collect_sorted_rows(
        PagedSearch(calls, sectors, options, progress).scans().drop("run_id")
    ) == [
        ("Boastful", 3, 3, "empty"),
        ("Down", 0, 0, "failed"),
        ("Energy", 2, 3, "total"),
        ("Halted", 2, 3, "total"),
        ("Large", 21, 41, "total"),
    ]


def test_live_run_loads_bronze_archives_responses_and_supports_catch_up(
    spark, warehouse, countries, tmp_path
):
    archive_path = str(tmp_path / "archive")
    sectors = list_sectors(spark, ["Energy", "Water"])
    runs = run_extract(warehouse, LiveService(FAKE_CLIENT, 7, archive_path), sectors)
    assert collect_sorted_rows(runs)[0][:8] == (7, "complete", 6, 6, 6, 4, 0, 0)

    run_transform(warehouse, countries)
    catch_up_runs = run_catch_up(warehouse, LiveService(FAKE_CLIENT, 8, archive_path))
    assert collect_sorted_rows(catch_up_runs, "run_id", "requests", "status") == [
        (8, 2, "complete")
    ]
    archive = Dataset(spark, archive_path)
    assert archive.search_responses.count() == 4
    assert [
        run
        for _, run in collect_sorted_rows(
            archive.estimate_responses, "call_id", "run_id"
        )
    ] == [7, 8]
    search_calls = collect_sorted_rows(
        archive.search_responses, "response_id", "sector", "page"
    )
    lineage = collect_sorted_rows(
        warehouse.read(BRONZE_FACTORS), "origin_id", "requested_sector", "page"
    )
    assert (
        set(lineage) == set(search_calls) and len({id for id, *_ in search_calls}) == 4
    )
    estimate_calls = collect_sorted_rows(
        archive.estimate_responses, "call_id", "run_id"
    )
    assert set(
        collect_sorted_rows(warehouse.read(BRONZE_ESTIMATES), "origin_id", "run_id")
    ) == set(estimate_calls)
