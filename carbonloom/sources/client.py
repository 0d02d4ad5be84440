"""HTTP client for the emissions service, used from within a Spark task."""

import json
import os
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

from carbonloom.settings import ExtractOptions

TOKEN_ENV_VAR = "EMISSIONS_API_KEY"

# Minimum seconds between calls, to stay within the service's rate limits.
SEARCH_PAUSE = 0.2
ESTIMATE_PAUSE = 0.5

# A time slot exceeds the pause by this fraction, to allow for a task's wake-up latency.
_SLOT_TOLERANCE = 0.25


def token_from_environment() -> str:
    """Read the bearer token on the executor to keep it out of query plans and event logs."""
    if TOKEN_ENV_VAR not in os.environ:
        raise RuntimeError(f"set {TOKEN_ENV_VAR} in the environment of the executors")
    return os.environ[TOKEN_ENV_VAR]


def send_over_http(request: Request, timeout: float) -> tuple[int | None, str | None]:
    """Send a request and return its status and body, or ``(None, None)`` if there is no response."""
    try:
        with urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode(errors="replace")
    except HTTPError as error:
        return error.code, error.read().decode(errors="replace")
    except (OSError, HTTPException):
        return None, None


def _parse_response(call: dict) -> dict | None:
    """Return the parsed body of an HTTP 200 response if it is a JSON object, otherwise None."""
    try:
        payload = json.loads(call["body"]) if call["http_status"] == 200 else None
    except ValueError:
        return None
    return payload if isinstance(payload, dict) else None


def _is_final(call: dict) -> bool:
    """Return whether to stop retrying: the response is usable, or is a 4xx other than 429."""
    status = call["http_status"]
    return (status in range(400, 500) and status != 429) or _parse_response(
        call
    ) is not None


@dataclass(frozen=True)
class ServiceClient:
    """API client that yields a record of every call, including failures, for Spark to process.

    Time slots are assigned round-robin to the ``callers`` tasks, so they collectively respect the
    rate limit, subject to clock skew. Calls with retryable failures are attempted up to ``tries``
    times, with exponential backoff.
    """

    base_url: str
    callers: int = 4
    tries: int = 3
    search_timeout: float = 30
    search_pause: float = SEARCH_PAUSE
    estimate_timeout: float = 60
    estimate_pause: float = ESTIMATE_PAUSE
    token: Callable[[], str] = token_from_environment
    send: Callable[[Request, float], tuple[int | None, str | None]] = send_over_http

    def search(
        self, pages: Iterable[dict], caller_id: int, options: ExtractOptions
    ) -> Iterator[dict]:
        """Fetch factor pages, given in ascending order. Stop a scan at an empty or failed page."""
        stopped_scans = set()
        for page in pages:
            scan_key = page["run_id"], page["sector"]
            if scan_key in stopped_scans:
                continue
            params = {
                "sector": page["sector"],
                "page": page["page"],
                "results_per_page": options.page_size,
                "data_version": options.data_version,
                "access_type": options.access_type,
            }
            request = Request(f"{self.base_url}/search?{urlencode(params)}")
            for call in self._call(
                request, caller_id, self.search_timeout, self.search_pause
            ):
                yield {"run_id": page["run_id"], **params, **call}
            if not (_parse_response(call) or {}).get("results"):
                stopped_scans.add(scan_key)

    def estimate(self, chunks: Iterable[dict], caller_id: int) -> Iterator[dict]:
        """Post chunks of estimate requests."""
        for chunk in chunks:
            request = Request(
                f"{self.base_url}/estimate/batch",
                data=chunk["request_body"].encode(),
                headers={"Content-Type": "application/json"},
            )
            for call in self._call(
                request, caller_id, self.estimate_timeout, self.estimate_pause
            ):
                yield {"run_id": chunk["run_id"], "chunk_no": chunk["chunk_no"], **call}

    def _await_slot(self, caller_id: int, pause: float) -> datetime:
        """Sleep until this caller's next time slot. After waking too late, wait for another."""
        slot_duration = pause * (1 + _SLOT_TOLERANCE)
        period = slot_duration * self.callers
        now = time.time()
        while pause:
            slot_start = now + period - (now - caller_id * slot_duration) % period
            time.sleep(slot_start - now)
            now = time.time()
            if now - slot_start < 0.99 * pause * _SLOT_TOLERANCE:
                break
        return datetime.fromtimestamp(now, UTC)

    def _call(
        self, request: Request, caller_id: int, timeout: float, pause: float
    ) -> Iterator[dict]:
        request.add_unredirected_header("Authorization", f"Bearer {self.token()}")
        for attempt in range(self.tries):
            sent_at = self._await_slot(caller_id, pause)
            status, body = self.send(request, timeout)
            call = {"http_status": status, "body": body, "fetched_at": sent_at}
            yield call
            if _is_final(call):
                time.sleep(pause * _SLOT_TOLERANCE)
                return
            time.sleep(pause * self.callers * 2**attempt)
