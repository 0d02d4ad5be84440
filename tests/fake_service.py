"""Fake HTTP transport that Spark ships to the executors. All responses are synthetic."""

import json
from urllib.parse import parse_qs, urlsplit


def token():
    # Dummy credential for tests.
    return "not-a-real-token"


def _search(sector, page):
    """Return a page of up to two factors. Each sector has three, except for special-cased names."""
    if sector == "Down":
        return 500, "{}"
    ids = [f"{sector}-{n}" for n in range(1, 42 if sector == "Large" else 4)]
    results = [{"id": id, "activity_id": id, "unit_type": "Energy"} for id in ids]
    total = 10**12 if sector == "Boastful" else len(ids)
    return 200, json.dumps(
        {"total_results": total, "results": results[2 * page - 2 : 2 * page]}
    )


def send(request, timeout):
    """Handle a request. Estimate batches of more than two items omit each sector's third factor."""
    if request.data is None:
        params = parse_qs(urlsplit(request.full_url).query)
        return _search(params["sector"][0], int(params["page"][0]))
    ids = [item["emission_factor"]["activity_id"] for item in json.loads(request.data)]
    result_ids = [id for id in ids if len(ids) < 3 or not id.endswith("3")]
    return 200, json.dumps(
        {"results": [{"emission_factor": {"id": id}} for id in result_ids]}
    )
