"""Requests, retries and resumed refreshes, with an exchanged transport instead of a network.

All responses are made up for the tests.
"""

import json
import os
import uuid
from collections import Counter

import pytest

from contrail.plans.catalog import land_responses, refresh_company_catalog
from contrail.plans.registry import ENDPOINTS
from contrail.sources.http import fetch_one, fetch_responses, open_url, request_table


def _answers(*answers):
    left = list(answers)

    def send(url, timeout):
        answer = left.pop(0)
        if isinstance(answer, Exception):
            raise answer
        return answer

    return send


@pytest.mark.parametrize(
    ("answers", "want"),
    [
        ([(200, b"[]")], (200, "[]", 1, None)),
        ([(429, b"slow down"), (200, b"[1]")], (200, "[1]", 2, None)),
        ([(500, b"")] * 3, (500, None, 3, "HTTP 500")),
        ([(404, b"no"), (200, b"[]")], (404, "no", 1, "HTTP 404")),
        ([TimeoutError(), ConnectionResetError(), (200, b"[2]")], (200, "[2]", 3, None)),
        ([TimeoutError()] * 3, (None, None, 3, "TimeoutError")),
        ([(200, b"\xff\xfe"), (200, b"[]")], (200, None, 1, "UnicodeDecodeError")),
        ([(503, b"\xff"), (200, b"[3]")], (200, "[3]", 2, None)),
        ([ValueError("not a URL"), (200, b"[]")], (None, None, 1, "ValueError")),
    ],
)
def test_statuses_timeouts_and_bad_bodies(answers, want):
    assert fetch_one("http://made.up/", _answers(*answers), retries=2, backoff=0.0) == want


def test_urls_that_carry_their_answer():
    assert open_url("data:application/json;base64,WzFd", 1.0) == (200, b"[1]")


def _api(folder, broken=None):
    """A registry API that notes every call in a file of its own."""
    fields = {
        "registry": {"info": {"name": {"short": "S", "full": None}}, "heads": [], "activities": None},
        "contacts": {"phones": ["1"], "emails": None, "sites": []},
        "finance": {"years": [{"year": 2025, "revenue": 3, "lines": []}]},
        "licenses": {"licenses": []},
        "links": {"affiliates": [{"inn": "9", "share": 50}]},
    }

    def send(url, timeout):
        endpoint, inn = url.split("/")[-2:]
        if broken == inn:
            raise RuntimeError("the client itself fails")
        open(os.path.join(folder, f"{endpoint}-{inn}-{uuid.uuid4().hex}"), "w").close()
        if inn == "3" and endpoint == "finance":
            return 404, b""
        entity = {"inn": inn, "ogrn": "o", "href": None if inn == "4" else "h", **fields[endpoint]}
        return 200, json.dumps([entity] * (2 if (inn, endpoint) == ("2", "links") else 1)).encode()

    return send


def _calls(folder):
    return Counter(tuple(name.split("-")[:2]) for name in os.listdir(folder))


def test_refresh_goes_on_after_a_stop(spark, scratch_dir):
    inns = spark.createDataFrame([(str(i),) for i in (1, 2, 3, 4, 4)], "inn string")
    requests = request_table(inns, ENDPOINTS, "http://made.up/{endpoint}/{inn}")
    names = {"landed_table": f"refresh.l_{uuid.uuid4().hex[:8]}", "entity_table": f"refresh.e_{uuid.uuid4().hex[:8]}"}
    options = {"wave_requests": 1, "retries": 0, "tasks": 1}
    with pytest.raises(Exception, match="the client itself fails"):
        refresh_company_catalog(requests, "monday", **names, **options, send=_api(scratch_dir, broken="2"))
    assert not spark.catalog.tableExists(names["entity_table"])
    landed = {(r.endpoint, r.inn) for r in spark.table(names["landed_table"]).collect()}
    before = _calls(scratch_dir)
    spark.sql(f"DROP TABLE {names['landed_table']}")  # a new session's catalog may not know the table; its files stay
    found = refresh_company_catalog(requests, "monday", **names, **options, send=_api(scratch_dir)).collect()
    assert sorted((r.inn, r.phones[0], r.years[0].revenue, r.affiliates[0].share) for r in found) == [("1", "1", 3, 50.0), ("2", "1", 3, 50.0), ("2", "1", 3, 50.0)]
    calls = _calls(scratch_dir)
    assert len(calls) == 20 and all(calls[k] == before[k] for k in landed)
    responses = land_responses(requests, "monday", names["landed_table"], send=_api(scratch_dir, broken="1"))
    assert responses.count() == 20 and _calls(scratch_dir) == calls
    assert land_responses(requests, "tuesday", names["landed_table"], send=_api(scratch_dir)).count() == 20
    assert _calls(scratch_dir).total() == calls.total() + 20


def test_no_requests(spark):
    requests = spark.createDataFrame([], "endpoint string, inn string, url string")
    assert fetch_responses(requests).count() == 0
    assert land_responses(requests, "never", f"refresh.l_{uuid.uuid4().hex[:8]}").count() == 0
