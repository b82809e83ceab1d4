"""Tables whose columns are found in JSON bodies; the bodies are made up for the tests."""

import datetime as dt
import json
from collections import defaultdict

import pytest

from contrail.plans.endpoints import FoundColumn, write_endpoint_tables
from contrail.sources.tables import Tables
from tests.oracle import data_dir

SCHEMA = "request_id long, endpoint string, inn string, requested_at timestamp, http_status int, body string"
KINDS = {str: "string", int: "number", float: "number", bool: "boolean", list: "array", dict: "object"}


def _columns(rows):
    """The expected column list, read in plain Python."""
    newest = {}
    for request_id, endpoint, inn, at, status, body in rows:
        try:
            entities = json.loads(body) if status == 200 and body is not None else None
        except ValueError:
            continue
        if isinstance(entities, list):
            key, one = (endpoint, inn), (at, request_id, [e for e in entities if isinstance(e, dict)])
            newest[key] = max(newest.get(key, one), one, key=lambda x: x[:2])
    by_endpoint = defaultdict(list)
    for (endpoint, _), (_, _, entities) in newest.items():
        by_endpoint[endpoint] += entities
    out = set()
    for endpoint, entities in by_endpoint.items():
        for name in {k for e in entities for k in e}:
            values = [e[name] for e in entities if e.get(name) is not None]
            columns = {name: values}
            if values and all(isinstance(v, dict) for v in values):
                columns = {f"{name}_{k}": [v[k] for v in values if v.get(k) is not None] for k in {k for v in values for k in v}}
            for column, filled in columns.items():
                kinds = {KINDS[type(v)] for v in filled}
                out.add((endpoint, column, kinds.pop() if len(kinds) == 1 else "string", len(filled), len(entities)))
    return out


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_columns_of_landed_responses(spark, name):
    responses = Tables(spark, data_dir(name)).api_responses
    rows = [tuple(r) for r in responses.select("request_id", "endpoint", "inn", "requested_at", "http_status", "body").collect()]
    want = _columns([(i, e, inn, at, s, b) for i, e, inn, at, s, b in rows])
    got = [tuple(r) for r in write_endpoint_tables(responses).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_mixed_kinds_and_odd_names(spark):
    bodies = [
        [{"n": 1, "N": "x", "mix": 1, "o": {"a": {"deep": 1}, "b c": 2}, "none": None, "l": [], "half": {"x": 1}, "o_a": "taken", "e": {}}],
        [{"n": 2.5, "mix": "2", "o": {"a": {"deep": 2}, "й`": True}, "l": [{"k": 1}, {"k": "v"}], "half": [1], "big": 10**25}, 5, "{}"],
        [],
    ]
    rows = [(i, "things/1", str(i), dt.datetime(2026, 1, 1), 200, json.dumps(b)) for i, b in enumerate(bodies)]
    rows += [(9, "empty", "1", dt.datetime(2026, 1, 1), 200, "[]"), (3, "things/1", "0", dt.datetime(2025, 1, 1), 200, '[{"older": 1}]')]
    rows += [(4, "things/1", "4", dt.datetime(2026, 1, 1), 200, '[{"n": 7, "n": 8}]')]
    got = {tuple(r) for r in write_endpoint_tables(spark.createDataFrame(rows, SCHEMA), "registry.made_up_").collect()}
    assert got == {
        ("things/1", c, k, n, 3)
        for c, k, n in [
            ("n", "number", 3), ("N", "string", 1), ("mix", "string", 2), ("none", "string", 0), ("l", "array", 2), ("half", "string", 2),
            ("o_a", "string", 1), ("o_a_2", "object", 2), ("o_b c", "number", 1), ("o_й`", "boolean", 1), ("big", "number", 1),
        ]
    }
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        table = spark.table("registry.made_up_things_1")
        found = {r["mix"]: r.asDict(recursive=True) for r in table.collect()}
        assert found["1"]["o_a_2"] == {"deep": 1} and found["1"]["half"] == '{"x":1}' and found["1"]["N"] == "x"
        assert found["2"]["l"] == [{"k": "1"}, {"k": "v"}] and found["2"]["n"] == 2.5 and found[None]["n"] == 8
    finally:
        spark.conf.set("spark.sql.caseSensitive", "false")


def test_no_responses_give_no_columns(spark):
    assert write_endpoint_tables(spark.createDataFrame([], SCHEMA)).count() == 0


def test_stored_types():
    stored = lambda merged: FoundColumn("c", ("c",), merged, 1).type
    assert stored("ARRAY<OBJECT<VOID: VOID, `OBJECT x`: DECIMAL(21,1), b: VARIANT>>") == "ARRAY<STRUCT<VOID: STRING, `OBJECT x`: DOUBLE, b: STRING>>"
    assert stored("OBJECT<>") == "STRING" and stored("ARRAY<OBJECT<>>") == "ARRAY<STRING>" and stored("DECIMAL(3,1)") == "DOUBLE"
