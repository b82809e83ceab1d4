"""Partition merges, JSON validity and array explosion on small hand-made rows."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from contrail.functions import is_json_array, is_json_object
from contrail.operators.graph import connected_components
from contrail.plans.operations import routes_never_flown
from contrail.plans.registry import parse_api_bodies
from contrail.sources.sinks import merge_into_partitions, overwrite_partitioned


def _table():
    return f"merges.t_{uuid.uuid4().hex[:8]}"


def test_merge_moves_rows_and_empties_partitions(spark):
    table = _table()
    rows = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (None, "c", None), (4, "d", "z")], "id int, v string, d string")
    overwrite_partitioned(rows, table, "d")
    folder = spark.sql(f"DESCRIBE FORMATTED {table}").filter("col_name = 'Location'").first()[1]
    files = lambda: {r[0] for r in spark.read.parquet(folder).filter("d = 'z'").select("_metadata.file_path").collect()}
    untouched = files()
    changes = spark.createDataFrame([(2, "b2", "x"), (None, "c2", "y")], "id int, v string, d string")
    merge_into_partitions(changes, table, ["id"], "d")
    want = {(1, "a", "x"), (2, "b2", "x"), (None, "c2", "y"), (4, "d", "z")}
    assert {tuple(r) for r in spark.table(table).select("id", "v", "d").collect()} == want
    direct = spark.read.option("recursiveFileLookup", "false").parquet(folder).select("id", "v")
    assert sorted(map(str, direct.collect())) == sorted(map(str, spark.table(table).select("id", "v").collect()))
    assert files() == untouched
    merge_into_partitions(changes, table, ["id"], "d")
    assert {tuple(r) for r in spark.table(table).select("id", "v", "d").collect()} == want


def test_json_validity(spark):
    # Corrupted texts are made up for this test.
    cases = {
        "[1]": (True, False), "[1]\n": (True, False), ' {"a":1,"a":2} ': (False, True), '[{"a":1,"a":2}]': (True, False),
        "[1] [2]": (False, False), "[1] junk]": (False, False), '{"a":1} {"b":2}': (False, False), '{"a":1}\n': (False, True),
        "[1],[2]": (False, False), "[1": (False, False), "": (False, False), "3": (False, False), "null": (False, False), "[]": (True, False),
        "['a']": (False, False), "{'phone':'5'}": (False, False), '["a\tb"]': (False, False), "[NaN]": (False, False), "1,0],[": (False, False),
    }
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    got = {r.t: (r.a, r.o) for r in df.select("t", is_json_array("t").alias("a"), is_json_object("t").alias("o")).collect()}
    assert got == cases


def test_strings_that_look_like_objects_are_no_entities(spark):
    # Invented response bodies: a quoted object, a repeated field, an escaped quote before a brace.
    bodies = ['["{\\"inn\\":\\"1\\"}", {"inn": "2"}, "{}"]', '[{"inn": "3", "inn": "4"}]', '[{"inn": "\\"{", "ogrn": "5"}]', "['x']", None]
    rows = [(i, "registry", str(i), dt.datetime(2026, 1, 1), 200, b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "request_id long, endpoint string, inn string, requested_at timestamp, http_status int, body string")
    entities, quarantine, skipped = parse_api_bodies(df)
    found = {(r.request_id, r.position, r.entity_inn) for r in entities.collect()}
    assert found == {(0, 1, "2"), (1, 0, "4"), (2, 0, '"{')}
    assert [r.request_id for r in quarantine.collect()] == [3] and skipped.first()[0] == 1


def test_long_chain_is_one_component(spark):
    chain = spark.range(3000).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    found = connected_components(chain)
    assert found.count() == 3001 and [r[0] for r in found.select("component").distinct().collect()] == [0]


def test_routes_never_flown(spark):
    rows = [("A", "B", "Arrived"), ("A", "B", "Cancelled"), ("B", "A", "Cancelled"), ("B", "A", None), ("C", None, "Scheduled")]
    flights = spark.createDataFrame(rows, "departure_airport string, arrival_airport string, status string")
    assert {tuple(r) for r in routes_never_flown(flights).collect()} == {("B", "A"), ("C", None)}
