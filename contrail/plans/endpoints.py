"""A table per API endpoint, with its columns and their types found in the data.

No schema is declared. One aggregation over all entities merges the types of every field, so a
field that turns up in a single entity gets its column; only the merged types reach the driver.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.jsontext import STRICT
from contrail.plans.registry import latest_valid_responses
from contrail.session import settings, write_scratch
from contrail.sources.sinks import overwrite_table
from contrail.sources.tables import Tables

#: JSON names differ by case, and an object that repeats a name is still well-formed.
JSON_NAMES = {"spark.sql.caseSensitive": "true", "spark.sql.variant.allowDuplicateKeys": "true"}
COLUMNS_SCHEMA = "endpoint string, column_name string, kind string, filled long, entities long"
_KINDS = {"OBJECT": "object", "ARRAY": "array", "BOOLEAN": "boolean", "BIGINT": "number", "DECIMAL": "number", "DOUBLE": "number"}
#: In a merged type: names, which stay as they are, and the types that are stored as others.
_TYPES = r"`(?:[^`]|``)*`|\w+:|OBJECT<>|DECIMAL\(\d+, ?\d+\)|OBJECT|VARIANT|VOID"
_STORED = {"OBJECT": "STRUCT", "OBJECT<>": "STRING", "VARIANT": "STRING", "VOID": "STRING"}
_FIELDS = "TRY_CAST({} AS MAP<STRING, VARIANT>)"


@dataclass(frozen=True)
class FoundColumn:
    """A column of an endpoint's table: where its values stand, and their merged type."""

    name: str
    path: tuple[str, ...]
    merged: str
    filled: int

    @property
    def kind(self) -> str:
        """The JSON kind of all values; ``string`` where kinds differ or every value is null."""
        return _KINDS.get(re.match(r"\w+", self.merged)[0], "string")

    @property
    def type(self) -> str:
        """The type to store: integers as bigint, fractions as double, mixed kinds as text."""
        return re.sub(_TYPES, lambda m: m[0] if m[0][0] == "`" or m[0][-1] == ":" else _STORED.get(m[0], "DOUBLE"), self.merged)


def _entities(bodies: DataFrame) -> DataFrame:
    """``(endpoint, entity)`` for every object in the bodies' arrays, as variants."""
    items = bodies.select("endpoint", F.explode(F.from_json("body", "array<variant>", STRICT)).alias("entity"))
    return items.filter(F.schema_of_variant("entity").startswith("OBJECT"))


def find_columns(entities: DataFrame) -> dict[str, list[FoundColumn]]:
    """The columns of each endpoint's entities, in order of name.

    A field whose values are all objects gives a column ``parent_child`` for each field found in
    them, one level deep; where a name is taken, a number is added.
    """
    top = entities.select("endpoint", F.explode(F.expr(_FIELDS.format("entity"))).alias("parent", "value"))
    below = top.select("endpoint", "parent", F.explode(F.expr(_FIELDS.format("value"))).alias("child", "value"))
    fields = top.select("endpoint", "parent", F.lit(None).cast("string").alias("child"), "value").unionByName(below)
    merged = fields.groupBy("endpoint", "parent", "child").agg(
        F.expr("schema_of_variant_agg(value)").alias("merged"), F.count_if(~F.is_variant_null("value")).alias("filled")
    )
    rows = sorted(merged.collect(), key=lambda r: (r.endpoint, r.parent, r.child is not None, r.child or ""))
    objects = {(r.endpoint, r.parent) for r in rows if r.child is None and r.merged.startswith("OBJECT")}
    found: dict[str, list[FoundColumn]] = {}
    for r in sorted(rows, key=lambda r: r.child is not None):
        if ((r.endpoint, r.parent) in objects) != (r.child is not None):
            continue
        path = (r.parent,) if r.child is None else (r.parent, r.child)
        columns = found.setdefault(r.endpoint, [])
        name, taken, n = "_".join(path), {c.name for c in columns}, 2
        while name in taken:
            name, n = f"{'_'.join(path)}_{n}", n + 1
        columns.append(FoundColumn(name, path, r.merged, r.filled))
    return {endpoint: sorted(columns, key=lambda c: c.path) for endpoint, columns in found.items()}


def _value(column: FoundColumn) -> Column:
    value = F.col("fields")[column.path[0]]
    if len(column.path) > 1:
        value = value.try_cast("map<string, variant>")[column.path[1]]
    return value.cast(column.type).alias(column.name)


def endpoint_table(entities: DataFrame, endpoint: str, columns: list[FoundColumn]) -> DataFrame:
    """One row per entity of an endpoint, with the given columns."""
    fields = entities.filter(F.col("endpoint") == endpoint).select(F.expr(_FIELDS.format("entity")).alias("fields"))
    return fields.select(*[_value(c) for c in columns])


def write_endpoint_tables(api_responses: DataFrame, prefix: str = "registry.endpoint_") -> DataFrame:
    """Load the newest valid response of each company into a table per endpoint; list the columns.

    Tables are named ``prefix`` plus the endpoint, with other characters than letters, digits and
    ``_`` replaced. Names that differ by case alone stay apart; read such tables with
    ``spark.sql.caseSensitive`` on. Endpoints without entities get no table.
    """
    spark = api_responses.sparkSession
    with settings(spark, JSON_NAMES):
        bodies, _ = write_scratch(latest_valid_responses(api_responses).select("endpoint", "body"), "endpoints")
        entities = _entities(bodies)
        totals = dict(entities.groupBy("endpoint").count().collect())
        found = find_columns(entities)
        for endpoint, columns in found.items():
            overwrite_table(endpoint_table(entities, endpoint, columns), prefix + re.sub(r"\W", "_", endpoint, flags=re.ASCII))
    rows = [(e, c.name, c.kind, c.filled, totals[e]) for e, columns in found.items() for c in columns]
    return spark.createDataFrame(rows, COLUMNS_SCHEMA)


def load_endpoint_tables(spark: SparkSession, base: str) -> DataFrame:
    return write_endpoint_tables(Tables(spark, base).api_responses)
