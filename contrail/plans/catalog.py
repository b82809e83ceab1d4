"""Refreshes the company catalog: requests to the registry API, landed responses, joined entities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions import is_json_array
from contrail.operators.nested import parse_json_records
from contrail.operators.relational import join_many
from contrail.plans.registry import DEFAULT_ENTITY_TABLE, ENDPOINTS, ENTITY_KEYS, endpoint_schema
from contrail.session import make_folder
from contrail.sources.http import fetch_responses
from contrail.sources.sinks import overwrite_table, table_location

LANDED_TABLE = "registry.landed_responses"
LANDED_COLUMNS = "endpoint STRING, inn STRING, requested_at TIMESTAMP, http_status INT, body STRING, attempts INT, error STRING"
WAVE_REQUESTS = 1_000_000


def landed_responses(spark: SparkSession, refresh: str, table: str = LANDED_TABLE) -> DataFrame:
    """What has been landed for a refresh so far. The table is made, or found again, when missing."""
    location = table_location(spark, table)
    if not spark.catalog.tableExists(table):
        make_folder(spark, location)
        spark.sql(f"CREATE TABLE {table} ({LANDED_COLUMNS}, refresh STRING) USING parquet PARTITIONED BY (refresh) LOCATION '{location}'")
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return spark.table(table).filter(F.col("refresh") == refresh)


def land_responses(
    requests: DataFrame, refresh: str, table: str = LANDED_TABLE, wave_requests: int = WAVE_REQUESTS, **options
) -> DataFrame:
    """Request what a refresh has not landed yet, and return all that it has landed.

    ``requests`` has one row per ``endpoint`` and ``inn``, with its ``url``. They are sent in waves
    of about ``wave_requests``, and each wave is kept once it ends, with its errors. After a stop
    the same call goes on with the requests that are missing; at most one wave is sent again.
    ``options`` go to ``fetch_responses``.
    """
    spark = requests.sparkSession

    def missing() -> DataFrame:
        return requests.join(landed_responses(spark, refresh, table), ["endpoint", "inn"], "left_anti")

    waves = -(-missing().count() // wave_requests)
    for wave in range(waves):
        sent = missing().filter(F.pmod(F.xxhash64("endpoint", "inn"), F.lit(waves)) == wave)
        responses = fetch_responses(sent, **options).drop("url").withColumn("refresh", F.lit(refresh))
        responses.select(spark.table(table).columns).write.insertInto(table)
    return landed_responses(spark, refresh, table)


def landed_entities(responses: DataFrame) -> DataFrame:
    """Entities that all five endpoints returned, joined on ``(inn, ogrn, href)``.

    A body counts if its request succeeded and it is a well-formed JSON array. Repeated keys give
    every combination; an entity without one of the keys joins nothing.
    """
    good = responses.filter((F.col("http_status") == 200) & is_json_array("body"))
    frames = [parse_json_records(good.filter(F.col("endpoint") == e), "body", endpoint_schema(e)) for e in ENDPOINTS]
    return join_many(frames, ENTITY_KEYS)


def refresh_company_catalog(
    requests: DataFrame, refresh: str, landed_table: str = LANDED_TABLE, entity_table: str = DEFAULT_ENTITY_TABLE, **options
) -> DataFrame:
    """Land the responses of a refresh and replace the entity table with what they hold.

    ``refresh`` names the refresh, for example by its date. The entity table stays as it was
    until every request has been landed.
    """
    responses = land_responses(requests, refresh, landed_table, **options)
    overwrite_table(landed_entities(responses), entity_table)
    return responses.sparkSession.table(entity_table)
