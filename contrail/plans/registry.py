"""Jobs over the company registry extract and the landed responses of the registry API.

API bodies are JSON text. Validity is decided on the JVM by Spark's JSON parser, entities
are read with the endpoint's declared schema (``from_json`` needs no inference pass), and
"newest per key" uses a partially aggregated ``max_by`` rather than a window, so a key
with very many rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions import is_json, is_json_array, json_array_objects, utc_date
from contrail.operators.graph import connected_components
from contrail.operators.skew import skewed_join
from contrail.operators.relational import join_many, latest_per_key, scalar
from contrail.sources.sinks import overwrite_table
from contrail.sources.tables import Tables

# Entity shape of each registry API endpoint: keys first, payload fields after.
ENTITY_KEYS = ["inn", "ogrn", "href"]
_KEYS_DDL = "inn string, ogrn string, href string"
ENDPOINT_SCHEMAS = {
    "registry": (
        _KEYS_DDL
        + ", info struct<address:struct<city:string,region:struct<code:string,name:string>>,"
        "name:struct<full:string,short:string>,status:struct<code:bigint,text:string>>"
        ", heads array<struct<fio:string,position:string,since:string>>"
        ", activities array<struct<code:string,main:boolean>>"
    ),
    "contacts": (
        _KEYS_DDL + ", phones array<string>, emails array<string>, sites array<string>"
    ),
    "finance": (
        _KEYS_DDL + ", years array<struct<lines:array<struct<code:string,value:bigint>>,revenue:bigint,year:bigint>>"
    ),
    "licenses": (
        _KEYS_DDL + ", licenses array<struct<activities:array<string>,date:string,issuer:string,number:string>>"
    ),
    "links": (_KEYS_DDL + ", affiliates array<struct<inn:string,share:double>>"),
}
ENDPOINTS = ["registry", "contacts", "finance", "licenses", "links"]


def endpoint_schema(endpoint: str) -> T.StructType:
    """The entity schema of an endpoint (needs an active Spark session to parse)."""
    return T.StructType.fromDDL(ENDPOINT_SCHEMAS[endpoint])

# Company status values accepted by the extract checks, compared case-insensitively.
VALID_STATUSES = ["действующее", "ликвидировано", "в процессе ликвидации"]
ACTIVE_STATUS = "действующее"

_WS = r"(?U)^\s+|\s+$"


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, _WS, "")


def fold(c: Column | str) -> Column:
    """Text compared with surrounding white space removed and case ignored."""
    return F.lower(strip_ws(c))


# ---------------------------------------------------------------- company records


def latest_company_records(company_records: DataFrame) -> DataFrame:
    """The newest version of each company: latest data_obnovleniya, ties to the larger id."""
    return latest_per_key(company_records, ["inn"], ["data_obnovleniya", "id"])


def company_activity_summary(company_records: DataFrame) -> DataFrame:
    """Per region and main activity: current companies, active ones, staff and capital."""
    latest = latest_company_records(company_records)
    return latest.groupBy("region", F.col("osnovnoy_okved").alias("main_activity")).agg(
        F.count("*").alias("companies"),
        F.count(F.when(fold("status") == ACTIVE_STATUS, 1)).alias("active"),
        F.sum("chislennost_sotrudnikov").cast("long").alias("employees"),
        F.sum("ustavnyy_kapital").cast("decimal(28,2)").alias("capital"),
    )


def _first_failed(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose condition is not true (NULL counts as failed)."""
    out = F.lit(None).cast("string")
    for name, ok in reversed(rules):
        out = F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)).otherwise(out)
    return out


def company_extract_rules() -> list[tuple[str, Column]]:
    """Identifier and value rules for extract rows, in the order they are reported."""
    return [
        ("V1", F.col("inn").rlike(r"^[0-9]{10}\z")),
        ("V2", F.col("ogrn").rlike(r"^[0-9]{13}\z")),
        ("V3", F.col("data_registratsii") <= utc_date("data_obnovleniya")),
        ("V4", F.col("ustavnyy_kapital").isNull() | (F.col("ustavnyy_kapital") >= 0)),
        ("V5", F.col("chislennost_sotrudnikov").isNull() | (F.col("chislennost_sotrudnikov") >= 0)),
        ("V6", fold("status").isin(*VALID_STATUSES)),
    ]


def check_company_extract(company_records: DataFrame) -> DataFrame:
    """Every extract row with ``_reason``, the first broken rule, NULL when valid."""
    return company_records.withColumn("_reason", _first_failed(company_extract_rules()))


def split_valid(checked: DataFrame, clean_table: str, quarantine_table: str, key: str) -> DataFrame:
    """Write valid rows unchanged to ``clean_table`` and the rest with ``reason`` to quarantine.

    The rules depend on the row alone, so each write simply checks the rows it reads.
    Returns ``(key, valid, reason)`` per input row.
    """
    data_cols = [c for c in checked.columns if c != "_reason"]
    overwrite_table(checked.filter(F.col("_reason").isNull()).select(*data_cols), clean_table)
    overwrite_table(
        checked.filter(F.col("_reason").isNotNull()).select(*data_cols, F.col("_reason").alias("reason")),
        quarantine_table,
    )
    return checked.select(key, F.col("_reason").isNull().alias("valid"), F.col("_reason").alias("reason"))


def validate_company_extract(
    company_records: DataFrame,
    clean_table: str = "registry.company_records_clean",
    quarantine_table: str = "registry.company_records_quarantine",
) -> DataFrame:
    """Check extract rows, keep the valid ones and quarantine the rest with the broken rule."""
    return split_valid(check_company_extract(company_records), clean_table, quarantine_table, "id")


# ---------------------------------------------------------------- API responses


def _ok_body() -> Column:
    return (F.col("http_status") == 200) & F.col("body").isNotNull() & is_json_array("body")


def latest_valid_responses(api_responses: DataFrame, endpoint: str | None = None) -> DataFrame:
    """Per (endpoint, inn) the newest status-200 response whose body is a JSON array."""
    ok = api_responses.filter(_ok_body())
    if endpoint is not None:
        ok = ok.filter(F.col("endpoint") == endpoint)
    return latest_per_key(
        ok.select("endpoint", "inn", "requested_at", "request_id", "body"),
        ["endpoint", "inn"],
        ["requested_at", "request_id"],
    )


def parse_api_bodies(api_responses: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split status-200 responses into entity rows and a quarantine of invalid bodies.

    Returns ``(entities, quarantine, skipped)``: one row per object element with its
    0-based position; ``(request_id, endpoint, inn, reason)`` for bodies that are not JSON
    arrays; and a one-row count of responses left out for another status or a NULL body.
    """
    considered = (F.col("http_status") == 200) & F.col("body").isNotNull()
    parsed = api_responses.filter(considered).select(
        "request_id", "endpoint", "inn", "body", is_json_array("body").alias("_ok")
    )
    elements = parsed.filter("_ok").select(
        "request_id", "endpoint", "inn", F.posexplode(json_array_objects("body")).alias("position", "_e")
    )
    named = elements.filter("_e IS NOT NULL").withColumn(
        "_e", F.from_json("_e", "inn string, ogrn string, href string")
    )
    entities = named.select(
        "request_id",
        "endpoint",
        "inn",
        F.col("position").cast("int").alias("position"),
        F.col("_e.inn").alias("entity_inn"),
        F.col("_e.ogrn").alias("ogrn"),
        F.col("_e.href").alias("href"),
    )
    quarantine = parsed.filter(~F.col("_ok")).select(
        "request_id",
        "endpoint",
        "inn",
        F.when(~is_json("body"), F.lit("malformed JSON"))
        .otherwise(F.lit("top level is not an array"))
        .alias("reason"),
    )
    skipped = api_responses.agg(F.count(F.when(~considered, 1)).alias("skipped_responses"))
    return entities, quarantine, skipped


def api_retry_list(api_responses: DataFrame) -> DataFrame:
    """(endpoint, inn) pairs whose newest request failed, with the attempt count."""
    newest = F.max_by(
        F.struct("request_id", "requested_at", "http_status", "answered"), F.struct("requested_at", "request_id")
    )
    judged = api_responses.select("endpoint", "inn", "request_id", "requested_at", "http_status", _ok_body().alias("answered"))
    per = judged.groupBy("endpoint", "inn").agg(newest.alias("n"), F.count("*").alias("attempts"))
    return per.filter(~F.col("n.answered")).select(
        "endpoint",
        "inn",
        F.col("n.request_id").alias("request_id"),
        F.col("n.requested_at").alias("requested_at"),
        F.col("n.http_status").alias("http_status"),
        "attempts",
    )


def company_api_coverage(company_records: DataFrame, api_responses: DataFrame) -> DataFrame:
    """Per endpoint: registry companies requested, answered with entities, failed only, never."""
    companies = company_records.select("inn").distinct()
    n_companies = scalar(companies, F.count("*"))
    success = _ok_body() & (F.json_array_length("body") > 0)
    per = (
        api_responses.join(companies, "inn", "left_semi")
        .groupBy("endpoint", "inn")
        .agg(F.max(success.cast("int")).alias("ok"))
        .groupBy("endpoint")
        .agg(F.count("*").alias("requested"), F.sum("ok").alias("succeeded"))
    )
    names = api_responses.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(e) for e in ENDPOINTS])).alias("endpoint")
    )
    requested = F.coalesce("requested", F.lit(0)).cast("long")
    succeeded = F.coalesce("succeeded", F.lit(0)).cast("long")
    return names.join(per, "endpoint", "left").select(
        "endpoint",
        n_companies.alias("companies"),
        requested.alias("requested"),
        succeeded.alias("succeeded"),
        (requested - succeeded).alias("failed_only"),
        (n_companies - requested).alias("never"),
    )


def registry_api_mismatches(company_records: DataFrame, api_responses: DataFrame) -> DataFrame:
    """Companies whose newest extract row and newest registry response disagree."""
    rec = latest_company_records(company_records).select(
        "inn",
        F.col("kratkoe_naimenovanie").alias("record_short_name"),
        F.col("status").alias("record_status"),
        F.col("ogrn").alias("record_ogrn"),
    )
    schema = T.ArrayType(endpoint_schema("registry"))
    api = latest_valid_responses(api_responses, "registry").select(
        "inn", F.get(F.from_json("body", schema), 0).alias("e")
    ).select(
        "inn",
        F.col("e.info.name.short").alias("api_short_name"),
        F.col("e.info.status.text").alias("api_status"),
        F.col("e.ogrn").alias("api_ogrn"),
    )

    def differs(a: Column, b: Column) -> Column:
        return ~a.eqNullSafe(b)

    both = rec.join(api, "inn")
    return both.filter(
        differs(fold("record_short_name"), fold("api_short_name"))
        | differs(fold("record_status"), fold("api_status"))
        | differs(F.col("record_ogrn"), F.col("api_ogrn"))
    ).select(
        "inn", "record_short_name", "api_short_name", "record_status", "api_status", "record_ogrn", "api_ogrn"
    )


# ---------------------------------------------------------------- nested entity tables


DEFAULT_ENTITY_TABLE = "registry.api_entities"


# ---------------------------------------------------------------- jobs over a table folder


def run_latest_company_records(spark: SparkSession, base: str) -> DataFrame:
    return latest_company_records(Tables(spark, base).company_records)


def run_company_activity_summary(spark: SparkSession, base: str) -> DataFrame:
    return company_activity_summary(Tables(spark, base).company_records)


def run_validate_company_extract(spark: SparkSession, base: str) -> DataFrame:
    return validate_company_extract(Tables(spark, base).company_records)


def run_parse_api_bodies(
    spark: SparkSession,
    base: str,
    quarantine_table: str = "registry.api_body_quarantine",
    skipped_table: str = "registry.api_body_skipped",
) -> DataFrame:
    entities, quarantine, skipped = parse_api_bodies(Tables(spark, base).api_responses)
    overwrite_table(quarantine, quarantine_table)
    overwrite_table(skipped, skipped_table)
    return entities


def run_api_retry_list(spark: SparkSession, base: str) -> DataFrame:
    return api_retry_list(Tables(spark, base).api_responses)


def run_company_api_coverage(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return company_api_coverage(t.company_records, t.api_responses)


def run_registry_api_mismatches(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return registry_api_mismatches(t.company_records, t.api_responses)
