"""What the company registry and its API say together: profiles, control and shared heads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.graph import reachable_pairs
from contrail.plans.registry import affiliate_links, endpoint_entities, latest_company_records, strip_ws
from contrail.sources.sinks import overwrite_table
from contrail.sources.tables import Tables

MAJORITY = 50


def company_control_chains(api_responses: DataFrame) -> DataFrame:
    """Companies that each company controls, directly or through others, and the links between them.

    A share above 50 percent gives control, and control passes on along chains and cycles.
    """
    majority = affiliate_links(api_responses).filter(F.col("share") > MAJORITY)
    return reachable_pairs(majority, "inn", "affiliate_inn").select(
        F.col("src").alias("inn"), F.col("dst").alias("controlled_inn"), F.col("hops").alias("levels")
    )


def multi_company_heads(company_records: DataFrame, api_responses: DataFrame) -> DataFrame:
    """People who head at least two companies by the newest extract or by the API.

    Names that differ only in case or outer white space are one person, shown in the spelling
    that sorts first.
    """
    extract = latest_company_records(company_records).select("inn", F.col("rukovoditel").alias("name"))
    listed = endpoint_entities(api_responses, "registry").select("inn", F.explode("heads.fio").alias("name"))
    named = extract.unionByName(listed).select("inn", strip_ws("name").alias("name")).filter("inn IS NOT NULL AND name != ''")
    # One row per person and company first, so a name on very many rows shrinks before it is gathered.
    posts = named.groupBy(F.lower("name").alias("person"), "inn").agg(F.min("name").alias("name"))
    people = posts.groupBy("person").agg(
        F.min("name").alias("head"), F.count("*").alias("companies"), F.sort_array(F.collect_list("inn")).alias("inns")
    )
    return people.filter("companies > 1").drop("person")


def _contacts(records: DataFrame, entities: DataFrame, recorded: str, listed: str) -> DataFrame:
    """The distinct values of a contact field per company, from the extract and the API."""
    both = records.select("inn", F.col(recorded).alias("value")).unionByName(entities.select("inn", F.explode(listed).alias("value")))
    return both.groupBy("inn").agg(F.sort_array(F.collect_set("value")).alias(listed))


def company_profiles(company_records: DataFrame, api_responses: DataFrame) -> DataFrame:
    """One row per company of the extract with its contacts, latest finances and number of licenses.

    An API entity belongs to the company that its own ``inn`` names. Companies that an endpoint
    lacks keep empty contacts, NULL finances and no licenses.
    """
    records = latest_company_records(company_records)
    contacts = endpoint_entities(api_responses, "contacts")
    years = endpoint_entities(api_responses, "finance").select("inn", F.explode("years").alias("y")).filter("y.year IS NOT NULL")
    finance = years.groupBy("inn").agg(F.max(F.struct("y.year", "y.revenue")).alias("last"))
    numbers = endpoint_entities(api_responses, "licenses").select("inn", F.explode("licenses.number").alias("number"))
    licenses = numbers.groupBy("inn").agg(F.count_distinct("number").alias("licenses"))
    profiles = records.select("inn", F.col("kratkoe_naimenovanie").alias("short_name"), "status", "region")
    for part in (
        _contacts(records, contacts, "telefon", "phones"),
        _contacts(records, contacts, "elektronnaya_pochta", "emails"),
        finance.select("inn", F.col("last.year").alias("last_year"), F.col("last.revenue").alias("revenue")),
        licenses,
    ):
        profiles = profiles.join(part, "inn", "left")
    return profiles.withColumn("licenses", F.coalesce("licenses", F.lit(0)).cast("long"))


# ---------------------------------------------------------------- jobs over a table folder


def run_company_control_chains(spark: SparkSession, base: str) -> DataFrame:
    return company_control_chains(Tables(spark, base).api_responses)


def run_multi_company_heads(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return multi_company_heads(t.company_records, t.api_responses)


def build_company_profiles(spark: SparkSession, base: str, table: str = "registry.company_profiles") -> DataFrame:
    """Replace ``table`` with the profiles of all companies."""
    t = Tables(spark, base)
    overwrite_table(company_profiles(t.company_records, t.api_responses), table)
    return spark.table(table)
