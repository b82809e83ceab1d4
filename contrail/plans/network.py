"""Jobs over the city link graph: degrees, two-hop pairs, components and hop distances.

A link joins the cities of a flight's two airports, for flights of any status, direction
ignored. Flights are first reduced to distinct airport pairs (with their counts), so the
graph jobs work on at most airports² rows however many flights there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.graph import connected_components, hop_distances
from contrail.plans.airline import DEFAULT_CITY, city_links, unlinked_city_pairs
from contrail.sources.tables import Tables


def _cities(airports: DataFrame) -> DataFrame:
    return airports.select("city").distinct()


def city_link_degrees(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Per city: distinct linked cities (itself for intra-city flights) and flights touching it."""
    degrees = city_links(flights, airports).groupBy("city").agg(F.count("*").alias("linked_cities"))
    pair_counts = flights.groupBy("departure_airport", "arrival_airport").agg(F.count("*").alias("n"))
    dep = airports.select(F.col("airport_code").alias("departure_airport"), F.col("city").alias("c1"))
    arr = airports.select(F.col("airport_code").alias("arrival_airport"), F.col("city").alias("c2"))
    touching = (
        pair_counts.join(dep, "departure_airport")
        .join(arr, "arrival_airport")
        .select(F.explode(F.array_distinct(F.array("c1", "c2"))).alias("city"), "n")
        .groupBy("city")
        .agg(F.sum("n").alias("flights"))
    )
    return (
        _cities(airports)
        .join(degrees, "city", "left")
        .join(touching, "city", "left")
        .select(
            "city",
            F.coalesce("linked_cities", F.lit(0)).cast("long").alias("linked_cities"),
            F.coalesce("flights", F.lit(0)).cast("long").alias("flights"),
        )
    )


def route_two_hop_pairs(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Unlinked city pairs with at least one common linked city, and how many.

    Candidates are the unlinked pairs; each pair intersects the two cities' neighbour sets.
    That avoids pairing up all neighbours of a hub city, and a neighbour set is bounded by
    the number of cities.
    """
    links = city_links(flights, airports).filter(F.col("city") != F.col("other"))
    nbrs = links.groupBy("city").agg(F.collect_set("other").alias("nbrs"))
    pairs = unlinked_city_pairs(flights, airports).select("city1", "city2")
    n1 = nbrs.select(F.col("city").alias("city1"), F.col("nbrs").alias("n1"))
    n2 = nbrs.select(F.col("city").alias("city2"), F.col("nbrs").alias("n2"))
    return (
        pairs.join(n1, "city1")
        .join(n2, "city2")
        .select("city1", "city2", F.size(F.array_intersect("n1", "n2")).cast("long").alias("via"))
        .filter(F.col("via") > 0)
    )


def city_components(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Each city with the smallest city name of its connected component."""
    links = city_links(flights, airports)
    comps = connected_components(links, "city", "other", nodes=_cities(airports))
    return comps.select(F.col("node").alias("city"), "component")


def city_hop_distances(flights: DataFrame, airports: DataFrame, origin: str = DEFAULT_CITY) -> DataFrame:
    """Fewest links from ``origin`` to every reachable city; no rows without an origin airport."""
    start = _cities(airports).filter(F.col("city") == origin)
    hops = hop_distances(city_links(flights, airports), start, "city", "other")
    return hops.select(F.col("node").alias("city"), "hops")


def run_city_link_degrees(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return city_link_degrees(t.flights, t.airports)


def run_route_two_hop_pairs(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return route_two_hop_pairs(t.flights, t.airports)


def run_city_components(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return city_components(t.flights, t.airports)


def run_city_hop_distances(spark: SparkSession, base: str, origin: str = DEFAULT_CITY) -> DataFrame:
    t = Tables(spark, base)
    return city_hop_distances(t.flights, t.airports, origin)
