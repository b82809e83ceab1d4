"""Graph algorithms over edge-list DataFrames.

Each round of an algorithm is one set of joins and aggregations over the whole edge list;
the Python loop only decides when to stop. Every round is written to the shared folder, so
long runs neither grow their plans nor lose work when an executor is lost, and the round
before it is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import remove_scratch, write_scratch

AREA = "graph-rounds"


def undirected(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Distinct ``(a, b)`` pairs in both directions without self-loops or NULL ends."""
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter(
        F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b"))
    )
    return e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def _point_to_smallest(e: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours, then its smaller ones, on its smallest neighbour.

    ``e`` holds ``(a, b)`` with ``a > b``. The smallest neighbour of a node comes from a
    partially aggregated ``min``; joining it back is an ordinary equi-join of the edges, so
    adaptive execution can split a hub that holds a large share of them.
    """
    both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    large = both.filter(F.col("b") > F.col("a")).join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    low = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(low, "a")
    return (
        small.select(F.col("b").alias("a"), F.col("m").alias("b"))
        .filter(F.col("a") != F.col("b"))
        .unionByName(low.select("a", F.col("m").alias("b")))
        .distinct()
    )


def connected_components(
    edges: DataFrame, src: str = "src", dst: str = "dst", nodes: DataFrame | None = None
) -> DataFrame:
    """``(node, component)``: component is the smallest node id of the node's component.

    Alternating star contraction: every round re-hangs edges on smaller nodes until each
    component is a star around its smallest node, which takes a number of rounds that grows
    with the logarithm of the longest chain. The loop ends when a round changes nothing.
    Self-loops and NULL ends are ignored; ``nodes`` adds isolated nodes as their own components.
    """
    spark = edges.sparkSession
    pairs = edges.select(F.col(src).alias("x"), F.col(dst).alias("y")).filter(F.col("x") != F.col("y"))
    e, path = write_scratch(pairs.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct(), AREA)
    sign = F.struct(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a")))
    before = e.agg(sign).first()
    while before[0][0]:
        nxt, nxt_path = write_scratch(_point_to_smallest(e), AREA)
        after = nxt.agg(sign).first()
        remove_scratch(spark, path)
        e, path = nxt, nxt_path
        if after == before:
            break
        before = after
    labels = e.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = labels.unionByName(e.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
    if nodes is None:
        return labels
    node = nodes.select(F.col(nodes.columns[0]).alias("node")).filter("node IS NOT NULL").distinct()
    return node.unionByName(labels.select("node")).distinct().join(labels, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def hop_distances(edges: DataFrame, origin_nodes: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, hops)``: fewest edges from any origin node; origins have 0, unreachable absent.

    Breadth-first search, one join per level against the edge list.
    """
    spark = edges.sparkSession
    e, edge_path = write_scratch(undirected(edges, src, dst), AREA)
    frontier = origin_nodes.select(F.col(origin_nodes.columns[0]).alias("node")).distinct()
    visited, path = write_scratch(frontier.withColumn("hops", F.lit(0)), AREA)
    level = 0
    while True:
        level += 1
        reached = (
            visited.filter(F.col("hops") == level - 1)
            .join(e, F.col("node") == F.col("a"))
            .select(F.col("b").alias("node"))
            .distinct()
            .join(visited, "node", "left_anti")
            .withColumn("hops", F.lit(level))
        )
        nxt, nxt_path = write_scratch(visited.unionByName(reached), AREA)
        grown = nxt.filter(F.col("hops") == level).limit(1).count()
        remove_scratch(spark, path)
        visited, path = nxt, nxt_path
        if not grown:
            break
    remove_scratch(spark, edge_path)
    return visited.select("node", F.col("hops").cast("int").alias("hops"))


def reachable_pairs(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(src, dst, hops)`` for all different nodes where directed edges lead from src to dst.

    ``hops`` is the fewest edges. Every round extends only the pairs found in the round before by
    one edge and keeps those that are new, so each pair is written once and cycles end by
    themselves. Self-loops, repeated edges and NULL ends are ignored. The result grows with the
    number of pairs, not with that of paths.
    """
    spark = edges.sparkSession
    links = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).filter("src != dst").distinct()
    newest, path = write_scratch(links.withColumn("hops", F.lit(1)), AREA)
    step = newest.select(F.col("src").alias("via"), F.col("dst").alias("next"))
    paths = [path]
    while newest.limit(1).count():
        known = spark.read.schema(newest.schema).parquet(*paths)
        longer = newest.join(step, F.col("dst") == F.col("via")).filter("src != next").select("src", F.col("next").alias("dst")).distinct()
        fresh = longer.join(known, ["src", "dst"], "left_anti").withColumn("hops", F.lit(len(paths) + 1))
        newest, path = write_scratch(fresh, AREA)
        paths.append(path)
    return spark.read.schema(newest.schema).parquet(*paths)
