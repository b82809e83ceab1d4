"""Relational building blocks that Spark does not offer as a single call.

All of them stay lazy: values computed from a table (an extreme, a count) enter the plan as
scalar subqueries instead of being collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scalar(df: DataFrame, expr: Column) -> Column:
    """``expr`` aggregated over ``df`` as a scalar subquery column."""
    return df.agg(expr.alias("value")).scalar()


def all_at_extreme(df: DataFrame, measure: str, extreme: str = "min") -> DataFrame:
    """Every row whose ``measure`` equals its minimum (or maximum); NULL measures never match.

    The extreme is a scalar subquery, so there is no global window and no driver round trip.
    """
    agg = F.min if extreme == "min" else F.max
    return df.filter(F.col(measure) == scalar(df, agg(measure)))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; Spark plans it as a partial top-k, not a full sort."""
    return df.orderBy(*order).limit(k)


def keep_groups_of_size(df: DataFrame, key: str, size: int) -> DataFrame:
    """Rows of ``df`` whose ``key`` occurs exactly ``size`` times (a semi-join on counts)."""
    sizes = df.groupBy(key).agg(F.count("*").alias("_size")).filter(F.col("_size") == size)
    return df.join(sizes.select(key), key, "left_semi")


def join_many(frames: Sequence[DataFrame], keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Fold several tables into one on shared key columns; keys come first and appear once.

    Non-key columns that appear in more than one input raise a clear error instead of
    producing an ambiguous table.
    """
    seen: dict[str, int] = {}
    for i, f in enumerate(frames):
        for c in f.columns:
            if c in keys:
                continue
            if c in seen:
                raise ValueError(f"column {c!r} appears in inputs {seen[c]} and {i}")
            seen[c] = i
    return reduce(lambda acc, nxt: acc.join(nxt, list(keys), how), frames)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row greatest in ``order`` (later columns break ties).

    ``max_by`` over a struct aggregates partially on each executor before the shuffle, so
    a key holding a large share of the rows does not land whole in one task.
    """
    cols = df.columns
    payload = [c for c in cols if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order])
    best = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in payload]), ordering).alias("_best")
    )
    return best.select(*[F.col(k) for k in keys], *[F.col(f"_best.{c}").alias(c) for c in payload]).select(
        *cols
    )


def except_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Set difference: distinct rows of ``left`` absent from ``right``, NULLs equal."""
    return left.subtract(right)


def table_differences(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Distinct rows that only one side holds: ``side`` is ``missing`` (from the copy) or ``extra``.

    Whole rows are compared, NULLs equal. Both sides meet in one partially aggregated shuffle.
    """
    columns = source.columns
    both = source.withColumn("side", F.lit("missing")).unionByName(copy.select(*columns).withColumn("side", F.lit("extra")))
    sides = both.groupBy(*columns).agg(F.min("side").alias("side"), F.max("side").alias("_last"))
    return sides.filter(F.col("side") == F.col("_last")).select("side", *columns)
