"""Joins that stay balanced when one key holds a large share of the rows.

A sort-merge join sends every row of a key to one task. Adaptive execution splits such tasks by
what the shuffle has measured, which costs no pass of its own. Where it is off, ``skewed_join``
finds the keys of the large side that hold more than ``fraction`` of its rows, spreads each such key over
several salt values, and copies the matching rows of the other side once per salt. The
set of hot keys has at most ``1 / fraction`` members, so broadcasting it is safe at any
scale; all other keys join exactly as before.

Adaptive execution splits a task only once its input is large, and sorting takes several times
that much memory. ``spread_join`` spreads frequent keys from the start. It finds them in one pass
over the key column that keeps a few counters per task and shuffles nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_FRACTION = 0.001
FREQUENT = 0.01
SALTS = 64


def hot_keys(df: DataFrame, key: str, fraction: float = DEFAULT_FRACTION) -> DataFrame:
    """Keys of ``df`` holding more than ``fraction`` of its rows, with ``_salts``.

    ``_salts`` splits a key into chunks of about ``fraction`` of all rows, so the total
    number of salts is bounded by ``2 / fraction`` however the data grows.
    """
    counts = df.groupBy(key).agg(F.count("*").alias("_n")).filter(F.col(key).isNotNull())
    total = counts.agg(F.sum("_n")).scalar()
    limit = F.greatest(total * F.lit(fraction), F.lit(1.0))
    return counts.filter(F.col("_n") > limit).select(
        key, F.ceil(F.col("_n") / limit).cast("int").alias("_salts")
    )


def skewed_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "inner",
    fraction: float = DEFAULT_FRACTION,
) -> DataFrame:
    """``big.join(small, key, how)`` with hot keys of ``big`` spread over many tasks.

    ``how`` is one of inner, left, left_semi or left_anti: every row of ``big`` meets exactly
    one copy of its partners, so results equal the plain join. The salt is a hash of the row, so
    a repeated task deals its rows out as before.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    conf = big.sparkSession.conf
    if all(conf.get(f"spark.sql.adaptive.{name}") == "true" for name in ("enabled", "skewJoin.enabled")):
        return big.join(small, key, how)
    return _salted_join(big, small, key, how, hot_keys(big, key, fraction))


def spread_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner", counted: DataFrame | None = None) -> DataFrame:
    """``big.join(small, key, how)`` with each frequent key of ``big`` spread over many tasks.

    Keys that hold more than a hundredth of the rows are always among the frequent ones.
    ``counted`` is a table with about the same keys as ``big``, for when that costs less to read
    twice; it bears on the balance of the tasks alone. ``how`` is as for ``skewed_join``.
    """
    found = (big if counted is None else counted).stat.freqItems([key], FREQUENT)
    keys = found.select(F.explode(f"{key}_freqItems").alias(key)).filter(F.col(key).isNotNull())
    return _salted_join(big, small, key, how, keys.withColumn("_salts", F.lit(SALTS)))


def _salted_join(big: DataFrame, small: DataFrame, key: str, how: str, hot: DataFrame) -> DataFrame:
    hot = F.broadcast(hot)
    salted_big = (
        big.join(hot, key, "left")
        .withColumn(
            "_salt",
            F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(
                F.pmod(F.xxhash64(*big.columns), F.col("_salts")).cast("int")
            ),
        )
        .drop("_salts")
    )
    salted_small = (
        small.join(hot, key, "left")
        .withColumn(
            "_salt",
            F.explode(
                F.when(F.col("_salts").isNull(), F.array(F.lit(0))).otherwise(
                    F.sequence(F.lit(0), F.col("_salts") - 1)
                )
            ),
        )
        .drop("_salts")
    )
    return salted_big.join(salted_small, [key, "_salt"], how).drop("_salt")
