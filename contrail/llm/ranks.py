"""Exact global positions of rows in a sort order, without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.session import write_scratch

INDEX_BITS = 33


def global_positions(df: DataFrame, order: list[Column | str], name: str = "position") -> tuple[DataFrame, int]:
    """``df`` with each row's 0-based position in ``order``, and the number of rows.

    Rows are range-partitioned and sorted, then written once so that positions cannot change
    when a task is repeated. Only one row count per partition reaches the driver.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    kept, _ = write_scratch(sorted_rows.withColumn("_id", F.monotonically_increasing_id()), "ranks")
    part = F.shiftright("_id", INDEX_BITS)
    counts = sorted(kept.groupBy(part.alias("p")).count().collect())
    starts, total = {}, 0
    for p, n in counts:
        starts[p] = total
        total += n
    if not total:
        return kept.withColumn(name, F.lit(None).cast("long")).drop("_id"), 0
    table = F.broadcast(spark.createDataFrame(list(starts.items()), "_p long, _start long"))
    placed = kept.withColumn("_p", part).join(table, "_p")
    index = F.col("_id") - F.shiftleft(F.col("_p"), INDEX_BITS)
    return placed.withColumn(name, F.col("_start") + index).drop("_id", "_p", "_start"), total
