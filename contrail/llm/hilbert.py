"""Shards cut along a Hilbert curve through several metadata columns.

Rows that are close in every chosen column are close on the curve, so a run of the curve
covers a small box of values and a reader can skip most files by their column minima and
maxima. Each column is cut into cells holding about equally many rows, which keeps a hot
value from swallowing the curve.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.ranks import global_positions

BITS = 8


def hilbert_index(cells: list[np.ndarray], bits: int) -> np.ndarray:
    """Position on the Hilbert curve of points with ``bits``-bit integer coordinates."""
    x = [np.array(c, np.int64) for c in cells]
    dims = len(x)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for d in range(dims):
            high = (x[d] >> level) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[d]) & low)
            x[0] ^= np.where(high, low, swap)
            x[d] ^= swap
    for d in range(1, dims):
        x[d] ^= x[d - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for d in range(dims):
            index = (index << 1) | (((x[d] ^ flip) >> level) & 1)
    return index


def _string_edges(df: DataFrame, column: str, bits: int, key: str | None) -> np.ndarray:
    """Strings that cut the non-NULL rows of a column into ``2**bits`` cells of about equal size.

    Whole strings are ranked over all rows, so values with a long common start still spread over
    the cells. Equal strings are ordered by ``key``, or else by a hash of the row, which keeps a hot
    value out of one task.
    """
    hashed = [c for c, kind in df.dtypes if "map<" not in kind and "variant" not in kind]
    rows = df.select(F.col(column).alias("value"), F.xxhash64(*([key] if key else hashed)).alias("tie")).filter("value IS NOT NULL")
    ranked, total = global_positions(rows, ["value", "tie"], "rank")
    cuts = sorted({k * total // 2**bits for k in range(1, 2**bits)})
    return np.array(sorted(r[0] for r in ranked.filter(F.col("rank").isin(cuts)).select("value").distinct().collect()), object)


def with_curve(df: DataFrame, dimensions: list[str], bits: int = BITS, key: str | None = None) -> DataFrame:
    """``df`` plus ``curve``: the row's place on the Hilbert curve through ``dimensions``.

    NULL goes to a column's lowest cell. Cell bounds are quantiles over all rows, of strings in
    UTF-8 byte order. At most ``63 // bits`` dimensions fit. Naming a unique column as ``key``
    spares reading all others to find the bounds of strings.
    """
    texts = {c for c, kind in df.dtypes if kind == "string"} & set(dimensions)
    numbers = [c for c in dimensions if c not in texts]
    steps = [k / 2**bits for k in range(1, 2**bits)]
    edges = {c: _string_edges(df, c, bits, key) for c in texts}
    if numbers:
        bounds = df.agg(*[F.percentile_approx(F.col(c).cast("double"), steps, 10 * 2**bits) for c in numbers]).first()
        edges |= {c: np.array(q if q is not None else [], float) for c, q in zip(numbers, bounds, strict=True)}
    bounds_of = [edges[c] for c in dimensions]

    @F.pandas_udf("long")
    def curve(values: pd.DataFrame) -> pd.Series:
        cells = []
        for i, edge in enumerate(bounds_of):
            column = values.iloc[:, i]
            kind, blank = (object, "") if edge.dtype == object else (float, 0.0)
            cells.append(np.where(column.isna(), 0, np.searchsorted(edge, column.fillna(blank).to_numpy(kind), "left")))
        return pd.Series(hilbert_index(cells, bits))

    inputs = [F.col(c) if c in texts else F.col(c).cast("double") for c in dimensions]
    return df.withColumn("curve", curve(F.struct(*[c.alias(f"d{i}") for i, c in enumerate(inputs)])))


def shard_by_curve(df: DataFrame, dimensions: list[str], shards: int, ties: list[str], bits: int = BITS) -> DataFrame:
    """Cut ``df`` into ``shards`` runs of the curve whose row counts differ by one at most.

    Adds ``curve``, ``shard`` and ``slot``, the row's gapless place in its shard. Rows in one
    cell follow the order of ``ties``, which should end in a unique column. Any other column
    is carried along, so leave out large ones and join them back when writing files. An empty
    table gives an empty result.
    """
    placed, total = global_positions(with_curve(df, dimensions, bits, ties[-1]), ["curve", *ties], "_at")
    shard = F.expr(f"(_at * {shards}L) div {max(total, 1)}L").cast("int")
    first = F.expr(f"(shard * {total}L + {shards - 1}L) div {shards}L")
    return placed.withColumn("shard", shard).withColumn("slot", F.col("_at") - first).drop("_at")


def write_shards(df: DataFrame, path: str) -> None:
    """Write sharded rows to one folder per shard, each file in curve order."""
    df.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards along the curve through language, source and length."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        "lang",
        "source",
        "n_chars",
    )
    sharded = shard_by_curve(docs, ["lang", "source", "n_chars"], 40, ["text_crc32", "doc_id"])
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve"
    )
