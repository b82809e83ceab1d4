"""Exact near-duplicate embeddings by a dual traversal of cover trees.

Equal vectors count as one, with their number of copies. Vectors are ordered by their nearest
pivot and cut into blocks of bounded size, each written once as a cover tree: nested levels of
nodes whose radii halve. Tasks read the blocks they compare from these files, so no vector is
shuffled per pair of blocks, and disk use grows with the rows alone. Pairs of nodes are dropped
when their centres lie further apart than both covering radii and the threshold allow; what
remains at the lowest level is compared in double precision.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.graph import connected_components
from contrail.session import remove_scratch, settings, write_scratch

BLOCK_ROWS = 4096
PIVOTS = 256
SAMPLE_ROWS = 2048
RADII = (1.0, 0.5, 0.25, 0.125)
SLACK = 1e-5
ROWS_AT_ONCE = 512
PAIRS_AT_ONCE = 200_000
BLOCKS_PER_TASK = 4
BLOCK_PAIRS_AT_ONCE = 8

Levels = list[tuple[np.ndarray, np.ndarray, np.ndarray]]


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between all unit vectors of ``a`` and ``b``."""
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def greedy_net(x: np.ndarray, radius: float, most: int | None = None) -> np.ndarray:
    """For each vector the place of a centre within ``radius``; centres lie further apart.

    With ``most`` centres found, vectors without one get -1.
    """
    near = x @ x.T >= 1 - radius * radius / 2
    owner, n = np.full(len(x), -1), 0
    for i in range(len(x)):
        if owner[i] < 0:
            if n == most:
                break
            owner[near[i] & (owner < 0)] = i
            owner[i] = i
            n += 1
    return owner


def cover_tree(x: np.ndarray) -> Levels:
    """Levels of nodes from coarse to fine: centres, node of each vector, covering radii."""
    levels = []
    node = np.zeros(len(x), np.int64)
    coarse = x.astype(np.float32)
    for radius in RADII:
        owner = np.arange(len(x))
        order = np.argsort(node, kind="stable")
        for members in np.split(order, np.flatnonzero(np.diff(node[order])) + 1):
            if len(members) > 1:
                owner[members] = members[greedy_net(coarse[members], radius)]
        centres, node = np.unique(owner, return_inverse=True)
        away = np.sqrt(np.maximum(2 - 2 * np.einsum("ij,ij->i", x, x[owner]), 0))
        covering = np.zeros(len(centres))
        np.maximum.at(covering, node, away)
        levels.append((centres, node, covering))
    return levels


def _children(parents: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The children of each pair's node, and which pair each belongs to."""
    order = np.argsort(parents, kind="stable")
    starts = np.searchsorted(parents[order], pairs)
    counts = np.searchsorted(parents[order], pairs, "right") - starts
    entry = np.repeat(np.arange(len(pairs)), counts)
    return order[np.arange(len(entry)) + (starts - np.cumsum(counts) + counts)[entry]], entry


def linked_pairs(
    x: np.ndarray, y: np.ndarray, cosine: float, tx: Levels | None = None, ty: Levels | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of unit vectors with at least the given cosine, a few rows of ``x`` at a time.

    ``tx`` and ``ty`` are the cover trees of ``x`` and ``y``, where they are known.
    """
    reach = np.sqrt(2 - 2 * cosine) + SLACK
    tx = tx or cover_tree(x)
    ty = ty or (tx if y is x else cover_tree(y))
    # Centres are near if |x - y|^2 <= (r + s)^2, that is if x.y + rs + r^2/2 + s^2/2 >= 1: one product.
    r, s = tx[0][2][:, None], ty[0][2][:, None] + reach + 1e-3
    top_x = np.hstack([x[tx[0][0]], r, r * r / 2, np.ones_like(r)]).astype(np.float32)
    top_y = np.hstack([y[ty[0][0]], s, np.ones_like(s), s * s / 2]).astype(np.float32).T
    for start in range(0, len(top_x), ROWS_AT_ONCE):
        near = top_x[start : start + ROWS_AT_ONCE] @ top_y >= 1
        a, b = np.divmod(np.flatnonzero(near), near.shape[1])
        a += start
        for level in range(1, len(RADII)):
            a, entry = _children(tx[level - 1][1][tx[level][0]], a)
            b, back = _children(ty[level - 1][1][ty[level][0]], b[entry])
            a = a[back]
            gap = np.einsum("ij,ij->i", x[tx[level][0][a]], y[ty[level][0][b]])
            near = np.sqrt(np.maximum(2 - 2 * gap, 0)) <= reach + tx[level][2][a] + ty[level][2][b]
            a, b = a[near], b[near]
        a, entry = _children(tx[-1][1], a)
        b = b[entry]
        ends = np.cumsum(np.bincount(ty[-1][1])[b])
        for part in np.split(np.arange(len(a)), np.flatnonzero(np.diff(ends // PAIRS_AT_ONCE)) + 1):
            other, back = _children(ty[-1][1], b[part])
            own = a[part][back]
            near = np.einsum("ij,ij->i", x[own], y[other]) >= cosine
            yield own[near], other[near]


def unit_vectors(raw: bytes, rows: int, dims: int) -> np.ndarray:
    """Vectors kept as bytes of single or double precision, at unit length in double precision."""
    kind = np.float32 if len(raw) == 4 * dims * rows else np.float64
    x = np.frombuffer(raw, kind).reshape(-1, dims).astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


Block = tuple[np.ndarray, np.ndarray, np.ndarray, Levels]


def block_links(one: Block, two: Block | None, cosine: float) -> pa.RecordBatch:
    """Per vector of one or two blocks: links found here, and the smallest vector joined to it.

    A block has its vectors' ids, numbers of copies, unit vectors and cover tree. A link counts
    for all ``copies`` of the vector at its other end.
    """
    same = two is None
    n = len(one[0])
    ids, copies = (one[k] if same else np.concatenate([one[k], two[k]]) for k in (0, 1))
    first, second = np.arange(n), np.arange(0 if same else n, len(ids))
    links, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
    x, tx = one[2:]
    y, ty = one[2:] if same else two[2:]
    for a, b in linked_pairs(x, y, cosine, tx, ty):
        a, b = first[a], second[b]
        a, b = a[keep := a != b], b[keep]
        np.add.at(links, a, copies[b])
        if not same:
            np.add.at(links, b, copies[a])
        order = np.argsort(a, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(a[order])) + 1):
            if len(part):
                joined = np.unique(label[np.append(b[part], a[part[0]])])
                if len(joined) > 1:
                    label[np.isin(label, joined)] = joined[0]
    least = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(least, label, ids)
    found = links > 0
    return pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(links[found]), pa.array(least[label][found])], ["vec_id", "n", "other"])


def _usable(vectors: DataFrame) -> DataFrame:
    """Usable vectors as bytes of their own precision, with a digest that equal vectors share."""
    single = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    wide = vectors if single else vectors.withColumn("embedding", F.col("embedding").cast("array<double>"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch.column("vec_id"), batch.column("embedding")
            sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            for dims in np.unique(sizes[sizes > 0]).tolist():
                rows = pa.array(np.flatnonzero(sizes == dims))
                x = lists.take(rows).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims) + 0  # makes -0 equal 0
                sound = np.isfinite(x).all(1) & x.any(1)
                raw = [v.tobytes() for v in x[sound]]
                digests = [hashlib.blake2b(v, digest_size=16).digest() for v in raw]
                kept = ids.take(rows).filter(pa.array(sound))
                columns = [kept, pa.array([dims] * len(raw), pa.int32()), pa.array(digests, pa.binary()), pa.array(raw, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "dims", "digest", "vector"])

    return wide.select("vec_id", "embedding").mapInArrow(encode, "vec_id long, dims int, digest binary, vector binary")


def similar_vectors(vectors: DataFrame, cosine: float) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding``).

    Two vectors are linked if their cosine in double precision is at least ``cosine``.
    ``component_id`` is the smallest id reachable by links. Vectors that are NULL, zero or
    empty, or hold a NULL or non-finite component, link with nothing; so do vectors of
    different dimensions. ``vec_id`` must be unique and not NULL; further columns are ignored.
    """
    spark = vectors.sparkSession
    usable = _usable(vectors)
    alike = usable.groupBy("dims", "digest").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("vector").alias("vector")
    )
    distinct, _ = write_scratch(alike, "vectors")
    links = spark.createDataFrame([], "vec_id long, n long, other long")
    for dims, rows in distinct.groupBy("dims").count().collect():
        links = links.unionByName(_links(distinct.filter(F.col("dims") == dims), dims, rows, cosine))
    counts = links.groupBy("vec_id").agg(F.sum("n").alias("n"))
    joined = connected_components(links, "vec_id", "other")
    found = distinct.join(counts, "vec_id", "left").join(joined, F.col("vec_id") == F.col("node"), "left").select(
        "dims", "digest", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component", "vec_id").alias("component")
    )
    members = usable.select("vec_id", "dims", "digest").join(found, ["dims", "digest"]).drop("dims", "digest")
    component = F.coalesce("component", "vec_id")
    return vectors.select("vec_id").join(members, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )


def _links(distinct: DataFrame, dims: int, rows: int, cosine: float) -> DataFrame:
    """Links of ``rows`` distinct vectors of one dimension, counted per vector and pair of blocks."""
    spark = distinct.sparkSession
    sample = distinct.select("vec_id", "vector").orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).toPandas()
    x = unit_vectors(b"".join(sample.vector), len(sample), dims)
    pivots = x[np.setdiff1d(greedy_net(x, RADII[0], PIVOTS), [-1])]
    reach = float(np.sqrt(2 - 2 * cosine) + SLACK)
    block_rows = BLOCK_ROWS

    @F.pandas_udf("pivot int, away double")
    def nearest(vector: pd.Series) -> pd.DataFrame:
        away = distances(unit_vectors(b"".join(vector), len(vector), dims), pivots)
        best = away.argmin(1)
        return pd.DataFrame({"pivot": best.astype(np.int32), "away": away[np.arange(len(best)), best]})

    def block(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        raw = b"".join(table["vector"].to_pylist())
        x = unit_vectors(raw, len(table), dims)
        away = distances(x, pivots)
        tree = pickle.dumps((table["vec_id"].to_numpy(), table["copies"].to_numpy(), raw, cover_tree(x)))
        ranges = [pa.array([v.tolist()]) for v in (away.min(0), away.max(0))]
        return pa.RecordBatch.from_arrays([*ranges, pa.array([tree], pa.binary())], ["low", "high", "tree"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            while len(batch):
                held.append(batch.slice(0, block_rows - n))
                n += len(held[-1])
                batch = batch.slice(len(held[-1]))
                if n == block_rows:
                    yield block(held)
                    held, n = [], 0
        if held:
            yield block(held)

    def load(tree: pa.Scalar) -> Block:
        ids, copies, raw, levels = pickle.loads(tree.as_buffer())
        return ids, copies, unit_vectors(raw, len(ids), dims), levels

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, one, two in zip(*(batch.column(c) for c in ("i", "j", "one", "two")), strict=True):
                yield block_links(load(one), None if i == j else load(two), cosine)

    placed = distinct.withColumn("near", nearest("vector")).select("vec_id", "copies", "vector", "near.*")
    order = ["pivot", "away", "vec_id"]
    parts = -(-rows // (BLOCKS_PER_TASK * block_rows))
    ordered = placed.repartitionByRange(parts, *order).sortWithinPartitions(*order).select("vec_id", "copies", "vector")
    trees = ordered.mapInArrow(cut, "low array<double>, high array<double>, tree binary")
    blocks, path = write_scratch(trees.withColumn("block", F.monotonically_increasing_id()), "vectors")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(BLOCK_PAIRS_AT_ONCE)}):
        links, _ = write_scratch(block_pairs(blocks, reach).mapInArrow(compare, "vec_id long, n long, other long"), "vectors")
    remove_scratch(spark, path)
    return links


def block_pairs(blocks: DataFrame, reach: float) -> DataFrame:
    """``i, j, one, two``: each pair of blocks that may hold vectors within ``reach``, with their trees.

    ``low`` and ``high`` bound the distances of a block's vectors from each pivot, which differ by
    ``reach`` at most for near vectors. A pair comes as ``(i, j)`` or ``(j, i)`` in turns, so that all
    tasks get their share. Tasks read both blocks from the files; nothing is shuffled.
    """
    one = blocks.select(F.col("block").alias("i"), F.col("tree").alias("one"), "low", "high")
    two = blocks.select(F.col("block").alias("j"), F.col("tree").alias("two"), F.col("low").alias("low_j"), F.col("high").alias("high_j"))
    odd = (F.col("i") + F.col("j")) % 2 == 1
    once = (F.col("i") == F.col("j")) | F.when(odd, F.col("i") < F.col("j")).otherwise(F.col("i") > F.col("j"))
    gaps = [F.array_max(F.zip_with(a, b, lambda x, y: x - y)) for a, b in (("low", "high_j"), ("low_j", "high"))]
    return one.hint("shuffle_replicate_nl").join(two, once & (F.greatest(*gaps) <= reach)).select("i", "j", "one", "two")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links at a cosine of 0.95 among all embeddings, whatever their labels."""
    return similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding"), 0.95)
