"""Near-duplicate documents by HyperMinHash sketches, banding and exact verification.

Every distinct set of word shingles gets a sketch of 16-bit registers: the leading-zero count
of a minimum hash and the first bits after it. Documents that agree in a band of registers
become candidates, candidates form clusters, and within a cluster pairs whose sketches are
similar enough are compared by their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.batches import groups
from contrail.llm.words import mix, shingle_sets, slices
from contrail.operators.graph import connected_components
from contrail.session import write_scratch

BANDS, ROWS = 32, 5
REGISTERS = BANDS * ROWS
MANTISSA = 9
CHANCE = 2.0**-MANTISSA / 3
DEVIATIONS = 7
BLOCK_ROWS = 4096
BLOCK_BYTES = 16 << 20

_FACTORS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)
SKETCH_SCHEMA = "doc_id long, n_shingles long, set_low long, set_high long, registers binary"


def sketch(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of non-empty sets of 64-bit hashes, one row of registers each.

    A register joins the exponent of the smallest permuted hash, which is its leading-zero
    count, with the bits that follow the leading one.
    """
    out = np.zeros((len(rows) - 1, REGISTERS), np.uint16)
    for j, factor in enumerate(_FACTORS):
        least = np.minimum.reduceat(hashes * factor, rows[:-1])
        bits = least.astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA)
        out[:, j] = np.maximum(bits.astype(np.int64) - (1023 << MANTISSA), 0)
    return out


def estimated_jaccard(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Share of equal registers, less what different minima agree in by chance."""
    return ((many == one).mean(1) - CHANCE) / (1 - CHANCE)


def document_sketches(docs: DataFrame) -> DataFrame:
    """Set size, 128-bit set fingerprint and sketch per document (NULL for those without words)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b)):
            hashes, rows = shingle_sets(batch.column("text"))
            sizes = np.diff(rows)
            full = np.flatnonzero(sizes)
            low, high, registers = np.zeros(len(sizes), np.uint64), np.zeros(len(sizes), np.uint64), [None] * len(sizes)
            if len(full):
                starts = rows[full]
                low[full] = np.add.reduceat(mix(hashes), starts)
                high[full] = np.add.reduceat(mix(hashes ^ np.uint64(0x5BF03635)), starts)
                for i, r in zip(full, sketch(hashes, np.append(starts, len(hashes))), strict=True):
                    registers[i] = r.tobytes()
            empty = sizes == 0
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes.astype(np.int64)),
                    pa.array(low.view(np.int64), mask=empty),
                    pa.array(high.view(np.int64), mask=empty),
                    pa.array(registers, pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_low", "set_high", "registers"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, SKETCH_SCHEMA)


def candidate_clusters(sketches: DataFrame) -> DataFrame:
    """``(node, component)`` of documents joined by chains of equal bands.

    Each band value links its documents to the smallest of them, so a large group gives as
    many links as it has members.
    """
    width = 2 * ROWS
    bands = F.array(*[F.xxhash64(F.lit(b), F.substring("registers", b * width + 1, width)) for b in range(BANDS)])
    keys = sketches.select("doc_id", F.explode(bands).alias("band"))
    centres = keys.groupBy("band").agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("last"))
    centres = centres.filter("centre < last").select("band", "centre")
    links = keys.join(centres, "band").filter("doc_id > centre").select("doc_id", "centre").distinct()
    return connected_components(links, "doc_id", "centre")


class Forest:
    """Disjoint sets over positions in a group."""

    def __init__(self, n: int):
        self.up = np.arange(n)

    def root(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = self.up[self.up[i]]
            i = self.up[i]
        return int(i)

    def roots(self) -> np.ndarray:
        while (self.up[self.up] != self.up).any():
            self.up = self.up[self.up]
        return self.up


def verified_links(batch: pa.Table, percent: int, cross: bool) -> list[tuple[int, int]]:
    """Links that join the documents of one block (or of two blocks, if ``cross``).

    A pair is compared by its full sets when its sketches allow the similarity and no chain
    of links joins it yet, so the links span every connected part without listing all pairs.
    """
    ids = batch.column("doc_id").to_numpy()
    side = batch.column("block").to_numpy()
    parts = [shingle_sets(s.column("text")) for b in batch.to_batches() for s in slices(b)]
    hashes = np.concatenate([h for h, _ in parts])
    rows = np.append(0, np.cumsum(np.concatenate([np.diff(r) for _, r in parts])))
    del parts
    registers = np.frombuffer(b"".join(batch.column("registers").to_pylist()), np.uint16).reshape(len(ids), REGISTERS)
    sizes = np.diff(rows)
    values, codes = np.unique(hashes, return_inverse=True)
    marked = np.zeros(len(values) + 1, bool)
    share = percent / 100
    least = share - DEVIATIONS * (share * (1 - share) / REGISTERS) ** 0.5
    forest, links = Forest(len(ids)), []
    for i in range(len(ids) - 1):
        later = np.arange(i + 1, len(ids))
        roots = forest.roots()
        open_ = roots[later] != roots[i]
        open_ &= 100 * np.minimum(sizes[later], sizes[i]) >= percent * np.maximum(sizes[later], sizes[i])
        if cross:
            open_ &= side[later] != side[i]
        later = later[open_]
        if len(later):
            later = later[estimated_jaccard(registers[i], registers[later]) >= least]
        if not len(later):
            continue
        marked[codes[rows[i] : rows[i + 1]]] = True
        for j in later:
            common = int(marked[codes[rows[j] : rows[j + 1]]].sum())
            if 100 * common >= percent * (sizes[i] + sizes[j] - common) and forest.root(i) != forest.root(j):
                links.append((int(ids[i]), int(ids[j])))
                forest.up[forest.root(j)] = forest.root(i)
        marked[codes[rows[i] : rows[i + 1]]] = False
    return links


def cluster_links(docs: DataFrame, clusters: DataFrame, percent: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Verified links ``(a, b)`` within clusters (``node, component, registers``).

    A cluster above 4096 documents or 16 MB of text is cut into blocks, and every pair of
    blocks is compared in a task of its own, so no task holds more than two blocks.
    """
    members = docs.select("doc_id", "text").join(clusters.withColumnRenamed("node", "doc_id"), "doc_id")
    sizes = members.groupBy("component").agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("bytes"))
    blocks = F.greatest(F.ceil(F.col("n") / block_rows), F.ceil(F.col("bytes") / BLOCK_BYTES)).cast("int")
    large = sizes.select("component", blocks.alias("blocks")).filter("blocks > 1")
    cut = members.join(large, "component", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    cut = cut.withColumn("block", F.expr("int(pmod(xxhash64(doc_id), blocks))"))
    cut = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cut = cut.select("component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "doc_id", "text", "registers")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, ["component", "i", "j"]):
            links = verified_links(group, percent, group["i"][0] != group["j"][0])
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links, strict=True)], ["a", "b"])

    keys = ["component", "i", "j"]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cut.repartition(4 * parts, *keys).sortWithinPartitions(*keys, "doc_id").mapInArrow(verify, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    Documents are linked when ``100 * |A & B| >= percent * |A | B|`` for their sets of five-word
    shingles in ASCII lower case. ``component_id`` is the smallest id reachable by links, and
    one document of each component is ``kept``. Documents with equal sets collapse first.
    NULL and blank texts have no shingles and link with nothing. ``doc_id`` must be unique; a
    document without one joins those with the same set, and is ``kept`` with a NULL component if
    there are none. Further columns are ignored. Banding finds a pair at ``percent`` 85 with a
    probability above 1 - 1e-8, and one at 80 with 1 - 4e-6.
    """
    found, _ = write_scratch(document_sketches(docs), "sketches")
    full = found.filter("n_shingles > 0")
    sets = full.filter("doc_id IS NOT NULL").groupBy("set_low", "set_high").agg(F.min(F.struct("doc_id", "registers")).alias("first"))
    distinct, _ = write_scratch(sets.select("set_low", "set_high", "first.*"), "sketches")
    clusters = candidate_clusters(distinct)
    clusters = clusters.join(distinct.select(F.col("doc_id").alias("node"), "registers"), "node")
    joined = connected_components(cluster_links(docs, clusters, percent), "a", "b")
    owners = distinct.join(joined, F.col("doc_id") == F.col("node"), "left").select(
        "set_low", "set_high", F.coalesce("component", "doc_id").alias("component")
    )
    labelled = found.drop("registers").join(owners, ["set_low", "set_high"], "left")
    component = F.coalesce("component", "doc_id")
    return labelled.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents at a similarity of 0.85."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), 85)
