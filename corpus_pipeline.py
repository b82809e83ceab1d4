"""From raw documents to packed training sequences, in five stages.

Each stage gets what the stage before it kept, as a DataFrame with the columns of
``documents``, and its result is written before the next one reads it. The last stage returns
the places of all token pieces in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.compression import fit_quality, held_out, quality_score
from contrail.llm.decontamination import benchmark_leaks
from contrail.llm.minhash import near_duplicates
from contrail.llm.packing import pack_documents
from contrail.llm.ranks import global_positions
from contrail.llm.substrings import without_repeats
from contrail.session import write_scratch

MINIMUM_QUALITY = 0.7


def number_documents(docs: DataFrame) -> DataFrame:
    """Give documents without a ``doc_id`` one of their own, above all others; ``given_id`` stays as it was.

    Ids made here hold within a stage only, which joins on them and returns ``given_id``.
    """
    known = docs.withColumn("given_id", F.col("doc_id"))
    unknown = known.filter("doc_id IS NULL").withColumn("_row", F.monotonically_increasing_id())
    unknown, total = global_positions(unknown, ["_row"])
    if not total:
        return known
    last = docs.agg(F.max("doc_id")).first()[0]
    unknown = unknown.withColumn("doc_id", F.col("position") + F.lit(0 if last is None else last + 1).cast("long"))
    return known.filter("doc_id IS NOT NULL").unionByName(unknown.drop("_row", "position"))


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text is probably bad."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out("doc_id"))
    return docs.filter(quality_score("text", fit_quality(docs, labels)) >= MINIMUM_QUALITY)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    numbered = number_documents(docs)
    kept = numbered.join(near_duplicates(numbered).filter("kept").select("doc_id"), "doc_id", "left_semi")
    return kept.withColumn("doc_id", F.col("given_id")).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages of 20 words and more that occur earlier; other texts stay as they are."""
    numbered = number_documents(docs)
    changed = without_repeats(numbered).filter("n_removed > 0").select("doc_id", "kept_text")
    text = F.coalesce("kept_text", "text")
    columns = {"doc_id": F.col("given_id"), "text": text, "n_chars": F.when(F.col("kept_text").isNull(), F.col("n_chars")).otherwise(F.char_length("kept_text").cast("long"))}
    return numbered.join(changed, "doc_id", "left").select(*[columns[c].alias(c) if c in columns else c for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    numbered = number_documents(docs)
    leaks = benchmark_leaks(numbered, spark.read.parquet(f"{folder}/benchmark.parquet"))
    clean = numbered.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")
    return clean.withColumn("doc_id", F.col("given_id")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Fill training sequences with the documents that are left."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs, _ = write_scratch(stage(spark, docs, folder), f"pipeline/{name}")
    return docs
