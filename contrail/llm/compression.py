"""Text quality from compression against dictionaries of good and bad text.

A text that shares its phrases with good documents compresses better beside a dictionary made
of them than beside one made of bad documents. The difference in compressed size per byte of
text becomes a probability through a logistic curve fitted to labelled documents that the
dictionaries have not seen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEVEL = 5
DICTIONARY_BYTES = 448 << 10
BLOCK_BYTES = 2000
PRIOR_BYTES = 100
SAMPLE_ROWS = 4000
SAMPLE_TEXT_BYTES = 16 << 10


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries, the usual difference per byte of good text, and the logistic curve."""

    good: bytes
    bad: bytes
    usual: float
    intercept: float
    slope: float


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=content, write_content_size=False, write_dict_id=False)


def size_differences(texts: list[bytes], good: bytes, bad: bytes) -> np.ndarray:
    """Bytes that each whole text saves with the good dictionary over the bad one.

    Long texts are compressed block by block, so that their own earlier blocks don't take the
    dictionaries' place.
    """
    pair = _compressor(bad), _compressor(good)
    out = np.zeros(len(texts))
    for i, text in enumerate(texts):
        for at in range(0, len(text), BLOCK_BYTES):
            block = text[at : at + BLOCK_BYTES]
            out[i] += len(pair[0].compress(block)) - len(pair[1].compress(block))
    return out


def _normalised(differences: np.ndarray, lengths: np.ndarray, usual: float) -> np.ndarray:
    """Difference per byte; short texts lean towards the usual value of good text."""
    return (differences + usual * PRIOR_BYTES) / (lengths + PRIOR_BYTES)


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a lightly regularised logistic curve.

    Steps use an upper bound of the curvature, so they also settle where the classes don't overlap.
    """
    centre, scale = x.mean(), x.std() or 1.0
    a = np.stack([np.ones_like(x), (x - centre) / scale], 1)
    w = np.zeros(2)
    step = np.linalg.inv((a * weight[:, None]).T @ a / 4 + np.eye(2))
    for _ in range(2000):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        w -= step @ ((a * (weight * (p - y))[:, None]).sum(0) + w)
    return float(w[0] - w[1] * centre / scale), float(w[1] / scale)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    rows: int = SAMPLE_ROWS,
    text_bytes: int = SAMPLE_TEXT_BYTES,
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> QualityModel:
    """Fit the model to labelled documents.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad, else ignored). The fit reads at
    most ``rows`` documents of each class, chosen by a hash of their id among those of up to
    ``text_bytes`` (16 KiB); half of them are for the dictionaries and half for the curve. A
    dictionary takes texts until it has ``dictionary_bytes`` (448 KiB). These are bounds on the
    sample that is learned from; scoring reads every text whole. Without documents of both
    classes every text gets the share of good labels as its score (one half without labels).
    """
    labels = labels.select("doc_id", "quality").filter(F.col("quality").isin(0, 1)).distinct()
    share = dict(labels.groupBy("quality").count().collect())
    pick = lambda q: labels.filter(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    chosen = F.broadcast(pick(0).unionByName(pick(1)))
    texts = docs.select("doc_id", "text").filter(F.octet_length("text").between(1, text_bytes))
    sample = texts.join(chosen, "doc_id").select("doc_id", "quality", "text").toPandas()
    sample = sample.sort_values("doc_id", key=lambda s: pd.util.hash_array(s.to_numpy()))
    by_class = {q: [t.encode() for t in sample.text[sample.quality == q]] for q in (0, 1)}
    if min(map(len, by_class.values())) < 2:
        good = (share.get(1, 0) + 1) / (sum(share.values()) + 2)
        return QualityModel(b"", b"", 0.0, float(np.log(good / (1 - good))), 0.0)
    halves = {q: (t[: len(t) // 2], t[len(t) // 2 :]) for q, t in by_class.items()}
    bad, good = (b"".join(halves[q][0])[:dictionary_bytes] for q in (0, 1))
    rest = halves[0][1] + halves[1][1]
    y = np.repeat([0.0, 1.0], [len(halves[0][1]), len(halves[1][1])])
    weight = np.where(y == 1, share[1] / y.sum(), share[0] / (1 - y).sum()) * len(y) / sum(share.values())
    lengths = np.array([len(t) for t in rest], float)
    differences = size_differences(rest, good, bad)
    usual = float(differences[y == 1].sum() / lengths[y == 1].sum())
    return QualityModel(good, bad, usual, *_logistic(_normalised(differences, lengths, usual), y, weight))


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Probability that a text is good. NULL counts as empty, which scores like usual good text."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        raw = [t.encode() if t else b"" for t in texts]
        lengths = np.array([len(t) for t in raw], float)
        if model.slope:
            x = _normalised(size_differences(raw, model.good, model.bad), lengths, model.usual)
        else:
            x = np.zeros(len(raw))
        return pd.Series(1 / (1 + np.exp(-np.clip(model.intercept + model.slope * x, -30, 30))))

    return score(text)


def held_out(doc_id: Column | str) -> Column:
    """Whether a document's labels are kept for measuring: a quarter of all ids."""
    return F.crc32(F.encode(F.col(doc_id).cast("string"), "UTF-8")) % 4 == 2


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from labels that aren't held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out("doc_id"))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), quality_score("text", fit_quality(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
