"""The language of texts, by multinomial naive Bayes over hashed character n-grams.

A text is read in lower case as words of letters with a space on either side; its n-grams of one
to four characters fall into a fixed number of buckets. Every task adds up the buckets of its
labelled texts, so the model counts all of them however many there are, and the matrix of
log-probabilities that each task gets to score texts has a bounded size.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.compression import held_out

ORDERS = (1, 2, 3, 4)
BUCKETS = 1 << 16
MATRIX_BYTES = 64 << 20
STRETCH = 1 << 19
UNKNOWN = "und"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities by language and bucket, and each language's log share of the texts."""

    languages: list[str]
    matrix: np.ndarray
    prior: np.ndarray


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """For every code point: 2 for a letter, 1 for a mark that belongs to one, else 0."""
    return np.array([{"L": 2, "M": 1}.get(unicodedata.category(chr(c))[0], 0) for c in range(0x110000)], np.uint8)


def _stretches(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Texts by row, a few at a time; longer ones in stretches of ``STRETCH`` characters."""
    rows, held, size = [], [], 0
    for row, text in enumerate(texts):
        for at in range(0, len(text or ""), STRETCH):
            rows.append(row)
            held.append(text[at : at + STRETCH].lower())
            size += len(held[-1])
            if size >= STRETCH:
                yield rows, held
                rows, held, size = [], [], 0
    if rows:
        yield rows, held


def ngram_buckets(texts: list[str | None], buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of n-grams: the row of each, in ascending order, and its bucket.

    Texts without a letter have none.
    """
    for rows, held in _stretches(texts):
        codes = np.frombuffer("".join(f" {t} " for t in held).encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds = _kinds()[codes]
        lengths = np.array([len(t) + 2 for t in held])
        begins = np.cumsum(lengths) - lengths
        lettered = np.maximum.reduceat(kinds, begins) == 2
        keep = kinds > 0
        keep[1:] |= kinds[:-1] > 0
        keep[begins] = True
        keep &= np.repeat(lettered, lengths)
        letters = np.where(kinds > 0, codes, 32)[keep].astype(np.uint64)
        owner = np.repeat(np.array(rows), lengths)[keep]
        stretch = np.repeat(np.arange(len(held)), lengths)[keep]
        key = np.zeros(len(letters), np.uint64)
        for order in ORDERS:
            n = len(letters) - order + 1
            if n <= 0:
                break
            key = key[:n] * np.uint64(0x110000) + letters[order - 1 :]
            whole = stretch[:n] == stretch[order - 1 :]
            bucket = ((key + np.uint64(order)) * _FACTOR) >> np.uint64(40)
            yield owner[:n][whole], (bucket[whole] % np.uint64(buckets)).astype(np.int64)


def fit_languages(labelled: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Learn from all rows of ``labelled`` that have a ``text`` and a ``lang``.

    The driver gets one count per language and bucket. With more than 256 languages there are
    fewer buckets, so that the matrix stays within ``MATRIX_BYTES``.
    """
    labelled = labelled.select("lang", "text").filter("lang IS NOT NULL AND text IS NOT NULL")
    known = labelled.select("lang").distinct().count()
    buckets = min(BUCKETS, 1 << int(np.log2(MATRIX_BYTES / 4 / max(1, known))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            names = sorted(set(langs))
            code = np.array([names.index(x) for x in langs])
            table = np.zeros((len(names), buckets + 1), np.int64)
            table[:, buckets] = np.bincount(code, minlength=len(names))
            for rows, found in ngram_buckets(batch.column("text").to_pylist(), buckets):
                table += np.bincount(code[rows] * (buckets + 1) + found, minlength=table.size).reshape(table.shape)
            for name, row in zip(names, table, strict=True):
                counts[name] = counts.get(name, 0) + row
        for name, row in counts.items():
            used = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used)), pa.array(used.astype(np.int32)), pa.array(row[used])], ["lang", "bucket", "n"])

    totals = labelled.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(totals.lang.unique())
    table = np.zeros((len(languages), buckets + 1))
    table[totals.lang.map({x: i for i, x in enumerate(languages)}).to_numpy(int), totals.bucket.to_numpy(int)] = totals.n
    smooth = table[:, :buckets] + smoothing
    prior = np.log(table[:, buckets] / table[:, buckets].sum())
    return LanguageModel(languages, np.log(smooth / smooth.sum(1, keepdims=True)).astype(np.float32), prior)


def predict_language(text: Column | str, model: LanguageModel) -> Column:
    """A struct of ``lang_pred`` and ``score``, the probability of that language.

    All n-gram orders tell of the same letters, so their evidence is averaged. Texts that are
    NULL or have no letter, and all texts where no language was learned, give ``und`` with
    score 0. Ties go to the first language by name.
    """
    matrix = SparkSession.active().sparkContext.broadcast(model.matrix)
    languages, prior = model.languages, model.prior

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        table = matrix.value
        total = np.zeros((len(texts), len(languages)))
        seen = np.zeros(len(texts), bool)
        for rows, found in ngram_buckets(texts.tolist(), table.shape[1]) if languages else ():
            if len(rows):
                heads = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
                seen[rows[heads]] = True
                for i in range(len(languages)):
                    total[rows[heads], i] += np.add.reduceat(table[i][found], heads, dtype=np.float64)
        if not languages:
            return pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0}, index=texts.index)
        total = total / len(ORDERS) + prior
        best = total.argmax(1)
        share = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
        return pd.DataFrame({"lang_pred": np.where(seen, np.array(languages, object)[best], UNKNOWN), "score": np.where(seen, share, 0.0)})

    return predict(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that aren't held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_languages(docs.filter(~held_out("doc_id")))
    found = docs.select("doc_id", held_out("doc_id").alias("held_out"), predict_language("text", model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
