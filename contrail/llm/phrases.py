"""Phrases whose words stand together more often than chance would have it, per language.

Phrases are counted in four passes: words, pairs of frequent words, runs of three words made of
frequent pairs, and then all phrases of up to five words whose parts are frequent. No phrase is
more frequent than its parts, so this leaves out nothing that could reach the threshold. What is
frequent reaches the next pass as a bitmap of fixed size, in which others may share a bit; that
costs time but changes no count. Counting needs only a key per phrase. Which words a key stands for
is read once, from texts of one group where the phrase is known to occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.phrase_trie import PhraseTrie
from contrail.llm.words import mix, run_hashes, span_hashes, text_bytes
from contrail.session import write_scratch

LONGEST = 5
COUNTED = 3
FILTER_BITS = 1 << 27
PART_BYTES = 2 << 20
TEXT_GROUPS = 32749

_CUTS = np.zeros(256, bool)
_CUTS[[*b".,;:!?\n\x0b\x0c\r"]] = True
_GAPS = _CUTS.copy()
_GAPS[[0x20, 0x09]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Spelled:
    """Consecutive words of a part of the texts.

    Words of one piece share a number in ``pieces``; texts are grouped by their length.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    langs: np.ndarray
    pieces: np.ndarray
    groups: np.ndarray
    ids: np.ndarray

    def runs(self, length: int) -> np.ndarray:
        """Which words begin a phrase of ``length`` words within their piece."""
        n = len(self.ids) - length + 1
        return self.pieces[:n] == self.pieces[length - 1 :] if n > 0 else np.zeros(0, bool)

    def keys(self, length: int) -> np.ndarray:
        """What tells the phrases of ``length`` words apart, by their first word; a word's key is its id."""
        return self.ids if length == 1 else run_hashes(self.ids, length) ^ np.uint64(length)


def spelled(batch: pa.RecordBatch, size: int) -> Iterator[Spelled]:
    """The words of all texts, in parts of about ``size`` bytes that end where a piece does.

    A word's id depends on its language too, so phrases of different languages never meet.
    """
    data, offsets = text_bytes(batch.column("text"))
    names, bounds = text_bytes(batch.column("lang"))
    langs = mix(span_hashes(names, bounds[:-1], bounds[1:]))
    lengths = np.diff(offsets).astype(np.uint64)
    stops = np.union1d(np.flatnonzero(_CUTS[data]) + 1, offsets)
    at = 0
    while at < len(data):
        last = int(np.searchsorted(stops, at + size, "right")) - 1
        end = int(stops[last] if stops[last] > at else stops[last + 1])
        part = data[at:end]
        word = ~_GAPS[part]
        first, final = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        final[:-1] &= ~word[1:]
        edges = offsets[(offsets > at) & (offsets < end)] - at
        first[edges], final[edges - 1] = word[edges], word[edges - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(final) + 1
        rows = np.searchsorted(offsets, starts + at, "right") - 1
        ids = mix(span_hashes(part, starts, ends, lower=True) ^ langs[rows])
        yield Spelled(part, starts, ends, rows, langs[rows], np.cumsum(_CUTS[part])[starts] + rows, lengths[rows] % TEXT_GROUPS, ids)
        at = end


def _marked(keys: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Which keys have their bit set."""
    bit = keys % np.uint64(FILTER_BITS)
    return bitmap[bit // np.uint64(8)] >> (bit % np.uint64(8)).astype(np.uint8) & 1 == 1


def _bitmap(keys: DataFrame, column: str = "phrase") -> bytes:
    """A bit for every key, in ``FILTER_BITS`` bits however many keys there are."""
    bit = F.col(column).bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(bit).alias("b")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    out = bytearray(FILTER_BITS // 8)
    for b, bits in parts.toLocalIterator():
        out[(b - 1) * len(bits) : b * len(bits)] = bits
    return bytes(out)


def likely_starts(part: Spelled, bitmap: np.ndarray, known: int, longest: int) -> list[np.ndarray]:
    """For each length up to ``longest``, which words begin a phrase that may be frequent.

    All its parts of up to ``known`` words have their bit in ``bitmap``.
    """
    found, ok = [], np.ones(len(part.ids), bool)
    for length in range(1, longest + 1):
        if length > 1:
            ok = ok[:-1] & ok[1:]
        if length == 2:
            ok &= part.runs(2)
        if length <= known:
            ok[ok] = _marked(part.keys(length)[ok], bitmap)
        found.append(ok)
    return found


def _place(keys: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """A key for a phrase in the texts of a group."""
    return keys + groups * np.uint64(0x9E3779B1)


def _partition(path: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where a phrase's counts are merged: by its place in the trie, split further for common prefixes."""
    return path * np.int32(16) + (keys % np.uint64(16)).astype(np.int32)


def key_counts(texts: DataFrame, length: int, frequent: bytes = b"") -> DataFrame:
    """How often each phrase of ``length`` words occurs: ``phrase`` (its key), ``n``, ``text_group`` (one that has it).

    Only phrases whose shorter parts all have their bit in ``frequent`` are counted. For single
    words the result also has the number of words of each language, by the language's id.
    """

    def rows(run: tuple) -> pa.RecordBatch:
        path, keys, counts, groups = run
        columns = [pa.array(_partition(path, keys)), pa.array(keys.view(np.int64)), pa.array(counts), pa.array(groups[:, 0].astype(np.int16))]
        return pa.RecordBatch.from_arrays(columns, ["prefix", "phrase", "n", "text_group"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, bitmap = PhraseTrie(1), np.frombuffer(frequent, np.uint8)
        for part in (p for b in batches for p in spelled(b, PART_BYTES)):
            at = np.flatnonzero(likely_starts(part, bitmap, length - 1, length)[-1])
            if len(at):
                second = part.ids[at + 1] if length > 1 else part.ids[at] >> np.uint64(32)
                trie.add(part.keys(length)[at], part.ids[at], second, part.groups[at, None])
            if length == 1:
                trie.add(part.langs, part.langs, part.langs, part.groups[:, None])
            yield from map(rows, trie.spill())
        yield from map(rows, trie.spill(everything=True))

    runs = texts.mapInArrow(count, "prefix int, phrase long, n long, text_group short").repartition("prefix")
    return runs.groupBy("prefix", "phrase").agg(F.sum("n").alias("n"), F.min("text_group").alias("text_group")).drop("prefix")


def phrase_counts(texts: DataFrame, frequent: bytes, places: bytes) -> tuple[DataFrame, DataFrame]:
    """Phrases of 2 to 5 words that may be frequent by their parts in ``frequent``, and their words.

    Returns ``(phrase, words, n)``, with a phrase's key and its word ids as an array, and
    ``(id, lang_id, lang, word)``. Phrases of up to three words have been counted before; they are
    read where ``places`` has a bit for them and the text's group.
    """
    schema = "prefix int, phrase long, words array<long>, n long, lang string, word string"
    names = ["prefix", "phrase", "words", "n", "lang", "word"]

    def rows(run: tuple) -> pa.RecordBatch:
        path, keys, counts, words = run
        prefix = _partition(path, keys)
        used = words != 0
        lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(used.sum(1))).astype(np.int32), pa.array(words[used].view(np.int64)))
        none = pa.nulls(len(prefix), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(prefix), pa.array(keys.view(np.int64)), lists, pa.array(counts), none, none], names)

    def spellings(part: Spelled, at: np.ndarray, langs: pa.Array) -> pa.RecordBatch:
        both = np.column_stack([part.ids[at], part.langs[at]]).ravel()
        lists = pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * 2, pa.array(both.view(np.int64)))
        raw = [_LOWER[part.data[a:b]].tobytes().decode() for a, b in zip(part.starts[at], part.ends[at], strict=True)]
        zeros = np.zeros(len(at), np.int64)
        columns = [pa.array(zeros.astype(np.int32)), pa.array(zeros), lists, pa.array(zeros), langs.take(pa.array(part.rows[at])).cast(pa.string()), pa.array(raw, pa.string())]
        return pa.RecordBatch.from_arrays(columns, names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, known = PhraseTrie(LONGEST), np.zeros(0, np.uint64)
        bitmap, place = np.frombuffer(frequent, np.uint8), np.frombuffer(places, np.uint8)
        for batch in batches:
            for part in spelled(batch, PART_BYTES):
                starts = likely_starts(part, bitmap, COUNTED, LONGEST)
                used = np.zeros(len(part.ids), bool)
                for length in range(2, COUNTED + 1):
                    here = starts[length - 1]
                    here[here] = _marked(_place(part.keys(length), part.groups[: len(here)])[here], place)
                    for k in range(length):
                        used[k : k + len(here)] |= here
                ids, where = np.unique(part.ids[used], return_index=True)
                fresh = ~np.isin(ids, known, assume_unique=True)
                if fresh.any():
                    known = np.union1d(known, ids[fresh])
                    yield spellings(part, np.flatnonzero(used)[where[fresh]], batch.column("lang"))
                for length in range(2, LONGEST + 1):
                    at = np.flatnonzero(starts[length - 1])
                    if len(at):
                        words = np.zeros((len(at), LONGEST), np.uint64)
                        for k in range(length):
                            words[:, k] = part.ids[at + k]
                        trie.add(part.keys(length)[at], words[:, 0], words[:, 1], words)
                yield from map(rows, trie.spill())
        yield from map(rows, trie.spill(everything=True))

    found, _ = write_scratch(texts.mapInArrow(count, schema), "phrases")
    merged = found.filter("word IS NULL").repartition("prefix").groupBy("prefix", "phrase", "words").agg(F.sum("n").alias("n"))
    words = found.filter("word IS NOT NULL").select(F.col("words")[0].alias("id"), F.col("words")[1].alias("lang_id"), "lang", "word").distinct()
    return merged.drop("prefix"), words


def collocations(docs: DataFrame, at_least: int = 100, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of 2 to 5 words by how much they exceed chance.

    Texts have A-Z lowered and are split at ``. , ; : ! ?`` and line ends into pieces, and those
    at spaces and tabs into words. A phrase that occurs at least ``at_least`` times is cut into
    two parts where that gives the least score ``floor(1000 * a * n / (l * r))``: ``a``, ``l`` and
    ``r`` count the phrase and its parts, ``n`` the language's words. Phrases that always stand
    inside the same longer phrase are left out. NULL texts are empty, NULL languages ``und``.
    Columns: ``lang, rank, phrase, a, l, r, n, score``. Other columns of ``docs`` are ignored.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words, _ = write_scratch(key_counts(texts, 1).filter(F.col("n") >= at_least), "phrases")
    frequent, counted = _bitmap(words), []
    for length in range(2, COUNTED + 1):
        found, _ = write_scratch(key_counts(texts, length, frequent).filter(F.col("n") >= at_least), "phrases")
        frequent = (np.frombuffer(frequent, np.uint8) | np.frombuffer(_bitmap(found), np.uint8)).tobytes()
        counted.append(found)
    counted = reduce(DataFrame.unionByName, counted)
    places = counted.select((F.col("phrase").bitwiseAND(F.lit(FILTER_BITS - 1)) + F.col("text_group") * F.lit(0x9E3779B1)).alias("place"))
    phrases, spelling = phrase_counts(texts, frequent, _bitmap(places, "place"))
    phrases = phrases.join(counted.select("phrase", F.col("n").alias("before")), "phrase", "left").withColumn("n", F.coalesce("before", "n"))
    phrases, _ = write_scratch(phrases.filter(F.col("n") >= at_least).select("words", "n"), "phrases")

    size = F.size("words")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.select("words", F.col("n").alias("a"), "k", F.slice("words", F.lit(1), F.col("k")).alias("first"), F.slice("words", F.col("k") + 1, size).alias("rest"))
    parts = phrases.unionByName(words.select(F.array("phrase").alias("words"), "n"))
    cuts = cuts.join(parts.select(F.col("words").alias("first"), F.col("n").alias("l")), "first")
    cuts, _ = write_scratch(cuts.join(parts.select(F.col("words").alias("rest"), F.col("n").alias("r")), "rest"), "phrases")

    ends = cuts.filter((F.size("rest") == 1) & (F.col("l") == F.col("a"))).select(F.col("first").alias("words"))
    within = ends.unionByName(cuts.filter((F.size("first") == 1) & (F.col("r") == F.col("a"))).select(F.col("rest").alias("words")))
    starts = spelling.join(words.select(F.col("phrase").alias("lang_id"), "n"), "lang_id").select(F.col("id").alias("start"), "lang", "n")
    scored = cuts.join(within, "words", "left_anti").withColumn("start", F.col("words")[0]).join(starts, "start")
    score = F.expr("(1000 * CAST(a AS DECIMAL(19,0)) * CAST(n AS DECIMAL(19,0))) DIV (CAST(l AS DECIMAL(19,0)) * CAST(r AS DECIMAL(19,0)))")
    least = scored.groupBy("lang", "words", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    least = least.select("lang", "words", "a", "n", "cut.score", "cut.l", "cut.r")

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    likely = least.withColumn("rank", F.rank().over(best)).filter(F.col("rank") <= top).drop("rank")
    spelt = likely.select("*", F.posexplode("words").alias("_at", "id")).join(spelling.select("id", "word"), "id")
    named = spelt.groupBy("lang", "words", "a", "l", "r", "n", "score").agg(F.sort_array(F.collect_list(F.struct("_at", "word"))).alias("spelt"))
    named = named.withColumn("phrase", F.array_join("spelt.word", " "))
    ranked = named.withColumn("rank", F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long"))
    return ranked.filter(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of every language of the documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
