"""Documents that contain benchmark items, found by BM25 retrieval and shingle overlap.

The test items form an inverted index with block-max scores. Every document is a query: upper
bounds of its score rule out most documents, then most blocks of items, and only what is left
is scored in full, as a whole and by passages. A document above an item's threshold is then
checked against the words of the item's question and answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.words import run_hashes, slices, word_hashes

K1, B = 1.2, 0.75
WIDTH = 5
OVERLAP = Fraction(4, 5)
PART_OVERLAP = 0.5
ITEMS_PER_BLOCK = 8
INDEX_BYTES = 8 << 20
CELLS_AT_ONCE = 1 << 20
LEAK_SCHEMA = "doc_id long, item_id long, score double, overlap double, question_overlap double, answer_overlap double"


@dataclass
class ItemIndex:
    """Postings of test items in the order of terms, with the largest score of each term and block."""

    ids: list[int | None]
    terms: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    impacts: np.ndarray
    term_max: np.ndarray
    block_starts: np.ndarray
    blocks: np.ndarray
    block_max: np.ndarray
    thresholds: np.ndarray
    block_thresholds: np.ndarray
    shingles: list[tuple[list[tuple[np.ndarray, int]], int]]
    longest: int


def build_index(ids: list[int], questions: list[str], answers: list[str]) -> ItemIndex | None:
    """Index items that have words; None if there are none.

    An item's threshold is the least score of a passage that holds the asked share of its
    shingles: its own score less its heaviest words, as many as may be missing. Question and
    answer have shingles of their own, as other words may stand between them. An item with only
    one of the two is split into two halves.
    """
    asked, asked_rows = word_hashes(pa.array(questions, pa.string()), lower=True)
    given, given_rows = word_hashes(pa.array(answers, pa.string()), lower=True)
    texts, kept, shingles = [], [], []
    for i, item in enumerate(ids):
        q, a = asked[asked_rows[i] : asked_rows[i + 1]], given[given_rows[i] : given_rows[i + 1]]
        if len(q) + len(a):
            texts.append(np.concatenate([q, a]))
            kept.append(item)
            runs = [(run_hashes(t, min(WIDTH, len(t))), min(WIDTH, len(t))) for t in (q, a) if len(t)]
            n = len(runs[0][0])
            shingles.append((runs, n if len(runs) > 1 else min(max(1, len(texts[-1]) // 2), n - 1)))
    if not texts:
        return None
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    terms, term = np.unique(np.concatenate(texts), return_inverse=True)
    pairs, tf = np.unique(term * len(texts) + owner, return_counts=True)
    term, item = pairs // len(texts), pairs % len(texts)
    df = np.bincount(term, minlength=len(terms))
    lengths = np.bincount(owner)
    idf = np.log(1 + (len(texts) - df + 0.5) / (df + 0.5))
    impacts = idf[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * lengths[item] / lengths.mean()))
    starts = np.searchsorted(term, np.arange(len(terms) + 1))
    block_keys, first = np.unique(term * len(texts) + item // ITEMS_PER_BLOCK, return_index=True)
    thresholds = np.zeros(len(texts))
    by_item = np.argsort(item, kind="stable")
    for i, own in enumerate(np.split(impacts[by_item], np.cumsum(np.bincount(item))[:-1])):
        missing = int(sum(len(hashes) for hashes, _ in shingles[i][0]) * (1 - OVERLAP))
        thresholds[i] = np.sort(own)[: max(1, len(own) - missing)].sum() * (1 - 1e-9)
    return ItemIndex(
        kept, terms, starts, item, impacts, np.maximum.reduceat(impacts, starts[:-1]),
        np.searchsorted(block_keys // len(texts), np.arange(len(terms) + 1)), block_keys % len(texts),
        np.maximum.reduceat(impacts, first), thresholds,
        np.minimum.reduceat(thresholds, np.arange(0, len(texts), ITEMS_PER_BLOCK)), shingles, int(lengths.max()),
    )


def _postings(starts: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the postings of all terms, and which entry of ``terms`` each belongs to."""
    counts = starts[terms + 1] - starts[terms]
    before = np.cumsum(counts) - counts
    entry = np.repeat(np.arange(len(terms)), counts)
    return np.arange(len(entry)) + (starts[terms] - before)[entry], entry


def search(index: ItemIndex, terms: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passage, item (by place in the index) and score wherever a passage reaches an item's threshold.

    ``terms`` holds the distinct terms of all passages end to end, ``starts`` where each begins.
    Passages are searched in runs whose postings and bounds fit a fixed number of cells, so memory
    depends neither on their number nor on that of the items.
    """
    cells = np.add.reduceat(np.diff(index.starts)[terms], starts) + len(index.block_thresholds)
    cuts = np.flatnonzero(np.diff(np.cumsum(cells) // CELLS_AT_ONCE)) + 1
    ends = np.append(starts, len(terms))
    found = []
    for first, last in zip(np.append(0, cuts), np.append(cuts, len(starts)), strict=True):
        passage, item, score = _search_run(index, terms[ends[first] : ends[last]], starts[first:last] - ends[first])
        found.append((passage + first, item, score))
    passages, items, scores = (np.concatenate(column) for column in zip(*found, strict=True))
    return passages, items, scores


def _search_run(index: ItemIndex, terms: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``search`` over passages that fit into memory at once."""
    possible = np.add.reduceat(index.term_max[terms], starts) >= index.thresholds.min()
    owner = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(terms))))
    terms, owner = terms[possible[owner]], owner[possible[owner]]
    n_blocks, n_items = len(index.block_thresholds), len(index.ids)
    at, entry = _postings(index.block_starts, terms)
    bounds = np.bincount(owner[entry] * n_blocks + index.blocks[at], index.block_max[at], len(starts) * n_blocks)
    live = bounds.reshape(-1, n_blocks) >= index.block_thresholds
    open_ = live.any(1)[owner]
    terms, owner = terms[open_], owner[open_]
    at, entry = _postings(index.starts, terms)
    scored = live[owner[entry], index.items[at] // ITEMS_PER_BLOCK]
    pairs, place = np.unique(owner[entry[scored]] * n_items + index.items[at[scored]], return_inverse=True)
    scores = np.bincount(place, index.impacts[at[scored]], len(pairs))
    hit = scores >= index.thresholds[pairs % n_items]
    return pairs[hit] // n_items, pairs[hit] % n_items, scores[hit]


def _search_sets(index: ItemIndex, owner: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, item and score wherever the distinct terms of one owner reach an item's threshold."""
    keys = np.sort(owner * len(index.terms) + term)
    keys = keys[np.append(True, keys[1:] != keys[:-1])]
    owner, term = keys // len(index.terms), keys % len(index.terms)
    starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
    query, item, score = search(index, term, starts)
    return owner[starts[query]], item, score


def _hits(index: ItemIndex, words: np.ndarray, rows: np.ndarray) -> dict[tuple[int, int], float]:
    """Score of each (row, item) that the row may contain: of its best passage, else of the whole row.

    The words of a whole row reach the threshold of every item in it, also of one that other
    text interrupts. Passages are twice as long as the longest item and overlap by half, so each
    stretch of a text as long as an item lies whole within a passage.
    """
    term = np.minimum(np.searchsorted(index.terms, words), len(index.terms) - 1)
    at = np.flatnonzero(index.terms[term] == words)
    if not len(at):
        return {}
    row = np.searchsorted(rows, at, "right") - 1
    found, item, score = _search_sets(index, row, term[at])
    if not len(found):
        return {}
    whole = dict(zip(zip(found.tolist(), item.tolist(), strict=True), score.tolist(), strict=True))
    open_ = np.isin(row, found)
    at, row = at[open_], row[open_]
    step = index.longest
    steps = np.diff(rows) // step + 2
    first = np.cumsum(steps) - steps
    passage = first[row] + (at - rows[row]) // step + 1
    passage, item, score = _search_sets(index, np.concatenate([passage, passage - 1]), np.tile(term[at], 2))
    best: dict[tuple[int, int], float] = {}
    for r, i, s in zip((np.searchsorted(first, passage, "right") - 1).tolist(), item.tolist(), score.tolist(), strict=True):
        best[r, i] = max(best.get((r, i), 0.0), s)
    return whole | best


def _leaks(index: ItemIndex, doc_ids: list[int], texts: pa.Array) -> list[tuple]:
    words, rows = word_hashes(texts, lower=True)
    found, last, seen = [], None, {}
    for (row, item), score in sorted(_hits(index, words, rows).items()):
        if row != last:
            last, seen = row, {}
        runs, split = index.shingles[item]
        there = []
        for shingles, width in runs:
            if width not in seen:
                seen[width] = np.sort(run_hashes(words[rows[row] : rows[row + 1]], width))
            there.append(np.searchsorted(seen[width], shingles, "right") > np.searchsorted(seen[width], shingles))
        there = np.concatenate(there)
        parts = there[:split].mean() if split else there.mean(), there[split:].mean()
        if np.count_nonzero(there) >= OVERLAP * len(there) and min(parts) >= PART_OVERLAP:
            found.append((doc_ids[row], index.ids[item], score, float(there.mean()), float(parts[0]), float(parts[1])))
    return found


def benchmark_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it contains.

    ``items`` holds ``item_id, text`` and may hold ``answer``, with ``text`` the question. A
    document contains an item if it has at least 0.8 of the item's five-word shingles, and at least
    half of those of the question and of the answer, wherever the two stand. Words are compared in
    ASCII lower case. Items are indexed in blocks of at most 8 MB of text, each of which makes one
    pass over the documents; an item above that size forms a block of its own. NULL texts contain
    nothing, and items without words are never found. Questions and answers shorter than five words
    must occur whole.
    """
    answer = F.coalesce("answer", F.lit("")) if "answer" in items.columns else F.lit("")
    known = items.select("item_id", F.coalesce("text", F.lit("")).alias("question"), answer.alias("answer")).distinct()
    size = known.agg(F.sum(F.octet_length("question") + F.octet_length("answer"))).first()[0] or 0
    blocks = size // INDEX_BYTES + 1
    found = []
    for b in range(blocks):
        part = known.filter(F.expr(f"pmod(xxhash64(item_id), {blocks}) = {b}")).orderBy("item_id").collect()
        index = build_index(*map(list, zip(*part, strict=True))) if part else None
        if index is not None:
            found.append(docs.select("doc_id", "text").mapInArrow(_searcher(index), LEAK_SCHEMA))
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], LEAK_SCHEMA)


def _searcher(index: ItemIndex):
    names = ["doc_id", "item_id", "score", "overlap", "question_overlap", "answer_overlap"]
    kinds = [pa.int64(), pa.int64(), *[pa.float64()] * 4]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b)):
            rows = _leaks(index, batch.column("doc_id").to_pylist(), batch.column("text"))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return run


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return benchmark_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
