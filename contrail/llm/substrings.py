"""Removal of word passages that occur earlier in the corpus.

A window is a run of 20 words. Each window is represented by an anchor, the smallest hash
among its five-word runs, so equal windows share their anchor and neighbouring windows mostly
do too. The words of all windows of one anchor form a passage.

1. Passages are grouped by hashes. A repeated passage is repeated in all of its windows, and
   an anchor seen with one passage only has nothing else to match.
2. Where an anchor has several passages, these go to the shard of the anchor. Each shard
   builds a compressed FM-index over them, and backward search finds the first occurrence of
   every window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.batches import groups
from contrail.llm.fm_index import FMIndex
from contrail.llm.words import BASE, mix, run_hashes, slices, word_hashes
from contrail.session import write_scratch

WINDOW = 20
ANCHOR_WORDS = 5
INDEX_WORDS = 400_000
HOT_PASSAGES = 5_000
BROADCAST_ROWS = 100_000

ANCHOR_SCHEMA = "anchor long, passage long, doc_id long, place int"
DRAFT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string, text string, removed binary, "
    "open array<struct<anchor: long, start: int, windows: int, words: binary>>"
)


def anchors(words: np.ndarray, rows: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, anchor hash, first window and number of windows of each passage, in text order."""
    none = np.zeros(0, np.int64)
    if len(words) < window:
        return none, none.view(np.uint64), none, none
    runs = run_hashes(words, ANCHOR_WORDS)
    span, reach = window - ANCHOR_WORDS + 1, 1
    place = np.arange(len(runs))
    while reach < span:
        step = min(reach, span - reach)
        left, right = place[:-step], place[step:]
        place = np.where(runs[left] <= runs[right], left, right)
        reach += step
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    starts = np.flatnonzero(row[: len(place)] == row[window - 1 :][: len(place)])
    if not len(starts):
        return none, none.view(np.uint64), none, none
    place, row = place[starts], row[starts]
    fresh = np.flatnonzero(np.append(True, (np.diff(place) != 0) | (np.diff(row) != 0)))
    return row[fresh], runs[place[fresh]], starts[fresh], np.diff(np.append(fresh, len(starts)))


def _passage_hashes(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A hash of each stretch of words, the same wherever it stands."""
    out = np.zeros(len(starts), np.uint64)
    for k in range(int(lengths.max(initial=0))):
        live = lengths > k
        out[live] = out[live] * BASE + words[starts[live] + k]
    return mix(out ^ lengths.astype(np.uint64))


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The passages of all texts; one that repeats within a slice of texts is sent once, where it is first."""
    for batch in (s for b in batches for s in slices(b)):
        words, rows = word_hashes(batch.column("text"))
        row, anchor, start, count = anchors(words, rows)
        place = np.arange(len(row)) - np.searchsorted(row, row)
        passage = _passage_hashes(words, start, count + WINDOW - 1)
        doc_id = batch.column("doc_id").to_numpy(zero_copy_only=False)[row]
        order = np.lexsort((place, doc_id))
        first = np.sort(order[np.unique(passage[order], return_index=True)[1]])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(anchor[first].view(np.int64)),
                pa.array(passage[first].view(np.int64)),
                pa.array(doc_id[first], pa.int64()),
                pa.array(place[first].astype(np.int32)),
            ],
            ["anchor", "passage", "doc_id", "place"],
        )


def _cover(starts: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` words lie in a window beginning at one of the starts."""
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + WINDOW, -1)
    return np.cumsum(change[:-1]) > 0


def _result(text: str | None, removed: np.ndarray) -> tuple[int, int, str, str | None]:
    """Words, removed words, digest of the kept words, and their text if any was removed."""
    words = (text or "").encode().split()
    gone = int(removed.sum())
    kept = b" ".join(words if not gone else [w for w, r in zip(words, removed.tolist(), strict=True) if not r])
    return len(words), gone, hashlib.sha256(kept).hexdigest(), kept.decode() if gone else None


def _windows(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All windows of passages given by first window and count."""
    before = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) + np.repeat(starts - before, counts)


def _drafts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finish documents whose passages are all decided; note the open passages of the others.

    ``first`` lists the places of passages that occur here first, negative (``~place``) where
    their anchor has other passages too. All other passages occur earlier.
    """
    schema = pa.schema(
        [
            ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string()),
            ("kept_text", pa.string()), ("text", pa.string()), ("removed", pa.binary()),
            ("open", pa.list_(pa.struct([("anchor", pa.int64()), ("start", pa.int32()), ("windows", pa.int32()), ("words", pa.binary())]))),
        ]
    )
    for batch in (s for b in batches for s in slices(b)):
        words, rows = word_hashes(batch.column("text"))
        row, anchor, start, count = anchors(words, rows)
        bounds = np.searchsorted(row, np.arange(batch.num_rows + 1))
        out = []
        for i, (doc_id, text, first) in enumerate(zip(*[batch.column(c).to_pylist() for c in ("doc_id", "text", "first")], strict=True)):
            mine = slice(bounds[i], bounds[i + 1])
            starts, counts = start[mine] - rows[i], count[mine]
            known = np.array(first or [], np.int64)
            again = np.full(len(starts), doc_id is not None)
            again[np.where(known < 0, ~known, known)] = False
            removed = _cover(_windows(starts[again], counts[again]), int(rows[i + 1] - rows[i]))
            contested = np.sort(~known[known < 0])
            if not len(contested):
                out.append((doc_id, *_result(text, removed), None, None, []))
                continue
            passages = [
                {"anchor": int(a), "start": int(s), "windows": int(c), "words": words[rows[i] + s : rows[i] + s + c + WINDOW - 1].tobytes()}
                for a, s, c in zip(anchor[mine].view(np.int64)[contested], starts[contested], counts[contested], strict=True)
            ]
            out.append((doc_id, None, None, None, None, text, removed.tobytes(), passages))
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), schema, strict=True)], schema=schema)


def first_windows(doc_ids: np.ndarray, starts: np.ndarray, passages: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Document and start of every window that occurs first in its place among the passages.

    Passages that share no window hash with another are first throughout; the others are indexed.
    """
    order = np.lexsort((starts, doc_ids))
    words = np.frombuffer(b"".join(passages[i] for i in order), np.uint64)
    sizes = np.array([len(passages[i]) // 8 for i in order])
    begins, counts = np.cumsum(sizes) - sizes, sizes - WINDOW + 1
    hashes = run_hashes(words, WINDOW)[_windows(begins, counts)]
    _, back, often = np.unique(hashes, return_inverse=True, return_counts=True)
    shared = np.add.reduceat(often[back] > 1, np.cumsum(counts) - counts) > 0
    alone, order = order[~shared], order[shared]
    lone = np.repeat(doc_ids[alone], counts[~shared]), _windows(starts[alone], counts[~shared])
    if not len(order):
        return lone
    words, sizes, counts = words[np.repeat(shared, sizes)], sizes[shared], counts[shared]
    begins = np.cumsum(sizes) - sizes
    index = FMIndex(words, begins)
    passage = np.repeat(np.arange(len(order)), counts)
    at = _windows(begins + np.arange(len(order)), counts)
    low, high = index.search(at + WINDOW, WINDOW)
    single = high - low == 1
    first = single.copy()
    many = np.flatnonzero(~single)
    if len(many):
        ranges, back = np.unique(low[many], return_inverse=True)
        tops = np.zeros(len(ranges), np.int64)
        tops[back] = high[many]
        edges = np.stack([ranges, tops], 1).ravel()
        least = np.minimum.reduceat(np.append(index.order, len(index.text)), edges)[::2]
        first[many] = at[many] == least[back]
    own = order[passage[first]]
    found = doc_ids[own], starts[own] + (at - begins[passage] - passage)[first]
    return np.append(lone[0], found[0]), np.append(lone[1], found[1])


def _search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index the passages of a shard, as many whole anchors at a time as the index may hold."""

    def flush(held: list[pa.Table]) -> pa.RecordBatch:
        table = pa.concat_tables(held)
        found = first_windows(table["doc_id"].to_numpy(), table["start"].to_numpy().astype(np.int64), table["words"].to_pylist())
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], ["doc_id", "start"])

    held, size = [], 0
    for group in groups(batches, ["anchor"]):
        held.append(group)
        size += group["words"].nbytes // 8
        if size >= INDEX_WORDS:
            yield flush(held)
            held, size = [], 0
    if held:
        yield flush(held)


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the windows of open passages that aren't the first of their kind."""
    names = ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            removed = np.frombuffer(row["removed"], bool)
            open_windows = _windows(np.array(row["begin"], np.int64), np.array(row["windows"], np.int64))
            again = np.setdiff1d(open_windows, np.array(row["starts"] or [], np.int64))
            out.append((row["doc_id"], *_result(row["text"], removed | _cover(again, len(removed)))))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256, kept_text`` of every document.

    Removes each word covered by a window of 20 consecutive words whose sequence also starts
    earlier, in a document with a smaller id or further up in the same one. Windows are judged
    on the input. Words are runs of anything but ASCII white space, compared as they are (by
    64-bit hashes); the kept ones are joined by single spaces. ``kept_text`` is NULL for a document
    that loses nothing. NULL texts have no words.
    ``doc_id`` must be unique. Documents without one have no place in the order: they stay whole
    and are compared with nothing. Further columns are ignored.

    An anchor with more than 5000 different passages would make an index of unbounded size;
    the windows of such anchors are grouped one by one instead, with the same result.
    """
    texts = docs.select("doc_id", "text")
    # Dealt out by anchor once, which serves both the grouping and the window.
    seen = texts.filter("doc_id IS NOT NULL").mapInArrow(_anchor_rows, ANCHOR_SCHEMA).repartition("anchor")
    seen = seen.groupBy("anchor", "passage").agg(F.min(F.struct("doc_id", "place")).alias("first"))
    w = Window.partitionBy("anchor").orderBy("passage")
    alone = F.lag("passage").over(w).isNull() & F.lead("passage").over(w).isNull()
    place = F.when(alone, F.col("first.place")).otherwise(F.bitwise_not("first.place"))
    firsts = seen.select(F.col("first.doc_id").alias("doc_id"), place.alias("place")).groupBy("doc_id").agg(F.collect_list("place").alias("first"))
    drafts, _ = write_scratch(texts.join(firsts, "doc_id", "left").mapInArrow(_drafts, DRAFT_SCHEMA), "drafts")

    passages = drafts.select("doc_id", F.explode("open").alias("p")).select("doc_id", "p.*")
    hot, _ = write_scratch(passages.groupBy("anchor").count().filter(F.col("count") > HOT_PASSAGES).select("anchor"), "drafts")
    hot = F.broadcast(hot) if hot.count() <= BROADCAST_ROWS else hot
    shards = passages.join(hot, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
    found = shards.mapInArrow(_search_shard, "doc_id long, start long")
    single = passages.join(hot, "anchor", "left_semi").select(
        "doc_id", "start", "words", F.explode(F.expr(f"sequence(0, int(length(words) / 8) - {WINDOW})")).alias("k")
    )
    single = single.groupBy(F.expr(f"substring(words, 8 * k + 1, {8 * WINDOW})").alias("window")).agg(
        F.min(F.struct("doc_id", (F.col("start") + F.col("k")).cast("long").alias("start"))).alias("at")
    )
    kept = found.unionByName(single.select("at.*")).groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"
    opened = drafts.filter("text IS NOT NULL").select("doc_id", "text", "removed", F.col("open.start").alias("begin"), F.col("open.windows").alias("windows")).join(kept, "doc_id", "left")
    done = drafts.filter("text IS NULL").select("doc_id", "n_words", "n_removed", "kept_sha256", "kept_text")
    return done.unionByName(opened.mapInArrow(_finish, schema))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document because their passage occurs earlier."""
    return without_repeats(spark.read.parquet(f"{folder}/documents.parquet")).drop("kept_text")
