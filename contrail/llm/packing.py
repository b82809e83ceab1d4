"""Token sequences of a fixed length, filled from whole documents.

Documents become token pieces, cut only where a document is longer than a sequence. The plan
that says which lengths share a sequence is made from a histogram of lengths (linear
grouping): large lengths are rounded up within groups of equally many pieces, configurations
of these few sizes are chosen to fill sequences, real pieces take the places of their group,
and small pieces fill what room the configurations leave.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.ranks import global_positions
from contrail.llm.words import slices, span_hashes, text_bytes
from contrail.session import write_scratch

CAPACITY = 2048
GROUPS = 1024
SMALL = 8
CACHE_WORDS = 1 << 19
RUN_WORDS = 16
SLICE_BYTES = 1 << 19
SPACE = r"(\s|\p{Z}|[\x0b\x1c-\x1f]|\x{85})"
PLAIN = r"^ [^\s\p{Z}\x0b\x1c-\x1f\x{85}]+$"
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordTokens:
    """Token ids of whole texts through a cache of words.

    A byte-level tokenizer that splits words before their leading space gives each word the
    same ids wherever it stands, so texts are put together from cached words, which are known
    by 64-bit hashes. Texts where a space stands between other white space, or between it and
    the end, go to the tokenizer whole. The cache keeps the first ``CACHE_WORDS`` words it meets,
    among them the frequent ones; others are tokenized again for each batch.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # A byte-level token has one character for each byte it stands for, an added one its own text.
        self.widths = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items():
            self.widths[i] = len(token)
        for i, token in self.tokenizer.get_added_tokens_decoder().items():
            self.widths[i] = len(token.content.encode())
        self.known = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        """Add words to the cache, tokenizing plain ones several at a time.

        Every token stands for whole bytes, so the words' lengths tell whose tokens are whose.
        """
        texts = pa.array(words, pa.binary()).cast(pa.string())
        plain = pc.match_substring_regex(texts, PLAIN).to_numpy(zero_copy_only=False)
        order, joined = np.argsort(~plain, kind="stable"), int(plain.sum())
        row = [words[i] for i in order.tolist()]
        runs = [b"".join(row[i : min(i + RUN_WORDS, joined)]) for i in range(0, joined, RUN_WORDS)] + row[joined:]
        found = self.tokenizer.encode_batch_fast([x.decode() for x in runs], add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, np.uint32) for e in found])
        ends = np.searchsorted(np.cumsum(self.widths[ids]), np.cumsum([len(x) for x in row]), "right")
        starts, counts = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        counts[order] = np.diff(ends, prepend=0)
        starts[order] = len(self.ids) + np.append(0, ends[:-1])
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.starts = np.insert(self.starts, at, starts)
        self.counts = np.insert(self.counts, at, counts)
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, in order."""
        kept = self.known, self.starts, self.counts, self.ids
        texts = texts.fill_null("").cast(pa.large_string())
        odd = pc.match_substring_regex(texts, f"{SPACE} ({SPACE}|$)").to_numpy(zero_copy_only=False)
        data, offsets = text_bytes(texts)
        opens = data == 0x20
        opens[offsets[offsets < len(data)]] = True
        starts = np.flatnonzero(opens)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        hashes, sample, back = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, hashes)
        fresh = np.ones(len(hashes), bool)
        within = at < len(self.known)
        fresh[within] = self.known[at[within]] != hashes[within]
        if fresh.any():
            raw = data.tobytes()
            spans = zip(starts[sample[fresh]].tolist(), ends[sample[fresh]].tolist(), strict=True)
            self._learn(hashes[fresh], [raw[a:b] for a, b in spans])
            at = np.searchsorted(self.known, hashes)
        at = at[back]
        counts = self.counts[at]
        bounds = np.append(0, np.cumsum(counts))
        ids = self.ids[np.repeat(self.starts[at] - bounds[:-1], counts) + np.arange(bounds[-1])]
        if len(self.known) > CACHE_WORDS:
            self.known, self.starts, self.counts, self.ids = kept
        rows = bounds[np.searchsorted(starts, offsets)]
        for i in range(len(texts)):
            if odd[i]:
                yield np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, np.uint32)
            else:
                yield ids[rows[i] : rows[i + 1]]


@lru_cache(maxsize=1)
def worker_tokens(path: str) -> WordTokens:
    """The tokenizer and its cache of words, which a Python worker keeps from task to task."""
    return WordTokens(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Cut each document's tokens into pieces of at most ``capacity``.

    A document is its text's ids followed by ``end_id``; NULL texts count as empty, so every
    document has a piece. Only longer documents are cut, with every piece but the first full.
    Columns: ``doc_id, piece, start, length, ids_crc32`` (of little-endian 32-bit ids).
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = worker_tokens(tokenizer_path)
        for batch in (s for b in batches for s in slices(b, size=SLICE_BYTES)):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tokens.encode(batch.column("text")), strict=True):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                end = (len(ids) - 1) % capacity + 1
                start = 0
                for piece in range(-(-len(ids) // capacity)):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
                    start, end = end, end + capacity
            columns = list(zip(*rows, strict=True))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA)


def group_lengths(counts: np.ndarray, capacity: int, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Sizes and how many pieces each stands for, in descending order of length.

    Lengths above ``capacity / SMALL`` are cut into groups of equally many pieces and rounded
    up to the group's longest; a length that fills a group of its own, like every small
    length, keeps its exact size.
    """
    lengths = np.flatnonzero(counts)[::-1]
    many = counts[lengths]
    large = lengths > capacity // SMALL
    per_group = max(1, int(many[large].sum()) // groups)
    sizes, members, room = [], [], 0
    for length, n, is_large in zip(lengths.tolist(), many.tolist(), large.tolist(), strict=True):
        if is_large and room > 0:
            taken = min(n, room)
            members[-1] += taken
            room -= taken
            n -= taken
        if n:
            sizes.append(length)
            members.append(n)
            room = max(0, per_group - n) if is_large else 0
    return np.array(sizes, np.int64), np.array(members, np.int64)


def plan_sequences(sizes: np.ndarray, members: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places for all pieces, as runs over their descending order.

    Each configuration starts from the largest size left and is completed with the pair of
    sizes that fits best, again and again while there is room; it is used as often as its
    sizes last. Returns each run's first position, first sequence and slot; the next piece of
    a run goes to the next sequence.
    """
    left = members.copy()
    taken = np.cumsum(members) - members
    runs, sequence = [], 0
    while left.any():
        uses: dict[int, int] = {}
        config, room = [], capacity
        free = left.copy()

        def add(i: int) -> None:
            nonlocal room
            config.append(i)
            uses[i] = uses.get(i, 0) + 1
            free[i] -= 1
            room -= int(sizes[i])

        add(int(np.flatnonzero(free)[0]))
        while True:
            fits = np.flatnonzero((free > 0) & (sizes <= room))
            if not len(fits):
                break
            rest = room - sizes[fits]
            partner = np.searchsorted(-sizes[fits], -rest)
            partner = np.where(partner < len(fits), np.maximum(partner, np.arange(len(fits))), len(fits))
            same = (partner == np.arange(len(fits))) & (free[fits] < 2)
            partner = np.where(same, partner + 1, partner)
            gain = sizes[fits] + np.where(partner < len(fits), sizes[fits][np.minimum(partner, len(fits) - 1)], 0)
            best = int(np.argmax(gain))
            add(int(fits[best]))
            if partner[best] < len(fits):
                add(int(fits[partner[best]]))
        copies = min(int(left[i]) // n for i, n in uses.items())
        for slot, i in enumerate(config):
            runs.append((taken[i], sequence, slot))
            taken[i] += copies
            left[i] -= copies
        sequence += copies
    table = np.array(sorted(runs), np.int64).reshape(-1, 3)
    return table[:, 0], table[:, 1], table[:, 2]


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, groups: int = GROUPS) -> DataFrame:
    """Assign pieces to sequences of ``capacity`` tokens: adds ``sequence_id`` and ``offset``.

    Needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``). The plan is made on the
    driver from one count per length, so its size doesn't depend on the number of pieces.
    """
    kept, _ = write_scratch(pieces, "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in kept.groupBy("length").count().collect():
        counts[length] = n
    first, sequence, slot = plan_sequences(*group_lengths(counts, capacity, groups), capacity)
    placed, _ = global_positions(kept, [F.desc("length"), "doc_id", "piece"], "_at")

    @F.pandas_udf("sequence long, slot long")
    def place(at: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(first, at.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence": sequence[run] + at.to_numpy() - first[run], "slot": slot[run]})

    placed = placed.withColumn("_to", place("_at"))
    placed = placed.withColumn("sequence_id", F.col("_to.sequence")).withColumn("_slot", F.col("_to.slot"))
    before = Window.partitionBy("sequence_id").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).drop("_at", "_to", "_slot")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Documents in sequences of 2048 tokens, with the tokenizer file in ``TOKENIZER_DIR``."""
    return pack_pieces(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
