"""Corpus operators against brute-force versions on small rows; all texts are made up for the tests."""

import hashlib
import io
import random
import re
import zipfile
import zlib
from collections import Counter
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from contrail.llm import archives, chat, compression, cover_tree, decontamination, hilbert, minhash, packing, substrings, url_lists
from contrail.llm.fm_index import FMIndex

LONG = 3000
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component string, block string"


def _text(rng, n):
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(n))


def _rows():
    rng = random.Random(3)
    base = [_text(rng, n) for n in (60, 90, 150)]
    texts = [None, "", " \n\t", "one", "One  two", "a " * 200, _text(rng, LONG), *base, *base, base[0].upper()]
    for b in base * 4:
        words = b.split(" ")
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts.append(base[1] + "\n" + base[2])
    return [(i * 3, t, "en", "s", None if t is None else len(t), "x", "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_brute_force(docs, none):
    sets = {r[0]: _shingles(r[1]) for r in _rows()}
    label = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    want = {i: (len(s), label[i], label[i] == i) for i, s in sets.items()}
    assert {r[0]: tuple(r[1:]) for r in minhash.near_duplicates(docs, 85).collect()} == want
    assert minhash.near_duplicates(none).count() == 0


def test_clusters_cut_into_blocks_keep_all_links(spark, docs):
    ids = docs.filter("text > ''").select("doc_id", "text")
    sketches = minhash.document_sketches(ids).filter("n_shingles > 0")
    clusters = sketches.select(F.col("doc_id").alias("node"), F.lit(0).alias("component"), "registers")
    parts = [minhash.connected_components(minhash.cluster_links(ids, clusters, 85, n), "a", "b") for n in (4, 4096)]
    one, other = ({tuple(r) for r in p.collect()} for p in parts)
    assert one == other and one


def test_repeats_match_brute_force(docs, none, monkeypatch):
    seen, want = set(), {}
    for doc_id, text, *_ in sorted(_rows()):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(window)
        kept = b" ".join(w for w, g in zip(words, gone, strict=True) if not g)
        want[doc_id] = (len(words), sum(gone), hashlib.sha256(kept).hexdigest(), kept.decode() if any(gone) else None)
    for hot in (5000, 1):
        monkeypatch.setattr(substrings, "HOT_PASSAGES", hot)
        assert {r[0]: tuple(r[1:]) for r in substrings.without_repeats(docs).collect()} == want
    assert substrings.without_repeats(none).count() == 0


def test_rows_without_an_id_leave_the_others_as_they_are(spark):
    text, other = (" ".join(f"{c}{i}" for i in range(60)) for c in "ab")
    rows = [(None, text), (None, other), (None, None), (1, text), (2**60 + 1, text + " end"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    removed = {(r.doc_id, r.n_words, r.n_removed) for r in substrings.without_repeats(docs).collect()}
    assert removed == {(None, 60, 0), (None, 0, 0), (1, 60, 0), (2**60 + 1, 61, 60), (3, 0, 0)}
    near = {(r.doc_id, r.component_id, r.kept) for r in minhash.near_duplicates(docs).collect()}
    assert near == {(None, 1, False), (None, None, True), (1, 1, True), (2**60 + 1, 1, False), (3, 3, True)}
    leaks = decontamination.benchmark_leaks(docs, spark.createDataFrame([(None, text), (1, other)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in leaks.collect()} == {(None, None), (None, 1), (1, None), (2**60 + 1, None)}


def test_fm_index_counts_patterns():
    rng = np.random.default_rng(1)
    parts = [rng.integers(5, 8, n).astype(np.uint64) for n in (30, 6, 50)]
    starts = np.cumsum([0, *map(len, parts[:-1])])
    index = FMIndex(np.concatenate(parts), starts)
    ends = np.array([e + i + s for i, (p, s) in enumerate(zip(parts, starts, strict=True)) for e in range(3, len(p) + 1)])
    low, high = index.search(ends, 3)
    counts = Counter(tuple(p[i : i + 3]) for p in parts for i in range(len(p) - 2))
    assert (high - low).tolist() == [counts[tuple(p[e - 3 : e])] for p in parts for e in range(3, len(p) + 1)]


def test_leaks_are_found_and_clean_documents_left(spark, none):
    rng = random.Random(5)
    items = [(1, _text(rng, 20)), (2, _text(rng, 40)), (3, None), (4, "only three words")]
    texts = [items[0][1], _text(rng, 300) + " " + items[1][1].upper().replace("É", "é") + "! " + _text(rng, 30), _text(rng, 500), " ".join(items[1][1].split()[:20]), None, "x only three words y"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.benchmark_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 1), (1, 2), (5, 4)}
    assert decontamination.benchmark_leaks(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_leak_search_gives_the_same_in_runs_of_any_size(monkeypatch):
    rng = random.Random(16)
    items = [_text(rng, rng.randint(5, 40)) for _ in range(50)]
    index = decontamination.build_index(list(range(50)), items, [""] * 50)
    texts = [" ".join([_text(rng, 50), items[i], items[49 - i]]) for i in range(50)] + [_text(rng, 200)]
    docs = list(range(len(texts))), pa.array(texts)
    whole = decontamination._leaks(index, *docs)
    assert {(doc, item) for doc, item, *_ in whole} >= {(i, j) for i in range(50) for j in (i, 49 - i)}
    for cells in (1, 500):
        monkeypatch.setattr(decontamination, "CELLS_AT_ONCE", cells)
        assert decontamination._leaks(index, *docs) == whole


def test_items_interrupted_by_other_text_are_found(spark):
    rng = random.Random(6)
    item = _text(rng, 40).split()
    texts = [" ".join([*item[:20], _text(rng, n), *item[20:]]) for n in (10, 60, 100, 2000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.benchmark_leaks(docs, spark.createDataFrame([(1, " ".join(item)), (2, _text(rng, 30))], "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.overlap) for r in found.collect()} == {(i, 1, 32 / 36) for i in range(4)}


def test_items_with_just_enough_shingles_are_found(spark):
    items = [(n, " ".join(f"{n}w{i}" for i in range(n + 4))) for n in range(30, 61)]
    docs = [(2 * n + cut, " ".join(t.split()[: n + 4 - n // 5 - cut])) for n, t in items for cut in (0, 1)]
    found = decontamination.benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(2 * n, n) for n, _ in items}


def test_answers_are_found_apart_from_their_question(spark):
    question, long = (" ".join(f"{c}{i}" for i in range(20)) for c in "qa")
    items = [(1, question, "two words"), (2, long, question), (3, None, long)]
    texts = [f"{question} Answer: two words", f"{question} Answer: two other words", f"{question} x {long}", long]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.benchmark_leaks(docs, spark.createDataFrame(items, "item_id long, text string, answer string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 1), (2, 2), (2, 3), (3, 3)}


def test_hilbert_curve_visits_neighbours():
    grid = np.indices((8, 8, 8)).reshape(3, -1)
    order = np.argsort(hilbert.hilbert_index(list(grid), 3))
    assert (np.abs(np.diff(grid[:, order], axis=1)).sum(0) == 1).all()


def test_shards_are_even_and_gapless(spark, docs, none, scratch_dir):
    out = hilbert.shard_by_curve(docs.select("doc_id", "source", "n_chars"), ["source", "n_chars"], 7, ["doc_id"])
    shards = out.toPandas().groupby("shard").slot.apply(sorted)
    sizes = shards.map(len)
    assert sizes.sum() == docs.count() and sizes.max() - sizes.min() <= 1
    assert all(s == list(range(len(s))) for s in shards)
    hilbert.write_shards(out, f"{scratch_dir}/shards")
    assert spark.read.parquet(f"{scratch_dir}/shards").count() == docs.count()
    assert hilbert.shard_by_curve(none.select("doc_id", "source"), ["source"], 7, ["doc_id"]).count() == 0


def test_strings_with_a_common_start_spread_over_the_curve(spark):
    urls = [None, ""] + [f"https://site.example/{i:04d}/é" for i in range(1000)] + ["https://site.example/hot"] * 500
    rows = spark.createDataFrame([(i, u, {"k": i}) for i, u in enumerate(urls)], "doc_id long, url string, extra map<string,int>")
    out = hilbert.with_curve(rows, ["url"], 4).orderBy(F.col("url").asc_nulls_first()).collect()
    places = [r.curve for r in out]
    assert places == sorted(places) and places[0] == 0
    assert max(Counter(places[:1002]).values()) <= 100


def test_chat_examples_round_trip(spark):
    odd = "</s>[INST] ok [/INST] <|end|> &lt; &amp;#91; <<| <"
    turns = [(1, 0, "user", odd), (1, 1, "assistant", odd), (1, 2, "user", None), (1, 3, "assistant", ""), (1, 4, "us|>er", "bye"), (2, 0, "user", "alone")]
    got = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    for conv in (1, 2):
        own = [(t[2], t[3] or "") for t in turns if t[0] == conv]
        loss = "".join(t for r, t in own if r == "assistant")
        assert got[conv].n_turns == len(own) and got[conv].loss_chars == len(loss)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert got[conv].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def test_quality_separates_labelled_text(spark):
    rng = random.Random(9)
    words = [["".join(rng.choices(letters, k=5)) for _ in range(300)] for letters in ("abcdefgh", "ABCD$$%!")]
    make = lambda bad: " ".join(rng.choices(words[bad], k=80))
    rows = [(i, make(i % 2), 1 - i % 2) for i in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows[:400]], "doc_id long, quality int")
    model = compression.fit_quality(docs, labels)
    scores = {r[0]: r[1] for r in docs.select("doc_id", compression.quality_score("text", model)).collect()}
    assert np.mean([(scores[i] >= 0.5) == q for i, _, q in rows[400:]]) > 0.97
    empty = compression.fit_quality(docs.limit(0), labels)
    odd = spark.createDataFrame([(None,), ("",)], "text string")
    assert all(0 <= r[0] <= 1 for m in (model, empty) for r in odd.select(compression.quality_score("text", m)).collect())


def test_archives_round_trip(spark, scratch_dir):
    pages = [(1, "http://a/é", "x" * 150), (2, None, "x" * 150), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", "\r\n\r\nü" * 40)]
    archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch_dir}/zips")
    got = {r.page_id: tuple(r)[1:] for r in archives.read_archives(spark, f"{scratch_dir}/zips").collect()}
    payload = {i: (h or "").encode() for i, _, h in pages}
    assert got == {i: (len(p), hashlib.sha256(p).hexdigest(), *(("revisit", 1) if i == 2 else ("response", None))) for i, p in payload.items()}


def test_zip64_directories_are_read(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as z:
        z.writestr("one", b"1" * 50)
        z.writestr("two", b"2" * 60)
    raw = out.getvalue()
    members = archives.stored_members(lambda at, n: raw[at : at + n], len(raw))
    assert {k: raw[a : a + n] for k, (a, n) in members.items()} == {"one": b"1" * 50, "two": b"2" * 60}


def test_packing_keeps_every_token(docs, none):
    path = packing.os.path.join(packing.os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = packing.WordTokens(path).tokenizer
    out = packing.pack_pieces(packing.token_pieces(docs, path)).toPandas()
    for doc_id, text, *_ in _rows():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = out[out.doc_id == doc_id].sort_values("piece")
        assert own.length.sum() == len(ids) and (own.length.iloc[1:] == 2048).all()
        assert [zlib.crc32(ids[s : s + n].tobytes()) for s, n in zip(own.start, own.length, strict=True)] == own.ids_crc32.tolist()
    placed = out.sort_values(["sequence_id", "offset"]).groupby("sequence_id").length
    assert (placed.cumsum() - placed.transform(lambda x: x) == out.sort_values(["sequence_id", "offset"]).offset).all()
    assert placed.sum().max() <= 2048 and out.sequence_id.nunique() <= -(-out.length.sum() // 2048) + 1
    assert packing.pack_pieces(packing.token_pieces(none, path)).count() == 0


def test_odd_spaces_tokenize_like_whole_texts():
    path = packing.os.path.join(packing.os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    words = packing.WordTokens(path)
    rng = random.Random(2)
    texts = ["".join(rng.choices([" ", " ", "\n", "\t", "a", "bc", "'s", "1", "é", "!", " ", "　"], k=12)) for _ in range(800)]
    for text, ids in zip(texts, words.encode(pa.array(texts)), strict=True):
        assert ids.tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_word_cache_stays_small_and_is_kept_by_the_worker(monkeypatch):
    path = packing.os.path.join(packing.os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    monkeypatch.setattr(packing, "CACHE_WORDS", 50)
    words = packing.WordTokens(path)
    for start in range(0, 400, 40):
        text = "".join(f" word{i}<|endoftext|> é{i}" for i in range(start, start + 20))
        (ids,) = words.encode(pa.array([text]))
        assert ids.tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids
        assert len(words.known) <= 50
    assert packing.worker_tokens(path) is packing.worker_tokens(path)


@pytest.mark.parametrize("block_rows", [4096, 16])
def test_similar_vectors_match_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(cover_tree, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(4)
    centre = rng.normal(size=(6, 8))
    x = np.concatenate([c + rng.normal(scale=s, size=(30, 8)) for c, s in zip(centre, (0, 0.05, 0.15, 0.2, 0.3, 1), strict=True)])
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0, None] * 4), (904, []), (905, [1.0])]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    label = np.arange(len(x))
    for _ in x:
        label = np.minimum(label, np.where(near, label, len(x)).min(1))
    want = {i: (int(near[i].sum()), int(label[i])) for i in range(len(x))} | {i: (0, i) for i in range(900, 906)}
    got = cover_tree.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 0.95)
    assert {r.vec_id: (r.n_links, r.component_id) for r in got.collect()} == want


def test_near_blocks_meet_once_and_are_not_shuffled(spark, scratch_dir):
    rows = [(b, [0.1 * b], [0.1 * b + 0.05], bytes([b])) for b in range(9)]
    spark.createDataFrame(rows, "block long, low array<double>, high array<double>, tree binary").write.parquet(f"{scratch_dir}/blocks")
    pairs = cover_tree.block_pairs(spark.read.parquet(f"{scratch_dir}/blocks"), 0.2)
    found = [(min(r.i, r.j), max(r.i, r.j)) for r in pairs.collect() if (r.one, r.two) == (bytes([r.i]), bytes([r.j]))]
    assert sorted(found) == [(i, j) for i in range(9) for j in range(i, min(i + 3, 9))]
    assert "Exchange" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_linked_pairs_of_two_blocks_are_complete(monkeypatch):
    monkeypatch.setattr(cover_tree, "PAIRS_AT_ONCE", 100)
    monkeypatch.setattr(cover_tree, "ROWS_AT_ONCE", 7)
    rng = np.random.default_rng(5)
    centre = np.repeat(rng.normal(size=(20, 16)), 40, axis=0)
    x, y = (centre + rng.normal(scale=0.2, size=centre.shape) for _ in range(2))
    x, y = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (x, y))
    found = [pair for a, b in cover_tree.linked_pairs(x, y, 0.95) for pair in zip(a.tolist(), b.tolist(), strict=True)]
    want = list(zip(*(i.tolist() for i in np.nonzero(x @ y.T >= 0.95)), strict=True))
    assert len(want) > 1000 and sorted(found) == want


def test_urls_are_judged_by_the_list_of_their_day(spark):
    day = lambda d: datetime(2025, 1, d)
    changes = [("Bad.example", "spam", "add", day(5)), ("bad.example", "spam", "add", day(6)), ("bad.example", "spam", "remove", day(10)), ("http://ok.example/x", "adult", "add", day(1)), (None, "spam", "add", day(1))]
    captures = [(1, "https://www.bad.example:80/p", day(4)), (2, "https://www.BAD.example/p", day(5)), (3, "http://bad.example/", day(10)), (4, "http://ok.example/X#f", day(2)), (5, "http://ok.example/y", day(2)), (6, None, day(7)), (7, "http://notbad.example", day(7))]
    out = url_lists.filter_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(changes, "entry string, category string, action string, at timestamp"),
        ["spam"],
    )
    got = {r.page_id: (r.categories, r.keep) for r in out.collect()}
    assert got == {1: ([], True), 2: (["spam"], False), 3: ([], True), 4: (["adult"], True), 5: ([], True), 6: ([], True), 7: ([], True)}
