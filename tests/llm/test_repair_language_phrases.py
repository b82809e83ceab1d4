"""Repairs, languages and phrases against brute force; all turns and texts are made up for the tests."""

import itertools
import random
import re
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pytest

from contrail.llm import language_id, phrase_trie, phrases, repair
from contrail.llm.edit_grammar import Rope, cheapest_edits, turn_edits

FULL = {"s": "system", "u": "user", "a": "assistant"}
LEGAL = re.compile("(s?(ua)+)?")


def _cheapest(kinds, faults):
    """Cheapest edits by trying states from the end, where a longer text can't change the order."""
    reach = {"s": (0,), "u": (0, 1, 3), "a": (2,)}

    @lru_cache(None)
    def best(i, state, inserts):
        found = [(0, "")] if i == len(kinds) and state in (0, 3) else []
        steps = [(5, "I", r, i, inserts + 1) for r in "ua" if inserts < 2]
        if i < len(kinds):
            steps.append((2, "D", None, i + 1, 0))
            if faults[i] not in (1, 2):
                late = 5 if faults[i] == 3 else 0
                steps += [(late + (r != kinds[i]), "K" if r == kinds[i] else "R", r, i + 1, 0) for r in "sua" if r == kinds[i] or r != "s"]
        for cost, edit, role, after, n in steps:
            if role is None or state in reach[role]:
                rest = best(after, state if role is None else "sua".index(role) + 1, n)
                if rest:
                    found.append((cost + rest[0], edit + rest[1]))
        return min(found) if found else None

    return best(0, 0, 0)


def test_cheapest_edits_match_brute_force():
    rng = random.Random(5)
    cases = [list(c) for n in range(3) for c in itertools.product(range(16), repeat=n)]
    cases += [[rng.randrange(16) for _ in range(rng.randint(3, 60))] for _ in range(300)] + [[4, 8] * 400 + [4] * 400]
    shapes = ["".join(chr(48 + c) for c in case) for case in cases]
    found = cheapest_edits(shapes)
    for case, shape, (cost, edits) in zip(cases, shapes, found, strict=True):
        if len(case) < 100:
            assert (cost, edits) == _cheapest(tuple("suax"[c // 4] for c in case), tuple(c % 4 for c in case))
        kept = "".join(e for e in "".join(turn_edits(shape, edits)) if e != "D")
        roles = ["suax"[c // 4] for c, e in zip(case, turn_edits(shape, edits), strict=True) if "K" in e]
        assert LEGAL.fullmatch("".join(roles.pop(0) if e == "K" else e.lower() for e in kept))


def test_ropes_compare_like_their_texts():
    rng = random.Random(1)
    ropes = [Rope(t) for t in ("", "D", "K", "IK", "IIR")]
    for _ in range(300):
        ropes.append(rng.choice(ropes) + rng.choice(ropes[-20:]))
    for a, b in zip(rng.choices(ropes, k=500), rng.choices(ropes, k=500), strict=True):
        assert (a < b) == (str(a) < str(b))


def test_conversations_are_repaired(spark, monkeypatch):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 3, "assistant", "Hello!"),
        (2, 0, "user", "One."), (2, 1, "user", "One."), (2, 2, "assistant", " \n"), (2, 3, "assistant", "cut off"),
        (3, None, None, None), (3, None, None, None),
        (4, 5, "user", "A?"), (4, 2, "assistant", "B."), (4, 2, "assistant", "B."), (4, 9000, "assistant", "C."),
    ]
    turns = spark.createDataFrame([(*r, "x", 0) for r in rows], "conv_id long, turn long, role string, text string, block string, place int")
    monkeypatch.setattr(repair, "BLOCK_TURNS", 4)
    reports, repaired = repair.repair_conversations(turns)
    assert {r[0]: tuple(r[1:]) for r in reports.collect()} == {
        1: (1, 0, 0, 0, 0, 0, "KKK"),
        2: (0, 1, 1, 1, 2, 8, "DDDD"),
        3: (0, 2, 0, 0, 1, 4, "DD"),
        4: (8996, 0, 1, 0, 1, 4, "DDKK"),
    }
    texts = defaultdict(list)
    for r in repaired.orderBy("conv_id", "place").collect():
        texts[r.conv_id].append((r.role, r.text))
    assert dict(texts) == {
        1: [("system", "Be kind."), ("user", "Hi."), ("assistant", "Hello!")],
        4: [("user", "A?"), ("assistant", "C.")],
    }
    assert repair.conversation_hashes(repaired).count() == 2
    reports, repaired = repair.repair_conversations(turns.limit(0))
    assert reports.count() == repaired.count() == 0


def _texts(rng, letters, n):
    return [" ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(rng.randint(1, 30))) for _ in range(n)]


def test_languages_of_unseen_texts(spark):
    rng = random.Random(2)
    alphabets = {"aa": "abcdeio", "bb": "aeoußtz", "cc": "абвгдеи"}
    learned = [(k, t, "x") for k, a in alphabets.items() for t in _texts(rng, a, 80)] + [(None, "zz", "x"), ("aa", None, "x"), ("aa", "", "x")]
    model = language_id.fit_languages(spark.createDataFrame(learned, "lang string, text string, bucket string"))
    fresh = [(k, t) for k, a in alphabets.items() for t in _texts(rng, a, 60)]
    found = spark.createDataFrame(fresh, "lang string, text string").select("lang", language_id.predict_language("text", model).alias("p")).collect()
    assert np.mean([r.lang == r.p.lang_pred for r in found]) > 0.97
    assert all(0 <= r.p.score <= 1 for r in found)
    odd = [(None,), ("",), ("12 !? 3",), ("д",), ("abide " * 300_000,)]
    found = spark.createDataFrame(odd, "text string").select(language_id.predict_language("text", model).alias("p")).collect()
    assert [r.p.lang_pred for r in found] == ["und", "und", "und", "cc", "aa"]
    empty = language_id.fit_languages(spark.createDataFrame([], "lang string, text string"))
    found = spark.createDataFrame(odd, "text string").select(language_id.predict_language("text", empty).alias("p")).collect()
    assert {(r.p.lang_pred, r.p.score) for r in found} == {("und", 0.0)}


def _collocations(rows, at_least, top):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(found)
            for n in range(1, 6):
                counts[lang].update(tuple(found[i : i + n]) for i in range(len(found) - n + 1))
    out = []
    for lang, count in counts.items():
        frequent = [p for p, a in count.items() if len(p) > 1 and a >= at_least]
        inner = {p[i:j] for p in frequent for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and count[p] >= count[p[i:j]]}
        ranked = []
        for p in set(frequent) - inner:
            score, k = min((1000 * count[p] * words[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -count[p], " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


@pytest.mark.parametrize(("at_least", "top"), [(2, 5000), (3, 7), (50, 100)])
def test_collocations_match_brute_force(spark, monkeypatch, at_least, top):
    rng = random.Random(4)
    rows = [("en", t) for t in (None, "", " \t ", ".,;", "one", "en en en EN", "A b c d e f g. a B c d e f g", "w " * 200)]
    for lang in ("en", "é", None):
        for _ in range(60):
            words = rng.choices(["the", "of", "The", "é", "x\x0by", "a", "end.", "b,c", "\t"], k=rng.randint(1, 40))
            rows.append((lang, " ".join(words)))
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, phrase string")
    monkeypatch.setattr(phrases, "PART_BYTES", 64)
    got = sorted(tuple(r) for r in phrases.collocations(docs.repartition(3), at_least, top).collect())
    assert got == _collocations(rows, at_least, top)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_trie_keeps_counts_when_containers_burst_and_branches_leave(monkeypatch):
    monkeypatch.setattr(phrase_trie, "BURST", 50)
    rng = np.random.default_rng(0)
    trie, want, got = phrase_trie.PhraseTrie(held=2000), Counter(), Counter()
    for _ in range(40):
        first, second = (rng.zipf(1.3, 3000).astype(np.uint64) for _ in range(2))
        keys = first * np.uint64(1 << 32) + second
        want.update(keys.tolist())
        trie.add(keys, first, second)
        runs = list(trie.spill())
        for prefix, keys, counts, _ in runs:
            assert (np.diff(prefix) >= 0).all()
            got.update(dict(zip(keys.tolist(), counts.tolist(), strict=True)))
    for _, keys, counts, _ in trie.spill(everything=True):
        got.update(dict(zip(keys.tolist(), counts.tolist(), strict=True)))
    assert got == want
