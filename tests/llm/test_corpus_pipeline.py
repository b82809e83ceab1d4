"""Stages of the corpus pipeline with documents that have no id; all texts are made up for the tests."""

import random

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, n_chars long"


def _words(letter, n=60):
    return " ".join(f"{letter}{i}" for i in range(n))


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, None if t is None else len(t)) for i, t in rows], SCHEMA)


def _rows(df):
    assert df.columns == ["doc_id", "text", "n_chars"]
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=repr)


def test_good_text_without_an_id_is_kept(spark, scratch_dir):
    rng = random.Random(9)
    words = [["".join(rng.choices(letters, k=5)) for _ in range(300)] for letters in ("abcdefgh", "ABCD$$%!")]
    texts = [" ".join(rng.choices(words[i % 2], k=80)) for i in range(402)]
    spark.createDataFrame([(i, 1 - i % 2) for i in range(400)], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    docs = _docs(spark, [(i if i < 400 else None, t) for i, t in enumerate(texts)])
    kept = _rows(pipeline.keep_good_text(spark, docs, scratch_dir))
    assert [r for r in kept if r[0] is None] == [(None, texts[400])]


def test_one_of_each_is_kept_without_ids(spark):
    a, b, c = map(_words, "abc")
    docs = _docs(spark, [(None, a), (None, b), (None, b), (None, None), (7, a), (8, c), (9, c)])
    assert _rows(pipeline.keep_one_of_each(spark, docs, "")) == sorted([(None, b), (None, None), (7, a), (8, c)], key=repr)


def test_repeated_passages_are_cut_without_ids(spark):
    a, b = map(_words, "ab")
    docs = _docs(spark, [(None, a + " end"), (None, b), (None, None), (7, a)])
    assert _rows(pipeline.cut_repeated_passages(spark, docs, "")) == sorted([(None, "end"), (None, b), (None, None), (7, a)], key=repr)


def test_leaks_are_dropped_without_ids(spark, scratch_dir):
    a, b = map(_words, "ab")
    spark.createDataFrame([(1, a)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = _docs(spark, [(None, a), (None, b), (None, None), (7, a), (8, b)])
    assert _rows(pipeline.drop_benchmark_leaks(spark, docs, scratch_dir)) == sorted([(None, b), (None, None), (8, b)], key=repr)


def test_documents_without_ids_are_packed(spark):
    docs = _docs(spark, [(None, _words("a")), (None, None), (7, _words("b"))])
    assert sorted(str(r.doc_id) for r in pipeline.pack_sequences(spark, docs, "").collect()) == ["7", "None", "None"]
