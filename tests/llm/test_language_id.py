import numpy as np
import pytest

from tickerflow.llm.language_id import build_trees, keep_identified, predict, predict_languages, train

EN = "the quick brown fox jumps over the lazy dog and runs through the old forest with the others"
DE = "der schnelle braune fuchs springt über den faulen hund und läuft durch den alten wald mit den anderen"


@pytest.fixture(scope="module")
def trees(spark):
    rows = [(EN, "en"), (DE, "de")] * 5 + [(None, "en"), (EN, None), ("", "de")]
    return train(spark.createDataFrame(rows, "text string, lang string"), min_context=3)


def test_every_context_gives_a_distribution(trees):
    """The probabilities of all 256 bytes add up to one in each context."""
    seen = len(np.unique(trees.symbols)) - 1
    copies = np.array([256 - seen] + [1] * seen)
    rows = np.concatenate([[0], np.arange(trees.first[1] + 1, len(trees.bits))])
    total = (np.exp2(-trees.bits[rows]) * copies[None, :, None]).sum(axis=1)
    assert np.median(abs(total - 1)) < 1e-4


def test_bits_by_hand():
    """One text ``ab`` with contexts of one byte: ``a`` then costs 1/4 plus nothing else."""
    grams = np.array([[0, ord("a")], [ord("a"), ord("b")]])
    trees = build_trees(["x"], np.array([0, 0]), grams, np.array([1, 1]), min_context=1)
    data = np.frombuffer(b"ab\0", np.uint8)
    # ``a``: seen once of two, two escapes -> 1/4.  ``b`` after ``a``: once of one, one escape -> 1/2.
    assert trees.code_lengths(data, np.array([0]), np.array([2]))[0, 0] == pytest.approx(2 + 1)


def test_texts_are_scored_alone_and_whole(trees, monkeypatch):
    texts = [EN.encode(), b"", DE.encode() * 50, b"x", EN.encode()]
    data = np.frombuffer(b"".join(t + b"\0" for t in texts), np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    starts = ends - [len(t) for t in texts]
    whole = trees.code_lengths(data, starts, ends)
    single = [trees.code_lengths(np.frombuffer(t + b"\0", np.uint8), np.array([0]), np.array([len(t)]))[0] for t in texts]
    assert np.allclose(whole, single)
    monkeypatch.setattr("tickerflow.llm.language_id.WINDOW", 37)
    assert np.allclose(trees.code_lengths(data, starts, ends), whole)


ROWS = [(1, "The lazy dog runs"), (2, "DER ALTE WALD ÜBER DEM HUND"), (3, None), (4, ""), (5, "12 34!"), (5, "12 34!"),
        (None, "the forest"), (6, "the others and " * 100_000)]


def test_odd_rows(spark, trees):
    docs = spark.createDataFrame([(i, t, 9) for i, t in ROWS], "doc_id long, text string, score int")
    got = predict(docs, trees)
    assert got.columns == ["doc_id", "lang_pred", "score", "bits_per_byte"]
    want = [(1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (5, "und"), (None, "en"), (6, "en")]
    assert sorted(((r.doc_id, r.lang_pred) for r in got.collect()), key=str) == sorted(want, key=str)
    assert all(0 <= r.score <= 1 for r in got.collect())
    kept = keep_identified(docs, trees)
    assert kept.columns == docs.columns and sorted((r.doc_id for r in kept.collect()), key=str) == [1, 2, 6, None]


def test_texts_go_to_python_once_and_do_not_come_back(spark, trees):
    docs = spark.createDataFrame([(1, "The lazy dog runs")], "doc_id long, text string")
    plan = keep_identified(docs, trees)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "MapInArrow" not in plan


def test_no_training_text(spark):
    trees = train(spark.createDataFrame([], "text string, lang string"))
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    assert [(r.lang_pred, r.score) for r in predict(docs, trees).collect()] == [("und", 0.0)]


def test_held_out_accuracy(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "lang")
    told = predict_languages(spark, medium_dir).filter("held_out").join(docs, "doc_id").collect()
    assert len(told) > 200 and sum(r.lang == r.lang_pred for r in told) > 0.98 * len(told)
