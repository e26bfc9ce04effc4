import numpy as np
from pyspark.sql import functions as F

from tickerflow.llm.toxicity import PLACES, class_counts, grams, held_out, score, train


def corpus(spark, n=1500):
    """Made-up texts; a tenth has an invented insult, with an ending of its own."""
    draw = np.random.default_rng(1)
    syllables = ["ba", "ne", "ti", "lo", "sur", "mek", "an", "pil"]
    rows = []
    for i in range(n):
        words = ["".join(draw.choice(syllables, 3)) for _ in range(int(draw.integers(3, 200)))]
        if i % 10 == 0:
            words.insert(int(draw.integers(len(words))), "Grobzak" + str(draw.choice(syllables)))
        rows.append((i, " ".join(words), int(i % 10 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_finds_unseen_forms_of_insults(spark):
    rows = corpus(spark)
    model = train(rows.filter(~held_out(F.col("doc_id"))))
    got = score(rows.filter(held_out(F.col("doc_id"))), model).collect()
    assert len(got) > 200 and all(r.predicted == r.toxic == (r.score >= 0.5) for r in got)
    clean = "ba neti " * 40_000
    assert model.score(clean) < 0.5 < model.score(clean + "grobzakti " + clean)
    assert model.score(None) == model.score("") < 0.5


def test_counts_equal_plain_ones(spark):
    rows = corpus(spark, 60)
    counts = np.zeros((2, PLACES))
    for r in rows.collect():
        counts[r.toxic, sorted(set(grams(r.text).tolist()))] += 1
    assert np.array_equal(class_counts(rows.repartition(4)), counts)


def test_odd_rows(spark):
    rows = spark.createDataFrame([(1, None, None, 7.0), (1, "", 1, 7.0), (None, "a b", 1, 7.0)], "doc_id long, text string, toxic int, score double")
    only_toxic = score(rows, train(rows))
    assert only_toxic.columns == ["doc_id", "text", "toxic", "score", "predicted"]
    assert [r.predicted for r in only_toxic.collect()] == [1, 1, 1]
    unlabelled = score(rows, train(rows.filter("toxic is null")))
    assert [r.predicted for r in unlabelled.collect()] == [0, 0, 0]
    assert score(rows.limit(0), train(rows)).count() == 0
