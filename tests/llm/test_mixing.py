import pytest
from pyspark.sql import functions as F

from tickerflow.llm.mixing import mix, source_targets, with_copies, word_count


def plain_targets(sizes, weights, share, most):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, full, total = set(names), {}, share * sum(sizes.values())
    while left:
        rest = total - sum(full.values())
        share_of = {s: rest * weight[s] / sum(weight[x] for x in left) for s in left}
        above = {s for s in left if share_of[s] > most * sizes[s]}
        if not above:
            return full | share_of
        full |= {s: most * sizes[s] for s in above}
        left -= above
    return full


@pytest.mark.parametrize("sizes", [
    {"a": 100}, {"a": 10, "b": 1000, "c": 5, None: 300}, {"a": 0, "b": 7}, {"a": 0, None: 0},
    {f"s{i}": (i * 7919) % 501 for i in range(40)}, {"B": 50, "a": 50, "é": 50, "Z": 50}])
@pytest.mark.parametrize("share", [0.5, 1.5, 3.0])
def test_targets_equal_repeated_sharing(spark, sizes, share):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(rows, total_share=share).collect()}
    assert got == pytest.approx(plain_targets(sizes, (5, 2, 1), share, 2.0))


def test_words(spark):
    rows = [(None, 0), ("", 0), (" \n", 0), ("one", 1), (" a\tb\x0b\x0cc\r\nd\xa0e ", 4), ("w " * 300_000, 300_000)]
    got = spark.createDataFrame(rows, "text string, n long").select(word_count(F.col("text")).alias("words"), "n").collect()
    assert all(r.words == r.n for r in got)


def test_mix_follows_rates_and_repeats(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.concat(F.lit("s"), F.col("id") % 2)).alias("source"),
                                    F.repeat(F.lit("w "), (F.col("id") % 9).cast("int")).alias("text"), F.lit("x").alias("size"))
    took = with_copies(docs, word_count(F.col("text"))).collect()
    by_source = {}
    for r in took:
        assert r.copies in (0, 1, 2)
        by_source.setdefault(r.source, [r.target, 0])[1] += r.copies * r.size
    assert len(by_source) == 3 and all(abs(taken / target - 1) < 0.05 for target, taken in by_source.values())
    mixed = mix(docs.repartition(5))
    assert mixed.columns == docs.columns
    assert sorted(r.doc_id for r in mixed.collect()) == sorted(r.doc_id for r in took for _ in range(r.copies))


@pytest.mark.parametrize("doc_id", [None, 5])
def test_texts_are_drawn_independently_without_distinct_ids(spark, doc_id):
    docs = spark.range(4000).select(F.lit(doc_id).cast("long").alias("doc_id"), F.lit("a").alias("source"), F.concat(F.lit("text "), "id").alias("text"))
    copies = [r.copies for r in with_copies(docs, word_count(F.col("text"))).collect()]
    assert set(copies) == {1, 2} and abs(sum(copies) / 6000 - 1) < 0.05


def test_odd_rows(spark):
    rows = [(None, None, None), (1, None, "a"), (1, "a b", "a"), (2, "c", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert with_copies(docs, word_count(F.col("text"))).count() == 4
    assert mix(docs.limit(0)).count() == 0
