import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tickerflow.llm.url_filter import END, START, Rule, best_threshold, character_ratios, host_and_path, judge, judge_pages

URLS = [
    ("https://Www.Example.NET/en/A?x#y", "www.example.net", "/en/A", "example.net/en/", "allow"),
    ("http://example.net", "example.net", "", None, None),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("x://notexample.com/de/", "notexample.com", "/de/", None, None),
    ("x://a.example.com/de/1://b.org/fr/", "a.example.com", "/de/1://b.org/fr/", "example.com/de/", "block"),
    ("x://org/fr/?q=/de/", "org", "/fr/", "org/fr/", "allow"),
    ("x://h?a/b", "h", "", None, None), ("x://h#/b?c", "h", "", None, None), ("no address", "", "", None, None),
    (None, "", "", None, None), ("", "", "", None, None), ("x://h/" + "long/" * 5000, "h", "/" + "long/" * 5000, None, None),
]


def test_rules_and_parts(spark):
    pages = spark.createDataFrame([(i, u[0], i) for i, u in enumerate(URLS)] + [(0, URLS[0][0], 0)], "page_id int, url string, score int")
    got = judge(pages).collect()
    assert len(got) == len(pages.collect()) and got[0].__fields__ == ["page_id", "url", "host", "path", "rule", "score", "verdict"]
    for r in got:
        url, host, path, rule, verdict = URLS[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict in ("allow", "block")
        assert verdict in (None, r.verdict)
    assert judge(pages.limit(0)).count() == 0


def test_ratios_equal_witten_bell(spark):
    rows = [("aab", True), ("aba", True), ("bbb", False), ("ab", None), ("", False)]
    counts = {True: defaultdict(Counter), False: defaultdict(Counter)}
    grams = set()
    for text, kind in rows:
        padded = START * 3 + text + END
        for i in range(3, len(padded)):
            grams.add(padded[i - 3:i + 1])
            for n in range(4) if kind is not None else ():
                counts[kind][padded[i - n:i]][padded[i]] += 1

    def p(kind, context, char):
        shorter = p(kind, context[1:], char) if context else 1 / 256
        seen = counts[kind][context]
        return (seen[char] + len(seen) * shorter) / (sum(seen.values()) + len(seen)) if seen else shorter

    got = {r.gram: r.ratio for r in character_ratios(spark.createDataFrame(rows, "text string, accepted boolean")).collect()}
    assert got == pytest.approx({g: math.log2(p(True, g[:3], g[3]) / p(False, g[:3], g[3])) for g in grams})


def test_threshold(spark):
    scores = [(0.5, True), (0.25, True), (-0.5, True), (0.0, False), (-1.0, False), (-1.0, False)]
    assert best_threshold(spark.createDataFrame(scores, "score double, accepted boolean")) == 0.25
    assert best_threshold(spark.createDataFrame(scores[:3], "score double, accepted boolean")) == 0


def test_models_learn_the_rules(spark, medium_dir):
    """Judged by the models alone, most pages that rules decide get the same verdict."""
    ruled = judge_pages(spark, medium_dir).filter("rule is not null").select("page_id", F.col("verdict").alias("right"))
    allowed = judge_pages(spark, medium_dir).join(ruled, "page_id")
    better = allowed.groupBy("right").agg(F.avg("score")).collect()
    means = {r[0]: r[1] for r in better}
    assert means["allow"] > 0 > means["block"]
