"""Accepting or rejecting pages by their address.

Host and path rules decide first.  The other addresses are judged by two character
models, one of accepted and one of rejected addresses: the probability of a
character after the three before it, smoothed with ever shorter contexts
(Witten-Bell).  An address passes if the mean difference of its log-likelihoods per
character reaches a threshold, which is calibrated on addresses kept out of the
models.  Everything is built-in column expressions and joins.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerflow.llm.corpus import checkpointed, corpus_table, small_side

#: Characters before a character that its probability depends on.
CONTEXT = 3
#: Marks before the start and after the end of an address; neither occurs in one.
START, END = "\u0002", "\u0003"


class Rule(NamedTuple):
    """``verdict`` for addresses of ``host`` and its subdomains under ``path``."""

    verdict: str
    host: str
    path: str


RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"),
         Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path of an address.  Both are empty if it is
    null or has no ``://``."""
    at = F.instr(url, "://")
    rest = F.coalesce(F.when(at > 0, F.substr(url, at + 3)), F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...], value) -> Column:
    """``value(rule)`` of the longest rule that fits, else null."""
    fits = [F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path), F.lit(value(r)))
            for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _grams(text: Column) -> Column:
    """Every character of a text and its end, each with the characters before it."""
    padded = F.concat(F.lit(START * CONTEXT), text, F.lit(END))
    return F.transform(F.sequence(F.lit(1), F.length(text) + 1), lambda i: F.substr(padded, i, F.lit(CONTEXT + 1)))


def character_ratios(addresses: DataFrame) -> DataFrame:
    """``gram`` and ``ratio`` for all runs of ``CONTEXT + 1`` characters: how many bits
    more the last one costs in the model of rejected than of accepted addresses.

    ``addresses`` has ``text`` and ``accepted`` (true, false, or null for addresses
    that no model learns from).
    """
    counts = addresses.select("accepted", F.explode(_grams(F.col("text"))).alias("gram")).groupBy("gram").agg(
        F.count_if("accepted").alias("a"), F.count_if(~F.col("accepted")).alias("r"))
    counts = checkpointed(counts)
    model = None
    for n in range(CONTEXT + 1):
        own = counts.groupBy(F.substr("gram", F.lit(CONTEXT + 1 - n)).alias("gram")).agg(F.sum("a").alias("a"), F.sum("r").alias("r"))
        own = own.withColumn("context", F.substr("gram", F.lit(1), F.lit(n)))
        context = own.groupBy("context").agg(*[f(c).alias(f"{name}_{c}") for c in "ar" for name, f in (
            ("all", F.sum), ("kinds", lambda c: F.count_if(F.col(c) > 0)))])
        own = own.join(small_side(context), "context")
        if model is None:
            own = own.withColumns({"p_a": F.lit(1 / 256), "p_r": F.lit(1 / 256)})
        else:
            own = own.withColumn("shorter", F.substr("gram", F.lit(2))).join(model, "shorter")
        model = own.select(F.col("gram").alias("shorter"), *[
            F.coalesce(F.try_divide(F.col(c) + F.col(f"kinds_{c}") * F.col(f"p_{c}"), F.col(f"all_{c}") + F.col(f"kinds_{c}")),
                       F.col(f"p_{c}")).alias(f"p_{c}") for c in "ar"])
    return model.select(F.col("shorter").alias("gram"), (F.log2("p_a") - F.log2("p_r")).alias("ratio"))


def score_addresses(texts: DataFrame, ratios: DataFrame) -> DataFrame:
    """``texts`` (distinct, column ``text``) with ``score``, the mean ratio of their characters."""
    return (
        texts.select("text", F.explode(_grams(F.col("text"))).alias("gram")).join(small_side(ratios), "gram")
        .groupBy("text").agg(F.avg("ratio").alias("score")))


def best_threshold(scored: DataFrame) -> float:
    """The score that separates accepted from rejected addresses best, each side
    counting half: the largest such, in steps of 1/64 bit.  0 if a side is missing."""
    steps = scored.groupBy(F.floor(F.col("score") * 64).alias("step")).agg(
        F.count_if("accepted").alias("a"), F.count_if(~F.col("accepted")).alias("r"))
    below, whole = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    right = (F.try_divide(F.sum("r").over(below), F.sum("r").over(whole))
             - F.try_divide(F.sum("a").over(below), F.sum("a").over(whole)))
    best = steps.withColumn("right", right).filter("right > 0").agg(F.max(F.struct("right", "step"))["step"]).first()[0]
    return (best or 0) / 64


def judge(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``pages`` with ``host, path, rule, verdict, score`` for their ``url``.

    ``rule`` is the longest rule that fits (like ``net/``), else null.  Its verdict
    holds; all other pages get ``allow`` or ``block`` by ``score``, the models'
    difference in bits per character.  The models learn from the pages that rules
    decide.  A page without an address is judged as an empty one.  Columns of these
    names in ``pages`` are replaced.
    """
    host, path = host_and_path(F.col("url"))
    told = pages.drop("host", "path", "rule", "verdict", "score").withColumns({"host": host, "path": path}).withColumns({
        "rule": longest_rule(F.col("host"), F.col("path"), rules, lambda r: r.host + r.path),
        "_ruled": longest_rule(F.col("host"), F.col("path"), rules, lambda r: r.verdict), "_text": F.concat("host", "path")})
    # An address has one verdict, so pages that share one are judged once.
    texts = checkpointed(told.groupBy(F.col("_text").alias("text")).agg(F.first("_ruled").alias("ruled")))
    for_threshold = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    accepted = F.col("ruled") == "allow"
    ratios = checkpointed(character_ratios(texts.select("text", F.when(~for_threshold, accepted).alias("accepted"))))
    scores = checkpointed(score_addresses(texts, ratios))
    threshold = best_threshold(texts.filter(for_threshold & F.col("ruled").isNotNull()).withColumn("accepted", accepted).join(scores, "text"))
    passed = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return (
        told.join(scores, F.col("_text") == scores["text"]).drop(scores["text"])
        .withColumn("verdict", F.coalesce("_ruled", passed)).drop("_ruled", "_text"))


def judge_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verdict on every page's address: ``page_id, host, path, rule, verdict, score``."""
    pages = corpus_table(spark, base_dir, "pages").select("page_id", "url")
    return judge(pages).select("page_id", "host", "path", "rule", "verdict", "score")
