"""Published tables, merges and backfills: reruns change nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tickerflow.operators.backfill import backfill_trades
from tickerflow.operators.dedup import dedup_scored_news
from tickerflow.operators.merge import merge_scored_news
from tickerflow.plans import jobs
from tickerflow.sources.tables import read_table
from tickerflow.sources.topic import decode_trades


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merge_is_idempotent_and_incremental(spark, odd_dir, tmp_path):
    raw = read_table(spark, odd_dir, "raw_news")
    cut = raw.agg(F.percentile_approx("ingested_at", 0.5)).first()[0]
    path = str(tmp_path / "news")
    merge_scored_news(raw.filter(F.col("ingested_at") <= cut), path)
    merge_scored_news(raw.filter(F.col("ingested_at") > cut), path)
    again = merge_scored_news(raw, path)
    assert same(again, dedup_scored_news(raw))


def test_backfill_rerun_adds_nothing(spark, odd_dir, tmp_path):
    messages = read_table(spark, odd_dir, "trade_messages")
    folder = str(tmp_path / "backfill")
    cut = messages.agg(F.percentile_approx("msg_offset", 0.6)).first()[0]
    first = backfill_trades(messages.filter(F.col("msg_offset") <= cut), folder)
    first_loaded = {(r.msg_partition, r.msg_offset): r.ingested_at for r in first.collect()}
    final = backfill_trades(messages, folder)
    final = backfill_trades(messages.filter(F.col("msg_offset") >= cut - 5), folder)
    assert same(final.drop("ingested_at"), decode_trades(messages))
    rows = {(r.msg_partition, r.msg_offset): r.ingested_at for r in final.collect()}
    assert all(rows[k] == v for k, v in first_loaded.items())


def test_build_marts_rerun_gives_identical_tables(spark, tables_dir):
    first = {r.model: r.row_count for r in jobs.build_marts(spark, tables_dir).collect()}
    snapshot = spark.table("mart_ticker_health")
    snapshot = spark.createDataFrame(snapshot.collect(), snapshot.schema)
    second = {r.model: r.row_count for r in jobs.build_marts(spark, tables_dir).collect()}
    assert first == second and len(first) == 7
    assert same(snapshot, spark.table("mart_ticker_health"))
    assert spark.table("stg_trades").count() == first["stg_trades"]


def test_enrich_copies_columns_and_tags(spark, tables_dir):
    raw = read_table(spark, tables_dir, "raw_headlines")
    now = dt.datetime(2024, 3, 6, 0, 0)
    out = jobs.enrich_headlines(spark, tables_dir, now=now)
    rows = out.collect()
    assert len(rows) == raw.filter("title is not null").count()
    assert all(r.ingested_at == now and r.sentiment in ("positive", "negative", "neutral")
               and 0.3333 <= r.sentiment_score <= 1 for r in rows)
    tags = {r.raw_id: r.ticker for r in jobs.tag_headline_tickers(spark, tables_dir).collect()}
    assert all(tags[r.article_id] == r.ticker for r in rows)


def test_offline_scorer_agrees_with_stored_labels(spark, medium_dir):
    """The stand-in scorer gives most stored headlines their stored label.  Its cue
    words occur in these headlines, so this says nothing of its quality on others."""
    from tickerflow.operators.sentiment import LexiconScorer

    news = read_table(spark, medium_dir, "raw_news").filter(
        F.col("headline").isNotNull() & (F.col("sentiment_score") >= 0.8))
    scored = LexiconScorer().score(news.withColumnRenamed("sentiment", "stored"), "headline")
    agree = scored.filter(F.lower("stored") == F.col("sentiment")).count() / scored.count()
    assert agree > 0.6


class VerbModel:
    """A made-up stand-in model for the test: probabilities by the headline's verb."""

    TABLE = {"surges": (0.95, 0.025, 0.025), "slumps": (0.05, 0.9, 0.05), "holds": (0.15, 0.15, 0.7)}

    def __call__(self):
        def predict(texts):
            out = []
            for t in texts:
                probs = (0.2, 0.2, 0.6)
                for verb, p in self.TABLE.items():
                    if verb in t.lower():
                        probs = p
                out.append(probs)
            return out

        return predict


def test_model_scorer_runs_batched_inference(spark):
    from tickerflow.operators.sentiment import ModelScorer, enrich_headlines
    from tickerflow.schemas import RAW_HEADLINES

    t = dt.datetime(2024, 3, 4, 12, 0)
    rows = [(f"h{i}", title, {"id": None, "name": "Wire"}, None, None, f"u{i}", None, t, None, t)
            for i, title in enumerate(["Nvidia surges", "Tesla slumps", "Apple holds", "Oil flat", None])]
    headlines = spark.createDataFrame(rows, RAW_HEADLINES).repartition(3)
    out = {r.article_id: r for r in enrich_headlines(headlines, ModelScorer(VerbModel(), batch_size=2)).collect()}
    assert sorted(out) == ["h0", "h1", "h2", "h3"]
    assert (out["h0"].sentiment, out["h0"].sentiment_score, out["h0"].ticker) == ("positive", 0.95, "NVDA")
    assert (out["h1"].sentiment, out["h1"].sentiment_score, out["h1"].ticker) == ("negative", 0.9, "TSLA")
    assert (out["h2"].sentiment, out["h3"].sentiment) == ("neutral", "neutral")


def test_onnx_model_scores_through_spark_with_truncation(spark, tmp_path):
    from tests.tiny_onnx import write_model
    from tickerflow.operators.sentiment import ModelScorer, default_scorer, enrich_headlines
    from tickerflow.schemas import RAW_HEADLINES

    model_dir = write_model(str(tmp_path / "model"))
    scorer = default_scorer(model_dir)
    assert isinstance(scorer, ModelScorer)
    t = dt.datetime(2024, 3, 4, 12, 0)
    # Made-up headlines; the last puts its only negative word past the 512-token cut.
    titles = ["Nvidia surges", "Tesla slumps", "Apple holds", "surges " + "word " * 600 + "slumps slumps"]
    rows = [(f"h{i}", title, {"id": None, "name": "Wire"}, None, None, f"u{i}", None, t, None, t)
            for i, title in enumerate(titles)]
    out = {r.article_id: r for r in enrich_headlines(spark.createDataFrame(rows, RAW_HEADLINES), scorer).collect()}
    assert [out[f"h{i}"].sentiment for i in range(4)] == ["positive", "negative", "neutral", "positive"]
    assert out["h0"].sentiment_score == round(out["h0"].sentiment_score, 4) and out["h0"].sentiment_score > 0.9
    assert out["h3"].headline == titles[3]
