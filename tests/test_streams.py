"""Streams equal their batch counterparts, across restarts and replays.

Each test lands a table as several files in a folder of its own, runs the
stream with an available-now trigger, lands more files, and restarts from
the same checkpoint.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickerflow.operators import bars, dedup, news, sentiment
from tickerflow.operators.activity import mart_trade_activity
from tickerflow.operators.staging import stg_trades
from tickerflow.schemas import RAW_HEADLINES, RAW_NEWS, RAW_TRADES, TRADE_MESSAGES
from tickerflow.sources.tables import read_table
from tickerflow.sources.topic import decode_trades
from tickerflow.streaming import ingest, live, scoring
from tickerflow.streaming.epochs import latest_per_key, read_epochs, with_epoch

NOW = {"availableNow": True}


def land(df, folder, name):
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def split_by(df, column):
    cut = df.agg(F.percentile_approx(column, 0.5)).first()[0]
    return df.filter(F.col(column) <= cut), df.filter(F.col(column) > cut)


def test_ingest_resumes_without_loss_or_repeats(spark, odd_dir, tmp_path):
    messages = read_table(spark, odd_dir, "trade_messages")
    first, second = split_by(messages, "msg_offset")
    src = str(tmp_path / "topic")
    land(first, src, "part1")
    paths = ingest.ingest_paths(str(tmp_path / "out"))

    def start():
        stream = spark.readStream.schema(TRADE_MESSAGES).option("recursiveFileLookup", "true").parquet(src)
        run(ingest.ingest_trade_stream(stream, paths["trades"], paths["quarantine"], paths["checkpoint"], NOW))

    start()
    land(second, src, "part2")
    start()
    start()
    table = read_epochs(spark, paths["trades"], RAW_TRADES).select(*RAW_TRADES.fieldNames())
    expected = decode_trades(messages, keep_position=False)
    assert same(table.drop("ingested_at"), expected)
    quarantined = read_epochs(spark, paths["quarantine"],
                              StructType(TRADE_MESSAGES.fields + [StructField("reason", StringType())]))
    assert quarantined.count() + table.count() == messages.count()


def test_dedup_stream_survives_restart(spark, odd_dir, tmp_path):
    trades = read_table(spark, odd_dir, "raw_trades")
    first, second = split_by(trades, "ingested_at")
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    land(first, src, "part1")

    def start():
        stream = spark.readStream.schema(RAW_TRADES).option("recursiveFileLookup", "true").parquet(src)
        run(live.dedup_trade_stream(stream, out, ck, NOW))

    start()
    land(second, src, "part2")
    start()
    got = read_epochs(spark, out, RAW_TRADES).select(*RAW_TRADES.fieldNames())
    assert same(got, dedup.dedup_raw_trades(trades).drop("copies"))


def test_activity_stream_equals_batch_mart(spark, tables_dir, tmp_path):
    trades = read_table(spark, tables_dir, "raw_trades")
    first, second = split_by(trades, "ingested_at")
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    land(first, src, "part1")

    def start():
        stream = spark.readStream.schema(RAW_TRADES).option("recursiveFileLookup", "true").parquet(src)
        run(live.stream_trade_activity(stream, out, ck, NOW))

    start()
    land(second, src, "part2")
    start()
    schema = with_epoch(mart_trade_activity(stg_trades(trades)).schema)
    got = latest_per_key(spark.read.schema(schema).parquet(out), ["ticker", "trade_date", "trade_hour"])
    want = mart_trade_activity(stg_trades(trades))
    cols = want.columns
    got_rows = {tuple(r[c] for c in cols[:3]): r for r in got.collect()}
    want_rows = {tuple(r[c] for c in cols[:3]): r for r in want.collect()}
    assert got_rows.keys() == want_rows.keys()
    for k, w in want_rows.items():
        g = got_rows[k]
        for c in cols:
            assert g[c] == pytest.approx(w[c], rel=1e-12) if isinstance(w[c], float) else g[c] == w[c], (k, c)


def test_minute_bars_drop_too_late_trades(spark, tmp_path):
    # Made-up trades: one on time, one landing 30 minutes late, one in a later minute.
    t0 = dt.datetime(2024, 3, 4, 10, 0, 15)
    rows = [
        ("a", "NVDA", "buy", 10.0, 1, None, None, None, "u", "algo", "market", 1, "regular", t0, t0),
        ("b", "NVDA", "buy", 12.0, 1, None, None, None, "u", "algo", "market", 1, "regular",
         t0 + dt.timedelta(seconds=5), t0 + dt.timedelta(minutes=30)),
        ("c", "NVDA", "buy", 11.0, 1, None, None, None, "u", "algo", "market", 1, "regular",
         t0 + dt.timedelta(minutes=20), t0 + dt.timedelta(minutes=21)),
    ]
    trades = spark.createDataFrame(rows, RAW_TRADES)
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    land(trades, src, "part1")
    stream = spark.readStream.schema(RAW_TRADES).option("recursiveFileLookup", "true").parquet(src)
    run(live.stream_minute_bars(stream, lambda: trades, out, ck, NOW))
    emitted = {r.bar_timestamp: r for r in spark.read.parquet(out).collect()}
    still_open = {r.bar_timestamp: r for r in live.open_minute_bars(trades, live.closed_until(spark, out)).collect()}
    assert not emitted.keys() & still_open.keys()
    got = {**emitted, **still_open}
    first = got[dt.datetime(2024, 3, 4, 10, 0)]
    assert (first.trade_count, first.close) == (1, 10.0)
    batch = {r.bar_timestamp: r for r in bars.stg_prices(trades).collect()}
    assert batch[dt.datetime(2024, 3, 4, 10, 0)].trade_count == 2
    assert got[dt.datetime(2024, 3, 4, 10, 20)].trade_count == 1


def test_minute_bar_stream_and_close_equal_batch_bars_of_on_time_trades(spark, odd_dir, tmp_path):
    trades = read_table(spark, odd_dir, "raw_trades")
    first, second = split_by(trades, "ingested_at")
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    # A trade dated ten hours ahead must not close the minutes before it.
    ahead = first.limit(1).withColumns({"event_timestamp": F.expr("ingested_at + interval 10 hours"), "trade_id": F.lit("ahead"),
                                        "price": F.lit(10.0), "volume": F.lit(1).cast("long")})
    trades = trades.unionByName(ahead := spark.createDataFrame(ahead.collect(), RAW_TRADES))
    landed = lambda: spark.read.schema(RAW_TRADES).option("recursiveFileLookup", "true").parquet(src)

    def start():
        stream = spark.readStream.schema(RAW_TRADES).option("recursiveFileLookup", "true") \
            .option("maxFilesPerTrigger", "1").parquet(src)
        run(live.stream_minute_bars(stream, landed, out, ck, NOW))

    land(first.unionByName(ahead), src, "part1")
    start()
    start()
    land(second, src, "part2")
    start()
    start()
    emitted = read_epochs(spark, out, bars.stg_prices(trades).schema).drop("epoch")
    assert emitted.count() > 0
    final = emitted.unionByName(live.open_minute_bars(trades, live.closed_until(spark, out)))
    on_time = trades.filter(~bars.late_trade())
    assert same(final, bars.stg_prices(on_time))


def test_scoring_stream_scores_each_article_once(spark, tables_dir, tmp_path):
    headlines = read_table(spark, tables_dir, "raw_headlines")
    prior = read_table(spark, tables_dir, "raw_news")
    src = str(tmp_path / "src")
    paths = scoring.scoring_paths(str(tmp_path / "out"))
    first, second = split_by(headlines, "extracted_at")
    land(first, src, "part1")

    def start():
        stream = spark.readStream.schema(RAW_HEADLINES).option("recursiveFileLookup", "true").parquet(src)
        run(scoring.score_news_stream(stream, paths["scored"], paths["checkpoint"], sentiment.LexiconScorer(),
                                      prior_news=lambda: prior, trigger=NOW))

    start()
    land(second, src, "part2")
    land(headlines, src, "again")
    start()
    scored = read_epochs(spark, paths["scored"], RAW_NEWS)
    assert scored.groupBy("article_id").count().filter("count > 1").count() == 0
    expected = news.unscored_headlines(headlines, prior).select(F.col("raw_id").alias("article_id"))
    assert same(scored.select("article_id"), expected)


def test_news_sentiment_stream_counts_articles_once(spark, odd_dir, tmp_path):
    raw = read_table(spark, odd_dir, "raw_news")
    first, second = split_by(raw, "ingested_at")
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    land(first, src, "part1")

    def start():
        stream = spark.readStream.schema(RAW_NEWS).option("recursiveFileLookup", "true").parquet(src)
        run(live.stream_news_sentiment(stream, out, ck, NOW))

    start()
    land(second, src, "part2")
    start()
    counted = read_epochs(spark, out, live.COUNTED_SCHEMA)
    assert counted.groupBy("article_id").count().filter("count > 1").count() == 0
    assert counted.select("article_id").distinct().count() == raw.select("article_id").distinct().count()


def test_replayed_epoch_keeps_its_committed_output(spark, tmp_path):
    from tickerflow.streaming.epochs import write_epoch

    table = str(tmp_path / "t")
    first = spark.createDataFrame([(1,), (2,)], "x int")
    write_epoch(first, table, 0)
    write_epoch(spark.createDataFrame([(9,)], "x int"), table, 0)
    write_epoch(spark.createDataFrame([(3,)], "x int"), table, 1)
    got = sorted((r.x, r.epoch) for r in spark.read.parquet(table).collect())
    assert got == [(1, 0), (2, 0), (3, 1)]


def test_a_half_written_epoch_is_replaced_by_its_replay(spark, tmp_path):
    from tickerflow.streaming.epochs import write_epoch

    table, rows = str(tmp_path / "t"), spark.createDataFrame([(1,), (2,)], "x int")
    rows.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table}/epoch=0")
    write_epoch(rows, table, 0)
    assert sorted(r.x for r in spark.read.parquet(table).collect()) == [1, 2]
