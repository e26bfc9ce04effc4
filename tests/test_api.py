"""The building blocks around the jobs: single data tests, appends, model
publication, source scans and the topic stream reader."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.golden import frames
from tickerflow.operators.quality import check_accepted_values, check_not_null, check_unique
from tickerflow.operators.staging import STG_NEWS_COLUMNS, stg_news, stg_trades
from tickerflow.schemas import RAW_NEWS, RAW_TRADES, TRADE_MESSAGES
from tickerflow.sources.sinks import append_news, append_trades, materialize, stamp_ingested_at
from tickerflow.sources.tables import read_source, read_table
from tickerflow.sources.topic import REASONS
from tickerflow.streaming.ingest import read_trade_stream


def test_single_data_tests(spark):
    trades, news = frames(spark)
    clean = stg_trades(trades)
    assert check_not_null(clean, "trade_id").count() == 0
    assert check_unique(clean.unionByName(clean.limit(1)), "trade_id").collect()[0].rows == 2
    assert check_accepted_values(clean, "action", ("buy",)).collect()[0].bad_value == "sell"
    assert tuple(stg_news(news).columns) == STG_NEWS_COLUMNS


def test_appends_partition_by_event_date_and_skip_empty_batches(spark, tmp_path):
    trades, news = frames(spark)
    path = str(tmp_path / "raw_trades")
    append_trades(trades.limit(0), path)
    assert not os.path.exists(path)
    append_trades(trades, path)
    append_trades(trades, path)
    assert os.listdir(path) and any(d.startswith("event_date=2024-01-02") for d in os.listdir(path))
    assert spark.read.schema(RAW_TRADES).parquet(path).count() == 2 * trades.count()
    news_path = str(tmp_path / "raw_news")
    append_news(news.limit(0), news_path)
    append_news(news, news_path)
    assert spark.read.schema(RAW_NEWS).parquet(news_path).count() == news.count()


def test_materialize_views_and_tables(spark, tmp_path):
    trades, _ = frames(spark)
    view = materialize(stg_trades(trades), "api_view", "view")
    assert spark.table("api_view").count() == view.count() == 7
    table = materialize(stg_trades(trades), "api_table", "table", folder=str(tmp_path))
    assert table.count() == 7 and os.path.isdir(tmp_path / "api_table")


def test_stamp_and_read_source(spark, tables_dir):
    now = dt.datetime(2024, 3, 6, 1, 2, 3)
    stamped = stamp_ingested_at(read_source(spark, tables_dir, "news").drop("ingested_at"), now)
    assert stamped.filter(F.col("ingested_at") != F.lit(now)).count() == 0
    assert read_source(spark, tables_dir, "trades").count() == read_table(spark, tables_dir, "raw_trades").count()


def test_trade_stream_reads_landed_messages(spark, tables_dir, tmp_path):
    landed = str(tmp_path / "topic")
    read_table(spark, tables_dir, "trade_messages").write.parquet(landed)
    stream = read_trade_stream(spark, "parquet", {"maxFilesPerTrigger": "1"}, path=landed)
    assert stream.isStreaming and stream.columns == TRADE_MESSAGES.fieldNames()
    query = stream.writeStream.format("memory").queryName("landed_messages").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("landed_messages").count() == read_table(spark, tables_dir, "trade_messages").count()
    assert REASONS == ("bad_encoding", "bad_json", "missing_key", "wrong_type", "bad_timestamp")


def test_tables_read_from_file_or_folder_layout(spark, tables_dir, tmp_path):
    from tickerflow.sources.tables import read_table_stream

    base = str(tmp_path / "landed")
    read_table(spark, tables_dir, "raw_news").write.partitionBy("sentiment").parquet(f"{base}/raw_news")
    folder = read_table(spark, base, "raw_news")
    assert folder.count() == read_table(spark, tables_dir, "raw_news").count()
    stream = read_table_stream(spark, base, "raw_news")
    query = stream.writeStream.format("memory").queryName("landed_news").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("landed_news").count() == folder.count()
