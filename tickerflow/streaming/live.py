"""Live views over landed trades and scored news.

* ``stream_minute_bars``: one-minute bars, each appended once its minute can no
  longer change; trades landing more than ten minutes late are left out.
  When a finite input ends, ``open_minute_bars`` gives the bars still open.
* ``stream_trade_activity``: the hourly activity mart as a stateful
  aggregation in update mode; each micro-batch upserts only the hours its
  trades touched.
* ``dedup_trade_stream`` and ``stream_news_sentiment``: keep the first row
  per key across the whole stream, remembering seen keys in the output
  itself, so a restart resumes with the same memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tickerflow import config
from tickerflow.functions import sentiment_numeric
from tickerflow.operators.activity import HOUR_KEYS, activity_aggregates, finish_activity
from tickerflow.operators.bars import bars_from_trades, late_trade
from tickerflow.operators.dedup import first_landed_order
from tickerflow.operators.news import hourly_sentiment
from tickerflow.operators.staging import priced_trade, stg_trades
from tickerflow.schemas import RAW_NEWS, RAW_NEWS_COLUMNS, RAW_TRADE_COLUMNS, RAW_TRADES
from tickerflow.streaming.epochs import read_epochs, write_epoch

MINUTE = 60_000_000
CLOSED_SCHEMA = StructType([StructField("until", LongType())])


def closed_until(spark: SparkSession, table: str, epoch: int | None = None) -> int:
    """Up to when (in microseconds) the minutes of ``table`` were closed before
    ``epoch``, or by all epochs; 0 if none was."""
    marks = read_epochs(spark, f"{table}-closed", CLOSED_SCHEMA)
    if marks is None:
        return 0
    if epoch is not None:
        marks = marks.filter(F.col("epoch") == epoch - 1)
    return marks.agg(F.max("until")).first()[0] or 0


def minute_bars(trades: DataFrame, after: int, until: int, minutes: int = config.LATE_TRADE_MINUTES) -> DataFrame:
    """Bars of the trades that are not late in the minutes from ``after`` to
    ``until``, both whole minutes in microseconds.  The bounds reach the scan."""
    at = F.col("event_timestamp")
    rows = trades.filter(at < F.timestamp_micros(F.lit(until)))
    if after:
        rows = rows.filter(at >= F.timestamp_micros(F.lit(after)))
    return bars_from_trades(rows.filter(priced_trade() & ~late_trade(minutes)))


def open_minute_bars(trades: DataFrame, after: int, minutes: int = config.LATE_TRADE_MINUTES) -> DataFrame:
    """Bars still open when the minutes up to ``after`` are closed, and those of
    trades without an event time, which never close.  They are final when no more
    trades land."""
    at = F.col("event_timestamp")
    rows = trades.filter(at.isNull() | (at >= F.timestamp_micros(F.lit(after)))) if after else trades
    return bars_from_trades(rows.filter(priced_trade() & ~late_trade(minutes)))


def minute_bars_batch(landed: Callable[[], DataFrame], table: str, minutes: int = config.LATE_TRADE_MINUTES):
    """``foreachBatch`` function that closes minutes by landing time.

    A minute is closed once trades land that are ``minutes`` past its end: whatever
    lands for it later is late.  Event times play no part, so a trade dated ahead
    closes nothing.
    """

    def run(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        after = closed_until(spark, table, epoch)
        newest = batch.agg(F.max(F.unix_micros("ingested_at"))).first()[0] or 0
        until = max(after, (newest // MINUTE - minutes) * MINUTE)
        if until > after:
            write_epoch(minute_bars(landed(), after, until, minutes), table, epoch)
        write_epoch(spark.range(1).select(F.lit(until).cast("long").alias("until")), f"{table}-closed", epoch)

    return run


def stream_minute_bars(trades: DataFrame, landed: Callable[[], DataFrame], table: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Append each bar to ``table`` once its minute is closed.  ``landed`` gives the
    table that ``trades`` streams, as it is when called."""
    trigger = trigger or {"processingTime": "10 seconds"}
    return (
        trades.writeStream.foreachBatch(minute_bars_batch(landed, table))
        .option("checkpointLocation", checkpoint).trigger(**trigger).start()
    )


def activity_upsert_batch(table: str):
    def run(batch: DataFrame, epoch: int) -> None:
        if batch.isEmpty():
            return
        write_epoch(batch, table, epoch)

    return run


def trade_activity_updates(trades: DataFrame) -> DataFrame:
    """Streaming hourly activity aggregates of cleaned trades.

    No watermark: late trades still update their hour, and the state holds
    one entry per ticker-hour, which grows with the time span only.
    """
    return finish_activity(stg_trades(trades).groupBy(*HOUR_KEYS).agg(*activity_aggregates()))


def stream_trade_activity(trades: DataFrame, table: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Upsert the touched ticker-hours of the activity mart each micro-batch."""
    trigger = trigger or {"processingTime": "1 minute"}
    return (
        trade_activity_updates(trades).writeStream.outputMode("update")
        .foreachBatch(activity_upsert_batch(table))
        .option("checkpointLocation", checkpoint).trigger(**trigger).start()
    )


def dedup_batch(table: str):
    """``foreachBatch`` function keeping the first row of each trade_id.

    Within the batch, ``min_by`` under the landing order picks each id's
    first copy with map-side combining; ids already kept by earlier epochs
    are removed with a left anti join against the output.
    """

    def run(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        keyed = batch.filter(F.col("trade_id").isNotNull())
        first = keyed.groupBy("trade_id").agg(
            F.min_by(F.struct(*RAW_TRADE_COLUMNS), first_landed_order()).alias("row")
        ).select(*[F.col("row")[c].alias(c) for c in RAW_TRADE_COLUMNS])
        kept = read_epochs(spark, table, RAW_TRADES, before=epoch)
        if kept is not None:
            first = first.join(kept.select("trade_id").filter(F.col("trade_id").isNotNull()), "trade_id", "left_anti")
        out = first.unionByName(batch.filter(F.col("trade_id").isNull()).select(*RAW_TRADE_COLUMNS))
        write_epoch(out, table, epoch)

    return run


def dedup_trade_stream(trades: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each trade_id's first row to the deduplicated table; rows
    without a trade_id pass through."""
    trigger = trigger or {"processingTime": "1 minute"}
    return (
        trades.writeStream.foreachBatch(dedup_batch(table))
        .option("checkpointLocation", checkpoint).trigger(**trigger).start()
    )


COUNTED_SCHEMA = StructType(RAW_NEWS.fields)


def news_sentiment_batch(counted_table: str):
    """``foreachBatch`` function counting each article once, by its first row.

    The first row has the smallest ``ingested_at`` (ties: greatest score);
    articles counted by earlier epochs are removed with a left anti join.
    """

    def run(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        order = F.struct(F.unix_micros("ingested_at").alias("t"), (-F.col("sentiment_score")).alias("s"),
                         F.col("headline").alias("h"))
        first = batch.filter(F.col("article_id").isNotNull()).groupBy("article_id").agg(
            F.min_by(F.struct(*RAW_NEWS_COLUMNS), order).alias("row")
        ).select(*[F.col("row")[c].alias(c) for c in RAW_NEWS_COLUMNS])
        seen = read_epochs(spark, counted_table, COUNTED_SCHEMA, before=epoch)
        if seen is not None:
            first = first.join(seen.select("article_id"), "article_id", "left_anti")
        write_epoch(first, counted_table, epoch)

    return run


def stream_news_sentiment(news: DataFrame, counted_table: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Record each article's first scoring as scored news lands."""
    trigger = trigger or {"processingTime": "1 minute"}
    return (
        news.writeStream.foreachBatch(news_sentiment_batch(counted_table))
        .option("checkpointLocation", checkpoint).trigger(**trigger).start()
    )


def hourly_news_sentiment(counted: DataFrame, min_score: float = config.MIN_SENTIMENT_SCORE) -> DataFrame:
    """Hourly sentiment per ticker over counted articles passing the staging rules."""
    rows = counted.filter(
        F.col("headline").isNotNull() & F.coalesce(F.col("sentiment_score") >= min_score, F.lit(False))
    ).select(
        F.upper("ticker").alias("ticker"),
        F.to_date("published_at").alias("news_date"),
        F.hour("published_at").alias("news_hour"),
        F.lower("sentiment").alias("sentiment"),
        "sentiment_score",
        sentiment_numeric(F.col("sentiment")).alias("sentiment_numeric"),
    )
    return hourly_sentiment(rows)
