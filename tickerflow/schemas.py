"""Declared schemas of the landed tables.  Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 fields of a trade message, in the producer's key order.
TRADE_FIELDS = T.StructType(
    [
        T.StructField("trade_id", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("bid", T.DoubleType()),
        T.StructField("ask", T.DoubleType()),
        T.StructField("spread", T.DoubleType()),
        T.StructField("trader_id", T.StringType()),
        T.StructField("trader_type", T.StringType()),
        T.StructField("order_type", T.StringType()),
        T.StructField("execution_latency_ms", T.LongType()),
        T.StructField("session", T.StringType()),
        T.StructField("event_timestamp", T.TimestampType()),
    ]
)

TRADE_FIELD_NAMES = tuple(f.name for f in TRADE_FIELDS.fields)

RAW_TRADES = T.StructType(
    TRADE_FIELDS.fields + [T.StructField("ingested_at", T.TimestampType())]
)

RAW_TRADE_COLUMNS = tuple(f.name for f in RAW_TRADES.fields)

TRADE_MESSAGES = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("topic", T.StringType()),
        T.StructField("msg_timestamp", T.TimestampType()),
        T.StructField("payload", T.BinaryType()),
    ]
)

NEWS_SOURCE = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("name", T.StringType())]
)

RAW_HEADLINES = T.StructType(
    [
        T.StructField("raw_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("source", NEWS_SOURCE),
        T.StructField("author", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("url_to_image", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("content", T.StringType()),
        T.StructField("extracted_at", T.TimestampType()),
    ]
)

RAW_NEWS = T.StructType(
    [
        T.StructField("article_id", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("headline", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("sentiment_score", T.DoubleType()),
    ]
)

RAW_NEWS_COLUMNS = tuple(f.name for f in RAW_NEWS.fields)

# Schemas of the landed tables by name.
TABLES = {
    "raw_trades": RAW_TRADES,
    "trade_messages": TRADE_MESSAGES,
    "raw_headlines": RAW_HEADLINES,
    "raw_news": RAW_NEWS,
}
