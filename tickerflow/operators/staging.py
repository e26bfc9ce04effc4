"""Staging models: cleaned trades and cleaned scored news.

Both are narrow transformations (filter and project), so they pipeline into
whatever reads them and never shuffle.  Row filters test the raw values and
run before any normalisation, so Parquet can skip data for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow import config
from tickerflow.functions import sentiment_numeric

STG_TRADES_COLUMNS = (
    "trade_id", "ticker", "action", "price", "volume", "bid", "ask", "spread_calculated",
    "trader_id", "trader_type", "order_type", "execution_latency_ms", "session",
    "event_timestamp", "ingested_at", "trade_date", "trade_hour", "trade_minute", "trade_value",
)

STG_NEWS_COLUMNS = (
    "article_id", "ticker", "headline", "news_source", "sentiment", "sentiment_score",
    "published_at", "ingested_at", "news_date", "news_hour", "sentiment_numeric",
)


def valid_trade() -> Column:
    """The staging rule for a trade, on raw values: positive price and volume,
    trade_id and ticker present.  NULL price or volume fails.

    Plain comparisons are used so that the rule reaches the Parquet reader
    as pushed filters; inside a filter a NULL comparison already fails.
    """
    return (
        (F.col("price") > 0)
        & (F.col("volume") > 0)
        & F.col("trade_id").isNotNull()
        & F.col("ticker").isNotNull()
    )


def valid_trades(raw: DataFrame) -> DataFrame:
    """Raw trades that pass the staging rule."""
    return raw.filter(valid_trade())


def priced_trade() -> Column:
    """The bar rule: positive price and volume; ids and tickers may be NULL."""
    return (F.col("price") > 0) & (F.col("volume") > 0)


def priced_trades(raw: DataFrame) -> DataFrame:
    """Trades that feed the minute bars."""
    return raw.filter(priced_trade())


def normalize_trades(df: DataFrame) -> DataFrame:
    """Upper-case the ticker and lower-case the enumerations; keep the rest."""
    return (
        df.withColumn("ticker", F.upper("ticker"))
        .withColumn("action", F.lower("action"))
        .withColumn("trader_type", F.lower("trader_type"))
        .withColumn("order_type", F.lower("order_type"))
        .withColumn("session", F.lower("session"))
    )


def with_trade_values(df: DataFrame) -> DataFrame:
    """Quoted spread ``ask - bid`` and ``trade_value = price * volume``."""
    return df.withColumn("spread_calculated", F.col("ask") - F.col("bid")).withColumn(
        "trade_value", F.col("price") * F.col("volume")
    )


def with_time_parts(df: DataFrame, ts: str, prefix: str, minute: bool = False) -> DataFrame:
    """UTC date and hour (and minute) of a timestamp column."""
    out = df.withColumn(f"{prefix}_date", F.to_date(F.col(ts))).withColumn(
        f"{prefix}_hour", F.hour(F.col(ts))
    )
    if minute:
        out = out.withColumn(f"{prefix}_minute", F.minute(F.col(ts)))
    return out


def stg_trades(raw_trades: DataFrame) -> DataFrame:
    """One row per valid landed trade, normalised, with spread, value and time
    parts.  Repeated rows and repeated trade_ids are kept."""
    out = valid_trades(raw_trades)
    out = normalize_trades(out)
    out = with_trade_values(out)
    out = with_time_parts(out, "event_timestamp", "trade", minute=True)
    return out.select(*STG_TRADES_COLUMNS)


def confident_news(raw_news: DataFrame, min_score: float = config.MIN_SENTIMENT_SCORE) -> DataFrame:
    """Scored news with an id, a headline and a confidence of at least ``min_score``."""
    return raw_news.filter(
        F.col("article_id").isNotNull()
        & F.col("headline").isNotNull()
        & (F.col("sentiment_score") >= min_score)
    )


def stg_news(raw_news: DataFrame, min_score: float = config.MIN_SENTIMENT_SCORE, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per confident scored row: upper-cased ticker, headline trimmed of
    spaces, lower-cased label, polarity from the raw label, UTC time parts.
    Columns named in ``keep`` are carried along."""
    return normalize_news(confident_news(raw_news, min_score), keep)


def normalize_news(news: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Upper-case the ticker, trim spaces (only) off the headline, lower-case
    the label, rename the outlet, and add polarity and UTC time parts.

    Polarity reads the raw label, so ``POSITIVE`` shows as ``positive`` but
    scores 0.
    """
    return news.select(
        "article_id",
        F.upper("ticker").alias("ticker"),
        F.trim("headline").alias("headline"),
        F.col("source").alias("news_source"),
        F.lower("sentiment").alias("sentiment"),
        "sentiment_score",
        "published_at",
        "ingested_at",
        F.to_date("published_at").alias("news_date"),
        F.hour("published_at").alias("news_hour"),
        sentiment_numeric(F.col("sentiment")).alias("sentiment_numeric"),
        *keep,
    )
