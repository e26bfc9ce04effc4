"""Headline and scored-news operators: extraction, tagging, sentiment
summaries and the news connector profile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow import config
from tickerflow.functions import contains_any, pct_of, tag_ticker


def _count_where(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def extract_headlines(raw_headlines: DataFrame) -> DataFrame:
    """The four columns the scorer needs, for every headline with a title.

    Only ``raw_id``, ``title``, ``source.name`` and ``published_at`` are read,
    so the scan prunes the wide text columns and the nested struct.
    """
    return raw_headlines.filter(F.col("title").isNotNull()).select(
        "raw_id", "title", F.col("source.name").alias("source_name"), "published_at"
    )


def unscored_headlines(raw_headlines: DataFrame, raw_news: DataFrame) -> DataFrame:
    """Headlines with a title whose id is not yet an article id of the news
    table: the scoring job's work list.  A left anti join on the id."""
    scored = raw_news.select(F.col("article_id").alias("raw_id")).filter(F.col("raw_id").isNotNull())
    return extract_headlines(raw_headlines).join(scored, "raw_id", "left_anti")


def tag_headline_tickers(raw_headlines: DataFrame) -> DataFrame:
    """Each titled headline with the first ticker whose keyword it contains."""
    return raw_headlines.filter(F.col("title").isNotNull()).select(
        "raw_id", "title", tag_ticker("title").alias("ticker")
    )


def retag_scored_news(raw_news: DataFrame) -> DataFrame:
    """Scored rows whose stored ticker differs from the current keyword rule."""
    tagged = raw_news.filter(F.col("headline").isNotNull()).select(
        "article_id", "ingested_at", "headline", "ticker", tag_ticker("headline").alias("new_ticker")
    )
    return tagged.filter(~F.col("ticker").eqNullSafe(F.col("new_ticker")))


def dedup_headlines(raw_headlines: DataFrame) -> DataFrame:
    """One landed row per story url, its first sync (ties: smallest raw_id).

    A ``groupBy(url)`` with ``min_by`` over the whole row combines copies on
    the map side, so an often re-landed story never gathers in one task.
    Rows without a url are stories of their own.
    """
    cols = raw_headlines.columns
    keyed = raw_headlines.filter(F.col("url").isNotNull())
    first = keyed.groupBy("url").agg(
        F.min_by(F.struct(*cols), F.struct("extracted_at", "raw_id")).alias("row"),
        F.count(F.lit(1)).alias("landings"),
    ).select(*[F.col("row")[c].alias(c) for c in cols], "landings")
    loose = raw_headlines.filter(F.col("url").isNull()).withColumn("landings", F.lit(1).cast("bigint"))
    return first.unionByName(loose)


def sentiment_summary(news: DataFrame, keys: list[str]) -> DataFrame:
    """Mean polarity and confidence and label counts of confident news."""
    return news.groupBy(*keys).agg(
        F.avg("sentiment_numeric").alias("avg_sentiment"),
        F.avg("sentiment_score").alias("avg_sentiment_score"),
        _count_where(F.col("sentiment") == "positive").alias("positive_count"),
        _count_where(F.col("sentiment") == "negative").alias("negative_count"),
        _count_where(F.col("sentiment") == "neutral").alias("neutral_count"),
        F.count(F.lit(1)).alias("total_articles"),
    )


def hourly_sentiment(news: DataFrame) -> DataFrame:
    """Sentiment summary per ticker and UTC publication hour."""
    return sentiment_summary(news, ["ticker", "news_date", "news_hour"])


def daily_news_sentiment(news: DataFrame) -> DataFrame:
    """Daily article counts and sentiment mix per ticker."""
    total = F.count(F.lit(1))
    return news.groupBy("ticker", "news_date").agg(
        total.alias("articles"),
        F.count_distinct("article_id").alias("distinct_articles"),
        *[pct_of(_count_where(F.col("sentiment") == s), total).alias(f"{s}_pct")
          for s in config.SENTIMENT_LABELS],
        F.avg("sentiment_numeric").alias("avg_sentiment"),
        F.avg("sentiment_score").alias("avg_confidence"),
    )


def ai_news(news: DataFrame) -> DataFrame:
    """Confident news about AI: an AI ticker, or an AI term in the headline."""
    return news.filter(
        F.coalesce(F.col("ticker").isin(list(config.AI_TICKERS)), F.lit(False))
        | contains_any("headline", config.AI_NEWS_TERMS)
    )


def ai_mentions(news: DataFrame) -> DataFrame:
    """Per UTC hour of AI news: articles, mentions of four names, mean
    polarity and confidence."""
    return ai_news(news).groupBy(
        F.col("news_date").alias("date"), F.col("news_hour").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("total_ai_articles"),
        *[_count_where(contains_any("headline", [t])).alias(f"{t}_mentions")
          for t in config.AI_MENTION_TERMS],
        F.avg("sentiment_numeric").alias("avg_ai_sentiment"),
        F.avg("sentiment_score").alias("avg_confidence"),
    )


def news_source_profile(raw_headlines: DataFrame) -> DataFrame:
    """Per outlet: rows, distinct stories, missing or removed titles, mean
    landing delay and first and last landing."""
    delay_us = F.unix_micros("extracted_at") - F.unix_micros("published_at")
    out = raw_headlines.groupBy(F.col("source.name").alias("source_name")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("url").alias("stories"),
        _count_where(F.col("title").isNull()).alias("null_titles"),
        _count_where(F.col("title") == "[Removed]").alias("removed_titles"),
        F.sum(delay_us).alias("delay_sum"),
        F.count(delay_us).alias("delay_n"),
        F.min("extracted_at").alias("first_landed"),
        F.max("extracted_at").alias("last_landed"),
    )
    return out.select(
        "source_name", "rows", "stories", "null_titles", "removed_titles",
        (F.try_divide(F.col("delay_sum").cast("double"), F.col("delay_n").cast("double")) / 1e6).alias("mean_delay_seconds"),
        "first_landed", "last_landed",
    )
