"""Research on prices and news: does sentiment pay, how fast do prices react, what moves together.

All of it works on hourly news, minute bars and hourly bars, which grow with the time span
and the number of tickers, not with the number of trades.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LAGS = 60


def _correlation(a: str, b: str) -> Column:
    """Pearson correlation, NULL for fewer than two rows or if either side has a single value."""
    varies = (F.min(a) != F.max(a)) & (F.min(b) != F.max(b))
    # ``corr`` itself fails where a side is constant.
    return F.when(varies, F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b)))


def backtest_sentiment_signal(news: DataFrame, hourly: DataFrame) -> DataFrame:
    """Positions that follow the news of the hour before, with returns, running total and drawdown.

    ``hourly`` has ``ticker, price_date, price_hour, hour_open`` and ``hour_close``.  An
    article counts once, when it first landed, so news known later never changes a position.
    """
    first = news.groupBy("article_id").agg(F.min_by(
        F.struct("ticker", "sentiment_numeric", "ingested_at"), F.struct("ingested_at", "sentiment_score", "headline")).alias("a")).select("a.*")
    next_hour = F.timestamp_add("HOUR", F.lit(1), F.date_trunc("hour", "ingested_at"))
    signals = first.groupBy("ticker", next_hour.alias("held_from")).agg(F.signum(F.sum("sentiment_numeric")).cast("int").alias("position"))
    hours = hourly.select("ticker", F.timestamp_add("HOUR", F.col("price_hour"), F.col("price_date").cast("timestamp")).alias("held_from"),
                          F.col("hour_open").alias("entry_price"), F.col("hour_close").alias("exit_price"))
    held = signals.filter("position != 0").join(hours, ["ticker", "held_from"]).withColumn(
        "return_pct", F.col("position") * (F.col("exit_price") - F.col("entry_price")) / F.col("entry_price") * 100)
    so_far = Window.partitionBy("ticker").orderBy("held_from").rowsBetween(Window.unboundedPreceding, 0)
    held = held.withColumn("cumulative_pct", F.sum("return_pct").over(so_far))
    peak = F.greatest(F.lit(0.0), F.max("cumulative_pct").over(so_far))
    return held.select("ticker", "held_from", "position", "entry_price", "exit_price", "return_pct", "cumulative_pct",
                       (peak - F.col("cumulative_pct")).alias("drawdown_pct"))


def sentiment_price_lag(news: DataFrame, bars: DataFrame, lags: int = LAGS) -> DataFrame:
    """Per ticker and lag in minutes, how the polarity of news hours goes with the price
    change over the hour that begins so long after them.

    The hourly change from each bar is found once; a news hour then looks up one per lag.
    """
    dated = bars.filter("bar_timestamp is not null").select("ticker", F.col("bar_timestamp").alias("minute"), "close")
    hour_before = F.timestamp_add("HOUR", F.lit(-1), F.col("minute"))
    later = dated.select("ticker", hour_before.alias("minute"), F.col("close").alias("later"))
    changes = dated.join(later, ["ticker", "minute"]).select("ticker", "minute", ((F.col("later") - F.col("close")) / F.col("close") * 100).alias("change"))
    hours = news.filter("published_at is not null").groupBy("ticker", F.date_trunc("hour", "published_at").alias("hour")).agg(
        F.avg("sentiment_numeric").alias("polarity"))
    lagged = hours.join(dated.select("ticker").distinct(), "ticker", "left_semi").select(
        "ticker", "polarity", "hour", F.explode(F.sequence(F.lit(0), F.lit(lags))).alias("lag_minutes"))
    priced = lagged.withColumn("minute", F.timestamp_add("MINUTE", F.col("lag_minutes") + 60, F.col("hour"))).join(changes, ["ticker", "minute"], "left")
    known = F.when(F.col("change").isNotNull(), F.col("polarity"))
    return priced.withColumn("polarity", known).groupBy("ticker", "lag_minutes").agg(
        F.count("change").alias("hours"), _correlation("polarity", "change").alias("correlation"))


def ticker_return_correlation(hourly: DataFrame) -> DataFrame:
    """Correlation of hourly returns for every two tickers that have returns in a common hour."""
    at = F.timestamp_add("HOUR", F.col("price_hour"), F.col("price_date").cast("timestamp"))
    closes = hourly.select("ticker", at.alias("hour"), F.col("hour_close").alias("close")).filter("ticker is not null and hour is not null")
    before = closes.select("ticker", F.timestamp_add("HOUR", F.lit(1), F.col("hour")).alias("hour"), F.col("close").alias("before"))
    returns = closes.join(before, ["ticker", "hour"]).select("ticker", "hour", ((F.col("close") - F.col("before")) / F.col("before") * 100).alias("change"))
    a, b = (returns.select(F.col("ticker").alias(f"ticker_{x}"), "hour", F.col("change").alias(f"change_{x}")) for x in "ab")
    return a.join(b, "hour").filter("ticker_a < ticker_b").groupBy("ticker_a", "ticker_b").agg(
        F.count(F.lit(1)).alias("hours"), _correlation("change_a", "change_b").alias("correlation"))
