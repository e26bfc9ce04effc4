"""Market signals beside the marts: price outliers, minute-return volatility
and news bursts.

All three are aggregations over bounded groups (ticker-hours, or the bars of
one ticker-hour), so their windows and joins never gather a ticker's whole
history in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = ["ticker", "trade_date", "trade_hour"]

# A trade is an outlier when its price is this many percent away from the
# median price of its ticker-hour.
OUTLIER_PCT = 10.0

# A news hour is a burst when it has more than this multiple of the ticker's
# mean articles per news hour.
BURST_FACTOR = 3.0


def price_outlier_trades(trades: DataFrame, threshold_pct: float = OUTLIER_PCT) -> DataFrame:
    """Cleaned trades priced more than ``threshold_pct`` percent away from the
    exact median price of their ticker-hour.

    The medians are one row per ticker-hour, a table that grows with the time
    span only, so adaptive execution broadcasts it into the join back.
    """
    medians = trades.groupBy(*HOUR).agg(
        F.percentile("price", F.lit(0.5)).alias("hour_median_price"),
        F.count(F.lit(1)).alias("hour_trades"),
    )
    joined = trades.join(medians, HOUR)
    deviation = (F.col("price") - F.col("hour_median_price")) / F.col("hour_median_price") * 100
    return joined.select(
        "trade_id", "ticker", "event_timestamp", "trade_date", "trade_hour", "price", "volume",
        "hour_median_price", "hour_trades", deviation.alias("deviation_pct"),
    ).filter(F.abs(F.col("deviation_pct")) > threshold_pct)


def hourly_return_volatility(bars: DataFrame) -> DataFrame:
    """Minute-to-minute close returns within each ticker-hour.

    A return links a bar to the previous bar of the same ticker-hour, so
    the ``lag`` window is partitioned by ticker and hour and sorts at most
    sixty bars.  Hours with one bar give no returns and no row.
    """
    keyed = bars.filter(F.col("bar_timestamp").isNotNull())
    w = Window.partitionBy("ticker", "price_date", "price_hour").orderBy("bar_timestamp")
    prev = F.lag("close").over(w)
    returns = keyed.select(
        "ticker", "price_date", "price_hour",
        ((F.col("close") - prev) / prev * 100).alias("ret"),
    ).filter(F.col("ret").isNotNull())
    return returns.groupBy("ticker", "price_date", "price_hour").agg(
        F.count(F.lit(1)).alias("returns"),
        F.avg("ret").alias("mean_return_pct"),
        F.stddev_samp("ret").alias("volatility_pct"),
        F.max(F.abs("ret")).alias("max_abs_return_pct"),
    )


def news_burst_hours(news: DataFrame, hourly: DataFrame, factor: float = BURST_FACTOR) -> DataFrame:
    """Ticker-hours with more than ``factor`` times the ticker's mean articles
    per news hour, beside the hour's price move when it has bars.

    ``hourly`` is the hourly OHLCV roll-up of the bars.  The baseline is one
    aggregate per ticker, joined back to the ticker-hours.
    """
    per_hour = news.filter(F.col("news_date").isNotNull()).groupBy("ticker", "news_date", "news_hour").agg(
        F.count(F.lit(1)).alias("articles"),
        F.avg("sentiment_numeric").alias("avg_sentiment"),
    )
    baseline = per_hour.groupBy("ticker").agg(F.avg("articles").alias("mean_articles"))
    bursts = per_hour.join(baseline, "ticker").filter(F.col("articles") > F.lit(factor) * F.col("mean_articles"))
    prices = hourly.select(
        "ticker", F.col("price_date").alias("news_date"), F.col("price_hour").alias("news_hour"),
        ((F.col("hour_close") - F.col("hour_open")) / F.col("hour_open") * 100).alias("hour_change_pct"),
    )
    return bursts.join(prices, ["ticker", "news_date", "news_hour"], "left").select(
        "ticker", "news_date", "news_hour", "articles", "mean_articles", "avg_sentiment", "hour_change_pct",
    )
