"""Answers to the questions the marts exist for: does sentiment lead price,
which tickers react to news, how AI news hours move AI stocks, and who trades.

Each is a small aggregation over a mart, so it costs one shuffle of mart rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow import config


# Decimal places at which two absolute slopes count as equal for ranking.
SLOPE_RANK_DECIMALS = 12


def _count_where(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def sentiment_hit_rate(stock_sentiment: DataFrame, horizons=config.HORIZONS_HOURS) -> DataFrame:
    """Per ticker and directional label: how often the label called the price
    direction among articles priced at each horizon."""
    directional = stock_sentiment.filter(F.col("sentiment").isin("positive", "negative"))
    aggs = [F.count(F.lit(1)).alias("articles")]
    for h in horizons:
        priced = F.col(f"pct_change_{h}hr").isNotNull()
        aggs += [
            _count_where(priced).alias(f"priced_{h}hr"),
            _count_where(priced & F.col(f"sentiment_correct_{h}hr")).alias(f"hits_{h}hr"),
        ]
    out = directional.groupBy("ticker", "sentiment").agg(*aggs)
    cols = ["ticker", "sentiment", "articles"]
    for h in horizons:
        out = out.withColumn(
            f"hit_rate_{h}hr", F.try_divide(F.col(f"hits_{h}hr").cast("double"), F.col(f"priced_{h}hr").cast("double"))
        )
        cols += [f"priced_{h}hr", f"hits_{h}hr", f"hit_rate_{h}hr"]
    return out.select(*cols)


def news_price_coverage(stock_sentiment: DataFrame) -> DataFrame:
    """Per ticker, how many articles find a bar at their minute and one and four
    hours later."""
    at = F.col("price_at_news").isNotNull()
    h1 = F.col("price_1hr_later").isNotNull()
    h4 = F.col("price_4hr_later").isNotNull()
    out = stock_sentiment.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("articles"),
        _count_where(at).alias("at_news"),
        _count_where(h1).alias("after_1hr"),
        _count_where(h4).alias("after_4hr"),
        _count_where(at & h1 & h4).alias("fully_priced"),
    )
    return out.withColumn("coverage_pct", F.lit(100.0) * F.col("fully_priced") / F.col("articles"))


def sentiment_lead(stock_sentiment: DataFrame, horizons=config.HORIZONS_HOURS) -> DataFrame:
    """Per label and horizon: priced articles, mean return, shares that fell
    and rose.  The horizons are unpivoted into rows, then grouped once."""
    stacked = stock_sentiment.select(
        "sentiment",
        F.explode(F.array(*[
            F.struct(F.lit(h).cast("int").alias("horizon_hours"), F.col(f"pct_change_{h}hr").alias("pct"))
            for h in horizons
        ])).alias("h"),
    ).select("sentiment", "h.horizon_hours", "h.pct").filter(F.col("pct").isNotNull())
    return stacked.groupBy("sentiment", "horizon_hours").agg(
        F.count(F.lit(1)).alias("priced_articles"),
        F.avg("pct").alias("mean_pct_change"),
        (_count_where(F.col("pct") < 0) / F.count(F.lit(1))).alias("share_fell"),
        (_count_where(F.col("pct") > 0) / F.count(F.lit(1))).alias("share_rose"),
    )


def sentiment_sensitivity(stock_sentiment: DataFrame) -> DataFrame:
    """Rank tickers by the absolute least-squares slope of one-hour return on
    polarity.  ``regr_slope`` is NULL when the polarity never varies; the rank
    counts tickers with a strictly larger absolute slope, where slopes equal
    to ``SLOPE_RANK_DECIMALS`` places are equal, so that floating-point noise
    from the summation order cannot split a tie."""
    rows = stock_sentiment.filter(
        F.col("pct_change_1hr").isNotNull() & (F.col("ticker") != config.GENERAL_TAG)
    )
    per_ticker = rows.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("pct_change_1hr", "sentiment_numeric").alias("slope"),
        F.avg("sentiment_numeric").alias("mean_polarity"),
    )
    # One row per ticker, so this window sorts a handful of rows.
    w = Window.orderBy(F.round(F.abs("slope"), SLOPE_RANK_DECIMALS).desc_nulls_last())
    return per_ticker.withColumn(
        "sensitivity_rank",
        F.when(F.col("slope").isNotNull(), F.rank().over(w)).cast("int"),
    )


def ai_news_impact(pulse: DataFrame, tickers=config.AI_IMPACT_TICKERS) -> DataFrame:
    """Mean next-hour close change of AI stocks, split by the major AI event
    flag of the hour.  Hours are sparse, so the next hour is found by an
    equi-join on the hour start plus one hour, not by ``lead``."""
    hours = pulse.filter(F.col("date").isNotNull() & F.col("hour").isNotNull()).select(
        F.timestamp_add("HOUR", F.col("hour"), F.col("date").cast("timestamp")).alias("hour_start"),
        "major_ai_event",
        F.explode(F.array(*[
            F.struct(F.lit(t).alias("ticker"), F.col(f"{t.lower()}_close").alias("close")) for t in tickers
        ])).alias("s"),
    ).select("hour_start", "major_ai_event", "s.ticker", "s.close").filter(F.col("close").isNotNull())
    later = hours.select(
        F.timestamp_add("HOUR", F.lit(-1), F.col("hour_start")).alias("hour_start"),
        "ticker", F.col("close").alias("close_later"),
    )
    moves = hours.join(later, ["hour_start", "ticker"], "inner").withColumn(
        "change", (F.col("close_later") - F.col("close")) / F.col("close") * 100
    )
    return moves.groupBy("ticker", "major_ai_event").agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg("change").alias("mean_next_hour_pct"),
        (_count_where(F.col("change") > 0) / F.count(F.lit(1))).alias("rose_share"),
    )


def outlet_reliability(stock_sentiment: DataFrame, horizons=config.HORIZONS_HOURS) -> DataFrame:
    """Per news outlet: its articles, and among its positive or negative
    articles priced at each horizon, how many called the direction, with the
    mean absolute one-hour move after its articles."""
    directional = F.col("sentiment").isin("positive", "negative")
    aggs = [F.count(F.lit(1)).alias("articles")]
    for h in horizons:
        priced = directional & F.col(f"pct_change_{h}hr").isNotNull()
        aggs += [
            _count_where(priced).alias(f"directional_{h}hr"),
            _count_where(priced & F.col(f"sentiment_correct_{h}hr")).alias(f"hits_{h}hr"),
        ]
    aggs.append(F.avg(F.abs("pct_change_1hr")).alias("mean_abs_move_1hr"))
    out = stock_sentiment.groupBy("news_source").agg(*aggs)
    cols = ["news_source", "articles"]
    for h in horizons:
        out = out.withColumn(f"hit_rate_{h}hr", F.try_divide(F.col(f"hits_{h}hr").cast("double"),
                                                             F.col(f"directional_{h}hr").cast("double")))
        cols += [f"directional_{h}hr", f"hits_{h}hr", f"hit_rate_{h}hr"]
    return out.select(*cols, "mean_abs_move_1hr")
