"""Trading-behaviour aggregations over cleaned trades.

Every report here is a ``groupBy`` whose aggregates combine partially on the
map side (counts, sums, min/max, exact percentile state per distinct value),
so the shuffle carries one row per key per task however skewed the keys are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow import config
from tickerflow.functions import div0, value_sum, market_session, pct_of
from tickerflow.operators.bars import bar_vwap

HOUR_KEYS = ("ticker", "trade_date", "trade_hour")


def _count_where(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def volume_metrics() -> list[Column]:
    """Trade count; sum, mean and max of volume; total traded value."""
    return [
        F.count(F.lit(1)).alias("total_trades"),
        F.sum("volume").alias("total_volume"),
        F.avg("volume").alias("avg_trade_size"),
        F.max("volume").alias("max_trade_size"),
        F.sum("trade_value").alias("total_trade_value"),
    ]


def price_metrics() -> list[Column]:
    """Unweighted mean, min and max price; range is added after aggregation."""
    return [
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    ]


def hourly_vwap() -> list[Column]:
    """Volume-weighted average price, 0 when there is no volume."""
    return [div0(value_sum("price", "volume"), F.sum("volume")).alias("vwap")]


def _mix(column: str, values: tuple[str, ...], suffix: str) -> list[Column]:
    return [
        pct_of(_count_where(F.col(column) == v), F.count(F.lit(1))).alias(f"{v}{suffix}")
        for v in values
    ]


def trader_mix() -> list[Column]:
    """Retail, institutional and algo shares of the trade count, 0-100."""
    return _mix("trader_type", config.TRADER_TYPES, "_pct")


def order_mix() -> list[Column]:
    """Market, limit and stop shares of the trade count, 0-100."""
    return _mix("order_type", config.ORDER_TYPES, "_order_pct")


def buy_sell_pressure() -> list[Column]:
    """Buy and sell volume; their ratio is added after aggregation."""
    return [
        F.coalesce(F.sum(F.when(F.col("action") == "buy", F.col("volume"))), F.lit(0)).alias("buy_volume"),
        F.coalesce(F.sum(F.when(F.col("action") == "sell", F.col("volume"))), F.lit(0)).alias("sell_volume"),
    ]


def latency_metrics(q: float = config.LATENCY_QUANTILE) -> list[Column]:
    """Mean and exact, linearly interpolated percentile of latency.

    The interpolated value of integer latencies at 0.95 is a multiple of 0.05,
    so rounding to two places removes only floating-point noise.
    """
    return [
        F.avg("execution_latency_ms").alias("avg_latency_ms"),
        F.round(F.percentile("execution_latency_ms", F.lit(q)), 2).alias("p95_latency_ms"),
    ]


ACTIVITY_COLUMNS = (
    "ticker", "trade_date", "trade_hour", "total_trades", "total_volume", "avg_trade_size",
    "max_trade_size", "total_trade_value", "avg_price", "min_price", "max_price", "price_range",
    "vwap", "retail_pct", "institutional_pct", "algo_pct", "market_order_pct", "limit_order_pct",
    "stop_order_pct", "buy_volume", "sell_volume", "buy_sell_ratio", "avg_latency_ms",
    "p95_latency_ms",
)


def activity_aggregates() -> list[Column]:
    """All aggregates of the hourly activity mart, for one ``groupBy``."""
    return (
        volume_metrics() + price_metrics() + hourly_vwap() + trader_mix() + order_mix()
        + buy_sell_pressure() + latency_metrics()
    )


def finish_activity(grouped: DataFrame) -> DataFrame:
    """Derived columns of the activity mart, in its column order."""
    return grouped.withColumn("price_range", F.col("max_price") - F.col("min_price")).withColumn(
        "buy_sell_ratio", div0("buy_volume", "sell_volume")
    ).select(*ACTIVITY_COLUMNS)


def mart_trade_activity(trades: DataFrame) -> DataFrame:
    """Trading behaviour per ticker-hour from cleaned trades, in one shuffle."""
    return finish_activity(trades.groupBy(*HOUR_KEYS).agg(*activity_aggregates()))


def session_activity(trades: DataFrame) -> DataFrame:
    """Trades, volume, value, VWAP and algo share per ticker, day and session,
    with the session recomputed from the UTC event hour."""
    keyed = trades.withColumn("session", market_session("event_timestamp"))
    return keyed.groupBy("ticker", "trade_date", "session").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("volume").alias("volume"),
        F.sum("trade_value").alias("trade_value"),
        F.try_divide(value_sum("price", "volume"), F.sum("volume").cast("double")).alias("vwap"),
        pct_of(_count_where(F.col("trader_type") == "algo"), F.count(F.lit(1))).alias("algo_pct"),
    )


def quote_spread_profile(trades: DataFrame) -> DataFrame:
    """Quote quality per ticker-hour: spread size, crossed and missing quotes."""
    quoted = F.col("bid").isNotNull() & F.col("ask").isNotNull()
    spread = F.when(quoted, F.col("spread_calculated"))
    bps = F.when(quoted, F.try_divide(F.col("spread_calculated"), F.col("price")) * 10000)
    out = trades.groupBy(*HOUR_KEYS).agg(
        F.count(F.lit(1)).alias("trades"),
        _count_where(quoted).alias("quoted"),
        F.avg(spread).alias("mean_spread"),
        F.max(spread).alias("max_spread"),
        F.avg(bps).alias("mean_spread_bps"),
        _count_where(quoted & (F.col("ask") < F.col("bid"))).alias("crossed"),
    )
    return out.withColumn(
        "missing_quote_pct", pct_of(F.col("trades") - F.col("quoted"), F.col("trades"))
    )


def trader_activity(trades: DataFrame) -> DataFrame:
    """Per trader: trades, volume, value, distinct tickers and types, active
    span and share of all trades.

    The busiest trader makes a large share of all trades; the per-trader
    aggregates combine on the map side, and the distinct counts are taken
    over (trader, ticker) and (trader, type) pairs, which are few per trader.
    The grand total is a scalar subquery: a count over the same filtered
    scan, with no shuffle.
    """
    per_trader = trades.groupBy("trader_id").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("volume").alias("volume"),
        F.sum("trade_value").alias("trade_value"),
        F.count_distinct("ticker").alias("tickers"),
        F.count_distinct("trader_type").alias("trader_types"),
        F.min("event_timestamp").alias("first_trade"),
        F.max("event_timestamp").alias("last_trade"),
    )
    all_trades = trades.agg(F.count(F.lit(1))).scalar()
    return per_trader.select(
        "trader_id", "trades", "volume", "trade_value", "tickers", "trader_types",
        "first_trade", "last_trade",
        (F.col("trades") / all_trades).alias("share_of_trades"),
    )


def top_traders(trades: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` traders with the most volume per ticker and their volume share.

    Per-trader sums come from one aggregation; the ranking is a
    ``row_number`` window followed by ``<= k``, which Spark plans as a
    partial group limit before the shuffle, so each task sends at most ``k``
    rows per ticker and no ticker's traders are ever sorted in one task.
    """
    traders = trades.filter(F.col("trader_id").isNotNull()).groupBy("ticker", "trader_id").agg(
        F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("trades")
    )
    w = Window.partitionBy("ticker").orderBy(F.col("volume").desc(), F.col("trader_id").asc())
    ranked = traders.withColumn("trader_rank", F.row_number().over(w)).filter(F.col("trader_rank") <= k)
    totals = trades.groupBy("ticker").agg(F.sum("volume").alias("ticker_volume"))
    return ranked.join(totals, "ticker", "left").select(
        "ticker", F.col("trader_rank").cast("int").alias("trader_rank"), "trader_id", "volume",
        "trades", F.try_divide(F.col("volume").cast("double"), F.col("ticker_volume").cast("double")).alias("share"),
    )


def distinct_traders(trades: DataFrame) -> DataFrame:
    """Distinct traders and the top trader's share of trades per ticker-hour.

    The top share needs each trader's exact trade count, so the job first
    aggregates per (ticker-hour, trader) and then per ticker-hour.  The
    distinct count then comes exactly from the same pass at no extra cost;
    both stages combine on the map side, so a hot trader is pre-aggregated.
    """
    per_trader = trades.groupBy(*HOUR_KEYS, "trader_id").agg(F.count(F.lit(1)).alias("n"))
    return per_trader.groupBy(*HOUR_KEYS).agg(
        F.sum("n").alias("trades"),
        F.count("trader_id").alias("traders"),
        F.max(F.when(F.col("trader_id").isNotNull(), F.col("n"))).alias("top_n"),
    ).select(
        *HOUR_KEYS, "trades", "traders",
        (F.coalesce(F.col("top_n"), F.lit(0)).cast("double") / F.col("trades")).alias("top_trader_share"),
    )


def latency_quantiles(trades: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 95th and 99th percentile latency per trader type and
    hour, from Spark's mergeable quantile sketch (rank error 1/accuracy)."""
    rows = trades.filter(F.col("execution_latency_ms").isNotNull())
    q = F.percentile_approx("execution_latency_ms", [0.5, 0.95, 0.99], accuracy)
    out = rows.groupBy("trader_type", "trade_date", "trade_hour").agg(
        F.count(F.lit(1)).alias("rows"), q.alias("q")
    )
    return out.select(
        "trader_type", "trade_date", "trade_hour", "rows",
        F.col("q")[0].alias("p50_latency_ms"), F.col("q")[1].alias("p95_latency_ms"),
        F.col("q")[2].alias("p99_latency_ms"),
    )


def daily_ticker_summary(trades: DataFrame) -> DataFrame:
    """Daily OHLCV, VWAP, trade count and buy and sell volume per ticker."""
    order = F.struct("event_timestamp", "trade_id", "price")
    return trades.groupBy("ticker", "trade_date").agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("volume").alias("volume"),
        *bar_vwap(),
        F.count(F.lit(1)).alias("trades"),
        *buy_sell_pressure(),
    )


def trader_mix_by_ticker(trades: DataFrame) -> DataFrame:
    """Algo, retail and institutional shares of all trades per ticker."""
    total = F.count(F.lit(1))
    return trades.groupBy("ticker").agg(
        total.alias("total_trades"),
        *[pct_of(_count_where(F.col("trader_type") == t), total).alias(f"{t}_pct")
          for t in ("algo", "retail", "institutional")],
    )


def ingestion_lag_profile(raw_trades: DataFrame) -> DataFrame:
    """Row counts and arrival lag per upper-cased ticker and UTC event hour."""
    lag_us = F.unix_micros("ingested_at") - F.unix_micros("event_timestamp")
    rows = raw_trades.filter(F.col("event_timestamp").isNotNull()).select(
        F.upper("ticker").alias("ticker"),
        F.to_date("event_timestamp").alias("event_date"),
        F.hour("event_timestamp").alias("event_hour"),
        lag_us.alias("lag_us"),
    )
    out = rows.groupBy("ticker", "event_date", "event_hour").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_where(F.col("lag_us") > 60_000_000).alias("late_rows"),
        _count_where(F.col("lag_us") > 3_600_000_000).alias("very_late_rows"),
        F.sum("lag_us").alias("lag_sum"),
        F.count("lag_us").alias("lag_n"),
        F.max("lag_us").alias("lag_max"),
    )
    return out.select(
        "ticker", "event_date", "event_hour", "rows", "late_rows", "very_late_rows",
        (F.try_divide(F.col("lag_sum").cast("double"), F.col("lag_n").cast("double")) / 1e6).alias("mean_lag_seconds"),
        (F.col("lag_max").cast("double") / 1e6).alias("max_lag_seconds"),
    )
