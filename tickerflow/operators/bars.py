"""One-minute OHLCV bars and their hourly and daily roll-ups.

A bar is one ``groupBy`` over (upper-cased ticker, minute).  Open and close
come from ``min_by``/``max_by`` over a total order, so ties on the event time
are broken the same way on every run.  All aggregates combine partially on
the map side, so a hot ticker-minute never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow import config
from tickerflow.functions import value_sum, minute_start
from tickerflow.operators.staging import priced_trades

BAR_COLUMNS = (
    "ticker", "bar_timestamp", "price_date", "price_hour", "open", "high", "low", "close",
    "total_volume", "vwap", "trade_count",
)


def trade_order() -> Column:
    """Total order of trades within a bar: event time, then id (NULL first), then price."""
    return F.struct("event_timestamp", "trade_id", "price")


def bar_open_close() -> list[Column]:
    """Price of the first and the last trade of the group in trade order."""
    return [F.min_by("price", trade_order()).alias("open"), F.max_by("price", trade_order()).alias("close")]


def bar_range_volume() -> list[Column]:
    """Highest and lowest price, total volume and number of trades."""
    return [
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.sum("volume").alias("total_volume"),
        F.count(F.lit(1)).alias("trade_count"),
    ]


def bar_vwap() -> list[Column]:
    """Volume-weighted average price, ``sum(price * volume) / sum(volume)``, kept
    between the lowest and the highest price, which rounding could just cross."""
    mean = F.try_divide(value_sum("price", "volume"), F.sum("volume").cast("double"))
    within = F.greatest(F.min("price"), F.least(F.max("price"), mean))
    return [F.when(mean.isNotNull(), within).alias("vwap")]


def bar_aggregates() -> list[Column]:
    """Open, high, low, close, volume, VWAP and count of a group of trades."""
    return bar_open_close() + bar_range_volume() + bar_vwap()


def bars_from_trades(trades: DataFrame) -> DataFrame:
    """Minute bars of already filtered trades."""
    keyed = trades.select(
        F.upper("ticker").alias("ticker"),
        minute_start("event_timestamp").alias("bar_timestamp"),
        "event_timestamp", "trade_id", "price", "volume",
    )
    bars = keyed.groupBy("ticker", "bar_timestamp").agg(*bar_aggregates())
    return bars.select(
        "ticker",
        "bar_timestamp",
        F.to_date("bar_timestamp").alias("price_date"),
        F.hour("bar_timestamp").alias("price_hour"),
        "open", "high", "low", "close", "total_volume", "vwap", "trade_count",
    )


def stg_prices(raw_trades: DataFrame) -> DataFrame:
    """OHLCV, VWAP and trade count per ticker-minute from every priced trade.

    Trades without an id or ticker still count; NULL tickers form their own
    bars.  The ticker is upper-cased so that ``aapl`` and ``AAPL`` share a bar.
    """
    return bars_from_trades(priced_trades(raw_trades))


def hourly_ohlcv(bars: DataFrame) -> DataFrame:
    """Roll bars up to ticker-hours: first open, highest high, lowest low,
    last close, summed volume, and the number of bars for weighting."""
    return bars.groupBy("ticker", "price_date", "price_hour").agg(
        F.min_by("open", "bar_timestamp").alias("hour_open"),
        F.max("high").alias("hour_high"),
        F.min("low").alias("hour_low"),
        F.max_by("close", "bar_timestamp").alias("hour_close"),
        F.sum("total_volume").alias("hour_volume"),
        F.count(F.lit(1)).alias("n_bars"),
    )


def volume_spike(hourly: DataFrame, factor: int = config.SPIKE_FACTOR) -> DataFrame:
    """Flag hours whose volume exceeds ``factor`` times the ticker's baseline.

    The baseline is the mean hour volume over all of the ticker's hours, each
    hour weighted by its number of bars.  The comparison is done in integers,
    ``hour_volume * bars > factor * sum(hour_volume * bars)``, so it is exact.
    The window runs over hourly rows only, which grow with the time span and
    not with the trade count.
    """
    w = Window.partitionBy("ticker")
    weighted = F.sum(F.col("hour_volume") * F.col("n_bars")).over(w)
    bars = F.sum("n_bars").over(w)
    spike = F.col("hour_volume") * bars > F.lit(factor) * weighted
    return hourly.withColumn("volume_spike", F.coalesce(spike, F.lit(False)))


def late_trade(minutes: int = config.LATE_TRADE_MINUTES) -> Column:
    """True when a trade landed more than ``minutes`` after it happened."""
    lag = F.unix_micros("ingested_at") - F.unix_micros("event_timestamp")
    return F.coalesce(lag > minutes * 60 * 1_000_000, F.lit(False))


def late_bar_revisions(raw_trades: DataFrame, minutes: int = config.LATE_TRADE_MINUTES) -> DataFrame:
    """Bars that late trades change, with their on-time and final values.

    Both versions of a bar come from one ``groupBy``: the final aggregates
    over all trades and the on-time ones over trades that are not late,
    using conditional aggregates, so the trades are read and shuffled once.
    """
    priced = priced_trades(raw_trades).select(
        F.upper("ticker").alias("ticker"),
        minute_start("event_timestamp").alias("bar_timestamp"),
        "event_timestamp", "trade_id", "price", "volume",
        late_trade(minutes).alias("is_late"),
    )
    on_time = ~F.col("is_late")
    price_on_time = F.when(on_time, F.col("price"))
    volume_on_time = F.when(on_time, F.col("volume"))
    order_on_time = F.when(on_time, trade_order())
    grouped = priced.groupBy("ticker", "bar_timestamp").agg(
        F.count_if(F.col("is_late")).alias("late_trades"),
        F.count_if(on_time).alias("on_time_count"),
        F.max_by(price_on_time, order_on_time).alias("close_on_time"),
        F.max_by("price", trade_order()).alias("close_final"),
        F.try_divide(value_sum(price_on_time, volume_on_time),
                     F.sum(volume_on_time).cast("double")).alias("vwap_on_time"),
        F.try_divide(value_sum("price", "volume"), F.sum("volume").cast("double")).alias("vwap_final"),
        F.sum(volume_on_time).alias("volume_on_time"),
        F.sum("volume").alias("volume_final"),
    )
    return grouped.filter(F.col("late_trades") > 0).select(
        "ticker", "bar_timestamp", "late_trades", "on_time_count", "close_on_time", "close_final",
        "vwap_on_time", "vwap_final", "volume_on_time", "volume_final",
    )
