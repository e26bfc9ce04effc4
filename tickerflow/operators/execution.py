"""What execution costs: slippage against the minute's average price, and the move after."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.functions import minute_start, value_sum

GROUP = ["ticker", "trader_type", "order_type"]
MARK_MINUTES = 5


def execution_quality(trades: DataFrame, bars: DataFrame, mark_minutes: int = MARK_MINUTES) -> DataFrame:
    """Slippage and markout per ticker, trader type and order type.

    All trades of a minute share its average price and its later close.  So trades are
    summed up by minute before they meet the bars, and a busy ticker costs no more there
    than a quiet one.
    """
    side = F.when(F.col("action") == "buy", 1).otherwise(-1)
    rows = trades.filter(F.col("action").isin("buy", "sell") & F.col("event_timestamp").isNotNull()).select(
        *GROUP, minute_start("event_timestamp").alias("minute"), "price", "trade_value", (side * F.col("volume")).alias("signed"))
    minutes = rows.groupBy(*GROUP, "minute").agg(
        F.count(F.lit(1)).alias("trades"), F.sum("trade_value").alias("traded_value"),
        F.sum("signed").alias("signed"), value_sum("price", "signed").alias("signed_value"))
    at = bars.select("ticker", F.col("bar_timestamp").alias("minute"), "vwap")
    later = bars.select("ticker", F.timestamp_add("MINUTE", F.lit(-mark_minutes), "bar_timestamp").alias("minute"), "close")
    priced = minutes.join(at, ["ticker", "minute"], "left").join(later, ["ticker", "minute"], "left")
    marked = F.col("close").isNotNull()
    out = priced.groupBy(*GROUP).agg(
        F.sum("trades").alias("trades"), F.sum("traded_value").alias("traded_value"),
        F.sum(F.col("signed_value") - F.col("vwap") * F.col("signed")).alias("slippage_cost"),
        F.coalesce(F.sum(F.when(marked, F.col("trades"))), F.lit(0)).alias("marked"),
        F.sum(F.col("close") * F.col("signed") - F.when(marked, F.col("signed_value"))).alias("gain"),
        F.sum(F.when(marked, F.col("traded_value"))).alias("marked_value"))
    return out.select(
        *GROUP, "trades", "traded_value", "slippage_cost", (F.col("slippage_cost") / F.col("traded_value") * 10000).alias("slippage_bps"),
        "marked", (F.col("gain") / F.col("marked_value") * 10000).alias("markout_bps"))
