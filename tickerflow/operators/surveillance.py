"""Market surveillance: trades that look like wash trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.operators.positions import attributed_trades

WASH_MINUTES = 10


def wash_trade_candidates(raw_trades: DataFrame, minutes: int = WASH_MINUTES) -> DataFrame:
    """Trades for which the same trader traded the other way, in the same ticker at the same
    price, at most ``minutes`` minutes before or after, with the number and volume of those.

    A sliding window per trader, ticker and price adds up both sides, so no pairs are formed.
    """
    reach = minutes * 60_000_000
    near = Window.partitionBy("trader_id", "ticker", "price").orderBy(F.unix_micros("event_timestamp")).rangeBetween(-reach, reach)

    def other_side(of_buys, of_sells):
        return F.when(F.col("action") == "buy", of_sells).otherwise(of_buys)

    count = lambda action: F.count_if(F.col("action") == action).over(near)
    volume = lambda action: F.sum(F.when(F.col("action") == action, F.col("volume"))).over(near)
    return attributed_trades(raw_trades).select(
        "trade_id", "trader_id", "ticker", "action", "price", "volume", "event_timestamp",
        other_side(count("buy"), count("sell")).alias("opposite_trades"),
        other_side(volume("buy"), volume("sell")).alias("opposite_volume"),
    ).filter("opposite_trades > 0")
