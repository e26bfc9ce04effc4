"""Profit and loss per trader and ticker, oldest shares closed first.

Whatever the order of buying and selling, the first share bought is matched with the first
share sold, the second with the second, and so on.  So no queue of lots is needed: the
shares closed are the first ``min(bought, sold)`` of each side, and all that counts is their
value.  Volumes are summed by hour first; running sums over single trades are only needed
in the one hour of a side in which its closed shares end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions import value_sum
from tickerflow.operators.bars import trade_order
from tickerflow.operators.dedup import dedup_raw_trades
from tickerflow.operators.staging import priced_trades, stg_trades

SIDE = ["trader_id", "ticker", "action"]


def attributed_trades(raw_trades: DataFrame) -> DataFrame:
    """Cleaned buys and sells with a trader and a time, each trade id once, by its first landed copy."""
    return stg_trades(dedup_raw_trades(raw_trades).drop("copies")).filter(
        F.col("trader_id").isNotNull() & F.col("event_timestamp").isNotNull() & F.col("action").isin("buy", "sell"))


def last_prices(raw_trades: DataFrame) -> DataFrame:
    """Per upper-cased ticker, the close of its latest dated minute bar, which is its last dated price."""
    dated = priced_trades(raw_trades).filter(F.col("event_timestamp").isNotNull())
    return dated.groupBy(F.upper("ticker").alias("ticker")).agg(F.max_by("price", trade_order()).alias("last_price"))


def value_of_first_shares(trades: DataFrame, hours: DataFrame) -> DataFrame:
    """Value of the first ``closed`` shares of each side, by event time and trade id.

    ``hours`` has the ``volume`` and ``value`` of each side and hour, and ``closed``.
    """
    earlier = Window.partitionBy(*SIDE).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    left = hours.withColumn("left", F.col("closed") - F.coalesce(F.sum("volume").over(earlier), F.lit(0))).filter("left > 0")
    whole = left.filter("volume <= left").select(*SIDE, "value")
    ends = left.filter("volume > left").select(*SIDE, "hour", "left")
    within = Window.partitionBy(*SIDE, "hour").orderBy("event_timestamp", "trade_id").rowsBetween(Window.unboundedPreceding, -1)
    split = trades.join(ends, [*SIDE, "hour"]).withColumn("left", F.col("left") - F.coalesce(F.sum("volume").over(within), F.lit(0)))
    part = split.filter("left > 0").select(*SIDE, (F.col("price") * F.least("volume", "left")).alias("value"))
    return whole.unionByName(part).groupBy(*SIDE).agg(F.sum("value").alias("closed_value"))


def trader_profit_and_loss(raw_trades: DataFrame) -> DataFrame:
    """Realised gains and open positions per trader and ticker.

    Each trade id counts once, by its first landed copy.  Sells beyond what was bought open
    short positions.  Open shares are valued at the ticker's last price.
    """
    trades = attributed_trades(raw_trades).select(
        *SIDE, "trade_id", "event_timestamp", "price", "volume", F.date_trunc("hour", "event_timestamp").alias("hour"))
    by_hour = trades.groupBy(*SIDE, "hour").agg(F.sum("volume").alias("volume"), value_sum("price", "volume").alias("value"))

    def side(column: str, action: str):
        return F.coalesce(F.sum(F.when(F.col("action") == action, F.col(column))), F.lit(0))

    totals = by_hour.groupBy("trader_id", "ticker").agg(
        side("volume", "buy").alias("bought"), side("volume", "sell").alias("sold"),
        (side("value", "sell") - side("value", "buy")).alias("earned"))
    totals = totals.withColumn("closed", F.least("bought", "sold"))
    both = by_hour.join(totals.filter("closed > 0").select("trader_id", "ticker", "closed"), ["trader_id", "ticker"])
    signed = F.when(F.col("action") == "sell", F.col("closed_value")).otherwise(-F.col("closed_value"))
    realised = value_of_first_shares(trades, both).groupBy("trader_id", "ticker").agg(F.sum(signed).alias("realised_pnl"))
    out = totals.join(realised, ["trader_id", "ticker"], "left").join(last_prices(raw_trades), "ticker", "left")
    gained = F.coalesce("realised_pnl", F.lit(0.0))
    position = F.col("bought") - F.col("sold")
    return out.select(
        "trader_id", "ticker", "bought", "sold", "closed", gained.alias("realised_pnl"), position.alias("position"), "last_price",
        (F.col("earned") - gained + position * F.col("last_price")).alias("open_pnl"))
