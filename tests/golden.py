"""A small hand-worked trade and news set, all on 2024-01-02, with its
expected model outputs worked out by hand.  The rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from tickerflow.schemas import RAW_NEWS, RAW_TRADES

DAY = dt.date(2024, 1, 2)


def at(hh: int, mm: int, ss: int) -> dt.datetime:
    return dt.datetime(2024, 1, 2, hh, mm, ss)


def _trade(tid, ticker, action, price, volume, trader_type, order_type, latency, ts):
    return (tid, ticker, action, float(price), volume, float(price) - 0.01, float(price) + 0.01, 0.02,
            "u-" + (tid or "none"), trader_type, order_type, latency, "regular", ts,
            ts + dt.timedelta(seconds=1))


TRADES = [
    _trade("t1", "NVDA", "buy", 100, 10, "retail", "market", 100, at(10, 0, 5)),
    _trade("t2", "NVDA", "SELL", 104, 30, "Algo", "limit", 10, at(10, 0, 20)),
    _trade("t3", "NVDA", "buy", 98, 20, "institutional", "market", 200, at(10, 0, 40)),
    _trade("t4", "NVDA", "sell", 102, 40, "retail", "stop", 400, at(10, 0, 55)),
    _trade("t5", "NVDA", "buy", 101, 100, "algo", "market", 20, at(10, 30, 0)),
    _trade("t6", "NVDA", "buy", 107.1, 50, "retail", "market", 60, at(11, 0, 10)),
    _trade("t7", "NVDA", "sell", 96.9, 20, "retail", "limit", 80, at(14, 0, 30)),
    _trade("t8", "NVDA", "buy", 0, 10, "retail", "market", 50, at(10, 0, 30)),
    _trade("t9", "NVDA", "buy", 500, 0, "retail", "market", 50, at(10, 0, 31)),
    _trade(None, "AAPL", "buy", 180, 5, "retail", "market", 70, at(10, 0, 0)),
]


def _news(aid, ticker, headline, sentiment, score, ts):
    return (aid, ticker, headline, "Wire", ts, ts + dt.timedelta(minutes=5), sentiment, score)


NEWS = [
    _news("n1", "NVDA", "Nvidia unveils GPU", "positive", 0.9, at(10, 0, 30)),
    _news("n2", "NVDA", "Nvidia chips delayed", "negative", 0.7, at(10, 15, 0)),
    _news("n3", "GENERAL", "Rain hits crops", "neutral", 0.5, at(12, 0, 0)),
    _news("n4", "NVDA", "Nvidia slips", "negative", 0.4999, at(10, 0, 10)),
    _news("n5", "AAPL", "Apple rallies", "POSITIVE", 0.8, at(10, 0, 59)),
]


def frames(spark):
    return spark.createDataFrame(TRADES, RAW_TRADES), spark.createDataFrame(NEWS, RAW_NEWS)
