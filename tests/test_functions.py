"""Column helpers at their boundaries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickerflow.functions import div0, is_ai_stock, major_ai_event, market_session, sentiment_numeric, tag_ticker
from tickerflow.operators.bars import volume_spike

# Made-up headlines for the test, each with the tag the keyword rule gives.
TAG_CASES = [
    ("Apple sues Tesla", "AAPL"),
    ("Nvidia revenue soars", "TSLA"),
    ("Nvidia faces lawsuit", "AMZN"),
    ("Pharmacy chain closes", "AAPL"),
    ("Gold keeps climbing", "MSFT"),
    ("Meta shares lead market", "SPY"),
    ("Metal prices rise", "META"),
    ("S&P closes flat", "SPY"),
    ("Oil holds steady", "GENERAL"),
    ("Stocks said to rise", "GENERAL"),
    ("TIM COOK speaks", "AAPL"),
    ("tim\tcook speaks", "GENERAL"),
]


@pytest.mark.parametrize("title, ticker", TAG_CASES)
def test_tag_ticker(spark, title, ticker):
    row = spark.createDataFrame([(title,)], "t string").select(tag_ticker("t").alias("x")).first()
    assert row.x == ticker


def test_tag_matches_python_rule_on_headlines(spark, tables_dir):
    from tickerflow import config
    from tickerflow.sources.tables import read_table

    def rule(text):
        low = text.lower()
        for ticker, words in config.TICKER_KEYWORDS:
            if any(w in low for w in words):
                return ticker
        return config.GENERAL_TAG

    rows = read_table(spark, tables_dir, "raw_headlines").filter("title is not null").select(
        "title", tag_ticker("title").alias("t")).collect()
    assert rows and all(r.t == rule(r.title) for r in rows)


@pytest.mark.parametrize("hour, session", [(3, "after_hours"), (4, "pre_market"), (8, "pre_market"),
                                           (9, "regular"), (15, "regular"), (16, "after_hours"),
                                           (0, "after_hours"), (23, "after_hours")])
def test_market_session_hours(spark, hour, session):
    ts = dt.datetime(2024, 3, 9, hour, 59, 59)
    row = spark.createDataFrame([(ts,)], "ts timestamp").select(market_session("ts").alias("s")).first()
    assert row.s == session


def test_div0_and_flags(spark):
    df = spark.createDataFrame([(1.0, 0.0, 3, "NVDA", "POSITIVE"), (1.0, 4.0, 4, None, "negative"),
                                (None, 2.0, None, "AAPL", None)],
                               "a double, b double, n int, t string, s string")
    rows = df.select(div0("a", "b").alias("d"), major_ai_event("n").alias("m"), is_ai_stock("t").alias("ai"),
                     sentiment_numeric("s").alias("p")).collect()
    assert [r.d for r in rows] == [0.0, 0.25, None]
    assert [r.m for r in rows] == [False, True, False]
    assert [r.ai for r in rows] == [True, False, False]
    assert [r.p for r in rows] == [0, -1, 0]


def test_volume_spike_boundary(spark):
    # Baseline of ticker X: (100*1 + 50*2 + 25*1) / 4 = 56.25; 2x = 112.5.
    hourly = spark.createDataFrame(
        [("X", 1, 100, 1), ("X", 2, 50, 2), ("X", 3, 25, 1), ("Y", 1, 10, 1), ("Y", 2, 10, 1)],
        "ticker string, price_hour int, hour_volume bigint, n_bars bigint")
    flags = {(r.ticker, r.price_hour): r.volume_spike for r in volume_spike(hourly).collect()}
    assert flags[("X", 1)] is False
    exact = spark.createDataFrame([("Z", 1, 20, 1), ("Z", 2, 5, 1), ("Z", 3, 5, 1), ("Z", 4, 10, 1)],
                                  "ticker string, price_hour int, hour_volume bigint, n_bars bigint")
    # Baseline 10, so hour 1 is exactly twice the baseline: not a spike.
    assert {r.price_hour: r.volume_spike for r in volume_spike(exact).collect()}[1] is False


def test_market_session_in_another_zone(spark):
    # 13:30 UTC is 08:30 in New York in March before daylight saving: pre-market there.
    ts = dt.datetime(2024, 3, 4, 13, 30)
    row = spark.createDataFrame([(ts,)], "ts timestamp").select(
        market_session("ts").alias("utc"), market_session("ts", "America/New_York").alias("ny")).first()
    assert (row.utc, row.ny) == ("regular", "pre_market")
