"""Data tests report injected faults; freshness grades its limits exactly."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.golden import NEWS, TRADES
from tickerflow.operators import bars, quality, staging
from tickerflow.schemas import RAW_NEWS, RAW_TRADES


def models_of(spark, trades, news):
    t, n = spark.createDataFrame(trades, RAW_TRADES), spark.createDataFrame(news, RAW_NEWS)
    return {"stg_trades": staging.stg_trades(t), "stg_news": staging.stg_news(n), "stg_prices": bars.stg_prices(t)}


def test_clean_models_pass(spark):
    report = quality.run_quality_checks(models_of(spark, TRADES, NEWS)).collect()
    assert len(report) == 13
    assert all(r.passed for r in report), [r for r in report if not r.passed]


def test_injected_faults_are_reported(spark):
    t0 = dt.datetime(2024, 1, 2, 9, 0, 0)
    # Made-up rows for the test: a repeated trade_id, an unknown and a padded
    # ticker, an upper-case type; a NULL action passes.
    bad_trades = TRADES + [
        ("t1", "NVDA", "buy", 100.0, 10, 99.99, 100.01, 0.02, "u", "retail", "market", 5, "regular", t0, t0),
        ("t10", "FB", None, 10.0, 1, None, None, None, "u", "retail", "market", 5, "regular", t0, t0),
        ("t11", "nvda ", "hold", 10.0, 1, None, None, None, "u", "ROBOT", "market", 5, "regular", t0, t0),
    ]
    bad_news = NEWS + [("n1", "NVDA", "Nvidia again", "Wire", t0, t0, "bullish", 0.9)]
    models = models_of(spark, bad_trades, bad_news)
    report = {(r.model, r.column_name, r.test): r.failures for r in quality.run_quality_checks(models).collect()}
    assert report[("stg_trades", "trade_id", "unique")] == 1
    assert report[("stg_trades", "ticker", "accepted_values")] == 2
    assert report[("stg_trades", "action", "accepted_values")] == 1
    assert report[("stg_trades", "trader_type", "accepted_values")] == 1
    assert report[("stg_news", "article_id", "unique")] == 1
    assert report[("stg_news", "sentiment", "accepted_values")] == 1
    assert report[("stg_prices", "ticker", "not_null")] == 0
    values = {(r.column_name, r.bad_value): r.rows for r in quality.accepted_values_failures(models).collect()}
    assert values == {("ticker", "FB"): 1, ("ticker", "NVDA "): 1, ("action", "hold"): 1,
                      ("trader_type", "robot"): 1, ("sentiment", "bullish"): 1}
    repeats = {(r.column_name, r.value): (r.rows, r.identical_rows)
               for r in quality.unique_failures(models).collect()}
    assert repeats == {("trade_id", "t1"): (2, False), ("article_id", "n1"): (2, False)}


@pytest.mark.parametrize("age, trades_status, news_status", [
    (59, "pass", "pass"), (60, "pass", "pass"), (61, "warn", "pass"), (300, "warn", "pass"),
    (301, "error", "pass"), (3601, "error", "warn"), (86400, "error", "warn"), (86401, "error", "error"),
    (-5, "pass", "pass"),
])
def test_freshness_limits(spark, age, trades_status, news_status):
    newest = dt.datetime(2024, 3, 5, 12, 0, 0)
    now = newest + dt.timedelta(seconds=age)
    t = spark.createDataFrame([(newest,), (newest - dt.timedelta(hours=1),)], "ingested_at timestamp")
    got = {r.source: r for r in quality.check_source_freshness({"trades": t, "news": t}, now).collect()}
    assert got["trades"].age_seconds == age
    assert (got["trades"].status, got["news"].status) == (trades_status, news_status)


def test_freshness_of_an_empty_source_is_an_error(spark):
    empty = spark.createDataFrame([], "ingested_at timestamp")
    nulls = spark.createDataFrame([(None,)], "ingested_at timestamp")
    got = {r.source: r for r in quality.check_source_freshness({"trades": empty, "news": nulls}).collect()}
    assert all(r.status == "error" and r.max_loaded_at is None and r.age_seconds is None for r in got.values())
