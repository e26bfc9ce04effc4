"""The question queries on a few made-up mart rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tickerflow.operators import signals
from tickerflow.plans import insights

DAY = dt.date(2024, 3, 4)
ARTICLES = "ticker string, news_source string, sentiment string, sentiment_numeric int, price_at_news double, price_1hr_later double, " \
           "price_4hr_later double, pct_change_1hr double, pct_change_4hr double, sentiment_correct_1hr boolean, sentiment_correct_4hr boolean"


@pytest.fixture(scope="module")
def articles(spark):
    return spark.createDataFrame([
        ("NVDA", "Wire", "positive", 1, 100.0, 102.0, 99.0, 2.0, -1.0, True, False),
        ("NVDA", "Wire", "negative", -1, 100.0, 104.0, None, 4.0, None, False, False),
        ("NVDA", "Post", "neutral", 0, 100.0, 100.0, 100.0, 0.0, 0.0, False, False),
        ("SPY", "Post", "positive", 1, 50.0, 49.5, 51.0, -1.0, 2.0, False, True),
        ("SPY", "Post", "positive", 1, None, 51.0, 51.0, None, None, False, False),
        ("META", "Post", "negative", -1, 10.0, 9.0, None, -10.0, None, True, False),
        ("META", "Post", "positive", 1, 10.0, 12.0, None, 20.0, None, True, False),
        ("GENERAL", None, "neutral", 0, None, None, None, None, None, False, False),
    ], ARTICLES)


def rows(df, keys):
    return {tuple(r[:keys]): tuple(r)[keys:] for r in df.collect()}


def test_sentiment_lead(articles):
    got = rows(insights.sentiment_lead(articles), 2)
    assert got == {
        ("positive", 1): (3, pytest.approx(7.0), pytest.approx(1 / 3), pytest.approx(2 / 3)), ("positive", 4): (2, 0.5, 0.5, 0.5),
        ("negative", 1): (2, -3.0, 0.5, 0.5), ("neutral", 1): (1, 0.0, 0.0, 0.0), ("neutral", 4): (1, 0.0, 0.0, 0.0)}


def test_sentiment_sensitivity(articles):
    got = rows(insights.sentiment_sensitivity(articles), 1)
    # NVDA: returns 2, 4 and 0 for polarities 1, -1 and 0; META: 20 and -10 for 1 and -1.
    assert got == {("META",): (2, pytest.approx(15.0), 0.0, 1), ("NVDA",): (3, pytest.approx(-1.0), 0.0, 2), ("SPY",): (1, None, 1.0, None)}


def test_ai_news_impact(spark):
    hours = [(DAY, 22, 100.0, 10.0, True), (DAY, 23, 110.0, None, False), (DAY + dt.timedelta(days=1), 0, 99.0, 12.0, False),
             (DAY + dt.timedelta(days=1), 2, 50.0, 12.0, False), (None, None, 1.0, 1.0, True)]
    pulse = spark.createDataFrame([(d, h, n, m, None, e) for d, h, n, m, e in hours],
                                  "date date, hour int, nvda_close double, msft_close double, amzn_close double, major_ai_event boolean")
    got = rows(insights.ai_news_impact(pulse), 2)
    assert got == {("NVDA", True): (1, pytest.approx(10.0), 1.0), ("NVDA", False): (1, pytest.approx(-10.0), 0.0)}


def test_hit_rate_and_coverage(articles):
    hits = rows(insights.sentiment_hit_rate(articles), 2)
    assert hits[("NVDA", "positive")] == (1, 1, 1, 1.0, 1, 0, 0.0)
    assert hits[("SPY", "positive")] == (2, 1, 0, 0.0, 1, 1, 1.0)
    assert hits[("META", "negative")] == (1, 1, 1, 1.0, 0, 0, None) and len(hits) == 5
    cover = rows(insights.news_price_coverage(articles), 1)
    assert cover == {("NVDA",): (3, 3, 3, 2, 2, pytest.approx(200 / 3)), ("SPY",): (2, 1, 2, 2, 1, 50.0),
                     ("META",): (2, 2, 2, 0, 0, 0.0), ("GENERAL",): (1, 0, 0, 0, 0, 0.0)}


def test_outlet_reliability(articles):
    got = rows(insights.outlet_reliability(articles), 1)
    assert got[("Wire",)] == (2, 2, 1, 0.5, 1, 0, 0.0, 3.0)
    assert got[("Post",)] == (5, 3, 2, pytest.approx(2 / 3), 1, 1, 1.0, pytest.approx(31 / 4))
    assert got[(None,)] == (1, 0, 0, None, 0, 0, None, None)


def test_hourly_return_volatility(spark):
    at = lambda h, m: dt.datetime(2024, 3, 4, h, m)
    bars = spark.createDataFrame([("SPY", t, DAY, t.hour, c) for t, c in (
        (at(9, 0), 100.0), (at(9, 5), 110.0), (at(9, 6), 99.0), (at(10, 0), 50.0))], "ticker string, bar_timestamp timestamp, price_date date, price_hour int, close double")
    got = rows(signals.hourly_return_volatility(bars), 3)
    assert got == {("SPY", DAY, 9): (2, pytest.approx(0.0, abs=1e-9), pytest.approx(200**0.5), pytest.approx(10.0))}


def test_news_burst_hours(spark):
    news = spark.createDataFrame([("SPY", DAY, 9, 1)] * 13 + [("SPY", DAY, h, -1) for h in (10, 11, 12, 13)] + [("SPY", None, None, 1)],
                                 "ticker string, news_date date, news_hour int, sentiment_numeric int")
    hourly = spark.createDataFrame([("SPY", DAY, 9, 100.0, 105.0)], "ticker string, price_date date, price_hour int, hour_open double, hour_close double")
    # 17 articles in five hours: a mean of 3.4.
    assert rows(signals.news_burst_hours(news, hourly), 3) == {("SPY", DAY, 9): (13, pytest.approx(3.4), 1.0, pytest.approx(5.0))}
