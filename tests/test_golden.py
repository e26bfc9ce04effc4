"""The hand-worked case: every model on a few trades and articles."""

from __future__ import annotations

import pytest

from tests.golden import frames, at
from tickerflow.operators.activity import mart_trade_activity
from tickerflow.operators.bars import stg_prices
from tickerflow.operators.staging import stg_news, stg_trades


@pytest.fixture(scope="module")
def models(spark):
    trades, news = frames(spark)
    return {
        "trades": stg_trades(trades),
        "news": stg_news(news),
        "bars": stg_prices(trades),
    }


def by(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def test_staging_filters(models):
    assert sorted(r.trade_id for r in models["trades"].collect()) == ["t1", "t2", "t3", "t4", "t5", "t6", "t7"]
    news = by(models["news"].collect(), "article_id")
    assert sorted(news) == [("n1",), ("n2",), ("n3",), ("n5",)]
    assert news[("n5",)].sentiment == "positive" and news[("n5",)].sentiment_numeric == 0


def test_minute_bars(models):
    bars = by(models["bars"].collect(), "ticker", "bar_timestamp")
    assert len(bars) == 5
    b = bars[("NVDA", at(10, 0, 0))]
    assert (b.open, b.high, b.low, b.close, b.total_volume, b.trade_count) == (100, 104, 98, 102, 100, 4)
    assert b.vwap == pytest.approx(101.6)
    assert bars[("AAPL", at(10, 0, 0))].trade_count == 1


def test_trade_activity(models):
    rows = by(mart_trade_activity(models["trades"]).collect(), "trade_hour")
    assert sorted(rows) == [(10,), (11,), (14,)]
    h = rows[(10,)]
    assert (h.total_trades, h.total_volume, h.max_trade_size) == (5, 200, 100)
    assert h.avg_trade_size == pytest.approx(40)
    assert h.total_trade_value == pytest.approx(20260)
    assert (h.avg_price, h.min_price, h.max_price, h.price_range) == (101, 98, 104, 6)
    assert h.vwap == pytest.approx(101.3)
    assert (h.retail_pct, h.institutional_pct, h.algo_pct) == (40, 20, 40)
    assert (h.market_order_pct, h.limit_order_pct, h.stop_order_pct) == (60, 20, 20)
    assert (h.buy_volume, h.sell_volume) == (130, 70)
    assert h.buy_sell_ratio == pytest.approx(13 / 7)
    assert h.avg_latency_ms == pytest.approx(146)
    assert h.p95_latency_ms == pytest.approx(360)
    assert rows[(11,)].buy_sell_ratio == 0 and rows[(14,)].buy_sell_ratio == 0
