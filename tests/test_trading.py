"""Trading and research queries against plain Python over the same rows."""

import datetime as dt
import math
import statistics
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from tickerflow.operators.surveillance import wash_trade_candidates
from tickerflow.plans import jobs
from tickerflow.schemas import RAW_TRADES

HOUR, MINUTE = dt.timedelta(hours=1), dt.timedelta(minutes=1)


@pytest.fixture(scope="module", params=["tables_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def landed(spark, tables):
    """Bars, news and cleaned trades as plain rows."""
    return {name: getattr(jobs, name)(spark, tables).collect() for name in ("stg_prices", "stg_news", "stg_trades")}


def close_to(got, want, keys):
    """Rows by key, equal up to rounding."""
    got = {tuple(r[:keys]): tuple(r)[keys:] for r in got}
    assert set(got) == set(want)
    for key, values in want.items():
        assert got[key] == pytest.approx(values, rel=1e-6, abs=1e-6, nan_ok=True), key


def correlation(pairs):
    a, b = zip(*pairs) if pairs else ((), ())
    return statistics.correlation(a, b) if len(set(a)) > 1 and len(set(b)) > 1 else None


def same_correlations(got, want, keys):
    got = {tuple(r[:keys]): tuple(r)[keys:] for r in got}
    assert set(got) == set(want)
    for key, pairs in want.items():
        n, value = got[key]
        expected = correlation(pairs)
        assert n == len(pairs) and (value is None) == (expected is None), key
        assert value is None or math.isclose(value, expected, abs_tol=1e-6), key


def attributed(spark, tables):
    return [r for r in jobs.dedup_raw_trades(spark, tables).collect() if r.trade_id and r.ticker and r.trader_id and r.event_timestamp
            and (r.price or 0) > 0 and (r.volume or 0) > 0 and (r.action or "").lower() in ("buy", "sell")]


def test_profit_and_loss_equals_a_queue_of_lots(spark, tables, landed):
    last = {}
    for b in landed["stg_prices"]:
        if b.bar_timestamp and b.bar_timestamp >= last.get(b.ticker, (dt.datetime.min, 0))[0]:
            last[b.ticker] = (b.bar_timestamp, b.close)
    state = defaultdict(lambda: [0, 0, 0, 0.0, deque(), 0])
    for r in sorted(attributed(spark, tables), key=lambda r: (r.event_timestamp, r.trade_id)):
        own = state[r.trader_id, r.ticker.upper()]
        sign, left = (1 if r.action.lower() == "buy" else -1), r.volume
        own[0 if sign > 0 else 1] += r.volume
        while left and own[4] and own[4][0][0] != sign:
            side, price, volume = own[4].popleft()
            n = min(left, volume)
            own[2], own[3], left = own[2] + n, own[3] + n * side * (r.price - price), left - n
            if volume > n:
                own[4].appendleft((side, price, volume - n))
        if left:
            own[4].append((sign, r.price, left))
    want = {}
    for (trader, ticker), (bought, sold, closed, realised, lots, _) in state.items():
        price = last[ticker][1]
        want[trader, ticker] = (bought, sold, closed, realised, bought - sold, price, sum(s * v * (price - p) for s, p, v in lots))
    got = jobs.trader_profit_and_loss(spark, tables).collect()
    close_to(got, want, 2)
    assert any(r.closed for r in got) and any(r.position < 0 for r in got)


def test_execution_quality(spark, tables, landed):
    bars = {(b.ticker, b.bar_timestamp): b for b in landed["stg_prices"]}
    sums = defaultdict(lambda: [0, 0.0, 0.0, 0, 0.0, 0.0])
    for t in landed["stg_trades"]:
        if t.action in ("buy", "sell") and t.event_timestamp:
            own, minute, side = sums[t.ticker, t.trader_type, t.order_type], t.event_timestamp.replace(second=0, microsecond=0), 1 if t.action == "buy" else -1
            own[0] += 1
            own[1] += t.trade_value
            own[2] += side * (t.price - bars[t.ticker, minute].vwap) * t.volume
            if later := bars.get((t.ticker, minute + 5 * MINUTE)):
                own[3] += 1
                own[4] += side * (later.close - t.price) * t.volume
                own[5] += t.trade_value
    got = {tuple(r[:3]): r for r in jobs.execution_quality(spark, tables).collect()}
    assert set(got) == set(sums)
    for key, (n, value, cost, marked, gain, marked_value) in sums.items():
        r = got[key]
        assert (r.trades, r.marked) == (n, marked) and abs(r.slippage_cost - cost) < 0.01
        assert r.traded_value == pytest.approx(value) and r.slippage_bps == pytest.approx(cost / value * 1e4, abs=1e-6)
        assert r.markout_bps == (pytest.approx(gain / marked_value * 1e4, abs=1e-6) if marked else None)


def test_backtest(spark, tables, landed):
    first, signal, hours = {}, defaultdict(float), defaultdict(list)
    for a in sorted(landed["stg_news"], key=lambda a: a.ingested_at):
        first.setdefault(a.article_id, a)
    for a in first.values():
        signal[a.ticker, a.ingested_at.replace(minute=0, second=0, microsecond=0) + HOUR] += a.sentiment_numeric
    for b in landed["stg_prices"]:
        if b.bar_timestamp:
            hours[b.ticker, b.bar_timestamp.replace(minute=0)].append((b.bar_timestamp, b.open, b.close))
    want, total, peak = {}, defaultdict(float), defaultdict(float)
    for (ticker, hour), value in sorted(signal.items()):
        if value and (ticker, hour) in hours:
            entry, leave, side = min(hours[ticker, hour])[1], max(hours[ticker, hour])[2], 1 if value > 0 else -1
            gained = side * (leave - entry) / entry * 100
            total[ticker] += gained
            peak[ticker] = max(peak[ticker], total[ticker])
            want[ticker, hour] = (side, entry, leave, gained, total[ticker], peak[ticker] - total[ticker])
    assert want
    close_to(jobs.backtest_sentiment_signal(spark, tables).collect(), want, 2)


def test_price_lag(spark, tables, landed):
    closes = {(b.ticker, b.bar_timestamp): b.close for b in landed["stg_prices"] if b.bar_timestamp}
    polarity = defaultdict(list)
    for a in landed["stg_news"]:
        if a.published_at:
            polarity[a.ticker, a.published_at.replace(minute=0, second=0, microsecond=0)].append(a.sentiment_numeric)
    tickers = {t for t, _ in closes} & {t for t, _ in polarity}
    want = {(t, lag): [] for t in tickers for lag in range(61)}
    for (ticker, hour), values in polarity.items():
        for lag in range(61):
            a, b = (closes.get((ticker, hour + HOUR + lag * MINUTE + h * HOUR)) for h in (0, 1))
            if a and b:
                want[ticker, lag].append((statistics.fmean(values), (b - a) / a * 100))
    same_correlations(jobs.sentiment_price_lag(spark, tables).collect(), want, 2)


def test_return_correlation(spark, tables, landed):
    closes = {}
    for b in sorted((b for b in landed["stg_prices"] if b.bar_timestamp and b.ticker), key=lambda b: b.bar_timestamp):
        closes[b.ticker, b.bar_timestamp.replace(minute=0)] = b.close
    returns = {k: (c - closes[k[0], k[1] - HOUR]) / closes[k[0], k[1] - HOUR] * 100 for k, c in closes.items() if (k[0], k[1] - HOUR) in closes}
    want = defaultdict(list)
    for (a, hour), x in returns.items():
        for (b, other), y in returns.items():
            if a < b and hour == other:
                want[a, b].append((x, y))
    assert want
    same_correlations(jobs.ticker_return_correlation(spark, tables).collect(), want, 2)


def test_wash_trades(spark, tables):
    groups, want = defaultdict(list), {}
    for r in attributed(spark, tables):
        groups[r.trader_id, r.ticker.upper(), r.price].append(r)
    for rows in groups.values():
        for r in rows:
            near = [o for o in rows if o.action.lower() != r.action.lower() and abs(o.event_timestamp - r.event_timestamp) <= 10 * MINUTE]
            if near:
                want[r.trade_id] = (len(near), sum(o.volume for o in near))
    got = jobs.wash_trade_candidates(spark, tables).collect()
    assert {r.trade_id: (r.opposite_trades, r.opposite_volume) for r in got} == want and len(got) == len(want)


def test_wash_trades_at_the_limit(spark):
    """Made-up trades exactly ten minutes apart, across midnight, and one just too late."""
    at = dt.datetime(2024, 3, 4, 23, 55)
    rows = [(i, t, a, 10.0, v, "u", at + dt.timedelta(seconds=s)) for i, t, a, v, s in (
        ("a", "spy", "BUY", 5, 0), ("b", "SPY", "sell", 7, 600), ("c", "SPY", "sell", 9, 601), ("d", "SPY", "buy", 1, 1))]
    raw = spark.createDataFrame(rows, "trade_id string, ticker string, action string, price double, volume long, trader_id string, event_timestamp timestamp")
    for field in RAW_TRADES.fields:
        if field.name not in raw.columns:
            raw = raw.withColumn(field.name, F.lit(None).cast(field.dataType))
    got = {r.trade_id: (r.opposite_trades, r.opposite_volume) for r in wash_trade_candidates(raw).collect()}
    assert got == {"a": (1, 7), "b": (2, 6), "c": (1, 1), "d": (2, 16)}
