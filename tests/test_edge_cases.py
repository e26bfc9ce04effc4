"""Empty inputs, and minute bars against a brute-force computation on
generated trades with ties, NULL ids and mixed-case tickers."""

from __future__ import annotations

import datetime as dt
import inspect
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickerflow.operators.bars import stg_prices
from tickerflow.plans import jobs
from tickerflow.schemas import RAW_TRADES, TABLES

JOB_NAMES = [n for n, f in inspect.getmembers(jobs, inspect.isfunction)
             if f.__module__ == jobs.__name__ and not n.startswith("_")]


def test_every_job_runs_on_empty_tables(spark, tmp_path):
    base = str(tmp_path / "empty")
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{base}/{name}.parquet")
    for name in JOB_NAMES:
        rows = getattr(jobs, name)(spark, base).collect()
        if name == "build_marts":
            assert {r.row_count for r in rows} == {0}
        elif name == "run_quality_checks":
            assert len(rows) == 13 and all(r.passed for r in rows)
        elif name == "check_source_freshness":
            assert [r.status for r in rows] == ["error", "error"]
        else:
            assert rows == [], name


T0 = dt.datetime(2024, 3, 4, 10, 0, 0)
trade = st.tuples(
    st.sampled_from(["t1", "t2", "t3", None]),
    st.sampled_from(["NVDA", "nvda", "AAPL", None]),
    st.integers(min_value=-1, max_value=3),
    st.integers(min_value=-1, max_value=30),
    st.integers(min_value=0, max_value=150),
)


def brute_bars(rows):
    bars = {}
    for tid, ticker, cents, volume, second in rows:
        if cents <= 0 or volume <= 0:
            continue
        ts = T0 + dt.timedelta(seconds=second)
        key = (ticker.upper() if ticker else None, ts.replace(second=0))
        bars.setdefault(key, []).append((ts, tid, Decimal(cents * 5000) / 100, volume))
    out = {}
    for key, trades in bars.items():
        order = sorted(trades, key=lambda t: (t[0], t[1] is not None, t[1] or "", t[2]))
        total = sum(t[3] for t in trades)
        out[key] = (order[0][2], max(t[2] for t in trades), min(t[2] for t in trades), order[-1][2], total,
                    float(sum(t[2] * t[3] for t in trades) / total), len(trades))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(trade, min_size=1, max_size=25))
def test_bars_match_brute_force(spark, rows):
    data = [(tid, ticker, "buy", cents * 50.0, volume, None, None, None, "u", "algo", "market", 1, "regular",
             T0 + dt.timedelta(seconds=second), T0) for tid, ticker, cents, volume, second in rows]
    got = {(r.ticker, r.bar_timestamp): (r.open, r.high, r.low, r.close, r.total_volume, r.vwap, r.trade_count)
           for r in stg_prices(spark.createDataFrame(data, RAW_TRADES).repartition(3)).collect()}
    want = brute_bars(rows)
    assert got.keys() == want.keys()
    for key, w in want.items():
        g = got[key]
        assert g[:5] == tuple(float(x) if isinstance(x, Decimal) else x for x in w[:5])
        assert abs(g[5] - w[5]) <= 1e-9 * abs(w[5]) and g[6] == w[6]
