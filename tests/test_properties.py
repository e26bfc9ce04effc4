"""Laws the models obey on the landed tables, and invariance under repartitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_equal_rows
from tickerflow.operators import activity, bars, dedup, quality, staging
from tickerflow.sources.tables import read_table


@pytest.fixture(scope="module", params=["tables_dir", "odd_dir"])
def raw(spark, request):
    base = request.getfixturevalue(request.param)
    return read_table(spark, base, "raw_trades"), read_table(spark, base, "raw_news")


def test_bar_laws(raw):
    b = bars.stg_prices(raw[0])
    broken = b.filter(
        (F.col("low") > F.col("open")) | (F.col("low") > F.col("close")) | (F.col("open") > F.col("high"))
        | (F.col("close") > F.col("high")) | (F.col("vwap") < F.col("low") - 1e-9)
        | (F.col("vwap") > F.col("high") + 1e-9) | (F.col("total_volume") <= 0) | (F.col("trade_count") <= 0)
    )
    assert broken.count() == 0
    assert b.count() == b.select("ticker", "bar_timestamp").distinct().count()


def test_hourly_volume_is_sum_of_bars(raw):
    b = bars.stg_prices(raw[0])
    hourly = bars.hourly_ohlcv(b)
    summed = b.groupBy("ticker", "price_date", "price_hour").agg(F.sum("total_volume").alias("v"))
    joined = hourly.join(summed, ["ticker", "price_date", "price_hour"])
    assert joined.filter(F.col("v") != F.col("hour_volume")).count() == 0


def test_results_survive_repartition(raw):
    trades = raw[0]
    shuffled = trades.repartition(7, F.rand(seed=3))
    for build in (bars.stg_prices, lambda t: activity.mart_trade_activity(staging.stg_trades(t)),
                  dedup.dedup_raw_trades):
        assert_equal_rows(build(trades), build(shuffled))


def test_invalid_trades_and_staging_partition_the_table(raw):
    trades = raw[0]
    rejected = quality.invalid_trades_report(trades)
    kept = staging.stg_trades(trades)
    assert rejected.count() + kept.count() == trades.count()
    assert rejected.filter(F.col("reason").isNull()).count() == 0


def test_dedup_is_idempotent(raw):
    once = dedup.dedup_raw_trades(raw[0])
    assert once.filter(F.col("trade_id").isNotNull()).groupBy("trade_id").count().filter("count > 1").count() == 0
    twice = dedup.dedup_raw_trades(once.drop("copies"))
    assert twice.filter(F.col("copies") != 1).count() == 0
    assert twice.drop("copies").exceptAll(once.drop("copies")).count() == 0


def test_trader_mix_equals_weighted_hourly_shares(raw):
    trades = staging.stg_trades(raw[0])
    hourly = activity.mart_trade_activity(trades)
    weighted = hourly.groupBy("ticker").agg(
        (F.sum(F.col("algo_pct") * F.col("total_trades")) / F.sum("total_trades")).alias("w"))
    overall = activity.trader_mix_by_ticker(trades).join(weighted, "ticker")
    assert overall.filter(F.abs(F.col("algo_pct") - F.col("w")) > 1e-9).count() == 0


def test_top_traders_match_brute_force(raw):
    import collections

    trades = staging.stg_trades(raw[0])
    vol = collections.defaultdict(lambda: collections.Counter())
    totals = collections.Counter()
    for r in trades.select("ticker", "trader_id", "volume").collect():
        totals[r.ticker] += r.volume
        if r.trader_id is not None:
            vol[r.ticker][r.trader_id] += r.volume
    got = {(r.ticker, r.trader_rank): (r.trader_id, r.volume) for r in activity.top_traders(trades).collect()}
    want = {}
    for t, c in vol.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]
        for i, (tid, v) in enumerate(ranked, 1):
            want[(t, i)] = (tid, v)
    assert got == want


def test_latency_quantiles_within_one_percent(raw):
    trades = staging.stg_trades(raw[0])
    approx = activity.latency_quantiles(trades).collect()
    groups = {}
    for r in trades.filter("execution_latency_ms is not null").select(
            "trader_type", "trade_date", "trade_hour", "execution_latency_ms").collect():
        groups.setdefault((r.trader_type, r.trade_date, r.trade_hour), []).append(r.execution_latency_ms)
    for r in approx:
        values = sorted(groups[(r.trader_type, r.trade_date, r.trade_hour)])
        n = len(values)
        assert r.rows == n and r.p50_latency_ms <= r.p95_latency_ms <= r.p99_latency_ms
        for q, v in ((0.5, r.p50_latency_ms), (0.95, r.p95_latency_ms), (0.99, r.p99_latency_ms)):
            below = sum(1 for x in values if x < v) / n
            at_most = sum(1 for x in values if x <= v) / n
            assert below - 0.01 <= q <= at_most + 0.01, (q, v, below, at_most)
