"""Jobs that are called again with the same folder go on from what they kept."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_equal_rows
from tickerflow.plans import jobs
from tickerflow.sources.sinks import read_published
from tickerflow.sources.tables import read_table
from tickerflow.streaming import live


def land_in_parts(spark, source, base, parts):
    """Land the trades in order of arrival, one part for each time the result is asked for."""
    trades = read_table(spark, source, "raw_trades").cache()
    cuts = trades.agg(F.percentile_approx("ingested_at", [i / parts for i in range(1, parts)])).first()[0]
    part = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c < F.col("ingested_at")))
    for i in range(parts):
        trades.filter(part == i).coalesce(1).write.mode("append").parquet(os.path.join(base, "raw_trades"))
        yield i
    trades.unpersist()


def plain_alerts(bars):
    """Compare every bar with those of the hour before it."""
    volumes = defaultdict(dict)
    for b in bars:
        if b.bar_timestamp:
            volumes[b.ticker][b.bar_timestamp] = b.total_volume
    found = {}
    for ticker, own in volumes.items():
        for at, volume in own.items():
            before = [v for m in range(1, 61) if (v := own.get(at - dt.timedelta(minutes=m))) is not None]
            if before and volume > 2 * Fraction(sum(before), len(before)):
                found[ticker, at] = (volume, sum(before) / len(before))
    return found


@pytest.mark.parametrize("tables", ["tables_dir", "odd_dir"])
def test_volume_alerts_across_restarts(spark, request, tables, tmp_path):
    base, folder = str(tmp_path / "landed"), str(tmp_path / "kept")
    for _ in land_in_parts(spark, request.getfixturevalue(tables), base, 3):
        got = jobs.stream_volume_alerts(spark, base, folder).collect()
        want = plain_alerts(live.open_minute_bars(read_table(spark, base, "raw_trades"), 0).collect())
        assert len(got) == len(want) > 0
        assert {(r.ticker, r.bar_timestamp): (r.total_volume, pytest.approx(r.baseline_volume)) for r in got} == want


def test_stream_jobs_resume(spark, tables_dir, tmp_path):
    base, folder = str(tmp_path / "landed"), str(tmp_path / "kept")
    for i in land_in_parts(spark, tables_dir, base, 2):
        got = jobs.dedup_trade_stream(spark, base, folder)
        assert_equal_rows(got, jobs.dedup_raw_trades(spark, base).drop("copies"))
        assert got.sparkSession.read.parquet(os.path.join(folder, "trades")).select("epoch").distinct().count() == i + 1


def test_marts_are_replaced_and_views_follow(spark, odd_dir, tmp_path):
    base, folder = str(tmp_path / "landed"), str(tmp_path / "kept")
    read_table(spark, odd_dir, "raw_news").write.parquet(os.path.join(base, "raw_news"))
    for _ in land_in_parts(spark, odd_dir, base, 2):
        if os.path.exists(folder):
            # New rows show in the refreshed view of the last build before anything is built again.
            spark.catalog.refreshTable("stg_trades")
            assert spark.table("stg_trades").count() == jobs.stg_trades(spark, base).count()
        counts = {r.model: r.row_count for r in jobs.build_marts(spark, base, folder).collect()}
        mart = read_published(spark, "mart_trade_activity", folder)
        assert mart.count() == counts["mart_trade_activity"]
        assert_equal_rows(mart, jobs.mart_trade_activity(spark, base))
