"""Physical plans keep their scale properties: filters and column pruning
reach the scan, aggregations combine before the shuffle, top-k limits per
group before the shuffle, the topic parse runs once, and no job plans a
cartesian or nested-loop join."""

from __future__ import annotations

import inspect

import pytest

from tickerflow.plans import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_filters_and_columns_reach_the_scan(spark, tables_dir):
    plan = plan_of(jobs.mart_trade_activity(spark, tables_dir))
    assert "PushedFilters: [IsNotNull(price), IsNotNull(volume), GreaterThan(price,0.0), GreaterThan(volume,0)" in plan
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "bid" not in read and "spread" not in read and "ingested_at" not in read


def test_bars_aggregate_before_the_shuffle(spark, tables_dir):
    plan = plan_of(jobs.stg_prices(spark, tables_dir))
    assert "partial_min_by" in plan and "partial_sum" in plan


def test_top_traders_limit_per_ticker_before_the_shuffle(spark, tables_dir):
    plan = plan_of(jobs.top_traders(spark, tables_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_topic_payload_is_parsed_once(spark, tables_dir):
    plan = plan_of(jobs.decode_trade_messages(spark, tables_dir))
    assert plan.count("parseJson") == 1


BATCH_JOBS = [n for n, f in inspect.getmembers(jobs, inspect.isfunction)
              if f.__module__ == jobs.__name__ and not n.startswith("_")
              and "stream" not in n and n not in ("build_marts", "backfill_trades_from_topic")]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_cartesian_or_nested_loop_joins(spark, tables_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, tables_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_sentiment_mart_reads_checkpointed_bars(spark, tables_dir):
    plan = plan_of(jobs.mart_stock_sentiment(spark, tables_dir))
    assert "max_by" not in plan and "ExistingRDD" in plan
