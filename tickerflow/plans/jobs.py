"""Runnable jobs: each takes a session and the folder of landed tables
(``raw_trades``, ``raw_news``, ``raw_headlines``, ``trade_messages``) and
returns its result as a DataFrame.

Jobs pin the session to UTC, so every date, hour and minute is a UTC part.
Jobs that publish tables or run streams keep them in ``folder``: called again
with the same one, a stream goes on where it stopped and a table gets its next
version.  Without it they make a new folder inside the cluster's shared folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.operators import activity, bars, dedup, distill, execution, news, positions, quality, sentiment, signals, staging, surveillance
from tickerflow.operators.backfill import backfill_trades
from tickerflow.operators.merge import merge_scored_news
from tickerflow.plans import build, insights, marts, refresh, research
from tickerflow.schemas import RAW_NEWS, RAW_TRADES
from tickerflow.session import run_dir, shared_dir, use_utc
from tickerflow.sources import sinks, topic
from tickerflow.sources.tables import read_table, read_table_stream
from tickerflow.streaming import alerts, ingest, live, scoring
from tickerflow.streaming.epochs import latest_per_key, read_epochs


def _tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, base_dir, n) for n in names]


def _staging(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    raw_trades, raw_news = _tables(spark, base_dir, "raw_trades", "raw_news")
    return {
        "stg_trades": staging.stg_trades(raw_trades),
        "stg_news": staging.stg_news(raw_news),
        "stg_prices": bars.stg_prices(raw_trades),
    }


# Staging models.

def stg_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned landed trades."""
    (raw,) = _tables(spark, base_dir, "raw_trades")
    return staging.stg_trades(raw)


def stg_news(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned confident scored news."""
    (raw,) = _tables(spark, base_dir, "raw_news")
    return staging.stg_news(raw)


def stg_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-minute OHLCV and VWAP bars."""
    (raw,) = _tables(spark, base_dir, "raw_trades")
    return bars.stg_prices(raw)


# Marts.

def mart_trade_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly trading behaviour per ticker."""
    return activity.mart_trade_activity(stg_trades(spark, base_dir))


def _news_and_bars(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    raw_trades, raw_news = _tables(spark, base_dir, "raw_trades", "raw_news")
    return staging.stg_news(raw_news), bars.stg_prices(raw_trades)


def mart_stock_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price reaction per confident article.

    The mart looks bars up three times with different columns, which column
    pruning turns into two different aggregations of the trade table.  The
    bars are therefore computed once and checkpointed to the shared folder
    (they grow with the time span, not the trade count) before the joins.
    """
    news_rows, bar_rows = _news_and_bars(spark, base_dir)
    shared_dir(spark)
    return marts.mart_stock_sentiment(news_rows, bar_rows.checkpoint(eager=True))


def mart_ticker_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly price, sentiment and signals per ticker."""
    return marts.mart_ticker_health(*_news_and_bars(spark, base_dir))


def mart_ai_sector_pulse(spark: SparkSession, base_dir: str) -> DataFrame:
    """AI news beside six stocks' hourly closes."""
    return marts.mart_ai_sector_pulse(*_news_and_bars(spark, base_dir))


def build_marts(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Refresh all seven models; one row per model with its row count."""
    raw_trades, raw_news = _tables(spark, base_dir, "raw_trades", "raw_news")
    return build.build_marts(raw_trades, raw_news, folder or run_dir(spark, "build_marts"))


def refresh_marts_incrementally(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Bring the marts up to date with what landed since the last run; one row per load.
    Pass the store's ``folder`` to go on from earlier runs; without it, a new store is made."""
    raw_trades, raw_news = _tables(spark, base_dir, "raw_trades", "raw_news")
    return refresh.refresh_marts(raw_trades, raw_news, folder or run_dir(spark, "refresh_marts_incrementally"))


# Questions the marts answer.

def sentiment_hit_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often directional sentiment called the price move."""
    return insights.sentiment_hit_rate(mart_stock_sentiment(spark, base_dir))


def news_price_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many articles find price bars at news time and later."""
    return insights.news_price_coverage(mart_stock_sentiment(spark, base_dir))


def sentiment_lead(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether negative news precedes price drops."""
    return insights.sentiment_lead(mart_stock_sentiment(spark, base_dir))


def sentiment_sensitivity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickers ranked by how strongly returns follow news polarity."""
    return insights.sentiment_sensitivity(mart_stock_sentiment(spark, base_dir))


def outlet_reliability(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each outlet's directional articles called the price move."""
    return insights.outlet_reliability(mart_stock_sentiment(spark, base_dir))


def ai_news_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next-hour moves of AI stocks split by major AI news hours."""
    return insights.ai_news_impact(mart_ai_sector_pulse(spark, base_dir))


def trader_mix_by_ticker(spark: SparkSession, base_dir: str) -> DataFrame:
    """Algo, retail and institutional shares per ticker."""
    return activity.trader_mix_by_ticker(stg_trades(spark, base_dir))


# Trade reports.

def session_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity per ticker, day and market session."""
    return activity.session_activity(stg_trades(spark, base_dir))


def quote_spread_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quote quality per ticker-hour."""
    return activity.quote_spread_profile(stg_trades(spark, base_dir))


def trader_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-trader activity over the whole trade table."""
    return activity.trader_activity(stg_trades(spark, base_dir))


def top_traders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten largest traders by volume per ticker."""
    return activity.top_traders(stg_trades(spark, base_dir))


def distinct_traders_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct traders and top-trader share per ticker-hour."""
    return activity.distinct_traders(stg_trades(spark, base_dir))


def latency_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate latency quantiles per trader type and hour."""
    return activity.latency_quantiles(stg_trades(spark, base_dir))


def daily_ticker_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily OHLCV and buy and sell volume per ticker."""
    return activity.daily_ticker_summary(stg_trades(spark, base_dir))


def ingestion_lag_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrival lag statistics per ticker and event hour."""
    (raw,) = _tables(spark, base_dir, "raw_trades")
    return activity.ingestion_lag_profile(raw)


def late_bar_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minute bars changed by trades landing over ten minutes late."""
    (raw,) = _tables(spark, base_dir, "raw_trades")
    return bars.late_bar_revisions(raw)


def market_session_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trades whose stored session label disagrees with their UTC hour."""
    (raw,) = _tables(spark, base_dir, "raw_trades")
    return quality.market_session_check(raw)


# News reports.

def daily_news_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily article counts and sentiment mix per ticker."""
    return news.daily_news_sentiment(stg_news(spark, base_dir))


def news_source_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landing profile of each news outlet."""
    (raw,) = _tables(spark, base_dir, "raw_headlines")
    return news.news_source_profile(raw)


def extract_headlines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scorer's four columns of every titled headline."""
    (raw,) = _tables(spark, base_dir, "raw_headlines")
    return news.extract_headlines(raw)


def unscored_headlines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titled headlines not scored yet."""
    raw, scored = _tables(spark, base_dir, "raw_headlines", "raw_news")
    return news.unscored_headlines(raw, scored)


def tag_headline_tickers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticker tag of every titled headline."""
    (raw,) = _tables(spark, base_dir, "raw_headlines")
    return news.tag_headline_tickers(raw)


def retag_scored_news(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored rows whose stored tag differs from the current rule."""
    (raw,) = _tables(spark, base_dir, "raw_news")
    return news.retag_scored_news(raw)


def dedup_headlines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One landed row per story url."""
    (raw,) = _tables(spark, base_dir, "raw_headlines")
    return news.dedup_headlines(raw)


def score_headline_sentiment(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Sentiment label and confidence of every titled headline."""
    (raw,) = _tables(spark, base_dir, "raw_headlines")
    return sentiment.score_headline_sentiment(raw, sentiment.default_scorer(model_dir))


def enrich_headlines(spark: SparkSession, base_dir: str, model_dir: str | None = None,
                     now: dt.datetime | None = None) -> DataFrame:
    """Scored and ticker-tagged news rows for every titled headline."""
    (raw,) = _tables(spark, base_dir, "raw_headlines")
    return sentiment.enrich_headlines(raw, sentiment.default_scorer(model_dir), now)


def distill_sentiment_model(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train a headline classifier on scored news, save it as ``model_dir`` (a new folder,
    by default one of the run) and predict the articles of the last twelve hours with it.
    Without any training article, the cue-word scorer predicts and nothing is saved."""
    (raw,) = _tables(spark, base_dir, "raw_news")
    training, test = distill.split_by_landing(distill.scored_articles(raw), raw)
    if training.isEmpty():
        scorer = sentiment.default_scorer()
    else:
        model_dir = model_dir or os.path.join(run_dir(spark, "distill_sentiment_model"), "model")
        distill.train_classifier(training).save(model_dir)
        scorer = distill.DistilledScorer(model_dir, decimals=None)
    predicted = scorer.score(test.withColumnRenamed("sentiment", "label"), "headline")
    return predicted.select("article_id", "headline", F.col("label").alias("sentiment"), F.col("sentiment").alias("predicted"),
                            F.col("sentiment_score").alias("confidence"))


# Deduplication and quarantine.

def dedup_raw_trades(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """One row per trade_id, first landed copy, written as a table."""
    (raw,) = _tables(spark, base_dir, "raw_trades")
    return sinks.publish_table(dedup.dedup_raw_trades(raw), "dedup_trades", folder or run_dir(spark, "dedup_raw_trades"))


def dedup_scored_news(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """One row per article, latest scoring, merged into the news table."""
    (raw,) = _tables(spark, base_dir, "raw_news")

    return merge_scored_news(raw, folder or run_dir(spark, "dedup_scored_news"))


def invalid_trades_report(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Rejected trades with the first rule they fail, written to quarantine."""
    (raw,) = _tables(spark, base_dir, "raw_trades")
    return sinks.publish_table(
        quality.invalid_trades_report(raw), "rejected_trades", folder or run_dir(spark, "invalid_trades_report")
    )


def conflicting_trade_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """trade_ids landed more than once with differing content."""
    (raw,) = _tables(spark, base_dir, "raw_trades")
    return dedup.conflicting_trade_duplicates(raw)


def retried_trade_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payloads the producer sent more than once."""
    (msgs,) = _tables(spark, base_dir, "trade_messages")
    return dedup.retried_trade_messages(msgs)


# Trade topic.

def decode_trade_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed trades of every good topic message, with partition and offset."""
    (msgs,) = _tables(spark, base_dir, "trade_messages")
    return topic.decode_trades(msgs)


def quarantine_trade_messages(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Undecodable topic messages with the reason, written to quarantine."""
    (msgs,) = _tables(spark, base_dir, "trade_messages")
    return sinks.publish_table(
        topic.quarantine_trades(msgs), "quarantined_messages", folder or run_dir(spark, "quarantine_trade_messages")
    )


def replay_trades_to_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed trades encoded as the producer's JSON messages and published to
    an offline topic (one message per line); returns the published values."""
    (raw,) = _tables(spark, base_dir, "raw_trades")
    path = os.path.join(run_dir(spark, "replay_trades_to_topic"), "trades")
    topic.publish_trades(raw, "text", path=path)
    return spark.read.text(path)


def backfill_trades_from_topic(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Load topic messages into a raw trades table, twice over the same
    offsets; the second run adds nothing."""
    (msgs,) = _tables(spark, base_dir, "trade_messages")
    folder = folder or run_dir(spark, "backfill_trades_from_topic")
    backfill_trades(msgs, folder)
    return backfill_trades(msgs, folder)


# Data quality.

def run_quality_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The thirteen staging data tests with their failure counts."""
    return quality.run_quality_checks(_staging(spark, base_dir))


def accepted_values_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failing values of the accepted-values tests, stored per test."""
    out = quality.accepted_values_failures(_staging(spark, base_dir))
    return sinks.publish_table(out, "accepted_values_failures", run_dir(spark, "accepted_values_failures"),
                               partition_by=["model", "column_name"]).select(out.columns)


def unique_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated ids of the unique tests, stored per test."""
    out = quality.unique_failures(_staging(spark, base_dir))
    return sinks.publish_table(out, "unique_failures", run_dir(spark, "unique_failures"),
                               partition_by=["model", "column_name"]).select(out.columns)


def not_null_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL counts of the not-null tests by day."""
    return quality.not_null_failures(_staging(spark, base_dir))


def check_source_freshness(spark: SparkSession, base_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Freshness grade of the raw trades and scored news tables."""
    raw_trades, raw_news = _tables(spark, base_dir, "raw_trades", "raw_news")
    return quality.check_source_freshness({"trades": raw_trades, "news": raw_news}, now)


# Streams.  Each job replays the landed table through its stream with an
# available-now trigger and returns the final result.

def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_trade_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Decode the trade topic as a stream into a raw trades table."""
    use_utc(spark)
    paths = ingest.ingest_paths(folder or run_dir(spark, "ingest_trade_stream"))
    stream = read_table_stream(spark, base_dir, "trade_messages")
    _await(ingest.ingest_trade_stream(stream, paths["trades"], paths["quarantine"], paths["checkpoint"],
                                      trigger={"availableNow": True}))
    table = read_epochs(spark, paths["trades"], RAW_TRADES)
    if table is None:
        return spark.createDataFrame([], RAW_TRADES)
    return table.select(*RAW_TRADES.fieldNames())


def score_news_stream(spark: SparkSession, base_dir: str, model_dir: str | None = None, folder: str | None = None) -> DataFrame:
    """Score landed headlines not yet in the scored news table, as a stream."""
    use_utc(spark)
    paths = scoring.scoring_paths(folder or run_dir(spark, "score_news_stream"))
    stream = read_table_stream(spark, base_dir, "raw_headlines")
    _await(scoring.score_news_stream(stream, paths["scored"], paths["checkpoint"],
                                     sentiment.default_scorer(model_dir), prior_news=lambda: read_table(spark, base_dir, "raw_news"),
                                     trigger={"availableNow": True}))
    table = read_epochs(spark, paths["scored"], RAW_NEWS)
    if table is None:
        return spark.createDataFrame([], RAW_NEWS)
    return table.select(*RAW_NEWS.fieldNames())


def stream_minute_bars(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Live one-minute bars of trades that are not late, replayed to the end.

    The stream appends every bar whose minute is closed; once
    the whole table is read, the bars still open (the last minutes, and
    trades without an event time) are final and are added from the same
    table.
    """
    use_utc(spark)
    folder = folder or run_dir(spark, "stream_minute_bars")
    table = os.path.join(folder, "bars")
    landed = lambda: read_table(spark, base_dir, "raw_trades")
    _await(live.stream_minute_bars(read_table_stream(spark, base_dir, "raw_trades"), landed, table,
                                   os.path.join(folder, "checkpoint"), trigger={"availableNow": True}))
    still_open = live.open_minute_bars(landed(), live.closed_until(spark, table))
    closed = read_epochs(spark, table, still_open.schema)
    return still_open if closed is None else closed.select(*bars.BAR_COLUMNS).unionByName(still_open)


def stream_volume_alerts(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Minutes with over twice the ticker's mean volume of the past hour, replayed to the end.

    The stream appends the alerts of closed minutes; those of the minutes still open are
    final once the whole table is read, and are added here.
    """
    use_utc(spark)
    folder = folder or run_dir(spark, "stream_volume_alerts")
    table, raised = os.path.join(folder, "bars"), os.path.join(folder, "alerts")
    landed = lambda: read_table(spark, base_dir, "raw_trades")
    schema = live.open_minute_bars(landed(), 0).schema
    _await(alerts.stream_volume_alerts(read_table_stream(spark, base_dir, "raw_trades"), landed, table, raised,
                                       os.path.join(folder, "checkpoint"), schema, trigger={"availableNow": True}))
    until = live.closed_until(spark, table)
    last = live.open_minute_bars(landed(), until)
    before = alerts.bars_since(spark, table, schema, until - alerts.BASELINE_MINUTES * live.MINUTE)
    still_open = alerts.volume_alerts(last if before is None else last.unionByName(before), until)
    closed = read_epochs(spark, raised, still_open.schema)
    return still_open if closed is None else closed.drop("epoch").unionByName(still_open)


def dedup_trade_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Landed trades as a stream with redelivered trade_ids dropped."""
    use_utc(spark)
    folder = folder or run_dir(spark, "dedup_trade_stream")
    table = os.path.join(folder, "trades")
    _await(live.dedup_trade_stream(read_table_stream(spark, base_dir, "raw_trades"), table,
                                   os.path.join(folder, "checkpoint"), trigger={"availableNow": True}))
    out = read_epochs(spark, table, RAW_TRADES)
    return (out if out is not None else spark.createDataFrame([], RAW_TRADES)).select(*RAW_TRADES.fieldNames())


def stream_trade_activity(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """The hourly activity mart maintained by a stream over landed trades."""
    use_utc(spark)
    folder = folder or run_dir(spark, "stream_trade_activity")
    table = os.path.join(folder, "activity")
    updates = live.trade_activity_updates(read_table_stream(spark, base_dir, "raw_trades"))
    _await(live.stream_trade_activity(read_table_stream(spark, base_dir, "raw_trades"), table,
                                      os.path.join(folder, "checkpoint"), trigger={"availableNow": True}))
    written = read_epochs(spark, table, updates.schema)
    if written is None:
        return spark.createDataFrame([], updates.schema)
    return latest_per_key(written, list(activity.HOUR_KEYS)).select(*activity.ACTIVITY_COLUMNS)


def stream_news_sentiment(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Hourly news sentiment per ticker, each article counted once, from a stream."""
    use_utc(spark)
    folder = folder or run_dir(spark, "stream_news_sentiment")
    table = os.path.join(folder, "counted")
    _await(live.stream_news_sentiment(read_table_stream(spark, base_dir, "raw_news"), table,
                                      os.path.join(folder, "checkpoint"), trigger={"availableNow": True}))
    counted = read_epochs(spark, table, live.COUNTED_SCHEMA)
    if counted is None:
        counted = spark.createDataFrame([], live.COUNTED_SCHEMA)
    return live.hourly_news_sentiment(counted.drop("epoch"))


# Market signals.

def price_outlier_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trades priced far from their ticker-hour median."""
    return signals.price_outlier_trades(stg_trades(spark, base_dir))


def hourly_return_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minute-to-minute close return statistics per ticker-hour."""
    return signals.hourly_return_volatility(stg_prices(spark, base_dir))


def news_burst_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unusually busy news hours per ticker with the hour's price move."""
    news_rows, bar_rows = _news_and_bars(spark, base_dir)
    return signals.news_burst_hours(news_rows, bars.hourly_ohlcv(bar_rows))


# Trading and research.

def trader_profit_and_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Realised gains and open positions per trader and ticker."""
    (raw,) = _tables(spark, base_dir, "raw_trades")
    return positions.trader_profit_and_loss(raw)


def wash_trade_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trades that one trader reversed at the same price within minutes."""
    (raw,) = _tables(spark, base_dir, "raw_trades")
    return surveillance.wash_trade_candidates(raw)


def execution_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Slippage and markout per ticker, trader type and order type."""
    return execution.execution_quality(stg_trades(spark, base_dir), stg_prices(spark, base_dir))


def backtest_sentiment_signal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly positions that follow the news, with returns and drawdown."""
    news_rows, bar_rows = _news_and_bars(spark, base_dir)
    return research.backtest_sentiment_signal(news_rows, bars.hourly_ohlcv(bar_rows))


def sentiment_price_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of news polarity with later price changes, per ticker and lag."""
    return research.sentiment_price_lag(*_news_and_bars(spark, base_dir))


def ticker_return_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of hourly returns for every two tickers."""
    return research.ticker_return_correlation(bars.hourly_ohlcv(stg_prices(spark, base_dir)))
