"""Data tests of the staging models and freshness of the raw sources.

Each test returns the offending values or counts; an empty result passes.
Per model, all not-null and accepted-values tests share one scan and one
aggregation, and the unique tests are ``groupBy`` counts that combine on the
map side, so a value repeated a million times costs no more than one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow import config
from tickerflow.functions import market_session

# The thirteen data tests: (model, column, test, accepted values or None).
NOT_NULL_TESTS = (
    ("stg_trades", "trade_id"),
    ("stg_trades", "ticker"),
    ("stg_trades", "price"),
    ("stg_news", "article_id"),
    ("stg_news", "sentiment_score"),
    ("stg_prices", "ticker"),
    ("stg_prices", "vwap"),
)

UNIQUE_TESTS = (
    ("stg_trades", "trade_id"),
    ("stg_news", "article_id"),
)

ACCEPTED_VALUES_TESTS = (
    ("stg_trades", "ticker", config.TICKERS),
    ("stg_trades", "action", config.TRADE_ACTIONS),
    ("stg_trades", "trader_type", config.TRADER_TYPES),
    ("stg_news", "sentiment", config.SENTIMENT_LABELS),
)

# Day column of each model, used to trace NULLs to loads.
MODEL_DAY = {"stg_trades": "trade_date", "stg_news": "news_date", "stg_prices": "price_date"}

def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring in more than one row, with counts."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Non-NULL values outside ``values``, compared exactly, with row counts."""
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(F.col(column).alias("bad_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def accepted_values_failures(models: dict[str, DataFrame]) -> DataFrame:
    """Each value failing an accepted-values test, with its row count.

    Per model, the tested columns are unpivoted into (column, value) pairs
    and counted in one aggregation.
    """
    parts = []
    for model in ("stg_trades", "stg_news"):
        tests = [(c, v) for m, c, v in ACCEPTED_VALUES_TESTS if m == model]
        bad = [
            F.when(F.col(c).isNotNull() & ~F.col(c).isin(list(v)),
                   F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("bad_value")))
            for c, v in tests
        ]
        pairs = models[model].select(F.explode(F.filter(F.array(*bad), lambda x: x.isNotNull())).alias("p"))
        parts.append(
            pairs.groupBy(F.lit(model).alias("model"), F.col("p.column_name").alias("column_name"),
                          F.col("p.bad_value").alias("bad_value"))
            .agg(F.count(F.lit(1)).alias("rows"))
        )
    return parts[0].unionByName(parts[1])


def unique_failures(models: dict[str, DataFrame]) -> DataFrame:
    """Repeated ids of the unique tests, with their row count and whether all
    their rows are identical apart from ``ingested_at``.

    Identity is tested by counting the distinct versions of the row per id,
    which Spark computes by first grouping on (id, version) with map-side
    combining; a repeated id never has its rows collected together.
    """
    parts = []
    for model, column in UNIQUE_TESTS:
        df = models[model]
        others = [c for c in df.columns if c != "ingested_at"]
        version = F.struct(*[F.col(c) for c in others])
        grouped = (
            df.filter(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(version).alias("versions"))
            .filter(F.col("rows") > 1)
        )
        parts.append(grouped.select(
            F.lit(model).alias("model"), F.lit(column).alias("column_name"), "value", "rows",
            (F.col("versions") == 1).alias("identical_rows"),
        ))
    return parts[0].unionByName(parts[1])


def not_null_failures(models: dict[str, DataFrame]) -> DataFrame:
    """NULL counts per not-null test and day, with the day's row count."""
    parts = []
    for model, day in MODEL_DAY.items():
        cols = [c for m, c in NOT_NULL_TESTS if m == model]
        per_day = models[model].groupBy(F.col(day).alias("day")).agg(
            F.count(F.lit(1)).alias("total_rows"),
            *[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(c) for c in cols],
        )
        stacked = per_day.select(
            "day", "total_rows",
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in cols])).alias("t"),
        )
        parts.append(stacked.select(
            F.lit(model).alias("model"), "t.column_name", "day", "t.null_rows", "total_rows"
        ).filter(F.col("null_rows") > 0))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def issue_markers(models: dict[str, DataFrame]) -> DataFrame:
    """One row per failing (model, test, column, value) with its row count,
    for the not-null and accepted-values tests.

    Each model is read once: every row emits a marker for each NULL in a
    not-null column and each value outside an accepted list, rows without
    issues emit nothing, and one aggregation counts the markers.
    """
    parts = []
    for model in MODEL_DAY:
        markers = [
            F.when(F.col(c).isNull(), F.struct(F.lit("not_null").alias("test"), F.lit(c).alias("column_name"),
                                               F.lit(None).cast("string").alias("value")))
            for m, c in NOT_NULL_TESTS if m == model
        ] + [
            F.when(F.col(c).isNotNull() & ~F.col(c).isin(list(v)),
                   F.struct(F.lit("accepted_values").alias("test"), F.lit(c).alias("column_name"),
                            F.col(c).cast("string").alias("value")))
            for m, c, v in ACCEPTED_VALUES_TESTS if m == model
        ]
        found = models[model].select(F.explode(F.filter(F.array(*markers), lambda x: x.isNotNull())).alias("i"))
        parts.append(found.groupBy(F.lit(model).alias("model"), "i.test", "i.column_name", "i.value")
                     .agg(F.count(F.lit(1)).alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_quality_checks(models: dict[str, DataFrame]) -> DataFrame:
    """All thirteen tests, one row each, with the failure count and a pass flag.

    Not-null failures count NULL rows, unique failures repeated ids and
    accepted-values failures distinct bad values.  The not-null and
    accepted-values tests share one scan per model; each unique test is one
    map-side combined count per id.
    """
    spark = next(iter(models.values())).sparkSession
    issues = issue_markers(models).groupBy("model", "column_name", "test").agg(
        F.when(F.col("test") == "not_null", F.sum("rows")).otherwise(F.count(F.lit(1))).alias("failures")
    )
    uniq = unique_failures(models).groupBy("model", "column_name").agg(
        F.count(F.lit(1)).alias("failures")
    ).withColumn("test", F.lit("unique"))
    tests = spark.createDataFrame(
        [(m, c, "not_null") for m, c in NOT_NULL_TESTS]
        + [(m, c, "unique") for m, c in UNIQUE_TESTS]
        + [(m, c, "accepted_values") for m, c, _ in ACCEPTED_VALUES_TESTS],
        "model string, column_name string, test string",
    )
    found = issues.unionByName(uniq.select("model", "column_name", "test", "failures"))
    out = tests.join(found, ["model", "column_name", "test"], "left")
    return out.select(
        "model", "column_name", "test",
        F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"),
    ).withColumn("passed", F.col("failures") == 0)


def source_freshness(df: DataFrame, source: str, warn_seconds: float, error_seconds: float,
                     now: Column) -> DataFrame:
    """Age of the newest ``ingested_at`` graded pass, warn or error.

    Limits are exclusive; no rows or only NULLs give status error.
    """
    newest = df.agg(F.max("ingested_at").alias("max_loaded_at"))
    age = (F.unix_micros(now) - F.unix_micros(F.col("max_loaded_at"))) / 1e6
    return newest.select(
        F.lit(source).alias("source"),
        "max_loaded_at",
        age.alias("age_seconds"),
    ).withColumn(
        "status",
        F.when(F.col("age_seconds").isNull(), "error")
        .when(F.col("age_seconds") > error_seconds, "error")
        .when(F.col("age_seconds") > warn_seconds, "warn")
        .otherwise("pass"),
    )


def check_source_freshness(sources: dict[str, DataFrame], now: dt.datetime | None = None) -> DataFrame:
    """Freshness of the raw trades and scored news tables at ``now``
    (default: the run time)."""
    now_col = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    parts = [
        source_freshness(sources[name], name, *config.FRESHNESS_LIMITS[name], now=now_col)
        for name in ("trades", "news")
    ]
    return parts[0].unionByName(parts[1])


def invalid_trades_report(raw_trades: DataFrame) -> DataFrame:
    """Landed trades the staging rule rejects, each with the first rule failed."""
    reason = (
        F.when(F.col("trade_id").isNull(), "trade_id_null")
        .when(F.col("ticker").isNull(), "ticker_null")
        .when(~F.coalesce(F.col("price") > 0, F.lit(False)), "price_not_positive")
        .when(~F.coalesce(F.col("volume") > 0, F.lit(False)), "volume_not_positive")
    )
    return raw_trades.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def market_session_check(raw_trades: DataFrame) -> DataFrame:
    """Trades whose stored session label, lower-cased, differs from the session
    of their UTC event hour; a NULL label differs.  Trades without an event
    time are skipped."""
    rows = raw_trades.filter(F.col("event_timestamp").isNotNull()).select(
        "trade_id", "ticker", "event_timestamp", "session",
        market_session("event_timestamp").alias("expected_session"),
    )
    return rows.filter(~F.lower("session").eqNullSafe(F.col("expected_session")))
