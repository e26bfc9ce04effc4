"""Deduplication of landed trades, scored news and topic messages.

Keeping one row per key is a ``groupBy(key)`` with ``min_by``/``max_by``
over the whole row and a total tie-break order.  Unlike a ``row_number``
window, the aggregation combines copies on the map side, so a key repeated
across a third of the table still ships one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.schemas import RAW_NEWS_COLUMNS, RAW_TRADE_COLUMNS, TRADE_FIELD_NAMES


def _unpack(struct_col: str, cols) -> list:
    return [F.col(struct_col)[c].alias(c) for c in cols]


# Trade columns that break the remaining ties between copies, NULLs first,
# after the landing time, event time, price, volume and latency.
_TIE_BREAK_COLUMNS = ("ingested_at", "event_timestamp", "price", "volume", "execution_latency_ms") + tuple(
    c for c in RAW_TRADE_COLUMNS
    if c not in ("ingested_at", "event_timestamp", "price", "volume", "execution_latency_ms")
)


def first_landed_order():
    """Total order of landed copies: earliest landing first, then event time,
    price, volume and latency, then the other columns, NULLs first."""
    return F.struct(*_TIE_BREAK_COLUMNS)


def dedup_raw_trades(raw_trades: DataFrame) -> DataFrame:
    """One row per non-NULL trade_id, its first landed copy, with the copy count.

    The first copy has the smallest ``ingested_at``; ties go to the smallest
    event time, price, volume and latency, NULLs first, and any tie left goes
    to the smallest remaining columns, so the pick never depends on the
    partitioning.  Rows without an id are kept unchanged with ``copies = 1``.
    """
    order = first_landed_order()
    keyed = raw_trades.filter(F.col("trade_id").isNotNull())
    first = keyed.groupBy("trade_id").agg(
        F.min_by(F.struct(*RAW_TRADE_COLUMNS), order).alias("row"),
        F.count(F.lit(1)).alias("copies"),
    ).select(*_unpack("row", RAW_TRADE_COLUMNS), "copies")
    loose = raw_trades.filter(F.col("trade_id").isNull()).withColumn("copies", F.lit(1).cast("bigint"))
    return first.unionByName(loose)


def latest_scoring_order():
    """Ordering under which the smallest row is the winning scoring: latest
    ``ingested_at``, then greatest score, then smallest headline."""
    return F.struct(
        (-F.unix_micros("ingested_at")).alias("ingested"),
        (-F.col("sentiment_score")).alias("score"),
        F.col("headline").alias("headline"),
    )


def dedup_scored_news(raw_news: DataFrame) -> DataFrame:
    """One row per article, its latest scoring, with the number of scorings.

    One ``groupBy(article_id)`` with ``min_by`` under the winning order; rows
    without an article id are dropped.
    """
    keyed = raw_news.filter(F.col("article_id").isNotNull())
    out = keyed.groupBy("article_id").agg(
        F.min_by(F.struct(*RAW_NEWS_COLUMNS), latest_scoring_order()).alias("row"),
        F.count(F.lit(1)).alias("scorings"),
    )
    return out.select(*_unpack("row", RAW_NEWS_COLUMNS), "scorings")


def conflicting_trade_duplicates(raw_trades: DataFrame) -> DataFrame:
    """trade_ids landed more than once with differing content.

    A version is a distinct combination of the 14 message fields.  The first
    aggregation collapses copies into one row per (id, version), combining
    on the map side, so a heavily repeated id shrinks to its few versions
    before the second aggregation counts versions and prices per id.
    """
    keyed = raw_trades.filter(F.col("trade_id").isNotNull())
    versions = keyed.groupBy(*TRADE_FIELD_NAMES).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
    )
    per_id = versions.groupBy("trade_id").agg(
        F.sum("copies").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("price").alias("prices"),
        F.min("first_ingested").alias("first_ingested"),
        F.max("last_ingested").alias("last_ingested"),
    )
    return per_id.filter(F.col("versions") > 1)


def retried_trade_messages(messages: DataFrame) -> DataFrame:
    """Payloads sent more than once at different offsets of one partition."""
    per_payload = messages.filter(F.col("payload").isNotNull()).groupBy("msg_partition", "payload").agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count_distinct("msg_offset").alias("copies"),
        F.min("msg_timestamp").alias("first_timestamp"),
        F.max("msg_timestamp").alias("last_timestamp"),
    )
    return per_payload.filter(F.col("copies") > 1).select(
        "msg_partition", "first_offset", "last_offset", "copies", "first_timestamp", "last_timestamp"
    )
