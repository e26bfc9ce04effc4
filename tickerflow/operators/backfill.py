"""Batch load of topic messages into a raw trades table, keyed by message.

A message is identified by (msg_partition, msg_offset).  Each run appends
only the good messages whose key is not in the table yet, stamped with the
run's time, and quarantines the bad ones the same way, so rerunning over the
same or overlapping offsets adds nothing.  The existing keys are read only
within the offset range of the incoming messages, which Parquet prunes by
row-group statistics.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerflow.schemas import RAW_TRADES, TRADE_MESSAGES
from tickerflow.sources.sinks import read_if_exists, stamp_ingested_at, with_event_date
from tickerflow.sources.topic import bad_messages, good_trades, parsed_messages

KEY = ["msg_partition", "msg_offset"]

BACKFILL_SCHEMA = StructType(
    [TRADE_MESSAGES["msg_partition"], TRADE_MESSAGES["msg_offset"]] + RAW_TRADES.fields
)

QUARANTINE_SCHEMA = "msg_partition int, msg_offset bigint, msg_timestamp timestamp, payload binary, reason string"


def _new_only(rows: DataFrame, existing: DataFrame | None, bounds) -> DataFrame:
    if existing is None:
        return rows
    lo, hi = bounds
    keys = existing.select(*KEY).filter(F.col("msg_offset").between(lo, hi))
    return rows.join(keys, KEY, "left_anti")


def backfill_trades(messages: DataFrame, folder: str) -> DataFrame:
    """Append the not-yet-loaded good messages of ``messages`` to the trades
    table in ``folder`` (partitioned by event date) and the bad ones to its
    quarantine table.  Returns the trades table."""
    spark = messages.sparkSession
    trades_path = os.path.join(folder, "raw_trades")
    quarantine_path = os.path.join(folder, "quarantine")
    bounds = messages.agg(F.min("msg_offset"), F.max("msg_offset")).first()
    if bounds[0] is not None:
        parsed = parsed_messages(messages).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            existing = read_if_exists(spark, trades_path, BACKFILL_SCHEMA)
            good = stamp_ingested_at(_new_only(good_trades(parsed), existing, bounds))
            with_event_date(good.select(*BACKFILL_SCHEMA.fieldNames())).write.mode("append").partitionBy(
                "event_date"
            ).parquet(trades_path)
            seen_bad = read_if_exists(spark, quarantine_path, QUARANTINE_SCHEMA)
            _new_only(bad_messages(parsed), seen_bad, bounds).write.mode("append").parquet(quarantine_path)
        finally:
            parsed.unpersist()
    table = read_if_exists(spark, trades_path, BACKFILL_SCHEMA)
    if table is None:
        return spark.createDataFrame([], BACKFILL_SCHEMA)
    return table.select(*BACKFILL_SCHEMA.fieldNames())
