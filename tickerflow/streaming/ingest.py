"""Continuous ingest of the trade topic into the raw trades table."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerflow import config
from tickerflow.schemas import RAW_TRADE_COLUMNS, TRADE_MESSAGES
from tickerflow.sources.sinks import stamp_ingested_at
from tickerflow.sources.topic import bad_messages, good_trades, parsed_messages
from tickerflow.streaming.epochs import write_epoch


def read_trade_stream(spark: SparkSession, fmt: str = "kafka", options: dict[str, str] | None = None,
                      path: str | None = None) -> DataFrame:
    """Subscribe to the trade topic from its earliest offset on first start.

    With ``fmt="kafka"`` the options name the brokers; the commit rule of the
    ingest (at least every 100 messages or 10 seconds) maps to
    ``minOffsetsPerTrigger`` and ``maxTriggerDelay``.  Any file format reads
    landed messages with the same columns from ``path``.
    """
    options = dict(options or {})
    if fmt == "kafka":
        reader = (
            spark.readStream.format("kafka")
            .option("subscribe", options.pop("topic", config.TRADE_TOPIC))
            .option("startingOffsets", "earliest")
            .option("minOffsetsPerTrigger", str(config.INGEST_MAX_MESSAGES))
            .option("maxTriggerDelay", f"{config.INGEST_MAX_DELAY_SECONDS}s")
            .options(**options)
        )
        raw = reader.load()
        return raw.select(
            F.col("offset").alias("msg_offset"), F.col("partition").alias("msg_partition"),
            "topic", F.col("timestamp").alias("msg_timestamp"), F.col("value").alias("payload"),
        )
    return spark.readStream.format(fmt).schema(TRADE_MESSAGES).options(**options).load(path)


def ingest_batch(trades_table: str, quarantine_table: str):
    """The ``foreachBatch`` function of the ingest: decode, stamp, append.

    Each micro-batch is parsed once and kept for its two writes; the persisted
    batch is recomputed from the source offsets if an executor is lost.
    """

    def run(batch: DataFrame, epoch: int) -> None:
        if batch.isEmpty():
            return
        parsed = parsed_messages(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            good = stamp_ingested_at(good_trades(parsed, keep_position=False))
            good = good.select(*RAW_TRADE_COLUMNS).withColumn("event_date", F.to_date("event_timestamp"))
            write_epoch(good, trades_table, epoch, partition_by=["event_date"])
            write_epoch(bad_messages(parsed), quarantine_table, epoch)
        finally:
            parsed.unpersist()

    return run


def ingest_trade_stream(messages: DataFrame, trades_table: str, quarantine_table: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Start the ingest: good messages are appended to the raw trades table
    partitioned by event date, bad ones to the quarantine table with the
    reason.  The checkpoint records committed offsets, so a restart neither
    loses nor repeats messages; empty micro-batches write nothing.
    """
    # The source waits for enough messages or the longest delay; it is asked every second.
    trigger = trigger or {"processingTime": "1 second"}
    return (
        messages.writeStream.foreachBatch(ingest_batch(trades_table, quarantine_table))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def ingest_paths(folder: str) -> dict[str, str]:
    return {
        "trades": os.path.join(folder, "raw_trades"),
        "quarantine": os.path.join(folder, "quarantine"),
        "checkpoint": os.path.join(folder, "checkpoint"),
    }
