"""Alerts for minutes with unusual volume, raised while trades land.

A minute bar is compared with the ticker's bars of the hour before it, once its minute can
no longer change.  The stream keeps its closed bars in a table; what carries the hour over
from one micro-batch to the next is a read of that table's last hour.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickerflow import config
from tickerflow.operators.bars import BAR_COLUMNS
from tickerflow.streaming.epochs import read_epochs, write_epoch
from tickerflow.streaming.live import MINUTE, closed_until, minute_bars_batch

BASELINE_MINUTES = 60


def volume_alerts(bars: DataFrame, after: int = 0, factor: int = config.SPIKE_FACTOR, minutes: int = BASELINE_MINUTES) -> DataFrame:
    """Bars from ``after`` (in microseconds) on with over ``factor`` times the mean volume
    of the ticker's bars that start 1 to ``minutes`` minutes before; minutes without trades
    don't count.  ``bars`` must reach that far back."""
    earlier = Window.partitionBy("ticker").orderBy(F.unix_seconds("bar_timestamp")).rangeBetween(-60 * minutes, -60)
    dated = bars.filter("bar_timestamp is not null").withColumns(
        {"_sum": F.sum("total_volume").over(earlier), "_n": F.count("total_volume").over(earlier)})
    # Compared in whole numbers, so exactly twice the mean is never an alert.
    high = dated.filter((F.col("total_volume") * F.col("_n") > factor * F.col("_sum")) & (F.unix_micros("bar_timestamp") >= after))
    return high.select("ticker", "bar_timestamp", "total_volume", (F.col("_sum") / F.col("_n")).alias("baseline_volume"), "open", "close")


def bars_since(spark: SparkSession, table: str, schema: StructType, micros: int) -> DataFrame | None:
    """Closed bars of the stream that start at ``micros`` or later."""
    bars = read_epochs(spark, table, schema)
    return None if bars is None else bars.filter(F.col("bar_timestamp") >= F.timestamp_micros(F.lit(micros))).select(*BAR_COLUMNS)


def volume_alerts_batch(landed: Callable[[], DataFrame], bars_table: str, alerts_table: str, schema: StructType):
    """``foreachBatch`` function that closes minutes and then raises their alerts.  A
    replayed batch finds both parts written, or writes what is missing."""
    close_minutes = minute_bars_batch(landed, bars_table)

    def run(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        close_minutes(batch, epoch)
        after, until = closed_until(spark, bars_table, epoch), closed_until(spark, bars_table, epoch + 1)
        if until > after:
            recent = bars_since(spark, bars_table, schema, after - BASELINE_MINUTES * MINUTE)
            write_epoch(volume_alerts(recent.filter(F.col("bar_timestamp") < F.timestamp_micros(F.lit(until))), after), alerts_table, epoch)

    return run


def stream_volume_alerts(trades: DataFrame, landed: Callable[[], DataFrame], bars_table: str, alerts_table: str, checkpoint: str,
                         schema: StructType, trigger: dict | None = None) -> StreamingQuery:
    """Append each alert to ``alerts_table`` once.  ``landed`` gives the table that
    ``trades`` streams, as it is when called; ``schema`` is that of the minute bars."""
    trigger = trigger or {"processingTime": "10 seconds"}
    return (
        trades.writeStream.foreachBatch(volume_alerts_batch(landed, bars_table, alerts_table, schema))
        .option("checkpointLocation", checkpoint).trigger(**trigger).start()
    )
