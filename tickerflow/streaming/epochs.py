"""Epoch-keyed output of ``foreachBatch`` sinks.

Each micro-batch writes ``<table>/epoch=<id>``, which appears only when it is
complete, so a batch replayed after a failure keeps a complete epoch folder
and writes a missing one.  Reads of earlier output skip the current epoch.  A
replay is therefore idempotent and never deletes anything.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickerflow.session import path_exists
from tickerflow.sources.sinks import write_once


def with_epoch(schema: StructType) -> StructType:
    return StructType(schema.fields + [StructField("epoch", LongType())])


def write_epoch(df: DataFrame, table: str, epoch: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows to its epoch folder of ``table``, unless an
    earlier attempt of the same batch already committed it."""
    write_once(df, os.path.join(table, f"epoch={epoch}"), partition_by)


def read_epochs(spark: SparkSession, table: str, schema: StructType,
                before: int | None = None) -> DataFrame | None:
    """Rows of all epochs of ``table`` (only those before ``before`` if set),
    or None when nothing was written yet."""
    if not path_exists(spark, table):
        return None
    df = spark.read.schema(with_epoch(schema)).parquet(table)
    if before is not None:
        df = df.filter(F.col("epoch") < before)
    return df


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """For upsert tables: the row of the latest epoch for each key."""
    cols = [c for c in df.columns if c != "epoch"]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("epoch")).alias("row"))
    return latest.select(*[F.col("row")[c].alias(c) for c in cols])
