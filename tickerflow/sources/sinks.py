"""Table sinks: appends to the raw tables and published model tables.

A published table is written in full as a new version in its folder and then
bound to its name in the session catalog, so readers switch to the new
contents at once and a failed run leaves the previous version readable.
Nothing is ever deleted.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.schemas import RAW_NEWS_COLUMNS, RAW_TRADE_COLUMNS
from tickerflow.session import folder_names, move, path_exists


def stamp_ingested_at(df: DataFrame, now=None) -> DataFrame:
    """Add ``ingested_at``: the write time, or ``now`` when given (for replays
    and tests).  ``current_timestamp`` is fixed once per query, so every row
    of one write gets the same stamp."""
    stamp = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    return df.withColumn("ingested_at", stamp)


def with_event_date(trades: DataFrame) -> DataFrame:
    """Add the partition column of the raw trades table: the UTC event date."""
    return trades.withColumn("event_date", F.to_date("event_timestamp"))


def append_trades(trades: DataFrame, path: str, extra_columns: tuple[str, ...] = ()) -> None:
    """Append trades to the raw trades table, partitioned by event date.

    Date partitions let every later job prune the scan to the days it reads.
    An empty batch writes nothing.
    """
    if trades.isEmpty():
        return
    cols = list(extra_columns) + list(RAW_TRADE_COLUMNS)
    with_event_date(trades.select(*cols)).write.mode("append").partitionBy("event_date").parquet(path)


def append_news(news: DataFrame, path: str) -> None:
    """Append scored rows to the news table; an empty batch writes nothing."""
    if news.isEmpty():
        return
    news.select(*RAW_NEWS_COLUMNS).write.mode("append").parquet(path)


def write_once(df: DataFrame, folder: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as ``folder``, unless that was written before.

    The rows go to a hidden folder beside it, which is renamed when complete, so a
    failed attempt leaves nothing that readers see.  A folder without Spark's
    ``_SUCCESS`` mark is incomplete: it is set aside among the failed attempts.
    """
    spark = df.sparkSession
    if path_exists(spark, os.path.join(folder, "_SUCCESS")):
        return
    parent, name = os.path.split(folder)
    attempt = os.path.join(parent, "_attempts", f"{name}-{uuid.uuid4().hex[:12]}")
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(attempt)
    if path_exists(spark, folder):
        move(spark, folder, f"{attempt}-incomplete")
    move(spark, attempt, folder)


def _versions(spark: SparkSession, path: str) -> list[int]:
    names = [n.removeprefix("version=") for n in folder_names(spark, path) if n.startswith("version=")]
    return sorted(int(n) for n in names if n.isdigit())


def publish_table(df: DataFrame, name: str, folder: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` in full as the next version of the table ``name`` in ``folder``, and
    bind the name to it.

    Earlier versions stay, so whoever reads one goes on undisturbed; ``read_published``
    gives other sessions the newest.  Returns the written table, read back, so that
    downstream work starts from the stored result rather than recomputing the lineage.
    """
    spark = df.sparkSession
    path = os.path.join(folder, name)
    version = os.path.join(path, f"version={max(_versions(spark, path), default=0) + 1}")
    write_once(df, version, partition_by)
    table = spark.read.schema(df.schema).parquet(version).select(*df.columns)
    table.createOrReplaceTempView(name)
    return table


def read_published(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """The newest version of a published table."""
    path = os.path.join(folder, name)
    versions = _versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no published table {name} in {folder}")
    return spark.read.parquet(os.path.join(path, f"version={versions[-1]}"))


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a view: every read recomputes it from its sources.  A session
    lists a source's files once; ``REFRESH TABLE name`` makes it see those that came since."""
    df.createOrReplaceTempView(name)
    return df


def materialize(df: DataFrame, name: str, kind: str, folder: str | None = None) -> DataFrame:
    """Publish a model as a ``view`` or as a ``table`` replaced in full."""
    if kind == "view":
        return publish_view(df, name)
    if kind == "table":
        if folder is None:
            raise ValueError("a table needs a folder")
        return publish_table(df, name, folder)
    raise ValueError(f"unknown kind {kind!r}")


def read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written yet."""
    if not path_exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path)
