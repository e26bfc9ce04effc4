"""Scans of the landed tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickerflow.schemas import TABLES
from tickerflow.session import is_file, path_exists

# Source names of the freshness checks and the tables they read.
SOURCES = {"trades": "raw_trades", "news": "raw_news"}


def table_path(spark: SparkSession, base_dir: str, name: str) -> str:
    """Location of a landed table under ``base_dir``: ``<name>.parquet`` (a
    file or folder) when present, else the folder ``<name>``."""
    single = os.path.join(base_dir, f"{name}.parquet")
    return single if path_exists(spark, single) else os.path.join(base_dir, name)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan a landed table with its declared schema, never inferring one.

    Filters and column selections applied later are pushed into the Parquet
    scan by the optimizer.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(spark, base_dir, name))


def read_source(spark: SparkSession, base_dir: str, source: str) -> DataFrame:
    """Scan a named raw source: ``trades`` or ``news``."""
    return read_table(spark, base_dir, SOURCES[source])


def read_table_stream(spark: SparkSession, base_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed table as a stream of its files, in arrival order.

    A table stored as one Parquet file is read from its folder with a file
    name filter, since a file stream source watches folders.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    single = os.path.join(base_dir, f"{name}.parquet")
    if is_file(spark, single):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
    return reader.parquet(table_path(spark, base_dir, name))
