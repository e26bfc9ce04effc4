"""Idempotent merge of scored news into a table keyed by article_id.

The table is stored as numbered versions (a ``version`` partition column);
each merge appends the next version in full and readers take the newest, so
a failed merge leaves the previous version intact and nothing is deleted.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tickerflow.operators.dedup import latest_scoring_order
from tickerflow.schemas import RAW_NEWS, RAW_NEWS_COLUMNS
from tickerflow.sources.sinks import read_if_exists, write_once

MERGED_SCHEMA = StructType(
    RAW_NEWS.fields + [StructField("scorings", LongType()), StructField("version", IntegerType())]
)


def current_version(table: DataFrame | None) -> tuple[DataFrame | None, int]:
    """The newest version of a merged table and its number (0 when empty)."""
    if table is None:
        return None, 0
    latest = table.agg(F.max("version")).first()[0]
    if latest is None:
        return None, 0
    return table.filter(F.col("version") == latest).drop("version"), int(latest)


def merge_scored_news(incoming: DataFrame, path: str) -> DataFrame:
    """Merge scored rows into the news table at ``path``; returns the new version.

    Rows of an article already merged at or before its newest ``ingested_at``
    are ignored, so merging the same rows again, or batches in ingested_at
    order, gives the same table.  The newest scoring wins (ties: greatest
    score, then smallest headline) and ``scorings`` counts merged rows.
    """
    spark = incoming.sparkSession
    current, version = current_version(read_if_exists(spark, path, MERGED_SCHEMA))
    rows = incoming.filter(F.col("article_id").isNotNull()).select(*RAW_NEWS_COLUMNS)
    if current is not None:
        seen = current.select("article_id", F.col("ingested_at").alias("_merged_at"))
        rows = rows.join(seen, "article_id", "left").filter(
            F.col("_merged_at").isNull() | (F.col("ingested_at") > F.col("_merged_at"))
        ).drop("_merged_at")
    candidates = rows.withColumn("scorings", F.lit(1).cast("bigint"))
    if current is not None:
        candidates = current.unionByName(candidates)
    merged = candidates.groupBy("article_id").agg(
        F.min_by(F.struct(*RAW_NEWS_COLUMNS), latest_scoring_order()).alias("row"),
        F.sum("scorings").alias("scorings"),
    ).select(*[F.col("row")[c].alias(c) for c in RAW_NEWS_COLUMNS], "scorings")
    write_once(merged, os.path.join(path, f"version={version + 1}"))
    out = spark.read.schema(MERGED_SCHEMA).parquet(path)
    return out.filter(F.col("version") == version + 1).drop("version")
