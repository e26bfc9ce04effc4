"""Periodic scoring of landed headlines into the scored news table."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerflow import config
from tickerflow.operators.sentiment import enrich_headlines
from tickerflow.schemas import RAW_NEWS, RAW_NEWS_COLUMNS
from tickerflow.streaming.epochs import read_epochs, write_epoch


def scoring_batch(scored_table: str, prior_news: Callable[[], DataFrame] | None, scorer):
    """The ``foreachBatch`` function: score headlines not scored before.

    An article counts as scored when its id is an article id of the prior
    news table or of rows appended by earlier epochs of this stream.  Each batch
    calls ``prior_news`` for the table as it is now.  Within
    a batch, a raw id is scored once.
    """

    def run(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        rows = batch.filter(F.col("title").isNotNull()).dropDuplicates(["raw_id"])
        seen = []
        if prior_news is not None:
            seen.append(prior_news().select(F.col("article_id").alias("raw_id")))
        appended = read_epochs(spark, scored_table, RAW_NEWS, before=epoch)
        if appended is not None:
            seen.append(appended.select(F.col("article_id").alias("raw_id")))
        for s in seen:
            rows = rows.join(s.filter(F.col("raw_id").isNotNull()), "raw_id", "left_anti")
        if rows.isEmpty():
            return
        scored = enrich_headlines(rows, scorer).select(*RAW_NEWS_COLUMNS)
        write_epoch(scored, scored_table, epoch)

    return run


def score_news_stream(headlines: DataFrame, scored_table: str, checkpoint: str, scorer,
                      prior_news: Callable[[], DataFrame] | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Start the scoring stream: every 60 seconds, tag and score headlines
    not yet scored and append each article once.  The scored table is
    created by the first append; the checkpoint makes a restart score
    nothing twice."""
    trigger = trigger or {"processingTime": f"{config.SCORING_INTERVAL_SECONDS} seconds"}
    return (
        headlines.writeStream.foreachBatch(scoring_batch(scored_table, prior_news, scorer))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def scoring_paths(folder: str) -> dict[str, str]:
    return {"scored": os.path.join(folder, "scored_news"), "checkpoint": os.path.join(folder, "checkpoint")}
