"""Helpers shared by the corpus operators: table scans, lineage cuts and
joins that broadcast only a side of known size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.session import run_dir, shared_dir
from tickerflow.sources.tables import table_path

#: Rows up to which a narrow side of a join may be broadcast.
BROADCAST_ROWS = 500_000


def corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan a corpus table (``documents``, ``pages``, ...) under ``base_dir``."""
    return spark.read.parquet(table_path(spark, base_dir, name))


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the cluster's shared checkpoint folder, so that a
    lost executor costs no recomputation and loops keep short plans."""
    sc = df.sparkSession.sparkContext
    folder = shared_dir(df.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df`` as a Parquet table in the shared folder.  For large steps: it is
    compressed, and readers take only the columns they need."""
    path = run_dir(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows; beyond
    that it is returned as it is and Spark shuffles both sides of the join.

    Counting reads at most one row more than the limit.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
