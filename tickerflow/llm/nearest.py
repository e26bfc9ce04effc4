"""Nearest vectors by inner product, over a kd-tree in a few stable projections.

One added coordinate gives all vectors the same length, so that the largest inner
product is the smallest distance.  Projecting on ``DIMENSIONS`` Gaussian directions
then keeps distances up to a known error: squared, the projected one is the true one
times a chi-square variable.  A kd-tree over the projections cuts the vectors into
cells.  A query first searches the cells nearest to it.  The distance of its last
neighbour there tells how far a nearer vector may lie in the projection, by the
chi-square test, and all cells within that are searched as well.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerflow.llm.corpus import checkpointed, corpus_table

DIMENSIONS = 6
#: Share of the true neighbours that pass the chi-square test.
CONFIDENCE = 0.97
#: Vectors in a cell, cells that a query searches first, and queries in a block.
CELL = 1_000
FIRST_CELLS = 3
BLOCK = 10_000
#: Vectors that the tree's cuts are taken from; all vectors are indexed.
SAMPLE = 50_000


def chi_square_quantile(share: float, degrees: int = DIMENSIONS) -> float:
    """The value that a chi-square variable (even degrees) stays below with probability ``share``."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        x = (low + high) / 4
        above = math.exp(-x) * sum(x**i / math.factorial(i) for i in range(degrees // 2))
        low, high = (2 * x, high) if 1 - above < share else (low, 2 * x)
    return high


class Tree:
    """Projections and the cuts of a complete kd-tree; cells are numbered from 0."""

    def __init__(self, sample: np.ndarray, longest: float, cells: int, seed: int = 0):
        self.longest = longest
        self.directions = np.random.default_rng(seed).standard_normal((sample.shape[1] + 1, DIMENSIONS))
        self.cuts: list[tuple[np.ndarray, np.ndarray]] = []
        parts = [self.project(sample)]
        while len(parts) < cells:
            axes = [int(np.argmax(np.ptp(p, axis=0))) if len(p) else 0 for p in parts]
            at = [float(np.median(p[:, a])) if len(p) else 0.0 for p, a in zip(parts, axes)]
            self.cuts.append((np.array(axes), np.array(at)))
            parts = [half for p, a, c in zip(parts, axes, at) for half in (p[p[:, a] <= c], p[p[:, a] > c])]

    def project(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Projections of indexed vectors, or of queries scaled to the longest of them."""
        length = np.linalg.norm(vectors, axis=1)
        if query:
            vectors, added = vectors * (self.longest / length)[:, None], np.zeros(len(vectors))
        else:
            added = np.sqrt(np.maximum(self.longest**2 - length**2, 0))
        return np.column_stack([vectors, added]) @ self.directions

    def cell(self, projected: np.ndarray) -> np.ndarray:
        own = np.zeros(len(projected), np.int64)
        for axes, at in self.cuts:
            own = 2 * own + (projected[np.arange(len(own)), axes[own]] > at[own])
        return own


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``v`` (doubles) of the vectors that can be compared: not null or
    zero, all components finite, and of the most common length."""
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"))
    rows = rows.filter(F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0))
    length = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size("v") == (length["n"] if length else 0))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query:
    ``query_id, rank, vec_id, score``, nearest first, ties to the smaller ``vec_id``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the queries among
    its rows.  A query doesn't find its own ``vec_id``.  Vectors that ``usable`` leaves
    out take no part.
    """
    spark = vectors.sparkSession
    rows = usable(vectors)
    # Equal vectors are searched once.  No query can list more than k + 1 of them.
    smallest = Window.partitionBy("v").orderBy("vec_id")
    distinct = checkpointed(
        rows.withColumn("_n", F.row_number().over(smallest)).filter(F.col("_n") <= k + 1)
        .groupBy("v").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).withColumn("own", F.get("ids", 0)))
    asked = checkpointed(rows.filter(is_query).join(distinct.select("v", "own"), "v").select(F.col("vec_id").alias("query_id"), "own"))
    n, longest = distinct.agg(F.count("*"), F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))).first()
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    share = min(1.0, SAMPLE / n)
    sample = distinct.filter(F.pmod(F.xxhash64("own"), F.lit(1 << 30)) <= share * (1 << 30)).select("v").limit(2 * SAMPLE).toArrow()
    tree = Tree(_matrix(sample.column(0).combine_chunks()), math.sqrt(longest) * (1 + 1e-12), -(-n // CELL))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                at = tree.project(_matrix(batch.column(1)))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(tree.cell(at)), batch.column(1), *map(pa.array, at.T)],
                                                 names=["own", "cell", "v", *axes])

    axes = [f"p{i}" for i in range(DIMENSIONS)]
    index = checkpointed(distinct.select("own", "v").mapInArrow(
        placed, "own long, cell long, v array<double>, " + ", ".join(f"{a} double" for a in axes)))
    boxes = index.groupBy("cell").agg(*[f(a).alias(f"{f.__name__}_{a}") for f in (F.min, F.max) for a in axes]).toPandas()
    cells = boxes["cell"].to_numpy()
    low, high = (boxes[[f"{f}_{a}" for a in axes]].to_numpy() for f in ("min", "max"))
    reach = chi_square_quantile(CONFIDENCE)

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The cells to search: the nearest ones, or, once a query knows the distance
        of its last neighbour, the others that pass the test."""
        for batch in batches:
            v, last = _matrix(batch.column(1)), batch.column(2).to_numpy(zero_copy_only=False)
            at = tree.project(v, query=True)
            for i in range(batch.num_rows):
                away = (np.maximum(np.maximum(low - at[i], at[i] - high), 0) ** 2).sum(axis=1)
                order = np.argsort(away, kind="stable")
                if np.isnan(last[i]):
                    chosen = order[:FIRST_CELLS]
                else:
                    scaled = last[i] * tree.longest / np.linalg.norm(v[i])
                    chosen = order[FIRST_CELLS:][away[order[FIRST_CELLS:]] <= reach * 2 * max(tree.longest**2 - scaled, 0)]
                yield pa.RecordBatch.from_pydict({"cell": pa.array(cells[chosen], pa.int64()), "query": pa.array([batch.column(0)[i].as_py()] * len(chosen), pa.int64()),
                                                  "last": pa.array(np.full(len(chosen), np.nan_to_num(last[i], nan=-np.inf, neginf=-np.inf))),
                                                  "v": pa.array([v[i]] * len(chosen), pa.list_(pa.float64()))})

    def compare(queries: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or points.empty:
            return pd.DataFrame({"query": [], "own": [], "score": []})
        own, matrix, out = points["own"].to_numpy(), np.stack(points["v"]), []
        for i in range(0, len(queries), 1000):
            part = queries.iloc[i:i + 1000]
            scores = np.stack(part["v"]) @ matrix.T
            best = np.lexsort((np.broadcast_to(own, scores.shape), -scores), axis=1)[:, :k + 1]
            score = np.take_along_axis(scores, best, axis=1)
            # A query's last neighbour so far leaves nothing worse in.
            row, at = np.nonzero(score >= part["last"].to_numpy()[:, None])
            out.append(pd.DataFrame({"query": part["query"].to_numpy()[row], "own": own[best[row, at]], "score": score[row, at]}))
        return pd.concat(out)

    def search(queries: DataFrame) -> DataFrame:
        block = F.pmod(F.xxhash64("query"), F.lit(-(-n_queries // BLOCK) or 1))
        sent = checkpointed(queries.mapInArrow(visits, "cell long, query long, last double, v array<double>").withColumn("block", block))
        points = index.select("cell", "own", "v").join(sent.select("cell", F.col("block").alias("part")).distinct(), "cell")
        found = sent.groupBy("cell", "block").cogroup(points.groupBy("cell", "part")).applyInPandas(compare, "query long, own long, score double")
        return checkpointed(top(found, "query", "own"))

    def top(found: DataFrame, query: str, by: str, most: int = k + 1) -> DataFrame:
        order = Window.partitionBy(query).orderBy(F.desc("score"), by)
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)

    queries = checkpointed(asked.select("own").distinct().join(distinct.select("own", "v"), "own").select(F.col("own").alias("query"), "v"))
    n_queries = queries.count()
    first = search(queries.withColumn("last", F.lit(None).cast("double")))
    # With fewer than k + 1 neighbours so far, every cell may hold one.
    last = first.groupBy("query").agg(F.when(F.count("*") > k, F.min("score")).otherwise(F.lit(float("-inf"))).alias("last"))
    more = search(queries.join(last, "query").select("query", "v", "last"))
    members = top(first.union(more), "query", "own").drop("rank").join(distinct.select("own", "ids"), "own")
    listed = checkpointed(top(members.select("query", "score", F.explode("ids").alias("vec_id")), "query", "vec_id"))
    answers = asked.join(listed.drop("rank"), F.col("own") == F.col("query")).filter("vec_id != query_id")
    return top(answers, "query_id", "vec_id", k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one: ``query_id, rank, vec_id, score``."""
    return nearest(corpus_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)
