"""Hard negatives: for an anchor and a similar item of its label, the most similar items
of other labels that are still clearly less similar than that positive.

Each positive asks for the best negatives within its own window of scores, and the
windows of an anchor overlap.  So the upper limits of its positives cut the scores into
slots that don't overlap.  One pass keeps the best negatives of every slot, and the slots
from a positive's limit downwards answer its window.

Blocks of anchors meet splits of the items, so a task holds one block and reads its items
as a stream.  Scores are exact: components are rounded down to whole numbers of ``1 / SCALE``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.llm.corpus import checkpointed

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
#: Percentages of the positive's score between which a negative's lies.
LOWEST, HIGHEST = 30, 90
#: Anchors in a block, and items, at least, in a split.
BLOCK, SPLIT = 50_000, 10_000
#: Anchors and items whose scores are in memory at once.
ROWS, COLUMNS = 1_000, 5_000
NONE = np.iinfo(np.int64).min


def usable(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, label, v`` of the items that take part, ``v`` in whole numbers: with an id,
    a label, finite components and the most common length.  Of rows with the same id, the
    one with the smallest label and vector counts."""
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>").alias("v"))
    rows = rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    length = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.filter(F.size("v") == (length["n"] if length else 0))
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("item")).select(
        "vec_id", "item.label", F.transform("item.v", lambda x: F.floor(x * scale)).alias("v"))


def _first_of_each(k: int, *order: np.ndarray) -> np.ndarray:
    """Places of the first ``k`` of every group when sorted by ``order``, whose first two
    arrays name the group."""
    by = np.lexsort(order[::-1])
    new = np.ones(len(by), bool)
    new[1:] = (np.diff(order[0][by]) != 0) | (np.diff(order[1][by]) != 0)
    starts = np.flatnonzero(new)
    within = np.arange(len(by)) - np.repeat(starts, np.diff(np.append(starts, len(by))))
    return by[within < k]


class Block:
    """Anchors with the limits of their slots, and the best items found for each slot."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, limits: list[list[int]], same: bool, k: int):
        self.ids, self.labels, self.vectors, self.same, self.k = ids, labels, vectors, same, k
        self.limits = np.full((len(ids), max(map(len, limits)) + 1), NONE, np.int64)
        for row, own in zip(self.limits, limits):
            row[:len(own)] = own
        self.found = [np.empty(0, np.int64)] * 4

    def compare(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Take in items: keep those among the best ``k`` of a slot, ties to the smaller id."""
        parts = [self.found]
        for a in range(0, len(self.ids), ROWS):
            own = slice(a, a + ROWS)
            scores = _products(self.vectors[own], vectors)
            fits = ((self.labels[own, None] == labels) == self.same) & (self.ids[own, None] != ids)
            for slot in range(self.limits.shape[1] - 1):
                high, low = self.limits[own, slot, None], self.limits[own, slot + 1, None]
                inside = np.where(fits & (scores <= high) & (scores > low), scores, NONE)
                worst = np.partition(inside, -self.k, axis=1)[:, -self.k, None] if len(ids) > self.k else NONE
                rows, columns = np.nonzero((inside >= worst) & (inside > NONE))
                parts.append([rows + a, np.full(len(rows), slot), inside[rows, columns], ids[columns]])
        row, slot, score, item = (np.concatenate(p) for p in zip(*parts))
        best = _first_of_each(self.k, row, slot, -score, item)
        self.found = [row[best], slot[best], score[best], item[best]]

    def rows(self) -> pa.RecordBatch:
        row, slot, score, item = self.found
        return pa.RecordBatch.from_pydict({"anchor_id": self.ids[row], "slot": slot.astype(np.int32), "vec_id": item, "score": score})


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, by floating point where that is exact."""
    largest = [float(np.abs(x).max(initial=0)) for x in (a, b)]
    if largest[0] * largest[1] * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def best_per_slot(items: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The ``k`` items with the highest scores in every slot of every anchor: ``anchor_id,
    slot, vec_id, score``.

    ``anchors`` has ``limits`` besides the columns of ``items``: the highest score of each
    slot, in descending order; a slot ends above the next one's.
    """
    n_anchors, n_items = anchors.count(), items.count()
    blocks = max(1, math.ceil(n_anchors / BLOCK))
    splits = max(1, n_items // max(SPLIT, 10 * n_anchors // blocks))

    def dealt(rows: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))

    both = dealt(anchors, "block", blocks, "split", splits).unionByName(
        dealt(items.withColumn("limits", F.lit(None).cast("array<long>")), "split", splits, "block", blocks))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, block, waiting = None, None, []
        for batch in batches:
            place = np.stack([batch.column(i).to_numpy() for i in (0, 1, 2)], axis=1)
            for start, end in _runs(place):
                part = batch.slice(start, end - start)
                if tuple(place[start, :2]) != key:
                    if block:
                        yield block.rows()
                    key, block, waiting = tuple(place[start, :2]), None, []
                if not place[start, 2]:
                    waiting.append(part)
                    continue
                if waiting:
                    ids, labels, vectors = (np.concatenate(c) for c in zip(*map(_arrays, waiting)))
                    limits = [own for p in waiting for own in p.column(6).to_pylist()]
                    block, waiting = Block(ids, labels, vectors, limits, same_label, k), []
                if block:
                    for at in range(0, part.num_rows, COLUMNS):
                        block.compare(*_arrays(part.slice(at, COLUMNS)))
        if block:
            yield block.rows()

    met = both.select("block", "split", F.col("limits").isNull().cast("int").alias("is_item"), "vec_id", "label", "v", "limits").repartition(
        blocks * splits, "block", "split").sortWithinPartitions("block", "split", "is_item")
    found = met.mapInArrow(compare, "anchor_id long, slot int, vec_id long, score long")
    return _ranked(found, ["anchor_id", "slot"], k).drop("rank")


def _runs(place: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of each run of equal rows."""
    edges = np.flatnonzero(np.any(np.diff(place, axis=0) != 0, axis=1)) + 1
    return zip([0, *edges], [*edges, len(place)]) if len(place) else iter(())


def _arrays(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = part.column(5).flatten().to_numpy().reshape(part.num_rows, -1)
    return part.column(3).to_numpy(), part.column(4).to_numpy(), vectors


def _ranked(rows: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` rows with the highest scores of each group, with their ``rank`` from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   lowest: int = LOWEST, highest: int = HIGHEST, scale: int = SCALE) -> DataFrame:
    """Hard negatives of every anchor and positive: ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, label`` and ``embedding``; ``is_anchor`` picks the anchors
    among its rows.  A score is the inner product with the anchor, in units of ``1 / scale**2``;
    ties go to the smaller ``vec_id``.  An anchor's positives are the ``positives`` best items
    of its label.  Their negatives are the ``negatives`` best of other labels whose score is
    at least ``lowest`` and at most ``highest`` percent of the positive's.  An anchor without
    positives, and a positive without such items, give no row.  Items that ``usable`` leaves
    out take no part; scores must fit into 64 bits.
    """
    items = checkpointed(usable(vectors, scale))
    chosen = items.filter(is_anchor)
    everything = F.array(F.lit(np.iinfo(np.int64).max))
    best = checkpointed(_ranked(best_per_slot(items, chosen.withColumn("limits", everything), True, positives), ["anchor_id"], positives))
    upper = F.expr(f"(score * {highest} - pmod(score * {highest}, 100)) div 100")
    limits = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(upper), asc=False).alias("limits"))
    kept = best_per_slot(items, chosen.join(limits, "vec_id"), False, negatives)
    windows = best.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("rank") - 1).alias("first_slot"))
    fitting = windows.join(kept, "anchor_id").filter(
        (F.col("slot") >= F.col("first_slot")) & (F.col("score") * 100 >= F.col("positive_score") * lowest))
    return _ranked(fitting, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
