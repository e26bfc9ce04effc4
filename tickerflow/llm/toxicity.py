"""Toxic documents, found by a linear classifier over character n-grams.

Each text becomes the set of its lower-cased character n-grams, hashed to ``PLACES``
places.  A place is scaled by its naive Bayes log-count ratio: how much more often toxic
texts have it than others.  A logistic regression over the scaled places then weighs
them.  Presence counts and not frequency, and lengths are not evened out, so an insult
weighs the same in a short text and in a very long one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.corpus import checkpointed, corpus_table, small_side

LENGTHS = (4, 5)
PLACE_BITS = 18
PLACES = 1 << PLACE_BITS
#: Added to each place's counts before ratios are taken.
SMOOTHING = 1.0
#: Labelled documents of each class, about, that a model learns from at most, and those
#: among them that the regression is fitted on; the others only count for the ratios.
LABELLED, SAMPLE = 200_000, 3_000
#: Places that the regression weighs: those whose ratios stand out most from chance.
WEIGHED = 10_000
REGULARIZATION = 1e-3


@dataclass
class ToxicityModel:
    """One weight per place; a text's log-odds are the intercept and the weights of its places."""

    intercept: float
    weights: np.ndarray = field(default_factory=lambda: np.zeros(PLACES, np.float32))

    def score(self, text: str | None) -> float:
        own = grams(text)
        odds = self.intercept + float(self.weights[distinct(own[self.weights[own] != 0])].sum(dtype=np.float64))
        return float(1 / (1 + np.exp(-np.clip(odds, -700, 700))))


def grams(text: str | None) -> np.ndarray:
    """The places of a text's character n-grams, repeats included."""
    codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "surrogatepass"), "<u4")
    found, hashes = [], np.zeros(len(codes), np.uint32)
    for i in range(max(LENGTHS)):
        hashes = (hashes[:max(len(codes) - i, 0)] ^ codes[i:]) * np.uint32(0x9E3779B1)
        hashes ^= hashes >> np.uint32(15)
        if i + 1 in LENGTHS:
            found.append(hashes * np.uint32(0x85EBCA6B) >> np.uint32(32 - PLACE_BITS))
    return np.concatenate(found)


def distinct(values: np.ndarray) -> np.ndarray:
    """``values`` without repeats, ascending."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))[:len(values)]]


def class_counts(labelled: DataFrame) -> np.ndarray:
    """How many other and how many toxic texts have each place: two rows of ``PLACES`` counts.

    Every task adds up its own texts first, so what is shuffled depends on the number
    of tasks and places, not on the length of the texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, PLACES), np.int64)
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                counts[toxic, distinct(grams(text.as_py()))] += 1
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_pydict({"place": seen.astype(np.int32), "other": counts[0, seen], "toxic": counts[1, seen]})

    summed = labelled.select("text", "toxic").mapInArrow(count, "place int, other long, toxic long").groupBy("place").agg(
        F.sum("other").alias("other"), F.sum("toxic").alias("toxic")).toPandas()
    counts = np.zeros((2, PLACES))
    counts[:, summed["place"]] = summed[["other", "toxic"]].to_numpy().T
    return counts


def class_sizes(labels: DataFrame) -> dict[int, int]:
    return {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}


def picked(hashed: Column, sizes: dict[int, int], most: int) -> Column:
    """Whether a row with a ``toxic`` label belongs to the about ``most`` of its class that its hash picks."""
    share = lambda label: F.when(F.col("toxic") == label, F.lit(most * 1_000_000 // max(sizes.get(label, 0), most)))
    return F.pmod(hashed, F.lit(1_000_000)) < F.coalesce(share(0), share(1))


def train(labelled: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """A model learned from ``text`` and ``toxic`` (0 or 1; other labels are ignored).

    If only one class occurs, every text gets its label; without any rows, 0.  The rows
    are read several times.  The regression takes about ``sample`` rows of each class, picked by a hash of the text,
    so equal texts are in it together.
    """
    rows = labelled.filter(F.col("toxic").isin(0, 1)).select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int"))
    sizes = class_sizes(rows)
    if len(sizes) < 2:
        return ToxicityModel(40.0 if 1 in sizes else -40.0)
    counts = class_counts(rows) + SMOOTHING
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    weighed = np.sort(np.argsort(-np.abs(ratios) / np.sqrt((1 / counts).sum(axis=0)), kind="stable")[:WEIGHED])
    shared = rows.sparkSession.sparkContext.broadcast((weighed, ratios[weighed]))

    @F.udf(VectorUDT())
    def scaled(text):
        chosen, ratio = shared.value
        own = np.flatnonzero(np.isin(chosen, grams(text)))
        return Vectors.sparse(len(chosen), own, ratio[own])

    fitted_on = rows.filter(picked(F.xxhash64("text"), sizes, sample))
    fit = LogisticRegression(featuresCol="scaled", labelCol="toxic", regParam=REGULARIZATION, standardization=False, maxIter=50).fit(
        checkpointed(fitted_on.select("toxic", scaled("text").alias("scaled"))))
    model = ToxicityModel(fit.intercept)
    model.weights[weighed] = fit.coefficients.toArray() * ratios[weighed]
    return model


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, the probability that the text is toxic, and ``predicted``,
    1 from a score of 0.5 on.  Columns of these names are replaced.  A null text counts as
    an empty one, which gets the model's score for a text without any n-gram of its own."""
    kept = [c for c in docs.columns if c not in ("score", "predicted")]
    known = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([known.value.score(text.as_py()) for text in batch.column(batch.num_columns - 1)], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], scores], names=[*kept, "score"])

    own = [F.col(f"`{c}`") for c in kept]
    scored = docs.select(*own, F.col("text").alias("_text")).mapInArrow(judge, docs.select(*own).schema.add("score", "double"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, chosen by id, whose labels no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of every document: ``doc_id, held_out, score, predicted``, learned
    from the labels of documents that are not held out."""
    docs = corpus_table(spark, base_dir, "documents")
    labels = corpus_table(spark, base_dir, "labels").filter(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1))
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # Few enough to be sent to the texts, which are never shuffled.
    labels = checkpointed(labels.filter(picked(F.xxhash64("doc_id"), class_sizes(labels), LABELLED)))
    model = train(docs.select("doc_id", "text").join(small_side(labels), "doc_id"))
    return score(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), model).drop("text")
