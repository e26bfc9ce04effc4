"""Headline sentiment scoring and the scored-news enrichment.

Three scorers share one interface, ``scorer.score(df, text_col)``, which adds
``sentiment`` (positive, negative or neutral) and ``sentiment_score`` (the
label's probability, rounded to 4 places):

* ``ModelScorer`` runs a text classifier as distributed batch inference with
  ``mapInPandas``; ``FinbertScorer`` gives it the pretrained financial
  sentiment model exported to ONNX with its tokenizer, loaded once per
  Python worker, with input cut to 512 tokens.
* ``DistilledScorer`` applies a small classifier that ``distill_sentiment_model`` learned
  from scored news.
* ``LexiconScorer`` is the default when no model folder is named:
  cue words of financial headlines are counted with built-in expressions and
  turned into probabilities with a softmax, entirely in the JVM.  It is a
  stand-in, not the pretrained model.
"""

from __future__ import annotations

import datetime as dt
import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tickerflow import config
from tickerflow.functions import tag_ticker
from tickerflow.operators.distill import DistilledScorer
from tickerflow.operators.news import extract_headlines
from tickerflow.schemas import RAW_NEWS_COLUMNS
from tickerflow.session import path_exists
from tickerflow.sources.sinks import stamp_ingested_at

# Model label order of the pretrained financial sentiment model.
MODEL_LABELS = ("positive", "negative", "neutral")

# Cue words of the offline scorer: verbs and phrases that signal a rise or a fall.
POSITIVE_CUES = (
    "surges", "soars", "jumps", "rallies", "climbs", "gains", "rises", "beats", "wins",
    "expands", "upgrade", "record high", "upbeat", "boosts", "tops",
)
NEGATIVE_CUES = (
    "slumps", "plunges", "drops", "falls", "slides", "sinks", "tumbles", "misses", "cuts",
    "delays", "warns", "lawsuit", "downgrade", "recall", "probe", "layoffs", "weak",
)


class LexiconScorer:
    """Offline headline scorer from cue-word counts, evaluated in the JVM."""

    def __init__(self, positive=POSITIVE_CUES, negative=NEGATIVE_CUES, weight: float = 2.0):
        self.positive = tuple(positive)
        self.negative = tuple(negative)
        self.weight = weight

    def _hits(self, text: Column, words) -> Column:
        lowered = F.lower(text)
        total = F.lit(0)
        for w in words:
            total = total + F.when(lowered.contains(w), 1).otherwise(0)
        return total

    def score(self, df: DataFrame, text_col: str) -> DataFrame:
        text = F.coalesce(F.col(text_col), F.lit(""))
        pos = F.exp(F.lit(self.weight) * self._hits(text, self.positive))
        neg = F.exp(F.lit(self.weight) * self._hits(text, self.negative))
        neu = F.lit(math.e)
        total = pos + neg + neu
        label = F.when((pos >= neg) & (pos >= neu), "positive").when(neg >= neu, "negative").otherwise("neutral")
        top = F.greatest(pos, neg, neu) / total
        return df.withColumn("sentiment", label).withColumn("sentiment_score", F.round(top, 4))


class ModelScorer:
    """Distributed batch inference with any text classifier.

    ``factory`` is a picklable callable returning ``predict(texts) -> probs``,
    an array of shape (len(texts), 3) in ``MODEL_LABELS`` order.  Each Python
    worker calls the factory once per partition, so a model is loaded once
    and reused for every Arrow batch; rows move between the JVM and Python
    only as Arrow batches through ``mapInPandas``.
    """

    def __init__(self, factory, batch_size: int = 64):
        self.factory = factory
        self.batch_size = batch_size

    def score(self, df: DataFrame, text_col: str) -> DataFrame:
        factory, batch_size = self.factory, self.batch_size
        schema = StructType(df.schema.fields + [StructField("sentiment", StringType()),
                                                StructField("sentiment_score", DoubleType())])

        def run(batches):
            import numpy as np

            predict = factory()
            for pdf in batches:
                texts = pdf[text_col].fillna("").tolist()
                labels, scores = [], []
                for start in range(0, len(texts), batch_size):
                    probs = np.asarray(predict(texts[start:start + batch_size]), dtype=float)
                    best = probs.argmax(axis=1)
                    labels += [MODEL_LABELS[i] for i in best]
                    scores += [round(float(p[i]), 4) for p, i in zip(probs, best)]
                yield pdf.assign(sentiment=labels, sentiment_score=scores)

        return df.mapInPandas(run, schema)


class OnnxFinbert:
    """Picklable factory of the pretrained financial sentiment model.

    ``model_dir`` holds ``model.onnx`` and ``tokenizer.json`` and must be
    readable from every executor.  Input is cut to ``max_tokens`` tokens;
    logits become probabilities with a softmax.
    """

    def __init__(self, model_dir: str, max_tokens: int = config.SENTIMENT_MAX_TOKENS):
        self.model_dir = model_dir
        self.max_tokens = max_tokens

    def __call__(self):
        import numpy as np
        import onnxruntime as ort
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(os.path.join(self.model_dir, "tokenizer.json"))
        tokenizer.enable_truncation(self.max_tokens)
        tokenizer.enable_padding()
        session = ort.InferenceSession(os.path.join(self.model_dir, "model.onnx"))
        inputs = {i.name for i in session.get_inputs()}

        def predict(texts):
            enc = tokenizer.encode_batch(texts)
            feed = {
                "input_ids": np.array([e.ids for e in enc], dtype=np.int64),
                "attention_mask": np.array([e.attention_mask for e in enc], dtype=np.int64),
                "token_type_ids": np.array([e.type_ids for e in enc], dtype=np.int64),
            }
            logits = session.run(None, {k: v for k, v in feed.items() if k in inputs})[0]
            z = np.exp(logits - logits.max(axis=1, keepdims=True))
            return z / z.sum(axis=1, keepdims=True)

        return predict


def FinbertScorer(model_dir: str, max_tokens: int = config.SENTIMENT_MAX_TOKENS,
                  batch_size: int = 64) -> ModelScorer:
    """The pretrained financial sentiment model run with ONNX Runtime."""
    return ModelScorer(OnnxFinbert(model_dir, max_tokens), batch_size)


def default_scorer(model_dir: str | None = None):
    """The scorer of the model in ``model_dir``, or the lexicon scorer if none is named.

    The folder holds a pretrained model (``model.onnx``) or a saved classifier.  One
    without a model raises an error; it never changes the method.
    """
    if model_dir is None:
        return LexiconScorer()
    if path_exists(SparkSession.active(), os.path.join(model_dir, "model.onnx")):
        return FinbertScorer(model_dir)
    if path_exists(SparkSession.active(), os.path.join(model_dir, "metadata")):
        return DistilledScorer(model_dir)
    raise FileNotFoundError(f"no model.onnx or saved classifier in {model_dir}")


def score_sentiment(df: DataFrame, text_col: str, scorer=None) -> DataFrame:
    """Add ``sentiment`` and ``sentiment_score`` for the text in ``text_col``."""
    return (scorer or LexiconScorer()).score(df, text_col)


def score_headline_sentiment(headlines: DataFrame, scorer=None, text_col: str = "title") -> DataFrame:
    """Headlines with a title, each with its sentiment label and confidence."""
    rows = headlines.filter(F.col(text_col).isNotNull()).select("raw_id", text_col)
    return score_sentiment(rows, text_col, scorer)


def enrich_headlines(raw_headlines: DataFrame, scorer=None, now: dt.datetime | None = None) -> DataFrame:
    """Score and ticker-tag every titled headline into the 8 scored news columns.

    Only the four scorer columns are read; the title is kept unchanged.
    ``ingested_at`` is ``now`` or the scoring time.
    """
    scored = score_sentiment(extract_headlines(raw_headlines), "title", scorer)
    out = scored.select(
        F.col("raw_id").alias("article_id"),
        tag_ticker("title").alias("ticker"),
        F.col("title").alias("headline"),
        F.col("source_name").alias("source"),
        "published_at",
        "sentiment",
        "sentiment_score",
    )
    return stamp_ingested_at(out, now).select(*RAW_NEWS_COLUMNS)
