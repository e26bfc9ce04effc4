"""Language identification by prediction by partial matching (PPM).

Each language gets a context tree over bytes: for every context of up to
``order`` bytes, how often each byte followed it.  A byte costs
``-log2 P(byte | longest known context)`` bits; a byte new to a context first
pays for an escape and is then coded in the context one byte shorter, without
the bytes already ruled out (escape method C with exclusions).  The statistics
are frozen after training, so a text's code length under each language is a sum
of table lookups, and the language that codes the text shortest is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerflow.llm.corpus import corpus_table

UNDETERMINED = "und"
#: Longest context, in bytes.
ORDER = 3
#: Labelled documents per language that the statistics are taken from.
SAMPLE_DOCS = 2_000
#: A context seen fewer times than this is left out of the trees.
MIN_CONTEXT = 8
#: Bytes scored at once in a task.
WINDOW = 1 << 18


@dataclass
class ContextTrees:
    """Frozen statistics of all languages over one shared set of contexts.

    ``symbols`` maps a byte to its symbol (0: never seen in training).
    ``children[k]`` maps (context of k bytes, next symbol) to the context of
    k + 1 bytes, 0 if unknown.  ``bits[k]`` holds, for each context of k bytes
    and symbol, the code length under each language.
    """

    languages: list[str]
    symbols: np.ndarray
    children: list[np.ndarray]
    bits: np.ndarray
    first: list[int]

    def code_lengths(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Bits needed for each text ``data[start:end]``, one column per
        language.  Texts are followed by a byte that no context holds, so no
        context reaches from one text into the next."""
        order = len(self.children)
        total = np.zeros((len(starts), len(self.languages)))
        for lo in range(0, len(data), WINDOW):
            hi, back = min(lo + WINDOW, len(data)), min(lo, order)
            x = self.symbols[data[lo - back:hi]]
            row = np.zeros(len(x), dtype=np.int32)
            known = np.zeros(len(x), dtype=np.int32)
            for depth, child in enumerate(self.children):
                before = np.zeros(len(x), dtype=np.int32)
                before[1:] = known[:-1]
                known = child[before, x]
                row[1:] = np.where(known[:-1] > 0, known[:-1] + self.first[depth + 1], row[1:])
            spent = self.bits[row[back:], x[back:]]
            upto = np.zeros((hi - lo + 1, len(self.languages)))
            np.cumsum(spent, axis=0, dtype=np.float64, out=upto[1:])
            a, b = np.searchsorted(ends, lo, "right"), np.searchsorted(starts, hi, "left")
            total[a:b] += upto[np.minimum(ends[a:b], hi) - lo] - upto[np.maximum(starts[a:b], lo) - lo]
        return total


def build_trees(languages: list[str], lang: np.ndarray, grams: np.ndarray, count: np.ndarray,
                min_context: int = MIN_CONTEXT) -> ContextTrees:
    """Context trees from byte strings of ``order + 1`` bytes (rows of
    ``grams``, zero-padded at the start of a text) with their language and count."""
    order, n_lang = grams.shape[1] - 1, len(languages)
    seen = np.unique(grams)
    seen = seen[seen > 0]
    symbols = np.zeros(256, dtype=np.int32)
    symbols[seen] = np.arange(1, len(seen) + 1)
    width = len(seen) + 1
    copies = np.ones(width)
    copies[0] = 256 - len(seen)  # symbol 0 stands for every unseen byte
    g = symbols[grams]

    def prices(context: np.ndarray, rows: int, use: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        times = np.zeros((rows, width, n_lang), dtype=np.float32)
        np.add.at(times, (context[use], g[use, order], lang[use]), count[use])
        met = times > 0
        escapes = met.sum(axis=1, keepdims=True)
        total = times.sum(axis=1, keepdims=True)
        left = 1 - np.sum(shorter * met * copies[None, :, None], axis=1, keepdims=True)
        share = np.where(total > 0, escapes / np.maximum(total + escapes, 1), 1)
        return np.where(met, times / np.maximum(total + escapes, 1),
                        share * shorter / np.maximum(left, 1e-9)).astype(np.float32)

    use = g[:, order] > 0
    context = np.zeros(len(g), dtype=np.int64)
    level = prices(context, 1, use, np.full((1, width, n_lang), 1 / 256, dtype=np.float32))
    levels, children, first = [level], [], [0, 0]
    shorter_of = context
    for depth in range(1, order + 1):
        # The context of ``depth`` bytes is known by its text, oldest byte first.
        use = use & (g[:, order - depth] > 0)
        key = np.zeros(len(g), dtype=np.int64)
        for j in range(order - depth, order):
            key = key * width + g[:, j]
        keys, where = np.unique(key[use], return_inverse=True)
        often = np.bincount(where, weights=count[use]) >= min_context
        keys = keys[often]
        spot = np.minimum(np.searchsorted(keys, key), max(len(keys) - 1, 0))
        use = use & (keys[spot] == key if len(keys) else False)
        context = np.where(use, spot + 1, 0)
        parent = np.zeros(len(keys) + 1, dtype=np.int64)
        parent[context[use]] = shorter_of[use]
        # Without its last byte, a context of this depth is one of the depth before.
        child = np.zeros((len(levels[-1]) if depth > 1 else 1, width), dtype=np.int32)
        if depth == 1:
            child[0, keys] = np.arange(1, len(keys) + 1)
        else:
            prefix = np.minimum(np.searchsorted(before, keys // width), max(len(before) - 1, 0))
            ok = before[prefix] == keys // width if len(before) else np.zeros(len(keys), bool)
            child[prefix[ok] + 1, (keys % width)[ok]] = np.nonzero(ok)[0] + 1
        level = prices(context, len(keys) + 1, use, levels[-1][parent])
        first.append(first[-1] + len(levels[-1]))
        levels.append(level)
        children.append(child)
        shorter_of, before = context, keys
    bits = -np.log2(np.maximum(np.concatenate(levels), 1e-12))
    return ContextTrees(languages, symbols, children, bits, first[1:])


def _ended(text: Column) -> Column:
    """The text in lower case and UTF-8, followed by a zero byte."""
    return F.concat(F.lower(F.coalesce(text, F.lit(""))), F.lit("\0")).cast("binary")


def _texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column and the offsets of its values."""
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", order: int = ORDER,
          min_context: int = MIN_CONTEXT) -> ContextTrees:
    """Context trees from labelled texts; rows without text or language are
    ignored.  The byte strings are counted by Spark; what the driver gathers is
    the distinct ones, so pass a bounded sample."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                data, _ = _texts(batch.column(1).slice(i, 1))
                data = np.concatenate([np.zeros(order, np.uint8), data[:-1]]).astype(np.int64)
                key = np.zeros(len(data) - order, np.int64)
                for j in range(order + 1):
                    key = key << 8 | data[j:len(data) - order + j]
                keys, count = np.unique(key, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column(0)[i].as_py()] * len(keys), pa.string()), pa.array(keys), pa.array(count)],
                    names=["lang", "string", "n"])

    rows = labelled.filter(F.col(text).isNotNull() & F.col(lang).isNotNull())
    counts = (
        rows.select(F.col(lang).alias("lang"), _ended(F.col(text)).alias("text"))
        .mapInArrow(strings, "lang string, string long, n long")
        .groupBy("lang", "string").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = sorted(counts["lang"].unique())
    keys = counts["string"].to_numpy(dtype=np.int64)
    grams = np.stack([keys >> 8 * (order - j) & 255 for j in range(order + 1)], axis=1)
    index = {name: i for i, name in enumerate(languages)}
    return build_trees(languages, counts["lang"].map(index).to_numpy(dtype=np.int64), grams,
                       counts["n"].to_numpy(dtype=np.int64), min_context)


def predict(docs: DataFrame, trees: ContextTrees, text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``lang_pred``, ``score`` and ``bits_per_byte``.

    ``score`` is the posterior of the predicted language if all are equally
    likely beforehand.  A text that is null or has no letter gets ``und``, score
    0 and null bits.  Columns of these names in ``docs`` are replaced.
    """
    added = ("lang_pred", "score", "bits_per_byte")
    keep = [F.col(f"`{c}`") for c in docs.columns if c != text and c not in added]
    model = docs.sparkSession.sparkContext.broadcast(trees)

    # Only what is scored goes to Python, and only the verdict comes back.
    @F.arrow_udf("lang_pred string, score double, bits_per_byte double")
    def score(texts: pa.Array, letters: pa.Array) -> pa.Array:
        own = model.value
        data, offsets = _texts(texts)
        starts, ends = offsets[:-1], offsets[1:] - 1
        spent = own.code_lengths(data, starts, ends) if own.languages else np.zeros((len(texts), 1))
        best = spent.argmin(axis=1)
        least = spent.min(axis=1)
        sure = 1 / np.exp2(np.maximum(least[:, None] - spent, -1000)).sum(axis=1)
        told = letters.to_numpy(zero_copy_only=False) & bool(own.languages)
        names = np.array([*own.languages, UNDETERMINED], dtype=object)
        return pa.StructArray.from_arrays(
            [pa.array(names[np.where(told, best, -1)], pa.string()), pa.array(np.where(told, sure, 0.0)),
             pa.array(least / np.maximum(ends - starts, 1), mask=~told)], names=added)

    letters = F.coalesce(F.col(f"`{text}`").rlike(r"\p{L}"), F.lit(False))
    return docs.select(*keep, score(_ended(F.col(f"`{text}`")), letters).alias("_told")).select(*keep, "_told.*")


def held_out(doc_id: Column) -> Column:
    """A third of the documents, chosen by id, that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_sample(docs: DataFrame, docs_per_language: int = SAMPLE_DOCS) -> DataFrame:
    """``text`` and ``lang`` of at most ``docs_per_language`` labelled documents
    of each language that are not held out, chosen by a hash of their id."""
    pick = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    usable = docs.filter(F.col("lang").isNotNull() & ~held_out(F.col("doc_id")))
    ids = (
        usable.select("doc_id", "lang").withColumn("_rank", F.row_number().over(pick))
        .filter(F.col("_rank") <= docs_per_language).select("doc_id").distinct()
    )
    return usable.select("doc_id", "text", "lang").join(F.broadcast(ids), "doc_id", "left_semi").drop("doc_id")


def predict_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document: ``doc_id, held_out, lang_pred, score,
    bits_per_byte``, learned from a sample of the documents not held out."""
    docs = corpus_table(spark, base_dir, "documents")
    trees = train(training_sample(docs))
    return predict(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), trees)


def keep_identified(docs: DataFrame, trees: ContextTrees, max_bits: float = 8.0) -> DataFrame:
    """The documents written in a learned language, with their columns.

    Rejected are texts that are null or without a letter, and texts that no
    language codes in under ``max_bits`` bits a byte, the length of the plain text.
    """
    told = predict(docs.select("*", F.col("text").alias("_scored")), trees, "_scored")
    return told.filter((F.col("lang_pred") != UNDETERMINED) & (F.col("bits_per_byte") < max_bits)).select(*docs.columns)
