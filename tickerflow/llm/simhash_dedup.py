"""Near-duplicate documents by SimHash and anchor-point covering.

A document's 64-bit fingerprint has a bit set where over half of its word
shingles' hashes have it.  To find fingerprints a few bits apart, some bits are cut
into two words of 23, and the code words of the perfect binary Golay code are the
anchors of each: every word lies within three bits (the covering radius) of exactly
one.  A fingerprint's home is the pair of anchors nearest to it.  Changing ``d`` of
its bits moves it away from there by ``d`` at most, so a fingerprint is sent to every
pair of anchors within covering radius plus ``d`` bits, and meets all fingerprints
within ``d`` bits at their homes, where the whole fingerprints are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh64_intdigest

from tickerflow.llm.components import connected_components
from tickerflow.llm.corpus import checkpointed, corpus_table, small_side
from tickerflow.llm.decontamination import row_key

SHINGLE_WORDS = 3
MAX_BITS = 2
#: Length, generator polynomial and covering radius of the Golay code.
LENGTH, GENERATOR, RADIUS = 23, 0b110001110101, 3
#: Shingles whose bits are counted at once.
STEP = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text: words between ASCII white space, A-Z in lower
    case, in shingles with repeats; fewer words are one shingle, none give 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) > shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), STEP):
        ones += np.unpackbits(hashes[i:i + STEP].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, *more: Column) -> DataFrame:
    """``doc_id``, the columns ``more`` and ``simhash`` (the fingerprint as a signed long) of each row."""
    rows = docs.select(F.col("doc_id").cast("long"), *more, "text")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(batch.num_columns - 1).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(np.array(prints, np.uint64).view(np.int64))], names=[*batch.schema.names[:-1], "simhash"])

    return rows.mapInArrow(hashed, StructType([*rows.schema.fields[:-1], StructField("simhash", LongType())]))


def _syndrome(words: np.ndarray) -> np.ndarray:
    """The remainder of each 23-bit word by the generator; 0 for code words."""
    left = words.astype(np.int64)
    for bit in range(LENGTH - 1, LENGTH - 13, -1):
        left = np.where(left >> bit & 1, left ^ GENERATOR << bit - 11, left)
    return left


@lru_cache(maxsize=4)
def _ways(reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each syndrome, the changes of up to ``RADIUS + reach`` bits that lead to a
    code word, and how many bits over the radius each takes; grouped by syndrome
    with the start of every group."""
    changes = np.array([sum(1 << b for b in bits) for n in range(RADIUS + reach + 1)
                        for bits in combinations(range(LENGTH), n)])
    over = np.maximum(np.bitwise_count(changes).astype(np.int64) - RADIUS, 0)
    of = _syndrome(changes)
    order = np.lexsort((over, of))
    return changes[order], over[order], np.searchsorted(of[order], np.arange(2049))


def anchors(prints: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor pairs within covering radius plus ``reach`` bits of each
    fingerprint: row numbers and anchors.  With reach 0, each has its home only."""
    changes, over, starts = _ways(reach)
    low, high = (prints.view(np.int64) >> s & (1 << LENGTH) - 1 for s in (0, LENGTH))

    def near(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        own = _syndrome(words)
        n = starts[own + 1] - starts[own]
        row = np.repeat(np.arange(len(words)), n)
        way = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + starts[own][row]
        return row, words[row] ^ changes[way], over[way]

    row, first, spent = near(low)
    row2, second, spent2 = near(high[row])
    both = spent[row2] + spent2 <= reach
    return row[row2[both]], first[row2[both]] << LENGTH | second[both]


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs of different fingerprints at most ``max_bits`` apart: ``simhash, other``.
    ``prints`` has distinct fingerprints in the column ``simhash``."""

    def send(reach: int):
        def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                prints = batch.column(0).to_numpy()
                for i in range(0, len(prints), 4096):
                    row, anchor = anchors(prints[i:i + 4096], reach)
                    yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(prints[i:i + 4096][row])], names=["anchor", "simhash"])
        return prints.select("simhash").mapInArrow(sent, "anchor long, simhash long")

    homes = send(0).withColumnRenamed("simhash", "other")
    apart = F.bit_count(F.col("simhash").bitwiseXOR(F.col("other")))
    near = (F.col("simhash") < F.col("other")) & (apart <= max_bits)
    return send(max_bits).join(homes, "anchor").filter(near).select("simhash", "other")


def first_of_groups(prints: DataFrame, order: Column, max_bits: int = MAX_BITS) -> DataFrame:
    """The smallest ``order`` in the group of each fingerprint: ``simhash, first``."""
    distinct = checkpointed(prints.groupBy("simhash").agg(F.min(order).alias("own_first")))
    groups = connected_components(close_pairs(distinct, max_bits)).withColumnRenamed("node", "simhash")
    labelled = distinct.join(groups, "simhash", "left").withColumn("component", F.coalesce("component", "simhash"))
    smallest = labelled.groupBy("component").agg(F.min("own_first").alias("first"))
    return checkpointed(labelled.join(smallest, "component").select("simhash", "first"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Groups of near-duplicate documents: ``doc_id, simhash, component_id``.

    Fingerprints link at ``max_bits`` or fewer differing bits, equal ones always,
    and ``component_id`` is the smallest ``doc_id`` reachable over links.  Texts that
    are null or have no word share fingerprint 0.  Rows with a null ``doc_id`` link
    like any other; a group of only such rows has a null ``component_id``.
    """
    prints = checkpointed(fingerprints(docs, shingle_words))
    ids = first_of_groups(prints, F.col("doc_id"), max_bits).withColumnRenamed("first", "component_id")
    return prints.join(ids, "simhash").select("doc_id", "simhash", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, that with the smallest
    ``doc_id``.  Rows without an id come last; different texts are told apart by
    their content, also if they share an id or have none."""
    prints = checkpointed(fingerprints(docs, shingle_words, row_key(docs).alias("row_key")))
    order = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row_key")
    first = first_of_groups(prints, order, max_bits).select(F.col("first.row_key").alias("_kept")).distinct()
    keyed = docs.withColumn("_key", row_key(docs))
    kept = keyed.join(small_side(checkpointed(first)), F.col("_key") == F.col("_kept"), "left_semi")
    return kept.dropDuplicates(["_key"]).drop("_key")


def group_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document: ``doc_id, fingerprint,
    component_id``, the fingerprint in hexadecimal."""
    groups = near_duplicates(corpus_table(spark, base_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
