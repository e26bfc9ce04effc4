"""Removal of lines that many documents share (menus, notices, licences).

Lines are compared by the 64-bit hash of their trimmed, lower-cased text.  The
hashes found in enough documents are indexed in shards, each a minimal perfect
hash function over its lines with one array of fingerprints and one of counts: a
dozen bytes a line and no empty slots.  The shards go to the executors in groups
of bounded size, and documents look their lines up there, so no line is ever
shuffled with its document.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tickerflow.llm.corpus import checkpointed, corpus_table

MIN_DOCS = 10
#: Lines in a shard, and shards sent to the executors at once (under 100 MB).
SHARD_LINES = 1_000_000
GROUP_SHARDS = 6


@dataclass
class LineTable:
    """A minimal perfect hash function with the fingerprint and count of each line.

    Every level is a bit array twice as long as the number of lines left; lines
    that are alone on their bit are settled there, the others go to the next
    level.  A line's slot is the number of bits set before its own.
    """

    levels: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    fingerprints: np.ndarray = field(default_factory=lambda: np.zeros(1, np.uint64))
    counts: np.ndarray = field(default_factory=lambda: np.zeros(1, np.uint32))

    @classmethod
    def build(cls, lines: np.ndarray, counts: np.ndarray) -> LineTable:
        """From distinct unsigned 64-bit hashes and their counts."""
        table, left, settled = cls(), lines, 0
        while len(left):
            bits = -(-2 * len(left) // 64) * 64
            at = table._bit(left, len(table.levels), bits)
            alone = np.bincount(at.astype(np.int64), minlength=bits) == 1
            words = np.packbits(alone, bitorder="little").view(np.uint64)
            before = np.cumsum(np.bitwise_count(words), dtype=np.uint64) - np.bitwise_count(words) + np.uint64(settled)
            table.levels.append((words, before.astype(np.uint32)))
            settled += int(alone.sum())
            left = left[~alone[at.astype(np.int64)]]
        if len(lines):
            slot = table._slots(lines)
            table.fingerprints, table.counts = np.empty(len(lines), np.uint64), np.empty(len(lines), np.uint32)
            table.fingerprints[slot] = lines
            table.counts[slot] = np.minimum(counts, 2**32 - 1)
        return table

    @staticmethod
    def _bit(lines: np.ndarray, level: int, bits: int) -> np.ndarray:
        mixed = (lines ^ np.uint64(level * 0x9E3779B97F4A7C15 & 2**64 - 1)) * np.uint64(0xFF51AFD7ED558CCD)
        mixed = (mixed ^ mixed >> np.uint64(33)) * np.uint64(0xC4CEB9FE1A85EC53)
        return (mixed >> np.uint64(32)) * np.uint64(bits) >> np.uint64(32)

    def _slots(self, lines: np.ndarray) -> np.ndarray:
        slot, open_ = np.zeros(len(lines), np.int64), np.ones(len(lines), bool)
        for level, (words, before) in enumerate(self.levels):
            at = self._bit(lines, level, 64 * len(words))
            word, bit = words[at >> np.uint64(6)], at & np.uint64(63)
            here = open_ & (word >> bit & np.uint64(1) == 1)
            below = np.bitwise_count(word & (np.uint64(1) << bit) - np.uint64(1))
            slot[here] = (before[at >> np.uint64(6)] + below)[here]
            open_ &= ~here
        return slot

    def count(self, lines: np.ndarray) -> np.ndarray:
        """In how many documents each line was found; 0 for lines not indexed."""
        slot = self._slots(lines)
        return np.where(self.fingerprints[slot] == lines, self.counts[slot], 0)


def line_keys(text: bytes | None, min_chars: int) -> list[int | None]:
    """The key of every line of a text: the hash of the line without white space
    at its ends and with A-Z in lower case; None if it has under ``min_chars``
    characters."""
    keys = [line.strip() for line in (text or b"").lower().split(b"\n")]
    return [xxh64_intdigest(k) if len(k) >= min_chars and len(k.decode()) >= min_chars else None for k in keys]


def common_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = 1) -> DataFrame:
    """Lines found in at least ``min_docs`` rows of ``docs``: ``line`` (hash as a
    signed long) and ``docs``.  Each task first counts its own documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [k for text in batch.column(0).cast(pa.binary()) for k in {*line_keys(text.as_py(), min_chars)} - {None}]
            lines, n = np.unique(np.array(found, np.uint64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(lines.view(np.int64)), pa.array(n)], names=["line", "docs"])

    return (
        docs.select("text").mapInArrow(count, "line long, docs long")
        .groupBy("line").agg(F.sum("docs").alias("docs")).filter(F.col("docs") >= min_docs)
    )


def index_lines(lines: DataFrame, shard_lines: int = SHARD_LINES) -> DataFrame:
    """One row per shard: ``shard`` (from 0) and its pickled ``LineTable``."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        table = LineTable.build(rows["line"].to_numpy(np.int64).view(np.uint64), rows["docs"].to_numpy())
        return pd.DataFrame({"shard": rows["shard"].iloc[:1], "table": [pickle.dumps(table)]})

    shards = -(-lines.count() // shard_lines) or 1
    return (
        lines.withColumn("shard", F.pmod(F.col("line"), F.lit(shards)))
        .groupBy("shard").applyInPandas(build, "shard long, table binary")
    )


def drop_common_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = 1,
                      shard_lines: int = SHARD_LINES, group_shards: int = GROUP_SHARDS) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` of them share, in
    every document that has them, and with ``n_lines`` (before) and ``n_dropped``.

    Lines are split at ``\\n`` and the others keep their text and order.  Lines of
    under ``min_chars`` characters (1 or more) stay.  A null text counts as one
    empty line and becomes an empty text.  Columns named like the two new ones
    are replaced.
    """
    spark = docs.sparkSession
    shards = checkpointed(index_lines(checkpointed(common_lines(docs, min_docs, min_chars)), shard_lines))
    n_shards = (shards.agg(F.max("shard")).first()[0] or 0) + 1
    out = docs.drop("n_lines", "n_dropped").withColumns({"n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long")})
    text_at, schema = docs.drop("n_lines", "n_dropped").columns.index("text"), out.schema
    for first in range(0, n_shards, group_shards):
        # Few rows of bounded size: a group of shards is what each executor holds at a time.
        rows = shards.filter(F.col("shard").between(first, first + group_shards - 1)).collect()
        tables = spark.sparkContext.broadcast({r["shard"]: pickle.loads(r["table"]) for r in rows})

        def probe(batches: Iterator[pa.RecordBatch], tables=tables, first=first) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column(text_at).cast(pa.binary()).to_pylist()
                keys = [line_keys(text, min_chars) for text in texts]
                flat = np.array([k or 0 for own in keys for k in own], np.uint64)
                drop, shard = np.zeros(len(flat), bool), flat.view(np.int64) % n_shards
                for number, table in tables.value.items():
                    here = shard == number
                    drop[here] = table.count(flat[here]) >= min_docs
                drop &= np.array([k is not None for own in keys for k in own], bool)
                ends = np.cumsum([len(own) for own in keys])
                kept = [(text or b"") if not drop[end - len(own):end].any() else
                        b"\n".join(line for line, gone in zip(text.split(b"\n"), drop[end - len(own):end]) if not gone)
                        for text, own, end in zip(texts, keys, ends)]
                dropped = np.array([drop[end - len(own):end].sum() for own, end in zip(keys, ends)], np.int64)
                columns = [*batch.columns]
                columns[text_at] = pa.array(kept, pa.binary()).cast(pa.string())
                if first == 0:
                    columns[-2] = pa.array([len(own) for own in keys], pa.int64())
                columns[-1] = pa.array(dropped + columns[-1].to_numpy())
                yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

        out = out.mapInArrow(probe, schema)
        if first + group_shards < n_shards:
            out = checkpointed(out)
    return out


def drop_lines_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """What stays of each document without lines that ten or more share:
    ``doc_id, n_lines, n_dropped, kept_sha256``."""
    docs = corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    return drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
