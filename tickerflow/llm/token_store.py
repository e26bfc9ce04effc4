"""Token ids of a corpus in a compact file format, and their way back.

A store is a folder of Parquet files in which every row is a chunk: the ids of
consecutive documents, cut into blocks of ``BLOCK`` ids.  The little-endian bytes
of a block's 32-bit ids are transposed into four byte planes (all lowest bytes
first, and so on), each compressed with zstandard: high bytes hardly vary, so
their planes shrink to almost nothing.  Chunks carry the ids and sizes of their
documents, and a chunk index beside them says where in the whole sequence each
chunk starts, so a reader can go straight to the chunk of any position.

Spark writes the files: a lost task is written again, and the store can lie on
any file system that Spark reaches.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickerflow.llm.corpus import corpus_table
from tickerflow.session import run_dir

VOCABULARY = "byte_bpe_50k.json"
#: Ids in a block, and ids after which a chunk is closed.
BLOCK = 1 << 16
CHUNK = 1 << 20
#: Word encodings that a task remembers.
REMEMBERED = 300_000
PUNCTUATION = ".,;:!?*%$#&()\"'"
#: Byte-level pre-tokenizers never join a character that isn't white space to
#: white space after it, so texts can be encoded in these pieces.
PIECES = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
CHUNK_COLUMNS = ("part int, chunk int, n_ids long, doc_ids array<long>, sizes array<long>, "
                 "blocks array<array<binary>>")


class Encoder:
    """Encodes texts with a byte-level tokenizer, each distinct word once.

    The ids equal those of the tokenizer for the whole text: where a text has the
    string of an added token, such as ``<|endoftext|>``, it gets that token's id.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        self.words: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Ids of the whole text as little-endian 32-bit integers."""
        if self.added.search(text):
            # Such a token may hold white space or stand inside a word.
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        words = self.words
        pieces = text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
        found = list(map(words.get, pieces))
        if None in found or "\0" in text:
            if "\0" in text or any(p[-1:].isspace() for p, ids in zip(pieces, found) if ids is None):
                # White space meets white space, which only the pattern splits rightly.
                pieces = PIECES.findall(text)
                found = list(map(words.get, pieces))
            self._encode_missing(pieces, found)
        return b"".join(found)

    def _encode_missing(self, pieces: list[str], found: list[bytes | None]) -> None:
        """Fill in what ``found`` lacks.  Punctuation after a letter is encoded, and
        remembered, apart from the word, as the tokenizer does itself."""
        words, parts, new = self.words, {}, set()
        for i, ids in enumerate(found):
            if ids is None:
                word = pieces[i].rstrip(PUNCTUATION)
                cut = len(word) if word[-1:].isalpha() else len(pieces[i])
                parts[i] = own = (pieces[i][:cut], pieces[i][cut:])
                new.update(p for p in own if p not in words)
        fresh = list(new)
        codes = self.tokenizer.encode_batch_fast(fresh, add_special_tokens=False)
        learned = {p: np.array(code.ids, dtype="<u4").tobytes() for p, code in zip(fresh, codes)}
        for i, own in parts.items():
            found[i] = b"".join([learned[p] if p in learned else words[p] for p in own])
        if len(words) < REMEMBERED:
            words.update((p, ids) for p, ids in learned.items() if not p[-1:].isspace())


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> Encoder:
    """A Python worker's encoder; a task empties its words, as the worker goes on to other jobs.

    Spark runs a worker per core, so the tokenizer's own threads would only compete for them.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(vocabulary)


def to_planes(ids: np.ndarray, compressor: zstandard.ZstdCompressor) -> list[bytes]:
    """The compressed byte planes of a block of ids, lowest bytes first."""
    return [compressor.compress(plane.tobytes()) for plane in ids.astype("<u4").view(np.uint8).reshape(-1, 4).T]


def from_planes(planes: list[bytes]) -> np.ndarray:
    """The ids of a block."""
    reader = zstandard.ZstdDecompressor()
    return np.stack([np.frombuffer(reader.decompress(p), np.uint8) for p in planes], axis=1).copy().view("<u4").ravel()


def write_store(docs: DataFrame, path: str, vocabulary: str, end_id: int = 0) -> None:
    """Encode the texts of ``docs`` in ascending ``doc_id`` order into a store.

    ``vocabulary`` is the content of a tokenizer file.  Every document ends with
    ``end_id``; a null or empty text has that id only.  Rows that share a
    ``doc_id`` (null comes first) follow each other in the order of their texts.
    """

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = _encoder(vocabulary), zstandard.ZstdCompressor(level=3)
        part, chunk = TaskContext.get().partitionId(), 0
        end = np.array([end_id], dtype="<u4").tobytes()
        doc_ids, sizes, waiting, length = [], [], [], 0

        def closed() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(waiting), dtype="<u4")
            blocks = [to_planes(ids[i:i + BLOCK], packer) for i in range(0, len(ids), BLOCK)]
            return pa.RecordBatch.from_pydict(
                {"part": pa.array([part], pa.int32()), "chunk": pa.array([chunk], pa.int32()),
                 "n_ids": [length], "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                 "sizes": [sizes], "blocks": pa.array([blocks], pa.list_(pa.list_(pa.binary())))})

        try:
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = encoder.encode(text.as_py() or "") + end
                    doc_ids.append(doc_id)
                    sizes.append(len(ids) // 4)
                    waiting.append(ids)
                    length += len(ids) // 4
                    if length >= CHUNK:
                        yield closed()
                        doc_ids, sizes, waiting, length, chunk = [], [], [], 0, chunk + 1
            if doc_ids:
                yield closed()
        finally:
            encoder.words.clear()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    (
        ordered.sortWithinPartitions("doc_id", "text").mapInArrow(chunks, CHUNK_COLUMNS)
        .write.option("compression", "uncompressed").parquet(os.path.join(path, "chunks"))
    )
    _chunk_index(docs.sparkSession, path).write.parquet(os.path.join(path, "index"))


def _chunk_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each chunk starts.  One row per written part is summed up in order."""
    chunks = spark.read.parquet(os.path.join(path, "chunks")).select(
        "part", "chunk", "n_ids", F.size("doc_ids").alias("n_docs"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("_ids")).select(
        "part", F.coalesce(F.sum("_ids").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("part").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    return chunks.join(parts, "part").select(
        "part", "chunk", (F.col("_start") + F.coalesce(F.sum("n_ids").over(within), F.lit(0))).alias("start"),
        "n_ids", "n_docs")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store: ``doc_id, start, n_tokens, ids``; ``ids`` is
    binary, little-endian 32-bit integers with the end id."""
    return _decode(spark, path, "ids binary", lambda ids: ids, pa.binary())


def _decode(spark: SparkSession, path: str, column: str, of_ids, kind: pa.DataType) -> DataFrame:
    name = column.split()[0]

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part, chunk, doc_ids, sizes, blocks = (c[i].as_py() for c in batch.columns)
                ids = np.concatenate([from_planes(b) for b in blocks]).tobytes()
                ends = np.cumsum(sizes)
                starts = ends - sizes
                yield pa.RecordBatch.from_pydict(
                    {"part": pa.array([part] * len(sizes), pa.int32()),
                     "chunk": pa.array([chunk] * len(sizes), pa.int32()),
                     "doc_id": pa.array(doc_ids, pa.int64()), "_offset": pa.array(starts),
                     "n_tokens": pa.array(sizes, pa.int64()),
                     name: pa.array([of_ids(ids[4 * a:4 * b]) for a, b in zip(starts, ends)], kind)})

    chunks = spark.read.schema(CHUNK_COLUMNS).parquet(os.path.join(path, "chunks"))
    docs = chunks.select("part", "chunk", "doc_ids", "sizes", "blocks").mapInArrow(
        documents, f"part int, chunk int, doc_id long, _offset long, n_tokens long, {column}")
    index = spark.read.schema("part int, chunk int, start long").parquet(os.path.join(path, "index"))
    return docs.join(index, ["part", "chunk"]).select(
        "doc_id", (F.col("start") + F.col("_offset")).alias("start"), "n_tokens", name)


def read_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store with the CRC-32 of its ids instead of the ids."""
    return _decode(spark, path, "ids_crc32 long", zlib.crc32, pa.int64())


def vocabulary_file(folder: str | None = None, name: str = VOCABULARY) -> str:
    """The content of a tokenizer file in ``folder`` (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def store_and_verify(docs: DataFrame) -> DataFrame:
    """Write ``docs`` to a new store and read it back: ``doc_id, start,
    n_tokens, ids_crc32`` of every document, from the written files."""
    path = run_dir(docs.sparkSession, "token-store")
    write_store(docs, path, vocabulary_file())
    return read_checksums(docs.sparkSession, path)


def tokenize_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of all documents, written to a store and read back."""
    return store_and_verify(corpus_table(spark, base_dir, "documents"))
