"""Removal of documents that hold items of an evaluation benchmark.

Wherever a document shares a run of five words with any benchmark item, windows of
that item's length are laid over it, lined up with the item.  Windows are compared
with the items of their length by SimHash: the 64 bits are cut into more blocks than
bits may differ, so two fingerprints within the radius agree in at least one block,
and only those pairs meet.  What is left is verified exactly, by the share of five-word
shingles (counted with their repeats) that window and item have in common.

Everything is built-in column expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.corpus import checkpointed, corpus_table, small_side

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Blocks of a fingerprint; up to one bit less may differ between a window and an
#: item.  At a similarity of 0.8 about 5 to 9 of 64 bits do.
BLOCKS = 16
BLOCK_BITS = 64 // BLOCKS


def words_of(text: Column) -> Column:
    """Runs of letters and digits, in lower case."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def shingles_of(words: Column, n: int = SHINGLE_WORDS) -> Column:
    """Hashes of all runs of ``n`` words; an empty array if there are fewer.

    Words are fetched one by one: ``slice`` would copy the whole text each time.
    """
    last = F.size(words) - n
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
                                         lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(n)]))
                  ).otherwise(F.array().cast("array<bigint>"))


def numbered(hashes: Column) -> Column:
    """The hashes with repeats made distinct: each goes with how often it came so far."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.size(F.filter(F.slice(hashes, 1, i + 1), lambda x: x == h))))


def simhash(words: Column) -> Column:
    """A 64-bit fingerprint: the bits set in over half of the words' hashes."""
    def add(bits: Column, at: Column) -> Column:
        ones = F.size(F.filter(F.col("_hashes"), lambda h: F.getbit(h, at) == 1))
        return bits.bitwiseOR(F.when(2 * ones > F.size("_hashes"), F.call_function("shiftleft", F.lit(1).cast("long"), at.cast("int"))).otherwise(F.lit(0).cast("long")))
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), add)


def _with_fingerprint(rows: DataFrame) -> DataFrame:
    """``rows`` with the fingerprint and numbered shingles of their ``words``."""
    hashed = rows.withColumn("_hashes", F.transform("words", lambda w: F.xxhash64(w))).withColumn("_shingles", shingles_of(F.col("words")))
    return hashed.select(*[c for c in rows.columns if c != "words"], simhash(F.col("words")).alias("bits"),
                         numbered(F.col("_shingles")).alias("shingles"))


def _by_block(rows: DataFrame) -> DataFrame:
    """Each row once per block of its fingerprint."""
    blocks = F.array(*[F.shiftrightunsigned("bits", BLOCK_BITS * b).bitwiseAND(F.lit(2**BLOCK_BITS - 1)) for b in range(BLOCKS)])
    return rows.select("*", F.posexplode(blocks).alias("block", "value"))


def row_key(docs: DataFrame) -> Column:
    """A row's identity: rows with equal id and text have the same matches."""
    return F.xxhash64(F.coalesce(docs["doc_id"].cast("string"), F.lit("")), F.lit("\0"), F.coalesce(docs["text"], F.lit("")))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Passages of ``docs`` that equal or resemble a benchmark item:
    ``row_key, doc_id, item_id, start_word, n_words, differing_bits, similarity``.

    One row for each document and item, the best window (the first, if several are
    as good).  ``start_word`` counts from 0.  Null and empty texts match nothing, nor do items
    of under five words, which say too little to be recognised.
    """
    items = checkpointed(
        benchmark.select("item_id", words_of(F.col("text")).alias("words"))
        .withColumn("n_words", F.size("words")).filter(F.col("n_words") >= SHINGLE_WORDS))
    seeds = items.select("n_words", F.posexplode(shingles_of(F.col("words"))).alias("at", "shingle")).distinct()

    # Where a document has any of the items' shingles, without carrying its text along.
    hashed = docs.select(row_key(docs).alias("row_key"), words_of(F.col("text")).alias("words"))
    hashed = hashed.select("row_key", F.size("words").alias("_length"), shingles_of(F.col("words")).alias("_all"))
    # With an inner explode, Spark would also filter by the size of the arrays, and to
    # do so early split the text anew for every word.
    found = hashed.select("row_key", "_length", F.posexplode_outer("_all").alias("_pos", "shingle"))
    start = F.greatest(F.lit(0), F.least(F.col("_pos") - F.col("at"), F.col("_length") - F.col("n_words")))
    laid = checkpointed(
        found.join(small_side(seeds), "shingle").select("row_key", F.struct(start.alias("start"), "n_words").alias("window"))
        .groupBy("row_key").agg(F.collect_set("window").alias("windows")))

    def window(start: Column, n: Column) -> Column:
        inside = F.filter(F.sequence(start, start + n - 1), lambda i: i < F.size("_all"))
        return F.transform(inside, lambda i: F.get("_all", i))

    texts = docs.select(row_key(docs).alias("row_key"), "doc_id", "text").join(small_side(laid), "row_key")
    windows = checkpointed(_with_fingerprint(
        texts.select("row_key", "doc_id", "windows", words_of(F.col("text")).alias("_all"))
        .select("row_key", "doc_id", F.explode_outer(F.transform("windows", lambda w: F.struct(
            w["start"].alias("start"), w["n_words"].alias("n_words"), window(w["start"], w["n_words"]).alias("words")))).alias("w"))
        .select("row_key", "doc_id", "w.*").distinct()))
    known = _by_block(_with_fingerprint(items).withColumnsRenamed({"bits": "item_bits", "shingles": "item_shingles"})
                      .withColumn("bits", F.col("item_bits"))).drop("bits")

    apart = F.bit_count(F.col("bits").bitwiseXOR(F.col("item_bits")))
    common = F.size(F.array_intersect("shingles", "item_shingles"))
    alike = common / (F.size("shingles") + F.size("item_shingles") - common)
    near = _by_block(windows).join(known, ["n_words", "block", "value"]).filter(apart < BLOCKS)
    best = F.max_by(F.struct("start", "n_words", apart.alias("differing_bits"), "similarity"), F.struct("similarity", -F.col("start")))
    return (
        near.withColumn("similarity", alike).filter(F.col("similarity") >= similarity)
        .groupBy("row_key", "doc_id", "item_id").agg(best.alias("best"))
        .select("row_key", "doc_id", "item_id", F.col("best.start").alias("start_word"), "best.n_words", "best.differing_bits", "best.similarity")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    held = checkpointed(benchmark_matches(docs, benchmark, similarity).select("row_key").distinct())
    return docs.join(small_side(held), row_key(docs) == held["row_key"], "left_anti")


def find_contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in the documents: ``doc_id, item_id, start_word,
    n_words, differing_bits, similarity``."""
    docs, benchmark = corpus_table(spark, base_dir, "documents"), corpus_table(spark, base_dir, "benchmark")
    return benchmark_matches(docs, benchmark).drop("row_key")
