"""Mixing the sources of a corpus to target weights.

The words of each source are summed up, every source gets a share of the wanted
total, and the share over what it has is its repetition rate.  A document is
emitted ``floor(rate)`` times, and once more with a probability equal to the
fraction; that draw depends on the document's hash only, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerflow.llm.corpus import checkpointed, corpus_table, small_side

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: Size of the mix as a share of the corpus, and the most that a source may repeat.
TOTAL_SHARE = 1.5
MOST_REPEATS = 2.0
#: White space that separates words.
SPACES = " \t\n\x0b\x0c\r"


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; a null text has none."""
    blank = F.translate(text, SPACES, " " * len(SPACES))
    return F.coalesce(F.size(F.array_remove(F.split(blank, " "), "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   most: float = MOST_REPEATS) -> DataFrame:
    """The words each source should give: ``source, source_size, target``.

    ``sizes`` has one row per source (``source, source_size``).  ``total_share``
    times all words are shared out by weight.  No source is asked for more than
    ``most`` times its own words; what it can't give is shared again by weight
    among the others, until none is above.  If all are at their limit, the mix
    stays smaller.
    """
    # Sources reach their limit in the order of limit over weight.  For each one,
    # see what the rest would get per unit of weight if all before it are full.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sizes.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                       (place + 1).cast("int")))
    limit = F.col("source_size") * F.lit(float(most))
    full_first = Window.orderBy(limit / F.col("_weight"), F.col("source").asc_nulls_last())
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    after = full_first.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy()
    level = (F.sum("source_size").over(whole) * F.lit(float(total_share))
             - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("_weight").over(after)
    levels = weighed.withColumn("_order", F.row_number().over(full_first)).withColumn("_level", level).withColumn("_open", F.col("_level") * F.col("_weight") < limit)
    # The first source that isn't filled sets the level for itself and all after it.
    common = F.min(F.when(F.col("_open"), F.struct("_order", F.col("_level").alias("level"))))
    return levels.withColumn("_common", common.over(whole)["level"]).select(
        "source", "source_size",
        F.least(limit, F.coalesce(F.col("_common") * F.col("_weight"), limit)).alias("target"))


def with_copies(docs: DataFrame, size: Column, seed: int = 0, **shares) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, the
    times that each document is in the mix (0 to ``ceil(most)``).

    Columns of these names in ``docs`` are replaced.  Rows with equal ``doc_id``,
    source and text are drawn alike; a null source is a source of its own.
    """
    sized = docs.drop("source_size", "target", "copies").withColumn("size", size)
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), **shares)
    targets = checkpointed(targets.withColumnRenamed("source", "_source"))
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "source", "text"), F.lit(1 << 53)) / F.lit(float(1 << 53))
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    return (
        sized.join(small_side(targets), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("copies", copies).drop("_source")
    )


def mix(docs: DataFrame, seed: int = 0, **shares) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as the mix takes it."""
    copied = with_copies(docs.select("*", F.struct("*").alias("_row")), word_count(F.col("text")), seed, **shares)
    return copied.filter("copies > 0").select("_row", F.explode(F.sequence(F.lit(1), "copies"))).select("_row.*")


def mix_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the mix takes of each document: ``doc_id, size, source_size,
    target, taken, copies``."""
    docs = corpus_table(spark, base_dir, "documents").select("doc_id", "source", "text")
    return with_copies(docs, word_count(F.col("text"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
