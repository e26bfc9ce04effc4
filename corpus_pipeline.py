"""From raw documents to token ids, in five stages.

Each stage takes ``(spark, docs, tables folder)`` and returns the documents that it
keeps; the last one returns where each document lies in the token store.  ``run``
writes every stage's result as Parquet and hands the next one what it reads back, so
a failure costs one stage at most and plans stay short.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickerflow.llm import decontamination, language_id, mixing, simhash_dedup, token_store
from tickerflow.llm.corpus import corpus_table
from tickerflow.session import run_dir


def identify_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents written in one of the languages that the labelled ones teach."""
    return language_id.keep_identified(docs, language_id.train(language_id.training_sample(docs)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash_dedup.keep_one_of_each(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.drop_contaminated(docs, corpus_table(spark, base_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Each document as often as the weight of its source asks for."""
    return mixing.mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The mix as token ids in a store; ``doc_id, start, n_tokens, ids_crc32``."""
    return token_store.store_and_verify(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_items),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` under ``base_dir``."""
    folder, docs = run_dir(spark, "corpus-pipeline"), corpus_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
