"""Training corpus pipeline: from raw documents to packed training sequences.

Each stage is a function ``(spark, docs, base)`` that returns a DataFrame; all
but the last keep the columns of ``docs``.  ``run`` writes every stage as Parquet
under the session's shared folder and reads it again, so a stage never repeats
the work before it and survives lost executors.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.llm import decontaminate, exact, language, packing, simhash
from pulsegrid.llm.batches import load
from pulsegrid.streaming.runner import shared_dir

#: Least probability at which a document's language counts as recognised.
MIN_LANGUAGE_SCORE = 0.4


def identify_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents in a recognised language; the model learns from the labelled ones."""
    return language.keep_identified(docs, language.fit(docs), MIN_LANGUAGE_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each text."""
    return exact.distinct_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_each(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without the passages they share with the benchmark."""
    return decontaminate.remove_passages(docs, load(spark, base, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Training sequences of the documents that are left."""
    return packing.pack_sequences(docs, packing.byte_tokens())


STAGES = [
    ("language identification", identify_language),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("benchmark decontamination", remove_benchmark_passages),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the table ``documents`` under ``base``."""
    docs = load(spark, base, "documents")
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
