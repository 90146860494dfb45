"""From raw documents to a training mix: filter, deduplicate, decontaminate, mix.

Each stage reads what the one before wrote. All stages but the last only drop rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martkit.llm import decontaminate, language_id, mixing, quality_model, simhash
from martkit.session import new_work_dir
from martkit.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents whose language cannot be told, such as texts without letters."""
    return language_id.keep_identified(docs, language_id.train(docs))


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that score like those labelled as low quality."""
    return quality_model.keep_good(docs, quality_model.train(docs, read_table(spark, folder, "labels")))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash.keep_one_of_each(docs, shingle_words=3, max_bits=3)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    return decontaminate.without_passages(docs, read_table(spark, folder, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats and drops documents so that sources come near their target weights."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("language identification", known_language),
    ("quality classifier", good_quality),
    ("near-duplicates", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of a folder, storing each one's result."""
    docs, work = read_table(spark, folder, "documents"), new_work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{i}")
        docs = spark.read.parquet(f"{work}/{i}")
    return docs
