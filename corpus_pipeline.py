"""Prepare the documents of a crawl for training a language model.

Documents without a recognised language go, one document of each group of near
duplicates stays, documents that hold benchmark passages go, and the rest is repeated or
thinned out so that its sources reach their target weights. Each stage reads what the one
before it wrote to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from screenwise.llm import decontamination, jaccard_join, language_id, source_mixing
from screenwise.llm.text import stored
from screenwise.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return language_id.keep_known_languages(docs, language_id.train(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return jaccard_join.keep_one_of_each_class(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def source_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return source_mixing.mix(docs, stored(source_mixing.smoothed_weights(docs), "source-weights"))


STAGES = [
    ("known_languages", known_languages),
    ("near_duplicates", near_duplicates),
    ("benchmark_passages", benchmark_passages),
    ("source_weights", source_weights),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
