"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents its predecessor kept
and the folder of the other tables, and returns what goes on; the last one returns the packed
sequences with their tokens.  ``run`` stores every step's result in the shared scratch folder before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakecheck.llm import decontamination, exact_dedup, language_id, ngram_join, packing
from lakecheck.llm.queries import tokenizer_file, training_rows
from lakecheck.session import scratch_path
from lakecheck.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or without a language that has a third of the words."""
    return language_id.keep_identified(docs, language_id.train_language_model(training_rows(docs)), least=1 / 3)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every class of near duplicates."""
    return ngram_join.keep_one_of_each_class(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out, and drop documents that mostly consist of them."""
    return decontamination.remove_contamination(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences."""
    return packing.packed_sequences(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", identify_language),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("benchmark_passages", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
