"""Ready-made queries over a folder of tables (``<name>.parquet``), with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.llm import (
    decontamination,
    exact_dedup,
    language_id,
    line_dedup,
    ngram_join,
    packing,
    repeated_text,
    secret_scan,
    token_files,
    url_filter,
)
from lakecheck.session import scratch_path
from lakecheck.sources.tables import read_table

URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without lines that occur, equal or nearly so, earlier in the corpus."""
    return line_dedup.dedupe_lines(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts, the copy that stays and the text's hash."""
    return exact_dedup.exact_groups(read_table(spark, folder, "documents"), hash_all=True)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near duplicates and its number of links."""
    return ngram_join.near_duplicates(read_table(spark, folder, "documents"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """All documents stored as token-id files, and what reading the files back gives."""
    path = scratch_path(spark, "token-files")
    manifest = token_files.write_token_files(read_table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    manifest_path = scratch_path(spark, "token-manifest")
    manifest.write.parquet(manifest_path)
    return token_files.read_token_files(spark.read.schema(manifest.schema).parquet(manifest_path))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for every page, by the longest rule or by its aliases."""
    pages = read_table(spark, folder, "pages")
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return url_filter.judge_urls(pages, rules, url_filter.page_links(pages))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Which words of each document occur in runs of ten words of the benchmark."""
    return decontamination.find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and places."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"))
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    base = F.filter("spans", lambda span: span["kind"].isin(kinds))
    counts = [secret_scan.count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in kinds]
    return found.select(
        "doc_id", *counts, F.sha2(secret_scan.spans_text(base), 256).alias("base_sha256"),
        secret_scan.spans_text(F.col("spans")).alias("spans"),
    )


def training_rows(docs: DataFrame) -> DataFrame:
    """The two thirds of the documents that the language model may learn from."""
    return docs.where(~_held_out())


def _held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from a model that never saw a third of them."""
    docs = read_table(spark, folder, "documents")
    model = language_id.train_language_model(training_rows(docs))
    return language_id.identify_languages(docs, model).select(
        "doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score", "langs"
    )


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is left without passages of 200 bytes that also stand elsewhere."""
    found = repeated_text.remove_repeated_passages(read_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["length"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
