"""Token totals kept up to date by signed batches of changes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.llm.tokens import tokenizer_for
from lakecheck.llm.words import hand_back_memory

KEYS = ["source", "lang", "tokenizer"]


class TokenTotals:
    """Documents and tokens by source, language and tokenizer version, in a shared folder.

    A change inserts a document (``+1``) or takes one away (``-1``, with the text it had); a revised
    document is both.  Each batch is tokenised once and stored as the few sums it adds, so totals
    never need the corpus again.  A batch replaces its own partition, so one that is sent again,
    or that stopped half-way, counts once.
    """

    def __init__(self, spark: SparkSession, path: str, tokenizers: dict[str, str]):
        """``tokenizers`` maps version names to tokenizer files."""
        self.spark, self.path, self.tokenizers = spark, path, tokenizers

    def commit(self, batch_id: str, changes: DataFrame) -> None:
        """Add a batch with the columns ``sign`` (+1 or -1), ``source``, ``lang`` and ``text``.

        A null text counts as empty, null sources and languages are groups of their own, and a
        change without a sign counts as an insert.  Other columns are ignored.
        """
        sums = (
            count_tokens(changes, self.tokenizers)
            .groupBy(*KEYS).agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
        )
        (
            sums.coalesce(1).withColumn("batch_id", F.lit(batch_id)).write.partitionBy("batch_id")
            .option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(self.path)
        )

    def totals(self) -> DataFrame:
        """``source, lang, tokenizer, documents, tokens`` over all batches; emptied groups are left out."""
        schema = "source string, lang string, tokenizer string, documents long, tokens long, batch_id string"
        stored = self.spark.read.schema(schema).parquet(self.path)
        return (
            stored.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents <> 0 or tokens <> 0")
        )


def count_tokens(changes: DataFrame, tokenizers: dict[str, str]) -> DataFrame:
    """``sign, source, lang, tokenizer, tokens`` per change and tokenizer."""
    source = changes.select(
        F.coalesce(F.col("sign").cast("long"), F.lit(1).cast("long")).alias("sign"),
        F.col("source").cast("string"), F.col("lang").cast("string"), "text",
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                texts = batch.column(3).to_pylist()
                for version, path in tokenizers.items():
                    _, bounds = tokenizer_for(path).encode(texts)
                    yield pa.RecordBatch.from_arrays(
                        [*batch.columns[:3], pa.array([version] * len(texts), pa.string()), pa.array(np.diff(bounds))],
                        names=["sign", *KEYS, "tokens"],
                    )

    return source.mapInArrow(hand_back_memory(count), "sign long, source string, lang string, tokenizer string, tokens long")
