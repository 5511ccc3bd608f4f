"""Incremental jobs on Structured Streaming.

Each job reads a folder of landing files as a stream and keeps its progress in a checkpoint
folder, so a stopped job restarts where it stopped.  Row-wise jobs write through the file
sink, which commits every micro-batch exactly once.  Aggregating jobs keep their state in the
state store and publish the full result table after each micro-batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakecheck.functions.cleaning import clean_text, null_token, parse_datetime
from lakecheck.operators import silver as S
from lakecheck.operators.questions import route


def _source(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None,
            fmt: str = "parquet") -> DataFrame:
    r = spark.readStream.format(fmt).schema(schema)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", str(files_per_batch))
    return r.load(path)


def _finish(q: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        q.awaitTermination()
        if q.exception():
            raise RuntimeError(str(q.exception()))
    return q


def silver_claims_stream(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    out: str,
    checkpoint: str,
    run_time: dt.datetime | None = None,
    files_per_batch: int | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Clean landing claim files into silver Parquet partitioned by entity, exactly once.

    Runs until the files present at start are processed (``availableNow``); rerunning with
    the same checkpoint picks up only files that arrived since.
    """
    rows = S.silver_claims(_source(spark, landing, schema, files_per_batch), run_time)
    q = (rows.writeStream.format("parquet").partitionBy("entity").option("path", out)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return _finish(q, wait)


def _publish(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def load_counts_stream(
    spark: SparkSession,
    landings: Mapping[str, tuple[str, T.StructType]],
    out: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    ts_col: str = "_ingested_at",
    wait: bool = True,
) -> StreamingQuery:
    """Rows and newest parsed load time per entity and domain, kept up to date as rows arrive.

    No watermark is set, so late rows with old load times still count; the state holds one
    entry per entity and domain.  After each micro-batch the whole table is published to ``out``.
    """
    parts = None
    for domain, (path, schema) in landings.items():
        raw = null_token("entity")
        entity = raw if domain == "customer" else clean_text(raw)
        s = _source(spark, path, schema, files_per_batch).select(
            entity.alias("entity"), F.lit(domain).alias("domain"),
            parse_datetime(null_token(ts_col)).alias("ts"))
        parts = s if parts is None else parts.unionByName(s)
    agg = parts.groupBy("entity", "domain").agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                                                 F.max("ts").alias("newest_load"))
    q = (agg.writeStream.outputMode("complete").foreachBatch(_publish(out))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return _finish(q, wait)


def check_scores_stream(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    out: str,
    checkpoint: str,
    key: Sequence[str] = ("run_id", "entity", "check_name"),
    files_per_batch: int | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Status counts and score per run and entity, ignoring rows already received.

    Streaming de-duplication on the check key remembers every key seen (re-sent runs are
    dropped whenever they arrive, backfilled runs are accepted), then a streaming aggregate
    counts statuses; the full result is published after each micro-batch.
    """
    rows = _source(spark, landing, schema, files_per_batch).dropDuplicates(list(key))
    agg = rows.groupBy("run_id", "entity").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_checks"),
        *[F.count_if(F.col("status") == s).cast("bigint").alias(f"nb_{s.lower()}")
          for s in ("PASS", "WARN", "FAIL", "ERROR")],
    )
    q = (agg.writeStream.outputMode("complete").foreachBatch(_publish(out))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return _finish(q, wait)


def read_check_scores(spark: SparkSession, out: str) -> DataFrame:
    """The published check scores with the score column."""
    return spark.read.parquet(out).withColumn(
        "score_pct", F.round(F.col("nb_pass") * 100.0 / F.col("total_checks"), 2))


def routes_stream(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    terms: Mapping[str, Sequence[str]],
    out: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Route arriving questions by keywords and append the routes, each question exactly once."""
    routes = route(_source(spark, landing, schema, files_per_batch), terms)
    q = (routes.writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return _finish(q, wait)
