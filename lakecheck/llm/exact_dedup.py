"""Exact duplicates by progressive refinement: length, then a prefix hash, then the full hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecheck.llm.rows import ROW, numbered_rows
from lakecheck.session import scratch_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, so that lengths in bytes stay the same."""
    return F.translate(text, UPPER, UPPER.lower())


def exact_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prefix_chars: int = 128, hash_all: bool = False
) -> DataFrame:
    """Group texts that are equal after lower-casing A-Z; the row with the largest id stays.

    Returns one row per document: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    Texts are compared by length first, by the hash of their first characters next, and only
    texts that still have a partner are hashed whole (``hash_all`` also hashes the others, for
    callers that store the hash; else theirs is null).  Only lengths, hashes and ids are grouped,
    and all groupings combine before the shuffle, so a group of very many copies costs one row
    per task.

    A null text counts as empty.  Exactly one row of each group is kept, also where rows share an
    id or have none.
    """
    numbered = docs.withColumn(ROW, F.monotonically_increasing_id())
    return _groups(numbered, id_col, text_col, prefix_chars, hash_all).drop(ROW)


def _groups(docs: DataFrame, id_col: str, text_col: str, prefix_chars: int = 128, hash_all: bool = False) -> DataFrame:
    """`exact_groups` of numbered rows, with their numbers."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        ROW,
        F.col(id_col).alias("id"),
        text.alias("body"),
        F.octet_length(text).alias("length"),
        F.xxhash64(ascii_lower(F.left(text, F.lit(prefix_chars)))).alias("prefix"),
    )
    lengths = rows.groupBy("length").agg(F.count("*").alias("n")).where("n > 1").select("length")
    prefixes = (
        rows.join(lengths, "length", "left_semi")
        .groupBy("length", "prefix").agg(F.count("*").alias("n")).where("n > 1")
        .select("length", "prefix", F.lit(True).alias("open"))
    )
    full = F.sha2(ascii_lower(F.col("body")), 256)
    hashed = rows.join(prefixes, ["length", "prefix"], "left").select(
        ROW, "id", "open", (full if hash_all else F.when(F.col("open"), full)).alias("text_sha256")
    )
    path = scratch_path(docs.sparkSession, "exact-hashes")
    hashed.write.parquet(path)
    hashed = docs.sparkSession.read.schema(hashed.schema).parquet(path)
    groups = (
        hashed.where("open").groupBy("text_sha256")
        .agg(F.max(F.struct("id", ROW)).alias("last"), F.count("*").alias("n")).where("n > 1")
    )
    alone = hashed.where("open is null").select(
        ROW, "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    shared = hashed.where("open").join(groups, "text_sha256", "left").select(
        ROW, "id", F.coalesce("last.id", "id").alias("keep_id"), F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col(ROW) == F.col(f"last.{ROW}"), F.lit(True)).alias("kept"), "text_sha256",
    )
    return alone.unionByName(shared).select(
        ROW, F.col("id").alias(id_col), "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with their own columns."""
    rows = numbered_rows(docs, "exact-rows")
    return rows.join(_groups(rows, id_col, text_col).where(~F.col("kept")).select(ROW), ROW, "left_anti").drop(ROW)
