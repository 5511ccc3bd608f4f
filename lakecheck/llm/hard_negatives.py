"""Hard negatives: rows of another label that score just below an anchor's positives.

A positive admits negatives between a share of its own score and that score.  These windows
overlap, so scores are cut into slots at the positives' scores: a slot holds what lies below one
positive and above the next.  Each block of rows keeps its best few per slot, which is enough to
answer every window: a positive's negatives are the best of its own slot and of all slots below.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecheck.session import scratch_path

ANCHORS_PER_BLOCK = 512
ROWS_PER_BLOCK = 8192
EXACT = 2**40  # scores below this size leave room for a row's place in one 64-bit number
LONG = 2**63 - 1


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
) -> DataFrame:
    """The best negatives of every anchor and positive.

    Vectors are compared by the inner product of ``floor(scale * x)``, in whole numbers, so that
    scores and their order are the same on every machine.  An anchor's positives are its best
    ``positives`` other rows of the same label.  For each, the best ``negatives`` rows of another
    label are returned whose score is at most the positive's and at least ``least_percent`` of it:
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.  Ties go to the
    smaller id.

    Rows without an id, a label or a vector, or with a component that is null or not finite, take
    no part.  Vectors only meet vectors of their own length.  Of rows that share an id, one counts.
    Scores beyond a long are returned as the largest or smallest long.

    Anchors meet all rows in blocks of bounded size, dealt by the hash of the id, so neither a
    common label nor a common vector makes a large task.
    """
    finite = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"), F.size(vector_col).alias("size"), is_anchor.alias("anchor"),
    )
    anchors = rows.where("anchor").drop("anchor").withColumn("limits", F.lit(None).cast("array<long>"))
    rows = rows.drop("anchor")
    blocks = math.ceil(anchors.count() / ANCHORS_PER_BLOCK) or 1, math.ceil(rows.count() / ROWS_PER_BLOCK) or 1

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    near = (
        _meet(anchors, rows, blocks, positives, scale)
        .withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
    )
    limits = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("place", "id", "score"))).alias("positives"))
    path = scratch_path(vectors.sparkSession, "positives")
    limits.write.parquet(path)
    limits = vectors.sparkSession.read.schema(limits.schema).parquet(path)
    limited = anchors.drop("limits").join(
        limits.select(F.col("anchor_id").alias("id"), F.col("positives.score").alias("limits")), "id"
    )
    in_slot = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    slots = (
        _meet(limited, rows, blocks, negatives, scale)
        .withColumn("place", F.row_number().over(in_slot)).where(F.col("place") <= negatives)
        .groupBy("anchor_id").agg(F.collect_list(F.struct((-F.col("score")).alias("below"), "id", "slot")).alias("found"))
    )
    pairs = limits.join(slots, "anchor_id").select("anchor_id", "found", F.explode("positives").alias("positive"))
    merged = F.slice(F.array_sort(F.filter("found", lambda row: row["slot"] >= F.col("positive.place") - 1)), 1, negatives)
    exact = F.col("positive.score").cast("decimal(20,0)") * least_percent
    kept = F.filter(merged, lambda row: -row["below"].cast("decimal(20,0)") * 100 >= exact)
    return pairs.select("anchor_id", "positive", F.posexplode(kept).alias("place", "negative")).select(
        "anchor_id", F.col("positive.id").alias("positive_id"), (F.col("place") + 1).alias("rank"),
        F.col("negative.id").alias("negative_id"), F.col("positive.score").alias("positive_score"),
        (-F.col("negative.below")).alias("negative_score"),
    )


def _meet(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], keep: int, scale: int) -> DataFrame:
    """Every anchor against every row: the best ``keep`` of each block, as ``(anchor_id, slot, id, score)``."""
    anchor_blocks, row_blocks = blocks
    left = anchors.withColumn("anchor_block", F.pmod(F.xxhash64("id"), F.lit(anchor_blocks)).cast("int")).withColumn(
        "row_block", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1)))
    )
    rows = rows.select(*[F.col(name).alias(name) for name in rows.columns])  # anchors are rows too: tell their columns apart
    right = rows.withColumn("row_block", F.pmod(F.xxhash64("id"), F.lit(row_blocks)).cast("int")).withColumn(
        "anchor_block", F.explode(F.sequence(F.lit(0), F.lit(anchor_blocks - 1)))
    )
    keys = ["anchor_block", "row_block", "size"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        lambda a, b: _best_of_block(a, b, keep, scale), "anchor_id long, slot int, id long, score long"
    )


def _block(table: pa.Table, scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids in rising order without repeats, their labels and vectors, and the rows taken."""
    ids, first = np.unique(table["id"].to_numpy(), return_index=True)
    values = np.asarray(table["vector"].combine_chunks().flatten(), dtype=np.float64)
    codes = np.floor(scale * values.reshape(len(table), -1)[first])
    return ids, np.asarray(table["label"].to_pylist(), dtype=object)[first], codes, first


def _best_of_block(left: pa.Table, right: pa.Table, keep: int, scale: int) -> pa.Table:
    found = []
    if len(left) and len(right):
        anchors, anchor_labels, a, taken = _block(left, scale)
        ids, labels, b, _ = _block(right, scale)
        if a.size and np.abs(a).max() * np.abs(b).max() * a.shape[1] < EXACT:
            scores, least = (a @ b.T).astype(np.int64), -LONG
        else:  # whole numbers of any size
            a, b = (np.array([[int(x) for x in row] for row in m], dtype=object).reshape(m.shape) for m in (a, b))
            scores = np.clip(a @ b.T, -LONG, LONG) if a.size else np.zeros((len(a), len(b)), dtype=object)
            least = -(1 << 80)
        order = scores * len(ids) + np.arange(len(ids))[::-1]
        same = anchor_labels[:, None] == labels[None, :]
        limits = left["limits"].combine_chunks().take(pa.array(taken)).to_pylist()
        if limits[0] is None:
            slots = [same & (anchors[:, None] != ids[None, :])]
        else:
            most = max(map(len, limits))
            tops = np.array([[*limit, *[limit[-1]] * (most - len(limit))] for limit in limits], dtype=scores.dtype)
            sizes = np.array([len(limit) for limit in limits])
            slot = sum((scores <= tops[:, [j]]) & (j < sizes[:, None]) for j in range(most)) - 1
            slots = [~same & (slot == j) for j in range(most)]
        for number, allowed in enumerate(slots):
            ranked = np.where(allowed, order, least)
            count = min(keep, len(ids))
            best = np.argpartition(ranked, len(ids) - count, axis=1)[:, len(ids) - count:]
            row = np.repeat(np.arange(len(anchors)), count)
            column = best.ravel()
            real = allowed[row, column]
            row, column = row[real], column[real]
            score = scores[row, column].astype(np.int64)
            found.append((anchors[row], np.full(len(row), number, dtype=np.int32), ids[column], score))
    columns = [np.concatenate(part) for part in zip(*found)] if found else [np.zeros(0, t) for t in ("i8", "i4", "i8", "i8")]
    return pa.table(dict(zip(("anchor_id", "slot", "id", "score"), columns)))
