"""Near-duplicate documents: a Jaccard join on word n-grams through MinHash banding."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecheck.operators.components import connected_components
from lakecheck.llm.rows import ROW, numbered_rows
from lakecheck.llm.words import hand_back_memory, iter_words, mix, shingles
from lakecheck.session import scratch_path

TILE = 1024


def choose_bands(threshold: float, recall: float, max_hashes: int = 128) -> tuple[int, int]:
    """Bands and rows per band: the longest bands that still find a pair at the threshold with the
    wanted probability, ``1 - (1 - threshold ** rows) ** bands``."""
    for rows in range(max_hashes, 0, -1):
        missed = 1 - threshold**rows
        bands = math.ceil(math.log(1 - recall) / math.log(missed)) if missed < 1 else max_hashes + 1
        if bands * rows <= max_hashes:
            return bands, rows
    raise ValueError("the recall needs more hash functions than max_hashes allows")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
) -> DataFrame:
    """Link documents whose sets of ``n``-word runs have a Jaccard similarity of ``threshold`` or more.

    Returns one row per document: the id, ``class_id`` (smallest id of its connected class),
    ``class_size`` and ``n_links`` (other documents it is linked to directly).

    1. Every text becomes MinHash bands; texts with equal run sets collapse into one representative.
    2. Representatives that share a band hash with another are linked to the bucket's smallest id.
       Buckets are only pre-aggregated and joined, so a full bucket never becomes a list of pairs.
    3. Within each resulting candidate class all run sets are compared as sparse rows of a matrix.
       Classes above some thousand members are cut into tiles and every pair of tiles is one unit
       of work, so that no task holds a whole large class.

    Texts shorter than ``n`` words are one run.  Texts without any word (null and empty ones
    too) and rows without an id resemble nothing.  Repeated ids stand for one document.
    """
    spark = docs.sparkSession
    bands, rows = choose_bands(threshold, recall)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    signed = source.mapInArrow(
        hand_back_memory(_signatures(n, bands, rows)), f"id {source.schema['id'].dataType.simpleString()}, a long, b long, bands array<long>"
    )
    path = scratch_path(spark, "minhash")
    signed.write.parquet(path)
    signed = spark.read.schema(signed.schema).parquet(path)
    comparable = signed.where("id is not null and bands is not null")

    heads = comparable.groupBy("a", "b").agg(F.min("id").alias("head"), F.count("*").alias("copies"))
    heads_path = scratch_path(spark, "minhash-heads")
    heads.write.parquet(heads_path)
    heads = spark.read.schema(heads.schema).parquet(heads_path)
    hashed = comparable.join(heads.select(F.col("head").alias("id"), "a", "b"), ["id", "a", "b"], "left_semi").select(
        "id", F.explode("bands").alias("band")
    )
    buckets = hashed.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first <> last")
    edges = hashed.join(buckets, "band").select("id", "first").distinct()
    classes = connected_components(edges, "id", "first", "minhash-classes")

    links = _verified(source, classes, heads, n, threshold)
    links_path = scratch_path(spark, "ngram-links")
    links.write.parquet(links_path)
    links = spark.read.schema(links.schema).parquet(links_path)
    joined = connected_components(links.where("root is not null"), "id", "root", "ngram-classes")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))

    heads = (
        heads.join(joined.withColumnRenamed("node", "head"), "head", "left")
        .join(counts.withColumnRenamed("id", "head"), "head", "left")
        .select("a", "b", "copies", F.coalesce("component", "head").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"))
    )
    sizes = heads.groupBy("class_id").agg(F.sum("copies").alias("class_size"))
    heads = heads.join(sizes, "class_id")
    alone = signed.where("id is null or bands is null").select(
        "id", F.col("id").alias("class_id"), F.lit(1).cast("long").alias("class_size"), F.lit(0).cast("long").alias("n_links")
    )
    return comparable.select("id", "a", "b").join(heads, ["a", "b"]).select(
        "id", "class_id", "class_size", (F.col("links") + F.col("copies") - 1).alias("n_links")
    ).unionByName(alone).withColumnRenamed("id", id_col)


def keep_one_of_each_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents without near duplicates, and of every class the one with the smallest id.

    Rows are compared one by one, so exactly one row of a class stays where ids repeat or are missing.
    """
    rows = numbered_rows(docs, "near-rows")
    classes = near_duplicates(rows, ROW, text_col, **options).where("class_size > 1")
    members = classes.join(rows.select(ROW, F.col(id_col).alias("id")), ROW).select(ROW, "class_id", "id")
    path = scratch_path(docs.sparkSession, "near-members")
    members.write.parquet(path)
    members = docs.sparkSession.read.schema(members.schema).parquet(path)
    first = members.groupBy("class_id").agg(F.min(F.struct(F.isnull("id").alias("no_id"), "id", ROW)).alias("first"))
    gone = members.join(first.select(f"first.{ROW}"), ROW, "left_anti").select(ROW)
    return rows.join(gone, ROW, "left_anti").drop(ROW)


def _signatures(n: int, bands: int, rows: int):
    """Arrow batches of texts to a 128-bit key of the set of runs and one hash per band."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = np.random.default_rng(7).integers(1, 1 << 63, bands * rows, dtype=np.uint64) | np.uint64(1)
        for batch in batches:
            for words in iter_words(batch.column(1)):
                values, owner = shingles(words, n)
                count = words.rows
                full = np.flatnonzero(np.diff(words.bounds) > 0)
                key_a, key_b = np.zeros(count, np.uint64), np.zeros(count, np.uint64)
                out = np.zeros((count, bands), dtype=np.int64)
                if len(full):
                    first = np.searchsorted(owner, full)
                    least = np.empty((bands * rows, len(full)), dtype=np.uint64)
                    for k, seed in enumerate(seeds):
                        least[k] = np.minimum.reduceat((values ^ (values >> np.uint64(31))) * seed, first)
                    band = np.zeros((bands, len(full)), dtype=np.uint64)
                    for k in range(bands * rows):
                        band[k // rows] = mix(band[k // rows] * np.uint64(31) + least[k] + np.uint64(k))
                    out[full] = band.T.view(np.int64)
                    key_a[full], key_b[full] = _set_keys(values, owner, full)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(count + 1, dtype=np.int32) * bands), pa.array(out.reshape(-1)),
                    mask=pa.array(np.diff(words.bounds) == 0),
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.first_row, count), pa.array(key_a.view(np.int64)), pa.array(key_b.view(np.int64)), lists],
                    names=["id", "a", "b", "bands"],
                )

    return sign


def _set_keys(values: np.ndarray, owner: np.ndarray, full: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two sums over the distinct runs of each text: equal for equal sets, whatever the order."""
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    fresh = np.ones(len(values), dtype=bool)
    fresh[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    values, owner = values[fresh], owner[fresh]
    first = np.searchsorted(owner, full)
    return np.add.reduceat(mix(values), first), np.add.reduceat(mix(values ^ np.uint64(0x5851F42D4C957F2D)), first)


def _verified(source: DataFrame, classes: DataFrame, heads: DataFrame, n: int, threshold: float) -> DataFrame:
    """``(id, root, links)``: per unit of work, the smallest id a text is connected to and its linked copies."""
    id_type = source.schema["id"].dataType.simpleString()
    sizes = classes.groupBy("component").agg(F.count("*").alias("members"))
    total = classes.count()
    units = max(1, total // TILE)
    placed = (
        classes.join(sizes, "component").withColumn("tiles", F.ceil(F.col("members") / TILE))
        .withColumn("tile", F.pmod(F.xxhash64("node"), "tiles"))
        .join(heads.groupBy(F.col("head").alias("node")).agg(F.sum("copies").alias("copies")), "node")
    )
    texts = source.join(placed, source["id"] == placed["node"]).dropDuplicates(["id"])
    spread = texts.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    low, high = F.least("tile", "other"), F.greatest("tile", "other")
    unit = F.when(F.col("tiles") == 1, F.pmod(F.xxhash64("component"), F.lit(units))).otherwise(
        F.xxhash64("component", low, high)
    )
    work = spread.select(
        "id", "body", "copies", F.col("component").cast("string").alias("component"), "tile", low.alias("low"),
        high.alias("high"), unit.alias("unit"), (F.col("tiles") > 1).alias("large"),
    )

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["component", "low", "high", "id"], ignore_index=True)
        values, owners = [], []
        for words in iter_words(pa.array(frame["body"], pa.large_string())):
            found, owner = shingles(words, n)
            values.append(found)
            owners.append(owner + words.first_row)
        value, owner = np.concatenate(values), np.concatenate(owners)
        order = np.lexsort((value, owner))
        value, owner = value[order], owner[order]
        fresh = np.ones(len(value), dtype=bool)
        fresh[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
        value, owner = value[fresh], owner[fresh]
        bounds = np.searchsorted(owner, np.arange(len(frame) + 1))
        copies, tile = frame["copies"].to_numpy(), frame["tile"].to_numpy()
        keys = frame[["component", "low", "high"]]
        change = np.flatnonzero((keys != keys.shift()).any(axis=1).to_numpy())
        links, root = np.zeros(len(frame), np.int64), np.arange(len(frame))
        for start, end in zip(change, [*change[1:], len(frame)], strict=True):
            if end - start == 1:
                continue
            near = _similar(value[bounds[start] : bounds[end]], bounds[start : end + 1] - bounds[start], threshold)
            np.fill_diagonal(near, False)
            if frame["low"].iat[start] != frame["high"].iat[start]:
                near &= tile[start:end, None] != tile[None, start:end]
            links[start:end] = near @ copies[start:end]
            root[start:end] = start + _first_reached(near)
        linked = links > 0
        ids = frame["id"]
        return pd.DataFrame({"id": ids, "root": ids.take(root).to_numpy(), "links": links})[linked]

    return work.groupBy("unit").applyInPandas(compare, f"id {id_type}, root {id_type}, links long")


def _first_reached(near: np.ndarray) -> np.ndarray:
    """For every row of a symmetric link matrix, the first row that a chain of links leads to."""
    first = np.full(len(near), -1)
    for start in range(len(near)):
        if first[start] >= 0:
            continue
        first[start], fresh = start, np.array([start])
        while len(fresh):
            fresh = np.flatnonzero(near[fresh].any(axis=0) & (first < 0))
            first[fresh] = start
    return first


def _similar(values: np.ndarray, bounds: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs of sets reach the Jaccard threshold, from products of their shared columns."""
    sizes = np.diff(bounds)
    distinct, column, seen = np.unique(values, return_inverse=True, return_counts=True)
    shared = seen > 1
    place = np.cumsum(shared) - 1
    row = np.repeat(np.arange(len(sizes)), sizes)[shared[column]]
    column = place[column[shared[column]]]
    common = np.zeros((len(sizes), len(sizes)), dtype=np.float32)
    product = np.empty_like(common)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width = 1024
    for left in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [left, left + width])
        block = np.zeros((len(sizes), width), dtype=np.float32)
        block[row[a:b], column[a:b] - left] = 1
        common += np.matmul(block, block.T, out=product)
    near = np.empty(common.shape, dtype=bool)
    for place, own in enumerate(common):
        near[place] = own >= threshold * (sizes[place] + sizes - own) - 1e-3
    return near
