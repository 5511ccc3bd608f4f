"""Knowledge-base retrieval: chunking, embedding, vector search and retrieval context.

* Chunking is a native ``aggregate`` fold over the paragraphs of each document.
* The default encoder hashes word tokens into a fixed number of buckets with native
  expressions (a lexical encoder); a caller's sentence encoder runs as an Arrow-batched
  pandas UDF instead.
* Exact top-k search stores questions and chunks as blocks of vectors and pairs the blocks; each
  pair is scored as one matrix product in a function that keeps only the top k per question, so
  no question-chunk pair is ever materialised as a row.
* Approximate search is an inverted-file index: Spark ML k-means on unit vectors picks the
  cells, each question probes its nearest cells, and only the probed cells are scored.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecheck.functions.cleaning import strip_space
from lakecheck.session import scratch_path

# ----------------------------------------------------------------------------- chunking


def chunk_texts(text: Column, separator: str = "\n\n", size: int = 600, step: int = 500) -> Column:
    """The chunks of one text, as an array of strings.

    Pieces are the separator-split, stripped, non-empty paragraphs.  They are packed greedily
    while ``len(buffer) + len(piece) + 2 <= size``; a piece longer than ``size`` flushes the
    buffer and is cut into windows of ``size`` characters every ``step`` characters.
    """
    pieces = F.filter(F.transform(F.split(text, _regex_quote(separator), -1), lambda p: strip_space(p)),
                      lambda p: F.length(p) > 0)
    state0 = F.struct(F.array().cast("array<string>").alias("chunks"), F.lit("").alias("buf"))

    def step_fn(acc: Column, p: Column) -> Column:
        chunks, buf = acc["chunks"], acc["buf"]
        fits = F.length(buf) + F.length(p) + 2 <= size
        joined = F.when(F.length(buf) == 0, p).otherwise(F.concat(buf, F.lit(separator), p))
        flushed = F.when(F.length(buf) > 0, F.concat(chunks, F.array(buf))).otherwise(chunks)
        windows = F.transform(F.sequence(F.lit(0), F.length(p) - 1, F.lit(step)),
                              lambda i: F.substring(p, i + 1, size))
        long_piece = F.length(p) > size
        return F.when(fits, F.struct(chunks.alias("chunks"), joined.alias("buf"))).otherwise(
            F.struct(
                F.when(long_piece, F.concat(flushed, windows)).otherwise(flushed).alias("chunks"),
                F.when(long_piece, F.lit("")).otherwise(p).alias("buf"),
            )
        )

    def finish(acc: Column) -> Column:
        return F.when(F.length(acc["buf"]) > 0, F.concat(acc["chunks"], F.array(acc["buf"]))).otherwise(acc["chunks"])

    return F.aggregate(F.coalesce(pieces, F.array().cast("array<string>")), state0, step_fn, finish)


def _regex_quote(s: str) -> str:
    import re

    return re.escape(s)


def chunk_table(docs: DataFrame, source: str = "source", text: str = "text", separator: str = "\n\n",
                size: int = 600, step: int = 500) -> DataFrame:
    """One row per chunk: ``<stem>__chunk_<nnn>`` id, file name, index, total and text."""
    name = F.element_at(F.split(F.col(source), "/"), -1)
    stem = F.regexp_replace(name, r"\.[^.]*$", "")
    with_chunks = docs.select(name.alias("source"), stem.alias("_stem"),
                              chunk_texts(F.col(text), separator, size, step).alias("_chunks"))
    exploded = with_chunks.select("source", "_stem", F.size("_chunks").alias("total_chunks"),
                                  F.posexplode("_chunks").alias("chunk_index", "text"))
    return exploded.select(
        F.concat(F.col("_stem"), F.lit("__chunk_"), F.format_string("%03d", F.col("chunk_index"))).alias("id"),
        "source", F.col("chunk_index").cast("int"), F.col("total_chunks").cast("int"), "text",
    )


# ----------------------------------------------------------------------------- embedding

def hashed_embedding(text: Column, dim: int = 64) -> Column:
    """A lexical embedding: counts of lower-cased word tokens hashed into ``dim`` buckets."""
    tokens = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"(?U)[^\w]+"), lambda t: F.length(t) > 0)
    buckets = F.transform(tokens, lambda t: F.pmod(F.xxhash64(t), F.lit(dim)).cast("int"))
    return F.transform(F.sequence(F.lit(0), F.lit(dim - 1)),
                       lambda i: F.size(F.filter(buckets, lambda b: b == i)).cast("float"))


Encoder = Callable[[list[str]], np.ndarray]


def embed(df: DataFrame, text: str, out: str = "embedding", encoder: Encoder | None = None,
          dim: int = 64) -> DataFrame:
    """Add ``out``: the text's vector from ``encoder`` (a batch function) or the hashed default.

    A caller's encoder runs in an iterator pandas UDF, so it is loaded once per task and fed
    Arrow batches.
    """
    if encoder is None:
        return df.withColumn(out, hashed_embedding(F.col(text), dim))

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def _encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for s in batches:
            vecs = encoder(s.fillna("").tolist())
            yield pd.Series([np.asarray(v, dtype=np.float32).tolist() for v in vecs])

    return df.withColumn(out, _encode(F.col(text)))


def vector_norm(v: Column) -> Column:
    """Euclidean length, in double precision."""
    return F.sqrt(F.aggregate(v, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def usable(v: Column) -> Column:
    """True for a non-null vector with a non-zero length."""
    return v.isNotNull() & (F.size(v) > 0) & (vector_norm(v) > 0)


# ----------------------------------------------------------------------------- exact search

_HIT_SCHEMA = "question_id long, chunk_id string, score double"

# Chunks are dealt into this many parts, and more only if a part would hold more than PART_CHUNKS. Every
# part returns k hits a question, so a fixed number keeps what is shuffled in proportion to the questions.
CHUNK_PARTS, PART_CHUNKS = 8, 250_000


def _unit(vectors: bytes, rows: int, length: int) -> np.ndarray:
    m = np.frombuffer(vectors, dtype=f"f{len(vectors) // (rows * length)}").reshape(rows, length).astype(np.float64)
    return m / np.linalg.norm(m, axis=1, keepdims=True)


def _blocks(n: int, per_block: int) -> int:
    return max(1, math.ceil(n / per_block))


def _packed(rows: DataFrame, name: str, per_block: int) -> DataFrame:
    """Rows of ``id, cell, vec``, stored as blocks of equally long vectors, each block one row."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch.column("vec")).to_numpy(zero_copy_only=False)
            for length in np.unique(lengths):
                same = np.flatnonzero(lengths == length)
                for at in np.array_split(same, _blocks(len(same), per_block)):
                    block = batch.take(pa.array(at))
                    vectors = block.column("vec").flatten().to_numpy(zero_copy_only=False).tobytes()
                    yield pa.RecordBatch.from_arrays(
                        [pa.ListArray.from_arrays(pa.array([0, len(at)], pa.int32()), block.column(c)) for c in ("id", "cell")]
                        + [pa.array([length], pa.int32()), pa.array([vectors], pa.binary())],
                        names=["ids", "cells", "length", "vectors"])

    path = scratch_path(rows.sparkSession, name)
    schema = f"ids array<{rows.schema['id'].dataType.simpleString()}>, cells array<int>, length int, vectors binary"
    rows.select("id", "cell", "vec").mapInArrow(pack, schema).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


class _BestHits:
    """The best ``k`` chunks of each question of a block, among the chunk blocks seen so far.

    Scores are cosines rounded to three places; of equal ones the smaller chunk id is better.  With
    ``probed``, a question only meets the chunks of the cells that its row there marks.
    """

    def __init__(self, ids: pa.Array, unit: np.ndarray, k: int, probed: np.ndarray | None):
        self.ids, self.unit, self.k, self.probed = ids, unit, k, probed
        self.single = unit.astype(np.float32)
        self.rows, self.scores, self.chunks = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, object)
        self.last_score = np.full(len(unit), -np.inf)  # of the questions that have k hits
        self.greatest_id = ""

    def add(self, ids: list[str], cells: np.ndarray, unit: np.ndarray) -> None:
        single = unit.astype(np.float32)
        error = 1.2e-7 * (unit.shape[1] + 4)  # bounds that of a product in single precision
        # Chunks that come after all seen ones by id must have a better score than the last hit.
        after = min(ids) > self.greatest_id
        self.greatest_id = max(self.greatest_id, max(ids))
        least = self.last_score + (0.0005 if after else -0.0005) - error
        found = []
        starts = np.flatnonzero(np.diff(cells, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(cells)]):
            asking = np.arange(len(self.unit)) if self.probed is None else np.flatnonzero(self.probed[:, cells[start]])
            for first in range(0, len(asking), 1024):
                rows = asking[first : first + 1024]
                scores = self.single[rows] @ single[start:end].T
                floor = least[rows]
                if end - start > self.k and np.isneginf(floor).any():
                    floor = np.maximum(floor, np.partition(scores, -self.k, axis=1)[:, -self.k] - 0.001 - 2 * error)
                near = np.flatnonzero(scores.max(axis=1) >= floor)
                row, chunk = np.nonzero(scores[near] >= floor[near, None])
                row = near[row]
                for part in range(0, len(row), 100_000):
                    r, c = rows[row[part : part + 100_000]], start + chunk[part : part + 100_000]
                    found.append((r, c, np.rint(np.einsum("ij,ij->i", self.unit[r], unit[c]) * 1000.0) / 1000.0))
        if found:
            rows, chunks, scores = (np.concatenate(parts) for parts in zip(*found))
            self._merge(rows, scores, np.array(ids, dtype=object)[chunks])

    def _merge(self, rows: np.ndarray, scores: np.ndarray, chunks: np.ndarray) -> None:
        again = np.isin(self.rows, rows)
        rows, scores, chunks = (
            np.concatenate(pair) for pair in ((self.rows[again], rows), (self.scores[again], scores), (self.chunks[again], chunks))
        )
        by_id = np.argsort(chunks, kind="stable")
        order = by_id[np.lexsort((-scores[by_id], rows[by_id]))]
        place = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        last = order[place == self.k - 1]
        self.last_score[rows[last]] = scores[last]
        kept = order[place < self.k]
        self.rows = np.concatenate([self.rows[~again], rows[kept]])
        self.scores = np.concatenate([self.scores[~again], scores[kept]])
        self.chunks = np.concatenate([self.chunks[~again], chunks[kept]])

    def hits(self) -> pa.RecordBatch:
        return pa.record_batch({"question_id": self.ids.take(pa.array(self.rows)), "chunk_id": pa.array(self.chunks, pa.string()),
                                "score": pa.array(self.scores)})


def _search(questions: DataFrame, chunks: DataFrame, k: int, questions_per_block: int, chunks_per_block: int,
            cells_of: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """The best ``k`` hits of every question (``question_id, vec``) in each part of the chunks (``chunk_id, vec, cell``).

    Both sides are stored once as blocks of vectors.  A task reads some question blocks and one part of the
    chunks and keeps ``k`` hits a question, so neither vectors nor scores are shuffled.
    """
    parts = max(CHUNK_PARTS, _blocks(chunks.count(), PART_CHUNKS))
    asked = questions.repartition(_blocks(questions.count(), 2 * questions_per_block), "question_id")
    asked = _packed(asked.select(F.col("question_id").alias("id"), F.lit(0).alias("cell"), "vec"), "question-blocks", questions_per_block)
    dealt = chunks.repartitionByRange(parts, "cell", "chunk_id").sortWithinPartitions("cell", "chunk_id")
    dealt = _packed(dealt.withColumnRenamed("chunk_id", "id"), "chunk-blocks", chunks_per_block).coalesce(parts)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, found = None, None
        for batch in batches:
            for row in batch.to_struct_array():
                if row["block"].as_py() != block:
                    if found:
                        yield found.hits()
                    block, ids, length = row["block"].as_py(), row["question_ids"].values, row["question_length"].as_py()
                    unit = _unit(row["question_vectors"].as_py(), len(ids), length)
                    found = _BestHits(ids, unit, k, cells_of and cells_of(unit))
                if row["length"].as_py() == length:
                    ids_of_chunks = row["ids"].as_py()
                    found.add(ids_of_chunks, row["cells"].values.to_numpy(), _unit(row["vectors"].as_py(), len(ids_of_chunks), length))
        if found:
            yield found.hits()

    asked = asked.select(F.monotonically_increasing_id().alias("block"), *[
        F.col(c).alias(name) for c, name in (("ids", "question_ids"), ("length", "question_length"), ("vectors", "question_vectors"))
    ])
    return asked.hint("shuffle_replicate_nl").crossJoin(dealt).mapInArrow(best, _HIT_SCHEMA)


def top_k_exact(
    questions: DataFrame,
    chunks: DataFrame,
    k: int = 4,
    q_id: str = "question_id",
    q_vec: str = "embedding",
    c_id: str = "chunk_id",
    c_vec: str = "embedding",
    questions_per_block: int = 5000,
    chunks_per_block: int = 5000,
) -> DataFrame:
    """Exact top ``k`` chunks per question by cosine similarity (rank, chunk_id, score).

    Null and all-zero vectors take no part, and vectors only meet vectors of their own length.
    Ties on the rounded score go to the smaller chunk id.  Every question meets every chunk, in blocks
    of at most ``questions_per_block`` and ``chunks_per_block`` vectors.
    """
    q = questions.select(F.col(q_id).cast("long").alias("question_id"), F.col(q_vec).alias("vec")).filter(usable(F.col("vec")))
    c = chunks.select(F.col(c_id).alias("chunk_id"), F.col(c_vec).alias("vec")).filter(usable(F.col("vec")))
    return _ranked(_search(q, c.withColumn("cell", F.lit(0)), k, questions_per_block, chunks_per_block), k)


def _ranked(hits: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("question_id").orderBy(F.col("score").desc(), F.col("chunk_id").asc())
    return (hits.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .withColumn("rank", F.col("rank").cast("int")))


# ----------------------------------------------------------------------------- approximate search

# Most cells that the default gives an index: their centres are broadcast.
MAX_CELLS = 65_536


def ivf_index(chunks: DataFrame, cells: int | None = None, c_id: str = "chunk_id", c_vec: str = "embedding",
              seed: int = 7, max_iter: int = 20):
    """Cluster equally long chunk vectors with Spark ML k-means (cosine); returns (model, assigned chunks).

    Beyond ``MAX_CELLS`` squared chunks the cells grow instead of their number.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    c = chunks.select(F.col(c_id).alias("chunk_id"), F.col(c_vec).alias("vec")).filter(usable(F.col("vec")))
    n = c.count()
    cells = cells or min(MAX_CELLS, max(1, int(round(math.sqrt(max(n, 1))))))
    feats = c.withColumn("features", array_to_vector(F.col("vec")))
    # Every round of k-means shuffles a sum for each cell from each partition: more partitions than cores only add to it.
    tasks = max(chunks.sparkSession.sparkContext.defaultParallelism, _blocks(n, PART_CHUNKS))
    model = KMeans(k=max(2, min(cells, n)), distanceMeasure="cosine", seed=seed, maxIter=max_iter,
                   featuresCol="features", predictionCol="cell").fit(feats.coalesce(tasks))
    assigned = model.transform(feats).select("chunk_id", "vec", "cell")
    return model, assigned


def top_k_approx(
    questions: DataFrame,
    chunks: DataFrame,
    k: int = 4,
    probes: int | None = None,
    cells: int | None = None,
    q_id: str = "question_id",
    q_vec: str = "embedding",
    c_id: str = "chunk_id",
    c_vec: str = "embedding",
    questions_per_block: int = 5000,
    chunks_per_block: int = 5000,
) -> DataFrame:
    """Approximate top ``k`` per question: score only the chunks of the ``probes`` nearest cells.

    Vectors are comparable only at equal length, so each length has its own index.  The centroids
    (one per cell, at most ``MAX_CELLS`` unless ``cells`` says more) are broadcast.  Questions are not copied
    to the cells they probe: a block of them meets the chunks cell by cell, with the questions that probe it.
    """
    q = questions.select(F.col(q_id).cast("long").alias("question_id"), F.col(q_vec).alias("vec")).filter(usable(F.col("vec")))
    c = chunks.select(F.col(c_id).alias("chunk_id"), F.col(c_vec).alias("embedding")).filter(usable(F.col("embedding")))
    lengths = q.select(F.size("vec").alias("length")).intersect(c.select(F.size("embedding"))).collect()
    tiles = questions.sparkSession.createDataFrame([], _HIT_SCHEMA)
    for row in lengths:
        tiles = tiles.unionByName(_score_near_cells(
            q.where(F.size("vec") == row["length"]), c.where(F.size("embedding") == row["length"]),
            k, probes, cells, questions_per_block, chunks_per_block,
        ))
    return _ranked(tiles, k)


def _score_near_cells(q: DataFrame, chunks: DataFrame, k: int, probes: int | None, cells: int | None,
                      questions_per_block: int, chunks_per_block: int) -> DataFrame:
    """The best ``k`` chunks in the cells that a question probes; all vectors have one length."""
    model, assigned = ivf_index(chunks, cells)
    centers = np.vstack(model.clusterCenters()).astype(np.float64)
    centers = centers / np.maximum(np.linalg.norm(centers, axis=1, keepdims=True), 1e-300)
    probes = min(len(centers), probes or max(1, int(math.ceil(len(centers) * 0.35))))
    known = q.sparkSession.sparkContext.broadcast(centers)

    def nearest_cells(unit: np.ndarray) -> np.ndarray:
        probed = np.zeros((len(unit), len(known.value)), dtype=bool)
        for first in range(0, len(unit), 256):
            near = np.argsort(-(unit[first : first + 256] @ known.value.T), axis=1, kind="stable")[:, :probes]
            np.put_along_axis(probed[first : first + 256], near, True, axis=1)
        return probed

    return _search(q, assigned, k, questions_per_block, chunks_per_block, nearest_cells)


# ----------------------------------------------------------------------------- context

def retrieval_context(questions: DataFrame, hits: DataFrame, chunks: DataFrame, q_id: str = "question_id",
                      c_id: str = "chunk_id") -> DataFrame:
    """Per question: hits in rank order as headed text blocks, sorted distinct sources, hit count.

    A question without hits gets an empty context, an empty source list and 0.
    """
    h = hits.join(chunks.select(F.col(c_id).alias("chunk_id"), "source", "text"), "chunk_id")
    block = F.concat(F.lit("[Source: "), F.col("source"), F.lit(" | Relevance: "),
                     F.col("score").cast("string"), F.lit("]\n"), F.col("text"))
    per_q = h.groupBy("question_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", block.alias("b")))).alias("_blocks"),
        F.array_sort(F.collect_set("source")).alias("sources"),
        F.count(F.lit(1)).cast("int").alias("n_chunks"),
    )
    qs = questions.select(F.col(q_id).cast("long").alias("question_id")).distinct()
    j = qs.join(per_q, "question_id", "left")
    return j.select(
        "question_id",
        F.coalesce(F.array_join(F.transform("_blocks", lambda s: s["b"]), "\n\n---\n\n"), F.lit("")).alias("context"),
        F.coalesce(F.col("sources"), F.array().cast("array<string>")).alias("sources"),
        F.coalesce(F.col("n_chunks"), F.lit(0)).cast("int").alias("n_chunks"),
    )


def write_index(index: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store an index table; ``mode='ignore'`` keeps an existing one."""
    index.write.mode(mode).parquet(path)


def read_index_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored index when it exists and has rows, else None."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path.suffix("/_SUCCESS")):
        return None
    df = spark.read.parquet(path)
    return df if df.limit(1).count() > 0 else None


def build_index(spark: SparkSession, docs: DataFrame, path: str, encoder: Encoder | None = None,
                rebuild: bool = True, dim: int = 64, source: str = "source", text: str = "text") -> DataFrame:
    """Chunk, embed and store an index; with ``rebuild=False`` an existing non-empty index is kept."""
    if not rebuild:
        existing = read_index_if_present(spark, path)
        if existing is not None:
            return existing
    chunks = chunk_table(docs, source, text)
    idx = embed(chunks, "text", "embedding", encoder, dim).withColumn("norm", vector_norm(F.col("embedding")))
    write_index(idx, path, "overwrite")
    return spark.read.parquet(path)


def cosine(a: Column, b: Column) -> Column:
    """Cosine similarity of two equal-length vectors, in double precision; null if either is zero."""
    dot = F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                      F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    return F.try_divide(dot, vector_norm(a) * vector_norm(b))


def select_hits(hits: DataFrame, chunks: DataFrame, cols: Sequence[str] = ("source", "chunk_index"),
                c_id: str = "chunk_id") -> DataFrame:
    """Hits with chunk attributes attached."""
    return hits.join(chunks.select(F.col(c_id).alias("chunk_id"), *cols), "chunk_id")
