"""Token-id files with directly addressable codes.

A file holds the ids of consecutive documents.  Each id is split into 8-bit chunks: the first
level stores the lowest chunk of every id, the next level the second chunk of those ids that have
more, and so on.  A bitmap per level marks the ids that continue, and a rank directory counts the
marks before every 512 of them, so the chunk of token ``i`` on the next level is found with one
look-up and a short count.  Reading one token touches a few bytes on each level.

Layout, all numbers little-endian unsigned 64-bit unless stated: magic ``b"DACIDS01"``, number of
documents, number of levels, then each level's number of chunks; the document bounds (documents
+ 1 numbers); and for each level its chunks (bytes), its bitmap (bits, lowest first, padded to 64
bytes) and its rank directory.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakecheck.llm.tokens import tokenizer_for

MAGIC = b"DACIDS01"
BLOCK = 512


def encode_ids(ids: np.ndarray, bounds: np.ndarray) -> bytes:
    """The file content for the ids of some documents; document ``i`` owns ``bounds[i]:bounds[i + 1]``."""
    rest, levels = ids.astype(np.uint32), []
    while True:
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        bits = np.concatenate([bits, np.zeros(-len(bits) % (BLOCK // 8), dtype=np.uint8)])
        marks = np.bitwise_count(bits).reshape(-1, BLOCK // 8).sum(axis=1, dtype=np.uint64)
        ranks = np.concatenate([np.zeros(1, np.uint64), np.cumsum(marks, dtype=np.uint64)])
        levels.append(((rest & 255).astype(np.uint8), bits, ranks))
        rest = rest[more] >> 8
        if not len(rest):
            break
    head = np.array([len(bounds) - 1, len(levels), *(len(level[0]) for level in levels)], dtype="<u8")
    body = b"".join(chunks.tobytes() + bits.tobytes() + ranks.astype("<u8").tobytes() for chunks, bits, ranks in levels)
    return MAGIC + head.tobytes() + bounds.astype("<u8").tobytes() + body


class TokenFile:
    """Random access to a token-id file through any seekable binary file."""

    def __init__(self, source: BinaryIO):
        self.source = source
        if source.read(8) != MAGIC:
            raise ValueError("not a token-id file")
        self.documents, levels = self._numbers(8, 2)
        sizes = self._numbers(24, levels)
        self._bounds_at = place = 24 + 8 * levels
        place += 8 * (self.documents + 1)
        self.levels = []
        for size in sizes:
            blocks = -(-size // BLOCK)
            self.levels.append((size, place, place + size, place + size + blocks * BLOCK // 8))
            place += size + blocks * BLOCK // 8 + 8 * (blocks + 1)

    def _bytes(self, at: int, size: int) -> bytes:
        self.source.seek(at)
        return self.source.read(size)

    def _numbers(self, at: int, count: int) -> list[int]:
        return np.frombuffer(self._bytes(at, 8 * count), dtype="<u8").tolist()

    def bounds(self) -> np.ndarray:
        return np.frombuffer(self._bytes(self._bounds_at, 8 * (self.documents + 1)), dtype="<u8").astype(np.int64)

    def token(self, place: int) -> int:
        """The id at one place, without decoding any other."""
        if not 0 <= place < self.levels[0][0]:
            raise IndexError(place)
        value = 0
        for shift, (_, chunks_at, bits_at, ranks_at) in enumerate(self.levels):
            value |= self._bytes(chunks_at + place, 1)[0] << (8 * shift)
            block, inside = divmod(place, BLOCK)
            bits = int.from_bytes(self._bytes(bits_at + block * BLOCK // 8, BLOCK // 8), "little")
            if not bits >> inside & 1:
                break
            place = self._numbers(ranks_at + 8 * block, 1)[0] + (bits & ((1 << inside) - 1)).bit_count()
        return value

    def all_ids(self) -> np.ndarray:
        """Every id, decoded level by level."""
        out = np.zeros(self.levels[0][0], dtype=np.uint32)
        places = np.arange(len(out))
        for shift, (size, chunks_at, bits_at, ranks_at) in enumerate(self.levels):
            out[places] |= np.frombuffer(self._bytes(chunks_at, size), np.uint8).astype(np.uint32) << np.uint32(8 * shift)
            bits = np.frombuffer(self._bytes(bits_at, ranks_at - bits_at), np.uint8)
            places = places[np.unpackbits(bits, bitorder="little")[:size].astype(bool)]
        return out


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, files: int | None = None, id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise all documents and store their ids, in ascending order of the documents' ids.

    ``path`` is a folder that all executors share; each range of ids becomes one file.  A file's
    name comes from its partition and it is moved into place when complete, so a task that runs
    again replaces its own file with the same content.  Returns the manifest, one row per file:
    ``file``, ``place`` (order of the files), ``ids`` (the documents) and ``tokens``, which is
    evaluated when it is stored or read, and should be stored.

    A null text counts as empty; its document only has the end id.  Rows without an id come first.
    """
    files = files or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
        .repartitionByRange(files, "id").sortWithinPartitions("id").withColumn("place", F.spark_partition_id())
    )

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, keys, ids, sizes, place = tokenizer_for(tokenizer), [], [], [np.zeros(1, np.int64)], None
        for batch in batches:
            if batch.num_rows:
                place = batch.column(2)[0].as_py()
                found, bounds = encoder.encode(batch.column(1).to_pylist())
                keys.append(batch.column(0))
                ids.append(np.insert(found, bounds[1:], np.uint32(end_id)).astype(np.uint16 if found.max(initial=end_id) < 1 << 16 else np.uint32))
                sizes.append(np.diff(bounds) + 1)
        if place is None:
            return
        bounds = np.cumsum(np.concatenate(sizes))
        target, folder = fs.FileSystem.from_uri(path)
        target.create_dir(folder, recursive=True)
        name = f"part-{place:06d}.dac"
        with target.open_output_stream(f"{folder}/.{name}") as out:
            out.write(encode_ids(np.concatenate(ids), bounds))
        target.move(f"{folder}/.{name}", f"{folder}/{name}")
        keys = pa.concat_arrays(keys)
        yield pa.RecordBatch.from_arrays(
            [pa.array([f"{path}/{name}"]), pa.array([place], pa.int32()), pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys),
             pa.array([int(bounds[-1])])],
            names=["file", "place", "ids", "tokens"],
        )

    kind = ordered.schema["id"].dataType.simpleString()
    return ordered.mapInArrow(store, f"file string, place int, ids array<{kind}>, tokens long")


def read_token_files(manifest: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per stored document: id, ``start`` (tokens of all documents before it), ``n_tokens``
    and ``ids_crc32`` of its ids as little-endian 32-bit integers, all read from the files.

    The running total over the files sees one number per file.
    """
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    first = manifest.select("place", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first"))
    listed = manifest.select("file", "place", "ids").join(first, "place").select("file", "ids", "first")
    listed = listed.repartition(max(1, manifest.count()), "file")

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                source, name = fs.FileSystem.from_uri(batch.column(0)[row].as_py())
                with source.open_input_file(name) as opened:
                    stored = TokenFile(opened)
                    bounds, ids = stored.bounds(), stored.all_ids().astype("<u4")
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1)[row].values, pa.array(bounds[:-1] + batch.column(2)[row].as_py()),
                     pa.array(np.diff(bounds)), pa.array(sums, pa.int64())],
                    names=[id_col, "start", "n_tokens", "ids_crc32"],
                )

    kind = manifest.schema["ids"].dataType.elementType.simpleString()
    return listed.mapInArrow(load, f"`{id_col}` {kind}, start long, n_tokens long, ids_crc32 long")
