"""Repeated passages by suffix arrays: every stretch of bytes that also stands elsewhere.

A corpus-wide suffix array would hold one entry per byte.  Instead, texts are cut where the
smallest hash among the grams of a window changes.  Equal windows have equal smallest hashes, so
all occurrences of a repeat meet under one key, and most keys occur once and need no further look.
Where different pieces share a key, a suffix array of them is scanned with a stack: each
interval of suffixes with a long common prefix is a repeat, and one whose occurrences follow
different bytes is maximal.  Keys with very many different pieces are cut again by longer grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecheck.llm.words import hand_back_memory, mix
from lakecheck.session import stored_table

CHUNK_BYTES = 50_000  # small enough for a processor's cache
MOST_WINDOWS = 256
MOST_PIECES = 128
_BYTE_VALUE = np.random.default_rng(12).integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACE = np.uint64((1 << 17) - 1)  # more than a chunk
REPEAT = "start:int,length:int,repeat:bigint"


def _over(values: np.ndarray, size: int, join) -> np.ndarray:
    """``join`` over every run of ``size`` values, by doubling; the last two runs may overlap."""
    done = 1
    while done * 2 <= size:
        values = join(values[:-done], values[done:])
        done *= 2
    return join(values[: len(values) - (size - done)], values[size - done :]) if size > done else values


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = a * np.uint64(0x9E3779B97F4A7C15)
    out ^= out >> np.uint64(29)
    out += b
    return out


def cut_pieces(data: np.ndarray, bounds: np.ndarray, least: int, gram: int, most: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Cut rows of bytes into pieces of windows that share their smallest gram.

    Row ``i`` is ``data[bounds[i]:bounds[i + 1]]``.  Yields the pieces' rows, starts in them, numbers of windows
    (of ``least`` bytes, one starting at every byte), whether windows may be equal within the piece, keys and hashes.
    """
    text = memoryview(np.ascontiguousarray(data))
    ends = np.maximum(bounds[1:] - least + 1, bounds[:-1])  # where windows no longer fit into their row
    borders = np.unique(np.concatenate([bounds, ends]))
    for first in range(0, max(0, len(data) - least + 1), CHUNK_BYTES):
        grams = _over(_BYTE_VALUE[data[first : first + CHUNK_BYTES + least - 1]], gram, _pair)
        # The place in the low bits tells equal grams apart: of these, the first counts.
        numbered = mix(grams) & ~_PLACE
        numbered |= np.arange(len(grams), dtype=np.uint64)
        smallest = _over(numbered, least - gram + 1, np.minimum)
        new = np.ones(len(smallest), dtype=bool)
        np.not_equal(smallest[1:], smallest[:-1], out=new[1:])
        low, high = np.searchsorted(borders, [first, first + len(new)])
        new[borders[low:high] - first] = True
        starts = np.flatnonzero(new)
        row = np.searchsorted(bounds, starts + first, side="right") - 1
        key = grams[(smallest[starts] & _PLACE).astype(np.int64)]
        inside = starts + first < ends[row]
        # Runs that follow each other with equal grams are one piece, in which windows may be equal.
        begins = np.ones(len(starts), dtype=bool)
        begins[1:] = (key[1:] != key[:-1]) | (row[1:] != row[:-1]) | (inside[1:] != inside[:-1])
        begins = np.flatnonzero(begins)
        runs = np.diff(begins, append=len(starts))
        sizes = np.diff(starts[begins], append=len(new))
        begins, runs, sizes = (part[inside[begins]] for part in (begins, runs, sizes))
        parts = -(-sizes // most)
        step = (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)) * most
        sizes = np.minimum(np.repeat(sizes, parts) - step, most)
        begins = np.repeat(begins, parts)
        places = starts[begins] + step + first
        hashes = np.fromiter(
            (xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(places.tolist(), (places + sizes + (least - 1)).tolist())),
            np.uint64, len(places),
        )
        row = row[begins]
        yield row, places - bounds[row], sizes, np.repeat(runs > 1, parts), key[begins].view(np.int64), hashes.view(np.int64)


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = column.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def _pieces(rows: DataFrame, text: str, keep: list[str], least: int, gram: int) -> DataFrame:
    """The pieces of ``text``, each with the columns ``keep`` of its row."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, start, windows, periodic, key, piece in cut_pieces(
                *_bytes_of(batch.column(len(keep))), least, gram, 1 if gram == least else MOST_WINDOWS
            ):
                kept = [batch.column(i).take(pa.array(row)) for i in range(len(keep))]
                new = [pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32)), pa.array(periodic), pa.array(key), pa.array(piece)]
                yield pa.record_batch([*kept, *new], [*keep, "start", "windows", "periodic", "key", "piece"])

    fields = ", ".join(f"{name} {rows.schema[name].dataType.simpleString()}" for name in keep)
    return rows.select(*keep, text).mapInArrow(
        hand_back_memory(cut), f"{fields}, start int, windows int, periodic boolean, key long, piece long"
    )


def maximal_repeats(texts: list[bytes], least: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Length and all occurrences ``(text, start)`` of maximal repeats of at least ``least`` bytes.

    A repeat is maximal if its occurrences differ in the byte before and in the byte after them.  One is left
    out if each of its occurrences lies within repeats already given.
    """
    edge, several = object(), object()  # a text's begin extends no occurrence to the left

    def before(number: int, start: int):
        return texts[number][start - 1] if start else edge

    # The byte before each string of ``least`` bytes: where it is always the same, no maximal repeat starts.
    lefts: dict[bytes, object] = {}
    for number, text in enumerate(texts):
        left = edge
        for start in range(len(text) - least + 1):
            known = lefts.setdefault(window := text[start : start + least], (left, start, number))
            if known is not several and known[1:] != (start, number) and (left is edge or known[0] != left):
                lefts[window] = several
            left = text[start]
    suffixes = sorted(
        (text[start:], number, start) for number, text in enumerate(texts) for start in range(len(text) - least + 1)
        if lefts[text[start : start + least]] is several
    )
    covered = [bytearray(len(text)) for text in texts]
    # Open intervals: common prefix, first suffix, the byte before all of them, suffixes in no longer interval.
    stack: list[list] = []
    for place in range(1, len(suffixes) + 1):
        common = _common(suffixes[place - 1][0], suffixes[place][0], least) if place < len(suffixes) else 0
        first, left, own = place - 1, before(*suffixes[place - 1][1:]), [suffixes[place - 1][1:]]
        while stack and stack[-1][0] > common:
            length, first, inner, others = stack.pop()
            left = inner if inner == left and left is not edge else edge
            if left is edge and any(covered[n].find(0, start, start + length) >= 0 for n, start in others + own):
                places = [suffix[1:] for suffix in suffixes[first:place]]
                for number, start in places:
                    covered[number][start : start + length] = b"\1" * length
                yield length, places
            own = []
        if common:
            if stack and stack[-1][0] == common:
                stack[-1][2] = left if stack[-1][2] == left and left is not edge else edge
                stack[-1][3] += own
            else:
                stack.append([common, first, left, own])


def _common(a: bytes, b: bytes, least: int) -> int:
    """Length of the common prefix, or 0 if it is shorter than ``least``."""
    if a[:least] != b[:least]:
        return 0
    size = min(len(a), len(b))
    differ = int.from_bytes(a[:size], "big") ^ int.from_bytes(b[:size], "big")
    return size - (differ.bit_length() + 7) // 8


def _scan_keys(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Repeats within every key's pieces; the pieces of a key stand together, over batches too."""
    key, group = None, []
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["key"] != key:
                out += _repeats_of(group, least)
                key, group = row["key"], []
            group.append(row)
        yield _repeat_batch(out)
    yield _repeat_batch(_repeats_of(group, least))


def _repeats_of(group: list[dict], least: int) -> list[dict]:
    found = [
        [{"start": 0, "length": len(row["text"]), "repeat": row["piece"]}] if row["n"] > 1 else [] for row in group
    ]
    if len(group) > 1 or group and group[0]["n"] == 1:
        for length, places in maximal_repeats([row["text"] for row in group], least):
            number, start = places[0]
            name = xxhash.xxh3_64_intdigest(group[number]["text"][start : start + length]) - (1 << 63)
            for number, start in places:
                found[number].append({"start": start, "length": length, "repeat": name})
    return [{"key": row["key"], "piece": row["piece"], "repeats": repeats} for row, repeats in zip(group, found) if repeats]


def _repeat_batch(rows: list[dict]) -> pa.RecordBatch:
    repeat = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("repeat", pa.int64())])
    return pa.RecordBatch.from_pylist(rows, pa.schema([("key", pa.int64()), ("piece", pa.int64()), ("repeats", pa.list_(repeat))]))


def _shifted(repeats: Column, by: Column) -> Column:
    return F.transform(repeats, lambda r: F.struct((r["start"] + by).alias("start"), r["length"], r["repeat"]))


def _repeats(pieces: DataFrame, least: int, grams: list[int]) -> DataFrame:
    """``(key, piece, repeats)`` for different pieces with their number ``n`` and ``text``."""
    crowded = pieces.groupBy("key").agg(F.count("*").alias("pieces")).where(F.col("pieces") > MOST_PIECES).select("key")
    small = pieces.join(crowded, "key", "left_anti") if grams else pieces
    found = small.repartition("key").sortWithinPartitions("key").mapInArrow(
        hand_back_memory(lambda batches: _scan_keys(batches, least)), f"key long, piece long, repeats array<struct<{REPEAT}>>"
    )
    if not grams or crowded.isEmpty():
        return found
    whole = pieces.join(crowded, "key").select(F.col("key").alias("old_key"), F.col("piece").alias("old_piece"), "n", "text")
    finer = stored_table(_with_text(_pieces(whole, "text", ["old_key", "old_piece", "n", "text"], least, grams[0]), least), "finer-pieces")
    inner = _repeats(stored_table(_different(finer, F.sum("n")), "different-pieces"), least, grams[1:])
    outer = finer.join(inner, ["key", "piece"]).groupBy("old_key", "old_piece").agg(
        F.array_distinct(F.flatten(F.collect_list(_shifted(F.col("repeats"), F.col("start"))))).alias("repeats")
    )
    return found.union(outer)


def _with_text(pieces: DataFrame, least: int) -> DataFrame:
    return pieces.withColumn("text", F.substr("text", F.col("start") + 1, F.col("windows") + (least - 1)))


def _different(pieces: DataFrame, count: Column) -> DataFrame:
    return pieces.groupBy("key", "piece").agg(count.alias("n"), F.first("text").alias("text"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 200) -> DataFrame:
    """Every document with its repeats: passages of at least ``least`` bytes that start anywhere else too.

    Returns the id, the whole text as ``bytes`` (UTF-8) and ``repeats``: ``start``, ``length`` and the name of
    each repeat, the same at all its occurrences.  Repeats longer than a few hundred bytes are
    given as overlapping parts.  Together they cover exactly the bytes of all repeated strings of ``least`` bytes.

    A null text counts as empty.  Rows count singly, also where they share an id or have none, so
    the text of a row delivered twice repeats.
    """
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), text.alias("bytes"))
    # With each longer gram, a third as many windows can share one: a crowded key splits into few pieces at a time.
    grams, slack = [], least - (least // 6 or 1)
    while slack:
        grams.append(least - slack)
        slack //= 3
    grams.append(least)
    pieces = _pieces(rows, "bytes", ["id", "version"], least, grams[0])
    keys = stored_table(
        pieces.groupBy("key").agg(
            F.count("*").alias("n"), ((F.min("piece") != F.max("piece")) | F.max("periodic")).alias("mixed")
        ).where("n > 1 or mixed").select("key", "mixed"), "repeated-keys",
    )
    hits = pieces.join(keys, "key").groupBy("id", "version").agg(
        F.collect_set(F.struct("start", "windows", "key", "piece", "mixed")).alias("hits")
    ).withColumnsRenamed({"id": "hit_id", "version": "hit_version"})
    same = F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("version") == F.col("hit_version"))
    none = F.array().cast(f"array<struct<{REPEAT}>>")
    found = stored_table(rows.join(hits, same, "left").select(
        F.monotonically_increasing_id().alias("row"), "id", "bytes",
        F.coalesce(F.exists("hits", lambda hit: hit["mixed"]), F.lit(False)).alias("is_open"),
        F.filter("hits", lambda hit: hit["mixed"]).alias("open"),
        F.coalesce(F.transform(F.filter("hits", lambda hit: ~hit["mixed"]), lambda hit: F.struct(
            hit["start"].alias("start"), (hit["windows"] + (least - 1)).alias("length"), hit["piece"].alias("repeat")
        )), none).alias("repeats"),
    ), "repeat-candidates")
    parts = found.where("is_open").select("row", F.col("bytes").alias("text"), F.inline("open"))
    inner = _repeats(stored_table(_different(_with_text(parts, least), F.count("*")), "different-pieces"), least, grams[1:])
    by_row = stored_table(parts.select("row", "start", "key", "piece").join(inner, ["key", "piece"]).groupBy("row").agg(
        F.flatten(F.collect_list(_shifted(F.col("repeats"), F.col("start")))).alias("more")
    ), "repeats-by-row")
    mixed = found.where("is_open").join(by_row, "row", "left").select(
        "id", "bytes", F.concat("repeats", F.coalesce("more", none)).alias("repeats")
    )
    return found.where("not is_open").select("id", "bytes", "repeats").union(mixed).withColumnRenamed("id", id_col)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 200) -> DataFrame:
    """Cut all repeats out, their first occurrence too: the id, ``n_bytes``, ``removed`` (maximal spans of
    bytes, ``start`` and ``length``) and ``kept``, the bytes that are left."""
    found = repeated_passages(docs, id_col, text_col, least)
    span = pa.struct([("start", pa.int64()), ("length", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for text, repeats in zip(batch.column(1), batch.column(2)):
                spans: list[list[int]] = []
                for start, end in sorted((r["start"], r["start"] + r["length"]) for r in repeats.as_py()):
                    if spans and start <= spans[-1][1]:
                        spans[-1][1] = max(end, spans[-1][1])
                    else:
                        spans.append([start, end])
                edges = [0, *(edge for pair in spans for edge in pair), None]
                text = text.as_py()
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append([{"start": a, "length": b - a} for a, b in spans])
            sizes = pa.array([len(text.as_py()) for text in batch.column(1)], pa.int64())
            yield pa.record_batch([batch.column(0), sizes, pa.array(removed, pa.list_(span)), pa.array(kept, pa.binary())],
                                  [id_col, "n_bytes", "removed", "kept"])

    kind = found.schema[id_col].dataType.simpleString()
    return found.mapInArrow(cut, f"`{id_col}` {kind}, n_bytes long, removed array<struct<start:long,length:long>>, kept binary")
