"""Pack documents into sequences of a fixed length by best-two-fit."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecheck.llm.tokens import tokenizer_for
from lakecheck.llm.words import hand_back_memory
from lakecheck.session import scratch_path, stored_table

MAX_TOKENS = 2048


def token_pieces(
    docs: DataFrame, tokenizer: str, size: int = MAX_TOKENS, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The token ids of every document and an end id, cut into pieces of at most ``size`` ids.

    Only documents longer than ``size`` are cut; their first piece takes what the full pieces
    after it leave.  Returns the id, ``piece``, ``start``, ``length`` and ``ids`` (little-endian
    integers of 16 bits where the vocabulary allows, else of 32).  A null text counts as empty and gives one piece with only the end id.

    ``task`` and ``rank`` number the pieces of each length within the task that cut them.
    """
    source = docs.select(F.col(id_col), F.col(text_col))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer_for(tokenizer)
        kind = "<u2" if max(encoder.tokenizer.get_vocab_size() - 1, end_id) < 1 << 16 else "<u4"
        task, seen = TaskContext.get().partitionId(), [0] * (size + 1)
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                ids, bounds = encoder.encode(batch.column(1).to_pylist())
                rows, places, starts, sizes, ranks, kept = [], [], [], [], [], []
                for row in range(batch.num_rows):
                    own = np.append(ids[bounds[row] : bounds[row + 1]], np.uint32(end_id)).astype(kind)
                    start, end = 0, len(own) % size or size
                    for place in range(-(-len(own) // size)):
                        rows.append(row)
                        places.append(place)
                        starts.append(start)
                        sizes.append(end - start)
                        ranks.append(seen[end - start])
                        kept.append(own[start:end].tobytes())
                        seen[end - start] += 1
                        start, end = end, end + size
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(places, pa.int32()), pa.array(starts, pa.int64()),
                     pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()), pa.array([task] * len(rows), pa.int32()), pa.array(ranks, pa.int64())],
                    names=[id_col, "piece", "start", "length", "ids", "task", "rank"],
                )

    kind = source.schema[id_col].dataType.simpleString()
    return source.mapInArrow(
        hand_back_memory(cut), f"`{id_col}` {kind}, piece int, start long, length long, ids binary, task int, rank long"
    )


def plan_bins(counts: np.ndarray, size: int) -> list[tuple[int, list[int]]]:
    """Best-two-fit over a histogram: how often to use which combination of lengths.

    ``counts[n]`` pieces have length ``n``.  A bin is filled greedily with the longest pieces that
    still fit.  Then its smallest piece is replaced by the two unpacked pieces that fit the gap so
    made most tightly, if they fill it better.  Bins with the same content are planned at once, as
    often as the pieces last, so the work depends on the number of lengths and not of pieces.
    """
    left = counts.astype(np.int64).copy()
    plan = []
    while left.any():
        room, content = size, []
        here = left.copy()
        while room:
            fitting = np.flatnonzero(here[: room + 1])
            if not len(fitting):
                break
            longest = int(fitting[-1])
            content.append(longest)
            here[longest] -= 1
            room -= longest
        if room and len(content) > 1:
            smallest = content[-1]
            pair = _best_pair(here, room + smallest, smallest)
            if pair:
                content[-1:] = pair
        used = np.bincount(content, minlength=len(left))
        times = int((left[used > 0] // used[used > 0]).min())
        left -= used * times
        plan.append((times, content))
    return plan


def _best_pair(free: np.ndarray, gap: int, better_than: int) -> list[int] | None:
    """The two free lengths whose sum comes closest to the gap, above what is there now."""
    lengths = np.flatnonzero(free[: gap + 1])
    if not len(lengths):
        return None
    partner = np.searchsorted(lengths, gap - lengths, side="right") - 1
    same = (partner >= 0) & (lengths[partner] == lengths) & (free[lengths] < 2)
    partner = np.where(same, partner - 1, partner)
    total = np.where(partner >= 0, lengths + lengths[partner], -1)
    best = int(total.argmax())
    if total[best] <= better_than:
        return None
    return sorted([int(lengths[best]), int(lengths[partner[best]])], reverse=True)


def place_pieces(pieces: DataFrame, size: int = MAX_TOKENS) -> DataFrame:
    """Replace ``task`` and ``rank`` of stored `token_pieces` by ``sequence_id`` and ``offset``.

    Only the number of pieces by task and length reaches the driver, which plans the bins.  A
    piece's rank among all pieces of its length then names its place, so that no piece has to be
    moved or sorted to find it.
    """
    counted = pieces.groupBy("length", "task").agg(F.count("*").alias("n")).toArrow().sort_by([("length", "ascending"), ("task", "ascending")])
    length, task, n = (counted.column(name).to_numpy() for name in ("length", "task", "n"))
    counts = np.bincount(length, n, size + 1).astype(np.int64)
    before = np.cumsum(n) - n - (np.cumsum(counts) - counts)[length]
    slots: dict[int, list[tuple[int, int, int]]] = {}
    first_bin, taken = 0, np.zeros(size + 1, dtype=np.int64)
    for times, content in plan_bins(counts, size):
        place = 0
        for each in content:
            slots.setdefault(each, []).append((int(taken[each]), first_bin, place))
            taken[each] += times
            place += each
        first_bin += times
    tables = {each: np.array(found, dtype=np.int64).T for each, found in slots.items()}
    known = pieces.sparkSession.sparkContext.broadcast((length * (1 << 32) + task, before, tables))
    names = [name for name in pieces.columns if name not in ("task", "rank")]

    def place_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, before, tables = known.value
        for batch in batches:
            length, task, rank = (batch.column(batch.schema.get_field_index(name)).to_numpy() for name in ("length", "task", "rank"))
            rank = rank + before[np.searchsorted(keys, length * (1 << 32) + task)] if len(rank) else rank
            sequence, offset = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
            for each in np.unique(length):
                mine = np.flatnonzero(length == each)
                first, bins, place = tables[int(each)]
                slot = np.searchsorted(first, rank[mine], side="right") - 1
                sequence[mine] = bins[slot] + rank[mine] - first[slot]
                offset[mine] = place[slot]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(batch.schema.get_field_index(name)) for name in names), pa.array(sequence), pa.array(offset)],
                names=[*names, "sequence_id", "offset"],
            )

    schema = ", ".join(f"`{name}` {pieces.schema[name].dataType.simpleString()}" for name in names)
    return pieces.mapInArrow(hand_back_memory(place_batches), f"{schema}, sequence_id long, offset long")


def packed_sequences(
    docs: DataFrame, tokenizer: str, size: int = MAX_TOKENS, id_col: str = "doc_id", as_bytes: bool = False, **options
) -> DataFrame:
    """Tokenise, cut and pack all documents into sequences of at most ``size`` tokens.

    Returns one row per sequence: ``sequence_id``, ``tokens`` and ``pieces``, which tells for each
    part of the tokens its document, ``piece``, ``start`` in the document, ``length`` and ``offset``.

    ``as_bytes`` gives the tokens of a sequence as one binary value, in the integers of `token_pieces`.
    Spark stores and reads these much faster than arrays.
    """
    pieces = token_pieces(docs, tokenizer, size, id_col=id_col, **options)
    path = scratch_path(docs.sparkSession, "token-pieces")
    pieces.write.option("compression", "zstd").parquet(path)
    placed = place_pieces(docs.sparkSession.read.schema(pieces.schema).parquet(path), size)
    parts = [id_col, "piece", "start", "length", "offset"]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if not batch.num_rows:
                continue
            batch = pa.concat_batches([rest, batch]) if rest else batch
            sequence = batch.column(batch.schema.get_field_index("sequence_id")).to_numpy()
            open_from = int(np.searchsorted(sequence, sequence[-1]))
            if open_from:
                yield whole(batch.slice(0, open_from))
            rest = batch.slice(open_from)
        if rest:
            yield whole(rest)

    def whole(batch: pa.RecordBatch) -> pa.RecordBatch:
        column = {name: batch.column(place) for place, name in enumerate(batch.schema.names)}
        sequence = column["sequence_id"].to_numpy()
        first = np.append(np.flatnonzero(np.diff(sequence, prepend=-1)), len(sequence))
        ends = np.append(0, np.cumsum(column["length"].to_numpy()))
        ids = b"".join(column["ids"].to_pylist())
        width, bounds = len(ids) // int(ends[-1]), ends[first]
        if as_bytes:
            tokens = pa.array([ids[a:b] for a, b in zip(bounds[:-1] * width, bounds[1:] * width)], pa.binary())
        else:
            tokens = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(ids, f"<u{width}").astype("<i4")))
        described = pa.StructArray.from_arrays([column[name] for name in parts], names=parts)
        return pa.RecordBatch.from_arrays(
            [pa.array(sequence[first[:-1]]), tokens, pa.ListArray.from_arrays(pa.array(first, pa.int32()), described)],
            names=["sequence_id", "tokens", "pieces"],
        )

    kind = pieces.schema[id_col].dataType.simpleString()
    return placed.repartition("sequence_id").sortWithinPartitions("sequence_id", "offset").mapInArrow(
        hand_back_memory(join),
        f"sequence_id long, tokens {'binary' if as_bytes else 'array<int>'}, "
        f"pieces array<struct<`{id_col}`: {kind}, piece: int, start: long, length: long, offset: long>>",
    )


def sequence_pieces(sequences: DataFrame) -> DataFrame:
    """One row per piece of `packed_sequences`, with ``ids_crc32`` of the tokens that the sequence
    holds at its place (as little-endian 32-bit integers)."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            described = batch.column(2)
            owner = np.repeat(np.arange(batch.num_rows), described.value_lengths().to_numpy())
            column = dict(zip(names, described.flatten().flatten(), strict=True))
            sizes = np.bincount(owner, column["length"].to_numpy(), batch.num_rows).astype(np.int64)
            if as_bytes:
                ids = b"".join(batch.column(1).to_pylist())
                tokens = np.frombuffer(ids, "<u2" if len(ids) == 2 * sizes.sum() else "<u4").astype("<u4", copy=False)
            else:
                tokens = batch.column(1).flatten().to_numpy().astype("<i4", copy=False)
            start = (np.cumsum(sizes) - sizes)[owner] + column["offset"].to_numpy()
            sums = [zlib.crc32(tokens[a:b]) for a, b in zip(start, start + column["length"].to_numpy(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(column[name] for name in names[:-1]), pa.array(sums, pa.int64()), batch.column(0).take(pa.array(owner)), column["offset"]],
                names=[*names[:-1], "ids_crc32", "sequence_id", "offset"],
            )

    as_bytes = sequences.schema["tokens"].dataType.simpleString() == "binary"
    fields = sequences.schema["pieces"].dataType.elementType.fields
    names = [field.name for field in fields]
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in fields[:-1])
    return sequences.select("sequence_id", "tokens", "pieces").mapInArrow(
        hand_back_memory(check), f"{schema}, ids_crc32 long, sequence_id long, offset long"
    )


def pack_documents(docs: DataFrame, tokenizer: str, size: int = MAX_TOKENS, **options) -> DataFrame:
    """Store the packed sequences of all documents and list their pieces; see `sequence_pieces`."""
    return sequence_pieces(stored_table(packed_sequences(docs, tokenizer, size, as_bytes=True, **options), "packed-sequences"))
