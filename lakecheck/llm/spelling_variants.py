"""Spelling variants: words one edit apart, found by asymmetric chunks and grams.

Of two words, the shorter one is cut into two chunks that don't overlap.  One edit can spoil only
one of them, so the longer word still holds the other as a gram, moved by at most one place.
Thousands of words share such a chunk; the same argument, applied to the spoilt chunk, gives a part of it
that must match too.  Words that meet on both are verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecheck.llm.words import hand_back_memory
from lakecheck.session import scratch_path

BLOCK_BYTES = 8_000_000


def _words(texts: pa.Array) -> pa.Array:
    """All runs of ``A-Z``, ``a-z`` and U+00C0 to U+00FF, with A-Z lower-cased."""
    texts = texts.cast(pa.large_string()).fill_null("")
    # A line end parts the texts, and is no letter.
    ended = pc.binary_join_element_wise(texts, pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
    bounds = np.frombuffer(ended.buffers()[1], dtype=np.int64)[ended.offset : ended.offset + len(ended) + 1]
    data = np.frombuffer(ended.buffers()[2] or b"", dtype=np.uint8)[bounds[0] : bounds[-1]]
    data = data + ((data >= 65) & (data <= 90)) * np.uint8(32)
    inside = (data >= 97) & (data <= 122)
    accented = np.flatnonzero(data == 0xC3)  # leads U+00C0 to U+00FF, in two bytes
    inside[accented] = inside[accented + 1] = True
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    offsets = np.concatenate([np.zeros(1, np.int64), np.cumsum(edges[1::2] - edges[::2])])
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])


def count_words(docs: DataFrame, text_col: str = "text", min_chars: int = 5, min_count: int = 3) -> DataFrame:
    """``(word, n)`` for words that are long and frequent enough, over all whole texts; a null text has none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0)
            rows = max(1, len(texts) * BLOCK_BYTES // max(1, texts.nbytes))
            for start in range(0, len(texts), rows):
                words = _words(texts.slice(start, rows))
                counts = pc.value_counts(words.filter(pc.greater_equal(pc.utf8_length(words), min_chars)))
                yield pa.record_batch({"word": counts.field(0).cast(pa.string()), "n": counts.field(1)})

    counts = docs.select(F.col(text_col).cast("string")).mapInArrow(hand_back_memory(count), "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _keys(length: Column) -> Column:
    """What a word shares with one of ``length``, its own or one less, if one edit parts them: one
    key for each chunk that may be whole, with each part of the other that may be whole."""
    word, own = F.col("word"), F.col("length")
    first = F.floor(length / 2).cast("int")
    second = length - first
    keys = []
    for chunk, rest, size in (
        (F.substr(word, F.lit(1), first), F.substr(word, first + 1), second),
        (F.right(word, second), F.substr(word, F.lit(1), own - second), first),
    ):
        part = F.floor(size / 2).cast("int")
        for piece in (F.substr(rest, F.lit(1), part), F.right(rest, size - part)):
            keys.append(F.xxhash64(length, F.lit(len(keys)), chunk, piece))
    return F.array(*keys)


def near_words(words: DataFrame) -> DataFrame:
    """Both directions of every pair of different words that are one insertion, deletion or
    replacement apart: ``(word, n, other, other_n)``.

    A stored vocabulary is small on disk but has many keys a word, so joins here ask for a merge: by the
    size of the files, Spark would build a table of all keys in the driver's memory.
    """
    sized = words.select("word", "n", F.length("word").alias("length"))
    own = F.col("length")
    chunks = sized.select(F.col("word").alias("short"), F.col("n").alias("short_n"), F.explode(_keys(own)).alias("key"))
    grams = sized.select("word", "n", F.explode(F.concat(_keys(own), _keys(own - 1))).alias("key"))
    ordered = (F.length("word") > F.length("short")) | (F.col("word") > F.col("short"))
    found = (
        chunks.hint("merge").join(grams, "key").where(ordered & (F.levenshtein("short", "word", 1) == 1))
        .select("short", "short_n", "word", "n").distinct()
    )
    return found.select("word", "n", F.col("short").alias("other"), F.col("short_n").alias("other_n")).union(
        found.select("short", "short_n", "word", "n")
    )


def group_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """Each word's usual form and the root that its forms lead to.

    ``words`` has one row per ``word`` with its count ``n``.  A word's form is its most frequent near word
    (of equals the first in code-point order), if that is at least ``times`` as frequent; else null.
    The root is found by following forms.  Returns ``word, form, root, n, n_near, form_n``.
    A null word takes no part; an empty table gives an empty one.
    """
    spark = words.sparkSession
    words = _stored(words.where("word is not null").select("word", "n"), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("best")
    )
    usual = -F.col("best.rank") >= times * F.col("n")
    forms = _stored(words.join(best.hint("merge"), "word", "left").select(
        "word", F.when(usual, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.rank")).alias("form_n"),
    ), "word-forms")
    # Counts at least double with each step, so paths are short; each turn doubles what it follows.
    steps = forms.where("form is not null").select("word", F.col("form").alias("root"))
    open_steps = True
    while open_steps:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = _stored(steps.join(ahead.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "word-roots")
        open_steps = not steps.where("next is not null").isEmpty()
        steps = steps.drop("next")
    return forms.join(steps.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _stored(table: DataFrame, name: str) -> DataFrame:
    path = scratch_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
