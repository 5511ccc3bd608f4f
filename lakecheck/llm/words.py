"""Words of whole text columns, hashed in vectorised passes over the UTF-8 bytes.

A word is a maximal run of ``0-9``, ``a-z`` (after lower-casing ``A-Z``) and any character from
U+0080 on.  In UTF-8 all bytes of such characters are 0x80 or higher, so words can be found byte
by byte without decoding the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2_000_000

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[48:58] = _IS_WORD[97:123] = _IS_WORD[128:] = True
_BYTE_VALUE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


@dataclass
class Words:
    """Words of some consecutive rows; row ``i`` owns the words ``bounds[i]:bounds[i + 1]``."""

    first_row: int
    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray  # byte positions within ``data``
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray  # where each row's text begins in ``data``

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), np.diff(self.bounds))


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the factor and of its inverse modulo 2^64, up to ``2 ** bits`` of them."""
    out = []
    for base in (_FACTOR, _INVERSE):
        steps = np.full(1 << bits, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return h ^ (h >> np.uint64(32))


def hand_back_memory(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``work`` for ``mapInArrow`` that returns freed memory to the system when a task ends; workers
    wait for later tasks, and would keep it through stages that need no Python."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()

    return run


def iter_words(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Words]:
    """Hash the words of every text (null counts as empty), some megabytes of rows at a time."""
    texts = texts.cast(pa.large_string()).fill_null("")
    data_buffer = texts.buffers()[2]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, np.uint8)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk_bytes, side="right")) - 1)
        yield _words_of(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def _words_of(first_row: int, data: np.ndarray, offsets: np.ndarray) -> Words:
    lowered = _LOWER[data]
    inside = _IS_WORD[lowered]
    before = np.empty_like(inside)
    before[:1], before[1:] = False, inside[:-1]
    before[offsets[:-1][np.diff(offsets) > 0]] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1:], after[:-1] = False, inside[1:]
    after[offsets[1:][np.diff(offsets) > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    forward, backward = _powers(max(21, len(data).bit_length()))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[lowered] * forward[: len(data)], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * backward[starts])
    return Words(first_row, hashes, np.searchsorted(starts, offsets), starts, ends, lowered, offsets)


def grams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``n`` words that start at each word, and whether the run stays in its row."""
    count = len(words.hashes)
    out = words.hashes.copy()
    for step in range(1, min(n, count)):
        out *= np.uint64(_FACTOR)
        out[: count - step] += words.hashes[step:]
    row_end = np.repeat(words.bounds[1:], np.diff(words.bounds))
    whole = np.arange(count) + n <= row_end
    return mix(out), whole


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``n``-word run and the row of each; a shorter text is one run of all its words."""
    hashes, whole = grams(words, n)
    sizes = np.diff(words.bounds)
    rows = words.row_of_word()
    short = np.flatnonzero((sizes < n) & (sizes > 0))
    if len(short):
        first = words.bounds[short]
        value = words.hashes[first].copy()
        for step in range(1, n - 1):
            more = sizes[short] > step
            value[more] = value[more] * np.uint64(_FACTOR) + words.hashes[first[more] + step]
        hashes[first] = mix(value ^ sizes[short].astype(np.uint64))
        whole[first] = True
    return hashes[whole], rows[whole]
