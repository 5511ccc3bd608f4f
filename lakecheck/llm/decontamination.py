"""Benchmark decontamination with a generalised suffix automaton over words.

The benchmark texts become one automaton that accepts every run of words of any of them.
Training texts are streamed through it, keeping at each word the longest run of benchmark words
that ends there.  Runs of at least ``window`` words, and whole items that are shorter, count as
contamination.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecheck.llm.words import Words, grams, hand_back_memory, iter_words, mix

WINDOW = 10
MAX_AUTOMATON_BYTES = 64_000_000


@dataclass
class WordAutomaton:
    """Suffix automaton of many word sequences, with the items behind each long enough match."""

    window: int
    links: list[int] = field(default_factory=lambda: [-1])
    lengths: list[int] = field(default_factory=lambda: [0])
    nexts: list[dict[int, int]] = field(default_factory=lambda: [{}])
    items: list[set[str]] = field(default_factory=lambda: [set()])
    short: dict[int, list[tuple[int, str]]] = field(default_factory=dict)
    shortest: int = 0

    @classmethod
    def build(cls, items: list[tuple[str, list[int]]], window: int) -> WordAutomaton:
        """``items`` are (id, word hashes); items without words are left out."""
        out = cls(window)
        items = [(name, words) for name, words in items if words]
        out.shortest = min([window, *(len(words) for _, words in items)])
        ends = []
        for name, words in items:
            state = 0
            for word in words:
                state = out._extend(state, word)
                out.items[state].add(name)
            ends.append((name, words))
        for state in sorted(range(1, len(out.links)), key=out.lengths.__getitem__, reverse=True):
            above = out.links[state]
            if out.lengths[above] >= window:
                out.items[above] |= out.items[state]
        for name, words in ends:
            if len(words) < window:
                state = 0
                for word in words:
                    state = out.nexts[state][word]
                out.short.setdefault(state, []).append((len(words), name))
        return out

    def _extend(self, last: int, word: int) -> int:
        known = self.nexts[last].get(word)
        if known is not None:
            return known if self.lengths[known] == self.lengths[last] + 1 else self._split(last, word, known)
        state = self._add(self.lengths[last] + 1, {})
        while last != -1 and word not in self.nexts[last]:
            self.nexts[last][word] = state
            last = self.links[last]
        if last == -1:
            self.links[state] = 0
        else:
            known = self.nexts[last][word]
            self.links[state] = known if self.lengths[known] == self.lengths[last] + 1 else self._split(last, word, known)
        return state

    def _add(self, length: int, nexts: dict[int, int]) -> int:
        self.lengths.append(length)
        self.links.append(-1)
        self.nexts.append(nexts)
        self.items.append(set())
        return len(self.lengths) - 1

    def _split(self, last: int, word: int, known: int) -> int:
        """Give the runs of ``known`` that are no longer than the present one a state of their own."""
        twin = self._add(self.lengths[last] + 1, dict(self.nexts[known]))
        self.links[twin], self.links[known] = self.links[known], twin
        while last != -1 and self.nexts[last].get(word) == known:
            self.nexts[last][word] = twin
            last = self.links[last]
        return twin

    def stream(self, words: list[int]) -> tuple[list[tuple[int, int]], set[str]]:
        """Hit word ranges (end exclusive, may overlap) of a text and the items they come from."""
        hits, found = [], set()
        state = length = 0
        for place, word in enumerate(words):
            while state and word not in self.nexts[state]:
                state = self.links[state]
                length = self.lengths[state]
            state = self.nexts[state].get(word, 0)
            length = length + 1 if state else 0
            longest = 0
            if length >= self.window:
                longest, full = length, state
                while self.lengths[self.links[full]] >= self.window:
                    full = self.links[full]
                found |= self.items[full]
            if self.short:
                above = state
                while above > 0:
                    for size, name in self.short.get(above, ()):
                        if size <= length:
                            longest = max(longest, size)
                            found.add(name)
                    above = self.links[above]
            if longest:
                hits.append((place + 1 - longest, place + 1))
        return hits, found


class Matcher:
    """Finds contaminated words in hashed texts; only runs whose word groups all occur in the
    benchmark are streamed through the automaton, which can't change what it finds."""

    def __init__(self, items: list[tuple[str, str | None]], window: int = WINDOW):
        names = [str(name) for name, _ in items]
        parts = list(iter_words(pa.array([text for _, text in items], pa.large_string())))
        listed = [
            (names[part.first_row + row], part.hashes[part.bounds[row] : part.bounds[row + 1]].tolist())
            for part in parts for row in range(part.rows)
        ]
        self.automaton = WordAutomaton.build(listed, window)
        self.group = min(3, self.automaton.shortest)
        found = [values[whole] for values, whole in (grams(part, self.group) for part in parts)]
        self.known = np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)
        self.sieve = np.zeros(1 << 20, dtype=bool)
        self.sieve[self.known >> np.uint64(44)] = True

    def find(self, words: Words) -> dict[int, tuple[np.ndarray, set[str]]]:
        """By row: a mask of its hit words, and the items found there."""
        out: dict[int, tuple[np.ndarray, set[str]]] = {}
        if not len(self.known):
            return out
        values, whole = grams(words, self.group)
        places = np.flatnonzero(self.sieve[values >> np.uint64(44)] & whole)
        at = np.minimum(np.searchsorted(self.known, values[places]), len(self.known) - 1)
        places = places[self.known[at] == values[places]]
        if not len(places):
            return out
        row = np.searchsorted(words.bounds, places, side="right") - 1
        cut = np.flatnonzero((np.diff(places) != 1) | (np.diff(row) != 0)) + 1
        first, last = np.concatenate([[0], cut]), np.concatenate([cut, [len(places)]]) - 1
        enough = places[last] - places[first] + self.group >= self.automaton.shortest
        for a, b in zip(first[enough], last[enough], strict=True):
            start, end, owner = places[a], places[b] + self.group, int(row[a])
            hits, names = self.automaton.stream(words.hashes[start:end].tolist())
            if hits:
                mask, seen = out.setdefault(
                    owner, (np.zeros(words.bounds[owner + 1] - words.bounds[owner], dtype=bool), set())
                )
                for x, y in hits:
                    mask[start + x - words.bounds[owner] : start + y - words.bounds[owner]] = True
                seen |= names
        return out


def load_items(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> list[tuple[str, str | None]]:
    """The benchmark as a list, for one automaton.

    A benchmark is small by nature; its size is checked before it is read, so that a wrong table
    ends with an error instead of filling the memory of the driver and of every task.
    """
    size = benchmark.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    if size > MAX_AUTOMATON_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; pass it in parts of at most {MAX_AUTOMATON_BYTES}")
    return [(str(row[0]), row[1]) for row in benchmark.select(id_col, text_col).collect()]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW
) -> DataFrame:
    """One row per document: id, ``n_words``, ``n_hit``, ``longest`` run of hit words, ``n_items``,
    ``items_sha256`` (of the sorted, comma-joined item ids) and ``contaminated``.

    Null and empty texts have no words; items without words match nothing.  Every row is judged
    by itself, so repeated rows and ids and null ids get a row each.
    """
    matcher = docs.sparkSession.sparkContext.broadcast(Matcher(load_items(benchmark), window))
    source = docs.select(F.col(id_col), F.col(text_col))

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = hashlib.sha256(b"").hexdigest()
        for batch in batches:
            for words in iter_words(batch.column(1)):
                hit, longest, items = np.zeros(words.rows, np.int64), np.zeros(words.rows, np.int64), np.zeros(words.rows, np.int64)
                digest = [nothing] * words.rows
                for row, (mask, names) in matcher.value.find(words).items():
                    hit[row], items[row] = mask.sum(), len(names)
                    longest[row] = max(end - start for start, end in _runs(mask))
                    digest[row] = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.first_row, words.rows), pa.array(np.diff(words.bounds).astype(np.int64)),
                     pa.array(hit), pa.array(longest), pa.array(items), pa.array(digest), pa.array(hit > 0)],
                    names=[id_col, "n_words", "n_hit", "longest", "n_items", "items_sha256", "contaminated"],
                )

    kind = source.schema[id_col].dataType.simpleString()
    return source.mapInArrow(
        hand_back_memory(report),
        f"`{id_col}` {kind}, n_words long, n_hit long, longest long, n_items long, items_sha256 string, contaminated boolean",
    )


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    window: int = WINDOW,
    max_words: int = 0,
    max_coverage: float = 0.5,
) -> DataFrame:
    """The documents with benchmark passages of more than ``max_words`` words cut out of the text.

    Documents of which more than ``max_coverage`` of all words are hit go altogether.  All other
    columns and texts come through unchanged.
    """
    matcher = docs.sparkSession.sparkContext.broadcast(Matcher(load_items(benchmark), window))
    place = docs.columns.index(text_col)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keep = {}, np.ones(batch.num_rows, dtype=bool)
            for words in iter_words(batch.column(place)):
                for row, (mask, _) in matcher.value.find(words).items():
                    if mask.mean() > max_coverage:
                        keep[words.first_row + row] = False
                        continue
                    body = batch.column(place)[words.first_row + row].as_py().encode()
                    parts, done, first = [], 0, words.bounds[row]
                    for start, end in _runs(mask):
                        if end - start > max_words:
                            parts.append(body[done : words.starts[first + start] - words.offsets[row]])
                            done = words.ends[first + end - 1] - words.offsets[row]
                    texts[words.first_row + row] = b"".join([*parts, body[done:]]).decode()
            if texts:
                column = batch.column(place).to_pylist()
                for row, text in texts.items():
                    column[row] = text
                batch = batch.set_column(place, batch.schema.field(place), pa.array(column, batch.schema.field(place).type))
            yield batch.filter(pa.array(keep))

    return docs.mapInArrow(hand_back_memory(clean), docs.schema)


def _runs(mask: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))
