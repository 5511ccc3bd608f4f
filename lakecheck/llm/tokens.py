"""Whole text columns to token ids, with each distinct word tokenised once per worker."""

from __future__ import annotations

import os
import re
from functools import cache
from string import punctuation

import numpy as np
from tokenizers import Tokenizer
from tokenizers.models import BPE

MAX_WORDS = 550_000  # under 140 MB in a worker
CHUNK_CHARS = 2_000_000

#: A space between other white space, or at the end after it, may join a longer token.
_JOINED_SPACES = re.compile(r"\s \s|\s \Z")


#: Byte-level vocabularies write each byte as a character: a visible one as itself, the others from U+0100 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_CHARACTERS = {byte: 256 + place for place, byte in enumerate(b for b in range(256) if b not in _VISIBLE)}


def _byte_characters(text: str) -> str:
    return text.encode().decode("latin-1").translate(_BYTE_CHARACTERS)


class _WordIds(dict):
    """Word to its number; a new word gets the next number and waits in ``fresh``."""

    def __init__(self) -> None:
        super().__init__()
        self.fresh: list[str] = []

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.fresh.append(word)
        return number


def _gather(flat: np.ndarray, ends: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of numbered words in a row, and the bounds of each word in them."""
    starts = ends[numbers]
    sizes = ends[numbers + 1] - starts
    bounds = np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes)])
    return flat[np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])], bounds


def _parts(word: str) -> list[str] | None:
    """The runs of letters and of punctuation in a word, or in two with a line break between them; None for
    any other word, and for one that is a single run.  A part that follows no space starts with one."""
    letters = word.rstrip(punctuation)
    if letters.isalpha():
        return [letters, " " + word[len(letters) :]] if len(letters) < len(word) else None
    first, line, second = word.partition("\n")
    begin, end = first.rstrip(punctuation), second.rstrip(punctuation)
    if not (begin.isalpha() and end.isalpha()):
        return None
    return [begin, *(" " + part for part in (first[len(begin) :], line, end, second[len(end) :]) if part)]


class TextTokenizer:
    """Gives the ids that ``tokenizers`` gives for whole texts, at a multiple of its speed.

    Both byte-level and word-end vocabularies split a text before every space that follows or
    precedes a visible character, so the parts between spaces can be tokenised one by one and
    remembered.  Texts with other white space around a space, or with a special token's string,
    are tokenised whole.

    A new word of letters and punctuation also splits where these meet.  Its letters go straight to the
    vocabulary's model, which takes a third of the time of a call for a text.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.lead = " " if self._ids([" "])[0] else ""
        sample = "Zürich of,\nThe end.)"
        self.splits = isinstance(self.tokenizer.model, BPE)
        self._start()
        if self.encode([sample])[0].tolist() != self._ids([sample])[0]:
            self.splits = False
            self._start()

    def _start(self) -> None:
        self.words = _WordIds()
        self.uses = np.zeros(0, dtype=np.int64)
        self.flat = np.zeros(1 << 16, dtype=np.uint32)
        self.ends = np.zeros(1, dtype=np.int64)

    def _forget(self) -> None:
        """Keep the words that were used again since the last time, the most used if these are many."""
        again = np.flatnonzero(self.uses > 1)
        if len(again) > MAX_WORDS // 2:
            again = np.sort(again[np.argsort(-self.uses[again], kind="stable")[: MAX_WORDS // 2]])
        words = list(self.words)
        self.words = _WordIds()
        self.words.update((words[old], new) for new, old in enumerate(again.tolist()))
        self.flat, self.ends = _gather(self.flat, self.ends, again)
        self.uses = np.zeros(len(again), dtype=np.int64)

    def _count(self, numbers: np.ndarray) -> None:
        uses = np.bincount(numbers, minlength=len(self.words))
        uses[: len(self.uses)] += self.uses
        self.uses = uses

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _part_ids(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        is_plain = [self.splits and (part.isalpha() or part[:1] == " " and part[1:].isalpha()) for part in parts]
        joined, line = "\n".join([part[1:] if part[:1] == " " else self.lead + part for part, plain in zip(parts, is_plain) if plain]), "\n"
        if self.tokenizer.normalizer:
            joined, line = (self.tokenizer.normalizer.normalize_str(text) for text in (joined, line))
        letters = zip(joined.split(line), _byte_characters(joined).split(_byte_characters(line)))
        others = iter(self._ids([part[1:] if part[:1] == " " else self.lead + part for part, plain in zip(parts, is_plain) if not plain]))
        tokenize, flat, sizes = self.tokenizer.model.tokenize, [], []
        for part, plain in zip(parts, is_plain):
            if plain:
                normal, encoded = next(letters)
                # Lower-casing can turn a letter into a letter and a mark, which do not stay together.
                if normal.isascii() or normal.lstrip(" ").isalpha():
                    ids = [token.id for token in tokenize(encoded)]
                else:
                    ids = self._ids([part[1:] if part[:1] == " " else self.lead + part])[0]
            else:
                ids = next(others)
            flat += ids
            sizes.append(len(ids))
        return np.array(flat, dtype=np.uint32), np.array(sizes, dtype=np.int64)

    def _learn(self) -> None:
        # Parts of new words are words too: most are known, and the others wait in ``fresh`` after the new words.
        fresh, known = self.words.fresh, len(self.ends) - 1
        single, parts, counts, shared = [], [], [], []
        for number, word in enumerate(fresh.copy(), known):
            found = _parts(word) if self.splits else None
            if found:
                parts += map(self.words.__getitem__, found)
                shared += parts[-len(found) :]
            else:
                single.append(number)
                parts.append(number)
            counts.append(len(found) if found else 1)
        single += range(known + len(counts), known + len(fresh))
        parts += range(known + len(counts), known + len(fresh))
        counts += [1] * (len(fresh) - len(counts))
        flat, sizes = self._part_ids([fresh[number - known] for number in single])
        place = np.arange(known + len(fresh))
        place[single] = known + np.arange(len(single))
        used = int(self.ends[-1])
        ids, bounds = _gather(
            np.concatenate([self.flat[:used], flat]), np.concatenate([self.ends, used + np.cumsum(sizes)]), place[parts]
        )
        need = used + len(ids)
        if need > len(self.flat):
            self.flat = np.concatenate([self.flat[:used], np.zeros(need, dtype=np.uint32)])
        self.flat[used:need] = ids
        self.ends = np.concatenate([self.ends, used + bounds[np.cumsum(counts)]])
        fresh.clear()
        self._count(np.array(shared, dtype=np.int64))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the bounds of each text in them; a null text counts as empty."""
        flat, sizes, start = [], [np.zeros(1, np.int64)], 0
        while start < len(texts):
            end, chars = start, 0
            while end < len(texts) and (end == start or chars < CHUNK_CHARS):
                chars += len(texts[end] or "")
                end += 1
            ids, counts = self._encode([text or "" for text in texts[start:end]])
            flat.append(ids)
            sizes.append(counts)
            start = end
        return np.concatenate([np.zeros(0, np.uint32), *flat]), np.cumsum(np.concatenate(sizes))

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.words) > MAX_WORDS:
            self._forget()
        parts: list[str] = []
        counts = np.zeros(len(texts), dtype=np.int64)
        whole: dict[int, list[int]] = {}
        for row, text in enumerate(texts):
            if _JOINED_SPACES.search(text) or any(token in text for token in self.special):
                whole[row] = self._ids([text])[0]
                continue
            words = text.split(" ")
            words[0] = " " + words[0]
            parts += words
            counts[row] = len(words)
        numbers = np.fromiter(map(self.words.__getitem__, parts), np.int64, len(parts))
        if self.words.fresh:
            self._learn()
        self._count(numbers)
        ids, before = _gather(self.flat, self.ends, numbers)
        word_bounds = np.concatenate([np.zeros(1, np.int64), np.cumsum(counts)])
        lengths = np.diff(before[word_bounds])
        if whole:
            pieces = np.split(ids, np.cumsum(lengths)[:-1])
            for row, found in whole.items():
                pieces[row] = np.array(found, dtype=np.uint32)
                lengths[row] = len(found)
            ids = np.concatenate(pieces)
        return ids, lengths


@cache
def tokenizer_for(path: str) -> TextTokenizer:
    """One tokenizer per file and worker process, so that later tasks reuse its words."""
    return TextTokenizer(path)
