"""Language identification with a linear-chain conditional random field over words.

Every word is a node whose label is its language.  Affixes, letter n-grams and a lexicon of whole
words score the labels, learned transitions tie neighbours together, and forward-backward gives
each word's label probabilities, so a text that switches language is labelled part by part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakecheck.llm.words import Words, hand_back_memory, iter_words, mix

SLOTS = 1 << 16
TEMPLATES = 6
UNKNOWN = "und"


@dataclass
class LanguageModel:
    labels: list[str]
    weights: np.ndarray  # TEMPLATES * SLOTS rows of one score per label
    transitions: np.ndarray


def word_features(words: Words) -> np.ndarray:
    """Six rows of weight indexes per word: the word itself, its first and last two and three
    letters (bytes), and three letters from its middle."""
    data = words.data.astype(np.uint64)
    last = max(len(data) - 1, 0)
    starts, ends = words.starts, words.ends
    size = ends - starts

    def letters(first: np.ndarray, count: int) -> np.ndarray:
        value = np.zeros(len(first), dtype=np.uint64)
        for step in range(count):
            at = first + step
            inside = (at >= starts) & (at < ends)
            value = value * np.uint64(257) + np.where(inside, data[np.clip(at, 0, last)] + np.uint64(1), np.uint64(0))
        return value

    rows = [words.hashes, letters(starts, 2), letters(starts, 3), letters(ends - 2, 2), letters(ends - 3, 3), letters(starts + size // 2 - 1, 3)]
    out = np.empty((TEMPLATES, len(starts)), dtype=np.int32)
    for place, row in enumerate(rows):
        out[place] = (mix(row + np.uint64(place)) % np.uint64(SLOTS)).astype(np.int32) + place * SLOTS
    return out


def marginals(scores: np.ndarray, bounds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Label probabilities of every word, by forward-backward over all chains side by side.

    Chains are sorted by length, so that step ``t`` works on those that have a word ``t``.
    """
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    first, sizes = bounds[:-1][order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(1, (sizes[0] if len(sizes) else 0) + 1), side="right")
    emission = np.exp(scores - scores.max(axis=1, keepdims=True))
    step = np.exp(transitions - transitions.max())
    forward = np.empty_like(emission)
    state = None
    for t, count in enumerate(active):
        at = first[:count] + t
        state = emission[at] if t == 0 else (state[:count] @ step) * emission[at]
        state /= state.sum(axis=1, keepdims=True)
        forward[at] = state
    back = np.ones((len(sizes), scores.shape[1]), dtype=emission.dtype)
    for t in range(len(active) - 1, 0, -1):
        count = active[t]
        at = first[:count] + t
        own = back[:count] * emission[at]
        forward[at] *= back[:count]
        back[:count] = own @ step.T
        back[:count] /= back[:count].sum(axis=1, keepdims=True)
    forward[first[sizes > 0]] *= back[sizes > 0]
    return forward / forward.sum(axis=1, keepdims=True)


def _scores(features: np.ndarray, model: LanguageModel) -> np.ndarray:
    scores = model.weights[features[0]]
    for row in features[1:]:
        scores += model.weights[row]
    return scores


def language_shares(words: Words, model: LanguageModel) -> np.ndarray:
    """Expected share of each language among the words of every row; zeros for rows without words."""
    shares = np.zeros((words.rows, len(model.labels)))
    full = np.diff(words.bounds) > 0
    if full.any() and model.labels:
        found = marginals(_scores(word_features(words), model), words.bounds, model.transitions)
        shares[full] = np.add.reduceat(found, words.bounds[:-1][full]) / np.diff(words.bounds)[full, None]
    return shares


def fit(texts: list[str], langs: list[str], epochs: int = 3, group: int = 100, rate: float = 0.3, decay: float = 1e-4) -> LanguageModel:
    """Maximise the likelihood of the word labels (each text's language) by adaptive gradient steps."""
    labels = sorted(set(langs))
    if not labels:
        return LanguageModel([], np.zeros((TEMPLATES * SLOTS, 0), np.float32), np.zeros((0, 0), np.float32))
    truth = np.searchsorted(labels, langs)
    model = LanguageModel(labels, np.zeros((TEMPLATES * SLOTS, len(labels)), np.float32), np.zeros((len(labels), len(labels)), np.float32))
    seen, seen_pairs = np.full_like(model.weights, 1e-4), np.full_like(model.transitions, 1e-4)
    for epoch in range(epochs):
        order = np.random.default_rng(epoch).permutation(len(texts))
        for at in range(0, len(order), group):
            chosen = order[at : at + group]
            for words in iter_words(pa.array([texts[i] for i in chosen], pa.large_string())):
                if not len(words.hashes):
                    continue
                features = word_features(words)
                scores = _scores(features, model)
                wanted = np.repeat(truth[chosen[words.first_row : words.first_row + words.rows]], np.diff(words.bounds))
                expected = marginals(scores, words.bounds, model.transitions)
                error = -expected
                error[np.arange(len(wanted)), wanted] += 1
                gradient = np.zeros_like(model.weights)
                for label in range(len(labels)):
                    for row in features:
                        gradient[:, label] += np.bincount(row, weights=error[:, label], minlength=len(gradient))
                inner = np.ones(len(wanted), dtype=bool)
                inner[words.bounds[:-1][np.diff(words.bounds) > 0]] = False
                after = np.flatnonzero(inner)
                pairs = np.zeros_like(model.transitions)
                np.add.at(pairs, (wanted[after - 1], wanted[after]), 1)
                step = np.exp(model.transitions)
                joint = expected[after - 1][:, :, None] * step[None] * (expected[after] / (expected[after - 1] @ step))[:, None, :]
                pairs -= joint.sum(axis=0)
                for value, change, total in ((model.weights, gradient, seen), (model.transitions, pairs, seen_pairs)):
                    change = change / len(wanted) - decay * value
                    total += change**2
                    value += rate * change / np.sqrt(total)
    return model


def labelled_sample(docs: DataFrame, per_language: int, id_col: str, text_col: str, lang_col: str) -> tuple[list[str], list[str]]:
    """At most ``per_language`` whole texts of each language, chosen by a hash of the id."""
    ranked = Window.partitionBy(lang_col).orderBy(F.xxhash64(id_col), id_col)
    chosen = (
        docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(id_col, lang_col)
        .withColumn("_rank", F.row_number().over(ranked)).where(F.col("_rank") <= per_language)
        .select(F.col(id_col).alias("_id"), F.col(lang_col).alias("_lang")).distinct()
    )
    rows = docs.join(F.broadcast(chosen), (docs[id_col] == chosen["_id"]) & (docs[lang_col] == chosen["_lang"])).select("_id", text_col, "_lang")
    found = sorted(rows.collect(), key=lambda row: (row[0], row[2], row[1]))
    return [row[1] for row in found], [row[2] for row in found]


def train_language_model(
    docs: DataFrame, per_language: int = 400, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """Fit on a bounded sample of labelled rows; ``per_language`` is the bound."""
    return fit(*labelled_sample(docs, per_language, id_col, text_col, lang_col))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``lang_pred``, ``score`` and ``langs`` of every document.

    The language with the most expected words is the prediction and its share of all words the
    score; ``langs`` has the share of every language.  Null texts and those without any letter
    are ``und`` with score 0.  Every row is judged by its own text only.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)
    source = docs.select(F.col(id_col), F.col(text_col))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = known.value
        for batch in batches:
            for words in iter_words(batch.column(1)):
                shares = language_shares(words, model)
                lettered = _has_letter(words, batch.column(1))
                best = shares.argmax(axis=1) if model.labels else np.zeros(words.rows, int)
                names = [model.labels[i] if ok and model.labels else UNKNOWN for i, ok in zip(best, lettered, strict=True)]
                score = np.where(lettered, shares.max(axis=1, initial=0), 0.0).clip(0, 1)
                each = [dict(zip(model.labels, row, strict=True)) if ok else {} for row, ok in zip(shares.tolist(), lettered, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.first_row, words.rows), pa.array(names, pa.string()), pa.array(score),
                     pa.array([list(row.items()) for row in each], pa.map_(pa.string(), pa.float64()))],
                    names=[id_col, "lang_pred", "score", "langs"],
                )

    kind = source.schema[id_col].dataType.simpleString()
    return source.mapInArrow(hand_back_memory(label), f"`{id_col}` {kind}, lang_pred string, score double, langs map<string,double>")


def _has_letter(words: Words, texts: pa.Array) -> np.ndarray:
    ascii_letters = np.concatenate([np.zeros(1, np.int64), np.cumsum((words.data >= 97) & (words.data <= 122))])
    found = np.diff(ascii_letters[words.offsets]) > 0
    for row in np.flatnonzero(~found):
        found[row] = any(map(str.isalpha, texts[words.first_row + int(row)].as_py() or ""))
    return found


def keep_identified(docs: DataFrame, model: LanguageModel, least: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that have a main language: one with at least the given share of the words."""
    place = docs.columns.index(text_col)
    known = docs.sparkSession.sparkContext.broadcast(model)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = known.value
        for batch in batches:
            keep = []
            for words in iter_words(batch.column(place)):
                shares = language_shares(words, model)
                keep.append((shares.max(axis=1, initial=0) >= least) & _has_letter(words, batch.column(place)))
            yield batch.filter(pa.array(np.concatenate(keep)) if keep else pa.array([], pa.bool_()))

    return docs.mapInArrow(hand_back_memory(choose), docs.schema)
