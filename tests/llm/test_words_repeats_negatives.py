"""Spelling variants, repeated passages and hard negatives against brute force on small rows."""

from __future__ import annotations

import random
import time
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lakecheck.llm import hard_negatives, repeated_text, spelling_variants


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    at = next((i for i, pair in enumerate(zip(a, b)) if pair[0] != pair[1]), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def test_near_words_are_all_pairs_one_edit_apart(spark):
    rng = random.Random(5)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(5, 8))) for _ in range(400)}
    frame = spark.createDataFrame([(word, 1) for word in words], "word string, n long")
    found = [(row["word"], row["other"]) for row in spelling_variants.near_words(frame).collect()]
    assert sorted(found) == sorted((a, b) for a in words for b in words if one_edit(a, b))


def test_a_small_stored_vocabulary_is_not_broadcast(spark, tmp_path):
    spark.createDataFrame([("colour", 9), ("color", 4)], "word string, n long").write.parquet(str(tmp_path / "words"))
    near = spelling_variants.near_words(spark.read.parquet(str(tmp_path / "words")))
    for table in (near, spelling_variants.group_variants(spark.read.parquet(str(tmp_path / "words")))):
        assert table.count() == 2
        assert "Broadcast" not in table._jdf.queryExecution().executedPlan().toString()


def test_forms_lead_to_a_root(spark):
    counts = {"colour": 100, "color": 40, "colr": 20, "colourr": 3, "other": 9, "othes": 9, None: 5}
    frame = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = {row["word"]: tuple(row)[1:] for row in spelling_variants.group_variants(frame).collect()}
    assert found == {
        "colour": (None, "colour", 100, 2, None), "color": ("colour", "colour", 40, 2, 100), "colr": ("color", "colour", 20, 1, 40),
        "colourr": ("colour", "colour", 3, 1, 100), "other": (None, "other", 9, 1, None), "othes": (None, "othes", 9, 1, None),
    }
    assert spelling_variants.group_variants(frame.where("n < 0")).count() == 0


def test_words_are_counted_over_whole_texts(spark):
    docs = spark.createDataFrame([("Éclair éclair ECLAIR, maïs-÷maïss",), (None,), ("",), ("x " * 500_000 + "éclair eclair",)], "text string")
    found = spelling_variants.count_words(docs.withColumn("word", F.lit("own")), min_count=1).collect()
    assert {row["word"]: row["n"] for row in found} == {"Éclair": 1, "éclair": 2, "eclair": 2, "÷maïss": 1}


def without_repeats(texts, least):
    seen = Counter(text[i : i + least] for text in texts for i in range(len(text) - least + 1))
    out = []
    for text in texts:
        gone = {at for i in range(len(text) - least + 1) if seen[text[i : i + least]] > 1 for at in range(i, i + least)}
        out.append(bytes(byte for at, byte in enumerate(text) if at not in gone))
    return out


def test_maximal_repeats_cover_every_repeat_and_list_all_places():
    rng = random.Random(3)
    for _ in range(200):
        texts = [bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 14))) for _ in range(rng.randint(1, 5))]
        kept = [bytearray(text) for text in texts]
        for length, places in repeated_text.maximal_repeats(texts, 3):
            repeat = {texts[n][at : at + length] for n, at in places}
            assert len(repeat) == 1 and len(places) == sum(
                text.startswith(next(iter(repeat)), at) for text in texts for at in range(len(text))
            )
            for n, at in places:
                kept[n][at : at + length] = b"-" * length
        assert [bytes(text.replace(b"-", b"")) for text in kept] == without_repeats(texts, 3)


@pytest.mark.parametrize("most", [128, 2])
def test_repeated_passages_are_cut_out(spark, monkeypatch, most):
    monkeypatch.setattr(repeated_text, "MOST_PIECES", most)  # few pieces a key: crowded keys are cut again
    rng = random.Random(most)

    def prose(size):
        return "".join(rng.choice("abcdefgh é") for _ in range(size))

    shared = prose(90)
    texts = [prose(rng.randint(0, 60)) + shared[rng.randint(0, 20) :] + prose(rng.randint(0, 60)) for _ in range(12)]
    texts += [texts[0], "abc" * 60, "z" * 700, None, "", "short", prose(300) * 2, shared[:49], shared[:50]]
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)] + [(None, "no id " * 3 + shared, "x", 1), (3, texts[3], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, version string, removed int")
    found = repeated_text.remove_repeated_passages(docs, least=50).collect()
    expected = without_repeats([(row[1] or "").encode() for row in rows], 50)
    assert sorted((row["doc_id"] or -1, bytes(row["kept"])) for row in found) == sorted(
        (row[0] or -1, kept) for row, kept in zip(rows, expected)
    )
    assert repeated_text.remove_repeated_passages(docs.where("doc_id < 0")).count() == 0


def test_steps_of_the_search_for_repeats_leave_no_shuffle_files(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()

    def shuffled():
        return {file for folder in folders for file in Path(str(folder)).rglob("shuffle_*.data")}

    before = shuffled()
    docs = spark.createDataFrame([(i, f"{i} " + "the same passage " * 20) for i in range(40)], "doc_id long, text string")
    step = repeated_text.stored_table(docs.groupBy("doc_id").count(), "counted")
    for _ in range(100):  # Spark deletes them in the background
        if shuffled() <= before:
            break
        time.sleep(0.1)
    assert {file.name for file in shuffled() - before} == set()
    assert step.count() == 40
    assert repeated_text.repeated_passages(docs).where("size(repeats) > 0").count() == 40


def negatives_by_hand(rows, anchors):
    rows = {i: (label, vector) for i, label, vector in rows if label is not None and vector and None not in vector
            and all(abs(x) < float("inf") for x in vector)}
    out = []
    for anchor in anchors & set(rows):
        label, own = rows[anchor]
        scores = sorted((-sum(int(256 * a // 1) * int(256 * b // 1) for a, b in zip(own, v)), i) for i, (_, v) in rows.items()
                        if i != anchor and len(v) == len(own))
        for positive, i in [pair for pair in scores if rows[pair[1]][0] == label][:5]:
            fits = [pair for pair in scores if rows[pair[1]][0] != label and 80 * -positive <= 100 * -pair[0] <= 100 * -positive]
            out += [(anchor, i, rank, j, -positive, -score) for rank, (score, j) in enumerate(fits[:5], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [8192, 40])
def test_hard_negatives_are_those_of_an_exhaustive_search(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", block // 10)
    rng = random.Random(block)
    rows = [(i, rng.randint(0, 2), [rng.randint(-2, 6) / 8 for _ in range(4)]) for i in range(200)]
    rows += [(200, None, [1.0] * 4), (201, 1, None), (202, 1, [float("nan"), 1.0, 1.0, 1.0]), (203, 1, [None, 1.0, 1.0, 1.0]),
             (204, 1, []), (205, 1, [0.5] * 3), (210, 2, [0.5] * 3), (206, 2, [float("inf")] * 4)]
    frame = spark.createDataFrame([*rows, rows[7]], "vec_id long, label int, embedding array<double>").withColumn("score", F.lit(1))
    found = hard_negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == negatives_by_hand(rows, set(range(0, 211, 10)))
    assert hard_negatives.hard_negatives(frame.where("vec_id < 0"), F.lit(True)).count() == 0


def test_hard_negatives_of_very_large_vectors(spark):
    rows = [(0, 1, [1e30, 0.0]), (1, 1, [1e30, 1.0]), (2, 2, [9e29, 1.0]), (3, 2, [0.0, 1.0])]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>"), F.col("vec_id") == 0)
    assert [(row["positive_id"], row["negative_id"]) for row in found.collect()] == [(1, 2)]
