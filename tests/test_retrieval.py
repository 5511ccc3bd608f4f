"""Chunking by examples and laws, vector search against brute force, and context text."""

from __future__ import annotations

import os

import numpy as np
import pytest

from lakecheck.operators import retrieval as RT
from lakecheck.plans import queries
from lakecheck.sources.tables import read_table


@pytest.mark.parametrize("lengths,expected", [((300, 298, 10), [600, 10]), ((300, 299), [300, 299]),
                                              ((1050,), [600, 550, 50])])
def test_chunk_examples(spark, lengths, expected):
    text = "\n\n".join("x" * n for n in lengths)
    df = spark.createDataFrame([("kb/a.md", text)], "source string, text string")
    got = [len(r["text"]) for r in RT.chunk_table(df).orderBy("chunk_index").collect()]
    assert got == expected


def test_chunk_ids_and_odd_texts(spark):
    rows = [("kb/x/Ünï.v2.md", " \n\n  \n\nsolo\r\n\r\nline  "), ("empty.md", ""), ("big.md", "y" * 1001)]
    df = spark.createDataFrame(rows, "source string, text string")
    got = {(r["source"], r["chunk_index"]): (r["id"], r["total_chunks"], r["text"]) for r in RT.chunk_table(df).collect()}
    assert got[("Ünï.v2.md", 0)] == ("Ünï.v2__chunk_000", 1, "solo\r\n\r\nline")
    assert [k for k in got if k[0] == "empty.md"] == []
    assert got[("big.md", 2)][0] == "big__chunk_002" and len(got[("big.md", 2)][2]) == 1


def test_chunks_of_the_knowledge_base_keep_order_size_and_text(spark, medium):
    kb = {r["source"].rsplit("/", 1)[-1]: r["text"] for r in read_table(spark, medium, "kb_files").collect()}
    chunks = {}
    for r in RT.chunk_table(read_table(spark, medium, "kb_files")).collect():
        chunks.setdefault(r["source"], {})[r["chunk_index"]] = r["text"]
    for name, text in kb.items():
        found = [chunk for _, chunk in sorted(chunks.get(name, {}).items())]
        assert all(len(chunk) <= 600 for chunk in found)
        place = 0
        for chunk in found:
            head = chunk.split("\n\n")[0]
            place = text.index(head, max(0, place - 100))
        missing = set(text.split()) - {word for chunk in found for word in chunk.split()}
        assert not missing or any(len(part) > 600 for part in text.split("\n\n"))


def test_long_paragraphs_become_windows_that_overlap_by_100(spark):
    text = "".join(chr(97 + i % 26) for i in range(1500))
    rows = RT.chunk_table(spark.createDataFrame([("a.md", text)], "source string, text string")).orderBy("chunk_index").collect()
    assert [r["text"] for r in rows] == [text[:600], text[500:1100], text[1000:]]


def _random_vectors(spark, n_q, n_c, dim, seed):
    rng = np.random.default_rng(seed)
    qs = [(int(i), rng.normal(size=dim).astype(np.float32).tolist()) for i in range(n_q)]
    qs += [(n_q, [0.0] * dim), (n_q + 1, None)]
    cs = [(f"c{j:04d}", rng.normal(size=dim).astype(np.float32).tolist()) for j in range(n_c)]
    cs += [("zero", [0.0] * dim)]
    q = spark.createDataFrame(qs, "question_id long, embedding array<float>")
    c = spark.createDataFrame(cs, "chunk_id string, embedding array<float>")
    return qs, cs, q, c


def _brute(qs, cs, k):
    out = {}
    for qid, v in qs:
        if v is None or not np.any(v):
            continue
        qv = np.asarray(v, dtype=np.float64)
        scored = []
        for cid, w in cs:
            wv = np.asarray(w, dtype=np.float64)
            if not np.any(wv):
                continue
            s = np.rint(qv @ wv / (np.linalg.norm(qv) * np.linalg.norm(wv)) * 1000) / 1000
            scored.append((-s, cid))
        out[qid] = [cid for _, cid in sorted(scored)[:k]]
    return out


def test_exact_top_k_over_several_tiles_matches_brute_force(spark):
    qs, cs, q, c = _random_vectors(spark, 60, 500, 16, 3)
    hits = RT.top_k_exact(q, c, 4, questions_per_block=16, chunks_per_block=128)
    got = {}
    for r in hits.orderBy("question_id", "rank").collect():
        got.setdefault(r["question_id"], []).append(r["chunk_id"])
    assert got == _brute(qs, cs, 4)


def test_search_shuffles_no_vectors_and_finds_all_in_many_partitions(spark):
    qs, cs, q, c = _random_vectors(spark, 60, 500, 16, 3)
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        for hits in (RT.top_k_exact(q, c, 4, questions_per_block=16, chunks_per_block=128), RT.top_k_approx(q, c, 4, cells=3, probes=3)):
            got = {}
            for r in hits.orderBy("question_id", "rank").collect():
                got.setdefault(r["question_id"], []).append(r["chunk_id"])
            assert got == _brute(qs, cs, 4)
            plan = hits._jdf.queryExecution().executedPlan().toString()
            assert "CartesianProduct" in plan and "CoGroup" not in plan
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_equal_scores_go_to_the_smaller_id_over_all_blocks(spark):
    q = spark.createDataFrame([(i, [1.0, float(i % 3)]) for i in range(9)], "question_id long, embedding array<double>")
    c = spark.createDataFrame([(f"c{i:03d}", [2.0, float(i % 3) * 2]) for i in range(300)], "chunk_id string, embedding array<double>")
    got = {(r["question_id"], r["rank"]): r["chunk_id"] for r in RT.top_k_exact(q, c, 4, chunks_per_block=7).collect()}
    assert got == {(i, rank): f"c{i % 3 + 3 * (rank - 1):03d}" for i in range(9) for rank in range(1, 5)}


def test_approximate_top_k_recall(spark):
    qs, cs, q, c = _random_vectors(spark, 80, 800, 8, 11)
    exact = _brute(qs, cs, 4)
    hits = RT.top_k_approx(q, c, 4)
    got = {}
    for r in hits.collect():
        got.setdefault(r["question_id"], set()).add(r["chunk_id"])
    recall = np.mean([len(set(v) & got.get(k, set())) / 4 for k, v in exact.items()])
    assert recall >= 0.9
    assert all(len(got.get(k, ())) == 4 for k in exact)


def test_index_is_fitted_in_no_more_tasks_than_cores(spark, monkeypatch):
    from pyspark.ml.clustering import KMeans

    fit, tasks = KMeans.fit, []
    monkeypatch.setattr(KMeans, "fit", lambda self, rows: tasks.append(rows.rdd.getNumPartitions()) or fit(self, rows))
    cores = spark.sparkContext.defaultParallelism
    chunks = spark.range(400).repartition(3 * cores).selectExpr("string(id) AS chunk_id", "array(1D, id % 7) AS embedding")
    assert RT.ivf_index(chunks, cells=4)[1].count() == 400
    assert 1 <= tasks[0] <= cores


def test_approximate_search_finds_vectors_of_every_length(spark):
    q = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0, 0.0]), (3, [1.0] * 5)], "question_id long, embedding array<float>")
    c = spark.createDataFrame([("a", [2.0, 0.1]), ("b", [0.1, 3.0, 0.0]), ("c", [0.0, 3.0, 0.1])], "chunk_id string, embedding array<float>")
    found = {(r["question_id"], r["chunk_id"]) for r in RT.top_k_approx(q, c, 4, probes=9).collect()}
    assert found == {(1, "a"), (2, "b"), (2, "c")}


def test_retrieval_context_text(spark):
    hits = spark.createDataFrame([(1, 1, "a", 0.9), (1, 2, "b", 0.85)],
                                 "question_id long, rank int, chunk_id string, score double")
    chunks = spark.createDataFrame([("a", "s2.md", "alpha"), ("b", "s1.md", "beta")],
                                   "chunk_id string, source string, text string")
    qs = spark.createDataFrame([(1,), (2,)], "question_id long")
    got = {r["question_id"]: r for r in RT.retrieval_context(qs, hits, chunks).collect()}
    assert got[1]["context"] == ("[Source: s2.md | Relevance: 0.9]\nalpha\n\n---\n\n"
                                 "[Source: s1.md | Relevance: 0.85]\nbeta")
    assert got[1]["sources"] == ["s1.md", "s2.md"] and got[1]["n_chunks"] == 2
    assert (got[2]["context"], got[2]["sources"], got[2]["n_chunks"]) == ("", [], 0)


def test_index_build_keeps_an_existing_index(spark, tmp_path):
    docs = spark.createDataFrame([("a.md", "one\n\ntwo")], "source string, text string")
    path = os.path.join(str(tmp_path), "index")
    first = RT.build_index(spark, docs, path)
    assert first.count() == 1
    other = spark.createDataFrame([("b.md", "x\n\n" + "y" * 700)], "source string, text string")
    kept = RT.build_index(spark, other, path, rebuild=False)
    assert [r["id"] for r in kept.collect()] == ["a__chunk_000"]
    rebuilt = RT.build_index(spark, other, path, rebuild=True)
    assert rebuilt.count() == 3
    assert all(abs(r["norm"] - float(np.linalg.norm(r["embedding"]))) < 1e-6 for r in rebuilt.collect())


def test_approximate_top_k_with_crowded_cells_split_into_tiles(spark):
    qs, cs, q, c = _random_vectors(spark, 50, 400, 8, 19)
    exact = _brute(qs, cs, 4)
    hits = RT.top_k_approx(q, c, 4, cells=3, probes=3, questions_per_block=7, chunks_per_block=50)
    got = {}
    for r in hits.orderBy("question_id", "rank").collect():
        got.setdefault(r["question_id"], []).append(r["chunk_id"])
    assert got == exact


def test_approximate_search_recall_on_the_index(spark, medium):
    qs, kb = read_table(spark, medium, "questions"), read_table(spark, medium, "kb_vectors")
    exact = {}
    for r in RT.top_k_exact(qs, kb, 4).collect():
        exact.setdefault(r["question_id"], set()).add(r["chunk_id"])
    approx = {}
    for r in RT.top_k_approx(qs, kb, 4).collect():
        approx.setdefault(r["question_id"], set()).add(r["chunk_id"])
    recall = np.mean([len(v & approx.get(k, set())) / len(v) for k, v in exact.items()])
    assert recall >= 0.9
    assert all(len(approx.get(k, ())) == len(v) for k, v in exact.items())


@pytest.mark.parametrize("query", [
    "approx_nearest_chunks",
    "retrieval_context",
    "assemble_prompts",
    "batch_answer",
    "copilot_answers",
])
def test_queries_pair_stored_blocks_of_vectors(spark, small, query):
    plan = getattr(queries, query)(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "CoGroup" not in plan
