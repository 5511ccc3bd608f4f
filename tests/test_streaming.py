"""Streaming jobs: a stop and a restart from the checkpoint neither lose nor repeat rows."""

from __future__ import annotations

import datetime as dt
import os


from lakecheck.operators.questions import route
from lakecheck.streaming import jobs as stream

TERMS = {"sql": ["claims", "how many"], "rag": ["what is"], "hybrid": ["and explain"]}


def _drop(spark, rows, schema, folder, name):
    """Land rows as one new Parquet file directly in ``folder``, as an upstream drop would."""
    staged = os.path.join(os.path.dirname(folder), f"staged-{os.path.basename(folder)}-{name}")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(staged)
    os.makedirs(folder, exist_ok=True)
    for f in os.listdir(staged):
        if f.endswith(".parquet"):
            os.rename(os.path.join(staged, f), os.path.join(folder, f"{name}-{f}"))


def test_routes_stream_routes_each_question_once_across_a_restart(spark, tmp_path):
    root = str(tmp_path)
    landing = os.path.join(root, "landing")
    schema = "question_id long, text string"
    first = [(1, "how many claims"), (2, "what is a steward"), (3, None)]
    second = [(4, "claims and explain"), (5, "hello"), (5, "hello")]
    _drop(spark, first, schema, landing, "a")
    stream.routes_stream(spark, landing, spark.createDataFrame([], schema).schema, TERMS,
                         os.path.join(root, "out"), os.path.join(root, "ckpt"), 1)
    _drop(spark, second, schema, landing, "b")
    stream.routes_stream(spark, landing, spark.createDataFrame([], schema).schema, TERMS,
                         os.path.join(root, "out"), os.path.join(root, "ckpt"), 1)
    got = sorted(tuple(r) for r in spark.read.parquet(os.path.join(root, "out")).collect())
    want = sorted(tuple(r) for r in route(spark.createDataFrame(first + second, schema), TERMS).collect())
    assert got == want


def test_check_scores_stream_ignores_resent_rows(spark, tmp_path):
    root = str(tmp_path)
    landing = os.path.join(root, "landing")
    schema = "run_id string, executed_at timestamp_ntz, entity string, check_name string, status string"
    t = dt.datetime(2026, 1, 1)
    run1 = [("r1", t, "fr", "a", "PASS"), ("r1", t, "fr", "b", "FAIL")]
    run0 = [("r0", t - dt.timedelta(days=30), "fr", "a", "WARN")]  # a backfilled older run
    st = spark.createDataFrame([], schema).schema
    _drop(spark, run1, schema, landing, "a")
    stream.check_scores_stream(spark, landing, st, os.path.join(root, "out"), os.path.join(root, "ckpt"))
    _drop(spark, run1 + run0, schema, landing, "b")  # run r1 sent again with the backfill
    stream.check_scores_stream(spark, landing, st, os.path.join(root, "out"), os.path.join(root, "ckpt"))
    got = {r["run_id"]: (r["total_checks"], r["nb_pass"], r["nb_fail"], r["score_pct"])
           for r in stream.read_check_scores(spark, os.path.join(root, "out")).collect()}
    assert got == {"r1": (2, 1, 1, 50.0), "r0": (1, 0, 0, 0.0)}


def test_load_counts_stream_keeps_late_rows(spark, tmp_path):
    root = str(tmp_path)
    schema = "entity string, _ingested_at string"
    st = spark.createDataFrame([], schema).schema
    landing = os.path.join(root, "claims")
    _drop(spark, [("fr", "2026-12-30T00:00:00"), ("fr", "bad")], schema, landing, "a")
    stream.load_counts_stream(spark, {"claims": (landing, st)}, os.path.join(root, "out"), os.path.join(root, "ckpt"))
    _drop(spark, [("fr", "2026-01-01T00:00:00")], schema, landing, "b")  # an old load arriving late
    stream.load_counts_stream(spark, {"claims": (landing, st)}, os.path.join(root, "out"), os.path.join(root, "ckpt"))
    row = spark.read.parquet(os.path.join(root, "out")).first()
    assert (row["rows"], row["newest_load"]) == (3, dt.datetime(2026, 12, 30))
