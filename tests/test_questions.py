"""Routing, SQL extraction and screening, and question filters on small tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakecheck.operators import questions as QS

TERMS = {"sql": ["claim", "claims", "how many", "top "], "rag": ["what is", "explain"], "hybrid": ["and explain"]}


def _q(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "question_id long, text string")


def test_keyword_routes(spark):
    texts = ["claims", "hello", "How many claims and explain why", "what is a steward", None, "TOP 5", "top5"]
    got = [(r["strategy"], r["confidence"]) for r in QS.route(_q(spark, texts), TERMS).orderBy("question_id").collect()]
    assert got == [("sql", 0.8), ("rag", 0.3), ("hybrid", 0.9), ("rag", 0.65), ("rag", 0.3), ("sql", 0.65),
                   ("rag", 0.3)]


def test_model_route_only_for_low_confidence(spark):
    qs = _q(spark, ["hello", "claims"])
    routes = QS.route(qs, TERMS)
    # a made-up model for the test: it always names the hybrid route
    out = QS.route_with_model(routes, qs, chat=lambda system, user: "I would say HYBRID here")
    got = {r["question_id"]: (r["strategy"], r["confidence"], r["method"]) for r in out.collect()}
    assert got == {0: ("hybrid", 0.85, "llm"), 1: ("sql", 0.8, "keywords")}


def test_extract_sql_cases(spark):
    # made-up model replies for the test
    replies = ["```sql\nSELECT 1\n```", "Sure!\n```\nwith x as (select 1) select * from x\n```", "forthwith 2",
               "no query here", None, "The selection is SELECT a FROM t"]
    df = spark.createDataFrame(list(enumerate(replies)), "reply_id long, reply string")
    got = [(r["sql"], r["used_fallback"]) for r in QS.extract_sql(df).orderBy("reply_id").collect()]
    assert got[0] == ("SELECT 1", False)
    assert got[1] == ("with x as (select 1) select * from x", False)
    assert got[2] == ("with 2", False)
    assert got[3] == (QS.FALLBACK_SQL, True) and got[4] == (QS.FALLBACK_SQL, True)
    assert got[5] == ("SELECT a FROM t", False)


def test_screen_sql_examples(spark):
    stmts = ["select 1", "select 1; drop table t", "select 'update me'", "  WITH a AS (select 1) select * from a ",
             "", "delete\nfrom t", "show tables"]
    df = spark.createDataFrame([(s,) for s in stmts], "sql string")
    got = [r[0] for r in df.select(QS.is_safe_sql(F.col("sql"))).collect()]
    assert got == [True, False, False, True, False, False, False]


def test_question_filters_and_preview(spark):
    t = dt.datetime(2026, 1, 1)
    run = spark.createDataFrame(
        [("r", t, "fr", "claims", "c_a", "FAIL"), ("r", t, "fr", "policies", "p_a", "WARN"),
         ("r", t, "uk", "claims", "c_a", "FAIL"), ("r", t, "it", "customer", "u_a", "PASS")],
        "run_id string, executed_at timestamp_ntz, entity string, domain string, check_name string, status string")
    qs = _q(spark, ["failed claims for fr", "underwriting warnings in fr", "the total rate", "france", None])
    got = {r["question_id"]: r for r in QS.log_filter(qs, run).collect()}
    assert (got[0]["entity_filter"], got[0]["status_filter"], got[0]["domain_filter"]) == ("fr", "FAIL", "claims")
    assert (got[0]["n_matches"], got[0]["preview"]) == (1, ["fr/c_a"])
    assert (got[1]["domain_filter"], got[1]["status_filter"], got[1]["n_matches"]) == ("policies", "WARN", 1)
    assert got[2]["is_aggregate"] and got[2]["entity_filter"] is None and got[2]["n_matches"] == 4
    assert got[3]["entity_filter"] is None and got[3]["n_matches"] == 4
    assert got[4]["n_matches"] == 4 and got[4]["preview"] == ["fr/c_a", "fr/p_a", "it/u_a", "uk/c_a"]


def test_answers_record_errors_per_row(spark):
    prompts = spark.createDataFrame([(1, "ok"), (2, "boom")], "question_id long, prompt string")

    def chat(system, user):
        # a made-up model for the test: it fails on one prompt
        if user == "boom":
            raise RuntimeError("model unavailable")
        return "answer to " + user

    got = {r["question_id"]: (r["answer"], r["status"]) for r in QS.batch_answer(prompts, chat).collect()}
    assert got == {1: ("answer to ok", "success"), 2: (None, "error")}
    offline = QS.batch_answer(prompts).first()
    assert offline["answer"].startswith(QS.OFFLINE_NOTICE) and offline["status"] == "success"
