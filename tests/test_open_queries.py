"""Queries without a fixed output, checked by brute force, exactness bounds and properties."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from lakecheck.operators import questions as QS
from lakecheck.operators import reports as R
from lakecheck.operators import retrieval as RT
from lakecheck.operators.matching import link_customers
from lakecheck.plans import queries as Q
from lakecheck.session import scratch_path
from lakecheck.sources.tables import read_table


def test_approx_distinct_within_five_percent(spark, medium):
    raw = read_table(spark, medium, "policies_bronze")
    approx = {r["column_name"]: (r["rows"], r["approx_distinct"]) for r in Q.approx_distinct_values(spark, medium).collect()}
    n = raw.count()
    for c in raw.columns:
        exact = raw.select(c).filter(F.col(c).isNotNull()).distinct().count()
        rows, est = approx[c]
        assert rows == n and abs(est - exact) <= 0.05 * max(exact, 1), c


def test_approx_quantiles_rank_within_one_percent(spark, medium):
    values = {}
    for r in Q.silver(spark, medium, "policies").filter(F.col("annual_premium_eur").isNotNull()).select(
            "entity", "product_type", "annual_premium_eur").collect():
        values.setdefault((r[0], r[1]), []).append(r[2])
    for r in Q.approx_premium_quantiles(spark, medium).collect():
        vs = np.sort(values[(r["entity"], r["product_type"])])
        assert r["n"] == len(vs) and r["p50"] <= r["p90"] <= r["p99"]
        for p, q in [(0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])]:
            lo, hi = np.searchsorted(vs, q, "left"), np.searchsorted(vs, q, "right")
            target = p * len(vs)
            assert lo - 0.01 * len(vs) - 1 <= target <= hi + 0.01 * len(vs) + 1


def test_shared_encoder_puts_equal_texts_on_equal_vectors(spark):
    df = spark.createDataFrame([("a", "Data quality, data mesh!"), ("b", "data QUALITY data mesh"), ("c", None)],
                               "id string, text string")
    got = {r["id"]: r["embedding"] for r in RT.embed(df, "text").collect()}
    assert got["a"] == got["b"] and len(got["a"]) == 64 and sum(got["a"]) == 4.0 and sum(got["c"]) == 0.0

    def encoder(texts):
        return np.array([[len(t), 1.0] for t in texts])

    custom = {r["id"]: r["embedding"] for r in RT.embed(df, "text", encoder=encoder).collect()}
    assert custom == {"a": [24.0, 1.0], "b": [22.0, 1.0], "c": [0.0, 1.0]}


def test_customer_links_match_a_direct_grouping(spark, medium):
    silver = Q.silver(spark, medium, "customer")
    want = {}
    for r in silver.select("first_name", "last_name", "date_of_birth", "entity", "customer_id").collect():
        if r[0] is None or r[1] is None or r[2] is None:
            continue
        k = (r[0].strip().lower(), r[1].strip().lower(), r[2])
        g = want.setdefault(k, [0, set(), set()])
        g[0] += 1
        g[1].add(r[3])
        if r[4] is not None:
            g[2].add(r[4])
    got = {(r["first_name"], r["last_name"], r["date_of_birth"]): (r["n_records"], set(r["entities"]), r["n_ids"])
           for r in link_customers(silver).collect()}
    assert got == {k: (v[0], v[1], len(v[2])) for k, v in want.items()}


def test_stats_block_names_every_entity_in_order(spark):
    t = dt.datetime(2026, 3, 1)
    run = spark.createDataFrame(
        [("r9", t, "uk", "claims", "a", "PASS"), ("r9", t, "fr", "claims", "a", "FAIL"),
         ("r9", t, "fr", "claims", "b", "ERROR")],
        "run_id string, executed_at timestamp_ntz, entity string, domain string, check_name string, status string")
    text = QS.stats_block(run).first()["stats"]
    lines = text.split("\n")
    assert lines[0] == "Statistics of run r9:"
    assert lines[1].startswith("all entities: 3 checks, 1 PASS (33.3%)")
    assert lines[2].startswith("fr: 2 checks") and "1 ERROR" in lines[2] and lines[3].startswith("uk: 1 checks")


def test_screened_statements_run_read_only(spark):
    log = spark.createDataFrame([("fr", "FAIL"), ("uk", "PASS")], "entity string, status string")
    stmts = spark.createDataFrame(
        [(1, "SELECT entity FROM check_log WHERE status = 'FAIL' -- failing"), (2, "SELECT TOP 5 * FROM check_log"),
         (3, "SELECT entity FROM check_log WHERE status = 'FAIL' -- failing")], "reply_id long, sql string")
    got = {r["reply_id"]: (r["status"], r["n_rows"]) for r in QS.run_statements(spark, stmts, {"check_log": log}, scratch_path(spark, "results")).collect()}
    assert got[1] == ("success", 1) and got[3] == ("success", 1) and got[2][0] == "error"


def test_nl_to_sql_uses_the_model_reply_or_the_fallback(spark):
    qs = spark.createDataFrame([(1, "failing checks"), (2, "hello")], "question_id long, text string")

    def chat(system, user):
        # a made-up model for the test
        return "```sql\nSELECT * FROM check_log WHERE status = 'FAIL'\n```" if "fail" in user else "I cannot help"

    got = {r["question_id"]: (r["sql"], r["used_fallback"], r["is_safe"]) for r in QS.nl_to_sql(qs, chat).collect()}
    assert got[1] == ("SELECT * FROM check_log WHERE status = 'FAIL'", False, True)
    assert got[2] == (QS.FALLBACK_SQL, True, True)


def test_statements_keep_whole_results_and_stay_within_their_views(spark):
    arrow = spark.conf.get("spark.sql.execution.arrow.pyspark.enabled")
    spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", "false")
    try:
        texts = ["select id from numbers", "select reflect('java.lang.System', 'nanoTime')", "select * from parquet.`/any/path`",
                 "select missing from numbers"]
        statements = spark.createDataFrame([(t,) for t in texts], "sql string")
        found = {r["sql"]: r for r in QS.run_statements(
            spark, statements, {"numbers": spark.range(50)}, scratch_path(spark, "results")).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", arrow)
    assert found[texts[0]]["n_rows"] == spark.read.parquet(found[texts[0]]["result"]).count() == 50
    assert [found[t]["status"] for t in texts] == ["success", "error", "error", "error"]


def test_a_run_that_starts_with_an_error_row_is_dated_by_it(spark):
    rows = [("r1", "2025-01-01 10:00:00", "b", "PASS"), ("r2", "2025-01-01 09:00:00", "a", "ERROR"),
            ("r2", "2025-01-01 11:00:00", "b", "FAIL"), ("r3", "2025-01-02 00:00:00", "b", "FAIL")]
    log = spark.createDataFrame(rows, "run_id string, at string, check_name string, status string").selectExpr(
        "run_id", "cast(at as timestamp_ntz) as executed_at", "'fr' as entity", "'claims' as domain", "check_name", "status")
    found = [(r["run_id"], r["prev_run_id"]) for r in R.check_regressions(log).collect()]
    assert found == [("r3", "r1")]  # r2 began before r1


def test_statements_are_confined_to_their_views_however_they_are_written(spark):
    spark.range(3).createOrReplaceTempView("someone_elses")
    refused = [
        "select `reflect`('java.lang.System', 'nanoTime')", "select reflect /* now */ ('java.lang.System', 'nanoTime')",
        "select id from numbers where id in (select id from someone_elses)", "with n as (select * from someone_elses) select count(*) from n",
        "select (select java_method('java.lang.System', 'nanoTime')) from numbers", "select try_reflect('java.lang.System', 'nanoTime')",
    ]
    allowed = [
        "with n as (select id, id % 3 as k from numbers) select k, count(*), percentile(id, 0.5) from n group by k order by 2",
        "select a.id, upper('reflect(') from numbers a join numbers b on a.id = b.id where exists (select 1 from numbers c where c.id = a.id)",
        "select id, rank() over (order by id desc) from numbers where id > (select avg(id) from numbers)",
        "select * from values (1), (2) as t(x) union all select explode(array(1, 2))",
    ]
    statements = spark.createDataFrame([(text,) for text in refused + allowed], "sql string")
    found = QS.run_statements(spark, statements, {"numbers": spark.range(50)}, scratch_path(spark, "results")).collect()
    assert {row["sql"] for row in found if row["status"] == "success"} == set(allowed), [row["error"] for row in found if "error" in row]
