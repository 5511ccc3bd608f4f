"""Laws that hold between queries on the medium data, whatever the values."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakecheck.operators import reports as R
from lakecheck.operators.retrieval import chunk_table
from lakecheck.plans import queries as Q
from lakecheck.sources.tables import read_table


def test_silver_keeps_every_row(spark, medium):
    for domain in Q.BRONZE:
        assert Q.silver(spark, medium, domain).count() == Q.bronze(spark, medium, domain).count()


def test_status_counts_sum_to_the_checks(spark, medium):
    run = R.latest_run(read_table(spark, medium, "check_log"))
    piv = R.status_pivot(run)
    bad = piv.join(run.groupBy("entity", "domain").count(), ["entity", "domain"]).filter(
        F.col("PASS") + F.col("WARN") + F.col("FAIL") + F.col("ERROR") != F.col("count"))
    assert bad.count() == 0
    totals = {r["entity"]: r for r in R.run_totals(run).collect()}
    overall = totals.pop(None)
    for col in ["total_checks", "nb_pass", "nb_warn", "nb_fail", "nb_error"]:
        assert overall[col] == sum(r[col] for r in totals.values())


def test_summary_totals_are_sums_of_entities(spark, medium):
    s = Q.silver_summary(spark, medium)
    tot = {(r["domain"], r["flag"]): (r["rows_total"], r["rows_bad"]) for r in s.filter(F.col("entity").isNull()).collect()}
    per = s.filter(F.col("entity").isNotNull()).groupBy("domain", "flag").agg(F.sum("rows_total"), F.sum("rows_bad"))
    assert {(r[0], r[1]): (r[2], r[3]) for r in per.collect()} == tot
    assert s.filter(F.col("rows_bad") > F.col("rows_total")).count() == 0


def test_duplicate_groups_explain_the_duplicate_flags(spark, medium):
    groups = Q.duplicate_customer_groups(spark, medium).agg(F.sum(F.col("n_rows") - 1)).first()[0]
    flags = Q.silver(spark, medium, "customer").filter(F.col("_is_duplicate")).count()
    assert groups == flags


def test_no_chunk_exceeds_the_size_limit(spark, medium):
    chunks = chunk_table(read_table(spark, medium, "kb_files"))
    assert chunks.filter(F.length("text") > 600).count() == 0
    assert chunks.filter(F.col("chunk_index") >= F.col("total_chunks")).count() == 0


def test_category_shares_sum_to_one(spark, medium):
    sums = Q.category_frequencies(spark, medium).groupBy("entity", "column_name").agg(F.sum("share").alias("s"))
    assert sums.filter(F.abs(F.col("s") - 1.0) > 1e-9).count() == 0
