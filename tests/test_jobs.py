"""Whole jobs: reruns replace, and one failed publication does not stop the others."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakecheck.plans import jobs
from lakecheck.plans import queries as Q
from lakecheck.plans.insurance import AS_OF
from lakecheck.sources.tables import read_table


def test_quality_job_rerun_replaces_its_run(spark, small, tmp_path):
    silver = {d: Q.silver(spark, small, d) for d in Q.BRONZE}
    ents = read_table(spark, small, "entities")
    store = str(tmp_path / "log")
    first = jobs.quality_job(spark, silver, ents, store, AS_OF, "run00001", report_path=str(tmp_path / "rep"))
    n = first.count()
    jobs.quality_job(spark, silver, ents, store, AS_OF, "run00002")
    again = jobs.quality_job(spark, silver, ents, store, AS_OF, "run00001")
    assert again.count() == n == 20 * ents.count()
    stored = spark.read.parquet(store)
    assert stored.count() == 2 * n
    counts = spark.read.option("header", "true").csv(str(tmp_path / "rep_counts"))
    assert counts.count() == 3 * ents.count()


def test_gold_publication_survives_a_broken_input(spark, small, tmp_path):
    silver = {d: Q.silver(spark, small, d) for d in Q.BRONZE}
    silver["claims"] = silver["claims"].drop("status")
    published, errors = jobs.publish_gold(spark, silver, read_table(spark, small, "check_log"), str(tmp_path / "gold"))
    assert "claims_kpis" in errors and "gold_dashboard" in errors
    assert {"customer_kpis", "policies_kpis", "score_by_entity", "quality_summary"} <= set(published)
    assert published["customer_kpis"].filter(F.col("total_customers") > 0).count() > 0
