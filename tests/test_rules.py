"""Rule evaluation and grading on small tables built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakecheck.operators import reports as R

AS_OF = dt.datetime(2027, 1, 1)


def _entities(spark, names=("fr",)):
    return spark.createDataFrame([(n, "France") for n in names], "entity string, country string")


def _ids(spark, ids):
    return spark.createDataFrame([("fr", i) for i in ids], "entity string, id string")


def _failed(df, name):
    return {r["check_name"]: r for r in df.collect()}[name]


def test_error_rows_count_in_the_total_but_never_worsen_status(spark):
    log = spark.createDataFrame(
        [("r1", dt.datetime(2026, 1, 1), "fr", "d", "PASS"), ("r1", dt.datetime(2026, 1, 1), "fr", "d", "ERROR")],
        "run_id string, executed_at timestamp_ntz, entity string, domain string, status string")
    row = R.score_by_entity(log).first()
    assert (row["score_pct"], row["global_status"]) == (50.0, "PASS")


def test_latest_run_ignores_file_order_and_breaks_ties_by_run_id(spark):
    t = dt.datetime(2026, 5, 1)
    log = spark.createDataFrame(
        [("new", t, "fr", "c1"), ("old", t - dt.timedelta(days=9), "fr", "c1"), ("tie", t, "fr", "c1"),
         ("new", t, "fr", "c1")],
        "run_id string, executed_at timestamp_ntz, entity string, check_name string")
    assert [r["run_id"] for r in R.latest_run(log).collect()] == ["tie"]


def test_readiness_band_lower_bounds(spark):
    df = spark.createDataFrame([(x,) for x in [90.0, 89.9, 75.0, 60.0, 59.9]], "s double")
    got = [r[0] for r in df.select(R.readiness_band(F.col("s"))).collect()]
    assert got == ["AI-Ready", "Mostly Ready", "Mostly Ready", "Needs Work", "Not Ready"]
