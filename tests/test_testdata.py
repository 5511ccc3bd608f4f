"""Deterministic draws and defect injection, checked against direct Python computations."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from lakecheck.operators import testdata as TD
from lakecheck.sources.files import first_available


def _u(seed, salt, key):
    h = hashlib.md5(f"{seed}:{salt}:{key}".encode()).hexdigest()
    return int(h[:8], 16) / 2 ** 32


def test_uniform_draw_is_the_md5_rule_and_partition_independent(spark):
    df = spark.range(200).repartition(7)
    got = {r["id"]: r["u"] for r in df.select("id", TD.uniform(42, "s", F.col("id")).alias("u")).collect()}
    assert all(abs(got[i] - _u(42, "s", i)) < 1e-12 for i in range(200))


def test_weighted_choice_follows_cumulative_bounds(spark):
    df = spark.createDataFrame([(x,) for x in [0.0, 0.69, 0.7, 0.89, 0.9, 0.999]], "u double")
    got = [r[0] for r in df.select(TD.weighted_choice(["A", "B", "C"], [0.7, 0.2, 0.1], F.col("u"))).collect()]
    assert got == ["A", "A", "B", "B", "C", "C"]


def test_exact_injection_plants_floor_n_rate_per_group(spark):
    rows = [(f"k{i}", "fr" if i % 3 else "uk", f"a{i}@x.y") for i in range(300)]
    df = spark.createDataFrame(rows, "k string, entity string, email string")
    out = TD.inject_corruption(df, "email", 0.05, "k", "remove_at", exact=True, by=["entity"])
    per = {r["entity"]: r["n"] for r in out.filter(~F.col("email").contains("@")).groupBy("entity").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    assert per == {"fr": 10, "uk": 5}
    nulls = TD.inject_nulls(df, "email", 0.1, "k")
    expected = sum(1 for k, _, _ in rows if _u(42, "null:email", k) < 0.1)
    assert nulls.filter(F.col("email").isNull()).count() == expected


def test_days_before_and_negate(spark):
    df = spark.createDataFrame([("k1", "2024-03-10", "2024-03-12", "12.50")],
                               "k string, inc string, dec string, amount string")
    out = TD.inject_corruption(df, "dec", 1.0, "k", "days_before", ("inc", 5))
    out = TD.inject_corruption(out, "amount", 1.0, "k", "negate").first()
    assert (out["dec"], out["amount"]) == ("2024-03-05", "-12.50")


def test_days_before_a_text_that_is_no_date_is_null(spark):
    # Dates made up for the test; 2021 had no 29 February.
    df = spark.createDataFrame([("k1", "2021-02-29", "2021-03-02"), ("k2", "2021-03-01", "2021-03-02")], "k string, inc string, dec string")
    out = TD.inject_corruption(df, "dec", 1.0, "k", "days_before", ("inc", 5))
    assert {r["k"]: r["dec"] for r in out.collect()} == {"k1": None, "k2": "2021-02-24"}


def test_duplicates_and_synthesis(spark):
    df = TD.synthesize_table(spark, 100, {
        "id": lambda k: F.concat(F.lit("C"), k.cast("string")),
        "born": lambda k: TD.uniform_date(dt.date(1940, 1, 1), dt.date(2005, 12, 31), TD.uniform(1, "dob", k)),
    })
    assert df.count() == 100 and df.agg(F.min("born"), F.max("born")).first()[0] >= dt.date(1940, 1, 1)
    dup = TD.inject_duplicates(df, 0.2, "id", lambda c: F.concat(F.lit("D"), F.substring(c, 2, 10)))
    extra = sum(1 for i in range(100) if _u(42, "duplicate", f"C{i}") < 0.2)
    assert dup.count() == 100 + extra and dup.filter(F.col("id").startswith("D")).count() == extra


def test_first_available_falls_back_in_order(spark, tmp_path):
    def missing():
        return spark.read.parquet(str(tmp_path / "nowhere"))

    def present():
        return spark.createDataFrame([("x", 1)], "a string, b long")

    df, used = first_available(spark, [missing, present], "a string, b long")
    assert used == 1 and df.collect()[0]["a"] == "x"
    empty, none = first_available(spark, [missing], "a string, b long")
    assert none is None and empty.count() == 0 and empty.columns == ["a", "b"]
