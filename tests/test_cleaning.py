"""Cleaning expressions and silver flags on small tables that include odd rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakecheck.functions import cleaning as C
from lakecheck.operators import silver as S


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_clean_text_strips_unicode_space_and_null_spellings(spark):
    got = _one(spark, ["\t a ", " None ", "nan", "  ", " x\n", None, "NA"], C.clean_text)
    assert got == ["a", None, None, "", "x", None, "NA"]


def test_null_tokens_are_whole_values_only(spark):
    got = _one(spark, ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", " NA", "Nan"], C.null_token)
    assert got == [None] * 9 + [" NA", "Nan"]


def test_email_validity(spark):
    got = _one(spark, ["a@b.c", "a.b@c", "@.", "a@b.c@d", None], C.email_is_valid)
    assert got == [True, False, True, False, False]


def test_dates_parse_only_real_iso_dates(spark):
    got = _one(spark, ["2024-01-02", "2024-1-2", "2021-02-29", " 2024-01-02", "01/02/2024", "2024", None],
               C.parse_date)
    assert got == [dt.date(2024, 1, 2), None, None, None, None, None, None]


def test_timestamps_parse_only_iso_date_times(spark):
    got = _one(spark, ["2026-10-01T03:31:39.356205", "2026-10-01 03:31", "yesterday", "2026-10-01"],
               C.parse_datetime)
    assert got == [dt.datetime(2026, 10, 1, 3, 31, 39, 356205), dt.datetime(2026, 10, 1, 3, 31), None, None]


def test_numbers_are_finite_or_null(spark):
    got = _one(spark, ["1.5", "NaN", "1e400", "1,250.00", "12 500,00", "abc", "-3", "1.5d", "Infinity"],
               C.parse_number)
    assert got == [1.5, None, None, None, None, None, -3.0, None, None]


def test_counts_truncate_and_default_to_zero(spark):
    df = spark.createDataFrame([(v,) for v in ["3", "3.0", "many", None, "-0.5", "7.9"]], "v string")
    got = [r[0] for r in df.select(F.expr(C.parse_count_sql("v"))).collect()]
    assert got == [3, 3, 0, 0, 0, 7]


def _claims(spark, rows):
    cols = ["claim_id", "customer_id", "entity", "product_type", "claim_type", "incident_date",
            "declaration_date", "claim_amount", "claim_amount_eur", "currency", "status", "description",
            "_ingested_at"]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))


def test_claims_flags_and_row_count(spark):
    rows = [
        ("c1", "u1", " fr ", "auto", "Glass", "2024-01-01", "2024-01-01", "10", "10", "EUR", " open ", None, "x"),
        ("c1", "u1", " fr ", "auto", "Glass", "2024-01-01", "2024-01-01", "10", "10", "EUR", " open ", None, "x"),
        ("c2", None, "uk", "None", "nan", "2024-01-05", "2024-01-01", "-5", "NaN", "GBP", "unknown", "", None),
    ]
    out = S.silver_claims(_claims(spark, rows)).orderBy("claim_id").collect()
    assert len(out) == 3
    assert out[0]["entity"] == "fr" and out[0]["status"] == "OPEN" and out[0]["product_type"] == "AUTO"
    assert out[0]["dates_are_coherent"] and out[0]["amount_is_valid"] and out[0]["status_is_valid"]
    bad = out[2]
    assert bad["product_type"] is None and bad["claim_type"] is None and bad["description"] is None
    assert not bad["amount_is_valid"] and not bad["dates_are_coherent"] and not bad["status_is_valid"]
    assert bad["claim_amount_eur"] is None and bad["_ingested_at"] is None


def test_policy_dates_must_be_strictly_ordered(spark):
    cols = ["policy_id", "customer_id", "entity", "product_type", "start_date", "end_date", "annual_premium",
            "annual_premium_eur", "currency", "status", "payment_frequency", "_ingested_at"]
    rows = [("p1", "u", "fr", "home", "2024-01-01", "2024-01-01", "1", "1", "EUR", "active", "annual", "x"),
            ("p2", "u", "fr", "home", "2024-01-01", "2023-12-31", "1", "1", "EUR", "active", "annual", "x")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    out = S.silver_policies(df).orderBy("policy_id").collect()
    assert [r["dates_are_coherent"] for r in out] == [False, False]
    assert [r["policy_duration_days"] for r in out] == [0, -1]


def test_duplicate_flag_keeps_exactly_one_row_per_person(spark):
    cols = ["customer_id", "entity", "first_name", "last_name", "date_of_birth", "email", "phone", "address",
            "city", "country", "postal_code", "customer_since", "kyc_status", "segment", "nb_active_contracts",
            "annual_premium_local", "annual_premium_eur", "currency", "_ingested_at"]
    base = ["id", "fr", "Ann", "Lee", "1980-01-01", "a@b.c", None, None, "Paris", "France", "01000",
            "2020-01-01", "verified", "individual", "1", "10", "10", "EUR", "2026-01-01T00:00:00"]
    rows = [tuple(base)] * 40  # exact copies of one person: a hot group
    rows += [tuple(["id2"] + base[1:])] * 3
    rows += [tuple(["n1", "fr", None, None, None] + base[5:])] * 5  # nulls compare equal
    rows += [tuple(["solo", "uk"] + base[2:])]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    out = S.silver_customer(df, dt.datetime(2027, 1, 1), salt_buckets=8)
    counts = {(r["entity"], r["first_name"]): (r["n"], r["kept"]) for r in out.groupBy("entity", "first_name").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~F.col("_is_duplicate")).alias("kept")).collect()}
    assert counts == {("fr", "Ann"): (43, 1), ("fr", None): (5, 1), ("uk", "Ann"): (1, 1)}
    assert out.filter(~F.col("_is_duplicate") & (F.col("first_name") == "Ann") & (F.col("entity") == "fr")) \
        .first()["customer_id"] == "id"
