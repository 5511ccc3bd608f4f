"""Skew-aware joins and sweeps agree with their plain, all-pairs versions on small tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from lakecheck.operators.integrity import id_repeats, orphans, policy_terms, uncovered_claims
from lakecheck.operators.matching import customer_view
from lakecheck.sources.tables import publish_table


def test_orphans_of_a_hot_key(spark):
    child = [("fr", "hot", f"p{i}") for i in range(300)] + [("fr", "gone", f"q{i}") for i in range(250)]
    child += [("fr", "c1", "r1"), ("fr", None, "r2"), ("uk", "c1", "r3"), ("fr", "c1", "r1")]
    parent = [("fr", "hot"), ("fr", "c1"), ("fr", None)]
    c = spark.createDataFrame(child, "entity string, customer_id string, policy_id string")
    p = spark.createDataFrame(parent, "entity string, customer_id string")
    got = orphans(c, p, ["entity", "customer_id"])

    def key(r):
        return tuple("" if x is None else x for x in r)

    want = sorted(((e, k, i) for e, k, i in child if k is None or (e, k) not in set(parent)), key=key)
    assert sorted((tuple(r) for r in got.select("entity", "customer_id", "policy_id").collect()), key=key) == want


def test_uncovered_claims_equals_all_pairs_check(spark):
    rng = random.Random(5)
    start = dt.date(2020, 1, 1)
    pols, claims = [], []
    for i in range(400):
        cust = "fleet" if i < 300 else f"c{i % 7}"
        s = start + dt.timedelta(days=rng.randrange(0, 1500))
        e = s + dt.timedelta(days=rng.choice([-1, 0, 30, 365, 700]))
        pols.append(("fr", cust, rng.choice(["AUTO", "HOME"]), s, e))
    pols.append(("fr", "c1", "AUTO", None, start))
    for j in range(600):
        cust = "fleet" if j < 400 else rng.choice([f"c{k}" for k in range(9)] + [None])
        d = start + dt.timedelta(days=rng.randrange(-30, 1700))
        claims.append((f"k{j}", cust, "fr", rng.choice(["AUTO", "HOME", None]), d))
    claims.append(("dup", "fleet", "fr", "AUTO", start + dt.timedelta(days=10)))
    claims.append(("dup", "fleet", "fr", "AUTO", start + dt.timedelta(days=10)))
    p = spark.createDataFrame(pols, "entity string, customer_id string, product_type string, "
                                    "start_date date, end_date date")
    k = spark.createDataFrame(claims, "claim_id string, customer_id string, entity string, product_type string, "
                                      "incident_date date")

    def covered(c):
        return any(pe == c[2] and pc == c[1] and pp == c[3] and s is not None and e is not None and s <= c[4] <= e
                   for pe, pc, pp, s, e in pols)

    def key(r):
        return tuple("" if x is None else str(x) for x in r)

    want = sorted((c for c in claims if c[1] is None or c[3] is None or not covered(c)), key=key)
    got = sorted((tuple(r) for r in uncovered_claims(k, p).collect()), key=key)
    assert got == want


def test_id_repeats_example(spark):
    t = spark.createDataFrame([("fr", i) for i in ["a", "a", "a", None, "NULL", "b"]], "entity string, id string")
    r = id_repeats(t, "id", "customer").first()
    assert (r["rows_total"], r["null_ids"], r["distinct_ids"], r["repeated_ids"], r["excess_rows"]) == (6, 2, 2, 1, 3)


def test_policy_terms_clamp_leap_days(spark):
    rows = [("fr", "AUTO", dt.date(2024, 2, 29), dt.date(2025, 2, 28)),
            ("fr", "AUTO", dt.date(2023, 3, 1), dt.date(2026, 3, 1)),
            ("fr", "AUTO", dt.date(2023, 3, 1), dt.date(2027, 3, 1)),
            ("fr", "AUTO", None, dt.date(2027, 3, 1))]
    df = spark.createDataFrame(rows, "entity string, product_type string, start_date date, end_date date")
    got = {r["term_years"]: r["policies"] for r in policy_terms(df).collect()}
    assert got == {1: 1, 3: 1, None: 2}


def test_coverage_gaps_between_overlapping_and_separate_policies(spark):
    d = dt.date
    rows = [("fr", "c", "AUTO", d(2020, 1, 1), d(2020, 6, 30)), ("fr", "c", "AUTO", d(2020, 3, 1), d(2020, 12, 31)),
            ("fr", "c", "AUTO", d(2021, 1, 1), d(2021, 3, 31)),  # starts the day after: no gap
            ("fr", "c", "AUTO", d(2021, 5, 1), d(2021, 5, 31)), ("fr", "c", "AUTO", d(2021, 2, 1), d(2021, 1, 1)),
            ("fr", "c", "HOME", d(2020, 1, 1), d(2020, 1, 31)), ("fr", None, "AUTO", d(2019, 1, 1), d(2019, 2, 1))]
    df = spark.createDataFrame(rows, "entity string, customer_id string, product_type string, start_date date, "
                                     "end_date date")
    from lakecheck.operators.integrity import coverage_gaps
    got = [tuple(r) for r in coverage_gaps(df).collect()]
    assert got == [("fr", "c", "AUTO", d(2021, 4, 1), d(2021, 4, 30), 30)]


def test_people_are_chained_over_ids_names_and_links(spark):
    born = dt.date(1980, 1, 1)
    customers = spark.createDataFrame([
        ("b", "fr", "Ann", "Lee", born), ("a", "uk", "ANN", "lee ", born), ("b", "it", "Anna", "Lee", born), ("b", "fr", "Ann", "Lee", born),
        (None, "ch", "anna", "lee", born), ("c", "us", None, "Lee", born), ("d", None, " ", "Lee", born), ("e", "fr", "", "Lee", born),
        (None, "fr", "No", "Id", born), ("f", "fr", "Al", "Ox", None),
    ], "customer_id string, entity string, first_name string, last_name string, date_of_birth date")
    links = spark.createDataFrame([("c", "a"), ("a", "c"), ("d", "gone"), ("gone", "e"), ("f", "f"), (None, "e")],
                                  "customer_id string, other_customer_id string")
    policies = spark.createDataFrame([("a", "ACTIVE", 10.0), ("c", "ACTIVE", 5.5), ("c", "EXPIRED", 9.0), ("d", "ACTIVE", None), (None, "ACTIVE", 1.0)],
                                     "customer_id string, status string, annual_premium_eur double")
    claims = spark.createDataFrame([("b", 3.0), ("gone", 8.0)], "customer_id string, claim_amount_eur double")
    found = customer_view(customers, links, policies, claims).collect()
    assert sorted(map(tuple, found)) == [
        ("a", ["ch", "fr", "it", "uk", "us"], 3, 3, 15.5, 1, 3.0), ("d", [], 1, 1, 0.0, 0, 0.0),
        ("e", ["fr"], 1, 0, 0.0, 0, 0.0), ("f", ["fr"], 1, 0, 0.0, 0, 0.0),
    ]


def test_a_published_table_is_found_by_a_new_session_and_replaced_at_once(spark):
    publish_table(spark, "test_publish", spark.range(3))
    publish_table(spark, "test_publish", spark.range(5))
    assert spark.newSession().table("test_publish").count() == 5
    with pytest.raises(Exception):
        publish_table(spark, "test_publish", spark.range(5).selectExpr("raise_error('stopped') as id"))
    assert spark.newSession().table("test_publish").count() == 5
    spark.sql("DROP VIEW test_publish")


def test_customers_who_are_alone_need_no_graph(spark, monkeypatch):
    from lakecheck.operators import matching

    edges = []
    find = matching.connected_components
    monkeypatch.setattr(matching, "connected_components", lambda table, **more: edges.extend(table.collect()) or find(table, **more))
    # People made up for the test; only the first two rows are one person.
    people = [("a", "Ann", "Lee"), ("b", "ANN", "lee"), ("c", "Bo", "Ray"), ("d", None, "Ray"), (None, "Bo", "Ray"), (None, "Cy", "Fox")]
    customers = spark.createDataFrame([(*row, "2000-01-01", "fr") for row in people],
                                      "customer_id string, first_name string, last_name string, date_of_birth string, entity string")
    links = spark.createDataFrame([], "customer_id string, other_customer_id string")
    policies = spark.createDataFrame([], "customer_id string, status string, annual_premium_eur double")
    claims = spark.createDataFrame([], "customer_id string, claim_amount_eur double")
    found = customer_view(customers, links, policies, claims).collect()
    assert {(row["person_id"], row["n_ids"]) for row in found} == {("a", 2), ("c", 1), ("d", 1)}
    assert [tuple(edge) for edge in edges] == [("b", "a")]
