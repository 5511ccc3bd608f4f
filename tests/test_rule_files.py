"""Rules kept as SQL in a table or YAML file, and the loss ratio, on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from lakecheck.operators import underwriting

AS_OF = dt.datetime(2027, 1, 1)

RULES = r"""
customer:
  group:
    - {rule_name: home, sql: "SELECT COUNT(*) FROM {table} WHERE country <> '{expected_country}'", fail_threshold: 0.6}
    - {rule_name: insured, description: no policy, sql: "SELECT COUNT(*) FROM {table} c WHERE NOT EXISTS (SELECT 1 FROM {policies_table} p WHERE p.id = c.id);"}
    - {rule_name: cast, sql: "SELECT COUNT(*) FROM {table} WHERE CAST(id AS INT) > 0"}
    - {rule_name: column, sql: "SELECT COUNT(*) FROM {table} WHERE missing > 0"}
    - {rule_name: placeholder, sql: "SELECT COUNT(*) FROM {other_table}"}
    - {rule_name: digits, sql: "SELECT COUNT(*) FROM {table} WHERE regexp_like(id, '^\\d{1}$')"}
    - {rule_name: elsewhere, entities: [zz], sql: "SELECT 1"}
policies:
  local:
    - {rule_name: empty, entities: [b], sql: "SELECT SUM(1) FROM {table}"}
"""


def test_loss_ratio(spark):
    policies = spark.createDataFrame([
        ("a", "AUTO", 366.0, dt.date(2023, 12, 31), dt.date(2024, 1, 11), True, True),
        ("a", "AUTO", 365.0, dt.date(2026, 12, 30), dt.date(2027, 12, 30), True, True),
        ("a", "AUTO", 999.0, dt.date(2024, 1, 1), dt.date(2025, 1, 1), False, True),
    ], "entity string, product_type string, annual_premium_eur double, start_date date, end_date date, premium_is_valid boolean, dates_are_coherent boolean")
    claims = spark.createDataFrame([
        ("a", "AUTO", 5.0, dt.date(2024, 5, 1), None, True), ("a", "AUTO", 7.0, dt.date(2024, 5, 1), "REJECTED", True),
        ("a", None, 3.0, dt.date(2024, 5, 1), "PAID", True),
    ], "entity string, product_type string, claim_amount_eur double, incident_date date, status string, amount_is_valid boolean")
    found = {(r["product_type"], r["year"]): tuple(r)[3:] for r in underwriting.loss_ratio(policies, claims, AS_OF.date()).collect()}
    assert found.pop(("AUTO", 2023)) == pytest.approx((366 / 365, 0, 0.0, 0.0))
    assert found == {("AUTO", 2024): (10.0, 1, 5.0, 0.5), ("AUTO", 2026): (2.0, 0, 0.0, 0.0), (None, 2024): (0.0, 1, 3.0, None)}
