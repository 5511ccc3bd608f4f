"""The stock insurance configuration: three domains and their 20 quality rules.

Two rule sets are provided.  In ``STOCK_RULES`` uniqueness halves the rows in repeated
groups, freshness counts elapsed whole days, a null country or status fails and the
referential check only looks for null keys.  ``DECLARED_RULES`` keeps names, levels and
thresholds but counts excess rows of repeated ids (null group included), compares calendar
dates for freshness, lets a null country or status pass and looks customers up for real.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import functions as F

from lakecheck.operators.rules import Rule
from lakecheck.operators.silver import CLAIM_STATUSES, MIN_BIRTH_DATE, PRODUCTS

AS_OF = dt.datetime(2027, 1, 1)

DOMAINS = ["customer", "claims", "policies"]
KEYS = {"customer": "customer_id", "claims": "claim_id", "policies": "policy_id"}

M, D = "group_mandatory", "domain_specific"

# Rule texts stored in the log's description column.
TEXT = {
    "null": "Share of rows where the key field is empty",
    "unique": "Identifiers that occur more than once",
    "fresh": "Newest load older than the allowed delay",
    "logic": "Rows that break a business condition",
    "range": "Values outside the accepted interval",
    "ref": "Rows without a valid reference",
}


def _null(c):
    return lambda ctx: F.col(c).isNull()


STOCK_RULES: list[Rule] = [
    # customer
    Rule("customer_completeness_id", "customer", M, "Completeness", TEXT["null"], "count_if",
         _null("customer_id"), warn=0.0, fail=0.001),
    Rule("customer_completeness_email", "customer", M, "Completeness", TEXT["null"], "count_if",
         _null("email"), warn=0.02, fail=0.05),
    Rule("customer_uniqueness_id", "customer", M, "Uniqueness", TEXT["unique"], "unique",
         column="customer_id", include_null=True, warn=0.0, fail=0.001),
    Rule("customer_freshness", "customer", M, "Freshness", TEXT["fresh"], "fresh",
         column="_ingested_at", max_age_days=7, warn=0.0, fail=0.5),
    Rule("customer_email_format", "customer", D, "BusinessLogic", TEXT["logic"], "count_if",
         lambda ctx: F.col("email").isNotNull() & ~F.col("email").contains("@"), warn=0.01, fail=0.05),
    Rule("customer_dob_range", "customer", D, "Range", TEXT["range"], "count_if",
         lambda ctx: (F.col("date_of_birth") < F.lit(MIN_BIRTH_DATE))
         | (F.col("date_of_birth") > F.lit(ctx.as_of.date())), warn=0.0, fail=0.01),
    Rule("customer_kyc_expired", "customer", D, "BusinessLogic", TEXT["logic"], "count_if",
         lambda ctx: F.col("kyc_status") == "EXPIRED", warn=0.10, fail=0.30),
    Rule("customer_country_coherence", "customer", D, "BusinessLogic", TEXT["logic"], "count_if",
         lambda ctx: ~F.col("country").eqNullSafe(F.coalesce(F.col("expected_country"), F.lit(""))),
         warn=0.02, fail=0.10, needs=("expected_country",)),
    # claims
    Rule("claims_completeness_id", "claims", M, "Completeness", TEXT["null"], "count_if",
         _null("claim_id"), warn=0.0, fail=0.001),
    Rule("claims_uniqueness_id", "claims", M, "Uniqueness", TEXT["unique"], "unique",
         column="claim_id", include_null=False, warn=0.0, fail=0.001),
    Rule("claims_date_coherence", "claims", D, "BusinessLogic", TEXT["logic"], "count_if",
         lambda ctx: F.col("declaration_date") < F.col("incident_date"), warn=0.0, fail=0.01),
    Rule("claims_amount_positive", "claims", D, "Range", TEXT["range"], "count_if",
         lambda ctx: F.col("claim_amount") <= 0, warn=0.0, fail=0.01),
    Rule("claims_amount_extreme", "claims", D, "Range", TEXT["range"], "count_if",
         lambda ctx: F.col("claim_amount_eur") > 500000, warn=0.001, fail=0.01),
    Rule("claims_status_valid", "claims", D, "BusinessLogic", TEXT["logic"], "count_if",
         lambda ctx: ~F.coalesce(F.col("status").isin(CLAIM_STATUSES), F.lit(False)), warn=0.0, fail=0.001),
    # policies
    Rule("policies_completeness_id", "policies", M, "Completeness", TEXT["null"], "count_if",
         _null("policy_id"), warn=0.0, fail=0.001),
    Rule("policies_uniqueness_id", "policies", M, "Uniqueness", TEXT["unique"], "unique",
         column="policy_id", include_null=False, warn=0.0, fail=0.001),
    Rule("policies_premium_positive", "policies", D, "Range", TEXT["range"], "count_if",
         lambda ctx: F.col("annual_premium") <= 0, warn=0.0, fail=0.01),
    Rule("policies_date_coherence", "policies", D, "BusinessLogic", TEXT["logic"], "count_if",
         lambda ctx: F.col("end_date") <= F.col("start_date"), warn=0.0, fail=0.001),
    Rule("policies_product_type_valid", "policies", D, "BusinessLogic", TEXT["logic"], "count_if",
         lambda ctx: ~F.coalesce(F.col("product_type").isin(PRODUCTS), F.lit(False)), warn=0.0, fail=0.001),
    Rule("policies_active_customer", "policies", D, "Referential", TEXT["ref"], "count_if",
         _null("customer_id"), warn=0.0, fail=0.01),
]


def _declared(rule: Rule) -> Rule:
    if rule.kind == "unique":
        return dataclasses.replace(rule, include_null=True, excess=True)
    if rule.name == "customer_freshness":
        return dataclasses.replace(rule, calendar_days=True)
    if rule.name == "customer_country_coherence":
        return dataclasses.replace(
            rule, predicate=lambda ctx: F.col("country") != F.coalesce(F.col("expected_country"), F.lit(""))
        )
    if rule.name == "claims_status_valid":
        return dataclasses.replace(rule, predicate=lambda ctx: ~F.col("status").isin(CLAIM_STATUSES))
    if rule.name == "policies_active_customer":
        return dataclasses.replace(rule, kind="orphan", predicate=None, column="customer_id",
                                   parent="customer", parent_column="customer_id")
    return rule


DECLARED_RULES: list[Rule] = [_declared(r) for r in STOCK_RULES]

# Rules evaluated row by row: every stock rule except uniqueness and freshness.
ROW_RULES: list[Rule] = [r for r in STOCK_RULES if r.kind == "count_if"]


# User rules written in SQL: row conditions as SQL expressions, and a query template over
# ``{table}`` with a named parameter, graded exactly like the stock rules.
SQL_RULES: list[Rule] = [
    Rule("customer_phone_missing", "customer", D, "Completeness", "Customers without a phone number",
         "sql_expr", sql="phone IS NULL", warn=0.02, fail=0.10),
    Rule("claims_declared_late", "claims", D, "BusinessLogic", "Claims declared more than 30 days after the incident",
         "sql_expr", sql="datediff(declaration_date, incident_date) > 30", warn=0.01, fail=0.05),
    Rule("policies_premium_above_cap", "policies", D, "Range", "Annual premiums above the configured cap",
         "sql_query",
         sql="SELECT entity, count_if(annual_premium > :cap) AS rows_failed FROM {table} GROUP BY entity",
         params={"cap": 7500.0}, warn=0.001, fail=0.01),
]

# Rules that apply only to the entities they list, run alongside the group rules.
ENTITY_LOCAL_RULES: list[Rule] = [
    Rule("uk_claims_currency_gbp", "claims", "entity_local", "BusinessLogic", "Claims of entity uk not in GBP",
         "count_if", lambda ctx: ~F.coalesce(F.col("currency") == "GBP", F.lit(False)),
         entities=("uk",), warn=0.0, fail=0.001),
    Rule("us_policies_currency_usd", "policies", "entity_local", "BusinessLogic", "Policies of entity us not in USD",
         "count_if", lambda ctx: ~F.coalesce(F.col("currency") == "USD", F.lit(False)),
         entities=("us",), warn=0.0, fail=0.001),
    Rule("fr_it_postal_code_digits", "customer", "entity_local", "BusinessLogic",
         "Postal codes of entities fr and it that are not five digits", "count_if",
         lambda ctx: ~F.coalesce(F.col("postal_code").rlike("^[0-9]{5}$"), F.lit(False)),
         entities=("fr", "it"), warn=0.01, fail=0.05),
]
