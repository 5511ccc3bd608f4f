"""Reference SQL for the ready-made queries, written for DuckDB over the raw tables.

Each constant is one self-contained SELECT over views named after the tables
(``customer_bronze``, ``check_log``, ...).  They state what the Spark queries return in plain
SQL and serve as independent checks of them; the Spark code never runs them.
"""

from __future__ import annotations

_TOKENS = "'', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'"
# Unicode white space: ASCII spaces and controls, next line, and the separator classes.
_WS = r"[\s\x{0b}\x{85}\p{Z}]"
_NUM = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
_ISO_TS = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"


def _tok(c: str) -> str:
    return f"(CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END)"


def _clean(c: str) -> str:
    s = f"regexp_replace({_tok(c)}, '^{_WS}+|{_WS}+$', '', 'g')"
    return f"(CASE WHEN {s} IN ('None', 'nan') THEN NULL ELSE {s} END)"


def _date(c: str) -> str:
    t = _tok(c)
    return f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({t} AS DATE) END)"


def _ts(c: str) -> str:
    t = _tok(c)
    return f"(CASE WHEN regexp_full_match({t}, '{_ISO_TS}') THEN TRY_CAST({t} AS TIMESTAMP) END)"


def _num(c: str) -> str:
    t = _tok(c)
    d = f"TRY_CAST({t} AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({t}, '{_NUM}') AND isfinite({d}) THEN {d} END)"


def _r2(x: str) -> str:
    return f"(round_even(({x}) * 100, 0) / 100)"


AS_OF = "TIMESTAMP '2027-01-01 00:00:00'"
RUN_ID = "substr(md5('2027-01-01 00:00:00'), 1, 8)"

SILVER_CUSTOMER = f"""
WITH typed AS (
  SELECT
    {_tok('customer_id')} AS customer_id,
    {_tok('entity')} AS entity,
    {_clean('first_name')} AS first_name,
    {_clean('last_name')} AS last_name,
    {_date('date_of_birth')} AS date_of_birth,
    lower({_clean('email')}) AS email,
    {_tok('phone')} AS phone,
    {_tok('address')} AS address,
    {_clean('city')} AS city,
    {_clean('country')} AS country,
    {_tok('postal_code')} AS postal_code,
    {_date('customer_since')} AS customer_since,
    upper({_clean('kyc_status')}) AS kyc_status,
    upper({_clean('segment')}) AS segment,
    coalesce(CASE WHEN abs({_num('nb_active_contracts')}) < 2147483648
                  THEN CAST(trunc({_num('nb_active_contracts')}) AS INTEGER) END, 0) AS nb_active_contracts,
    {_num('annual_premium_local')} AS annual_premium_local,
    {_r2(_num('annual_premium_eur'))} AS annual_premium_eur,
    {_tok('currency')} AS currency,
    {_ts('_ingested_at')} AS _ingested_at
  FROM customer_bronze
), flagged AS (
  SELECT *,
    coalesce(contains(email, '@') AND contains(regexp_extract(email, '@([^@]*)$', 1), '.'), false) AS email_is_valid,
    coalesce(date_of_birth BETWEEN DATE '1900-01-01' AND DATE '2027-01-01', false) AS dob_is_valid
  FROM typed
)
SELECT customer_id, entity, first_name, last_name, date_of_birth, email, phone, address, city, country,
  postal_code, customer_since, kyc_status, segment, nb_active_contracts, annual_premium_local,
  annual_premium_eur, currency, _ingested_at, email_is_valid, dob_is_valid,
  row_number() OVER (
    PARTITION BY first_name, last_name, date_of_birth, entity
    ORDER BY _ingested_at NULLS LAST, customer_id NULLS LAST, entity NULLS LAST, first_name NULLS LAST,
      last_name NULLS LAST, date_of_birth NULLS LAST, email NULLS LAST, phone NULLS LAST,
      address NULLS LAST, city NULLS LAST, country NULLS LAST, postal_code NULLS LAST,
      customer_since NULLS LAST, kyc_status NULLS LAST, segment NULLS LAST, nb_active_contracts NULLS LAST,
      annual_premium_local NULLS LAST, annual_premium_eur NULLS LAST, currency NULLS LAST,
      email_is_valid NULLS LAST, dob_is_valid NULLS LAST
  ) > 1 AS _is_duplicate,
  entity AS _silver_entity, 'customer' AS _silver_domain, {AS_OF} AS _silver_processed_at
FROM flagged
"""

SILVER_CLAIMS = f"""
WITH typed AS (
  SELECT
    {_tok('claim_id')} AS claim_id,
    {_tok('customer_id')} AS customer_id,
    {_clean('entity')} AS entity,
    upper({_clean('product_type')}) AS product_type,
    {_clean('claim_type')} AS claim_type,
    {_date('incident_date')} AS incident_date,
    {_date('declaration_date')} AS declaration_date,
    {_num('claim_amount')} AS claim_amount,
    {_r2(_num('claim_amount_eur'))} AS claim_amount_eur,
    {_tok('currency')} AS currency,
    upper({_clean('status')}) AS status,
    {_tok('description')} AS description,
    {_ts('_ingested_at')} AS _ingested_at
  FROM claims_bronze
)
SELECT *,
  coalesce(claim_amount > 0, false) AS amount_is_valid,
  coalesce(declaration_date >= incident_date, false) AS dates_are_coherent,
  coalesce(status IN ('OPEN', 'IN_REVIEW', 'CLOSED', 'REJECTED', 'PAID'), false) AS status_is_valid,
  entity AS _silver_entity, 'claims' AS _silver_domain, {AS_OF} AS _silver_processed_at
FROM typed
"""

SILVER_POLICIES = f"""
WITH typed AS (
  SELECT
    {_tok('policy_id')} AS policy_id,
    {_tok('customer_id')} AS customer_id,
    {_clean('entity')} AS entity,
    upper({_clean('product_type')}) AS product_type,
    {_date('start_date')} AS start_date,
    {_date('end_date')} AS end_date,
    {_num('annual_premium')} AS annual_premium,
    {_r2(_num('annual_premium_eur'))} AS annual_premium_eur,
    {_tok('currency')} AS currency,
    upper({_clean('status')}) AS status,
    upper({_clean('payment_frequency')}) AS payment_frequency,
    {_ts('_ingested_at')} AS _ingested_at
  FROM policies_bronze
)
SELECT *,
  coalesce(annual_premium > 0, false) AS premium_is_valid,
  coalesce(end_date > start_date, false) AS dates_are_coherent,
  coalesce(product_type IN ('AUTO', 'HOME', 'HEALTH', 'LIFE', 'TRAVEL', 'LIABILITY'), false) AS product_is_valid,
  CAST(end_date - start_date AS INTEGER) AS policy_duration_days,
  entity AS _silver_entity, 'policies' AS _silver_domain, {AS_OF} AS _silver_processed_at
FROM typed
"""

SILVER_SUMMARY = f"""
WITH c AS ({SILVER_CUSTOMER}), k AS ({SILVER_CLAIMS}), p AS ({SILVER_POLICIES}),
flags AS (
  SELECT entity, 'customer' AS domain, 'email_is_valid' AS flag, NOT email_is_valid AS bad FROM c
  UNION ALL SELECT entity, 'customer', 'dob_is_valid', NOT dob_is_valid FROM c
  UNION ALL SELECT entity, 'customer', '_is_duplicate', _is_duplicate FROM c
  UNION ALL SELECT entity, 'claims', 'amount_is_valid', NOT amount_is_valid FROM k
  UNION ALL SELECT entity, 'claims', 'dates_are_coherent', NOT dates_are_coherent FROM k
  UNION ALL SELECT entity, 'claims', 'status_is_valid', NOT status_is_valid FROM k
  UNION ALL SELECT entity, 'policies', 'premium_is_valid', NOT premium_is_valid FROM p
  UNION ALL SELECT entity, 'policies', 'dates_are_coherent', NOT dates_are_coherent FROM p
  UNION ALL SELECT entity, 'policies', 'product_is_valid', NOT product_is_valid FROM p
)
SELECT entity, domain, flag, CAST(count(*) AS BIGINT) AS rows_total,
  CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS rows_bad
FROM flags GROUP BY entity, domain, flag
UNION ALL
SELECT NULL, domain, flag, CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE bad) AS BIGINT)
FROM flags GROUP BY domain, flag
"""

# Grading shared by the quality queries: r holds entity, rule metadata, rows_total, rows_failed.
_GRADE = """
SELECT {run_id} AS run_id, {as_of} AS executed_at, entity, domain, check_level, check_name, check_category,
  description, CAST(rows_total AS BIGINT) AS rows_total, CAST(rows_failed AS BIGINT) AS rows_failed,
  round(100.0 * (CASE WHEN rows_total = 0 THEN 0.0 ELSE rows_failed / rows_total END), 4) AS failed_pct,
  CASE WHEN (CASE WHEN rows_total = 0 THEN 0.0 ELSE rows_failed / rows_total END) > fail THEN 'FAIL'
       WHEN (CASE WHEN rows_total = 0 THEN 0.0 ELSE rows_failed / rows_total END) > warn THEN 'WARN'
       ELSE 'PASS' END AS status
FROM r
""".format(run_id=RUN_ID, as_of=AS_OF)

_NULL_TEXT = "Share of rows where the key field is empty"
_UNIQUE_TEXT = "Identifiers that occur more than once"
_FRESH_TEXT = "Newest load older than the allowed delay"
_LOGIC_TEXT = "Rows that break a business condition"
_RANGE_TEXT = "Values outside the accepted interval"
_REF_TEXT = "Rows without a valid reference"


def _customer_rules(uniq: str, fresh: str, country: str) -> str:
    return f"""
WITH s AS ({SILVER_CUSTOMER}),
e AS (SELECT DISTINCT entity, country AS expected FROM entities),
a AS (
  SELECT s.entity, count(*) AS n,
    count(*) FILTER (WHERE customer_id IS NULL) AS f_id,
    count(*) FILTER (WHERE email IS NULL) AS f_email,
    max(_ingested_at) AS newest,
    count(*) FILTER (WHERE email IS NOT NULL AND NOT contains(email, '@')) AS f_format,
    count(*) FILTER (WHERE date_of_birth < DATE '1900-01-01' OR date_of_birth > DATE '2027-01-01') AS f_dob,
    count(*) FILTER (WHERE kyc_status = 'EXPIRED') AS f_kyc,
    count(*) FILTER (WHERE {country}) AS f_country
  FROM s LEFT JOIN e ON s.entity = e.entity GROUP BY s.entity
),
g AS (SELECT entity, customer_id, count(*) AS n FROM s GROUP BY entity, customer_id),
u AS (SELECT entity, {uniq} AS f_uniq FROM g GROUP BY entity),
w AS (
  SELECT e.entity, coalesce(a.n, 0) AS n, coalesce(f_id, 0) AS f_id, coalesce(f_email, 0) AS f_email,
    coalesce(f_uniq, 0) AS f_uniq, CASE WHEN {fresh} THEN 1 ELSE 0 END AS f_fresh,
    coalesce(f_format, 0) AS f_format, coalesce(f_dob, 0) AS f_dob, coalesce(f_kyc, 0) AS f_kyc,
    coalesce(f_country, 0) AS f_country
  FROM e LEFT JOIN a ON e.entity = a.entity LEFT JOIN u ON e.entity = u.entity
),
r AS (
  SELECT w.entity, 'customer' AS domain, m.check_level, m.check_name, m.check_category, m.description,
    w.n AS rows_total,
    CASE m.check_name
      WHEN 'customer_completeness_id' THEN f_id WHEN 'customer_completeness_email' THEN f_email
      WHEN 'customer_uniqueness_id' THEN f_uniq WHEN 'customer_freshness' THEN f_fresh
      WHEN 'customer_email_format' THEN f_format WHEN 'customer_dob_range' THEN f_dob
      WHEN 'customer_kyc_expired' THEN f_kyc ELSE f_country END AS rows_failed,
    m.warn, m.fail
  FROM w CROSS JOIN (VALUES
    ('group_mandatory', 'customer_completeness_id', 'Completeness', '{_NULL_TEXT}', 0.0, 0.001),
    ('group_mandatory', 'customer_completeness_email', 'Completeness', '{_NULL_TEXT}', 0.02, 0.05),
    ('group_mandatory', 'customer_uniqueness_id', 'Uniqueness', '{_UNIQUE_TEXT}', 0.0, 0.001),
    ('group_mandatory', 'customer_freshness', 'Freshness', '{_FRESH_TEXT}', 0.0, 0.5),
    ('domain_specific', 'customer_email_format', 'BusinessLogic', '{_LOGIC_TEXT}', 0.01, 0.05),
    ('domain_specific', 'customer_dob_range', 'Range', '{_RANGE_TEXT}', 0.0, 0.01),
    ('domain_specific', 'customer_kyc_expired', 'BusinessLogic', '{_LOGIC_TEXT}', 0.10, 0.30),
    ('domain_specific', 'customer_country_coherence', 'BusinessLogic', '{_LOGIC_TEXT}', 0.02, 0.10)
  ) AS m(check_level, check_name, check_category, description, warn, fail)
)
{_GRADE}"""


def _claims_rules(uniq: str, status: str) -> str:
    return f"""
WITH s AS ({SILVER_CLAIMS}),
e AS (SELECT DISTINCT entity FROM entities),
a AS (
  SELECT entity, count(*) AS n,
    count(*) FILTER (WHERE claim_id IS NULL) AS f_id,
    count(*) FILTER (WHERE declaration_date < incident_date) AS f_dates,
    count(*) FILTER (WHERE claim_amount <= 0) AS f_amount,
    count(*) FILTER (WHERE claim_amount_eur > 500000) AS f_extreme,
    count(*) FILTER (WHERE {status}) AS f_status
  FROM s GROUP BY entity
),
g AS (SELECT entity, claim_id, count(*) AS n FROM s {uniq[1]} GROUP BY entity, claim_id),
u AS (SELECT entity, {uniq[0]} AS f_uniq FROM g GROUP BY entity),
w AS (
  SELECT e.entity, coalesce(a.n, 0) AS n, coalesce(f_id, 0) AS f_id, coalesce(f_uniq, 0) AS f_uniq,
    coalesce(f_dates, 0) AS f_dates, coalesce(f_amount, 0) AS f_amount, coalesce(f_extreme, 0) AS f_extreme,
    coalesce(f_status, 0) AS f_status
  FROM e LEFT JOIN a ON e.entity = a.entity LEFT JOIN u ON e.entity = u.entity
),
r AS (
  SELECT w.entity, 'claims' AS domain, m.check_level, m.check_name, m.check_category, m.description,
    w.n AS rows_total,
    CASE m.check_name
      WHEN 'claims_completeness_id' THEN f_id WHEN 'claims_uniqueness_id' THEN f_uniq
      WHEN 'claims_date_coherence' THEN f_dates WHEN 'claims_amount_positive' THEN f_amount
      WHEN 'claims_amount_extreme' THEN f_extreme ELSE f_status END AS rows_failed,
    m.warn, m.fail
  FROM w CROSS JOIN (VALUES
    ('group_mandatory', 'claims_completeness_id', 'Completeness', '{_NULL_TEXT}', 0.0, 0.001),
    ('group_mandatory', 'claims_uniqueness_id', 'Uniqueness', '{_UNIQUE_TEXT}', 0.0, 0.001),
    ('domain_specific', 'claims_date_coherence', 'BusinessLogic', '{_LOGIC_TEXT}', 0.0, 0.01),
    ('domain_specific', 'claims_amount_positive', 'Range', '{_RANGE_TEXT}', 0.0, 0.01),
    ('domain_specific', 'claims_amount_extreme', 'Range', '{_RANGE_TEXT}', 0.001, 0.01),
    ('domain_specific', 'claims_status_valid', 'BusinessLogic', '{_LOGIC_TEXT}', 0.0, 0.001)
  ) AS m(check_level, check_name, check_category, description, warn, fail)
)
{_GRADE}"""


def _policies_rules(uniq: str, orphan: str) -> str:
    return f"""
WITH s AS ({SILVER_POLICIES}),
e AS (SELECT DISTINCT entity FROM entities),
a AS (
  SELECT entity, count(*) AS n,
    count(*) FILTER (WHERE policy_id IS NULL) AS f_id,
    count(*) FILTER (WHERE annual_premium <= 0) AS f_premium,
    count(*) FILTER (WHERE end_date <= start_date) AS f_dates,
    count(*) FILTER (WHERE NOT coalesce(product_type IN ('AUTO', 'HOME', 'HEALTH', 'LIFE', 'TRAVEL', 'LIABILITY'), false)) AS f_product
  FROM s GROUP BY entity
),
g AS (SELECT entity, policy_id, count(*) AS n FROM s {uniq[1]} GROUP BY entity, policy_id),
u AS (SELECT entity, {uniq[0]} AS f_uniq FROM g GROUP BY entity),
o AS ({orphan}),
w AS (
  SELECT e.entity, coalesce(a.n, 0) AS n, coalesce(f_id, 0) AS f_id, coalesce(f_uniq, 0) AS f_uniq,
    coalesce(f_premium, 0) AS f_premium, coalesce(f_dates, 0) AS f_dates, coalesce(f_product, 0) AS f_product,
    coalesce(f_ref, 0) AS f_ref
  FROM e LEFT JOIN a ON e.entity = a.entity LEFT JOIN u ON e.entity = u.entity LEFT JOIN o ON e.entity = o.entity
),
r AS (
  SELECT w.entity, 'policies' AS domain, m.check_level, m.check_name, m.check_category, m.description,
    w.n AS rows_total,
    CASE m.check_name
      WHEN 'policies_completeness_id' THEN f_id WHEN 'policies_uniqueness_id' THEN f_uniq
      WHEN 'policies_premium_positive' THEN f_premium WHEN 'policies_date_coherence' THEN f_dates
      WHEN 'policies_product_type_valid' THEN f_product ELSE f_ref END AS rows_failed,
    m.warn, m.fail
  FROM w CROSS JOIN (VALUES
    ('group_mandatory', 'policies_completeness_id', 'Completeness', '{_NULL_TEXT}', 0.0, 0.001),
    ('group_mandatory', 'policies_uniqueness_id', 'Uniqueness', '{_UNIQUE_TEXT}', 0.0, 0.001),
    ('domain_specific', 'policies_premium_positive', 'Range', '{_RANGE_TEXT}', 0.0, 0.01),
    ('domain_specific', 'policies_date_coherence', 'BusinessLogic', '{_LOGIC_TEXT}', 0.0, 0.001),
    ('domain_specific', 'policies_product_type_valid', 'BusinessLogic', '{_LOGIC_TEXT}', 0.0, 0.001),
    ('domain_specific', 'policies_active_customer', 'Referential', '{_REF_TEXT}', 0.0, 0.01)
  ) AS m(check_level, check_name, check_category, description, warn, fail)
)
{_GRADE}"""


_HALVED = "floor(coalesce(sum(n) FILTER (WHERE n > 1), 0) / 2)"
_EXCESS = "coalesce(sum(n - 1) FILTER (WHERE n > 1), 0)"
_ELAPSED = ("coalesce(floor((epoch_us({as_of}) - epoch_us(newest)) / 86400000000.0) > 7, false)"
            .format(as_of=AS_OF))
_CALENDAR = "coalesce(DATE '2027-01-01' - CAST(newest AS DATE) > 7, false)"

QUALITY_CUSTOMER = _customer_rules(_HALVED, _ELAPSED, "country IS DISTINCT FROM coalesce(expected, '')")
QUALITY_CLAIMS = _claims_rules(
    (_HALVED, "WHERE claim_id IS NOT NULL"),
    "NOT coalesce(status IN ('OPEN', 'IN_REVIEW', 'CLOSED', 'REJECTED', 'PAID'), false)")
QUALITY_POLICIES = _policies_rules(
    (_HALVED, "WHERE policy_id IS NOT NULL"),
    "SELECT entity, count(*) FILTER (WHERE customer_id IS NULL) AS f_ref FROM s GROUP BY entity")
QUALITY_RUN = (f"SELECT * FROM ({QUALITY_CUSTOMER})\nUNION ALL\nSELECT * FROM ({QUALITY_CLAIMS})"
               f"\nUNION ALL\nSELECT * FROM ({QUALITY_POLICIES})")

_ORPHANS_DECLARED = f"""
  SELECT p.entity, count(*) AS f_ref FROM s p
  WHERE p.customer_id IS NULL OR NOT EXISTS (
    SELECT 1 FROM ({SILVER_CUSTOMER}) c WHERE c.entity = p.entity AND c.customer_id = p.customer_id)
  GROUP BY p.entity"""

QUALITY_RUN_DECLARED = (
    "SELECT * FROM (" + _customer_rules(_EXCESS, _CALENDAR, "country <> coalesce(expected, '')") + ")"
    + "\nUNION ALL\nSELECT * FROM ("
    + _claims_rules((_EXCESS, ""), "NOT status IN ('OPEN', 'IN_REVIEW', 'CLOSED', 'REJECTED', 'PAID')") + ")"
    + "\nUNION ALL\nSELECT * FROM (" + _policies_rules((_EXCESS, ""), _ORPHANS_DECLARED) + ")"
)

# ----------------------------------------------------------------------------- log reports

LATEST_RUN = """
SELECT DISTINCT * FROM check_log
WHERE run_id = (SELECT arg_max(run_id, (executed_at, run_id)) FROM check_log)
"""

_DISTINCT_LOG = "(SELECT DISTINCT * FROM check_log)"

QUALITY_SUMMARY = f"""
SELECT entity, domain, check_level, check_category, status, CAST(count(*) AS BIGINT) AS nb_checks,
  CAST(sum(rows_failed) AS BIGINT) AS total_rows_failed, avg(failed_pct) AS avg_failed_pct,
  max(executed_at) AS last_run_at
FROM {_DISTINCT_LOG} GROUP BY ALL
"""

_COUNTS = """CAST(count(*) AS BIGINT) AS total_checks,
  CAST(count(*) FILTER (WHERE status = 'PASS') AS BIGINT) AS nb_pass,
  CAST(count(*) FILTER (WHERE status = 'WARN') AS BIGINT) AS nb_warn,
  CAST(count(*) FILTER (WHERE status = 'FAIL') AS BIGINT) AS nb_fail"""

SCORE_BY_ENTITY = f"""
SELECT entity, total_checks, nb_pass, nb_warn, nb_fail, round(100.0 * nb_pass / total_checks, 2) AS score_pct,
  CASE WHEN nb_fail > 0 THEN 'FAIL' WHEN nb_warn > 0 THEN 'WARN' ELSE 'PASS' END AS global_status
FROM (SELECT entity, {_COUNTS} FROM ({LATEST_RUN}) GROUP BY entity)
"""

SCORE_BY_DOMAIN = f"""
SELECT entity, domain, total_checks, nb_pass, nb_warn, nb_fail, round(100.0 * nb_pass / total_checks, 2) AS score_pct
FROM (SELECT entity, domain, {_COUNTS} FROM ({LATEST_RUN}) GROUP BY entity, domain)
"""

STATUS_PIVOT = f"""
SELECT entity, domain,
  CAST(count(*) FILTER (WHERE status = 'PASS') AS BIGINT) AS "PASS",
  CAST(count(*) FILTER (WHERE status = 'WARN') AS BIGINT) AS "WARN",
  CAST(count(*) FILTER (WHERE status = 'FAIL') AS BIGINT) AS "FAIL",
  CAST(count(*) FILTER (WHERE status = 'ERROR') AS BIGINT) AS "ERROR"
FROM ({LATEST_RUN}) GROUP BY entity, domain
"""

RUN_TOTALS = f"""
WITH c AS (
  SELECT entity, {_COUNTS}, CAST(count(*) FILTER (WHERE status = 'ERROR') AS BIGINT) AS nb_error
  FROM ({LATEST_RUN}) GROUP BY ROLLUP (entity)
)
SELECT entity, total_checks, nb_pass, nb_warn, nb_fail, nb_error,
  round(100.0 * nb_pass / total_checks, 1) AS pass_rate_pct,
  round(100.0 * nb_warn / total_checks, 1) AS warn_rate_pct,
  round(100.0 * nb_fail / total_checks, 1) AS fail_rate_pct,
  CASE WHEN nb_fail > 0 THEN 'FAIL' WHEN nb_warn > 0 THEN 'WARN' ELSE 'PASS' END AS worst_status,
  nb_fail AS blockers
FROM c
"""

TOP_FAILURES = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY failed_pct DESC, entity, check_name) AS INTEGER) AS rank,
    entity, domain, status, check_name, check_category, failed_pct, description
  FROM ({LATEST_RUN}) WHERE status = 'FAIL'
) WHERE rank <= 20
"""

READINESS_FLAT = f"""
SELECT entity, CAST(count(*) AS BIGINT) AS total_checks,
  CAST(count(*) FILTER (WHERE status = 'PASS') AS BIGINT) AS nb_pass,
  CAST(count(*) FILTER (WHERE status = 'WARN') AS BIGINT) AS nb_warn,
  round((100.0 * count(*) FILTER (WHERE status = 'PASS') + 50.0 * count(*) FILTER (WHERE status = 'WARN'))
        / count(*), 1) AS readiness
FROM ({LATEST_RUN}) GROUP BY ROLLUP (entity)
"""

READINESS_WEIGHTED = f"""
WITH w(check_category, w) AS (VALUES ('Completeness', 0.30), ('Uniqueness', 0.20), ('Freshness', 0.125),
  ('BusinessLogic', 0.125), ('Range', 0.125), ('Referential', 0.125)),
s AS (
  SELECT entity, domain, check_category,
    (100.0 * count(*) FILTER (WHERE status = 'PASS') + 50.0 * count(*) FILTER (WHERE status = 'WARN')) / count(*) AS s
  FROM ({LATEST_RUN}) WHERE status <> 'ERROR' GROUP BY entity, domain, check_category
),
r AS (
  SELECT entity, domain, CAST(count(*) AS INTEGER) AS n_categories,
    round(sum(CAST(w.w AS DOUBLE) * s) / sum(CAST(w.w AS DOUBLE)), 1) AS readiness
  FROM s JOIN w USING (check_category) GROUP BY entity, domain
)
SELECT entity, domain, n_categories, readiness,
  CASE WHEN readiness >= 90 THEN 'AI-Ready' WHEN readiness >= 75 THEN 'Mostly Ready'
       WHEN readiness >= 60 THEN 'Needs Work' ELSE 'Not Ready' END AS band
FROM r
"""

GROUP_READINESS = f"""
SELECT CAST(count(*) AS BIGINT) AS n_scores, round(avg(readiness), 1) AS group_readiness
FROM ({READINESS_WEIGHTED})
"""

_RUN_AT = f"""
(SELECT l.*, r.run_at FROM {_DISTINCT_LOG} l
 JOIN (SELECT run_id, min(executed_at) AS run_at FROM {_DISTINCT_LOG} GROUP BY run_id) r USING (run_id))
"""

QUALITY_TREND = f"""
WITH per AS (
  SELECT run_id, entity, run_at, {_COUNTS}
  FROM {_RUN_AT} GROUP BY run_id, entity, run_at
), scored AS (
  SELECT *, round(100.0 * nb_pass / total_checks, 2) AS score_pct FROM per
)
SELECT run_id, entity, run_at, total_checks, nb_pass, nb_warn, nb_fail, score_pct,
  lag(run_id) OVER w AS prev_run_id, lag(score_pct) OVER w AS prev_score_pct,
  score_pct - lag(score_pct) OVER w AS delta
FROM scored WINDOW w AS (PARTITION BY entity ORDER BY run_at, run_id)
"""

CHECK_REGRESSIONS = f"""
WITH h AS (
  SELECT entity, check_name, run_id, run_at, status,
    lag(run_id) OVER w AS prev_run_id, lag(status) OVER w AS prev_status
  FROM {_RUN_AT} WHERE status <> 'ERROR'
  WINDOW w AS (PARTITION BY entity, check_name ORDER BY run_at, run_id)
)
SELECT * FROM h
WHERE (CASE status WHEN 'PASS' THEN 0 WHEN 'WARN' THEN 1 ELSE 2 END)
    > (CASE prev_status WHEN 'PASS' THEN 0 WHEN 'WARN' THEN 1 ELSE 2 END)
"""

# ----------------------------------------------------------------------------- KPIs

_SUM2 = "CAST(sum(CAST({c} AS DECIMAL(20,2))) AS DOUBLE)"
_AVG2 = "round(CAST(sum(CAST({c} AS DECIMAL(20,2))) AS DOUBLE) / count({c}), 2)"


def _n(cond: str) -> str:
    return f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT)"


CUSTOMER_KPIS = f"""
SELECT entity, CAST(count(*) AS BIGINT) AS total_customers,
  {_n('email_is_valid')} AS valid_emails, {_n('NOT email_is_valid')} AS invalid_emails,
  {_n('dob_is_valid')} AS valid_dob, {_n('_is_duplicate')} AS duplicates,
  {_n("kyc_status = 'VERIFIED'")} AS kyc_verified, {_n("kyc_status = 'EXPIRED'")} AS kyc_expired,
  {_n("kyc_status = 'PENDING'")} AS kyc_pending,
  {_n("segment = 'INDIVIDUAL'")} AS seg_individual, {_n("segment = 'PROFESSIONAL'")} AS seg_professional,
  {_n("segment = 'CORPORATE'")} AS seg_corporate,
  round(avg(nb_active_contracts), 2) AS avg_contracts,
  {_SUM2.format(c='annual_premium_eur')} AS total_premium_eur,
  {_AVG2.format(c='annual_premium_eur')} AS avg_premium_eur,
  round(100.0 * count(*) FILTER (WHERE email_is_valid) / count(*), 2) AS email_quality_pct,
  round(100.0 * count(*) FILTER (WHERE kyc_status = 'VERIFIED') / count(*), 2) AS kyc_verified_pct
FROM ({SILVER_CUSTOMER}) GROUP BY entity
"""

CLAIMS_KPIS = f"""
SELECT entity, CAST(count(*) AS BIGINT) AS total_claims,
  {_n('amount_is_valid')} AS valid_amounts, {_n('dates_are_coherent')} AS coherent_dates,
  {_n('status_is_valid')} AS valid_statuses,
  {_n("status = 'OPEN'")} AS status_open, {_n("status = 'CLOSED'")} AS status_closed,
  {_n("status = 'PAID'")} AS status_paid, {_n("status = 'REJECTED'")} AS status_rejected,
  {_n("status = 'IN_REVIEW'")} AS status_in_review,
  {_SUM2.format(c='claim_amount_eur')} AS total_claims_eur,
  {_AVG2.format(c='claim_amount_eur')} AS avg_claim_eur,
  round(max(claim_amount_eur), 2) AS max_claim_eur,
  round(100.0 * count(*) FILTER (WHERE dates_are_coherent) / count(*), 2) AS date_quality_pct
FROM ({SILVER_CLAIMS}) GROUP BY entity
"""

POLICIES_KPIS = f"""
SELECT entity, CAST(count(*) AS BIGINT) AS total_policies,
  {_n('premium_is_valid')} AS valid_premiums, {_n('dates_are_coherent')} AS coherent_dates,
  {_n('product_is_valid')} AS valid_products,
  {_n("status = 'ACTIVE'")} AS status_active, {_n("status = 'EXPIRED'")} AS status_expired,
  {_n("status = 'CANCELLED'")} AS status_cancelled, {_n("status = 'SUSPENDED'")} AS status_suspended,
  {_n("product_type = 'AUTO'")} AS product_auto, {_n("product_type = 'HOME'")} AS product_home,
  {_n("product_type = 'HEALTH'")} AS product_health, {_n("product_type = 'LIFE'")} AS product_life,
  {_n("product_type = 'TRAVEL'")} AS product_travel,
  {_SUM2.format(c='annual_premium_eur')} AS total_premium_eur,
  {_AVG2.format(c='annual_premium_eur')} AS avg_premium_eur,
  round(100.0 * count(*) FILTER (WHERE premium_is_valid) / count(*), 2) AS premium_quality_pct
FROM ({SILVER_POLICIES}) GROUP BY entity
"""

GOLD_DASHBOARD = f"""
SELECT s.entity, c.total_customers, c.email_quality_pct, c.kyc_verified_pct,
  c.total_premium_eur AS customer_premium_eur, k.total_claims, k.total_claims_eur, k.avg_claim_eur,
  k.date_quality_pct AS claims_date_quality_pct, p.total_policies, p.status_active AS active_policies,
  p.total_premium_eur AS policies_premium_eur, p.premium_quality_pct,
  s.nb_pass, s.nb_warn, s.nb_fail, s.score_pct AS quality_score_pct, s.global_status
FROM ({SCORE_BY_ENTITY}) s
LEFT JOIN ({CUSTOMER_KPIS}) c ON c.entity = s.entity
LEFT JOIN ({CLAIMS_KPIS}) k ON k.entity = s.entity
LEFT JOIN ({POLICIES_KPIS}) p ON p.entity = s.entity
"""

DASHBOARD_SUMMARY = f"""
SELECT entity, total_customers, total_claims, total_policies, quality_score_pct, global_status
FROM ({GOLD_DASHBOARD}) ORDER BY entity
"""

# ----------------------------------------------------------------------------- integrity

EXCESS_DUPLICATE_IDS = f"""
WITH ids AS (
  SELECT 'customer' AS domain, entity, {_tok('customer_id')} AS id FROM customer_bronze
  UNION ALL SELECT 'claims', entity, {_tok('claim_id')} FROM claims_bronze
  UNION ALL SELECT 'policies', entity, {_tok('policy_id')} FROM policies_bronze
), g AS (SELECT domain, entity, id, count(*) AS n FROM ids GROUP BY domain, entity, id)
SELECT domain, entity, CAST(sum(n) AS BIGINT) AS rows_total,
  CAST(coalesce(sum(n) FILTER (WHERE id IS NULL), 0) AS BIGINT) AS null_ids,
  CAST(count(id) AS BIGINT) AS distinct_ids,
  CAST(count(*) FILTER (WHERE id IS NOT NULL AND n > 1) AS BIGINT) AS repeated_ids,
  CAST(coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS excess_rows
FROM g GROUP BY domain, entity
"""

ORPHAN_POLICIES = f"""
SELECT p.policy_id, p.customer_id, p.entity FROM ({SILVER_POLICIES}) p
WHERE p.customer_id IS NULL OR NOT EXISTS (
  SELECT 1 FROM ({SILVER_CUSTOMER}) c WHERE c.entity = p.entity AND c.customer_id = p.customer_id)
"""

ORPHAN_CLAIMS = f"""
SELECT k.claim_id, k.customer_id, k.entity FROM ({SILVER_CLAIMS}) k
WHERE k.customer_id IS NULL OR NOT EXISTS (
  SELECT 1 FROM ({SILVER_CUSTOMER}) c WHERE c.entity = k.entity AND c.customer_id = k.customer_id)
"""

CLAIMS_WITHOUT_ACTIVE_POLICY = f"""
SELECT k.claim_id, k.customer_id, k.entity, k.product_type, k.incident_date FROM ({SILVER_CLAIMS}) k
WHERE k.customer_id IS NULL OR k.product_type IS NULL OR k.incident_date IS NULL OR k.entity IS NULL
   OR NOT EXISTS (
  SELECT 1 FROM ({SILVER_POLICIES}) p
  WHERE p.entity = k.entity AND p.customer_id = k.customer_id AND p.product_type = k.product_type
    AND p.start_date <= k.incident_date AND k.incident_date <= p.end_date)
"""

DUPLICATE_CUSTOMER_GROUPS = f"""
SELECT entity, first_name, last_name, date_of_birth, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS n_ids
FROM ({SILVER_CUSTOMER}) GROUP BY entity, first_name, last_name, date_of_birth HAVING count(*) > 1
"""

FAILING_ROWS = f"""
WITH c AS (SELECT s.*, e.country AS expected FROM ({SILVER_CUSTOMER}) s JOIN entities e ON s.entity = e.entity),
k AS (SELECT s.* FROM ({SILVER_CLAIMS}) s WHERE s.entity IN (SELECT entity FROM entities)),
p AS (SELECT s.* FROM ({SILVER_POLICIES}) s WHERE s.entity IN (SELECT entity FROM entities))
SELECT 'customer' AS domain, entity, 'customer_completeness_id' AS check_name, customer_id AS row_id FROM c WHERE customer_id IS NULL
UNION ALL SELECT 'customer', entity, 'customer_completeness_email', customer_id FROM c WHERE email IS NULL
UNION ALL SELECT 'customer', entity, 'customer_email_format', customer_id FROM c WHERE email IS NOT NULL AND NOT contains(email, '@')
UNION ALL SELECT 'customer', entity, 'customer_dob_range', customer_id FROM c
  WHERE date_of_birth < DATE '1900-01-01' OR date_of_birth > DATE '2027-01-01'
UNION ALL SELECT 'customer', entity, 'customer_kyc_expired', customer_id FROM c WHERE kyc_status = 'EXPIRED'
UNION ALL SELECT 'customer', entity, 'customer_country_coherence', customer_id FROM c
  WHERE country IS DISTINCT FROM coalesce(expected, '')
UNION ALL SELECT 'claims', entity, 'claims_completeness_id', claim_id FROM k WHERE claim_id IS NULL
UNION ALL SELECT 'claims', entity, 'claims_date_coherence', claim_id FROM k WHERE declaration_date < incident_date
UNION ALL SELECT 'claims', entity, 'claims_amount_positive', claim_id FROM k WHERE claim_amount <= 0
UNION ALL SELECT 'claims', entity, 'claims_amount_extreme', claim_id FROM k WHERE claim_amount_eur > 500000
UNION ALL SELECT 'claims', entity, 'claims_status_valid', claim_id FROM k
  WHERE NOT coalesce(status IN ('OPEN', 'IN_REVIEW', 'CLOSED', 'REJECTED', 'PAID'), false)
UNION ALL SELECT 'policies', entity, 'policies_completeness_id', policy_id FROM p WHERE policy_id IS NULL
UNION ALL SELECT 'policies', entity, 'policies_premium_positive', policy_id FROM p WHERE annual_premium <= 0
UNION ALL SELECT 'policies', entity, 'policies_date_coherence', policy_id FROM p WHERE end_date <= start_date
UNION ALL SELECT 'policies', entity, 'policies_product_type_valid', policy_id FROM p
  WHERE NOT coalesce(product_type IN ('AUTO', 'HOME', 'HEALTH', 'LIFE', 'TRAVEL', 'LIABILITY'), false)
UNION ALL SELECT 'policies', entity, 'policies_active_customer', policy_id FROM p WHERE customer_id IS NULL
"""

FRESHNESS_BY_SOURCE = f"""
WITH a AS (
  SELECT entity, 'customer' AS domain, count(*) AS n, max(_ingested_at) AS newest FROM ({SILVER_CUSTOMER}) GROUP BY entity
  UNION ALL SELECT entity, 'claims', count(*), max(_ingested_at) FROM ({SILVER_CLAIMS}) GROUP BY entity
  UNION ALL SELECT entity, 'policies', count(*), max(_ingested_at) FROM ({SILVER_POLICIES}) GROUP BY entity
), g AS (
  SELECT DISTINCT e.entity, d.domain FROM entities e, (VALUES ('customer'), ('claims'), ('policies')) d(domain)
), j AS (
  SELECT g.entity, g.domain, CAST(coalesce(a.n, 0) AS BIGINT) AS rows, a.newest AS newest_load,
    CAST(floor((epoch_us({AS_OF}) - epoch_us(a.newest)) / 86400000000.0) AS INTEGER) AS lag_days
  FROM g LEFT JOIN a ON a.entity = g.entity AND a.domain = g.domain
)
SELECT entity, domain, rows, newest_load, lag_days, coalesce(lag_days > 7, true) AS is_stale FROM j
"""

POLICY_TERM_CHECK = f"""
SELECT entity, product_type,
  CAST(CASE WHEN end_date = CAST(start_date + INTERVAL 1 YEAR AS DATE) THEN 1
       WHEN end_date = CAST(start_date + INTERVAL 2 YEAR AS DATE) THEN 2
       WHEN end_date = CAST(start_date + INTERVAL 3 YEAR AS DATE) THEN 3
       WHEN end_date = CAST(start_date + INTERVAL 5 YEAR AS DATE) THEN 5 END AS INTEGER) AS term_years,
  CAST(count(*) AS BIGINT) AS policies
FROM ({SILVER_POLICIES}) GROUP BY ALL
"""

FX_RECONCILIATION = f"""
WITH pairs AS (
  SELECT 'customer' AS domain, entity, currency, annual_premium_local AS l, annual_premium_eur AS e FROM ({SILVER_CUSTOMER})
  UNION ALL SELECT 'claims', entity, currency, claim_amount, claim_amount_eur FROM ({SILVER_CLAIMS})
  UNION ALL SELECT 'policies', entity, currency, annual_premium, annual_premium_eur FROM ({SILVER_POLICIES})
), x AS (
  SELECT p.*, CASE WHEN l IS NOT NULL AND e IS NOT NULL
    THEN abs({_r2('l * coalesce(r.rate_to_eur, 1.0)')} - e) END AS diff
  FROM pairs p LEFT JOIN fx_rates r ON r.currency = p.currency
)
SELECT domain, entity, currency, CAST(count(*) AS BIGINT) AS rows, CAST(count(diff) AS BIGINT) AS checked,
  CAST(count(*) FILTER (WHERE diff > 0.015) AS BIGINT) AS mismatches, max(diff) AS max_abs_diff
FROM x GROUP BY domain, entity, currency
"""

_POLICY_COLUMNS = ["policy_id", "customer_id", "entity", "product_type", "start_date", "end_date",
                   "annual_premium", "annual_premium_eur", "currency", "status", "payment_frequency",
                   "_ingested_at"]

_CELLS = "\n  UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM policies_bronze" for c in _POLICY_COLUMNS)

TABLE_PROFILE = f"""
WITH cells AS (
  {_CELLS}
)
SELECT column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(value) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE regexp_full_match(value, '{_WS}*')) AS BIGINT) AS blanks,
  CAST(count(DISTINCT value) AS BIGINT) AS distinct_values,
  CAST(min(length(value)) AS INTEGER) AS min_length, CAST(max(length(value)) AS INTEGER) AS max_length
FROM cells GROUP BY column_name
"""

CATEGORY_FREQUENCIES = f"""
WITH s AS ({SILVER_CLAIMS}),
cells AS (
  SELECT entity, 'product_type' AS column_name, product_type AS value FROM s
  UNION ALL SELECT entity, 'claim_type', claim_type FROM s
  UNION ALL SELECT entity, 'status', status FROM s
  UNION ALL SELECT entity, 'currency', currency FROM s
), c AS (SELECT entity, column_name, value, CAST(count(*) AS BIGINT) AS rows FROM cells GROUP BY ALL)
SELECT entity, column_name, value, rows, rows / sum(rows) OVER (PARTITION BY entity, column_name) AS share FROM c
"""


def _current(table: str, key: str, columns: list[str]) -> str:
    text = " || chr(1) || ".join(f"coalesce({c}, chr(2))" for c in columns)
    ts = _ts("_ingested_at")
    return f"""
SELECT {', '.join(columns)} FROM (
  SELECT *, row_number() OVER (PARTITION BY {key}
    ORDER BY {ts} DESC NULLS LAST, status DESC NULLS LAST, {text} DESC) AS rn
  FROM {table} WHERE {_tok(key)} IS NOT NULL
) WHERE rn = 1
"""


CURRENT_POLICIES = _current("policies_bronze", "policy_id", _POLICY_COLUMNS)
CURRENT_CLAIMS = _current("claims_bronze", "claim_id", [
    "claim_id", "customer_id", "entity", "product_type", "claim_type", "incident_date", "declaration_date",
    "claim_amount", "claim_amount_eur", "currency", "status", "description", "_ingested_at"])

MARKETPLACE_CATALOGUE = f"""
WITH complete AS (
  SELECT entity, domain, 100 - max(failed_pct) AS completeness_pct FROM ({LATEST_RUN})
  WHERE check_category = 'Completeness' AND status <> 'ERROR' GROUP BY ALL
), fields AS (
  SELECT 'customer' AS domain, list(column_name) AS fields FROM (DESCRIBE {SILVER_CUSTOMER})
  UNION ALL SELECT 'claims', list(column_name) FROM (DESCRIBE {SILVER_CLAIMS})
  UNION ALL SELECT 'policies', list(column_name) FROM (DESCRIBE {SILVER_POLICIES})
)
SELECT entity, domain, fields, rows, newest_load, is_stale, completeness_pct, score_pct, readiness, band,
  NOT is_stale AND coalesce(completeness_pct > 95, false) AS keeps_sla
FROM ({FRESHNESS_BY_SOURCE}) JOIN fields USING (domain) LEFT JOIN complete USING (entity, domain)
  LEFT JOIN (SELECT entity, domain, score_pct FROM ({SCORE_BY_DOMAIN})) USING (entity, domain)
  LEFT JOIN (SELECT entity, domain, readiness, band FROM ({READINESS_WEIGHTED})) USING (entity, domain)
"""

_POLICY_VALUES = [c for c in _POLICY_COLUMNS if c != "_ingested_at"]
_VERSIONS = "OVER (PARTITION BY policy_id ORDER BY valid_from NULLS FIRST)"
POLICY_HISTORY = f"""
WITH ranked AS (
  SELECT *, {_ts("_ingested_at")} AS valid_from, row_number() OVER (PARTITION BY policy_id, {_ts("_ingested_at")}
    ORDER BY status DESC NULLS LAST, {" || chr(1) || ".join(f"coalesce({c}, chr(2))" for c in _POLICY_COLUMNS)} DESC) AS rn
  FROM policies_bronze WHERE {_tok("policy_id")} IS NOT NULL
), loads AS (SELECT *, {{{", ".join(f"'{c}': {c}" for c in _POLICY_VALUES)}}} AS row_values FROM ranked WHERE rn = 1
), compared AS (
  SELECT *, row_number() {_VERSIONS} = 1 OR row_values IS DISTINCT FROM lag(row_values) {_VERSIONS} AS opens FROM loads
)
SELECT {', '.join(_POLICY_VALUES)}, valid_from, lead(valid_from) {_VERSIONS} AS valid_to,
  lead(policy_id) {_VERSIONS} IS NULL AS is_current
FROM compared WHERE opens
"""

# ----------------------------------------------------------------------------- retrieval and questions

_USABLE = "embedding IS NOT NULL AND len(embedding) > 0 AND list_sum(list_transform(embedding, lambda x: CAST(x AS DOUBLE) * x)) > 0"

NEAREST_CHUNKS = f"""
WITH q AS (SELECT question_id, CAST(embedding AS DOUBLE[]) AS e FROM questions WHERE {_USABLE}),
c AS (SELECT chunk_id, source, chunk_index, CAST(embedding AS DOUBLE[]) AS e FROM kb_vectors WHERE {_USABLE}),
s AS (
  SELECT q.question_id, c.chunk_id, c.source, c.chunk_index,
    round_even(list_cosine_similarity(q.e, c.e) * 1000, 0) / 1000 AS score
  FROM q JOIN c ON len(q.e) = len(c.e)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY score DESC, chunk_id) AS rank FROM s
)
SELECT question_id, CAST(rank AS INTEGER) AS rank, chunk_id, source, chunk_index, score FROM r WHERE rank <= 4
"""

RETRIEVAL_CONTEXT = f"""
WITH h AS (
  SELECT n.question_id, n.rank, n.score, n.source, k.text FROM ({NEAREST_CHUNKS}) n
  JOIN kb_vectors k ON k.chunk_id = n.chunk_id
), a AS (
  SELECT question_id,
    string_agg('[Source: ' || source || ' | Relevance: ' || CAST(score AS VARCHAR) || ']' || chr(10) || text,
               chr(10) || chr(10) || '---' || chr(10) || chr(10) ORDER BY rank) AS context,
    list_sort(list_distinct(list(source))) AS sources, CAST(count(*) AS INTEGER) AS n_chunks
  FROM h GROUP BY question_id
)
SELECT q.question_id, coalesce(a.context, '') AS context, coalesce(a.sources, []::VARCHAR[]) AS sources,
  coalesce(a.n_chunks, 0) AS n_chunks
FROM (SELECT DISTINCT question_id FROM questions) q LEFT JOIN a USING (question_id)
"""

ROUTE_QUESTIONS = """
WITH q AS (SELECT question_id, lower(coalesce(text, '')) AS t FROM questions),
h AS (
  SELECT q.question_id,
    count(DISTINCT r.term) FILTER (WHERE r.strategy = 'sql' AND contains(q.t, r.term)) AS s,
    count(DISTINCT r.term) FILTER (WHERE r.strategy = 'rag' AND contains(q.t, r.term)) AS g,
    count(DISTINCT r.term) FILTER (WHERE r.strategy = 'hybrid' AND contains(q.t, r.term)) AS y
  FROM q LEFT JOIN routing_terms r ON contains(q.t, r.term)
  GROUP BY q.question_id
)
SELECT question_id,
  CASE WHEN y > 0 OR (s >= 1 AND g >= 1) THEN 'hybrid' WHEN s > g THEN 'sql' ELSE 'rag' END AS strategy,
  round(CASE WHEN y > 0 OR (s >= 1 AND g >= 1) THEN 0.9 WHEN s > g THEN least(0.5 + 0.15 * s, 1.0)
             WHEN g > s THEN least(0.5 + 0.15 * g, 1.0) ELSE 0.3 END, 2) AS confidence,
  'keywords' AS method
FROM h
"""

_FALLBACK = ("SELECT entity, domain, status, check_name, check_category, failed_pct, description "
             "FROM check_log WHERE status = ''FAIL'' ORDER BY failed_pct DESC")

_STRIP = f"'^{_WS}+|{_WS}+$'"

EXTRACT_SQL = f"""
WITH r AS (
  SELECT reply_id, question_id,
    regexp_replace(regexp_replace(regexp_replace(coalesce(reply, ''), '(?i)```sql', '', 'g'), '```', '', 'g'),
                   {_STRIP}, '', 'g') AS t
  FROM model_replies
), f AS (
  SELECT *, regexp_extract(t, '(?is)((?:select|with)(?:\\W.*)?)$', 1) AS found FROM r
)
SELECT reply_id, question_id,
  CASE WHEN found <> '' THEN regexp_replace(found, {_STRIP}, '', 'g') ELSE '{_FALLBACK}' END AS sql,
  found = '' AS used_fallback
FROM f
"""

SCREEN_SQL = f"""
WITH e AS ({EXTRACT_SQL}), s AS (
  SELECT reply_id, sql, lower(regexp_replace(sql, {_STRIP}, '', 'g')) AS t FROM e
)
SELECT reply_id, sql,
  length(t) > 0
  AND NOT (contains(t, 'drop ') OR contains(t, 'delete ') OR contains(t, 'update ') OR contains(t, 'insert ')
           OR contains(t, 'alter ') OR contains(t, 'truncate ') OR contains(t, 'exec ') OR contains(t, 'execute '))
  AND (starts_with(t, 'select') OR starts_with(t, 'with')) AS is_safe
FROM s
"""

_ENT = "CASE {0} ELSE NULL END".format(" ".join(
    f"WHEN regexp_matches(t, '(^|[^\\p{{L}}]){e}([^\\p{{L}}]|$)') THEN '{e}'" for e in ["fr", "uk", "it", "ch", "us"]))

QUESTION_LOG_FILTER = f"""
WITH q AS (SELECT question_id, lower(coalesce(text, '')) AS t FROM questions),
f AS (
  SELECT question_id, t,
    (contains(t, 'rate') OR contains(t, 'taux') OR contains(t, 'pourcentage') OR contains(t, '%')
     OR contains(t, 'ratio') OR contains(t, 'global') OR contains(t, 'total') OR contains(t, 'combien')
     OR contains(t, 'comparer') OR contains(t, 'compare')) AS is_aggregate
  FROM q
), g AS (
  SELECT question_id, is_aggregate,
    CASE WHEN is_aggregate THEN NULL ELSE {_ENT} END AS entity_filter,
    CASE WHEN is_aggregate THEN NULL WHEN contains(t, 'fail') THEN 'FAIL' WHEN contains(t, 'warn') THEN 'WARN' END AS status_filter,
    CASE WHEN is_aggregate THEN NULL WHEN contains(t, 'customer') THEN 'customer' WHEN contains(t, 'claims') THEN 'claims'
         WHEN contains(t, 'policies') THEN 'policies' WHEN contains(t, 'underwriting') THEN 'policies' END AS domain_filter
  FROM f
), m AS (
  SELECT g.question_id, count(l.check_name) AS n,
    list(l.entity || '/' || l.check_name ORDER BY l.entity, l.domain, l.check_name) FILTER (WHERE l.check_name IS NOT NULL) AS p
  FROM g LEFT JOIN ({LATEST_RUN}) l
    ON (g.entity_filter IS NULL OR l.entity = g.entity_filter) AND (g.status_filter IS NULL OR l.status = g.status_filter)
   AND (g.domain_filter IS NULL OR l.domain = g.domain_filter)
  GROUP BY g.question_id
)
SELECT g.question_id, g.is_aggregate, g.entity_filter, g.status_filter, g.domain_filter,
  CAST(m.n AS BIGINT) AS n_matches, coalesce(list_slice(m.p, 1, 15), []::VARCHAR[]) AS preview
FROM g JOIN m USING (question_id)
"""

# ----------------------------------------------------------------------------- sources and sinks

CSV_ROUND_TRIP = "SELECT * FROM customer_bronze"

WAREHOUSE_ROUND_TRIP = "SELECT * FROM check_log"

EXPORT_FOR_WAREHOUSE = f"""
SELECT policy_id, customer_id, entity, product_type, strftime(start_date, '%Y-%m-%d') AS start_date,
  strftime(end_date, '%Y-%m-%d') AS end_date, annual_premium, annual_premium_eur, currency, status,
  payment_frequency, strftime(_ingested_at, '%Y-%m-%dT%H:%M:%S.%f') AS _ingested_at,
  CAST(premium_is_valid AS INTEGER) AS premium_is_valid, CAST(dates_are_coherent AS INTEGER) AS dates_are_coherent,
  CAST(product_is_valid AS INTEGER) AS product_is_valid, policy_duration_days, _silver_entity, _silver_domain,
  strftime(_silver_processed_at, '%Y-%m-%dT%H:%M:%S.%f') AS _silver_processed_at
FROM ({SILVER_POLICIES})
"""

# ----------------------------------------------------------------------------- user rules


def _graded(domain: str, silver: str, failed: str, level: str, name: str, category: str, text: str,
            warn: float, fail: float, scope: str = "") -> str:
    where = f"WHERE e.entity IN ({scope})" if scope else ""
    return f"""
SELECT * FROM (
WITH s AS ({silver}),
e AS (SELECT DISTINCT entity FROM entities),
a AS (SELECT entity, count(*) AS n, count(*) FILTER (WHERE {failed}) AS f FROM s GROUP BY entity),
r AS (
  SELECT e.entity, '{domain}' AS domain, '{level}' AS check_level, '{name}' AS check_name,
    '{category}' AS check_category, '{text}' AS description, coalesce(a.n, 0) AS rows_total,
    coalesce(a.f, 0) AS rows_failed, {warn} AS warn, {fail} AS fail
  FROM e LEFT JOIN a ON a.entity = e.entity {where}
)
{_GRADE})"""


SQL_RULES = "\nUNION ALL\n".join([
    _graded("customer", SILVER_CUSTOMER, "phone IS NULL", "domain_specific", "customer_phone_missing",
            "Completeness", "Customers without a phone number", 0.02, 0.10),
    _graded("claims", SILVER_CLAIMS, "declaration_date - incident_date > 30", "domain_specific",
            "claims_declared_late", "BusinessLogic", "Claims declared more than 30 days after the incident",
            0.01, 0.05),
    _graded("policies", SILVER_POLICIES, "annual_premium > 7500.0", "domain_specific",
            "policies_premium_above_cap", "Range", "Annual premiums above the configured cap", 0.001, 0.01),
])

ENTITY_LOCAL_RULES = "\nUNION ALL\n".join([
    f"SELECT * FROM ({QUALITY_RUN})",
    _graded("claims", SILVER_CLAIMS, "NOT coalesce(currency = 'GBP', false)", "entity_local",
            "uk_claims_currency_gbp", "BusinessLogic", "Claims of entity uk not in GBP", 0.0, 0.001, "'uk'"),
    _graded("policies", SILVER_POLICIES, "NOT coalesce(currency = 'USD', false)", "entity_local",
            "us_policies_currency_usd", "BusinessLogic", "Policies of entity us not in USD", 0.0, 0.001, "'us'"),
    _graded("customer", SILVER_CUSTOMER, "NOT coalesce(regexp_full_match(postal_code, '[0-9]{5}'), false)",
            "entity_local", "fr_it_postal_code_digits", "BusinessLogic",
            "Postal codes of entities fr and it that are not five digits", 0.01, 0.05, "'fr', 'it'"),
])

QUALITY_BY_PRODUCT = """
WITH k AS ({claims}), p AS ({policies}),
cells AS (
  SELECT entity, product_type, 'claims' AS domain, n, f, check_name, warn, fail FROM (
    SELECT entity, product_type, count(*) AS n,
      count(*) FILTER (WHERE claim_id IS NULL) AS c1,
      count(*) FILTER (WHERE declaration_date < incident_date) AS c2,
      count(*) FILTER (WHERE claim_amount <= 0) AS c3,
      count(*) FILTER (WHERE claim_amount_eur > 500000) AS c4,
      count(*) FILTER (WHERE NOT coalesce(status IN ('OPEN', 'IN_REVIEW', 'CLOSED', 'REJECTED', 'PAID'), false)) AS c5
    FROM k GROUP BY entity, product_type)
  CROSS JOIN LATERAL (VALUES ('claims_completeness_id', c1, 0.0, 0.001), ('claims_date_coherence', c2, 0.0, 0.01),
    ('claims_amount_positive', c3, 0.0, 0.01), ('claims_amount_extreme', c4, 0.001, 0.01),
    ('claims_status_valid', c5, 0.0, 0.001)) AS m(check_name, f, warn, fail)
  UNION ALL
  SELECT entity, product_type, 'policies', n, f, check_name, warn, fail FROM (
    SELECT entity, product_type, count(*) AS n,
      count(*) FILTER (WHERE policy_id IS NULL) AS c1,
      count(*) FILTER (WHERE annual_premium <= 0) AS c2,
      count(*) FILTER (WHERE end_date <= start_date) AS c3,
      count(*) FILTER (WHERE NOT coalesce(product_type IN ('AUTO', 'HOME', 'HEALTH', 'LIFE', 'TRAVEL', 'LIABILITY'), false)) AS c4,
      count(*) FILTER (WHERE customer_id IS NULL) AS c5
    FROM p GROUP BY entity, product_type)
  CROSS JOIN LATERAL (VALUES ('policies_completeness_id', c1, 0.0, 0.001), ('policies_premium_positive', c2, 0.0, 0.01),
    ('policies_date_coherence', c3, 0.0, 0.001), ('policies_product_type_valid', c4, 0.0, 0.001),
    ('policies_active_customer', c5, 0.0, 0.01)) AS m(check_name, f, warn, fail)
)
SELECT entity, product_type, domain, check_name, CAST(n AS BIGINT) AS rows_total, CAST(f AS BIGINT) AS rows_failed,
  round(100.0 * f / n, 4) AS failed_pct,
  CASE WHEN f / n > fail THEN 'FAIL' WHEN f / n > warn THEN 'WARN' ELSE 'PASS' END AS status
FROM cells
""".format(claims=SILVER_CLAIMS, policies=SILVER_POLICIES)

LATEST_RUN_CHANGES = f"""
WITH h AS {_RUN_AT},
r AS (SELECT run_id, row_number() OVER (ORDER BY run_at DESC, run_id DESC) AS pos
      FROM (SELECT DISTINCT run_id, run_at FROM h)),
cur AS (SELECT h.* FROM h JOIN r USING (run_id) WHERE pos = 1),
prev AS (SELECT h.* FROM h JOIN r USING (run_id) WHERE pos = 2)
SELECT c.entity, c.domain, c.check_name, c.run_id, c.status, c.failed_pct, p.run_id AS prev_run_id,
  p.status AS prev_status, p.failed_pct AS prev_failed_pct, c.failed_pct - p.failed_pct AS failed_pct_change,
  CASE WHEN (CASE c.status WHEN 'PASS' THEN 0 WHEN 'WARN' THEN 1 WHEN 'FAIL' THEN 2 END)
          > (CASE p.status WHEN 'PASS' THEN 0 WHEN 'WARN' THEN 1 WHEN 'FAIL' THEN 2 END) THEN 'worse'
       WHEN (CASE c.status WHEN 'PASS' THEN 0 WHEN 'WARN' THEN 1 WHEN 'FAIL' THEN 2 END)
          < (CASE p.status WHEN 'PASS' THEN 0 WHEN 'WARN' THEN 1 WHEN 'FAIL' THEN 2 END) THEN 'better'
       WHEN p.status IS NOT NULL AND c.status = p.status THEN 'same' END AS change
FROM cur c LEFT JOIN prev p ON p.entity = c.entity AND p.check_name = c.check_name
"""

POLICY_COVERAGE_GAPS = f"""
WITH p AS (
  SELECT entity, customer_id, product_type, start_date AS s, max(end_date) AS e FROM ({SILVER_POLICIES})
  WHERE entity IS NOT NULL AND customer_id IS NOT NULL AND product_type IS NOT NULL
    AND start_date IS NOT NULL AND end_date IS NOT NULL AND end_date >= start_date
  GROUP BY entity, customer_id, product_type, start_date
), w AS (
  SELECT *, max(e) OVER (PARTITION BY entity, customer_id, product_type ORDER BY s
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_to
  FROM p
)
SELECT entity, customer_id, product_type, CAST(covered_to + 1 AS DATE) AS gap_start, CAST(s - 1 AS DATE) AS gap_end,
  CAST(s - covered_to - 1 AS INTEGER) AS gap_days
FROM w WHERE covered_to IS NOT NULL AND s > covered_to + 1
"""

RUN_DIFF = f"""
WITH runs AS (
  SELECT arg_min(run_id, (executed_at, run_id)) AS first, arg_max(run_id, (executed_at, run_id)) AS last FROM check_log
), d AS (
  SELECT entity, check_name, run_id, status, CASE WHEN status <> 'ERROR' THEN failed_pct END AS pct FROM {_DISTINCT_LOG}
), b AS (SELECT * FROM d WHERE run_id = (SELECT first FROM runs)),
n AS (SELECT * FROM d WHERE run_id = (SELECT last FROM runs))
SELECT entity, check_name, b.status AS base_status, n.status AS new_status, b.pct AS base_failed_pct,
  n.pct AS new_failed_pct, round(n.pct - b.pct, 4) AS change_pct
FROM b FULL JOIN n USING (entity, check_name)
"""

FAILED_SHARE_ALERTS = f"""
WITH h AS (
  SELECT entity, check_name, run_id, run_at, status, failed_pct, avg(failed_pct) OVER w AS expected_pct,
    stddev_pop(failed_pct) OVER w AS spread, count(*) OVER w AS n_history
  FROM {_RUN_AT} WHERE status <> 'ERROR'
  WINDOW w AS (PARTITION BY entity, check_name ORDER BY run_at, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT entity, check_name, run_id, run_at, status, failed_pct, expected_pct, n_history FROM h
WHERE n_history >= 10 AND abs(failed_pct - expected_pct) > 3 * spread AND abs(failed_pct - expected_pct) > 0.00005
"""

ROUTING_ACCURACY = f"""
WITH k AS ({ROUTE_QUESTIONS}),
newest AS (
  SELECT question_id, lower(reply) AS reply FROM route_replies
  QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY replied_at DESC, reply_id DESC) = 1
), routed AS (
  SELECT 'keywords' AS stage, question_id, strategy FROM k
  UNION ALL
  SELECT 'final', question_id, CASE WHEN confidence >= 0.5 THEN strategy WHEN contains(reply, 'hybrid') THEN 'hybrid'
    WHEN contains(reply, 'sql') THEN 'sql' WHEN contains(reply, 'rag') THEN 'rag' ELSE strategy END
  FROM k LEFT JOIN newest USING (question_id)
), labelled AS (
  SELECT stage, strategy, lower(regexp_replace(expected_route, '^\\s+|\\s+$', '', 'g')) AS expected
  FROM routed JOIN route_labels USING (question_id)
), every AS (
  SELECT stage, strategy FROM (VALUES ('keywords'), ('final')) a(stage), (VALUES ('sql'), ('rag'), ('hybrid')) b(strategy)
), counted AS (
  SELECT e.stage, e.strategy, count(*) FILTER (WHERE l.expected = e.strategy) AS n_expected,
    count(*) FILTER (WHERE l.strategy = e.strategy) AS n_routed,
    count(*) FILTER (WHERE l.strategy = e.strategy AND l.expected = e.strategy) AS n_correct
  FROM every e LEFT JOIN (SELECT * FROM labelled WHERE expected IN ('sql', 'rag', 'hybrid')) l USING (stage)
  GROUP BY e.stage, e.strategy
)
SELECT *, n_correct / nullif(n_routed, 0) AS precision, n_correct / nullif(n_expected, 0) AS recall FROM counted
"""
