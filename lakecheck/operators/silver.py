"""Bronze to silver: typed, flagged rows, one per raw row, none dropped or merged.

Cleaning is one projection per table.  Only the customer table shuffles, for the duplicate
flag, and that shuffle is salted so a hot group of equal names spreads over many tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecheck.functions import cleaning as C
from lakecheck.operators.skew import mark_repeats

MIN_BIRTH_DATE = dt.date(1900, 1, 1)
CLAIM_STATUSES = ["OPEN", "IN_REVIEW", "CLOSED", "REJECTED", "PAID"]
PRODUCTS = ["AUTO", "HOME", "HEALTH", "LIFE", "TRAVEL", "LIABILITY"]

# Per domain, the validity flags (false means bad) and the repeat flags (true means bad).
FLAGS = {
    "customer": {"valid": ["email_is_valid", "dob_is_valid"], "repeat": ["_is_duplicate"]},
    "claims": {"valid": ["amount_is_valid", "dates_are_coherent", "status_is_valid"], "repeat": []},
    "policies": {"valid": ["premium_is_valid", "dates_are_coherent", "product_is_valid"], "repeat": []},
}


def _q(name: str) -> str:
    return C.quote_name(name)


def _tok(name: str) -> str:
    """The column after the null-token projection (see :func:`null_tokens_everywhere`)."""
    return _q(name)


def _clean(name: str) -> str:
    return C.clean_text_sql(_tok(name))


def null_tokens_everywhere(df: DataFrame) -> DataFrame:
    """Turn whole-value null tokens into null in every string column.

    Cleaning runs as this projection followed by the typing projection, so each column's token
    test is written (and generated) once however often the typing refers to the column.
    """
    return df.selectExpr(*[
        f"{C.null_token_sql(_q(f.name))} AS {_q(f.name)}" if f.dataType.simpleString() == "string" else _q(f.name)
        for f in df.schema.fields
    ])


def _select(df: DataFrame, exprs: dict[str, str]) -> DataFrame:
    return df.selectExpr(*[f"{e} AS {_q(name)}" for name, e in exprs.items()])


def _audit(entity: str, domain: str, run_time: dt.datetime | None) -> dict[str, str]:
    processed = (f"TIMESTAMP_NTZ'{run_time.isoformat(sep=' ')}'" if run_time else "localtimestamp()")
    return {"_silver_entity": entity, "_silver_domain": C.sql_string(domain), "_silver_processed_at": processed}


def silver_customer(
    bronze: DataFrame,
    as_of: dt.datetime,
    run_time: dt.datetime | None = None,
    salt_buckets: int = 32,
) -> DataFrame:
    """Clean customer rows and add ``email_is_valid``, ``dob_is_valid`` and ``_is_duplicate``."""
    typed = _select(null_tokens_everywhere(bronze), {
        "customer_id": _tok("customer_id"),
        "entity": _tok("entity"),
        "first_name": _clean("first_name"),
        "last_name": _clean("last_name"),
        "date_of_birth": C.parse_date_sql(_tok("date_of_birth")),
        "email": f"lower({_clean('email')})",
        "phone": _tok("phone"),
        "address": _tok("address"),
        "city": _clean("city"),
        "country": _clean("country"),
        "postal_code": _tok("postal_code"),
        "customer_since": C.parse_date_sql(_tok("customer_since")),
        "kyc_status": f"upper({_clean('kyc_status')})",
        "segment": f"upper({_clean('segment')})",
        "nb_active_contracts": C.parse_count_sql(_tok("nb_active_contracts")),
        "annual_premium_local": C.parse_number_sql(_tok("annual_premium_local")),
        "annual_premium_eur": C.round2_sql(C.parse_number_sql(_tok("annual_premium_eur"))),
        "currency": _tok("currency"),
        "_ingested_at": C.parse_datetime_sql(_tok("_ingested_at")),
    })
    flagged = typed.selectExpr(
        "*",
        f"{C.email_is_valid_sql('email')} AS email_is_valid",
        f"{C.date_in_range_sql('date_of_birth', MIN_BIRTH_DATE, as_of)} AS dob_is_valid",
    )
    keys = ["first_name", "last_name", "date_of_birth", "entity"]
    # Earliest load first, then the whole row, so the kept row is the same on every run.
    lead = ["_ingested_at", "customer_id"]
    order = [F.col(c).asc_nulls_last() for c in lead + [c for c in flagged.columns if c not in lead]]
    marked = mark_repeats(flagged, keys, order, "_is_duplicate", salt_buckets)
    audit = _audit("entity", "customer", run_time)
    return marked.selectExpr(*[_q(c) for c in typed.columns], "email_is_valid", "dob_is_valid", "_is_duplicate",
                             *[f"{e} AS {n}" for n, e in audit.items()])


def silver_claims(bronze: DataFrame, run_time: dt.datetime | None = None) -> DataFrame:
    """Clean claim rows and add ``amount_is_valid``, ``dates_are_coherent``, ``status_is_valid``."""
    typed = _select(null_tokens_everywhere(bronze), {
        "claim_id": _tok("claim_id"),
        "customer_id": _tok("customer_id"),
        "entity": _clean("entity"),
        "product_type": f"upper({_clean('product_type')})",
        "claim_type": _clean("claim_type"),
        "incident_date": C.parse_date_sql(_tok("incident_date")),
        "declaration_date": C.parse_date_sql(_tok("declaration_date")),
        "claim_amount": C.parse_number_sql(_tok("claim_amount")),
        "claim_amount_eur": C.round2_sql(C.parse_number_sql(_tok("claim_amount_eur"))),
        "currency": _tok("currency"),
        "status": f"upper({_clean('status')})",
        "description": _tok("description"),
        "_ingested_at": C.parse_datetime_sql(_tok("_ingested_at")),
    })
    statuses = ", ".join(C.sql_string(v) for v in CLAIM_STATUSES)
    return typed.selectExpr(
        "*",
        f"{C.flag_sql('claim_amount > 0')} AS amount_is_valid",
        f"{C.flag_sql('declaration_date >= incident_date')} AS dates_are_coherent",
        f"{C.flag_sql(f'status IN ({statuses})')} AS status_is_valid",
        *[f"{e} AS {n}" for n, e in _audit("entity", "claims", run_time).items()],
    )


def silver_policies(bronze: DataFrame, run_time: dt.datetime | None = None) -> DataFrame:
    """Clean policy rows; add ``premium_is_valid``, ``dates_are_coherent``, ``product_is_valid``
    and the signed ``policy_duration_days``."""
    typed = _select(null_tokens_everywhere(bronze), {
        "policy_id": _tok("policy_id"),
        "customer_id": _tok("customer_id"),
        "entity": _clean("entity"),
        "product_type": f"upper({_clean('product_type')})",
        "start_date": C.parse_date_sql(_tok("start_date")),
        "end_date": C.parse_date_sql(_tok("end_date")),
        "annual_premium": C.parse_number_sql(_tok("annual_premium")),
        "annual_premium_eur": C.round2_sql(C.parse_number_sql(_tok("annual_premium_eur"))),
        "currency": _tok("currency"),
        "status": f"upper({_clean('status')})",
        "payment_frequency": f"upper({_clean('payment_frequency')})",
        "_ingested_at": C.parse_datetime_sql(_tok("_ingested_at")),
    })
    products = ", ".join(C.sql_string(v) for v in PRODUCTS)
    return typed.selectExpr(
        "*",
        f"{C.flag_sql('annual_premium > 0')} AS premium_is_valid",
        f"{C.flag_sql('end_date > start_date')} AS dates_are_coherent",
        f"{C.flag_sql(f'product_type IN ({products})')} AS product_is_valid",
        "datediff(end_date, start_date) AS policy_duration_days",
        *[f"{e} AS {n}" for n, e in _audit("entity", "policies", run_time).items()],
    )


def flag_counts(silver: DataFrame, domain: str) -> DataFrame:
    """Rows and bad-flag counts per entity, one column per flag (``bad_<flag>``)."""
    spec = FLAGS[domain]
    aggs = [F.count(F.lit(1)).alias("rows_total")]
    aggs += [F.count_if(~F.col(f)).alias(f"bad_{f}") for f in spec["valid"]]
    aggs += [F.count_if(F.col(f)).alias(f"bad_{f}") for f in spec["repeat"]]
    return silver.groupBy("entity").agg(*aggs)


def silver_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and bad rows per entity, domain and flag, plus an all-entity row per domain and flag.

    Each table is reduced by a partial aggregate on entity; the totals come from a rollup of
    those few rows, so the big tables are scanned once and never shuffled whole.
    """
    parts = []
    for domain, df in tables.items():
        spec = FLAGS[domain]
        counts = flag_counts(df, domain)
        names = spec["valid"] + spec["repeat"]
        stacked = counts.select(
            "entity",
            "rows_total",
            F.explode(F.array(*[F.struct(F.lit(n).alias("flag"), F.col(f"bad_{n}").alias("rows_bad"))
                                for n in names])).alias("f"),
        ).select("entity", F.lit(domain).alias("domain"), "f.flag", "rows_total", "f.rows_bad")
        parts.append(stacked)
    per_entity = _union_all(parts)
    return (
        per_entity.rollup("domain", "flag", "entity")
        .agg(F.sum("rows_total").alias("rows_total"), F.sum("rows_bad").alias("rows_bad"),
             F.grouping_id().alias("_g"))
        .filter(F.col("_g").isin(0, 1))
        .select("entity", "domain", "flag", F.col("rows_total").cast("bigint"),
                F.col("rows_bad").cast("bigint"))
    )


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    dfs = list(dfs)
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out
