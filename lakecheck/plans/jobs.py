"""Whole jobs: bronze to silver, the quality run, and the gold publication.

Each job takes its inputs as DataFrames and its output locations as paths, writes its tables
and returns what it wrote, read back, so a caller sees exactly the stored result.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.operators import reports as R
from lakecheck.operators import silver as S
from lakecheck.operators.rules import Rule, run_suite
from lakecheck.plans.insurance import STOCK_RULES
from lakecheck.sources import files, log_store


SILVER_SCHEMAS = {
    "customer": (
        "customer_id string, entity string, first_name string, last_name string, date_of_birth date, "
        "email string, phone string, address string, city string, country string, postal_code string, "
        "customer_since date, kyc_status string, segment string, nb_active_contracts int, "
        "annual_premium_local double, annual_premium_eur double, currency string, "
        "_ingested_at timestamp_ntz, email_is_valid boolean, dob_is_valid boolean, _is_duplicate boolean, "
        "_silver_entity string, _silver_domain string, _silver_processed_at timestamp_ntz"
    ),
    "claims": (
        "claim_id string, customer_id string, entity string, product_type string, claim_type string, "
        "incident_date date, declaration_date date, claim_amount double, claim_amount_eur double, "
        "currency string, status string, description string, _ingested_at timestamp_ntz, "
        "amount_is_valid boolean, dates_are_coherent boolean, status_is_valid boolean, "
        "_silver_entity string, _silver_domain string, _silver_processed_at timestamp_ntz"
    ),
    "policies": (
        "policy_id string, customer_id string, entity string, product_type string, start_date date, "
        "end_date date, annual_premium double, annual_premium_eur double, currency string, status string, "
        "payment_frequency string, _ingested_at timestamp_ntz, premium_is_valid boolean, "
        "dates_are_coherent boolean, product_is_valid boolean, policy_duration_days int, "
        "_silver_entity string, _silver_domain string, _silver_processed_at timestamp_ntz"
    ),
}


def run_id_for(as_of: dt.datetime) -> str:
    """A stable 8-hex-character run id derived from the run's report instant."""
    return hashlib.md5(as_of.isoformat(sep=" ").encode()).hexdigest()[:8]


def clean(domain: str, bronze: DataFrame, as_of: dt.datetime, run_time: dt.datetime | None) -> DataFrame:
    """The silver table of one domain (lazy)."""
    if domain == "customer":
        return S.silver_customer(bronze, as_of, run_time)
    if domain == "claims":
        return S.silver_claims(bronze, run_time)
    if domain == "policies":
        return S.silver_policies(bronze, run_time)
    raise ValueError(f"unknown domain {domain!r}")


def silver_job(
    spark: SparkSession,
    bronze: Mapping[str, DataFrame],
    out_root: str,
    as_of: dt.datetime,
    run_time: dt.datetime | None = None,
    entities: Sequence[str] | None = None,
) -> dict[str, DataFrame]:
    """Clean each domain and write ``<out_root>/<domain>`` partitioned by entity.

    With ``entities`` only those entities are cleaned and only their partitions replaced.
    Returns each written table read back with its declared schema; the rows and bad-flag
    counts per entity of what was written are logged (one small aggregate of the stored table).
    """
    out = {}
    for domain, df in bronze.items():
        rows = clean(domain, df, as_of, run_time)
        if entities:
            # The cleaned entity is the partition value; entity is also a key of every window
            # in cleaning, so the filter is pushed below them.
            rows = rows.filter(F.col("entity").isin(list(entities)))
        path = f"{out_root}/{domain}"
        files.write_partitioned(rows, path)
        out[domain] = files.read_partitioned(spark, path, SILVER_SCHEMAS[domain])
        for row in S.flag_counts(out[domain], domain).orderBy("entity").collect():
            print(f"silver {domain}: {row.asDict()}")
    return out


def quality_job(
    spark: SparkSession,
    silver: Mapping[str, DataFrame],
    entities: DataFrame,
    store: str,
    as_of: dt.datetime,
    run_id: str | None = None,
    executed_at: dt.datetime | None = None,
    rules: Sequence[Rule] = STOCK_RULES,
    report_path: str | None = None,
) -> DataFrame:
    """Grade every rule for every entity, append the run to the log store and return its rows.

    A rerun with the same run id replaces that run.  ``report_path`` also receives the run as a
    header CSV report, and ``<report_path>_counts`` the PASS / WARN / FAIL / ERROR counts per
    entity and domain.
    """
    run_id = run_id or run_id_for(as_of)
    run = run_suite(silver, rules, entities, run_id, as_of, executed_at)
    log_store.append_runs(run, store)
    stored = log_store.read_log(spark, store).filter(F.col("run_id") == run_id)
    if report_path:
        files.csv_sink(stored, report_path, files=1)
        files.csv_sink(R.status_pivot(stored), f"{report_path}_counts", files=1)
    return stored


def gold_tables(silver: Mapping[str, DataFrame], log: DataFrame) -> dict[str, DataFrame]:
    """The gold tables and views, as lazy DataFrames."""
    built, errors = _build_gold(silver, log)
    if errors:
        raise RuntimeError(f"gold tables could not be built: {errors}")
    return built


def _build_gold(silver: Mapping[str, DataFrame], log: DataFrame) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """Each gold table built on its own, so one that cannot be planned does not stop the others."""
    run = R.latest_run(log)
    makers = {
        "customer_kpis": lambda: R.customer_kpis(silver["customer"]),
        "claims_kpis": lambda: R.claims_kpis(silver["claims"]),
        "policies_kpis": lambda: R.policies_kpis(silver["policies"]),
        "score_by_entity": lambda: R.score_by_entity(run),
        "score_by_domain": lambda: R.score_by_domain(run),
        "quality_summary": lambda: R.quality_summary(log),
    }
    built: dict[str, DataFrame] = {}
    errors: dict[str, str] = {}
    for name, make in makers.items():
        try:
            built[name] = make()
        except Exception as exc:  # recorded; the other tables are still built
            errors[name] = f"{type(exc).__name__}: {exc}"
    kpis = ("customer_kpis", "claims_kpis", "policies_kpis", "score_by_entity")
    if all(k in built for k in kpis):
        built["gold_dashboard"] = R.gold_dashboard(built["score_by_entity"], built["customer_kpis"],
                                                   built["claims_kpis"], built["policies_kpis"])
    return built, errors


GOLD_TABLES = ("customer_kpis", "claims_kpis", "policies_kpis", "gold_dashboard")


def publish_gold(
    spark: SparkSession, silver: Mapping[str, DataFrame], log: DataFrame, gold_root: str
) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """Materialise the gold tables under ``gold_root`` and register the views.

    The KPI tables are written first and the dashboard is built from them as stored, so each
    silver table is aggregated once.  Tables replace their previous version; views are
    temporary views named after the report.  One failed publication is recorded and does not
    stop the others.  Returns the published tables read back and the errors by name.
    """
    built, errors = _build_gold(silver, log)
    for domain, df in silver.items():
        df.createOrReplaceTempView(f"v_{domain}_all")
    published: dict[str, DataFrame] = {}

    def table(name: str, df: DataFrame) -> None:
        try:
            df.write.mode("overwrite").parquet(f"{gold_root}/{name}")
            published[name] = spark.read.parquet(f"{gold_root}/{name}")
            published[name].createOrReplaceTempView(name)
        except Exception as exc:  # keep publishing the rest; the caller sees the error
            errors[name] = f"{type(exc).__name__}: {exc}"

    for name in ("customer_kpis", "claims_kpis", "policies_kpis"):
        if name in built:
            table(name, built[name])
    if all(k in published for k in ("customer_kpis", "claims_kpis", "policies_kpis")) and "score_by_entity" in built:
        table("gold_dashboard", R.gold_dashboard(built["score_by_entity"], published["customer_kpis"],
                                                 published["claims_kpis"], published["policies_kpis"]))
    else:
        errors["gold_dashboard"] = "a KPI table was not published"
    if "gold_dashboard" in published:
        for row in R.dashboard_summary(published["gold_dashboard"]).collect():
            print(f"dashboard: {row.asDict()}")
    for name in ("score_by_entity", "score_by_domain", "quality_summary"):
        if name not in built:
            continue
        try:
            built[name].createOrReplaceTempView(f"v_{name}")
            published[name] = built[name]
        except Exception as exc:  # keep publishing the rest; the caller sees the error
            errors[name] = f"{type(exc).__name__}: {exc}"
    return published, errors
