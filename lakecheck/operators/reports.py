"""Gold reports: KPIs from silver, scores, readiness and trends from the check log.

KPI tables aggregate all silver rows with one partial aggregate per table.  Log reports start
from :func:`latest_run` (or the de-duplicated history) and are small grouped aggregates; the
per-entity results are bounded by the number of entities, so joining them is cheap.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


LOG_KEY = ["run_id", "entity", "check_name"]


def _n(c: Column) -> Column:
    return F.count_if(c).cast("bigint")


def _pct(num: Column, den: Column, places: int = 2) -> Column:
    return F.round(num * 100.0 / den, places)


def _money_sum(c: str) -> Column:
    """Exact, order-independent sum of two-place amounts, as a double.  A group with an amount too
    large for that is summed as doubles."""
    exact = F.sum(F.col(c).try_cast("decimal(20,2)")).cast("double")
    return F.when(F.max(F.abs(c)) < 1e17, exact).otherwise(F.round(F.sum(F.col(c).cast("double")), 2))


def _money_avg(c: str) -> Column:
    return F.round(_money_sum(c) / F.count(c), 2)


# ----------------------------------------------------------------------------- check log

def distinct_log(log: DataFrame) -> DataFrame:
    """The history with exact repeated rows once (rows equal on run, entity and check are copies)."""
    return log.dropDuplicates(LOG_KEY)


def latest_run(log: DataFrame) -> DataFrame:
    """All rows of the run owning the greatest ``executed_at`` (ties: the greatest run id).

    The winning run id is a one-row aggregate, broadcast into a semi join, so a log store
    partitioned by ``run_id`` is pruned to one partition at run time.
    """
    winner = log.agg(
        F.max_by("run_id", F.struct("executed_at", "run_id")).alias("run_id")
    )
    return log.join(F.broadcast(winner), "run_id", "left_semi").dropDuplicates(LOG_KEY).select(*log.columns)


def _status_counts() -> list[Column]:
    return [
        F.count(F.lit(1)).cast("bigint").alias("total_checks"),
        _n(F.col("status") == "PASS").alias("nb_pass"),
        _n(F.col("status") == "WARN").alias("nb_warn"),
        _n(F.col("status") == "FAIL").alias("nb_fail"),
    ]


def _worst(nb_fail: str = "nb_fail", nb_warn: str = "nb_warn") -> Column:
    return F.when(F.col(nb_fail) > 0, "FAIL").when(F.col(nb_warn) > 0, "WARN").otherwise("PASS")


def score_by_entity(run: DataFrame) -> DataFrame:
    """Score (share of PASS, ERROR rows counted in the total) and overall status per entity."""
    return run.groupBy("entity").agg(*_status_counts()).select(
        "entity", "total_checks", "nb_pass", "nb_warn", "nb_fail",
        _pct(F.col("nb_pass"), F.col("total_checks")).alias("score_pct"),
        _worst().alias("global_status"),
    )


def score_by_domain(run: DataFrame) -> DataFrame:
    """Score per entity and domain."""
    return run.groupBy("entity", "domain").agg(*_status_counts()).select(
        "entity", "domain", "total_checks", "nb_pass", "nb_warn", "nb_fail",
        _pct(F.col("nb_pass"), F.col("total_checks")).alias("score_pct"),
    )


def status_pivot(run: DataFrame) -> DataFrame:
    """Checks per entity and domain by status, one zero-filled column per status."""
    return run.groupBy("entity", "domain").agg(
        *[_n(F.col("status") == s).alias(s) for s in ["PASS", "WARN", "FAIL", "ERROR"]]
    )


def run_totals(run: DataFrame) -> DataFrame:
    """Counts, rates to one place, worst status and blockers, per entity and overall (null entity)."""
    agg = run.rollup("entity").agg(
        *_status_counts(), _n(F.col("status") == "ERROR").alias("nb_error"),
    )
    return agg.select(
        "entity", "total_checks", "nb_pass", "nb_warn", "nb_fail", "nb_error",
        _pct(F.col("nb_pass"), F.col("total_checks"), 1).alias("pass_rate_pct"),
        _pct(F.col("nb_warn"), F.col("total_checks"), 1).alias("warn_rate_pct"),
        _pct(F.col("nb_fail"), F.col("total_checks"), 1).alias("fail_rate_pct"),
        _worst().alias("worst_status"),
        F.col("nb_fail").alias("blockers"),
    )


def top_failures(run: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` FAIL rows with the greatest failed share (a distributed top-k, then ranked)."""
    order = [F.col("failed_pct").desc(), F.col("entity").asc(), F.col("check_name").asc()]
    top = run.filter(F.col("status") == "FAIL").orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "entity", "domain", "status", "check_name", "check_category", "failed_pct", "description",
    )


def readiness_flat(run: DataFrame) -> DataFrame:
    """``(100 x PASS + 50 x WARN) / checks`` to one place, per entity and for the group."""
    agg = run.rollup("entity").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_checks"),
        _n(F.col("status") == "PASS").alias("nb_pass"),
        _n(F.col("status") == "WARN").alias("nb_warn"),
    )
    return agg.select(
        "entity", "total_checks", "nb_pass", "nb_warn",
        F.round((F.col("nb_pass") * 100.0 + F.col("nb_warn") * 50.0) / F.col("total_checks"), 1).alias("readiness"),
    )


# Readiness weights per quality category: Completeness and Uniqueness highest, an equal share for the rest.
CATEGORY_WEIGHTS = {
    "Completeness": 0.30,
    "Uniqueness": 0.20,
    "Freshness": 0.125,
    "BusinessLogic": 0.125,
    "Range": 0.125,
    "Referential": 0.125,
}

# Readiness bands, by lower bound of the rounded score.
BANDS = [(90.0, "AI-Ready"), (75.0, "Mostly Ready"), (60.0, "Needs Work")]


def readiness_band(score: Column) -> Column:
    out = F.lit("Not Ready")
    for lo, label in reversed(BANDS):
        out = F.when(score >= lo, label).otherwise(out)
    return out


def readiness_weighted(run: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Category-weighted readiness and band per entity and domain, ERROR rows left out."""
    weights = weights or CATEGORY_WEIGHTS
    wmap = F.create_map(*[x for k, v in weights.items() for x in (F.lit(k), F.lit(float(v)))])
    per_cat = (
        run.filter((F.col("status") != "ERROR") & F.col("check_category").isin(list(weights)))
        .groupBy("entity", "domain", "check_category")
        .agg(((_n(F.col("status") == "PASS") * 100.0 + _n(F.col("status") == "WARN") * 50.0)
              / F.count(F.lit(1))).alias("s"))
        .withColumn("w", F.element_at(wmap, F.col("check_category")))
    )
    agg = per_cat.groupBy("entity", "domain").agg(
        F.count(F.lit(1)).cast("int").alias("n_categories"),
        F.round(F.sum(F.col("w") * F.col("s")) / F.sum("w"), 1).alias("readiness"),
    )
    return agg.withColumn("band", readiness_band(F.col("readiness")))


def data_products(freshness: DataFrame, run: DataFrame, fields: Mapping[str, Sequence[str]]) -> DataFrame:
    """One sheet per data product, the silver table of a domain for one entity.

    ``freshness`` has the products with their rows and loads, ``run`` the checks of the latest run and ``fields``
    the columns of each domain's table.  A product keeps its service level if it is fresh and its worst
    completeness check fails for under 5% of the rows; without such a check it doesn't.
    """
    complete = run.where("check_category = 'Completeness' and status <> 'ERROR'").groupBy("entity", "domain").agg(
        (100 - F.max("failed_pct")).alias("completeness_pct")
    )
    columns = F.create_map(*[x for domain, names in fields.items() for x in (F.lit(domain), F.array(*map(F.lit, names)))])
    key = ["entity", "domain"]
    return (
        freshness.join(complete, key, "left").join(score_by_domain(run).select(*key, "score_pct"), key, "left")
        .join(readiness_weighted(run), key, "left")
        .select(
            *key, F.element_at(columns, F.col("domain")).alias("fields"), "rows", "newest_load", "is_stale", "completeness_pct",
            "score_pct", "readiness", "band", (~F.col("is_stale") & F.coalesce(F.col("completeness_pct") > 95, F.lit(False))).alias("keeps_sla"),
        )
    )


def group_readiness(weighted: DataFrame) -> DataFrame:
    """The unweighted mean of the weighted readiness scores, to one place."""
    return weighted.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_scores"),
        F.round(F.avg("readiness"), 1).alias("group_readiness"),
    )


def quality_summary(log: DataFrame) -> DataFrame:
    """The whole history by entity, domain, level, category and status."""
    return distinct_log(log).groupBy("entity", "domain", "check_level", "check_category", "status").agg(
        F.count(F.lit(1)).cast("bigint").alias("nb_checks"),
        F.sum("rows_failed").cast("bigint").alias("total_rows_failed"),
        F.avg("failed_pct").alias("avg_failed_pct"),
        F.max("executed_at").alias("last_run_at"),
    )


def _with_run_at(hist: DataFrame) -> DataFrame:
    run_at = hist.groupBy("run_id").agg(F.min("executed_at").alias("run_at"))
    return hist.join(run_at, "run_id")


def quality_trend(log: DataFrame) -> DataFrame:
    """Score per run and entity in run-time order, with the previous run's score and the change.

    The window runs over one row per (run, entity), so its size follows the number of runs,
    not the number of checked rows.
    """
    hist = _with_run_at(distinct_log(log))
    per = hist.groupBy("run_id", "entity", "run_at").agg(*_status_counts()).withColumn(
        "score_pct", _pct(F.col("nb_pass"), F.col("total_checks"))
    )
    w = Window.partitionBy("entity").orderBy("run_at", "run_id")
    return per.select(
        "run_id", "entity", "run_at", "total_checks", "nb_pass", "nb_warn", "nb_fail", "score_pct",
        F.lag("run_id").over(w).alias("prev_run_id"),
        F.lag("score_pct").over(w).alias("prev_score_pct"),
    ).withColumn("delta", F.col("score_pct") - F.col("prev_score_pct"))


SEVERITY = {"PASS": 0, "WARN": 1, "FAIL": 2}


def check_regressions(log: DataFrame) -> DataFrame:
    """Rows whose status is worse than the same check's previous non-ERROR row."""
    sev = F.create_map(*[x for k, v in SEVERITY.items() for x in (F.lit(k), F.lit(v))])
    hist = _with_run_at(distinct_log(log)).filter(F.col("status") != "ERROR")
    w = Window.partitionBy("entity", "check_name").orderBy("run_at", "run_id")
    seq = hist.select(
        "entity", "check_name", "run_id", "run_at", "status",
        F.lag("run_id").over(w).alias("prev_run_id"),
        F.lag("status").over(w).alias("prev_status"),
    )
    return seq.filter(F.element_at(sev, F.col("status")) > F.element_at(sev, F.col("prev_status")))


# ----------------------------------------------------------------------------- KPIs

def customer_kpis(silver: DataFrame) -> DataFrame:
    """Customer KPIs per entity over all silver customer rows."""
    agg = silver.groupBy("entity").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_customers"),
        _n(F.col("email_is_valid")).alias("valid_emails"),
        _n(~F.col("email_is_valid")).alias("invalid_emails"),
        _n(F.col("dob_is_valid")).alias("valid_dob"),
        _n(F.col("_is_duplicate")).alias("duplicates"),
        _n(F.col("kyc_status") == "VERIFIED").alias("kyc_verified"),
        _n(F.col("kyc_status") == "EXPIRED").alias("kyc_expired"),
        _n(F.col("kyc_status") == "PENDING").alias("kyc_pending"),
        _n(F.col("segment") == "INDIVIDUAL").alias("seg_individual"),
        _n(F.col("segment") == "PROFESSIONAL").alias("seg_professional"),
        _n(F.col("segment") == "CORPORATE").alias("seg_corporate"),
        F.round(F.avg("nb_active_contracts"), 2).alias("avg_contracts"),
        _money_sum("annual_premium_eur").alias("total_premium_eur"),
        _money_avg("annual_premium_eur").alias("avg_premium_eur"),
    )
    return agg.withColumns({
        "email_quality_pct": _pct(F.col("valid_emails"), F.col("total_customers")),
        "kyc_verified_pct": _pct(F.col("kyc_verified"), F.col("total_customers")),
    })


def claims_kpis(silver: DataFrame) -> DataFrame:
    """Claims KPIs per entity over all silver claim rows."""
    agg = silver.groupBy("entity").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_claims"),
        _n(F.col("amount_is_valid")).alias("valid_amounts"),
        _n(F.col("dates_are_coherent")).alias("coherent_dates"),
        _n(F.col("status_is_valid")).alias("valid_statuses"),
        *[_n(F.col("status") == s).alias(f"status_{s.lower()}")
          for s in ["OPEN", "CLOSED", "PAID", "REJECTED", "IN_REVIEW"]],
        _money_sum("claim_amount_eur").alias("total_claims_eur"),
        _money_avg("claim_amount_eur").alias("avg_claim_eur"),
        F.round(F.max("claim_amount_eur"), 2).alias("max_claim_eur"),
    )
    return agg.withColumn("date_quality_pct", _pct(F.col("coherent_dates"), F.col("total_claims")))


def policies_kpis(silver: DataFrame) -> DataFrame:
    """Policies KPIs per entity over all silver policy rows (LIABILITY has no product column)."""
    agg = silver.groupBy("entity").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_policies"),
        _n(F.col("premium_is_valid")).alias("valid_premiums"),
        _n(F.col("dates_are_coherent")).alias("coherent_dates"),
        _n(F.col("product_is_valid")).alias("valid_products"),
        *[_n(F.col("status") == s).alias(f"status_{s.lower()}")
          for s in ["ACTIVE", "EXPIRED", "CANCELLED", "SUSPENDED"]],
        *[_n(F.col("product_type") == p).alias(f"product_{p.lower()}")
          for p in ["AUTO", "HOME", "HEALTH", "LIFE", "TRAVEL"]],
        _money_sum("annual_premium_eur").alias("total_premium_eur"),
        _money_avg("annual_premium_eur").alias("avg_premium_eur"),
    )
    return agg.withColumn("premium_quality_pct", _pct(F.col("valid_premiums"), F.col("total_policies")))


def gold_dashboard(scores: DataFrame, customer: DataFrame, claims: DataFrame, policies: DataFrame) -> DataFrame:
    """One row per scored entity; KPI columns come from the per-entity KPI tables (null if absent).

    Every input holds one row per entity.  The joins are left to adaptive execution, which
    turns them into broadcast joins once the inputs' measured sizes are known to be small,
    without computing the KPI aggregates twice to count them first.
    """
    c = customer.select(
        "entity", "total_customers", "email_quality_pct", "kyc_verified_pct",
        F.col("total_premium_eur").alias("customer_premium_eur"))
    k = claims.select(
        "entity", "total_claims", "total_claims_eur", "avg_claim_eur",
        F.col("date_quality_pct").alias("claims_date_quality_pct"))
    p = policies.select(
        "entity", "total_policies", F.col("status_active").alias("active_policies"),
        F.col("total_premium_eur").alias("policies_premium_eur"), "premium_quality_pct")
    s = scores.select("entity", "nb_pass", "nb_warn", "nb_fail",
                      F.col("score_pct").alias("quality_score_pct"), "global_status")
    joined = s.join(c, "entity", "left").join(k, "entity", "left").join(p, "entity", "left")
    return joined.select(
        "entity", "total_customers", "email_quality_pct", "kyc_verified_pct", "customer_premium_eur",
        "total_claims", "total_claims_eur", "avg_claim_eur", "claims_date_quality_pct",
        "total_policies", "active_policies", "policies_premium_eur", "premium_quality_pct",
        "nb_pass", "nb_warn", "nb_fail", "quality_score_pct", "global_status",
    )


def dashboard_summary(dashboard: DataFrame) -> DataFrame:
    """Volumes, score and status per entity, sorted by entity."""
    return dashboard.select(
        "entity", "total_customers", "total_claims", "total_policies", "quality_score_pct", "global_status"
    ).orderBy("entity")


def latest_run_changes(log: DataFrame) -> DataFrame:
    """Each check of the latest run beside the same check in the run just before it.

    Runs are ordered by (run_at, run_id), run_at being a run's first check time.  The two
    newest run ids come from a bounded top-2 over one row per run; the checks of both runs are
    then paired on (entity, check_name).  Checks new in the latest run have no previous values.
    """
    hist = _with_run_at(distinct_log(log))
    runs = hist.select("run_id", "run_at").distinct()
    top2 = runs.orderBy(F.col("run_at").desc(), F.col("run_id").desc()).limit(2).select(
        "run_id", F.row_number().over(Window.orderBy(F.col("run_at").desc(), F.col("run_id").desc())).alias("_pos"))
    both = hist.join(F.broadcast(top2), "run_id")
    cur = both.filter(F.col("_pos") == 1)
    prev = both.filter(F.col("_pos") == 2).select(
        "entity", "check_name", F.col("run_id").alias("prev_run_id"), F.col("status").alias("prev_status"),
        F.col("failed_pct").alias("prev_failed_pct"))
    sev = F.create_map(*[x for k, v in SEVERITY.items() for x in (F.lit(k), F.lit(v))])
    j = cur.join(prev, ["entity", "check_name"], "left")
    return j.select(
        "entity", "domain", "check_name", "run_id", "status", "failed_pct", "prev_run_id", "prev_status",
        "prev_failed_pct", (F.col("failed_pct") - F.col("prev_failed_pct")).alias("failed_pct_change"),
        F.when(F.element_at(sev, F.col("status")) > F.element_at(sev, F.col("prev_status")), "worse")
        .when(F.element_at(sev, F.col("status")) < F.element_at(sev, F.col("prev_status")), "better")
        .when(F.col("prev_status").isNotNull() & (F.col("status") == F.col("prev_status")), "same")
        .alias("change"),
    )


def run_diff(log: DataFrame, base_run: str | None = None, new_run: str | None = None) -> DataFrame:
    """Each check of two runs side by side, with the change in failed share.

    By default the oldest run is compared with the latest.  A check missing from a run has nulls
    there, and ERROR rows have no failed share.
    """
    moment = F.struct("executed_at", "run_id")
    runs = log.agg(
        (F.min_by("run_id", moment) if base_run is None else F.lit(base_run)).alias("base"),
        (F.max_by("run_id", moment) if new_run is None else F.lit(new_run)).alias("new"),
    ).select(F.explode(F.array(*(
        F.struct(F.col(role).alias("run_id"), F.lit(role).alias("role")) for role in ("base", "new")
    ))).alias("run")).select("run.*")
    rows = distinct_log(log.join(F.broadcast(runs.select("run_id").distinct()), "run_id", "left_semi")).join(F.broadcast(runs), "run_id")
    share = F.when(F.col("status") != "ERROR", F.col("failed_pct"))

    def of(role: str, value: Column) -> Column:
        return F.max(F.when(F.col("role") == role, value))

    return rows.groupBy("entity", "check_name").agg(
        of("base", F.col("status")).alias("base_status"), of("new", F.col("status")).alias("new_status"),
        of("base", share).alias("base_failed_pct"), of("new", share).alias("new_failed_pct"),
    ).select("*", F.round(F.col("new_failed_pct") - F.col("base_failed_pct"), 4).alias("change_pct"))


def failed_share_alerts(log: DataFrame, deviations: float = 3.0, least_history: int = 10) -> DataFrame:
    """Check results whose failed share lies far from the mean of all earlier results of the check.

    Far means more than ``deviations`` standard deviations, and more than half of the last stored
    decimal.  ERROR rows are neither judged nor part of the history.
    """
    rows = _with_run_at(distinct_log(log)).filter(F.col("status") != "ERROR")
    before = Window.partitionBy("entity", "check_name").orderBy("run_at", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    judged = rows.select(
        "entity", "check_name", "run_id", "run_at", "status", "failed_pct",
        F.avg("failed_pct").over(before).alias("expected_pct"),
        F.stddev_pop("failed_pct").over(before).alias("spread"),
        F.count("*").over(before).alias("n_history"),
    )
    far = F.abs(F.col("failed_pct") - F.col("expected_pct")) > F.greatest(deviations * F.col("spread"), F.lit(0.00005))
    return judged.where((F.col("n_history") >= least_history) & far).drop("spread")
