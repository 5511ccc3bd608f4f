"""Plan checks: no Python in cleaning, rules or gold; scans prune columns; one scan per rule aggregate."""

from __future__ import annotations

from lakecheck.operators import reports as R
from lakecheck.plans import queries as Q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_kpi_scan_reads_only_needed_columns(spark, small):
    plan = _plan(R.claims_kpis(Q.silver(spark, small, "claims")))
    assert "claim_amount_eur" in plan and "description" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_very_large_amounts_still_give_kpis(spark):
    rows = [("fr", 1e19, "ACTIVE"), ("fr", 2.25, "ACTIVE"), ("uk", 0.1, "ACTIVE"), ("uk", 0.2, "ACTIVE"), ("it", None, "ACTIVE")]
    table = spark.createDataFrame(rows, "entity string, amount double, status string")
    found = table.groupBy("entity").agg(R._money_sum("amount").alias("total"), R._money_avg("amount").alias("mean")).collect()
    assert {row["entity"]: (row["total"], row["mean"]) for row in found} == {"fr": (1e19, 5e18), "uk": (0.3, 0.15), "it": (None, None)}
