"""Claims cost against earned premium."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def earned_premium(policies: DataFrame, as_of: dt.date) -> DataFrame:
    """``entity, product_type, year, earned_eur`` per policy and calendar year it covers.

    A policy covers the days from its start up to the day before its end.  Each covered day before
    ``as_of`` earns the annual premium divided by the days of its year.  A policy gives one row a
    year instead of one a day.
    """
    valid = policies.where("premium_is_valid AND dates_are_coherent AND annual_premium_eur IS NOT NULL").select(
        "entity", "product_type", "annual_premium_eur", F.to_date("start_date").alias("first"),
        F.least(F.to_date("end_date"), F.lit(as_of)).alias("end"),
    ).where("first < end")
    yearly = valid.select("*", F.explode(F.sequence(F.year("first"), F.year(F.date_sub("end", 1)))).alias("year"))
    new_year, next_year = F.expr("make_date(year, 1, 1)"), F.expr("make_date(year + 1, 1, 1)")
    days = F.datediff(F.least("end", next_year), F.greatest("first", new_year))
    return yearly.select(
        "entity", "product_type", "year",
        (F.col("annual_premium_eur") * days / F.datediff(next_year, new_year)).alias("earned_eur"),
    )


def loss_ratio(policies: DataFrame, claims: DataFrame, as_of: dt.date) -> DataFrame:
    """Earned premium, claims and their ratio per entity, product and year.

    ``policies`` and ``claims`` are silver tables with one row per id.  Rejected claims and those
    without a valid amount or an incident date do not count.  The ratio is null without premium.
    """
    earned = earned_premium(policies, as_of).select("*", F.lit(0).alias("is_claim"), F.lit(0.0).alias("claims_eur"))
    cost = claims.where(
        "amount_is_valid AND incident_date IS NOT NULL AND claim_amount_eur IS NOT NULL AND status IS DISTINCT FROM 'REJECTED'"
    ).select(
        "entity", "product_type", F.year("incident_date").alias("year"), F.lit(0.0).alias("earned_eur"),
        F.lit(1).alias("is_claim"), F.col("claim_amount_eur").alias("claims_eur"),
    )
    return earned.unionByName(cost).groupBy("entity", "product_type", "year").agg(
        F.sum("earned_eur").alias("earned_eur"), F.sum("is_claim").alias("n_claims"), F.sum("claims_eur").alias("claims_eur")
    ).select("*", F.try_divide("claims_eur", "earned_eur").alias("loss_ratio"))
