"""Cross-entity record linkage: one group-wide view of people known to several entities.

Records are linked on a normalised identity key (case-folded, space-stripped names and the
birth date).  Records missing any part of the key are not linked.  Each person gets a stable
key derived from the identity, so the view can be rebuilt incrementally and joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecheck.functions.cleaning import strip_space
from lakecheck.operators.components import connected_components


def identity_key(first: str = "first_name", last: str = "last_name", born: str = "date_of_birth"):
    """A stable 64-bit key of the normalised identity, null when any part is missing."""
    parts = [F.lower(strip_space(F.col(first))), F.lower(strip_space(F.col(last))),
             F.col(born).cast("string")]
    ok = F.col(first).isNotNull() & F.col(last).isNotNull() & F.col(born).isNotNull()
    return F.when(ok, F.xxhash64(*parts))


def link_customers(silver: DataFrame) -> DataFrame:
    """One row per linked person: identity, record and entity counts, entity list, a record id.

    The entity list is bounded by the number of entities, so collecting it per person is safe;
    customer ids are not collected, only counted and represented by the smallest one.
    """
    keyed = silver.select(
        identity_key().alias("person_key"),
        F.lower(strip_space(F.col("first_name"))).alias("first_name"),
        F.lower(strip_space(F.col("last_name"))).alias("last_name"),
        "date_of_birth", "entity", "customer_id",
    ).filter(F.col("person_key").isNotNull())
    return keyed.groupBy("person_key", "first_name", "last_name", "date_of_birth").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_records"),
        F.count_distinct("customer_id").cast("bigint").alias("n_ids"),
        F.count_distinct("entity").cast("bigint").alias("n_entities"),
        F.array_sort(F.collect_set("entity")).alias("entities"),
        F.min("customer_id").alias("any_customer_id"),
    )


def customer_view(customers: DataFrame, links: DataFrame, policies: DataFrame, claims: DataFrame) -> DataFrame:
    """One row per person over all entities, with their ids, policies and claims.

    Silver customer rows are one person if they share an id, or names and birth date (none blank, case
    ignored), or if ``links`` names both their ids; this chains.  People without any id are left out.
    An identity stands for its smallest id, so people who share a common name cost one edge an id, never a
    pair of rows, and ids that are alone take no part in the search for connected ones.
    """
    first, last = strip_space(F.col("first_name")), strip_space(F.col("last_name"))
    known = (first != "") & (last != "") & F.col("date_of_birth").isNotNull()
    identity = F.concat_ws("\u0001", F.lower(first), F.lower(last), F.col("date_of_birth").cast("string"))
    rows = customers.select(F.col("customer_id").alias("id"), F.when(known, identity).alias("identity"), "entity").distinct()
    smallest = rows.where("identity is not null").groupBy("identity").agg(F.min("id").alias("first_id"))
    rows = (
        rows.where("identity is not null").join(smallest, "identity")
        .select(F.coalesce("id", "first_id").alias("id"), "first_id", "entity")
        .union(rows.where("identity is null").select("id", "id", "entity")).where("id is not null")
    )
    ids = rows.select("id").distinct()
    named = links.select(F.col("customer_id").alias("a"), F.col("other_customer_id").alias("b"))
    edges = rows.where("id <> first_id").select(F.col("id").alias("a"), F.col("first_id").alias("b")).union(
        named.join(ids.withColumnRenamed("id", "a"), "a", "left_semi").join(ids.withColumnRenamed("id", "b"), "b", "left_semi").select("a", "b")
    )
    groups = connected_components(edges, name="people").withColumnRenamed("node", "id")
    people = ids.join(groups, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
    entities = rows.select("id", "entity").join(people, "id").groupBy("component").agg(F.array_sort(F.collect_set("entity")).alias("entities"))
    owned = people.withColumnRenamed("id", "customer_id")
    active = F.when(F.col("status") == "ACTIVE", F.col("annual_premium_eur"))
    by_policy = policies.groupBy("customer_id").agg(F.count("*").alias("policies"), F.sum(active).alias("premium"))
    by_claim = claims.groupBy("customer_id").agg(F.count("*").alias("claims"), F.sum("claim_amount_eur").alias("amount"))

    def total(column: str, kind: str):
        return F.coalesce(F.sum(column), F.lit(0)).cast(kind)

    totals = owned.join(by_policy, "customer_id", "left").join(by_claim, "customer_id", "left").groupBy("component").agg(
        F.count("*").alias("n_ids"), total("policies", "long").alias("n_policies"), total("premium", "double").alias("active_premium_eur"),
        total("claims", "long").alias("n_claims"), total("amount", "double").alias("claims_eur"),
    )
    return entities.join(totals, "component").select(
        F.col("component").alias("person_id"), "entities", "n_ids", "n_policies", "active_premium_eur", "n_claims", "claims_eur"
    )
