"""Connected components of an edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecheck.session import scratch_path


def connected_components(edges: DataFrame, left: str = "a", right: str = "b", name: str = "components") -> DataFrame:
    """``(node, component)`` for every node of an edge; a component is named by its smallest node.

    Each round links all neighbours of a node to their smallest one, first upwards (large star)
    and then downwards (small star), until every node points at the smallest node of its
    component.  A round only joins edges with one minimum per node, so a node with very many
    neighbours is pre-aggregated and its join partition can be split.  Rounds are written to the
    shared scratch folder, which cuts the lineage and outlives lost executors.

    Edges with a null end are ignored; a node linked only to itself is its own component.
    """
    spark = edges.sparkSession
    pairs = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a is not null and b is not null")
    stars = _stored(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), name)
    state = None
    while (now := _fingerprint(stars)) != state:
        state = now
        stars = _stored(_small_star(_large_star(stars)), name)
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return (
        stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
        .groupBy("node").agg(F.min("component").alias("component"))
    )


def _stored(stars: DataFrame, name: str) -> DataFrame:
    path = scratch_path(stars.sparkSession, name)
    stars.write.parquet(path)
    return stars.sparkSession.read.parquet(path)


def _fingerprint(stars: DataFrame) -> tuple:
    hashed = F.xxhash64("a", "b")
    return tuple(stars.agg(F.count("*"), F.bit_xor(hashed), F.sum(F.shiftright(hashed, 24))).first())


def _large_star(stars: DataFrame) -> DataFrame:
    """Each neighbour above a node is linked to the smallest node around it."""
    both = stars.select(F.col("a").alias("u"), F.col("b").alias("v")).union(stars.select("b", "a"))
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.least("m", "u").alias("b")).union(
        stars.where("a = b")
    ).distinct()


def _small_star(stars: DataFrame) -> DataFrame:
    """Each node and its neighbours below it are linked to the smallest of them."""
    least = stars.groupBy("a").agg(F.min("b").alias("m"))
    moved = stars.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return least.select("a", F.col("m").alias("b")).union(moved).distinct()
