"""Table profiles: per-column counts, value frequencies and mergeable sketches.

Every profile is one scan whose aggregates combine map-side: exact distinct counts go through
a (column, value) partial aggregate, approximate ones through HyperLogLog++ sketches and
quantiles through mergeable percentile digests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One (column_name, value) row per cell of ``columns``, values as text."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("cell")).select("cell.column_name", "cell.value")


def column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: rows, nulls, blanks, exact distinct values and min / max text length."""
    columns = list(columns or df.columns)
    cells = _long(df, columns)
    per_value = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    blank = F.col("value").rlike(r"(?U)^\s*$")
    return per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("nulls"),
        F.sum(F.when(blank, F.col("n")).otherwise(0)).cast("bigint").alias("blanks"),
        F.count("value").cast("bigint").alias("distinct_values"),
        F.min(F.length("value")).cast("int").alias("min_length"),
        F.max(F.length("value")).cast("int").alias("max_length"),
    )


def approx_distinct(df: DataFrame, columns: Sequence[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """Per column: exact row count and a HyperLogLog++ estimate of distinct non-null values.

    Cells are unpivoted so each column keeps one sketch, merged map-side per column.
    """
    columns = list(columns or df.columns)
    cells = _long(df, columns)
    return cells.groupBy("column_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct("value", rsd).cast("double").alias("approx_distinct"),
    )


def approx_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    probs: Sequence[float] = (0.5, 0.9, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Per group: the exact count of non-null values and approximate quantiles of them."""
    v = df.filter(F.col(value).isNotNull())
    q = F.percentile_approx(value, list(probs), accuracy)
    names = [f"p{int(round(p * 100))}" for p in probs]
    out = v.groupBy(*by).agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q"))
    return out.select(*by, "n", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def value_frequencies(df: DataFrame, by: str, columns: Sequence[str]) -> DataFrame:
    """Rows and share of each value (null included) of ``columns`` within each ``by`` group."""
    cells = df.select(by, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("cell")).select(by, "cell.column_name", "cell.value")
    counts = cells.groupBy(by, "column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    total = F.sum("rows").over(Window.partitionBy(by, "column_name"))
    return counts.withColumn("share", F.col("rows") / total)
