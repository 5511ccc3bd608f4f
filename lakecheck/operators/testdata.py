"""Test-data operators: deterministic draws, weighted choices and defect injection on Spark.

Every draw is a function of (seed, salt, row key): the first 32 bits of
``md5(seed:salt:key)`` divided by 2^32.  It does not depend on partitioning or on the number
of tasks, so a recomputed partition draws the same values, and the same draw can be written in
any SQL engine with ``md5``.  Defects are injected into existing tables (whole tables, every
row considered), so known defect rates can be planted in real extracts to exercise the rules.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def uniform(seed: int, salt: str, key: Column) -> Column:
    """A deterministic draw in [0, 1) from the row key."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(salt), key.cast("string")))
    return F.conv(F.substring(h, 1, 8), 16, 10).cast("double") / float(2 ** 32)


def weighted_choice(values: Sequence[object], weights: Sequence[float], u: Column) -> Column:
    """The value whose cumulative-weight interval holds ``u`` (weights are normalised)."""
    total = float(sum(weights))
    out = F.lit(values[-1])
    acc = 0.0
    bounds = []
    for v, w in zip(values, weights):
        acc += w / total
        bounds.append((acc, v))
    for bound, v in reversed(bounds[:-1]):
        out = F.when(u < bound, F.lit(v)).otherwise(out)
    return out


def uniform_date(start: dt.date, end: dt.date, u: Column) -> Column:
    """A date between ``start`` and ``end``, both inclusive."""
    days = (end - start).days
    return F.date_add(F.lit(start), F.floor(u * (days + 1)).cast("int"))


def uniform_between(lo: Column | float, hi: Column | float, u: Column) -> Column:
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    return lo_c + u * (hi_c - lo_c)


def synthesize_table(spark: SparkSession, n: int, columns: Mapping[str, Callable[[Column], Column]],
                     seed: int = 42) -> DataFrame:
    """``n`` rows keyed 0..n-1; each column is built from the key (and earlier columns by name)."""
    df = spark.range(n).withColumnRenamed("id", "_key")
    for name, build in columns.items():
        df = df.withColumn(name, build(F.col("_key")))
    return df.drop("_key")


def _picked(df: DataFrame, key: Column, rate: float, seed: int, salt: str, exact: bool,
            by: Sequence[str] = ()) -> DataFrame:
    """Add ``_pick``: rows drawn with probability ``rate``, or exactly ``floor(n x rate)`` per group.

    The exact mode ranks the draw within each ``by`` group; it is meant for test tables, not
    for grouping on a low-cardinality key of a very large table.
    """
    u = uniform(seed, salt, key)
    if not exact:
        return df.withColumn("_pick", u < rate)
    w = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    ranked = df.withColumn("_u", u).withColumn("_n", F.count(F.lit(1)).over(w)).withColumn(
        "_r", F.row_number().over(w.orderBy("_u", key)))
    return ranked.withColumn("_pick", F.col("_r") <= F.floor(F.col("_n") * rate)).drop("_u", "_n", "_r")


def inject_nulls(df: DataFrame, column: str, rate: float, key: str, seed: int = 42,
                 exact: bool = False, by: Sequence[str] = ()) -> DataFrame:
    """Null ``column`` on a ``rate`` share of rows."""
    p = _picked(df, F.col(key), rate, seed, f"null:{column}", exact, by)
    return p.withColumn(column, F.when(F.col("_pick"), F.lit(None)).otherwise(F.col(column))).drop("_pick")


def inject_corruption(df: DataFrame, column: str, rate: float, key: str, kind: str, value: object = None,
                      seed: int = 42, exact: bool = False, by: Sequence[str] = ()) -> DataFrame:
    """Corrupt ``column`` on a ``rate`` share of rows.

    Kinds: ``remove_at`` (drop every '@'), ``constant`` (set ``value``), ``negate``
    (``-abs(x)``, kept as text when the column is text), ``days_before`` (set to ``value`` column
    minus n days, with ``value`` = (column name, n); null where that column holds no date).
    """
    p = _picked(df, F.col(key), rate, seed, f"{kind}:{column}", exact, by)
    c = F.col(column)
    if kind == "remove_at":
        bad = F.regexp_replace(c, "@", "")
    elif kind == "constant":
        bad = F.lit(value).cast(df.schema[column].dataType)
    elif kind == "negate":
        num = -F.abs(c.try_cast("double"))
        bad = F.format_string("%.2f", num) if df.schema[column].dataType.simpleString() == "string" else num
    elif kind == "days_before":
        other, n = value
        bad = F.date_sub(F.col(other).try_cast("date"), int(n)).cast(df.schema[column].dataType)
    else:
        raise ValueError(f"unknown corruption kind {kind!r}")
    return p.withColumn(column, F.when(F.col("_pick"), bad).otherwise(c)).drop("_pick")


def inject_duplicates(df: DataFrame, rate: float, key: str, new_key: Callable[[Column], Column],
                      seed: int = 42) -> DataFrame:
    """Append copies of a ``rate`` share of rows under new keys (same values otherwise)."""
    u = uniform(seed, "duplicate", F.col(key))
    copies = df.filter(u < rate).withColumn(key, new_key(F.col(key)))
    return df.unionByName(copies)
