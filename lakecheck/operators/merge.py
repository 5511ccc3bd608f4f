"""Tables merged by key from load batches: the latest row of each key, or all its versions.

The winner of a key is the greatest (parsed load time, status text, whole-row text), compared
as one struct inside a grouped ``max``.  The choice is a pure function of the set of rows
seen, so batch order and replays do not matter, and the aggregate combines map-side, so a
heavily repeated key never gathers all its rows in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecheck.functions.cleaning import null_token, parse_datetime
from lakecheck.sources.files import write_partitioned

_SEP = "\u0001"
_NULL = "\u0002"


def row_text(columns: Sequence[str]):
    """The whole row as one text: values joined by U+0001, null written as U+0002."""
    return F.concat_ws(_SEP, *[F.coalesce(F.col(c), F.lit(_NULL)) for c in columns])


def latest_per_key(
    rows: DataFrame,
    key: str,
    ts_col: str = "_ingested_at",
    tie_col: str = "status",
) -> DataFrame:
    """One row per non-null ``key``: the latest by parsed ``ts_col``, then ``tie_col``, then row text.

    Unparseable load times rank lowest; raw values are kept unchanged.
    """
    cols = rows.columns
    keyed = rows.filter(null_token(key).isNotNull())
    rank = F.struct(
        parse_datetime(null_token(ts_col)).alias("_t"),
        F.col(tie_col).alias("_s"),
        row_text(cols).alias("_r"),
        F.struct(*cols).alias("_row"),
    )
    best = keyed.groupBy(key).agg(F.max(rank).alias("_best"))
    return best.select(*[F.col(f"_best._row.{c}").alias(c) for c in cols])


def versions_per_key(rows: DataFrame, key: str, ts_col: str = "_ingested_at", tie_col: str = "status") -> DataFrame:
    """Every load of every non-null ``key``, and which loads opened a new version of its row.

    Of rows with equal load times the one that :func:`latest_per_key` prefers counts.  A load opens a version
    unless it repeats all other columns of the load before it.  Adds ``opens``, ``valid_from``, ``valid_to`` (when the
    next version begins) and ``is_current``.  All loads stay, as a late one may come to lie between two others.
    """
    cols = rows.columns
    values = F.struct(*[c for c in cols if c != ts_col])
    best = F.max(F.struct(F.col(tie_col).alias("_s"), row_text(cols).alias("_r"), F.struct(*cols).alias("_row"))).alias("_best")
    loads = rows.filter(null_token(key).isNotNull()).groupBy(
        F.col(key), parse_datetime(null_token(ts_col)).alias("valid_from")
    ).agg(best).select("_best._row.*", "valid_from")
    by_time = Window.partitionBy(key).orderBy(F.asc_nulls_first("valid_from"))
    later = by_time.rowsBetween(1, Window.unboundedFollowing)
    opens = (F.row_number().over(by_time) == 1) | ~values.eqNullSafe(F.lag(values).over(by_time))
    next_start = F.min(F.when(F.col("opens"), F.col("valid_from"))).over(later)
    return loads.withColumn("opens", opens).withColumn("valid_to", next_start).withColumn(
        "is_current", F.col("opens") & F.col("valid_to").isNull()
    ).select(*cols, "opens", "valid_from", "valid_to", "is_current")


class KeyedTable:
    """A stored table whose rows are merged by key, in hash buckets of the key.

    A batch reads and rewrites only the buckets that its keys fall into; all others keep their files.
    ``combine`` turns the old and new rows of some keys into their stored rows.  It must not depend on
    the order of rows or on repeated ones: then batches may come late or twice, and one that was
    stopped halfway is sent again.  One task writes a bucket, so ``buckets`` grows with the table.
    """

    def __init__(self, spark: SparkSession, root: str, key: str,
                 combine: Callable[[DataFrame, str], DataFrame] = latest_per_key, buckets: int = 16):
        self.spark, self.root, self.key = spark, root.rstrip("/"), key
        self.combine, self.buckets = combine, buckets

    def _stored(self) -> DataFrame | None:
        buckets = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/_bucket=*")
        found = buckets.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(buckets)
        return self.spark.read.parquet(self.root) if found else None

    def read(self) -> DataFrame | None:
        """The stored rows, or None before the first batch."""
        stored = self._stored()
        return None if stored is None else stored.drop("_bucket")

    def merge(self, batch: DataFrame) -> DataFrame:
        """Merge one batch and return the whole table."""
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        stored = self._stored()
        rows = batch
        if stored is not None:
            touched = [row[0] for row in batch.select(bucket).distinct().collect()]
            rows = stored.where(F.col("_bucket").isin(touched)).select(*batch.columns).unionByName(batch)
        write_partitioned(self.combine(rows, self.key).withColumn("_bucket", bucket), self.root, "_bucket", self.buckets)
        merged = self.read()
        return self.combine(rows, self.key) if merged is None else merged
