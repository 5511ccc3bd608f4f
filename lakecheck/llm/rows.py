"""Row numbers that tell rows with equal or missing ids apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecheck.session import scratch_path

ROW = "_row"


def numbered_rows(docs: DataFrame, name: str) -> DataFrame:
    """The rows with a unique number in ``_row``, stored so that every later read sees the same numbers."""
    numbered = docs.withColumn(ROW, F.monotonically_increasing_id())
    path = scratch_path(docs.sparkSession, name)
    numbered.write.parquet(path)
    return docs.sparkSession.read.schema(numbered.schema).parquet(path)
