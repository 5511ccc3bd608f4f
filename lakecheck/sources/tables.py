"""Reading the named Parquet tables of a data folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def publish_table(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Store ``rows`` as the new version of the catalog table ``name`` and return them.

    Each version has a folder of its own in the warehouse.  The name, which later sessions of the same
    catalog find too, moves to it in one step once it is complete, so a stopped run leaves the old version.
    """
    path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/versions/{name}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(path)
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM parquet.`{path}`")
    return spark.read.schema(rows.schema).parquet(path)
