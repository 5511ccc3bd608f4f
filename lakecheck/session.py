"""Session helpers: a local session for tests and tools, and shared scratch locations.

Jobs that materialise intermediate tables write them under the folder the cluster names in
``spark.checkpoint.dir``.  That folder must be shared storage on a cluster; a machine-local
temporary folder is used only when the session runs in local mode and nothing is configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "lakecheck") -> SparkSession:
    """A local session tuned for small inputs: few shuffle partitions, AQE on, no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and the session is local, a fresh temporary folder is
    registered as the checkpoint directory; on a cluster an absent setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="lakecheck-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one job's outputs."""
    return f"{checkpoint_root(spark)}/lakecheck/{name}-{uuid.uuid4().hex[:12]}"


def stored_table(table: DataFrame, name: str) -> DataFrame:
    """The table written to a scratch path and read back.

    What Spark shuffled for it is deleted as soon as it is written: a job of many such steps needs
    disk for its stored tables and one step, not for the shuffles of all.
    """
    spark, path = table.sparkSession, scratch_path(table.sparkSession, name)
    before = spark.conf.get(_FREE_SHUFFLES, None)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        table.write.option("compression", "zstd").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_FREE_SHUFFLES)
        else:
            spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(table.schema).parquet(path)
