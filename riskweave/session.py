"""Session settings and the shared work folder.

Jobs that cut lineage or write intermediate tables put them under the folder
the cluster names in ``spark.checkpoint.dir``. On a local master with no such
setting a private temporary folder is used instead; on a cluster the setting is
required, because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Target shuffle partition size after coalescing; scans split files at
    # the same size, so a task holds a few hundred MB on any data size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app: str = "riskweave",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set and the master is local, a fresh temporary folder is made
    and registered; on a cluster an unset folder is an error.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="riskweave-")
    sc.setCheckpointDir(root)
    return sc._jsc.sc().getCheckpointDir().get()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run of one job."""
    root = checkpoint_root(spark)
    return os.path.join(root, "riskweave", f"{name}-{uuid.uuid4().hex[:12]}")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, computed once and read back from a new parquet folder under the shared folder.

    Unlike a checkpoint it keeps columns apart, so long tables that repeat the
    same names take little space, and readers load only the columns they use.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
