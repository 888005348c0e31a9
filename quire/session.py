"""Spark session helpers and the shared working folder.

Jobs that write intermediate or final tables put them under the folder named
by ``spark.checkpoint.dir``.  On a cluster that setting must point at shared
storage; it is read from the session and never replaced.  Only a local
session without the setting gets a fresh private folder, which is what tests
and single-machine runs need.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(
    app_name: str = "quire",
    cores: int | str = "*",
    shuffle_partitions: int = 8,
    driver_memory: str = "8g",
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """Build (or reuse) a local session tuned for this library."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config(_CHECKPOINT_KEY, checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared working folder, creating a private one only for local sessions."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get(_CHECKPOINT_KEY, None)
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running quire jobs"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quire-"))
    return sc.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    return checkpoint_root(spark)


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the working folder for one job run."""
    root = checkpoint_root(spark)
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str):
    """Write ``df`` as Parquet under the working folder and return it read back.

    Used where a job reads one intermediate result several times: the
    lineage is cut and the upstream work runs once.
    """
    spark = df.sparkSession
    path = new_work_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system Spark uses for it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


__all__ = [
    "local_session",
    "checkpoint_root",
    "ensure_checkpoint_dir",
    "new_work_path",
    "materialize",
    "path_exists",
]
