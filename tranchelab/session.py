"""Session settings and the shared work folder.

Jobs that cut lineage or write intermediate tables use the folder named by
``spark.checkpoint.dir``.  On a cluster that folder must be shared storage
(HDFS, S3, ...).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall-clock handling, adaptive execution
# (runtime broadcast of small sides, skew-join splitting, partition
# coalescing), and zone-less timestamps read from Parquet as TIMESTAMP_NTZ.
# Writers that replace single partitions ask for dynamic overwrite per write.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}

# Tables written by ``materialize`` and not yet released: the frame and its folder.
_written: dict[int, tuple[DataFrame, str]] = {}


def build_session(master: str = "local[*]", app: str = "tranchelab",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    This is the session's checkpoint directory.  A local session that sets
    none uses a folder under its SQL warehouse; on a cluster, where that may
    be on one machine's disk, a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured and not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = configured or spark.conf.get("spark.sql.warehouse.dir") + "/_work"
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir() or configured
    return current.rstrip("/")


def work_folder(spark: SparkSession, name: str, unique: bool = False) -> str:
    """A sub-folder of the shared work folder for a job's own tables."""
    root = checkpoint_root(spark)
    leaf = f"{name}-{uuid.uuid4().hex[:12]}" if unique else name
    return f"{root}/tranchelab/{leaf}"


def output_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``, so no run sees the output of another."""
    return work_folder(spark, job, unique=True)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared work folder and read it back.

    This cuts lineage like a reliable checkpoint but computes the plan only
    once, and the read-back carries file-size statistics, so the planner can
    size later joins.  A lost executor only means re-reading files.
    ``release`` removes the folder when nothing needs it any more, and the
    end of the application removes all that are left.
    """
    spark = df.sparkSession
    path = work_folder(spark, f"tmp/{name}", unique=True)
    df.write.parquet(path)
    files, folder = _place(spark, path)
    files.deleteOnExit(folder)
    stored = spark.read.schema(df.schema).parquet(path)
    _written[id(stored)] = (stored, path)
    return stored


def _place(spark: SparkSession, path: str):
    """The file system of a path, and the path in its terms."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def release(*tables: DataFrame) -> None:
    """Delete the folders of tables that ``materialize`` wrote in this process."""
    for df in tables:
        _, path = _written.pop(id(df), (None, None))
        if path:
            files, folder = _place(df.sparkSession, path)
            files.delete(folder, True)
