"""Folders for intermediate tables.

Iterative jobs write every completed iterate as a parquet table, which cuts the lineage, keeps
the plan of each step independent of the step count and lets a job survive lost executors. Those
tables live under the shared folder the session names in ``spark.checkpoint.dir``; on a cluster
that is a distributed file system, never a machine-local folder.

File system calls go through Hadoop's ``FileSystem`` of the running session, so the same code
works for local paths, HDFS and object stores.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, as configured on the session."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder that every executor can reach"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name under the scratch root; nothing is created yet."""
    return f"{scratch_root(spark)}/linkrank/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the scratch root and read it back."""
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete_table(spark: SparkSession, path: str) -> bool:
    """True when a Spark write finished and committed the table at ``path``."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def remove_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path``; empty when it does not exist."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]
