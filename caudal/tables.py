"""Locating input tables and per-run work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a folder of Parquet tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def work_root(spark: SparkSession) -> str:
    """Shared folder for staged and written tables.

    Uses the cluster's ``spark.checkpoint.dir`` so that staged data lives on
    storage every executor can reach.  Only a local-mode session without that
    setting gets a fresh temporary folder, which is then registered as the
    checkpoint folder too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="caudal-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register the work root as checkpoint folder when none is set."""
    root = work_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the work root."""
    root = work_root(spark)
    path = f"{root}/caudal/{job}/{uuid.uuid4().hex}"
    make_folder(spark, path)
    return path


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder unless it exists."""
    p, fs = _hadoop_path(spark, path)
    fs.mkdirs(p)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on any Hadoop-compatible file system."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created earlier in the same run (staging data)."""
    p, fs = _hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def rename_path(spark: SparkSession, src: str, dst: str) -> None:
    """Rename a file or folder within one file system (a metadata operation)."""
    ps, fs = _hadoop_path(spark, src)
    pd, _ = _hadoop_path(spark, dst)
    if not fs.rename(ps, pd):
        raise OSError(f"could not rename {src} to {dst}")


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    p, fs = _hadoop_path(spark, path)
    fs.create(p, True).close()


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder."""
    p, fs = _hadoop_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)]


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when the scan yields fewer tasks than cores.

    A table stored as one large row group scans in a single task, which would
    run CPU-heavy per-row parsing serially; a round-robin repartition fixes
    that.  Inputs that already split into enough tasks are left untouched, so
    large tables pay no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_landed(spark: SparkSession, tables_dir: str, name: str = "ena_landed") -> DataFrame:
    """The landed raw table, spread over the cores for per-row parsing."""
    return spread_small_input(read_table(spark, tables_dir, name))


# Largest side, in rows, that is broadcast after counting it.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when a count shows at most ``max_rows`` rows.

    Used for per-group statistics joined back to their rows: broadcasting
    keeps a hot group's rows where they are instead of sending them to one
    join task.  A larger side is left to the planner (sort-merge join).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
