"""Table writers: partitioned Parquet tables, CSV exports and numbered sheets."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from caudal.columns import PROCESSING_DATE, TRUSTED_COLUMNS, TRUSTED_SCHEMA
from caudal.tables import list_children, rename_path


SMALLEST_TASK = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


@contextmanager
def several_writers(spark: SparkSession) -> Iterator[None]:
    """Let tasks of 64 kB stay apart while a table is written; the session's setting comes back afterwards.

    What a small table with many partitions costs is its number of files, which
    a single task would write one after another.  Larger inputs fill larger
    tasks in any case.
    """
    before = spark.conf.get(SMALLEST_TASK)
    spark.conf.set(SMALLEST_TASK, "64k")
    try:
        yield
    finally:
        spark.conf.set(SMALLEST_TASK, before)


def write_partitioned(df: DataFrame, root: str, partition_by: str | Sequence[str], sort_cols: Sequence[str] = (),
                      dynamic: bool = False, mode: str = "errorifexists") -> None:
    """Write ``df`` partitioned by one or more columns.

    By default the target must not exist yet.  ``dynamic`` replaces exactly
    the partitions ``df`` holds rows for (the upsert and per-day outputs);
    ``mode="append"`` adds files.

    Rows of a partition come together, and adaptive execution splits one that
    holds a large share of the rows over several writers, from the sizes it has
    measured, without a sampling pass.  Rows are sorted inside each task, which
    keeps Parquet row-group statistics tight.
    """
    columns = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    balanced = df.hint("rebalance", *map(F.col, columns)).sortWithinPartitions(*columns, *sort_cols)
    writer = balanced.write.mode("overwrite" if dynamic else mode).partitionBy(*columns)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    with several_writers(df.sparkSession):
        writer.parquet(root)


def write_trusted_table(df: DataFrame, root: str, mode: str = "errorifexists") -> None:
    """Create the typed trusted table (or replace it with ``mode="overwrite"``), by processing date.

    Within each partition rows are sorted by observation day and code, so
    Parquet row-group statistics let date-range queries skip data.
    """
    write_partitioned(df.select(*TRUSTED_COLUMNS), root, PROCESSING_DATE, ["ena_data", "cod_resplanejamento"],
                      mode=mode)


def overwrite_partitions(df: DataFrame, root: str, partition_col: str, sort_cols: Sequence[str] = ()) -> None:
    """Replace only the partitions of ``root`` that ``df`` holds rows for."""
    write_partitioned(df, root, partition_col, sort_cols, dynamic=True)


def read_trusted_table(spark: SparkSession, root: str) -> DataFrame:
    """The trusted table in its column order, with its known schema (an empty table reads as no rows)."""
    return spark.read.schema(TRUSTED_SCHEMA).parquet(root).select(*TRUSTED_COLUMNS)


def write_clustered_table(df: DataFrame, root: str, date_col: str, cluster_by: Sequence[str] = ()) -> None:
    """Daily partitions; rows sorted by ``cluster_by`` inside each day.

    Writers take ranges of (day, cluster columns), so one busy day is written
    by several tasks instead of a single one.
    """
    write_partitioned(df, root, date_col, cluster_by)


def _csv_writer(df: DataFrame, sep: str, mode: str) -> DataFrameWriter:
    """CSV with a header row and text as it is, outer spaces included."""
    return (
        df.write.mode(mode)
        .option("header", True)
        .option("sep", sep)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .option("timeZone", "UTC")
    )


def write_csv(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists") -> None:
    """CSV export with a header row and no index column; text is written untrimmed."""
    _csv_writer(df, sep, mode).csv(path)


def write_sheets(df: DataFrame, root: str, sheet_col: str = "sheet", line_col: str = "linha",
                 prefix: str = "Sheet_", rename: bool = True, in_ranges: bool = False) -> list[str]:
    """Write one CSV folder per sheet number, named ``Sheet_1``, ``Sheet_2``, ...

    Rows follow ``line_col`` through the files of a sheet; the column itself is
    not written.  ``in_ranges`` says that the partitions of ``df`` already hold
    ascending ranges of lines, as after ``with_position``, which saves a shuffle.  The partition folders are renamed afterwards, a metadata
    operation per sheet on HDFS-like stores.  Where a rename copies data
    (object stores), pass ``rename=False`` to keep the ``sheet=N`` folders.
    """
    if not in_ranges:
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartitionByRange(tasks, sheet_col, line_col)
    ordered = df.sortWithinPartitions(sheet_col, line_col)
    _csv_writer(ordered.drop(line_col), ",", "errorifexists").partitionBy(sheet_col).csv(root)
    names = []
    for child in list_children(df.sparkSession, root):
        if child.startswith(f"{sheet_col}="):
            name = f"{prefix}{child.split('=', 1)[1]}" if rename else child
            if rename:
                rename_path(df.sparkSession, f"{root}/{child}", f"{root}/{name}")
            names.append(name)
    return sorted(names, key=lambda n: int(n.rsplit("_", 1)[-1].split("=")[-1]))
