"""Replace partitions of a table so that a crash never leaves it half replaced.

Overwriting partitions deletes folders before it moves the new ones in.  The
new rows and the list of partitions are therefore written beside the table
first, under ``<table>.swap``.  A job that finds a complete list there applies
it again before it reads the table; an incomplete one has changed nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from caudal.columns import PROCESSING_DATE, TRUSTED_SCHEMA
from caudal.sources.sinks import overwrite_partitions, write_partitioned
from caudal.tables import create_marker, list_children, path_exists, remove_own_folder

SORTED_BY = ("ena_data", "cod_resplanejamento")


def swap_folder(table_root: str) -> str:
    return f"{table_root.rstrip('/')}.swap"


def stage_partitions(rows: DataFrame, table_root: str, days: Iterable[dt.date],
                     sort_cols: Sequence[str] = SORTED_BY) -> str:
    """Write the new rows of the processing days, then the list of days that makes them valid."""
    spark = rows.sparkSession
    folder = f"{swap_folder(table_root)}/{uuid.uuid4().hex}"
    write_partitioned(rows, f"{folder}/rows", PROCESSING_DATE, sort_cols)
    listed = spark.createDataFrame([(day,) for day in sorted(days)], f"{PROCESSING_DATE} date")
    listed.coalesce(1).write.parquet(f"{folder}/days")
    return folder


def apply_staged(spark: SparkSession, folder: str, table_root: str) -> None:
    """Put staged partitions in place; days without rows become empty.  Repeating it changes nothing."""
    staged = spark.read.schema(TRUSTED_SCHEMA).parquet(f"{folder}/rows")
    overwrite_partitions(staged, table_root, PROCESSING_DATE, ["ena_data"])
    days = spark.read.parquet(f"{folder}/days")
    # One value per processing day, and only for days that lost every row.
    emptied = days.join(staged.select(PROCESSING_DATE).distinct(), PROCESSING_DATE, "left_anti").collect()
    empty = spark.createDataFrame([], T.StructType([f for f in TRUSTED_SCHEMA.fields if f.name != PROCESSING_DATE]))
    for row in emptied:
        empty.write.mode("overwrite").parquet(f"{table_root}/{PROCESSING_DATE}={row[0].isoformat()}")


def finish_swap(spark: SparkSession, table_root: str) -> None:
    """Complete what an interrupted run has staged; call it before reading the table."""
    root = swap_folder(table_root)
    if not path_exists(spark, root):
        return
    for name in list_children(spark, root):
        folder = f"{root}/{name}"
        if path_exists(spark, f"{folder}/days/_SUCCESS") and not path_exists(spark, f"{folder}/done"):
            apply_staged(spark, folder, table_root)
            create_marker(spark, f"{folder}/done")


def replace_partitions(rows: DataFrame, table_root: str, days: Iterable[dt.date]) -> None:
    """Replace the given processing days of the trusted table by ``rows``."""
    spark = rows.sparkSession
    folder = stage_partitions(rows, table_root, days)
    apply_staged(spark, folder, table_root)
    create_marker(spark, f"{folder}/done")
    remove_own_folder(spark, folder)
