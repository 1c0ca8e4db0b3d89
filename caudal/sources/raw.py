"""The raw landing layer: all-text Parquet files under ``dt=<ingest day>`` folders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.columns import INGEST_DAY, LANDED_COLUMNS, LANDED_SCHEMA
from caudal.sources.sinks import write_partitioned


def stringify_columns(df: DataFrame) -> DataFrame:
    """Every column cast to text; NULL stays NULL, and NaN becomes NULL."""
    out = []
    for name, kind in df.dtypes:
        value = F.when(~F.isnan(name), F.col(name)) if kind in ("double", "float") else F.col(name)
        out.append(value.cast("string").alias(name))
    return df.select(*out)


def _with_file(landed: DataFrame) -> DataFrame:
    """The landed columns; a row that names no source file gets the file it lies in."""
    return landed.withColumn("source_file", F.coalesce("source_file", "_metadata.file_path")).select(*LANDED_COLUMNS)


def land_rows(landed: DataFrame, root: str, append: bool = False) -> None:
    """Write landed rows (with their ``dt`` and ``source_file``) into ``dt=`` folders.

    With ``append`` the files are added next to those already landed.
    """
    write_partitioned(landed.select(*LANDED_COLUMNS), root, INGEST_DAY, ["source_file"],
                      mode="append" if append else "errorifexists")


def scan_raw_table(spark: SparkSession, root: str) -> DataFrame:
    """All landed files as one text table; ``dt`` comes from the folder names."""
    return _with_file(spark.read.schema(LANDED_SCHEMA).option("basePath", root).parquet(root))


def scan_raw_days(spark: SparkSession, root: str, days) -> DataFrame:
    """The landed files of the given ingest days only.

    Only the named ``dt=`` folders are listed, so a daily job never lists the
    whole history of the raw layer.
    """
    days = sorted({d.isoformat() if isinstance(d, dt.date) else str(d) for d in days})
    if not days:
        return spark.createDataFrame([], LANDED_SCHEMA)
    paths = [f"{root.rstrip('/')}/{INGEST_DAY}={d}" for d in days]
    return _with_file(spark.read.schema(LANDED_SCHEMA).option("basePath", root).parquet(*paths))


def raw_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed files as a stream: each new file under ``root`` is read once."""
    reader = spark.readStream.schema(LANDED_SCHEMA).option("basePath", root)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _with_file(reader.parquet(root))
