"""Readers for source files on storage (as opposed to downloaded bodies).

Yearly source files are ``;``-separated CSV with a decimal comma, either
UTF-8 with the header on line 1 or Latin-1 with a title line before the
header, or Parquet with an embedded schema.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caudal.columns import RAW_COLUMNS


def _paths(paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def scan_csv(spark: SparkSession, paths, schema: T.StructType | None = None, sep: str = ";",
             encoding: str = "UTF-8", infer: bool = True) -> DataFrame:
    """CSV files with the header on line 1.

    With a schema the fields are read as declared; without one, types are
    inferred (``infer``) or every field is text.
    """
    reader = spark.read.option("header", True).option("sep", sep).option("encoding", encoding)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer)
    return reader.csv(_paths(paths))


def scan_csv_preamble(spark: SparkSession, paths, columns: Sequence[str] = RAW_COLUMNS, sep: str = ";",
                      encoding: str = "ISO-8859-1") -> DataFrame:
    """CSV files with a title on line 1 and the header on line 2, all fields as text.

    Spark takes line 1 of every file as its header and drops it, so the real
    header arrives as a data row; a file is kept only when that row names
    exactly ``columns``, and the row itself is removed.  Empty fields are NULL.
    """
    columns = list(columns)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    rows = (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("mode", "PERMISSIVE")
        .csv(_paths(paths))
        .withColumn("_file", F.col("_metadata.file_path"))
    )
    is_header = F.lit(True)
    for c in columns:
        is_header = is_header & (F.col(c) == F.lit(c))
    is_header = F.coalesce(is_header, F.lit(False))  # a record of empty fields is no header
    headed = rows.where(is_header).select("_file").distinct()
    return rows.join(headed, "_file", "left_semi").where(~is_header).drop("_file")


def scan_parquet(spark: SparkSession, paths) -> DataFrame:
    """Parquet files read with their embedded schema."""
    return spark.read.parquet(*_paths(paths))


def add_lineage(df: DataFrame, ingested_at: dt.datetime) -> DataFrame:
    """Add ``file_source`` (the file each row came from) and ``ingestion_timestamp``."""
    return df.withColumns({
        "file_source": F.col("_metadata.file_name"),
        "ingestion_timestamp": F.lit(ingested_at).cast("timestamp"),
    })
