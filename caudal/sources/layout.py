"""A table laid out so that filters on either of two columns read few files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.columns import CODE, OBS_DATE
from caudal.operators.ordering import with_position

FILE_ROWS = 10_000


def write_grid(table: DataFrame, root: str, file_rows: int = FILE_ROWS) -> None:
    """Write ``table`` in files of at most ``file_rows`` rows, each a range of reservoirs and of days.

    Rows are cut into stripes by reservoir and each stripe into files by day,
    with about as many stripes as files in a stripe.  A reservoir or a day then
    lies in about the square root of all files.  Stripes hold whole files and
    follow from positions, so a reservoir with very many rows spans several.
    """
    order = [c for c in table.columns if c not in (CODE, OBS_DATE)]
    by_code = with_position(table, [F.col(CODE), F.col(OBS_DATE), *[F.col(c) for c in order]])
    files = math.ceil(by_code.count() / file_rows)
    stripe_rows = file_rows * math.ceil(math.sqrt(files)) if files else file_rows
    striped = by_code.withColumn("faixa", F.floor((F.col("posicao") - 1) / stripe_rows)).drop("posicao")
    by_day = with_position(striped, [F.col("faixa"), F.col(OBS_DATE), F.col(CODE), *[F.col(c) for c in order]])
    numbered = by_day.withColumn("arquivo", F.floor((F.col("posicao") - 1) / file_rows).cast("int"))
    # Each task writes the one file whose number it has.
    numbered.repartitionById(max(files, 1), "arquivo").sortWithinPartitions(OBS_DATE, CODE).select(
        *table.columns).write.parquet(root)


def file_ranges(spark: SparkSession, root: str, schema) -> DataFrame:
    """Rows, reservoirs and days of each file under ``root``."""
    return spark.read.schema(schema).parquet(root).groupBy(F.col("_metadata.file_name").alias("arquivo")).agg(
        F.count("*").alias("linhas"), F.min(CODE).alias("cod_min"), F.max(CODE).alias("cod_max"),
        F.min(OBS_DATE).alias("data_min"), F.max(OBS_DATE).alias("data_max"))
