"""The publisher's resource catalog: flattening and per-year file selection.

A catalog document lists resources (``id``, ``name``, ``url``, ``format``) in
publication order.  Selection keeps the supported formats, derives the year a
file covers from its file name, and picks one file per year: the last
Parquet listed, otherwise the first CSV.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SUPPORTED_FORMATS = ("PARQUET", "CSV")
# The year token: the text after the last '_' of the file name, digits only.
YEAR_TOKEN_PATTERN = r"^[0-9]+\z"


def catalog_resources(snapshots: DataFrame) -> DataFrame:
    """One row per listed resource with its 0-based position in the list.

    A document whose ``result`` or ``resources`` is NULL contributes no rows.
    """
    return snapshots.select(
        "snapshot_id", F.posexplode("result.resources").alias("posicao", "r")
    ).select(
        "snapshot_id",
        F.col("posicao").cast("int").alias("posicao"),
        F.col("r.id").alias("id"),
        F.col("r.name").alias("name"),
        F.col("r.url").alias("url"),
        F.col("r.format").alias("format"),
    )


def resource_year(url_col="url"):
    """Year of a resource from its URL, or NULL when the file name carries none.

    The file name is the text after the last '/', with every '.csv' and
    '.parquet' removed (case-sensitive); the year is the first four digits of
    the token after the last '_', which must be all digits.
    """
    name = F.substring_index(F.col(url_col), "/", -1)
    stem = F.replace(F.replace(name, F.lit(".csv"), F.lit("")), F.lit(".parquet"), F.lit(""))
    token = F.substring_index(stem, "_", -1)
    return F.when(token.rlike(YEAR_TOKEN_PATTERN), F.substring(token, 1, 4).try_cast("int"))


def supported_resource_years(resources: DataFrame) -> DataFrame:
    """Resources in a supported format, with upper-cased ``formato`` and the ``ano`` they cover."""
    fmt = F.upper(F.col("format"))
    return (
        resources.where(fmt.isin(*SUPPORTED_FORMATS))
        .withColumn("ano", resource_year())
        .where(F.col("ano").isNotNull())
        .select("snapshot_id", "posicao", "id", fmt.alias("formato"), "ano")
    )


def check_range(start: dt.date, end: dt.date) -> None:
    if start > end:
        raise ValueError(f"start {start} is after end {end}")


def best_resource_per_year(resources: DataFrame, snapshot_id: int, start: dt.date, end: dt.date) -> DataFrame:
    """One resource per year of ``[start.year, end.year]`` for one catalog snapshot."""
    check_range(start, end)
    listed = resources.where(F.col("snapshot_id") == F.lit(snapshot_id))
    candidates = supported_resource_years(listed).where(F.col("ano").between(start.year, end.year))
    is_parquet = F.col("formato") == "PARQUET"
    rank = Window.partitionBy("snapshot_id", "ano").orderBy(
        is_parquet.desc(), F.when(is_parquet, -F.col("posicao")).otherwise(F.col("posicao"))
    )
    chosen = candidates.withColumn("_rn", F.row_number().over(rank)).where(F.col("_rn") == 1)
    return chosen.drop("id").join(listed, ["snapshot_id", "posicao"]).select(
        "ano", "posicao", "id", "name", "url", "format"
    )
