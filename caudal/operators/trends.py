"""Trend, seasonality and annual-peak views of the daily inflow table.

All are single aggregations: Spark runs a partial aggregate in every scan task
and shuffles only one small record per group and task, so they scale with the
number of groups, not rows.  Rows with a NULL grouping key are dropped first,
as the dashboards never show an unnamed group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caudal.columns import GROSS, OBS_DATE, STORABLE
from caudal.functions.calendar import month_start


def monthly_mean(df: DataFrame, group: str, measure: str = GROSS, out: str = "ena_bruta_media") -> DataFrame:
    """Unweighted mean of ``measure`` per calendar month (``mes_ano``) and ``group``.

    Every row counts, repeats included; months without rows do not appear.
    """
    return (
        df.where(F.col(OBS_DATE).isNotNull() & F.col(group).isNotNull())
        .groupBy(month_start(OBS_DATE).alias("mes_ano"), F.col(group))
        .agg(F.avg(measure).alias(out))
    )


def month_of_year_mean(df: DataFrame, measure: str, out: str) -> DataFrame:
    """Mean of ``measure`` per month number 1-12, pooling all years and groups."""
    return (
        df.where(F.col(OBS_DATE).isNotNull())
        .groupBy(F.month(OBS_DATE).alias("mes"))
        .agg(F.avg(measure).alias(out))
    )


def annual_max(df: DataFrame, group: str = "nom_bacia", measures=(GROSS, STORABLE),
               outs=("max_ena_bruta", "max_ena_armazenavel")) -> DataFrame:
    """Largest value of each measure per ``group`` and year, each taken independently."""
    return (
        df.where(F.col(group).isNotNull() & F.col(OBS_DATE).isNotNull())
        .groupBy(F.col(group), F.year(OBS_DATE).alias("ano"))
        .agg(*[F.max(m).alias(o) for m, o in zip(measures, outs)])
    )


def mean_annual_max(annual: DataFrame, group: str = "nom_bacia") -> DataFrame:
    """Mean over years of each group's annual maxima, every year weighted once."""
    return annual.groupBy(group).agg(
        F.count("*").alias("anos"),
        F.avg("max_ena_bruta").alias("media_max_ena_bruta"),
        F.avg("max_ena_armazenavel").alias("media_max_ena_armazenavel"),
    )


RANK_MEASURES = {"bruta": "media_max_ena_bruta", "armazenavel": "media_max_ena_armazenavel"}


def rank_groups(means: DataFrame, medida: str, group: str = "nom_bacia") -> DataFrame:
    """Rank groups by mean annual maximum, highest first, NULLs last, ties by name.

    The input has one row per group (one per basin), so the single ordered
    window here is over a table whose size is the number of groups.
    """
    if medida not in RANK_MEASURES:
        raise ValueError(f"medida must be one of {sorted(RANK_MEASURES)}, got {medida!r}")
    order = [F.col("valor").desc_nulls_last(), F.col(group).asc_nulls_last()]
    return (
        means.select(F.col(group), F.col(RANK_MEASURES[medida]).alias("valor"))
        .withColumn("posicao", F.row_number().over(Window.orderBy(*order)))
        .select("posicao", group, "valor")
    )


def series_by_group(df: DataFrame, group: str = "nom_bacia", measures=(GROSS,)) -> DataFrame:
    """Date, group and measures for every row, not aggregated (one point per row)."""
    return df.where(F.col(group).isNotNull() & F.col(OBS_DATE).isNotNull()).select(
        group, OBS_DATE, *measures
    )
