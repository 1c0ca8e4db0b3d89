"""Unbroken runs of days in reservoir series, and the periods between changes."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.columns import CODE, GROSS, OBS_DATE
from caudal.tables import broadcast_if_small


def low_inflow_spells(trusted: DataFrame) -> DataFrame:
    """Series of consecutive days with gross inflow below the long-term mean, per reservoir.

    A day's values are the means of its complete rows.  The windows run over
    one reservoir's days, not over rows.
    """
    return unbroken_days(
        complete_days(trusted).where("ena < mlt"), F.sum(F.col("mlt") - F.col("ena")).alias("deficit_mwmed"),
        F.min(F.when(F.col("mlt") != 0, 100 * F.col("ena") / F.col("mlt"))).alias("menor_pct_mlt"))


def unbroken_days(days: DataFrame, *measures: Column) -> DataFrame:
    """Series of consecutive days of each reservoir: first and last day, length, and ``measures`` over its days."""
    # Consecutive days keep the same distance from their place in the series.
    place = F.row_number().over(Window.partitionBy(CODE).orderBy(OBS_DATE))
    return days.withColumn("serie", F.date_sub(OBS_DATE, place)).groupBy(CODE, "serie").agg(
        F.min(OBS_DATE).alias("inicio"), F.max(OBS_DATE).alias("fim"), F.count("*").alias("dias"), *measures).drop("serie")


def missing_day_ranges(table: DataFrame) -> DataFrame:
    """Gaps in each reservoir's days, up to the latest day of any reservoir."""
    days = table.where(F.col(CODE).isNotNull() & F.col(OBS_DATE).isNotNull()).select(CODE, OBS_DATE).distinct()
    days = days.checkpoint()
    last = days.agg(F.max(OBS_DATE)).first()[0]
    following = F.lead(OBS_DATE).over(Window.partitionBy(CODE).orderBy(OBS_DATE))
    until = F.coalesce(F.date_sub(following, 1), F.lit(last).cast("date"))
    gaps = days.select(CODE, F.date_add(OBS_DATE, 1).alias("inicio"), until.alias("fim"), following.isNull().alias("ate_o_fim"))
    return gaps.where("inicio <= fim").select(
        CODE, "inicio", "fim", (F.datediff("fim", "inicio") + 1).cast("bigint").alias("dias"), "ate_o_fim")


def composed_upper(names: pa.Array) -> pa.Array:
    """Names in composed Unicode form and upper case, without outer spaces."""
    return pa.array([None if n is None else unicodedata.normalize("NFC", n).upper().strip()
                     for n in names.to_pylist()], pa.string())


def with_normal_names(rows: DataFrame, *columns: str) -> DataFrame:
    """Replace names by their normal form, which is worked out once for each distinct combination of them."""
    normal = F.arrow_udf(composed_upper, "string")
    written = [f"{c}_written" for c in columns]
    names = rows.select(*[F.col(c).alias(w) for c, w in zip(columns, written, strict=True)]).distinct()
    forms = names.select(*written, *[normal(w).alias(c) for c, w in zip(columns, written, strict=True)])
    same = [rows[c].eqNullSafe(forms[w]) for c, w in zip(columns, written, strict=True)]
    kept = [c for c in rows.columns if c not in columns]
    return rows.join(broadcast_if_small(forms), same).select(*[rows[c] for c in kept], *[forms[c] for c in columns])


def reservoir_periods(table: DataFrame) -> DataFrame:
    """Periods during which each reservoir belonged to one basin and subsystem.

    A period ends the day before the next one begins, and the last has no end.
    Where a day has several pairs of names, the smallest counts.
    """
    rows = table.where(F.col(CODE).isNotNull() & F.col(OBS_DATE).isNotNull()).select(
        CODE, OBS_DATE, "nom_bacia", "nom_subsistema").distinct().checkpoint()
    rows = with_normal_names(rows, "nom_bacia", "nom_subsistema")
    rows = rows.where(F.col("nom_bacia").isNotNull() & F.col("nom_subsistema").isNotNull())
    pair = F.struct("nom_bacia", "nom_subsistema")
    days = rows.groupBy(CODE, OBS_DATE).agg(F.min(pair).alias("nomes"))
    series = Window.partitionBy(CODE).orderBy(OBS_DATE)
    starts = days.withColumn("antes", F.lag("nomes").over(series)).where(~F.col("nomes").eqNullSafe(F.col("antes")))
    return starts.select(
        CODE, F.col(OBS_DATE).alias("valido_de"), F.date_sub(F.lead(OBS_DATE).over(series), 1).alias("valido_ate"), "nomes.*")


def daily_means(table: DataFrame, *measures: str) -> DataFrame:
    """Code, day and the mean of each measure over the day's rows; NaN counts as missing, rows without a key are left out."""
    keyed = table.where(F.col(CODE).isNotNull() & F.col(OBS_DATE).isNotNull())
    return keyed.groupBy(CODE, OBS_DATE).agg(*[F.avg(F.when(~F.isnan(m), F.col(m))).alias(m) for m in measures])


def complete_days(table: DataFrame) -> DataFrame:
    """Code, day, gross inflow (``ena``) and long-term mean (``mlt``), over the day's rows that have both."""
    rows = table.where(F.col(CODE).isNotNull() & F.col(OBS_DATE).isNotNull())
    for measure in (GROSS, "mlt_ena"):
        rows = rows.where(F.col(measure).isNotNull() & ~F.isnan(measure))
    return rows.groupBy(CODE, OBS_DATE).agg(F.avg(GROSS).alias("ena"), F.avg("mlt_ena").alias("mlt"))
