"""Typing and profiling of landed raw rows.

Landed rows are all text, exactly as the sources delivered them.  ``type_rows``
applies the parsing rules column by column in one projection, dropping
nothing: malformed values become NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caudal.columns import (
    CODE, INGEST_DAY, KEY, MEASURES, OBS_DATE, RAW_COLUMNS, SOURCE_FILE, SUBSYSTEM_ID,
    TRUSTED_DATA_COLUMNS,
)
from caudal.functions.parse import parse_date_strict, parse_integer, parse_measure


def typed_column(name: str):
    """The typed expression of one raw column."""
    if name in (CODE, SUBSYSTEM_ID):
        return parse_integer(name).alias(name)
    if name == OBS_DATE:
        return parse_date_strict(name).alias(name)
    if name in MEASURES:
        return parse_measure(name).alias(name)
    if name == INGEST_DAY:
        return F.col(name).try_cast("date").alias(name)
    return F.col(name)


def type_rows(landed: DataFrame) -> DataFrame:
    """Typed landed rows in raw column order, with ``dt`` as a date and ``source_file`` kept."""
    extra = [c for c in (INGEST_DAY, SOURCE_FILE) if c in landed.columns]
    return landed.select(*[typed_column(c) for c in [*RAW_COLUMNS, *extra]])


def with_keys(typed: DataFrame) -> DataFrame:
    """Typed rows whose reservoir code and observation day are both present."""
    return typed.where(F.col(CODE).isNotNull() & F.col(OBS_DATE).isNotNull())


OTHER_TYPED = [c for c in TRUSTED_DATA_COLUMNS if c not in KEY]


def file_inventory(landed: DataFrame) -> DataFrame:
    """Per landed file: ingest day, source year, format, rows and exact repeated rows."""
    cols = landed.columns
    versions = landed.groupBy(*cols).agg(F.count("*").alias("_n"))
    name = F.regexp_extract(F.col(SOURCE_FILE), r"([^/]*)$", 1)
    return (
        versions.groupBy(SOURCE_FILE)
        .agg(
            F.min(F.col(INGEST_DAY).try_cast("date")).alias("dt"),
            F.sum("_n").cast("bigint").alias("linhas"),
            (F.sum("_n") - F.count("*")).cast("bigint").alias("linhas_repetidas"),
        )
        .select(
            SOURCE_FILE,
            "dt",
            F.regexp_extract(name, r"([0-9]{4})\.[A-Za-z]+$", 1).try_cast("int").alias("ano_origem"),
            F.lower(F.regexp_extract(name, r"\.([A-Za-z]+)$", 1)).alias("formato"),
            "linhas",
            "linhas_repetidas",
        )
    )


def key_versions(typed: DataFrame) -> DataFrame:
    """Per reservoir-day: landings, days, first/last day, versions, and a last-day change flag.

    One shuffle by key, then narrow steps only: a version's first landing day
    is marked with a window per (key, version), each ingest day is summarised
    per key, and one window per key (ordered by day, newest first) yields the
    totals and the previous day's versions.  A key's rows are its landings, a
    small group even for the busiest reservoir.
    """
    rows = with_keys(typed).repartition(*KEY)
    per_version_day = rows.groupBy(*KEY, INGEST_DAY, *OTHER_TYPED).agg(F.count("*").alias("_n"))
    first_seen = Window.partitionBy(*KEY, *OTHER_TYPED).orderBy(INGEST_DAY)
    marked = per_version_day.withColumn("_new", (F.row_number().over(first_seen) == 1).cast("int"))
    per_day = marked.groupBy(*KEY, INGEST_DAY).agg(
        F.sum("_n").alias("_rows"),
        F.count("*").alias("_versions"),
        F.first(F.struct(*OTHER_TYPED)).alias("_version"),
        F.sum("_new").alias("_new_versions"),
    )
    key = Window.partitionBy(*KEY)
    newest = key.orderBy(F.col(INGEST_DAY).desc())
    summarised = per_day.select(
        *KEY,
        F.row_number().over(newest).alias("_rn"),
        F.sum("_rows").over(key).cast("bigint").alias("landings"),
        F.count("*").over(key).cast("bigint").alias("dias"),
        F.min(INGEST_DAY).over(key).alias("primeiro_dt"),
        F.max(INGEST_DAY).over(key).alias("ultimo_dt"),
        F.sum("_new_versions").over(key).cast("bigint").alias("versoes"),
        F.col("_versions").alias("_lv"),
        F.lead("_versions").over(newest).alias("_pv"),
        F.col("_version").alias("_last"),
        F.lead("_version").over(newest).alias("_prev"),
    )
    changed = (F.col("_lv") == 1) & (F.col("_pv") == 1) & ~F.col("_last").eqNullSafe(F.col("_prev"))
    return summarised.where(F.col("_rn") == 1).select(
        *KEY, "landings", "dias", "primeiro_dt", "ultimo_dt", "versoes",
        F.coalesce(changed, F.lit(False)).alias("alterado_no_ultimo"),
    )


def landing_lag(typed: DataFrame) -> DataFrame:
    """Distribution of days between observation and first landing of each reservoir-day."""
    first = with_keys(typed).groupBy(*KEY).agg(F.min(INGEST_DAY).alias("_first"))
    return (
        first.select(F.datediff("_first", OBS_DATE).alias("atraso"))
        .groupBy("atraso")
        .agg(F.count("*").cast("bigint").alias("chaves"))
    )
