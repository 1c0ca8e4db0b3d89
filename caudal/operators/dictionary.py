"""Data-dictionary checks for the stored-energy (EAR) and historical tables.

Each rule is a column predicate, so a row's violations are one array
expression evaluated in the scan, and the loaders split loaded from
quarantined rows with the same predicates before writing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caudal.columns import (
    CODE, EAR_DESCRIPTIVE, EAR_DOUBLE_COLUMNS, EAR_REQUIRED, EAR_TEXT_LIMITS,
)


def null_required(required: Sequence[str]):
    """Sorted names of the required columns that are NULL in a row."""
    names = sorted(required)
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in names]))


def ear_violations():
    """Sorted names of the dictionary rules a stored-energy row breaks."""
    rules = [F.when(F.col(c).isNull(), F.lit(f"nulo:{c}")) for c in EAR_REQUIRED]
    rules.append(F.when(F.col(CODE) <= 0, F.lit("codigo_nao_positivo")))
    rules += [F.when(F.col(c) < 0, F.lit(f"negativo:{c}")) for c in EAR_DOUBLE_COLUMNS]
    rules += [F.when(F.char_length(c) > n, F.lit(f"longo:{c}")) for c, n in EAR_TEXT_LIMITS.items()]
    return F.array_sort(F.array_compact(F.array(*rules)))


def rule_violations(ear: DataFrame) -> DataFrame:
    """Rows breaking at least one rule, with the broken rule names."""
    return (
        ear.select("ear_data", CODE, "nom_reservatorio", ear_violations().alias("violacoes"))
        .where(F.size("violacoes") > 0)
    )


def check_required(df: DataFrame, required: Sequence[str], flag: str = "carregado",
                   nulls: str | None = None) -> DataFrame:
    """Flag rows whose required columns are all present; optionally list the NULL ones."""
    missing = null_required(required)
    out = df.withColumn(flag, F.size(missing) == 0)
    if nulls:
        out = out.withColumn(nulls, missing)
    return out


def ear_with_lineage(ear: DataFrame, load_time: dt.datetime, source_name: str = "ear_daily") -> DataFrame:
    """Fill missing lineage: the source name and the load time."""
    return ear.withColumns({
        "file_source": F.coalesce(F.col("file_source"), F.lit(source_name)),
        "ingestion_timestamp": F.coalesce(F.col("ingestion_timestamp"), F.lit(load_time).cast("timestamp")),
    })


def time_coverage(ear: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per reservoir: first and last day, rows, rows without a day, rows outside the period."""
    d = F.col("ear_data")
    return ear.where(F.col(CODE).isNotNull()).groupBy(CODE).agg(
        F.min(d).alias("primeira_data"),
        F.max(d).alias("ultima_data"),
        F.count("*").cast("bigint").alias("linhas"),
        F.count_if(d.isNull()).cast("bigint").alias("sem_data"),
        F.count_if((d < F.lit(start)) | (d > F.lit(end))).cast("bigint").alias("fora_periodo"),
    )


def cross_year_changes(ear: DataFrame, attributes: Sequence[str] = EAR_DESCRIPTIVE) -> DataFrame:
    """Reservoir-years that follow a skipped year or whose descriptive sets changed.

    Attributes are reduced to sorted distinct sets per (code, year) first, so
    the window that compares consecutive years runs over one small row per
    reservoir-year.
    """
    attributes = sorted(attributes)
    per_year = ear.where(F.col(CODE).isNotNull() & F.col("ear_data").isNotNull()).groupBy(
        CODE, F.year("ear_data").alias("ano")
    ).agg(*[F.array_sort(F.collect_set(a)).alias(a) for a in attributes])
    w = Window.partitionBy(CODE).orderBy("ano")
    prev = per_year.select(
        CODE, "ano",
        F.lag("ano").over(w).alias("ano_anterior"),
        *[F.col(a) for a in attributes],
        *[F.lag(a).over(w).alias(f"_prev_{a}") for a in attributes],
    )
    changed = F.array_compact(
        F.array(*[F.when(F.col(a) != F.col(f"_prev_{a}"), F.lit(a)) for a in attributes])
    )
    return (
        prev.where(F.col("ano_anterior").isNotNull())
        .select(
            CODE,
            F.col("ano").cast("int").alias("ano"),
            F.col("ano_anterior").cast("int").alias("ano_anterior"),
            (F.col("ano_anterior") < F.col("ano") - 1).alias("pula_ano"),
            changed.alias("atributos_alterados"),
        )
        .where(F.col("pula_ano") | (F.size("atributos_alterados") > 0))
    )

