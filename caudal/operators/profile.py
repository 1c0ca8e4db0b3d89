"""Column profiles: counts, summary statistics, frequencies and duplicate keys.

Every profile computes all columns in one scan: a single wide aggregation
whose one-row result is unpivoted into one row per column, or an unpivot to
``(column, value)`` pairs aggregated with map-side combine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.functions.numbers import mean_rounded_micros
from caudal.operators.ordering import with_position
from caudal.operators.quantiles import exact_percentiles, quantile_name, unpivot_values

QUARTILES = (0.25, 0.5, 0.75)


def _columns_frame(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """A small table listing the profiled columns, so empty ones still get a row."""
    return df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "coluna string, _ord int")


def null_counts(df: DataFrame, columns: Sequence[str] | None = None, name: str = "nulos") -> DataFrame:
    """Rows where each column is NULL (only NULL counts as missing)."""
    columns = list(columns or df.columns)
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return wide.unpivot([], columns, "coluna", name)


def non_null_counts(df: DataFrame, columns: Sequence[str] | None = None, name: str = "preenchidos") -> DataFrame:
    """Rows where each column holds a value."""
    columns = list(columns or df.columns)
    wide = df.agg(*[F.count(c).alias(c) for c in columns])
    return wide.unpivot([], columns, "coluna", name)


def fill_rates(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Present values per column and their share of all rows (NULL for an empty table)."""
    columns = list(columns or df.columns)
    wide = df.agg(F.count("*").alias("_rows"), *[F.count(c).alias(c) for c in columns])
    return wide.unpivot(["_rows"], columns, "coluna", "preenchidos").select(
        "coluna", "preenchidos", F.try_divide(F.col("preenchidos"), F.col("_rows")).cast("double").alias("taxa")
    )


def columns_with_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The listed columns that have at least one NULL, with their NULL count."""
    return null_counts(df, columns).where(F.col("nulos") > 0)


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per numeric column."""
    columns = list(columns)
    stats = []
    for c in columns:
        x = F.col(c).cast("double")
        stats += [
            F.count(c).alias(f"{c}__contagem"),
            F.avg(x).alias(f"{c}__media"),
            F.stddev_samp(x).alias(f"{c}__desvio"),
            F.min(x).alias(f"{c}__minimo"),
            F.max(x).alias(f"{c}__maximo"),
        ]
    wide = df.agg(*stats)
    basic = wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("coluna"),
                        F.col(f"{c}__contagem").alias("contagem"),
                        F.col(f"{c}__media").alias("media"),
                        F.col(f"{c}__desvio").alias("desvio"),
                        F.col(f"{c}__minimo").alias("minimo"),
                        F.col(f"{c}__maximo").alias("maximo"),
                    )
                    for c in columns
                ]
            )
        ).alias("s")
    ).select("s.*")
    quart = exact_percentiles(unpivot_values(df, columns), ["coluna"], "valor", QUARTILES).select(
        "coluna", *[F.col(quantile_name(p)).alias(a) for p, a in zip(QUARTILES, ("p25", "p50", "p75"))]
    )
    return basic.join(quart, "coluna", "left").select(
        "coluna", "contagem", "media",
        F.when(F.col("contagem") >= 2, F.col("desvio")).alias("desvio"),
        "minimo", "p25", "p50", "p75", "maximo",
    )


def describe_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Present and distinct values, the most frequent value (ties to the smallest) and its count."""
    columns = list(columns)
    counts = (
        unpivot_values(df, columns, "coluna", "valor", cast="string")
        .where(F.col("valor").isNotNull())
        .groupBy("coluna", "valor")
        .count()
    )
    summary = counts.groupBy("coluna").agg(
        F.sum("count").alias("contagem"),
        F.count("*").alias("distintos"),
        F.min_by("valor", F.struct(-F.col("count"), F.col("valor"))).alias("topo"),
        F.max("count").alias("frequencia"),
    )
    return _columns_frame(df, columns).join(summary, "coluna", "left").select(
        "coluna",
        F.coalesce("contagem", F.lit(0)).cast("bigint").alias("contagem"),
        F.coalesce("distintos", F.lit(0)).cast("bigint").alias("distintos"),
        "topo",
        F.col("frequencia").cast("bigint").alias("frequencia"),
    )


def _as_micros(df: DataFrame, column: str):
    dtype = df.schema[column].dataType.typeName()
    if dtype == "date":
        return F.unix_date(F.col(column)).cast("bigint") * F.lit(86400000000)
    return F.unix_micros(F.col(column))


def _micros_to_ts(c):
    return F.timestamp_micros(F.round(c, 0).cast("bigint"))


def describe_temporal(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, min, exact quartiles and max of date/timestamp columns, as instants.

    Dates count as midnight UTC; statistics run on microseconds since the epoch
    and are rounded to the nearest microsecond, halves away from zero.
    """
    columns = list(columns)
    micros = df.select(*[_as_micros(df, c).alias(c) for c in columns])
    stats = []
    for c in columns:
        stats += [
            F.count(c).alias(f"{c}__contagem"),
            mean_rounded_micros(c).alias(f"{c}__media"),
            F.min(c).alias(f"{c}__minimo"),
            F.max(c).alias(f"{c}__maximo"),
        ]
    wide = micros.agg(*stats)
    basic = wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("coluna"),
                        F.col(f"{c}__contagem").alias("contagem"),
                        F.col(f"{c}__media").alias("media"),
                        F.col(f"{c}__minimo").alias("minimo"),
                        F.col(f"{c}__maximo").alias("maximo"),
                    )
                    for c in columns
                ]
            )
        ).alias("s")
    ).select("s.*")
    long = micros.unpivot([], columns, "coluna", "valor")
    quart = exact_percentiles(long, ["coluna"], "valor", QUARTILES)
    return basic.join(quart, "coluna", "left").select(
        "coluna",
        "contagem",
        F.timestamp_micros("media").alias("media"),
        F.timestamp_micros("minimo").alias("minimo"),
        *[_micros_to_ts(F.col(quantile_name(p))).alias(a) for p, a in zip(QUARTILES, ("p25", "p50", "p75"))],
        F.timestamp_micros("maximo").alias("maximo"),
    )


def value_counts(df: DataFrame, column: str, count_name: str = "contagem") -> DataFrame:
    """Frequency of each non-NULL value, most frequent first, ties by value; with position."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias(count_name))
    ranked = with_position(counts, [F.col(count_name).desc(), F.col(column).asc()])
    return ranked.select(F.col("posicao").cast("int").alias("posicao"), column, count_name)


def duplicate_keys(df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]) -> DataFrame:
    """Keys held by two or more rows, with row count and distinct versions (NULLs equal)."""
    keys = list(keys)
    present = df.where(_all_not_null(keys))
    versions = present.groupBy(*keys, *[c for c in version_columns if c not in keys]).agg(F.count("*").alias("_n"))
    return (
        versions.groupBy(*keys)
        .agg(F.sum("_n").cast("bigint").alias("ocorrencias"), F.count("*").cast("bigint").alias("versoes"))
        .where(F.col("ocorrencias") > 1)
    )


def _all_not_null(columns: Sequence[str]):
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond
