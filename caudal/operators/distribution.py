"""Box-plot statistics and outliers per group.

Quartiles are exact (see ``quantiles.exact_percentiles``).  The whiskers need
one more pass: the per-group fences (one row per group) are joined back to
the values and a conditional min/max finds the furthest value inside them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.columns import CODE, GROSS, OBS_DATE
from caudal.operators.quantiles import approx_percentiles, exact_percentiles, quantile_name
from caudal.tables import broadcast_if_small, ensure_checkpoint_dir

QUARTILES = (0.25, 0.5, 0.75)


def quartiles(df: DataFrame, group: str, measure: str, approximate: bool = False,
              accuracy: int = 10000) -> DataFrame:
    """Per non-NULL group: ``n``, ``q1``, ``mediana``, ``q3`` of its non-NULL values."""
    src = df.where(F.col(group).isNotNull())
    if approximate:
        q = approx_percentiles(src, [group], measure, QUARTILES, accuracy)
    else:
        q = exact_percentiles(src, [group], measure, QUARTILES)
    names = [quantile_name(p) for p in QUARTILES]
    return q.select(
        group,
        F.col("n").cast("bigint").alias("n"),
        *[F.col(n).alias(a) for n, a in zip(names, ("q1", "mediana", "q3"))],
    )


def box_stats(df: DataFrame, group: str = "nom_bacia", measure: str = GROSS) -> DataFrame:
    """Quartiles, IQR and whiskers at 1.5 IQR per group.

    The lower whisker is the smallest value at or above ``q1 - 1.5 * iqr``,
    never above ``q1``; the upper whisker mirrors it at ``q3``.
    """
    # One row per group, needed twice.
    q = quartiles(df, group, measure).withColumn("iqr", F.col("q3") - F.col("q1")).checkpoint()
    fences = q.select(
        group,
        (F.col("q1") - 1.5 * F.col("iqr")).alias("_low"),
        (F.col("q3") + 1.5 * F.col("iqr")).alias("_high"),
    )
    v = F.col(measure)
    reach = (
        df.where(F.col(group).isNotNull() & v.isNotNull())
        .select(group, measure)
        .join(broadcast_if_small(fences), group)
        .groupBy(group)
        .agg(
            F.min(F.when(v >= F.col("_low"), v)).alias("_wlow"),
            F.max(F.when(v <= F.col("_high"), v)).alias("_whigh"),
        )
    )
    return q.join(reach, group).select(
        group, "n", "q1", "mediana", "q3", "iqr",
        F.least("_wlow", "q1").alias("bigode_inferior"),
        F.greatest("_whigh", "q3").alias("bigode_superior"),
    )


def box_outliers(df: DataFrame, stats: DataFrame, group: str = "nom_bacia", measure: str = GROSS) -> DataFrame:
    """Rows whose value lies strictly outside their group's whiskers, with the side."""
    v = F.col(measure)
    ensure_checkpoint_dir(df.sparkSession)
    whiskers = stats.select(group, "bigode_inferior", "bigode_superior").checkpoint()
    return (
        df.where(F.col(group).isNotNull() & v.isNotNull())
        .select(group, CODE, OBS_DATE, measure)
        .join(broadcast_if_small(whiskers), group)
        .where((v < F.col("bigode_inferior")) | (v > F.col("bigode_superior")))
        .select(
            group, CODE, OBS_DATE, measure,
            F.when(v < F.col("bigode_inferior"), F.lit("inferior")).otherwise(F.lit("superior")).alias("lado"),
        )
    )
