"""Exact and approximate quantiles that stay distributed.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, and its final merge for a group runs in a single task, so
a column or a hot group holding a third of a 100 TB table would not fit.  The
exact method here instead counts each ``(group, value)``, deals the counts into
ranges, which splits even a single hot group across many tasks, freezes this
layout with a checkpoint, and finds the wanted ranks from the ranges' totals.
Only the ranges that hold them are sorted.

Interpolation is linear between order statistics at position ``p * (n - 1)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caudal.tables import broadcast_if_small, ensure_checkpoint_dir


def _prob_name(p: float) -> str:
    return f"q{int(round(p * 1000)):04d}"


def exact_percentiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    probs: Sequence[float],
) -> DataFrame:
    """Per group: ``n`` and one column per probability (named by ``quantile_name``).

    NULL values are ignored; groups with no value do not appear.  Values are
    counted and dealt into ranges, so no group is ever gathered in one task.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    requested = list(groups)
    # A whole-table quantile is a single group with a constant key.
    groups = requested or ["_all"]
    source = df if requested else df.withColumn("_all", F.lit(0))
    vals = source.where(F.col(value).isNotNull()).select(*groups, F.col(value).cast("double").alias("_v"))
    # Equal values are counted before anything is sorted, so a value that fills
    # much of a group is one record.
    counted = (
        vals.groupBy(*groups, "_v").agg(F.count("*").alias("_cnt"))
        .repartitionByRange(*groups, "_v")
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    # One row per (group, partition) piece: tiny next to the data.
    pieces = counted.groupBy(*groups, "_pid").agg(F.sum("_cnt").alias("_cnt"))
    by_group = Window.partitionBy(*groups)
    pieces = pieces.withColumn(
        "_before", F.sum("_cnt").over(by_group.orderBy("_pid")) - F.col("_cnt")
    ).withColumn("_n", F.sum("_cnt").over(by_group))

    # Ranks needed per group: floor and ceil of p * (n - 1) for every p.
    prob_rows = [(i, float(p)) for i, p in enumerate(probs)]
    prob_list = F.array(*[F.struct(F.lit(i).alias("_pi"), F.lit(p).alias("_p")) for i, p in prob_rows])
    sizes = pieces.select(*groups, "_n").distinct()
    targets = (
        sizes.select(*groups, "_n", F.explode(prob_list).alias("_pp"))
        .select(*groups, "_n", "_pp._pi", "_pp._p")
        .withColumn("_h", F.col("_p") * (F.col("_n") - 1))
        .withColumn("_lo", F.floor("_h"))
        .withColumn("_hi", F.ceil("_h"))
    )
    wanted = targets.select(*groups, F.explode(F.array("_lo", "_hi")).alias("_rank")).distinct()
    located = broadcast_if_small(
        wanted.join(pieces, groups)
        .where((F.col("_rank") >= F.col("_before")) & (F.col("_rank") < F.col("_before") + F.col("_cnt")))
        .select(*groups, "_pid", "_rank", (F.col("_rank") - F.col("_before")).alias("_nth"))
    )
    # Only the pieces that hold a wanted rank are opened: at most two for each
    # group and probability.
    opened = counted.join(located.select(*groups, "_pid").distinct(), [*groups, "_pid"], "left_semi")
    upto = F.sum("_cnt").over(Window.partitionBy(*groups, "_pid").orderBy("_v"))
    picked = (
        opened.withColumn("_upto", upto).join(located, [*groups, "_pid"])
        .where((F.col("_nth") < F.col("_upto")) & (F.col("_nth") >= F.col("_upto") - F.col("_cnt")))
        .select(*groups, "_rank", "_v")
    )
    lo = picked.withColumnsRenamed({"_rank": "_lo", "_v": "_vlo"})
    hi = picked.withColumnsRenamed({"_rank": "_hi", "_v": "_vhi"})
    interp = (
        targets.join(lo, [*groups, "_lo"])
        .join(hi, [*groups, "_hi"])
        .withColumn("_q", F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * (F.col("_h") - F.col("_lo")))
    )
    result = (
        interp.groupBy(*groups, F.col("_n").alias("n"))
        .pivot("_pi", list(range(len(prob_rows))))
        .agg(F.first("_q"))
        .withColumnsRenamed({str(i): _prob_name(p) for i, p in prob_rows})
    )
    return result if requested else result.drop("_all")


def quantile_name(p: float) -> str:
    """Column name ``exact_percentiles`` gives to probability ``p``."""
    return _prob_name(p)


def unpivot_values(df: DataFrame, columns: Sequence[str], name: str = "coluna", value: str = "valor",
                   cast: str = "double") -> DataFrame:
    """Long form ``(name, value)`` of several columns, cast to one type."""
    return df.select(*[F.col(c).cast(cast).alias(c) for c in columns]).unpivot(
        [], list(columns), name, value
    )


def approx_percentiles(df: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float],
                       accuracy: int = 10000) -> DataFrame:
    """Per group: exact ``n`` and approximate quantiles from a bounded-size sketch.

    Each returned quantile is a value of the group whose rank is within
    ``n / accuracy`` of the exact rank; memory per group is bounded by the
    accuracy, not by the data.
    """
    probs = [float(p) for p in probs]
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*groups)
        .agg(
            F.count(value).alias("n"),
            F.percentile_approx(F.col(value).cast("double"), probs, accuracy).alias("_qs"),
        )
        .select(*groups, "n", *[F.col("_qs")[i].alias(_prob_name(p)) for i, p in enumerate(probs)])
    )
