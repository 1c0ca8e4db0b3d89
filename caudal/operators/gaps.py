"""Estimates of missing inflow from a reservoir's other days and from its neighbours.

A reservoir's inflow is its usual value of the month plus an anomaly.  The
anomaly is a weighted sum of those of the nearest known days and of the basin's
other reservoirs on the same day.  Each reservoir has its own weights, from sums
of products that Spark gathers: whatever the length of a series, the solver
gets one small matrix.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.columns import CODE, GROSS, OBS_DATE
from caudal.operators.spells import daily_means
from caudal.tables import broadcast_if_small

# Ship this module's task functions by value, so executors need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PERCENT, MEAN = "ena_bruta_res_percentualmlt", "mlt_ena"
SIGNS = ["antes", "depois", "vizinhos"]
PRODUCTS = [(a, b) for i, a in enumerate(SIGNS) for b in SIGNS[i:]]
# Known days further away than this say nothing about a day.
REACH_DAYS = 7
# Added to the matrix in proportion to its diagonal, so that short series get small weights.
RIDGE, RIDGE_DAYS = 0.01, 10


def hidden_days(every: int = 20) -> Column:
    """Known days that no estimate uses, so that they show how good the estimates are."""
    return (F.col(CODE) + F.unix_date(OBS_DATE)) % every == 0


def with_normal(days: DataFrame) -> DataFrame:
    """Add ``normal``, the mean of the other usable days: of the same month, else of the reservoir, else of all."""
    sums = [F.sum("y").alias("total"), F.count("y").alias("n")]
    by_month = days.groupBy(CODE, F.month(OBS_DATE).alias("mes")).agg(*sums)
    by_code = by_month.groupBy(CODE).agg(F.sum("total").alias("total_code"), F.sum("n").alias("n_code"))
    every = by_code.agg(F.try_divide(F.sum("total_code"), F.sum("n_code")).alias("mean")).first()["mean"]
    own, one = F.coalesce("y", F.lit(0.0)), F.col("y").isNotNull().cast("int")
    joined = days.withColumn("mes", F.month(OBS_DATE)).join(
        broadcast_if_small(by_month.join(by_code, CODE)), [CODE, "mes"])
    return joined.withColumn("normal", F.coalesce(
        F.try_divide(F.col("total") - own, F.col("n") - one), F.try_divide(F.col("total_code") - own, F.col("n_code") - one),
        F.lit(every), F.lit(0.0))).drop("mes", "total", "n", "total_code", "n_code")


def with_signs(days: DataFrame) -> DataFrame:
    """Add the anomalies of the nearest known days and of the basin's other reservoirs, 0 where there are none."""
    anomaly = F.col("y") - F.col("normal")
    share = F.try_divide(anomaly, F.col("normal"))
    series, day = Window.partitionBy(CODE).orderBy(OBS_DATE), F.unix_date(OBS_DATE)
    known = F.when(F.col("y").isNotNull(), F.struct(day.alias("dia"), anomaly.alias("a")))
    before = F.last(known, ignorenulls=True).over(series.rowsBetween(Window.unboundedPreceding, -1))
    # In reverse order, the next known day is the last one met, which takes one pass over a series of any length.
    backwards = Window.partitionBy(CODE).orderBy(F.desc(OBS_DATE))
    after = F.last(known, ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, -1))

    def near(other: str) -> Column:
        return F.when(F.abs(F.col(f"{other}.dia") - day) <= REACH_DAYS, F.col(f"{other}.a")).otherwise(0.0)

    basin = days.where("nom_bacia is not null").groupBy("nom_bacia", OBS_DATE).agg(
        F.sum(share).alias("shares"), F.count(share).alias("reservoirs"))
    joined = days.withColumns({"antes": before, "depois": after}).join(basin, ["nom_bacia", OBS_DATE], "left")
    others = F.try_divide(
        F.col("shares") - F.coalesce(share, F.lit(0.0)), F.col("reservoirs") - share.isNotNull().cast("int"))
    return joined.withColumns({
        "antes": near("antes"), "depois": near("depois"),
        "vizinhos": F.coalesce(others * F.col("normal"), F.lit(0.0))}).drop("shares", "reservoirs")


def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weights of each reservoir from its sums of products."""
    for batch in batches:
        columns = {name: batch[name].to_numpy(zero_copy_only=False) for name in batch.schema.names if name != CODE}
        matrix = np.zeros((batch.num_rows, len(SIGNS), len(SIGNS)))
        for a, b in PRODUCTS:
            i, j = SIGNS.index(a), SIGNS.index(b)
            matrix[:, i, j] = matrix[:, j, i] = columns[f"{a}_{b}"]
        diagonal = matrix[:, range(len(SIGNS)), range(len(SIGNS))]
        ridge = diagonal * (RIDGE + RIDGE_DAYS / np.maximum(columns["n"], 1))[:, None]
        matrix[:, range(len(SIGNS)), range(len(SIGNS))] += np.where(ridge > 0, ridge, 1.0)
        right = np.column_stack([columns[f"{a}_y"] for a in SIGNS])
        weights = np.linalg.solve(matrix, right[:, :, None])[:, :, 0]
        yield pa.RecordBatch.from_arrays(
            [batch[CODE], *[pa.array(w) for w in weights.T]], [CODE, *[f"peso_{name}" for name in SIGNS]])


def fill_gaps(table: DataFrame, basins: DataFrame) -> DataFrame:
    """An estimate for each reservoir-day without gross inflow, and for hidden days that have it.

    ``basins`` names the basin of each reservoir.  A missing value follows from
    its percentage of the long-term mean where both are known.  Estimates are
    never negative.  ``retido`` marks hidden days, ``ena_observada`` their value.
    """
    days = daily_means(table, GROSS, PERCENT, MEAN).withColumn("retido", F.col(GROSS).isNotNull() & hidden_days())
    usable = days.withColumn("y", F.when(~F.col("retido"), F.col(GROSS))).join(broadcast_if_small(basins), CODE, "left").checkpoint()
    signs = with_signs(with_normal(usable)).checkpoint()
    target = F.col("y") - F.col("normal")
    sums = [F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}") for a, b in PRODUCTS] + [
        F.sum(F.col(a) * target).alias(f"{a}_y") for a in SIGNS]
    weights = signs.where("y is not null").groupBy(CODE).agg(F.count("*").alias("n"), *sums).mapInArrow(
        solve, f"{CODE} long, " + ", ".join(f"peso_{name} double" for name in SIGNS))
    asked = signs.where(F.col("retido") | F.col(GROSS).isNull()).join(broadcast_if_small(weights), CODE, "left")
    estimate = F.col("normal")
    for name in SIGNS:
        estimate = estimate + F.coalesce(f"peso_{name}", F.lit(0.0)) * F.col(name)
    derived = F.when(~F.col("retido"), F.col(PERCENT) * F.col(MEAN) / 100)
    return asked.select(
        CODE, OBS_DATE, "retido", F.coalesce(derived, F.greatest(estimate, F.lit(0.0))).alias("ena_estimada"),
        F.when(F.col("retido"), F.col(GROSS)).alias("ena_observada"))
