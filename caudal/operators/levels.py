"""Lasting shifts in a reservoir's inflow, and the inflow met once in many years."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.columns import CODE, GROSS, OBS_DATE
from caudal.operators.spells import complete_days, daily_means

# Ship this module's task functions by value, so executors need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_MONTHS, MIN_PERIOD = 24, 6
PENALTY = 3.0
# Differences of logarithms below this are rounding.
NOISE = 1e-12

PERCENTILE = 0.95
EVENT_GAP_DAYS = 7
MIN_EVENTS = 20
RETURN_YEARS = (2, 10, 50)
DAYS_PER_YEAR = 365.25


def cut_series(values: np.ndarray, shortest: int = MIN_PERIOD, penalty: float = PENALTY) -> list[tuple[int, int]]:
    """First and last place of each period of the cheapest cut of a series.

    The cost is the squared deviation from each period's mean, plus ``penalty``
    times the variance times the logarithm of the length for each period.  The
    best cut up to each place is built from the best cuts before it.
    """
    n, centred = len(values), values - values.mean()
    if np.abs(centred).max() < NOISE:
        return [(0, n - 1)]
    price = penalty * centred.var(ddof=1) * np.log(n)
    sums, squares = (np.concatenate([[0], np.cumsum(part)]) for part in (centred, centred**2))
    cost, periods, begins = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0] = 0
    for end in range(shortest, n + 1):
        starts = np.arange(end - shortest + 1)
        total = cost[starts] + squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts) + price
        best = starts[total <= total.min() + NOISE * price]
        start = best[np.argmin(periods[best])]
        cost[end], periods[end], begins[end] = total[start], periods[start] + 1, start
    cuts, end = [], n
    while end:
        cuts.append((int(begins[end]), end - 1))
        end = begins[end]
    return cuts[::-1]


def find_periods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Periods of the monthly series in each row."""
    for batch in batches:
        rows = []
        for code, months in zip(batch[CODE].to_pylist(), batch["meses"].to_pylist(), strict=True):
            level = np.array([m["y"] for m in months])
            rows += [(code, months[first]["mes"], months[last]["mes"], last - first + 1,
                      float(100 * np.exp(level[first:last + 1].mean()))) for first, last in cut_series(level)]
        kinds = [pa.int64(), pa.date32(), pa.date32(), pa.int64(), pa.float64()]
        columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], [CODE, "inicio", "fim", "meses", "nivel_pct"])


def level_shifts(table: DataFrame) -> DataFrame:
    """Periods in which a reservoir's inflow kept one level against its long-term mean.

    Levels are compared by month, from days with inflow and mean above 0.
    Reservoirs with fewer than 24 months give no rows.  A task holds one
    reservoir's months at a time.
    """
    days = complete_days(table).where("ena > 0 and mlt > 0")
    months = days.groupBy(CODE, F.trunc(OBS_DATE, "month").alias("mes")).agg(F.log(F.sum("ena") / F.sum("mlt")).alias("y"))
    series = months.groupBy(CODE).agg(F.array_sort(F.collect_list(F.struct("mes", "y"))).alias("meses"))
    return series.where(F.size("meses") >= MIN_MONTHS).mapInArrow(
        find_periods, f"{CODE} long, inicio date, fim date, meses long, nivel_pct double")


def return_level(years: int) -> Column:
    """Inflow met once in so many years, from a generalised Pareto tail above ``u``."""
    events = F.col("r") * years
    curve = F.when(F.col("k") == 0, F.log(events)).otherwise(F.try_divide(1 - F.pow(events, -F.col("k")), F.col("k")))
    return F.when(F.col("g") > 0, F.col("u") + F.col("a") * curve)


def return_levels(table: DataFrame) -> DataFrame:
    """Flood and drought inflows that each reservoir meets once in 2, 10 and 50 years.

    Days beyond the 95th percentile that lie close together are one event.  The
    tail's shape and scale follow from the mean of the events' excesses and half
    their mean difference.  Droughts are the floods of the negated series.
    """
    days = daily_means(table, GROSS).where(F.col(GROSS).isNotNull())
    both = days.select(CODE, F.unix_date(OBS_DATE).alias("dia"), F.explode(F.array(
        F.struct(F.lit("cheia").alias("tipo"), F.col(GROSS).alias("x")),
        F.struct(F.lit("seca").alias("tipo"), (-F.col(GROSS)).alias("x")))).alias("s")).select(CODE, "dia", "s.*")
    kind = [CODE, "tipo"]
    limits = both.groupBy(*kind).agg(F.percentile("x", F.lit(PERCENTILE)).alias("u"), F.count("*").alias("dias"))
    series = Window.partitionBy(*kind).orderBy("dia")
    above = both.join(limits, kind).where("x > u")
    begins = F.coalesce((F.col("dia") - F.lag("dia").over(series) > EVENT_GAP_DAYS).cast("int"), F.lit(1))
    events = above.withColumn("novo", begins).withColumn("evento", F.sum("novo").over(series)).groupBy(
        *kind, "u", "dias", "evento").agg((F.max("x") - F.col("u")).alias("excesso"))
    place = F.row_number().over(Window.partitionBy(*kind).orderBy("excesso"))
    # Half the mean difference of two excesses, from their places in ascending order.
    tails = events.withColumn("lugar", place).groupBy(*kind, "u", "dias").agg(
        F.count("*").alias("n"), F.avg("excesso").alias("m"), F.min("excesso").alias("menor"), F.max("excesso").alias("maior"),
        F.sum(F.col("excesso") * F.col("lugar")).alias("por_lugar"), F.sum("excesso").alias("soma")).where(F.col("n") >= MIN_EVENTS)
    half = (2 * F.col("por_lugar") - (F.col("n") + 1) * F.col("soma")) / (F.col("n") * (F.col("n") - 1))
    fitted = (
        tails.withColumn("g", F.when(F.col("maior") > F.col("menor"), half).otherwise(0.0))
        .withColumn("k", F.try_divide("m", "g") - 2).withColumn("a", F.col("m") * (1 + F.col("k")))
        .withColumn("r", DAYS_PER_YEAR * F.col("n") / F.col("dias")))
    flood = F.col("tipo") == "cheia"
    levels = [F.when(flood, return_level(t)).otherwise(F.when(F.col("g") > 0, F.greatest(-return_level(t), F.lit(0.0)))).alias(
        f"nivel_{t}") for t in RETURN_YEARS]
    return fitted.select(
        *kind, F.col("n").alias("eventos"), F.when(flood, F.col("u")).otherwise(-F.col("u")).alias("limiar"), *levels)
