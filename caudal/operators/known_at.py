"""What the trusted table held at a past moment.

Every value of a key was held from its load until the key's next load.  A
window of days seen at a fixed distance from its last day therefore gains a
value on one day and loses it on another.  Adding up these changes gives the
window for every day, without a join of days with ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.columns import CODE, GROSS, INGEST_DAY, KEY, LOAD_TIME, OBS_DATE
from caudal.operators.merge import load_time_of_day

MEAN = "mlt_ena"
DAY_MICROS = 86_400_000_000
SUMS = ["dias", "ena", "pares", "ena_par", "mlt_par", "mlt_usada"]


def held_values(base: DataFrame, accepted: DataFrame) -> DataFrame:
    """Gross inflow and long-term mean of each key, with the time from and until which the table held them.

    Base rows are held from their load until the first write to their key, and
    several held at once count as one with the mean of each measure.
    ``accepted`` has at most one row per ingest day and key, which replaces what
    the key had.
    """
    series = Window.partitionBy(*KEY).orderBy("desde")
    writes = accepted.select(*KEY, load_time_of_day(F.col(INGEST_DAY)).alias("desde"), GROSS, MEAN)
    landed = writes.withColumn("ate", F.lead("desde").over(series))
    first = writes.groupBy(*KEY).agg(F.min("desde").alias("primeira"))
    keyed = base.where(F.col(CODE).isNotNull() & F.col(OBS_DATE).isNotNull())
    # Rows loaded at one time count together, those loaded before are still held.
    loads = keyed.groupBy(*KEY, F.col(LOAD_TIME).alias("desde")).agg(*[
        f(F.when(~F.isnan(m), F.col(m))).alias(f"{m}_{name}") for m in (GROSS, MEAN) for name, f in (("soma", F.sum), ("n", F.count))])
    means = [F.try_divide(F.sum(f"{m}_soma").over(series), F.sum(f"{m}_n").over(series)).alias(m) for m in (GROSS, MEAN)]
    held = loads.select(*KEY, "desde", *means, F.lead("desde").over(series).alias("seguinte")).join(first, KEY, "left")
    held = held.select(*KEY, "desde", GROSS, MEAN, F.least("seguinte", "primeira").alias("ate"))
    return held.unionByName(landed).where("ate is null or desde < ate")


def midnight(time: str) -> Column:
    """Number of the first day that begins at this UTC time or later."""
    return F.ceil(F.unix_micros(time) / F.lit(DAY_MICROS)).cast("int")


def known_windows(values: DataFrame, asked: DataFrame, days: int = 30, delay: int = 2) -> DataFrame:
    """Add to each reservoir-day of ``asked`` (``dia``, a number) what was known ``delay`` days later.

    The window holds the ``days`` days up to that day: the days with gross
    inflow, its sum, and both sums over days that also have a long-term mean.
    """
    observed = F.unix_date(OBS_DATE)
    known = values.withColumns({m: F.when(~F.isnan(m), F.col(m)) for m in (GROSS, MEAN)}).where(F.col(GROSS).isNotNull())
    spans = known.select(
        CODE, GROSS, MEAN, F.greatest(observed, midnight("desde") - delay).alias("entra"),
        (F.least(observed + days - 1, midnight("ate") - delay - 1) + 1).alias("sai")).where("entra < sai")
    both = F.col(MEAN).isNotNull().cast("int")
    parts = [F.lit(1), F.col(GROSS), both, F.col(GROSS) * both, F.coalesce(MEAN, F.lit(0.0)),
             F.coalesce((F.col(MEAN) != 0).cast("int"), F.lit(0))]
    changes = None
    for day, sign in (("entra", 1), ("sai", -1)):
        part = spans.select(CODE, F.col(day).alias("dia"), *[(p * sign).alias(name) for p, name in zip(parts, SUMS, strict=True)])
        changes = part if changes is None else changes.unionByName(part)
    daily = changes.groupBy(CODE, "dia").agg(*[F.sum(name).alias(name) for name in SUMS])
    so_far = Window.partitionBy(CODE).orderBy("dia")
    return asked.join(daily, [CODE, "dia"], "full").withColumns(
        {name: F.coalesce(F.sum(name).over(so_far), F.lit(0)) for name in SUMS})


def training_rows(energy: DataFrame, values: DataFrame, ahead: int = 30) -> DataFrame:
    """Stored energy of each reservoir-day, the inflow known two days later, and the energy ``ahead`` days on.

    ``energy`` has one row per reservoir and day: code, ``dia`` (a date) and ``y``.
    """
    asked = energy.select(CODE, F.unix_date("dia").alias("dia"), F.col("y").alias("ear_mwmes"))
    series = Window.partitionBy(CODE).orderBy("dia")
    rows = known_windows(values, asked).withColumn(
        "ear_alvo_30", F.max("ear_mwmes").over(series.rangeBetween(ahead, ahead))).where("ear_mwmes is not null")
    return rows.select(
        CODE, F.date_from_unix_date("dia").alias("ear_data"), "ear_mwmes", F.col("dias").cast("long").alias("ena_dias_30"),
        F.try_divide("ena", "dias").alias("ena_media_30"),
        # The sum of means that are all 0 may differ from 0 by rounding.
        F.when(F.col("mlt_usada") > 0, F.try_divide(100 * F.col("ena_par"), F.col("mlt_par"))).alias("ena_pct_mlt_30"),
        "ear_alvo_30")
