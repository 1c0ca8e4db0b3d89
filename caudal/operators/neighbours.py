"""How a reservoir's inflow moves against the rest of its basin."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caudal.columns import CODE, OBS_DATE
from caudal.operators.spells import complete_days
from caudal.tables import broadcast_if_small

MAX_SHIFT = 10
MIN_DAYS = 365


def latest_basins(periods: DataFrame) -> DataFrame:
    """The basin of each reservoir in its last period."""
    return periods.groupBy(CODE).agg(F.max_by("nom_bacia", "valido_de").alias("nom_bacia"))


def lead_in_basin(table: DataFrame, basins: DataFrame) -> DataFrame:
    """The shift in days at which each reservoir agrees best with the rest of its basin.

    Compared are logarithms of inflow against the long-term mean, without the
    reservoir's own mean of the month.  A positive shift means that the
    reservoir moves first.  ``claro`` tells whether the agreement is beyond
    what unrelated series reach by chance.
    """
    days = complete_days(table).where("ena > 0 and mlt > 0").select(
        CODE, F.unix_date(OBS_DATE).alias("dia"), F.trunc(OBS_DATE, "month").alias("mes"), F.log(F.col("ena") / F.col("mlt")).alias("y"))
    month = Window.partitionBy(CODE, "mes")
    placed = days.select(CODE, "dia", (F.col("y") - F.avg("y").over(month)).alias("z")).join(
        broadcast_if_small(basins), CODE).checkpoint()
    # Every reservoir of a basin meets every day of it: as many rows as there are days without gaps.
    basin_days = placed.groupBy("nom_bacia", "dia").agg(F.sum("z").alias("soma"), F.count("*").alias("n"))
    grid = basin_days.join(placed.select(CODE, "nom_bacia").distinct(), "nom_bacia").join(
        placed, [CODE, "nom_bacia", "dia"], "left")
    rest = F.try_divide(F.col("soma") - F.coalesce("z", F.lit(0.0)), F.col("n") - F.col("z").isNotNull().cast("int"))
    series, shifts = Window.partitionBy(CODE, "nom_bacia").orderBy("dia"), range(-MAX_SHIFT, MAX_SHIFT + 1)
    shifted = grid.withColumn("resto", rest).select(
        CODE, "nom_bacia", "z", *[F.max("resto").over(series.rangeBetween(s, s)).alias(f"resto_{s}") for s in shifts])
    agreement = shifted.where("z is not null").groupBy(CODE, "nom_bacia").agg(F.array(*[F.struct(
        F.corr("z", f"resto_{s}").alias("correlacao"), F.lit(-s).alias("ordem"),
        F.count(f"resto_{s}").alias("dias")) for s in shifts]).alias("todas"))
    usable = F.filter("todas", lambda c: (c["dias"] >= MIN_DAYS) & c["correlacao"].isNotNull() & ~F.isnan(c["correlacao"]))
    best = agreement.select(CODE, "nom_bacia", F.array_max(usable).alias("melhor")).where("melhor is not null")
    return best.select(
        CODE, "nom_bacia", (-F.col("melhor.ordem")).cast("int").alias("defasagem"), "melhor.correlacao", "melhor.dias",
        (F.col("melhor.correlacao") > 4 / F.sqrt("melhor.dias")).alias("claro"))
