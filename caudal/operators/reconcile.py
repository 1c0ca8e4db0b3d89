"""Inflow forecasts of reservoirs, basins and subsystems that add up.

Every node of the tree subsystem > basin > reservoir gets a forecast of its own
first.  Two passes over the tree then give the weighted least-squares solution
under which children sum to their parent: upwards, each node averages its own
forecast with the sum of its children's, weighted by their precision; downwards,
what is left over is dealt to the children by their uncertainty.  Both are plain
aggregations per node and day, so no summation matrix has to fit anywhere.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caudal.columns import CODE, GROSS, OBS_DATE
from caudal.operators import forecast

SUBSYSTEM, BASIN = "nom_subsistema", "nom_bacia"
# Keys of each level, from the top.
LEVELS = {"subsistema": [SUBSYSTEM], "bacia": [SUBSYSTEM, BASIN], "reservatorio": [SUBSYSTEM, BASIN, CODE]}
# Least variance of a forecast, so that nodes with constant inflow keep a finite weight.
LEAST_VARIANCE = 1e-6


def reservoir_days(table: DataFrame) -> DataFrame:
    """Mean valid inflow ``y`` per reservoir and ``dia``, under the latest basin and subsystem of the reservoir.

    Reservoirs without a basin or subsystem form a basin or subsystem with an
    empty name.
    """
    valid = table.where((F.col(CODE) > 0) & (F.col(GROSS) >= 0) & ~F.isnan(GROSS) & F.col(OBS_DATE).isNotNull())
    place = F.struct(OBS_DATE, *[F.coalesce(c, F.lit("")).alias(c) for c in (SUBSYSTEM, BASIN)])
    latest = valid.groupBy(CODE).agg(F.max(place).alias("place")).select(CODE, f"place.{SUBSYSTEM}", f"place.{BASIN}")
    return forecast.daily_series(valid, CODE, OBS_DATE, GROSS).join(latest, CODE)


def complete_days(series: DataFrame) -> DataFrame:
    """A value for every reservoir and day of the period; missing ones take the reservoir's mean of that month.

    Totals of a basin would otherwise fall whenever a reservoir doesn't report.
    """
    keys = LEVELS["reservatorio"]
    month = series.groupBy(CODE, F.month("dia").alias("mes")).agg(F.avg("y").alias("mensal"))
    period = series.agg(F.min("dia"), F.max("dia")).first()
    first, last = (F.lit(day).cast("date") for day in period)
    days = series.groupBy(*keys).agg(F.avg("y").alias("media")).select(
        *keys, "media", F.explode(F.sequence(first, last)).alias("dia"))
    return (
        days.join(series.select(CODE, "dia", "y"), [CODE, "dia"], "left")
        .join(month, (month[CODE] == days[CODE]) & (month["mes"] == F.month(days["dia"])), "left")
        .select(*[days[c] for c in keys], days["dia"], F.coalesce("y", "mensal", "media").alias("y")))


def own_forecasts(series: DataFrame, keys: list[str], first_day: dt.date, days: int) -> DataFrame:
    """Forecast ``y`` of each node with variance ``v``, from the node's own series alone."""
    node = F.struct(*keys).alias("no")
    totals = series.groupBy(node, "dia").agg(F.sum("y").alias("y"))
    usual = totals.groupBy("no", F.month("dia").alias("mes")).agg(
        F.var_pop("y").alias("v"), F.count("*").alias("n"))
    spread = usual.groupBy("no").agg((F.sum(F.col("v") * F.col("n")) / F.sum("n") + LEAST_VARIANCE).alias("v"))
    ahead = forecast.predict_period(totals, "no", first_day, days)
    return ahead.join(spread, "no").select("no.*", "dia", F.col("y_prevista").alias("y"), "v")


def reconcile(levels: list[DataFrame]) -> list[DataFrame]:
    """Add ``soma``, the forecast that adds up, to forecasts ``y`` with variance ``v``, from the top level down.

    The keys of a level are the columns that it shares with the level below.
    No forecast falls below zero unless one given does: where dealing by
    uncertainty would do so, children keep their proportions.
    """
    joined = [levels[-1].withColumns({"c": F.col("y"), "cv": F.col("v")})]
    for parent in reversed(levels[:-1]):
        keys = [c for c in parent.columns if c not in ("y", "v")]
        below = joined[0].groupBy(*keys).agg(F.sum("c").alias("abaixo"), F.sum("cv").alias("abaixo_v"))
        both = F.col("v") + F.col("abaixo_v")
        joined.insert(0, parent.join(below, keys).withColumns({
            "c": (F.col("y") * F.col("abaixo_v") + F.col("abaixo") * F.col("v")) / both,
            "cv": F.col("v") * F.col("abaixo_v") / both}))
    done = [joined[0].withColumn("soma", F.col("c"))]
    for level in joined[1:]:
        above = done[-1]
        keys = [c for c in above.columns if c not in ("y", "v", "c", "cv", "abaixo", "abaixo_v", "soma")]
        target = above.select(*keys, F.col("soma").alias("alvo"), F.col("abaixo").alias("irmaos"),
                              F.col("abaixo_v").alias("irmaos_v"))
        dealt = F.col("c") + F.col("cv") / F.col("irmaos_v") * (F.col("alvo") - F.col("irmaos"))
        lowest = F.min("dealt").over(Window.partitionBy(*keys))
        scaled = F.when((lowest < 0) & (F.col("alvo") >= 0) & (F.col("irmaos") > 0),
                        F.col("c") * F.col("alvo") / F.col("irmaos")).otherwise(F.col("dealt"))
        done.append(level.join(target, keys).withColumn("dealt", dealt).withColumn("soma", scaled)
                    .drop("alvo", "irmaos", "irmaos_v", "dealt"))
    return done


def forecast_levels(series: DataFrame, first_day: dt.date, days: int) -> DataFrame:
    """Own and reconciled forecasts of every node for ``days`` days from ``first_day`` on."""
    complete = complete_days(series).checkpoint()
    own = [own_forecasts(complete, keys, first_day, days).checkpoint() for keys in LEVELS.values()]
    out = None
    for (name, keys), level in zip(LEVELS.items(), reconcile(own), strict=True):
        missing = [F.lit(None).cast("string" if c == BASIN else "bigint").alias(c)
                   for c in LEVELS["reservatorio"] if c not in keys]
        rows = level.select(F.lit(name).alias("nivel"), *[F.col(c).cast("bigint") if c == CODE else c for c in keys],
                            *missing, "dia", F.col("y").alias("ena_isolada"), F.col("soma").alias("ena_prevista"))
        out = rows if out is None else out.unionByName(rows)
    return out


def observed_levels(series: DataFrame, members: DataFrame) -> DataFrame:
    """Observed totals of every node on the days when all its ``members`` (one row per reservoir) reported."""
    out = None
    for name, keys in LEVELS.items():
        size = members.groupBy(*keys).agg(F.count("*").alias("todos"))
        seen = series.join(members.select(CODE), CODE, "left_semi").groupBy(*keys, "dia").agg(
            F.sum("y").alias("ena_observada"), F.count("*").alias("n"))
        rows = seen.join(size, keys).where("n = todos").select(F.lit(name).alias("nivel"), *keys, "dia", "ena_observada")
        out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
    return out
