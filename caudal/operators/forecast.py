"""Daily inflow forecasts per group: seasonal climatology plus a decaying anomaly.

The model for a group's daily series ``y`` is

    y(t) = clim(month(t)) + a(t),   a(t) = phi * a(t - 1) + noise

so the h-day-ahead forecast from the last observed day T is
``clim(month(T + h)) + phi ** h * a(T)``.  ``clim`` is the group's mean per
month of the year, and ``phi`` the lag-1 regression coefficient of the
anomalies (clipped to [0, 1)), both computed with aggregations.  The one
window (lag by day) runs per group over a daily series, whose length is the
number of days, not rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_series(df: DataFrame, group: str, date_col: str, measure: str) -> DataFrame:
    """Group mean of ``measure`` per day (over the group's rows that day), NULLs ignored.

    A mean rather than a total keeps the level stable when the number of
    reporting reservoirs changes from day to day.
    """
    return (
        df.where(F.col(group).isNotNull() & F.col(date_col).isNotNull() & F.col(measure).isNotNull())
        .groupBy(group, F.col(date_col).alias("dia"))
        .agg(F.avg(measure).alias("y"))
    )


def fit(series: DataFrame, group: str, smoothing_days: int = 7) -> tuple[DataFrame, DataFrame]:
    """Per-group climatology (one row per month) and the anomaly state (phi, last day, last anomaly)."""
    clim = series.groupBy(group, F.month("dia").alias("mes")).agg(F.avg("y").alias("clim"))
    anomalies = (
        series.withColumn("mes", F.month("dia")).join(clim, [group, "mes"]).withColumn("a", F.col("y") - F.col("clim"))
    )
    w = Window.partitionBy(group).orderBy("dia")
    lagged = anomalies.withColumn("_prev_day", F.lag("dia").over(w)).withColumn("_prev_a", F.lag("a").over(w))
    consecutive = lagged.where(F.datediff("dia", "_prev_day") == 1)
    phi = consecutive.groupBy(group).agg(
        F.try_divide(F.sum(F.col("a") * F.col("_prev_a")), F.sum(F.col("_prev_a") * F.col("_prev_a"))).alias("_phi")
    )
    ends = anomalies.groupBy(group).agg(F.max("dia").alias("ultimo_dia"))
    # The current anomaly is the mean over the last week, which damps day-to-day noise.
    last = (
        anomalies.join(ends, group)
        .where(F.col("dia") > F.date_sub("ultimo_dia", smoothing_days))
        .groupBy(group, "ultimo_dia")
        .agg(F.avg("a").alias("anomalia_atual"))
    )
    state = last.join(phi, group, "left").select(
        group, "ultimo_dia", "anomalia_atual",
        F.least(F.greatest(F.coalesce("_phi", F.lit(0.0)), F.lit(0.0)), F.lit(0.999)).alias("phi"),
    )
    return clim, state


def predict(clim: DataFrame, state: DataFrame, group: str, horizon: int) -> DataFrame:
    """Forecast rows for days 1..horizon after each group's last observed day."""
    steps = state.select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizonte")
    ).withColumn("data_previsao", F.date_add("ultimo_dia", F.col("horizonte")))
    with_clim = steps.withColumn("mes", F.month("data_previsao")).join(clim, [group, "mes"], "left")
    return with_clim.select(
        group,
        "data_previsao",
        F.col("horizonte").cast("int").alias("horizonte"),
        (F.col("clim") + F.pow("phi", F.col("horizonte")) * F.col("anomalia_atual")).alias("ena_bruta_prevista"),
        F.col("clim").alias("climatologia"),
        "anomalia_atual",
        "phi",
    )


def predict_period(series: DataFrame, group: str, first_day: dt.date, days: int) -> DataFrame:
    """``y_prevista`` of every group for ``days`` days from ``first_day`` on, a day after all of ``series``.

    A month that a group has never seen takes the group's mean over all days.
    Forecasts of a quantity that can't be negative stop at zero.
    """
    clim, state = fit(series, group)
    usual = series.groupBy(group).agg(F.avg("y").alias("_usual"))
    period = F.sequence(F.lit(first_day), F.date_add(F.lit(first_day), days - 1))
    steps = state.join(usual, group).select("*", F.explode(period).alias("dia")).withColumn("mes", F.month("dia"))
    anomaly = F.pow("phi", F.datediff("dia", "ultimo_dia")) * F.col("anomalia_atual")
    return steps.join(clim, [group, "mes"], "left").select(
        group, "dia", F.greatest(F.coalesce("clim", "_usual") + anomaly, F.lit(0.0)).alias("y_prevista"))


def forecast(df: DataFrame, group: str, date_col: str, measure: str, horizon: int = 30) -> DataFrame:
    """Fit on all of ``df`` and forecast ``horizon`` days past each group's last day."""
    series = daily_series(df, group, date_col, measure)
    clim, state = fit(series, group)
    return predict(clim, state, group, horizon)


def backtest(df: DataFrame, group: str, date_col: str, measure: str, cutoff, horizon: int = 30) -> DataFrame:
    """Held-out accuracy: fit on days up to ``cutoff``, score the next ``horizon`` days.

    Returns one row per group with the mean absolute error of the model, of
    persistence (the last observed value) and of the climatology alone.
    """
    series = daily_series(df, group, date_col, measure)
    train = series.where(F.col("dia") <= F.lit(cutoff))
    test = series.where((F.col("dia") > F.lit(cutoff)) & (F.col("dia") <= F.date_add(F.lit(cutoff), horizon)))
    clim, state = fit(train, group)
    pred = predict(clim, state, group, horizon)
    last_y = train.groupBy(group).agg(F.max_by("y", "dia").alias("_last_y"))
    scored = (
        test.join(pred.withColumnRenamed("data_previsao", "dia"), [group, "dia"])
        .join(last_y, group)
        .select(
            group,
            F.abs(F.col("y") - F.col("ena_bruta_prevista")).alias("_e_model"),
            F.abs(F.col("y") - F.col("_last_y")).alias("_e_persist"),
            F.abs(F.col("y") - F.col("climatologia")).alias("_e_clim"),
        )
    )
    return scored.groupBy(group).agg(
        F.count("*").alias("dias"),
        F.avg("_e_model").alias("mae_modelo"),
        F.avg("_e_persist").alias("mae_persistencia"),
        F.avg("_e_clim").alias("mae_climatologia"),
    )
