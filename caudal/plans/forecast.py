"""Forecasts per reservoir: inflow from the current trusted table, and stored energy.

The inflow history is the trusted base with every landed day replayed onto it (the
same set-based replay as the history rebuild, kept as a plan, not written).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.columns import CODE, GROSS, MERGE_ATTRIBUTES, OBS_DATE
from caudal.operators import forecast as model
from caudal.operators import merge, reconcile
from caudal.operators.landed import type_rows
from caudal.tables import ensure_checkpoint_dir, read_landed, read_table


def current_history(spark: SparkSession, tables_dir: str, *attributes: str) -> DataFrame:
    """The current trusted table as a plan: keys, audit columns and the named ``attributes`` (all without a name)."""
    accepted, _ = merge.prepare_days(type_rows(read_landed(spark, tables_dir)))
    base = read_table(spark, tables_dir, "ena_trusted_base")
    return merge.replay_days(base, accepted, attributes=attributes or MERGE_ATTRIBUTES)


def inflow_forecast(spark: SparkSession, tables_dir: str, group: str = CODE,
                    horizon: int = 30) -> DataFrame:
    """Daily gross inflow forecast per reservoir (or ``group``) for ``horizon`` days past its last day.

    Per-reservoir series keep a stable membership over time, which held-out
    backtests showed to forecast far better than subsystem aggregates.
    """
    return model.forecast(current_history(spark, tables_dir), group, OBS_DATE, GROSS, horizon)


def inflow_forecast_backtest(spark: SparkSession, tables_dir: str, cutoff: dt.date | None = None,
                             group: str = CODE, horizon: int = 30) -> DataFrame:
    """Held-out mean absolute errors of the model, persistence and climatology.

    Without a cutoff the model is fitted on all days up to 90 days before the
    last observation and scored on the ``horizon`` days after the cutoff.
    """
    history = current_history(spark, tables_dir)
    if cutoff is None:
        last = history.agg(F.max(OBS_DATE)).first()[0] or dt.date(2000, 1, 1)
        cutoff = last - dt.timedelta(days=90)
    return model.backtest(history, group, OBS_DATE, GROSS, cutoff, horizon)


def stored_energy_forecast(spark: SparkSession, tables_dir: str, days: int = 90) -> DataFrame:
    """Total stored energy of each reservoir for the next ``days`` days, and a forecast that shows its accuracy.

    Rows with ``retido`` forecast the last ``days`` observed days from the days
    before them only, so they can be held against ``ear_observada``.  The
    others use every day and follow the latest one.  A reservoir-day's value is
    the mean of its valid rows; reservoirs without earlier values get no rows.
    """
    energy = F.col("ear_total_mwmes")
    valid = read_table(spark, tables_dir, "ear_daily").where((F.col(CODE) > 0) & (energy >= 0) & ~F.isnan(energy))
    ensure_checkpoint_dir(spark)
    # One row per reservoir and day, read several times below.
    series = model.daily_series(valid, CODE, "ear_data", "ear_total_mwmes").checkpoint()
    last = series.agg(F.max("dia")).first()[0] or dt.date(2000, 1, 1)
    cutoff = last - dt.timedelta(days=days)
    held_out = model.predict_period(series.where(F.col("dia") <= F.lit(cutoff)), CODE, cutoff + dt.timedelta(days=1), days)
    ahead = model.predict_period(series, CODE, last + dt.timedelta(days=1), days)
    both = held_out.withColumn("retido", F.lit(True)).unionByName(ahead.withColumn("retido", F.lit(False)))
    return both.join(series, [CODE, "dia"], "left").select(
        CODE, F.col("dia").alias("ear_data"), "retido", F.col("y_prevista").alias("ear_prevista"),
        F.col("y").alias("ear_observada"))


def inflow_forecast_by_level(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Gross inflow of reservoirs, basins and subsystems for the next ``days`` days, in forecasts that add up.

    ``ena_isolada`` is the forecast of the row's own series alone.  Rows with
    ``retido`` forecast the last ``days`` observed days from the days before
    them; ``ena_observada`` is there where every reservoir below reported.
    """
    ensure_checkpoint_dir(spark)
    history = current_history(spark, tables_dir, GROSS, reconcile.SUBSYSTEM, reconcile.BASIN)
    series = reconcile.reservoir_days(history).checkpoint()
    last = series.agg(F.max("dia")).first()[0] or dt.date(2000, 1, 1)
    cutoff = last - dt.timedelta(days=days)
    earlier = series.where(F.col("dia") <= F.lit(cutoff))
    keys = reconcile.LEVELS["reservatorio"]
    seen = reconcile.observed_levels(series.where(F.col("dia") > F.lit(cutoff)), earlier.select(*keys).distinct())
    held_out = reconcile.forecast_levels(earlier, cutoff + dt.timedelta(days=1), days)
    same = [held_out[c].eqNullSafe(seen[c]) for c in ("nivel", *keys, "dia")]
    held_out = held_out.join(seen, same, "left").select(*[held_out[c] for c in held_out.columns], "ena_observada")
    ahead = reconcile.forecast_levels(series, last + dt.timedelta(days=1), days)
    both = held_out.withColumn("retido", F.lit(True)).unionByName(
        ahead.withColumn("retido", F.lit(False)), allowMissingColumns=True)
    return both.select("nivel", *keys, F.col("dia").alias(OBS_DATE), "retido", "ena_isolada", "ena_prevista",
                       "ena_observada")
