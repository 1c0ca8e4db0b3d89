"""Grid-level views: subsystem totals of inflow and stored energy, and checks
of the reported percentages against the long-term mean."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caudal.columns import CODE, EAR_COLUMNS, GROSS, LOAD_TIME, OBS_DATE, STORABLE, TRUSTED_COLUMNS

# Reported percentages carry two decimals, so a correct one is within half a
# hundredth of the recomputed ratio (plus floating-point slack).
PERCENT_TOLERANCE = 0.0051


def subsystem_daily_inflow(trusted: DataFrame) -> DataFrame:
    """Total gross and storable inflow per subsystem and day, with reporting reservoirs.

    A reservoir counts once a day, with its latest loaded row.
    """
    keyed = trusted.where(F.col(OBS_DATE).isNotNull() & F.col(CODE).isNotNull())
    order = [F.col(c).desc_nulls_last() for c in (LOAD_TIME, *[c for c in TRUSTED_COLUMNS if c != LOAD_TIME])]
    return (
        latest_versions(keyed, [CODE, OBS_DATE], order)
        .where(F.col("nom_subsistema").isNotNull())
        .groupBy(OBS_DATE, "nom_subsistema")
        .agg(
            F.sum(GROSS).alias("ena_bruta_total"),
            F.sum(STORABLE).alias("ena_armazenavel_total"),
            F.count("*").cast("bigint").alias("reservatorios"),
        )
    )


def mlt_percent_mismatches(trusted: DataFrame) -> DataFrame:
    """Rows whose reported percent of the long-term mean disagrees with the measure / mlt ratio."""
    checks = []
    for value, pct, name in (
        (GROSS, "ena_bruta_res_percentualmlt", "bruta"),
        (STORABLE, "ena_armazenavel_res_percentualmlt", "armazenavel"),
    ):
        computed = F.try_divide(F.col(value) * 100, F.col("mlt_ena"))
        off = F.abs(F.col(pct) - computed) > PERCENT_TOLERANCE
        checks.append(F.when(off, F.lit(name)))
    flagged = trusted.select(
        CODE, OBS_DATE, "mlt_ena", GROSS, "ena_bruta_res_percentualmlt", STORABLE,
        "ena_armazenavel_res_percentualmlt",
        F.array_compact(F.array(*checks)).alias("medidas"),
    )
    return flagged.where(F.size("medidas") > 0)


def latest_versions(df: DataFrame, keys, order) -> DataFrame:
    """One row per key: the row first in ``order`` (latest version), with the version count.

    The window is per key, and a key's rows are its reloads, a handful at most.
    """
    w = Window.partitionBy(*keys)
    return (
        df.withColumn("_rn", F.row_number().over(w.orderBy(*order)))
        .withColumn("versoes", F.count("*").over(w).cast("bigint"))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def history_latest(history: DataFrame) -> DataFrame:
    """Latest reading per reservoir and day (reloads repeat a reading with a later ``created_at``)."""
    keyed = history.where(F.col("date").isNotNull() & F.col("reservoir_id").isNotNull())
    order = [F.col("created_at").desc_nulls_last(), F.col("volume").desc_nulls_last(),
             F.col("percentage").desc_nulls_last()]
    return latest_versions(keyed, ["date", "reservoir_id"], order).select(
        "date", "reservoir_id", "volume", "percentage", "created_at", "versoes"
    )


def ear_subsystem_daily(ear: DataFrame) -> DataFrame:
    """Stored energy per subsystem and day over the latest version of each reservoir-day.

    ``ear_percentual`` is total stored energy over total maximum storage, in
    percent (NULL when the maximum is 0 or missing).
    """
    keyed = ear.where(F.col(CODE).isNotNull() & F.col("ear_data").isNotNull())
    order = [F.col("ingestion_timestamp").desc_nulls_last()] + [
        F.col(c).desc_nulls_last() for c in EAR_COLUMNS if c not in (CODE, "ear_data", "ingestion_timestamp")
    ]
    latest = latest_versions(keyed, [CODE, "ear_data"], order)
    return (
        latest.where(F.col("nom_subsistema").isNotNull())
        .groupBy("ear_data", "nom_subsistema")
        .agg(
            F.sum("ear_total_mwmes").alias("ear_total_mwmes"),
            F.sum("ear_maxima_total_mwmes").alias("ear_maxima_total_mwmes"),
            F.count("*").cast("bigint").alias("reservatorios"),
        )
        .withColumn(
            "ear_percentual",
            F.when(F.col("ear_maxima_total_mwmes") != 0,
                   F.col("ear_total_mwmes") * 100 / F.col("ear_maxima_total_mwmes")),
        )
    )


def monthly_balance(trusted: DataFrame, ear: DataFrame) -> DataFrame:
    """Per subsystem and month: mean daily inflow, its share of the long-term mean, and energy stored at month end.

    Rows of one subsystem, reservoir and day count as one, with the mean of
    each measure; NaN counts as missing.
    """
    def daily(df: DataFrame, day: str, measures: list[str]) -> DataFrame:
        known = F.col(CODE).isNotNull() & F.col(day).isNotNull() & F.col("nom_subsistema").isNotNull()
        values = [F.avg(F.when(~F.isnan(m), F.col(m))).alias(m) for m in measures]
        return df.where(known).groupBy("nom_subsistema", CODE, F.col(day).alias("dia")).agg(*values)

    month = F.trunc("dia", "month").alias("mes")
    inflow = daily(trusted, OBS_DATE, [GROSS, "mlt_ena"])
    both = F.col(GROSS).isNotNull() & F.col("mlt_ena").isNotNull()
    by_month = (
        inflow.groupBy("nom_subsistema", "dia").agg(
            F.sum(GROSS).alias("total"), F.sum(F.when(both, F.col(GROSS))).alias("ena"),
            F.sum(F.when(both, F.col("mlt_ena"))).alias("mlt"))
        .groupBy("nom_subsistema", month).agg(
            F.avg("total").alias("ena_bruta_mwmed"),
            F.try_divide(100 * F.sum("ena"), F.sum("mlt")).alias("ena_pct_mlt")))
    stored, most = "ear_total_mwmes", "ear_maxima_total_mwmes"
    complete = (F.col(CODE) > 0) & (F.col(stored) >= 0) & (F.col(most) >= 0) & ~F.isnan(stored) & ~F.isnan(most)
    by_day = daily(ear.where(complete), "ear_data", [stored, most]).groupBy("nom_subsistema", "dia").agg(
        F.sum(stored).alias("ear"), F.sum(most).alias("maxima"))
    month_end = by_day.groupBy("nom_subsistema", month).agg(F.max_by(F.struct("ear", "maxima"), "dia").alias("fim"))
    return by_month.join(month_end, ["mes", "nom_subsistema"], "full").select(
        "mes", "nom_subsistema", "ena_bruta_mwmed", "ena_pct_mlt", F.col("fim.ear").alias("ear_fim_mwmes"),
        F.try_divide(100 * F.col("fim.ear"), F.col("fim.maxima")).alias("ear_fim_pct"))
