"""Jobs over each reservoir's daily series: dry spells, missing days, periods, balance and the refresh log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caudal.columns import GROSS, INGEST_DAY, KEY
from caudal.operators import energy, merge, spells
from caudal.operators.landed import type_rows
from caudal.plans.forecast import current_history
from caudal.plans.refresh import BASE, LANDED
from caudal.tables import ensure_checkpoint_dir, read_landed, read_table


def low_inflow_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry spells of each reservoir, with length and depth."""
    return spells.low_inflow_spells(read_table(spark, tables_dir, BASE))


def missing_day_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days missing from each reservoir's series in the current table, to be ingested again."""
    ensure_checkpoint_dir(spark)
    return spells.missing_day_ranges(current_history(spark, tables_dir, GROSS))


def reservoir_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reservoir dimension with the history of its basin and subsystem, from the current table."""
    ensure_checkpoint_dir(spark)
    return spells.reservoir_periods(current_history(spark, tables_dir, "nom_bacia", "nom_subsistema"))


def monthly_energy_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inflow of the current table beside the stored energy at month end, per subsystem."""
    current = current_history(spark, tables_dir, GROSS, "mlt_ena", "nom_subsistema")
    return energy.monthly_balance(current, read_table(spark, tables_dir, "ear_daily"))


def run_log(base: DataFrame, typed: DataFrame) -> DataFrame:
    """What each ingest day's refresh reads, rejects, repeats, inserts and updates, and the table's size after it."""
    accepted, rejected = merge.prepare_days(typed)
    read = typed.groupBy(INGEST_DAY).agg(F.count("*").alias("lidas"))
    refused = rejected.groupBy(INGEST_DAY).agg(F.count("*").alias("rejeitadas"))
    held = base.groupBy(*KEY).agg(F.count("*").alias("copies"))
    first = F.min(INGEST_DAY).over(Window.partitionBy(*KEY))
    keys = accepted.withColumn("first", first).join(held, list(KEY), "left")
    new = F.col("copies").isNull() & (F.col(INGEST_DAY) == F.col("first"))
    changed = keys.groupBy(INGEST_DAY).agg(
        F.count("*").alias("keys"), F.count_if(new).alias("inseridas"),
        F.sum(F.when(~new, F.coalesce("copies", F.lit(1))).otherwise(0)).alias("atualizadas"))
    days = read.join(refused, INGEST_DAY, "left").join(changed, INGEST_DAY, "left").na.fill(0)
    # One row per ingest day, so a single ordered window over all of them is small.
    total = F.lit(base.count()) + F.sum("inseridas").over(Window.orderBy(INGEST_DAY))
    return days.select(
        F.col(INGEST_DAY).cast("date").alias(INGEST_DAY), "lidas", "rejeitadas",
        (F.col("lidas") - F.col("rejeitadas") - F.col("keys")).alias("repetidas"),
        "inseridas", F.col("atualizadas").cast("bigint").alias("atualizadas"), total.cast("bigint").alias("total"))


def refresh_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log of replaying every landed day onto the base table."""
    return run_log(read_table(spark, tables_dir, BASE), type_rows(read_landed(spark, tables_dir, LANDED)))
