"""Alerts on dry spells and silent reservoirs, kept current while landed files arrive.

The refresh stream merges each batch into the trusted table.  Beside it lies a
calendar with one row per reservoir and month, whose bits tell which days the
table has and which of them were dry.  A batch changes only the bits of the days
that it touches, whatever their age, and the alerts follow from the calendar,
so the table's history is read once, when the stream first starts.

Calendar and alerts are written for each batch into a folder of its own.  A
batch that runs again starts from the calendar of the batch before it, so
stops and repeated batches leave no trace.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caudal.columns import CODE, INGEST_DAY, KEY, OBS_DATE
from caudal.operators import spells
from caudal.sources.raw import raw_stream
from caudal.sources.sinks import write_trusted_table
from caudal.streaming.refresh import apply_days
from caudal.tables import ensure_checkpoint_dir, list_children, path_exists, remove_own_folder

MIN_DAYS = 7
CALENDAR_SCHEMA = T.StructType([
    T.StructField(CODE, T.LongType()), T.StructField("mes", T.DateType()),
    T.StructField("presentes", T.LongType()), T.StructField("secos", T.LongType())])
ALERT_SCHEMA = T.StructType([
    T.StructField(CODE, T.LongType()), T.StructField("tipo", T.StringType()), T.StructField("inicio", T.DateType()),
    T.StructField("fim", T.DateType()), T.StructField("dias", T.LongType()), T.StructField("aberto", T.BooleanType())])


def month_bits(days: DataFrame, **bits: Column) -> DataFrame:
    """One row per reservoir and month; each of ``bits`` sets the bit of a day where it holds."""
    day = F.expr(f"shiftleft(1L, day({OBS_DATE}) - 1)")
    return days.groupBy(CODE, F.trunc(OBS_DATE, "month").alias("mes")).agg(
        *[F.coalesce(F.bit_or(F.when(held, day)), F.lit(0).cast("long")).alias(name) for name, held in bits.items()])


def calendar_of(table: DataFrame) -> DataFrame:
    """Days that ``table`` has for each reservoir, and those with less inflow than the long-term mean."""
    days = table.where(F.col(CODE).isNotNull() & F.col(OBS_DATE).isNotNull()).select(*KEY).distinct()
    dry = spells.complete_days(table).where("ena < mlt").select(*KEY, F.lit(True).alias("seco"))
    return month_bits(days.join(dry, KEY, "left"), presentes=F.lit(True), secos=F.col("seco"))


def updated(calendar: DataFrame, touched: DataFrame, fresh: DataFrame) -> DataFrame:
    """``calendar`` with the days of ``touched`` as the rows of ``fresh`` have them; others stay."""
    changed = month_bits(touched, tocados=F.lit(True)).join(
        calendar_of(fresh).select(CODE, "mes", *[F.col(c).alias(f"{c}_novos") for c in ("presentes", "secos")]),
        [CODE, "mes"], "left")

    def bits(name: str) -> Column:
        none = F.lit(0).cast("long")
        kept = F.coalesce(name, none).bitwiseAND(F.bitwise_not(F.coalesce("tocados", none)))
        return kept.bitwiseOR(F.coalesce(f"{name}_novos", none)).alias(name)

    return calendar.join(changed, [CODE, "mes"], "full").select(CODE, "mes", bits("presentes"), bits("secos"))


def days_of(calendar: DataFrame, name: str) -> DataFrame:
    """Code and day of each bit that is set."""
    days = calendar.select(CODE, "mes", name, F.explode(F.sequence(F.lit(0), F.lit(30))).alias("bit"))
    return days.where(F.expr(f"shiftright({name}, bit) & 1 = 1")).select(CODE, F.date_add("mes", F.col("bit")).alias(OBS_DATE))


def alerts_of(calendar: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Dry spells and gaps of at least ``min_days`` days; open ones reach the latest day of any reservoir."""
    present = days_of(calendar, "presentes")
    last = present.agg(F.max(OBS_DATE).alias("ultimo"))
    gaps = spells.missing_day_ranges(present).select(CODE, F.lit("sem_dados").alias("tipo"), "inicio", "fim", "dias")
    dry = spells.unbroken_days(days_of(calendar, "secos")).select(CODE, F.lit("seca").alias("tipo"), "inicio", "fim", "dias")
    found = gaps.unionByName(dry).where(F.col("dias") >= min_days)
    return found.join(F.broadcast(last)).select(
        CODE, "tipo", "inicio", "fim", "dias", (F.col("fim") == F.col("ultimo")).alias("aberto"))


def finished_batches(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the batches whose calendar and alerts are complete, the latest first."""
    if not path_exists(spark, root):
        return []
    names = [int(name.removeprefix("batch=")) for name in list_children(spark, root) if name.startswith("batch=")]
    return sorted((n for n in names if path_exists(spark, f"{root}/batch={n}/alerts/_SUCCESS")), reverse=True)


def write_state(calendar: DataFrame, root: str, batch: int) -> None:
    """Write the calendar of a batch, then the alerts that follow from it."""
    folder, spark = f"{root}/batch={batch}", calendar.sparkSession
    calendar.write.mode("overwrite").parquet(f"{folder}/calendar")
    stored = spark.read.schema(CALENDAR_SCHEMA).parquet(f"{folder}/calendar")
    alerts_of(stored).write.mode("overwrite").parquet(f"{folder}/alerts")


def start_alert_stream(spark: SparkSession, raw_root: str, base: DataFrame, state_root: str, checkpoint: str,
                       max_files_per_trigger: int | None = None):
    """Start the stream that refreshes the trusted table and its alerts under ``state_root``."""
    ensure_checkpoint_dir(spark)
    table_root, alerts_root = f"{state_root}/trusted", f"{state_root}/alerts"
    if not path_exists(spark, f"{table_root}/_SUCCESS"):
        write_trusted_table(base, table_root, mode="overwrite")
    if not finished_batches(spark, alerts_root):
        write_state(calendar_of(base), alerts_root, -1)
    written: list[int] = []

    def apply(batch: DataFrame, batch_id: int) -> None:
        days = sorted(r[0] for r in batch.select(INGEST_DAY).distinct().collect())
        changes = apply_days(
            spark, days, raw_root, base, table_root, f"{state_root}/versions", f"{state_root}/rejects")
        before = next(n for n in finished_batches(spark, alerts_root) if n < batch_id)
        calendar = spark.read.schema(CALENDAR_SCHEMA).parquet(f"{alerts_root}/batch={before}/calendar")
        write_state(updated(calendar, *changes) if changes else calendar, alerts_root, batch_id)
        written.append(batch_id)
        # The batch before may have to run again after a stop, so its start is kept too.
        if len(written) > 2:
            remove_own_folder(spark, f"{alerts_root}/batch={written.pop(0)}")

    return (
        raw_stream(spark, raw_root, max_files_per_trigger)
        .select(INGEST_DAY)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_alerts(spark: SparkSession, state_root: str) -> DataFrame:
    """Alerts after the latest complete batch."""
    latest = finished_batches(spark, f"{state_root}/alerts")[0]
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{state_root}/alerts/batch={latest}/alerts")
