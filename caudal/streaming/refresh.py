"""Incremental refresh of the trusted table as landed files arrive.

State lives in three places: the stream checkpoint (which files were
offered), a ``versions`` table holding each ingest day's row per key
(partitioned by observation month and ingest day), and the trusted table
itself.  For every micro-batch:

1. the ingest days present in the batch are re-read whole from the raw
   layer, so a day split over several batches is always judged complete;
2. their rows replace those days in ``versions`` and their rejects replace
   those days in the rejects folder (dynamic partition overwrite);
3. for every key those days mention, the trusted rows are recomputed from the
   base table and all accepted versions of the key (``replay_days``), and only
   the processing-date partitions holding such keys are rewritten.

Each step overwrites rather than appends, so a replayed batch converges to the
same table, and because a key's rows are always recomputed from all of its
versions, the result equals applying every day in ascending order no matter
in which order files arrive.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.columns import INGEST_DAY, KEY, OBS_DATE, PROCESSING_DATE, TRUSTED_COLUMNS
from caudal.operators import merge
from caudal.operators.landed import type_rows, with_keys
from caudal.sources.raw import raw_stream, scan_raw_days
from caudal.sources.sinks import read_trusted_table, write_partitioned, write_trusted_table
from caudal.sources.swap import finish_swap, replace_partitions
from caudal.tables import ensure_checkpoint_dir, path_exists

OBS_MONTH = "mes_observacao"
ACCEPTED = "aceita"


def versions_of(accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row per ingest day and key, also for keys that the day's rows contradict.

    Landed files are only ever added, so a day's keys never become fewer.  With
    every key stored, writing a day again reaches each partition it had, even
    where a late file turns the last accepted row of one into a conflict.
    """
    conflicting = rejected.where(F.col("motivo") == merge.CONFLICTING_KEY).select(INGEST_DAY, *KEY).distinct()
    return (
        accepted.withColumn(ACCEPTED, F.lit(True))
        .unionByName(conflicting.withColumn(ACCEPTED, F.lit(False)), allowMissingColumns=True)
        .withColumn(OBS_MONTH, F.trunc(OBS_DATE, "month"))
    )


def apply_days(spark: SparkSession, days: list, raw_root: str, base: DataFrame, table_root: str,
               versions_root: str, rejects_root: str) -> tuple[DataFrame, DataFrame] | None:
    """Bring the trusted table up to date with the complete content of ``days``.

    Returns the keys that the days mention and the table's rows for them.
    """
    if not days:
        return None
    ensure_checkpoint_dir(spark)
    finish_swap(spark, table_root)
    # Typed rows, keys and fresh rows are each read several times below, so none of them is worked out again.
    typed = type_rows(scan_raw_days(spark, raw_root, days)).persist(StorageLevel.DISK_ONLY)
    accepted, rejected = merge.prepare_days(typed)
    stored = versions_of(accepted, rejected)
    write_partitioned(stored, versions_root, [OBS_MONTH, INGEST_DAY], KEY, dynamic=True)
    write_partitioned(rejected, rejects_root, INGEST_DAY, KEY, dynamic=True)

    keys = with_keys(typed).select(*KEY).distinct().checkpoint()
    typed.unpersist()
    # One value per calendar month at most.  An old correction opens its own month, not all months since.
    spans = keys.groupBy(F.trunc(OBS_DATE, "month").alias("mes")).agg(
        F.min(OBS_DATE).alias("first"), F.max(OBS_DATE).alias("last")).collect()
    months = sorted(r["mes"] for r in spans)
    # The joins with the keys choose the rows; the period lets readers skip what lies outside.
    period = F.lit(False)
    if spans:
        period = F.col(OBS_DATE).between(min(r["first"] for r in spans), max(r["last"] for r in spans))
    versions = (
        spark.read.schema(stored.schema).parquet(versions_root)
        .where(F.col(OBS_MONTH).isin(months) & F.col(ACCEPTED))
        .join(keys, KEY, "left_semi")
    )
    known = base.where(period).join(keys, KEY, "left_semi")
    fresh = merge.replay_days(known, versions).checkpoint()
    current = read_trusted_table(spark, table_root)
    old_parts = current.where(period).join(keys, KEY, "left_semi").select(PROCESSING_DATE)
    new_parts = fresh.select(PROCESSING_DATE)
    # One value per processing-date partition: bounded by the number of days.
    parts = sorted({r[0] for r in old_parts.union(new_parts).distinct().collect()})
    kept = current.where(F.col(PROCESSING_DATE).isin(parts)).join(keys, KEY, "left_anti")
    rewritten = kept.unionByName(fresh.select(*TRUSTED_COLUMNS))
    # A key whose first accepted day moved earlier leaves its old partition, which may then be empty.
    replace_partitions(rewritten, table_root, parts)
    return keys, fresh


def start_refresh_stream(spark: SparkSession, raw_root: str, base: DataFrame, state_root: str,
                         checkpoint: str, max_files_per_trigger: int | None = None):
    """Start the stream; the trusted table lives at ``<state_root>/trusted``.

    The table starts as a copy of ``base`` the first time the stream runs; a
    copy that was interrupted is written again.
    """
    table_root = f"{state_root}/trusted"
    if not path_exists(spark, f"{table_root}/_SUCCESS"):
        write_trusted_table(base, table_root, mode="overwrite")

    def apply(batch: DataFrame, batch_id: int) -> None:
        days = sorted(r[0] for r in batch.select(INGEST_DAY).distinct().collect())
        apply_days(
            spark, days, raw_root, base, table_root,
            f"{state_root}/versions", f"{state_root}/rejects",
        )

    return (
        raw_stream(spark, raw_root, max_files_per_trigger)
        .select(INGEST_DAY)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_refreshed(spark: SparkSession, state_root: str) -> DataFrame:
    return read_trusted_table(spark, f"{state_root}/trusted")
