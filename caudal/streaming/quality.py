"""Per-ingest-day raw quality metrics kept current while landed files stream in.

Each micro-batch writes its partial counts (rows, blanks, valid dates,
invalid codes) and its distinct (day, code) pairs under its own batch id, so a
replayed batch overwrites itself instead of counting twice.  The metrics of
the days the batch touched are then recomputed from all partials and written
with dynamic partition overwrite, so a day's row is updated when late files
for it arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.columns import CODE, GROSS, INGEST_DAY, LANDED_SCHEMA, OBS_DATE
from caudal.functions.numbers import percent_half_up
from caudal.functions.parse import parse_date_strict, parse_integer
from caudal.sources.raw import raw_stream
from caudal.tables import make_folder

METRIC_COLUMNS = [
    "dt", "total_registros", "reservatorios_unicos", "pct_ena_bruta_ausente",
    "pct_datas_validas", "pct_codigos_invalidos",
]


def _partials(batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
    day = F.col(INGEST_DAY).try_cast("date").alias("dt")
    counts = batch.groupBy(day).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col(GROSS).isNull() | (F.col(GROSS) == "")).alias("blank"),
        F.count_if(parse_date_strict(OBS_DATE).isNotNull()).alias("valid_dates"),
        F.count_if(parse_integer(CODE).isNull()).alias("bad_codes"),
    ).withColumn("batch_id", F.lit(batch_id))
    codes = (
        batch.where(F.col(CODE).isNotNull())
        .select(day, F.col(CODE).alias("code"))
        .distinct()
        .withColumn("batch_id", F.lit(batch_id))
    )
    return counts, codes


def metrics_from_partials(counts: DataFrame, codes: DataFrame) -> DataFrame:
    """Per-day metrics from all batches' partial counts and distinct codes."""
    totals = counts.groupBy("dt").agg(
        F.sum("rows").alias("rows"), F.sum("blank").alias("blank"),
        F.sum("valid_dates").alias("valid_dates"), F.sum("bad_codes").alias("bad_codes"),
    )
    distinct = codes.groupBy("dt").agg(F.count_distinct("code").alias("codes"))
    return totals.join(distinct, "dt", "left").select(
        "dt",
        F.col("rows").cast("bigint").alias("total_registros"),
        F.coalesce("codes", F.lit(0)).cast("bigint").alias("reservatorios_unicos"),
        percent_half_up(F.col("blank"), F.col("rows")).alias("pct_ena_bruta_ausente"),
        percent_half_up(F.col("valid_dates"), F.col("rows")).alias("pct_datas_validas"),
        percent_half_up(F.col("bad_codes"), F.col("rows")).alias("pct_codigos_invalidos"),
    )


def _batch_writer(state_root: str, metrics_root: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parts = dict(zip(("counts", "codes"), _partials(batch, batch_id), strict=True))
        # One value per ingest day in the batch; only the folders of these days are read.
        days = [r[0] for r in parts["counts"].select("dt").collect()]
        kept = F.col("dt").isin([d for d in days if d is not None])
        if None in days:
            kept = kept | F.col("dt").isNull()
        state = []
        for name, part in parts.items():
            part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                "dt", "batch_id"
            ).parquet(f"{state_root}/{name}")
            state.append(spark.read.schema(part.schema).parquet(f"{state_root}/{name}").where(kept))
        metrics_from_partials(*state).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "dt"
        ).parquet(metrics_root)

    return apply


def start_quality_stream(spark: SparkSession, raw_root: str, state_root: str, metrics_root: str,
                         checkpoint: str, max_files_per_trigger: int | None = None):
    """Start the stream that keeps ``metrics_root`` current, one row per ingest day."""
    make_folder(spark, metrics_root)
    return (
        raw_stream(spark, raw_root, max_files_per_trigger)
        .writeStream.foreachBatch(_batch_writer(state_root, metrics_root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_quality_metrics(spark: SparkSession, metrics_root: str) -> DataFrame:
    nothing = _partials(spark.createDataFrame([], LANDED_SCHEMA), 0)
    return spark.read.schema(metrics_from_partials(*nothing).schema).parquet(metrics_root).select(F.col("dt").cast("date").alias("dt"), *METRIC_COLUMNS[1:])
