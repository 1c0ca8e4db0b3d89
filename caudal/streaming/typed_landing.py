"""Type landed files as they arrive into a ``dt``-partitioned typed folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caudal.columns import INGEST_DAY, LANDED_SCHEMA
from caudal.operators.landed import type_rows
from caudal.sources.raw import raw_stream
from caudal.tables import make_folder


def start_typed_landing(spark: SparkSession, raw_root: str, typed_root: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream; the file sink commits each batch exactly once via its log."""
    make_folder(spark, typed_root)
    typed = type_rows(raw_stream(spark, raw_root, max_files_per_trigger))
    writer = (
        typed.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy(INGEST_DAY)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(typed_root)


def read_typed_landing(spark: SparkSession, typed_root: str) -> DataFrame:
    """The committed content of the typed folder (only files the sink log lists)."""
    schema = type_rows(spark.createDataFrame([], LANDED_SCHEMA)).schema
    return spark.read.schema(schema).parquet(typed_root)
