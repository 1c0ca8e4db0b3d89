"""Global positions and pages without gathering rows in one task.

``row_number()`` over an unpartitioned window moves every row to a single
task.  ``with_position`` instead sorts with range partitioning, freezes the
sorted layout with a checkpoint, counts rows per partition (one small record
per partition), and adds each partition's starting offset, which is broadcast
because its size is bounded by the number of partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.tables import ensure_checkpoint_dir

_POS_MASK = (1 << 33) - 1


def with_position(df: DataFrame, order: Sequence[Column], name: str = "posicao") -> DataFrame:
    """Add a 1-based position ``name`` following ``order`` (which should be total)."""
    ensure_checkpoint_dir(df.sparkSession)
    ranked = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_POS_MASK)))
        .checkpoint(eager=True)
    )
    offsets = (
        ranked.groupBy("_pid")
        .agg(F.count("*").alias("_cnt"), F.min("_pos").alias("_first"))
        .withColumn("_start", F.sum("_cnt").over(Window.orderBy("_pid")) - F.col("_cnt"))
        .select("_pid", "_first", "_start")
    )
    return (
        ranked.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_start") + F.col("_pos") - F.col("_first") + 1).cast("bigint"))
        .drop("_pid", "_pos", "_first", "_start")
    )


def page_bounds(page: int, size: int) -> tuple[int, int]:
    """Validate a page request and return the first and last 1-based positions."""
    if page < 1 or size < 1:
        raise ValueError(f"page and size must be >= 1, got page={page}, size={size}")
    first = (page - 1) * size + 1
    return first, first + size - 1


def page_envelope(total: Column, page: int, size: int) -> list[Column]:
    """Envelope columns: total rows, pages, current page and page size."""
    return [
        total.cast("bigint").alias("total_registros"),
        F.when(total > 0, F.ceil(total / F.lit(size))).otherwise(F.lit(0)).cast("bigint").alias("total_paginas"),
        F.lit(page).cast("bigint").alias("pagina_atual"),
        F.lit(size).cast("bigint").alias("tamanho_pagina"),
    ]


def paginate(df: DataFrame, order: Sequence[Column], page: int = 1, size: int = 20) -> DataFrame:
    """Rows at positions ``(page-1)*size+1 .. page*size`` of ``order``, with ``posicao``.

    Positions come from ``with_position``, so even a deep page never makes a
    task hold every earlier row.
    """
    first, last = page_bounds(page, size)
    return with_position(df, order).where(F.col("posicao").between(first, last))
