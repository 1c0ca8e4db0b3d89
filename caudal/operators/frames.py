"""Whole-frame helpers: column names, checked drops, unions and audit columns."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.columns import LOAD_TIME, PROCESSING_DATE, TRUSTED_COLUMNS
from caudal.operators.landed import type_rows


def normalized_name(name: str) -> str:
    """Trimmed, lower-cased, spaces as '_'; accents stay."""
    return name.strip().lower().replace(" ", "_")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised name; two columns may not collide."""
    names = [normalized_name(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"normalised column names collide: {names}")
    return df.toDF(*names)


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns, failing on a name the frame does not have (Spark ignores those)."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise KeyError(f"columns not found: {missing}")
    return df.drop(*columns)


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack frames by column name; a column missing from a frame becomes NULL."""
    frames = list(frames)
    if not frames:
        raise ValueError("nothing to union")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def row_count(df: DataFrame) -> DataFrame:
    """Total rows as a one-row frame."""
    return df.agg(F.count("*").cast("bigint").alias("total_registros"))


def add_audit_columns(df: DataFrame, day: dt.date, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Add ``dt_processamento`` (the processing day) and ``dt_carga`` (the load time, or now)."""
    load = F.lit(loaded_at).cast("timestamp") if loaded_at is not None else F.current_timestamp()
    return df.withColumns({PROCESSING_DATE: F.lit(day), LOAD_TIME: load})


def raw_to_trusted(raw: DataFrame, day: dt.date, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Type raw rows and add audit columns, in trusted-table column order; drops nothing."""
    return add_audit_columns(type_rows(raw), day, loaded_at).select(*TRUSTED_COLUMNS)
