"""Storage-layer retention as a filter: which rows a layer still keeps on a day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Retention period in days per storage layer; None keeps data forever.
RETENTION_DAYS = {"raw": 30, "bronze": 90, "silver": 365, "gold": None}


def retained(df: DataFrame, date_col: str, layer: str, as_of: dt.date) -> DataFrame:
    """Rows dated after ``as_of`` minus the layer's retention (later rows survive too).

    On a table partitioned by ``date_col`` this is a partition filter, so the
    expired folders are never read.  Nothing is deleted.
    """
    if layer not in RETENTION_DAYS:
        raise ValueError(f"unknown layer {layer!r}; expected one of {sorted(RETENTION_DAYS)}")
    days = RETENTION_DAYS[layer]
    if days is None:
        return df
    cutoff = as_of - dt.timedelta(days=days)
    return df.where(F.col(date_col).try_cast("date") > F.lit(cutoff))
