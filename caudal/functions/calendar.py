"""Calendar columns used by the trend and seasonality views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def month_start(c) -> Column:
    """First day of the month of a date column, as a date."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trunc(c, "month")


def add_calendar_columns(df: DataFrame, date_col: str = "ena_data") -> DataFrame:
    """Add ``mes_ano`` (month start), ``mes`` (1-12) and ``ano``."""
    return df.withColumns(
        {
            "mes_ano": month_start(date_col),
            "mes": F.month(date_col),
            "ano": F.year(date_col),
        }
    )
