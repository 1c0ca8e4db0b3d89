"""The query service's data work: paged date-range reads of the trusted table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.columns import OBS_DATE
from caudal.operators import paging
from caudal.operators.ordering import page_bounds
from caudal.tables import read_table

TRUSTED = "ena_trusted_base"
# Start, end, page and size of the requests that the summary answers: a year with data and one without.
SUMMARY_REQUESTS = (
    (dt.date(2023, 1, 1), dt.date(2023, 12, 31), 1, 50), (dt.date(1999, 1, 1), dt.date(1999, 12, 31), 1, 50))


def _default_range(df: DataFrame, start, end):
    if start is None or end is None:
        lo, hi = df.agg(F.min(OBS_DATE), F.max(OBS_DATE)).first()
        start = start or lo or dt.date(2000, 1, 1)
        end = end or hi or dt.date(2000, 1, 1)
    return start, end


def range_query_page(spark: SparkSession, tables_dir: str, start: dt.date | None = None,
                     end: dt.date | None = None, page: int = 1, size: int = 20) -> DataFrame:
    """One page of trusted rows observed in a date range, newest first, with totals.

    Without a range, the whole observed period is queried.
    """
    page_bounds(page, size)
    if start is not None and end is not None:
        paging.check_range(start, end)
    df = read_table(spark, tables_dir, TRUSTED)
    start, end = _default_range(df, start, end)
    return paging.range_page(df, start, end, page, size)


def page_summary(spark: SparkSession, tables_dir: str, requests=SUMMARY_REQUESTS) -> DataFrame:
    """The page envelope of date-range requests, also of those without rows."""
    return paging.page_summary(read_table(spark, tables_dir, TRUSTED), requests)


def page_rows_as_json(spark: SparkSession, tables_dir: str, start: dt.date | None = None,
                      end: dt.date | None = None) -> DataFrame:
    """Trusted rows of a date range rendered as JSON records for the response body."""
    if start is not None and end is not None:
        paging.check_range(start, end)
    df = read_table(spark, tables_dir, TRUSTED)
    start, end = _default_range(df, start, end)
    return paging.rows_as_json(paging.in_range(df, start, end))
