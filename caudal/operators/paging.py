"""Date-range queries over the trusted table, paged newest first, and JSON rows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caudal.columns import CODE, LOAD_TIME, OBS_DATE, TRUSTED_COLUMNS
from caudal.operators.ordering import page_bounds, page_envelope


def check_range(start: dt.date, end: dt.date) -> None:
    if start > end:
        raise ValueError(f"start {start} is after end {end}")


def in_range(df: DataFrame, start: dt.date, end: dt.date, date_col: str = OBS_DATE) -> DataFrame:
    """Rows observed from ``start`` to ``end`` inclusive (pushed down to the Parquet scan)."""
    check_range(start, end)
    return df.where(F.col(date_col).between(F.lit(start), F.lit(end)))


def newest_first(columns=TRUSTED_COLUMNS) -> list:
    """Observation day descending, then code (NULLs last), then load time, then the other columns.

    Only identical rows stay tied, so consecutive pages never repeat or lose a record.
    """
    rest = [c for c in columns if c not in (OBS_DATE, CODE, LOAD_TIME)]
    return [F.col(OBS_DATE).desc(), F.col(CODE).asc_nulls_last(), F.col(LOAD_TIME).asc(), *rest]


def range_page(df: DataFrame, start: dt.date, end: dt.date, page: int = 1, size: int = 20) -> DataFrame:
    """One page of the rows in range, newest first, with the page envelope.

    Rows are counted per observation day first (one small record per day);
    only the days that hold the page are then sorted, however deep it is.
    """
    first, last = page_bounds(page, size)
    rows = in_range(df, start, end)
    days, before, skipped = [], 0, 0
    counts = rows.groupBy(OBS_DATE).count().orderBy(F.col(OBS_DATE).desc()).collect()
    for day in counts:
        if before + day["count"] < first:
            skipped = before + day["count"]
        elif before < last:
            days.append(day[OBS_DATE])
        before += day["count"]
    order = newest_first()
    cut = rows.where(F.col(OBS_DATE).isin(days)).orderBy(*order).offset(first - 1 - skipped).limit(size)
    position = F.row_number().over(Window.orderBy(*order)) + F.lit(first - 1)
    return cut.withColumn("posicao", position.cast("bigint")).select(
        "posicao", *TRUSTED_COLUMNS, *page_envelope(F.lit(before), page, size))


NO_ROWS_MESSAGE = "Nenhum dado encontrado no BigQuery para o período especificado."


def page_summary(df: DataFrame, requests: Sequence[tuple[dt.date, dt.date, int, int]]) -> DataFrame:
    """Totals, page numbers and message of each request (start, end, page, size), one row even without data."""
    for start, end, page, size in requests:
        check_range(start, end)
        page_bounds(page, size)
    counts = df.agg(*[
        F.count_if(F.col(OBS_DATE).between(F.lit(start), F.lit(end))).alias(f"n{i}")
        for i, (start, end, _, _) in enumerate(requests)])
    total = F.col("total")
    message = F.when(total == 0, F.lit(NO_ROWS_MESSAGE)).otherwise(
        F.concat(F.lit("Consulta retornou "), total.cast("string"), F.lit(" registros com sucesso.")))
    answers = F.array(*[
        F.struct(
            F.lit(start).alias("data_inicio"), F.lit(end).alias("data_fim"), F.col(f"n{i}").alias("total"),
            F.lit(page).cast("bigint").alias("pagina_atual"), F.lit(size).cast("bigint").alias("tamanho_pagina"))
        for i, (start, end, page, size) in enumerate(requests)])
    return counts.select(F.inline(answers)).select(
        "data_inicio", "data_fim", total.cast("bigint").alias("total_registros"),
        F.ceil(total / F.col("tamanho_pagina")).cast("bigint").alias("total_paginas"),
        "pagina_atual", "tamanho_pagina", message.alias("mensagem"))


def sort_newest_first(df: DataFrame) -> DataFrame:
    """Rows ordered newest observation first, ties by code (NULLs last), load time and the other columns."""
    return df.orderBy(*newest_first(df.columns))


def rows_as_json(df: DataFrame, columns=TRUSTED_COLUMNS) -> DataFrame:
    """Each row as one JSON object with every column as a key, NULLs as explicit nulls."""
    return df.select(
        F.to_json(
            F.struct(*columns),
            {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
             "dateFormat": "yyyy-MM-dd", "timeZone": "UTC"},
        ).alias("registro")
    )
