"""Stacked yearly files and repaired tables, on files and rows made for the test."""

import datetime as dt
import io

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from caudal.columns import MERGE_ATTRIBUTES, RAW_COLUMNS, TRUSTED_DATA_COLUMNS, TRUSTED_SCHEMA
from caudal.operators.merge import complete_rows
from caudal.sources import stack
from caudal.tables import make_folder, new_run_dir

RECORD = dict(zip(RAW_COLUMNS, ["São João", "1002.0", "", "RIO", "REE", "3", "SUL", "2020-01-02", "12,5", "1e2", "nan", "1.234,5", "0.5", ""],
                  strict=True))


def csv(columns, records, title="", charset="utf-8", end="\n"):
    lines = [";".join(columns), *[";".join(r[c] for c in plain_names(columns)) for r in records]]
    return (title + "\n".join(lines) + end).encode(charset)


def plain_names(columns):
    return [c.strip().lower().replace(" ", "_") for c in columns]


def parquet(**columns):
    out = io.BytesIO()
    pq.write_table(pa.table({c: columns.get(c, [None]) for c in RAW_COLUMNS}), out)
    return out.getvalue()


def test_whole_files_of_every_layout(spark):
    shuffled = [c.upper().replace("_", " ") + " " for c in reversed(RAW_COLUMNS)]
    late = RECORD | {"ena_data": "03/02/2020"}
    bodies = {
        1: ("CSV", csv(RAW_COLUMNS, [RECORD, RECORD], "Título\n", "latin-1")), 2: ("csv", csv(shuffled, [late])),
        3: ("CSV", csv(RAW_COLUMNS, [RECORD], end="")), 4: ("CSV", csv(RAW_COLUMNS[:-1], [RECORD])),
        5: ("CSV", csv(RAW_COLUMNS, [RECORD]) + b"too;short\n"), 6: ("Parquet", b"PAR1 cut off"),
        7: ("PARQUET", parquet(cod_resplanejamento=[1002.0], mlt_ena=[float("nan")], ena_data=[dt.datetime(2020, 1, 2)],
                               ena_queda_bruta=[0.1])), 8: ("ZIP", b"x"), 9: ("CSV", csv(RAW_COLUMNS, []))}
    rows = [(i, 200, fmt, dt.datetime(2021, 1, i), bytearray(body)) for i, (fmt, body) in bodies.items()]
    root = f"{new_run_dir(spark, 'test_stack')}/files"
    make_folder(spark, root)
    saved = stack.save_bodies(
        spark.createDataFrame(rows, "download_id long, http_status int, format string, fetched_at timestamp, body binary"), root)
    assert saved.count() == 8
    found = {}
    for row in stack.stack_files(spark, root).collect():
        found.setdefault(row.file_source, []).append(row)
    assert {name: len(rows) for name, rows in found.items()} == {"1.csv": 2, "2.csv": 1, "7.parquet": 1}
    expected = ("São João", 1002, None, "RIO", "REE", 3, "SUL", 12.5, 100.0, None, None, 0.5, None)
    assert tuple(found["1.csv"][0])[1:] == (*expected, dt.date(2020, 1, 2))
    assert tuple(found["2.csv"][0])[1:] == (*expected, dt.date(2020, 2, 3))
    typed = found["7.parquet"][0]
    assert (typed.cod_resplanejamento, typed.mlt_ena, typed.ena_queda_bruta, typed.ena_data) == (1002, None, 0.1, dt.date(2020, 1, 2))


def test_completing_a_table_overwrites_nothing(spark):
    day, before = dt.date(2026, 1, 1), dt.datetime(2020, 1, 5)

    def row(code, audit=(), **values):
        data = {"cod_resplanejamento": code, "ena_data": dt.date(2020, 1, 1)} | values
        return (*[data.get(c) for c in TRUSTED_DATA_COLUMNS], *audit)

    held = (dt.date(2020, 1, 5), before)
    table = spark.createDataFrame([
        row(1, held, nom_bacia="A", mlt_ena=float("nan")), row(1, held, nom_bacia="A", mlt_ena=5.0), row(None, held)], TRUSTED_SCHEMA)
    source = spark.createDataFrame(
        [row(1, nom_bacia="B", mlt_ena=7.0), row(2, nom_bacia="C")], TRUSTED_SCHEMA[:len(TRUSTED_DATA_COLUMNS)])
    load = dt.datetime(2026, 1, 1, 9)
    once = complete_rows(table, source, day, load).checkpoint()
    found = sorted((r.cod_resplanejamento or 0, r.nom_bacia or "", r.mlt_ena or 0, r.dt_carga == before) for r in once.collect())
    assert found == [(0, "", 0, True), (1, "A", 5.0, True), (1, "A", 7.0, False), (2, "C", 0, False)]
    twice = complete_rows(once, source, day, dt.datetime(2027, 1, 1))
    assert twice.where(F.year("dt_carga") == 2027).count() == 0
    assert twice.select(*MERGE_ATTRIBUTES).exceptAll(once.select(*MERGE_ATTRIBUTES)).isEmpty()
