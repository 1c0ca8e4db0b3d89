"""Source-file readers and frame helpers, with files written to a fresh folder."""

import datetime as dt
import os
import tempfile

import pytest

from caudal.columns import RAW_COLUMNS
from caudal.operators import frames
from caudal.operators.ordering import paginate
from caudal.sources.files import add_lineage, scan_csv_preamble, scan_parquet
from pyspark.sql import functions as F

# Made-up reservoir rows for the test files.
ROW_A = "PARANÁ;1;tipo;BACIA;REE;1;SUL;2023-01-01;1,5;;2;3;4;5"
ROW_B = "ITAÚBA;2;tipo;BACIA;;1;SUL;2023-01-02;;2,5;2;3;4;5"


def _write(folder, name, text, encoding):
    path = os.path.join(folder, name)
    with open(path, "wb") as fh:
        fh.write(text.encode(encoding))
    return path


def test_titled_latin1_files_keep_accents(spark):
    folder = tempfile.mkdtemp(prefix="caudal-files-")
    header = ";".join(RAW_COLUMNS)
    a = _write(folder, "a_2023.csv", f"ENA DIÁRIA\n{header}\n{ROW_A}\n", "latin-1")
    b = _write(folder, "b_2023.csv", f"TÍTULO\n{header}\n{ROW_B}\n", "latin-1")
    c = _write(folder, "c_2023.csv", f"{header}\n{ROW_A}\n", "latin-1")  # no title: rejected
    rows = sorted(r.nom_reservatorio for r in scan_csv_preamble(spark, [a, b, c]).collect())
    assert rows == ["ITAÚBA", "PARANÁ"]


def test_parquet_and_lineage(spark):
    folder = tempfile.mkdtemp(prefix="caudal-files-")
    spark.createDataFrame([(1, "a")], "x long, y string").write.parquet(os.path.join(folder, "p"))
    df = add_lineage(scan_parquet(spark, os.path.join(folder, "p")), dt.datetime(2024, 1, 1))
    row = df.first()
    assert row.file_source.endswith(".parquet") and row.ingestion_timestamp == dt.datetime(2024, 1, 1)


def test_frame_helpers(spark):
    df = spark.createDataFrame([(1, 2)], "`ENA Data` long, ` Nom ` long")
    assert frames.normalize_column_names(df).columns == ["ena_data", "nom"]
    with pytest.raises(ValueError):
        frames.normalize_column_names(spark.createDataFrame([(1, 2)], "`A` long, `a ` long"))
    with pytest.raises(KeyError):
        frames.drop_columns(df, ["id_subsistema"])
    u = frames.union_by_name([spark.createDataFrame([(1,)], "a long"), spark.createDataFrame([(2,)], "b long")])
    assert sorted((tuple(r) for r in u.collect()), key=str) == [(1, None), (None, 2)]
    assert frames.row_count(u).first()[0] == 2


def test_paginate_positions(spark):
    df = spark.range(45).withColumn("k", F.col("id") % 7)
    page = paginate(df, [F.col("k"), F.col("id")], page=3, size=20).collect()
    assert [r.posicao for r in page] == list(range(41, 46))
