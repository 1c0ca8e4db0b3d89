"""Catalog selection, download parsing and the ingest run, on hand-built inputs."""

import datetime as dt
import io

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caudal.columns import RAW_COLUMNS
from caudal.plans import ingest
from caudal.sources import catalog
from caudal.tables import new_run_dir

RESOURCE = T.StructType([T.StructField(c, T.StringType()) for c in ("id", "name", "url", "format", "created")])
SNAPSHOT = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("package_id", T.StringType()),
    T.StructField("result", T.StructType([T.StructField("resources", T.ArrayType(RESOURCE))])),
])
DOWNLOAD = T.StructType([
    T.StructField("download_id", T.LongType()), T.StructField("snapshot_id", T.LongType()),
    T.StructField("resource_id", T.StringType()), T.StructField("resource_name", T.StringType()),
    T.StructField("format", T.StringType()), T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.BinaryType()),
])
WHEN = dt.datetime(2024, 3, 1, 12, 0)


def res(rid, file, fmt):
    return (rid, file.upper(), f"https://example.test/r/{rid}/download/{file}", fmt, "2024-01-01")


def snapshots(spark, resources, sid=1):
    return spark.createDataFrame([(sid, WHEN, "pkg", (resources,)), (2, WHEN, "pkg", None)], SNAPSHOT)


def test_year_rule_and_supported_formats(spark):
    listed = [res("a", "x_202301.csv", "CSV"), res("b", "x_2023_01.csv", "csv"), res("c", "x_2023.CSV", "CSV"),
              res("d", "x_2023.csv?v=1", "CSV"), res("e", "x_2023.zip", "ZIP"), res("f", "x_2022.parquet", None)]
    rows = catalog.supported_resource_years(catalog.catalog_resources(snapshots(spark, listed))).collect()
    assert sorted((r.id, r.ano, r.formato) for r in rows) == [("a", 2023, "CSV"), ("b", 1, "CSV")]


def test_flatten_keeps_positions_and_skips_missing_lists(spark):
    listed = [res("a", "x_2023.csv", "CSV"), res("a", "x_2023.csv", "CSV")]
    rows = catalog.catalog_resources(snapshots(spark, listed)).collect()
    assert [(r.snapshot_id, r.posicao, r.id) for r in rows] == [(1, 0, "a"), (1, 1, "a")]


def test_last_parquet_else_first_csv(spark):
    listed = [res("c1", "x_2023.csv", "CSV"), res("p1", "x_2023.parquet", "PARQUET"),
              res("c2", "x_2023.csv", "CSV"), res("p2", "x_2023.parquet", "Parquet"),
              res("c3", "x_2022.csv", "CSV"), res("c4", "x_2022.csv", "CSV"), res("z", "x_2021.zip", "ZIP")]
    resources = catalog.catalog_resources(snapshots(spark, listed))
    rows = catalog.best_resource_per_year(resources, 1, dt.date(2021, 12, 31), dt.date(2023, 1, 1)).collect()
    assert sorted((r.ano, r.id, r.format) for r in rows) == [(2022, "c3", "CSV"), (2023, "p2", "Parquet")]
    with pytest.raises(ValueError):
        catalog.best_resource_per_year(resources, 1, dt.date(2023, 2, 1), dt.date(2023, 1, 31))


def latin1_body(title, records, cut=False):
    text = title + "\n" + ";".join(RAW_COLUMNS) + "\n" + "".join(r + "\n" for r in records)
    data = text.encode("latin-1")
    return data[:-5] if cut else data


RECORD = "PARANÁ;1;tipo;BACIA;REE;1;SUL;2023-01-01;1,5;;2;3;4;5"


def downloads(spark, bodies, fmt="CSV"):
    rows = [(i, 1, f"r{i}", "n", fmt, "u", WHEN, 200, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, DOWNLOAD)


def parquet_body(table):
    sink = io.BytesIO()
    pq.write_table(table, sink)
    return sink.getvalue()


def test_ingest_lands_each_year_once_and_isolates_failures(spark):
    listed = [res("c22", "x_2022.csv", "CSV"), res("c23", "x_2023.csv", "CSV"), res("c24", "x_2024.csv", "CSV")]
    resources = catalog.catalog_resources(snapshots(spark, listed))
    good = latin1_body("T", [RECORD, RECORD])
    rows = [
        (1, 1, "c22", "n", "CSV", "u", WHEN, 200, good),
        (2, 1, "c23", "n", "CSV", "u", WHEN, 200, latin1_body("T", [RECORD], cut=True)),
        (3, 1, "c24", "n", "CSV", "u", WHEN, 404, None),
        (4, 1, "c22", "n", "CSV", "u", WHEN - dt.timedelta(days=1), 200, latin1_body("T", [RECORD] * 5)),
    ]
    dls = spark.createDataFrame(rows, DOWNLOAD)
    run = new_run_dir(spark, "test_ingest")
    day = dt.date(2024, 3, 2)
    status = ingest.ingest_range(spark, resources, dls, 1, dt.date(2022, 1, 1), dt.date(2024, 12, 31), day, f"{run}/raw")
    got = sorted((r.ano, r.rows_landed, r.status) for r in status.collect())
    assert got == [(2022, 2, "landed"), (2023, 0, "failed"), (2024, 0, "failed")]
    # A rerun for the same day replaces only the years it lands.
    status2 = ingest.ingest_range(spark, resources, dls, 1, dt.date(2022, 1, 1), dt.date(2022, 12, 31), day, f"{run}/raw")
    assert status2.count() == 1
    landed = ingest.landed_records(spark, f"{run}/raw", day)
    assert landed.count() == 2
    assert landed.where(F.col("ena_bruta_res_percentualmlt").isNotNull()).count() == 0


def test_empty_selection_lands_nothing(spark):
    resources = catalog.catalog_resources(snapshots(spark, [res("z", "x_2022.zip", "ZIP")]))
    dls = spark.createDataFrame([], DOWNLOAD)
    run = new_run_dir(spark, "test_ingest_empty")
    status = ingest.ingest_range(spark, resources, dls, 1, dt.date(2022, 1, 1), dt.date(2022, 12, 31),
                                 dt.date(2024, 1, 1), f"{run}/raw")
    assert status.count() == 0
