"""Jobs that start after a crash or meet unusual files."""

import datetime as dt
import io

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from caudal.columns import LANDED_SCHEMA, RAW_COLUMNS
from caudal.operators.quantiles import exact_percentiles
from caudal.operators.raw_quality import sample_rows
from caudal.plans import ingest, refresh
from caudal.sources import catalog, swap
from caudal.sources.files import scan_csv_preamble
from caudal.sources.raw import land_rows, scan_raw_table
from caudal.sources.sinks import read_trusted_table
from caudal.streaming.quality import read_quality_metrics, start_quality_stream
from caudal.streaming.refresh import read_refreshed, start_refresh_stream
from caudal.tables import new_run_dir, read_table, remove_own_folder


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_half_done_replacement_is_finished_first(spark, tiny):
    run = new_run_dir(spark, "test_half_swap")
    root = f"{run}/trusted"
    refresh.copy_base(spark, tiny, root)
    table = read_trusted_table(spark, root).checkpoint()
    days = [r[0] for r in table.select("dt_processamento").distinct().orderBy("dt_processamento").limit(2).collect()]
    new = table.where(F.col("dt_processamento") == days[0]).withColumn("nom_ree", F.lit("novo"))
    swap.stage_partitions(new, root, days)
    # As after a crash between deleting a partition and moving the new one in.
    remove_own_folder(spark, f"{root}/dt_processamento={days[0]}")
    swap.finish_swap(spark, root)
    expected = table.where(~F.col("dt_processamento").isin(days)).unionByName(new)
    _same(read_trusted_table(spark, root), expected)
    swap.finish_swap(spark, root)
    _same(read_trusted_table(spark, root), expected)


def test_a_half_done_first_copy_is_written_again(spark, tiny):
    rows = read_table(spark, tiny, "ena_landed").where("dt between '2024-01-24' and '2024-01-28'")
    base = read_table(spark, tiny, "ena_trusted_base")
    run = new_run_dir(spark, "test_half_copy")
    land_rows(rows, f"{run}/raw")
    refresh.copy_base(spark, tiny, f"{run}/state/trusted")
    remove_own_folder(spark, f"{run}/state/trusted/_SUCCESS")
    start_refresh_stream(spark, f"{run}/raw", base, f"{run}/state", f"{run}/ckpt").awaitTermination()
    expected = refresh.rebuild_history(spark, base, rows, new_run_dir(spark, "test_half_copy_expected"))
    _same(read_refreshed(spark, f"{run}/state"), expected)


def test_quality_stream_takes_a_first_batch_without_codes(spark):
    row = tuple("2024-01-02" if c == "dt" else None for c in LANDED_SCHEMA.fieldNames())
    run = new_run_dir(spark, "test_null_codes")
    land_rows(spark.createDataFrame([row], LANDED_SCHEMA), f"{run}/raw")
    start_quality_stream(spark, f"{run}/raw", f"{run}/state", f"{run}/metrics", f"{run}/ckpt").awaitTermination()
    found = read_quality_metrics(spark, f"{run}/metrics").first()
    assert (found["total_registros"], found["reservatorios_unicos"]) == (1, 0)
    assert scan_raw_table(spark, f"{run}/raw").first()["source_file"].endswith(".parquet")


def test_sample_depends_on_rows_and_seed_only(spark, tiny):
    landed = read_table(spark, tiny, "ena_landed")
    samples = [sorted(map(str, sample_rows(landed.repartition(n), seed=3).collect())) for n in (2, 3, 7)]
    assert len(samples[0]) == 50 and samples[0] == samples[1] == samples[2]
    assert samples[0] != sorted(map(str, sample_rows(landed, seed=4).collect()))


def test_a_value_that_fills_half_of_a_group(spark):
    rows = spark.range(2000).select(F.lit("g").alias("g"), F.when(F.col("id") < 1000, 5.0).otherwise(F.col("id")).alias("v"))
    found = exact_percentiles(rows, ["g"], "v", [0.0, 0.25, 0.5, 1.0]).first()
    assert tuple(found) == ("g", 2000, 5.0, 5.0, 502.5, 1999.0)


def test_an_entry_without_id_still_stands_for_its_year(spark):
    resources = spark.createDataFrame(
        [(1, 0, None, "n", "http://x/ENA_2020.csv", "CSV")],
        "snapshot_id long, posicao int, id string, name string, url string, format string")
    found = catalog.best_resource_per_year(resources, 1, dt.date(2020, 1, 1), dt.date(2020, 2, 1)).collect()
    assert [(r["ano"], r["id"]) for r in found] == [(2020, None)]


def _body(values):
    sink = io.BytesIO()
    pq.write_table(pa.table({"cod_resplanejamento": pa.array([1] * len(values)), "ena_bruta_res_mwmed": values}), sink)
    return sink.getvalue()


def test_a_rerun_with_a_broken_body_is_reported_as_failed(spark):
    resources = spark.createDataFrame(
        [(1, 0, "r", "n", "http://x/ENA_2020.parquet", "PARQUET")],
        "snapshot_id long, posicao int, id string, name string, url string, format string")
    raw = f"{new_run_dir(spark, 'test_rerun')}/raw"

    def status(body):
        downloads = spark.createDataFrame(
            [(1, "r", 200, dt.datetime(2024, 1, 1), body)],
            "download_id long, resource_id string, http_status int, fetched_at timestamp, body binary")
        found = ingest.ingest_range(
            spark, resources, downloads, 1, dt.date(2020, 1, 1), dt.date(2020, 12, 31), dt.date(2024, 1, 1), raw)
        return tuple(found.select("rows_landed", "status").first())

    assert status(_body(pa.array([1.0, 2.0]))) == (2, "landed")
    assert status(b"cut off") == (0, "failed")


def test_a_record_of_empty_fields_stays(spark, tmp_path):
    lines = ["Titulo", ";".join(RAW_COLUMNS), ";" * (len(RAW_COLUMNS) - 1), "x" + ";" * (len(RAW_COLUMNS) - 1)]
    (tmp_path / "a.csv").write_text("\n".join(lines) + "\n", encoding="latin-1")
    found = scan_csv_preamble(spark, str(tmp_path / "a.csv")).collect()
    assert sorted(r[0] or "" for r in found) == ["", "x"]
