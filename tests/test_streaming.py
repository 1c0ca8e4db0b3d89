"""Streams equal their batch jobs, across restarts, late files and replayed batches."""


from pyspark.sql import functions as F

from caudal.functions.parse import parse_date_strict, parse_integer
from caudal.operators.landed import type_rows
from caudal.operators.raw_quality import quality_by_day
from caudal.operators import spells
from caudal.plans import refresh
from caudal.sources.raw import land_rows
from caudal.sources.sinks import write_trusted_table
from caudal.streaming.alerts import read_alerts, start_alert_stream
from caudal.streaming.quality import read_quality_metrics, start_quality_stream
from caudal.streaming.refresh import apply_days, read_refreshed, start_refresh_stream
from caudal.streaming.typed_landing import read_typed_landing, start_typed_landing
from caudal.tables import new_run_dir, read_table


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _split(spark, tiny):
    """Landed rows of 30 days, split into an early part and a later part with a late file."""
    landed = read_table(spark, tiny, "ena_landed")
    days = [r[0] for r in landed.select("dt").distinct().orderBy("dt").collect()][15:45]
    rows = landed.where(F.col("dt").isin(days))
    early = rows.where(F.col("dt") <= days[19])
    # A file for an already-processed day arrives after later days: made-up late landing.
    late = rows.where((F.col("dt") > days[19]) | (F.col("dt") == days[3]))
    first = early.where(F.col("dt") != days[3]).unionByName(early.where(F.col("dt") == days[3]).limit(1))
    return rows, first, late.exceptAll(first)


def test_refresh_stream_survives_restart_and_late_files(spark, tiny):
    rows, first, rest = _split(spark, tiny)
    base = read_table(spark, tiny, "ena_trusted_base")
    run = new_run_dir(spark, "test_refresh_stream")
    land_rows(first, f"{run}/raw")
    start_refresh_stream(spark, f"{run}/raw", base, f"{run}/state", f"{run}/ckpt", 7).awaitTermination()
    land_rows(rest, f"{run}/raw", append=True)
    start_refresh_stream(spark, f"{run}/raw", base, f"{run}/state", f"{run}/ckpt", 7).awaitTermination()
    expected = refresh.rebuild_history(spark, base, rows, new_run_dir(spark, "test_refresh_expected"))
    streamed = read_refreshed(spark, f"{run}/state")
    _same(streamed, expected)
    # Replaying a batch's days leaves the table unchanged.
    days = sorted(r[0] for r in rows.select("dt").distinct().limit(3).collect())
    apply_days(spark, days, f"{run}/raw", base, f"{run}/state/trusted", f"{run}/state/versions",
               f"{run}/state/rejects")
    _same(read_refreshed(spark, f"{run}/state"), expected)


def test_alerts_follow_the_table_across_restart_and_late_files(spark, tiny):
    rows, first, rest = _split(spark, tiny)
    base = read_table(spark, tiny, "ena_trusted_base")
    run = new_run_dir(spark, "test_alert_stream")
    for part in (first, rest):
        land_rows(part, f"{run}/raw", append=part is rest)
        start_alert_stream(spark, f"{run}/raw", base, f"{run}/state", f"{run}/ckpt", 12).awaitTermination()
    table = read_refreshed(spark, f"{run}/state")
    last = table.where("cod_resplanejamento is not null").agg(F.max("ena_data")).first()[0]
    gaps = spells.missing_day_ranges(table).select("cod_resplanejamento", F.lit("sem_dados").alias("tipo"), "inicio", "fim", "dias")
    dry = spells.low_inflow_spells(table).select("cod_resplanejamento", F.lit("seca").alias("tipo"), "inicio", "fim", "dias")
    expected = gaps.unionByName(dry).where("dias >= 7").withColumn("aberto", F.col("fim") == F.lit(last))
    assert expected.count() > 0
    _same(read_alerts(spark, f"{run}/state"), expected)


def test_streams_without_landed_files(spark, tiny):
    run = new_run_dir(spark, "test_empty_streams")
    base = read_table(spark, tiny, "ena_trusted_base").limit(0)
    land_rows(read_table(spark, tiny, "ena_landed").limit(0), f"{run}/raw")
    start_typed_landing(spark, f"{run}/raw", f"{run}/typed", f"{run}/ckpt1").awaitTermination()
    assert read_typed_landing(spark, f"{run}/typed").count() == 0
    start_quality_stream(spark, f"{run}/raw", f"{run}/q", f"{run}/metrics", f"{run}/ckpt2").awaitTermination()
    assert read_quality_metrics(spark, f"{run}/metrics").count() == 0
    start_alert_stream(spark, f"{run}/raw", base, f"{run}/state", f"{run}/ckpt3").awaitTermination()
    assert read_alerts(spark, f"{run}/state").count() == 0


def test_typed_landing_neither_loses_nor_duplicates(spark, tiny):
    rows, first, rest = _split(spark, tiny)
    run = new_run_dir(spark, "test_typed_stream")
    land_rows(first, f"{run}/raw")
    start_typed_landing(spark, f"{run}/raw", f"{run}/typed", f"{run}/ckpt", 5).awaitTermination()
    land_rows(rest, f"{run}/raw", append=True)
    start_typed_landing(spark, f"{run}/raw", f"{run}/typed", f"{run}/ckpt", 5).awaitTermination()
    typed = read_typed_landing(spark, f"{run}/typed")
    expected = type_rows(rows)
    _same(typed.select(*expected.columns), expected)


def test_quality_stream_updates_days_with_late_files(spark, tiny):
    rows, first, rest = _split(spark, tiny)
    run = new_run_dir(spark, "test_quality_stream")
    land_rows(first, f"{run}/raw")
    start_quality_stream(spark, f"{run}/raw", f"{run}/state", f"{run}/metrics", f"{run}/ckpt", 4).awaitTermination()
    land_rows(rest, f"{run}/raw", append=True)
    start_quality_stream(spark, f"{run}/raw", f"{run}/state", f"{run}/metrics", f"{run}/ckpt", 4).awaitTermination()
    _same(read_quality_metrics(spark, f"{run}/metrics"), quality_by_day(rows))


def test_an_earlier_day_arriving_late_moves_new_keys_without_leaving_copies(spark, tiny):
    landed = read_table(spark, tiny, "ena_landed")
    base = read_table(spark, tiny, "ena_trusted_base")
    typed = type_rows(landed).where(F.col("cod_resplanejamento").isNotNull() & F.col("ena_data").isNotNull())
    new_keys = typed.join(base, ["cod_resplanejamento", "ena_data"], "left_anti")
    pairs = (new_keys.groupBy("cod_resplanejamento", "ena_data").agg(F.min("dt").alias("d1"), F.max("dt").alias("d2"))
             .where(F.col("d1") < F.col("d2")).orderBy("d1", "d2").first())
    early, late = pairs.d1.isoformat(), pairs.d2.isoformat()
    # Only this key's rows, so the later day's partition is left empty when the key moves.
    rows = landed.where(
        F.col("dt").isin(early, late)
        & (parse_integer("cod_resplanejamento") == pairs.cod_resplanejamento)
        & (parse_date_strict("ena_data") == F.lit(pairs.ena_data))
    )
    run = new_run_dir(spark, "test_late_day")
    land_rows(rows, f"{run}/raw")
    from caudal.sources.sinks import write_trusted_table

    write_trusted_table(base, f"{run}/trusted")
    for days in ([late], [early]):  # the later day is applied first
        apply_days(spark, days, f"{run}/raw", base, f"{run}/trusted", f"{run}/versions", f"{run}/rejects")
    expected = refresh.rebuild_history(spark, base, rows, new_run_dir(spark, "test_late_day_expected"))
    from caudal.sources.sinks import read_trusted_table

    _same(read_trusted_table(spark, f"{run}/trusted"), expected)


def test_a_late_contradiction_withdraws_the_only_row_of_a_day(spark, tiny):
    base = read_table(spark, tiny, "ena_trusted_base").limit(0)
    rows = type_rows(read_table(spark, tiny, "ena_landed"))
    key = rows.where("cod_resplanejamento is not null and ena_data is not null").first()
    one = (
        read_table(spark, tiny, "ena_landed")
        .where((F.col("dt") == str(key.dt)) & (parse_integer("cod_resplanejamento") == key.cod_resplanejamento)
               & (parse_date_strict("ena_data") == F.lit(key.ena_data)))
        .limit(1).checkpoint()
    )
    run = new_run_dir(spark, "test_withdrawn")
    folders = f"{run}/raw", base, f"{run}/state", f"{run}/ckpt"
    land_rows(one, f"{run}/raw")
    start_refresh_stream(spark, *folders).awaitTermination()
    assert read_refreshed(spark, f"{run}/state").count() == 1
    # A made-up second reading of the same reservoir and day.
    land_rows(one.withColumn("nom_ree", F.lit("outro")), f"{run}/raw", append=True)
    start_refresh_stream(spark, *folders).awaitTermination()
    assert read_refreshed(spark, f"{run}/state").count() == 0


def test_a_batch_reads_versions_of_its_own_months_only(spark, tiny):
    base = read_table(spark, tiny, "ena_trusted_base").limit(0)
    one = read_table(spark, tiny, "ena_landed").where(
        parse_integer("cod_resplanejamento").isNotNull() & parse_date_strict("ena_data").isNotNull()).limit(1)
    run = new_run_dir(spark, "test_months")
    land_rows(one, f"{run}/raw")
    # Made-up text in place of a Parquet file: reading this month would fail.
    unreadable = f"{run}/state/versions/mes_observacao=1950-01-01/dt=1950-02-01"
    spark.createDataFrame([("not parquet",)], "value string").write.text(unreadable)
    start_refresh_stream(spark, f"{run}/raw", base, f"{run}/state", f"{run}/ckpt").awaitTermination()
    assert read_refreshed(spark, f"{run}/state").count() == 1


def test_a_batch_works_out_its_fresh_rows_once(spark, tiny):
    landed, base = read_table(spark, tiny, "ena_landed"), read_table(spark, tiny, "ena_trusted_base")
    day = landed.agg(F.max("dt")).first()[0]
    run = new_run_dir(spark, "test_fresh_rows")
    land_rows(landed.where(F.col("dt") == day), f"{run}/raw")
    write_trusted_table(base, f"{run}/trusted")
    found = apply_days(spark, [day], f"{run}/raw", base, f"{run}/trusted", f"{run}/versions", f"{run}/rejects")
    for rows in found:
        assert rows.count() > 0
        assert "Join" not in rows._jdf.queryExecution().optimizedPlan().toString()
        assert "Relation" not in rows._jdf.queryExecution().optimizedPlan().toString()
