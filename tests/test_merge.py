"""Upsert semantics, the daily refresh and the replay of many days."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from caudal.columns import LANDED_COLUMNS, TRUSTED_COLUMNS, TRUSTED_SCHEMA
from caudal.operators import merge
from caudal.operators.landed import type_rows
from caudal.plans import refresh
from caudal.sources.sinks import read_trusted_table, write_trusted_table
from caudal.tables import new_run_dir, read_table

T0 = dt.datetime(2023, 6, 1, 6, 0, tzinfo=dt.timezone.utc)


def trusted_row(code, day, gross, processed=dt.date(2023, 6, 1), loaded=T0, ree="R1"):
    return ("RES", code, "tipo", "BACIA", ree, 1, "SUL", gross, 1.0, 2.0, 3.0, 4.0, 5.0, day, processed, loaded)


def landed_row(code, day, gross, ingest, ree="R1"):
    return ["RES", code, "tipo", "BACIA", ree, "1", "SUL", day, gross, "1", "2", "3", "4", "5", ingest,
            f"raw/dt={ingest}/x_2024.csv"]


def landed_df(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in LANDED_COLUMNS))


def test_matched_rows_take_source_values_and_keep_processing_date(spark):
    target = spark.createDataFrame(
        [trusted_row(1, dt.date(2023, 1, 1), 10.0), trusted_row(1, dt.date(2023, 1, 1), 11.0),
         trusted_row(None, dt.date(2023, 1, 1), 12.0), trusted_row(2, dt.date(2023, 1, 2), 13.0)],
        TRUSTED_SCHEMA,
    )
    source = type_rows(landed_df(spark, [landed_row("1", "2023-01-01", "", "2024-01-05"),
                                         landed_row("3", "2023-01-03", "7,5", "2024-01-05")]))
    accepted, rejected = merge.prepare_days(source)
    load = dt.datetime(2024, 1, 5, 9, tzinfo=dt.timezone.utc)
    out = merge.merge_rows(target, accepted.drop("dt"), dt.date(2024, 1, 5), load).collect()
    by_code = sorted(out, key=lambda r: (r.cod_resplanejamento is None, r.cod_resplanejamento or 0, r.ena_bruta_res_mwmed or 0))
    assert len(out) == 5 and rejected.count() == 0
    updated = [r for r in by_code if r.cod_resplanejamento == 1]
    assert [r.ena_bruta_res_mwmed for r in updated] == [None, None]  # NULL overwrites
    assert {r.dt_processamento for r in updated} == {dt.date(2023, 6, 1)}
    assert {r.dt_carga for r in updated} == {load.replace(tzinfo=None)}
    inserted = [r for r in by_code if r.cod_resplanejamento == 3][0]
    assert inserted.dt_processamento == dt.date(2024, 1, 5) and inserted.ena_bruta_res_mwmed == 7.5
    untouched = [r for r in by_code if r.cod_resplanejamento == 2][0]
    assert untouched.dt_carga == T0.replace(tzinfo=None)


def test_day_rules_reject_null_keys_and_conflicting_keys(spark):
    rows = [
        landed_row("1", "2023-01-01", "1", "2024-01-05"),
        landed_row("1", "2023-01-01", "1", "2024-01-05"),  # exact repeat counts once
        landed_row("2", "2023-01-01", "1", "2024-01-05"),
        landed_row("2", "2023-01-01", "2", "2024-01-05"),  # same key, other value
        landed_row("x", "2023-01-01", "1", "2024-01-05"),
        landed_row("4", "2023-02-30", "1", "2024-01-05"),
        landed_row("2", "2023-01-01", "9", "2024-01-06"),  # another day is judged alone
    ]
    accepted, rejected = merge.prepare_days(type_rows(landed_df(spark, rows)))
    assert sorted((r.dt.isoformat(), r.cod_resplanejamento) for r in accepted.collect()) == [
        ("2024-01-05", 1), ("2024-01-06", 2)]
    counts = {(r.dt.isoformat(), r.motivo): (r.linhas, r.chaves) for r in merge.rejects_by_day(rejected).collect()}
    assert counts == {("2024-01-05", "chave_nula"): (2, 0), ("2024-01-05", "chave_conflitante"): (2, 1)}


def test_plain_merge_fails_on_a_doubly_matched_target_row(spark):
    target = spark.createDataFrame([trusted_row(1, dt.date(2023, 1, 1), 10.0)], TRUSTED_SCHEMA)
    twice = type_rows(landed_df(spark, [landed_row("1", "2023-01-01", "1", "2024-01-05")] * 2))
    with pytest.raises(ValueError):
        merge.plain_merge_rows(target, twice, dt.date(2024, 1, 5), T0)
    loose = type_rows(landed_df(spark, [landed_row(None, "2023-01-01", "1", "2024-01-05")] * 2
                                + [landed_row("5", "2023-01-01", "1", "2024-01-05")] * 2))
    out = merge.plain_merge_rows(target, loose, dt.date(2024, 1, 5), T0)
    assert out.count() == 5  # NULL keys and unmatched repeats are all inserted


def _partition_files(root):
    found = {}
    for d in os.listdir(root):
        if d.startswith("dt_processamento="):
            found[d] = sorted(os.listdir(os.path.join(root, d)))
    return found


def test_refresh_rewrites_only_touched_partitions_and_is_repeatable(spark, tiny):
    landed = read_table(spark, tiny, "ena_landed")
    day = dt.date(2024, 1, 25)
    load = merge.utc_instant(day)
    run = new_run_dir(spark, "test_refresh")
    root = f"{run}/trusted"
    refresh.copy_base(spark, tiny, root)
    before = _partition_files(root)
    refresh.refresh_day(spark, landed, root, f"{run}/rejects", day, load)
    first = read_trusted_table(spark, root).checkpoint()
    after = _partition_files(root)
    touched = {k for k in after if before.get(k) != after[k]}
    source_keys = merge.prepare_days(type_rows(landed.where(F.col("dt") == "2024-01-25")))[0]
    expected = {f"dt_processamento={r[0]}" for r in read_table(spark, tiny, "ena_trusted_base")
                .join(source_keys, ["cod_resplanejamento", "ena_data"], "left_semi")
                .select("dt_processamento").distinct().collect()} | {f"dt_processamento={day}"}
    assert touched <= expected
    refresh.refresh_day(spark, landed, root, f"{run}/rejects", day, load)
    second = read_trusted_table(spark, root)
    assert first.count() == second.count()
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0


def test_empty_day_changes_nothing(spark, tiny):
    run = new_run_dir(spark, "test_refresh_empty")
    root = f"{run}/trusted"
    refresh.copy_base(spark, tiny, root)
    before = read_trusted_table(spark, root).cache()
    n = before.count()
    refresh.refresh_day(spark, read_table(spark, tiny, "ena_landed"), root, f"{run}/rejects",
                        dt.date(2030, 1, 1), T0)
    after = read_trusted_table(spark, root)
    assert after.count() == n and after.exceptAll(before).count() == 0


def test_replay_equals_applying_days_in_order(spark, tiny):
    landed = read_table(spark, tiny, "ena_landed")
    days = [r[0] for r in landed.select("dt").distinct().orderBy("dt").collect()]
    picked = days[20:26] + days[-3:]
    subset = landed.where(F.col("dt").isin(picked))
    run = new_run_dir(spark, "test_replay")
    refresh.copy_base(spark, tiny, f"{run}/trusted")
    for d in picked:
        day = dt.date.fromisoformat(d)
        refresh.refresh_day(spark, subset, f"{run}/trusted", f"{run}/rejects", day, merge.utc_instant(day))
    sequential = read_trusted_table(spark, f"{run}/trusted")
    replayed = refresh.rebuild_history(spark, read_table(spark, tiny, "ena_trusted_base"), subset,
                                       new_run_dir(spark, "test_replay_set"))
    assert sequential.count() == replayed.count()
    assert sequential.exceptAll(replayed).count() == 0 and replayed.exceptAll(sequential).count() == 0


def test_written_table_keeps_column_order(spark, tiny):
    run = new_run_dir(spark, "test_order")
    write_trusted_table(read_table(spark, tiny, "ena_trusted_base"), f"{run}/t")
    assert read_trusted_table(spark, f"{run}/t").columns == TRUSTED_COLUMNS


def test_refresh_from_raw_folder_equals_refresh_from_table(spark, tiny):
    from caudal.sources.raw import land_rows

    landed = read_table(spark, tiny, "ena_landed")
    day = dt.date(2024, 1, 25)
    run = new_run_dir(spark, "test_refresh_raw")
    land_rows(landed, f"{run}/raw")
    for name in ("a", "b"):
        refresh.copy_base(spark, tiny, f"{run}/{name}")
    refresh.refresh_day(spark, landed, f"{run}/a", f"{run}/rej_a", day, merge.utc_instant(day))
    refresh.refresh_day_from_raw(spark, f"{run}/raw", f"{run}/b", f"{run}/rej_b", day, merge.utc_instant(day))
    a, b = read_trusted_table(spark, f"{run}/a"), read_trusted_table(spark, f"{run}/b")
    assert a.count() == b.count() and a.exceptAll(b).count() == 0


def test_first_refresh_creates_the_table(spark, tiny):
    landed = read_table(spark, tiny, "ena_landed")
    day = dt.date(2024, 1, 25)
    run = new_run_dir(spark, "test_first_refresh")
    refresh.refresh_day(spark, landed, f"{run}/trusted", f"{run}/rejects", day, merge.utc_instant(day))
    table = read_trusted_table(spark, f"{run}/trusted")
    accepted, _ = merge.prepare_days(type_rows(landed.where(F.col("dt") == day.isoformat())))
    assert table.count() == accepted.count()
    assert {r[0] for r in table.select("dt_processamento").distinct().collect()} == {day}
