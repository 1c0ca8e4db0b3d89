"""Forecast accuracy on held-out days, and the shape of the physical plans."""

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from caudal.operators import forecast
from caudal.plans import dashboards, profiling, query_api, raw_quality
from caudal.plans import forecast as plans
from caudal.tables import new_run_dir, read_table


def test_forecast_beats_naive_baselines_on_held_out_days(spark):
    # Made-up seasonal series with persistent anomalies for three reservoirs.
    rng = np.random.default_rng(11)
    start = dt.date(2018, 1, 1)
    rows = []
    for code in (1, 2, 3):
        a = 0.0
        for i in range(6 * 365):
            day = start + dt.timedelta(days=i)
            a = 0.9 * a + rng.normal(0, 20)
            season = 300 + 200 * math.sin(2 * math.pi * (day.month - 1) / 12)
            rows.append((code, day, float(season + a)))
    df = spark.createDataFrame(rows, "cod long, dia date, y double")
    scores = forecast.backtest(df, "cod", "dia", "y", dt.date(2023, 6, 30), horizon=30).collect()
    model = sum(r.mae_modelo for r in scores)
    assert model < sum(r.mae_climatologia for r in scores)
    assert model < sum(r.mae_persistencia for r in scores)
    out = forecast.forecast(df, "cod", "dia", "y", horizon=10)
    assert out.count() == 30 and out.where(F.col("ena_bruta_prevista").isNull()).count() == 0


def _stored_energy(spark, rows, name):
    folder = new_run_dir(spark, name)
    spark.createDataFrame(
        rows, "cod_resplanejamento long, ear_data date, ear_total_mwmes double"
    ).write.parquet(f"{folder}/ear_daily.parquet")
    return {(r[0], r[1]): r for r in plans.stored_energy_forecast(spark, folder).collect()}


def test_stored_energy_forecast_holds_out_the_last_days(spark):
    first, last = dt.date(2022, 1, 1), dt.date(2024, 6, 30)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    rows = [(1, day, 100.0 * day.month) for day in days]
    cutoff = last - dt.timedelta(days=90)
    rows += [(2, dt.date(2024, 1, 5), 7.0), (2, dt.date(2024, 1, 5), 9.0), (3, last, 5.0)]
    rows += [(0, last, 1.0), (None, last, 1.0), (4, None, 1.0), (5, last, float("nan")), (6, last, -1.0), (7, last, None)]
    found = _stored_energy(spark, rows, "test_stored")
    assert {code for code, _ in found} == {1, 2, 3}
    assert len(found) == 2 * 180 + 90
    for (code, day), row in found.items():
        assert row.retido == (cutoff < day <= last) and (row.retido or day > last)
        value = {1: 100.0 * day.month, 2: 8.0, 3: 5.0}[code]
        assert math.isclose(row.ear_prevista, value)
        assert row.ear_observada == (value if code == 1 and row.retido else None)
    # Other values on the held-out days change only what follows them.
    changed = _stored_energy(spark, [(c, d, y + 50 if y and d and d > cutoff else y) for c, d, y in rows], "test_changed")
    assert all(changed[k].ear_prevista == r.ear_prevista for k, r in found.items() if r.retido)


def test_stored_energy_forecast_of_an_empty_table(spark):
    assert _stored_energy(spark, [], "test_no_energy") == {}


def test_stored_energy_forecast_beats_the_last_value(spark, small):
    found = plans.stored_energy_forecast(spark, small).toPandas()
    daily = read_table(spark, small, "ear_daily").where(
        "cod_resplanejamento > 0 and ear_total_mwmes >= 0 and not isnan(ear_total_mwmes) and ear_data is not null"
    ).groupBy("cod_resplanejamento", "ear_data").agg(F.avg("ear_total_mwmes").alias("y")).toPandas()
    assert np.isfinite(found.ear_prevista).all() and (found.ear_prevista >= 0).all()
    used = daily[daily.ear_data < found[found.retido].ear_data.min()].sort_values("ear_data")
    used = used.assign(month=[d.month for d in used.ear_data])
    scored = found[found.retido & found.ear_observada.notna()]
    scored = scored[scored.cod_resplanejamento.map(used.groupby("cod_resplanejamento").size()) >= 365]
    last = scored.cod_resplanejamento.map(used.groupby("cod_resplanejamento").y.last())
    monthly = used.groupby(["cod_resplanejamento", "month"]).y.mean()
    usual = [monthly[code, day.month] for code, day in zip(scored.cod_resplanejamento, scored.ear_data, strict=True)]
    error = (scored.ear_prevista - scored.ear_observada).abs().mean()
    assert len(scored) > 100
    assert error <= (last - scored.ear_observada).abs().mean()
    assert error <= 1.05 * (usual - scored.ear_observada).abs().mean()


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_filter_reaches_the_scan(spark, tiny):
    df = query_api.range_query_page(spark, tiny, dt.date(2023, 1, 1), dt.date(2023, 12, 31))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(ena_data), GreaterThanOrEqual(ena_data" in plan
    assert "TakeOrderedAndProject" in plan or "Limit" in plan


def test_aggregations_prune_columns_and_use_no_python(spark, tiny):
    for df in (dashboards.monthly_trend(spark, tiny), raw_quality.raw_quality_summary(spark, tiny),
               profiling.null_counts(spark, tiny)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    trend = _plan(dashboards.monthly_trend(spark, tiny))
    assert "ReadSchema: struct<nom_subsistema:string,ena_bruta_res_mwmed:double,ena_data:date>" in trend
    assert "HashAggregate" in trend and "partial_avg" in trend


def test_one_ingest_day_prunes_the_raw_layer(spark, tiny):
    from caudal.plans.refresh import landed_day
    from caudal.sources.raw import land_rows, scan_raw_days, scan_raw_table

    run = new_run_dir(spark, "test_prune")
    land_rows(read_table(spark, tiny, "ena_landed"), f"{run}/raw")
    day = dt.date(2024, 1, 25)
    plan = _plan(landed_day(scan_raw_table(spark, f"{run}/raw"), day))
    assert "PartitionFilters: [isnotnull(dt" in plan and "(dt#" in plan
    only_day = scan_raw_days(spark, f"{run}/raw", [day])
    assert only_day.inputFiles() and all("dt=2024-01-25" in f for f in only_day.inputFiles())
    assert only_day.count() == landed_day(read_table(spark, tiny, "ena_landed"), day).count()


def test_hot_group_statistics_are_broadcast(spark, tiny):
    plan = _plan(dashboards.box_outliers_by_basin(spark, tiny))
    assert "BroadcastHashJoin [nom_bacia" in plan
