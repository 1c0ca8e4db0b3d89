"""Forecasts per reservoir, basin and subsystem that add up."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from caudal.columns import CODE
from caudal.operators import reconcile
from caudal.plans.forecast import inflow_forecast_by_level

DAY = dt.date(2024, 1, 1)
SUMS = np.array([[1, 1, 1], [1, 1, 0], [0, 0, 1], [1, 0, 0], [0, 1, 0], [0, 0, 1]], float)


def levels(spark, y, v):
    """One subsystem with the basins A (reservoirs 1 and 2) and B (reservoir 3)."""
    top = [("S", DAY, y[0], v[0])]
    basins = [("S", b, DAY, y[i], v[i]) for b, i in (("A", 1), ("B", 2))]
    leaves = [("S", b, code, DAY, y[code + 2], v[code + 2]) for b, code in (("A", 1), ("A", 2), ("B", 3))]
    names = f"{reconcile.SUBSYSTEM} string, {reconcile.BASIN} string, {CODE} long, dia date, y double, v double".split(", ")
    return [spark.createDataFrame(rows, ", ".join(names[:n] + names[3:])) for n, rows in ((1, top), (2, basins), (3, leaves))]


def reconciled(spark, y, v):
    return [r.soma for level in reconcile.reconcile(levels(spark, y, v))
            for r in level.orderBy(*[c for c in (reconcile.SUBSYSTEM, reconcile.BASIN, CODE) if c in level.columns]).collect()]


def test_equals_the_least_squares_solution(spark):
    y, v = np.array([100.0, 70, 20, 40, 45, 25]), np.array([9.0, 4, 2, 1, 3, 5])
    weights = np.diag(1 / v)
    leaves = np.linalg.solve(SUMS.T @ weights @ SUMS, SUMS.T @ weights @ y)
    assert reconciled(spark, y.tolist(), v.tolist()) == pytest.approx((SUMS @ leaves).tolist())


def test_no_reservoir_falls_below_zero(spark):
    found = reconciled(spark, [10.0, 10.0, 0.0, 1.0, 50.0, 0.0], [0.001, 0.001, 1.0, 100.0, 1.0, 1.0])
    assert min(found) >= 0
    assert found[0] == pytest.approx(found[1] + found[2]) and found[1] == pytest.approx(found[3] + found[4])


def test_totals_agree_and_errors_do_not_grow(spark, small):
    rows = inflow_forecast_by_level(spark, small).toPandas()
    keys = [reconcile.SUBSYSTEM, reconcile.BASIN]
    by_level = {name: part for name, part in rows.groupby("nivel")}
    for above, below, shared in (("subsistema", "bacia", keys[:1]), ("bacia", "reservatorio", keys)):
        index = [*shared, "ena_data", "retido"]
        sums = by_level[below].groupby(index)["ena_prevista"].sum()
        assert by_level[above].set_index(index)["ena_prevista"].sort_index().to_numpy() == pytest.approx(
            sums.sort_index().to_numpy())
    for part in by_level.values():
        seen = part.dropna(subset="ena_observada")
        assert len(seen)
        own, together = ((seen[c] - seen.ena_observada).abs().mean() for c in ("ena_isolada", "ena_prevista"))
        print("LEVEL", part.nivel.iloc[0], len(seen), own, together)
        assert together <= own * 1.02


def test_missing_days_take_the_month_of_the_reservoir(spark):
    rows = [("S", "A", 1, DAY, 4.0), ("S", "A", 1, DAY + dt.timedelta(2), 8.0), ("S", "A", 2, DAY, 1.0)]
    series = spark.createDataFrame(rows, f"{reconcile.SUBSYSTEM} string, {reconcile.BASIN} string, {CODE} long, dia date, y double")
    found = reconcile.complete_days(series).groupBy("dia").agg(F.sum("y").alias("y")).orderBy("dia").collect()
    assert [r.y for r in found] == [5.0, 7.0, 9.0]
