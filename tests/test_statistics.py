"""Exact quantiles, box plots and gap fills against numpy and hand-worked examples."""

import numpy as np
import pytest

from caudal.operators import distribution
from caudal.operators.quantiles import approx_percentiles, exact_percentiles, quantile_name


def test_exact_percentiles_match_numpy_with_a_hot_group(spark):
    rng = np.random.default_rng(3)
    rows = [("hot", float(v)) for v in rng.integers(0, 50, 3000)]  # a third of rows and more in one group
    rows += [(f"g{i % 7}", float(v)) for i, v in enumerate(rng.normal(10, 3, 1500))]
    rows += [("g0", None), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]
    got = {r["g"]: r for r in exact_percentiles(df, ["g"], "v", probs).collect()}
    assert "nulls" not in got
    for g in {r[0] for r in rows if r[1] is not None}:
        values = np.array([v for k, v in rows if k == g and v is not None])
        assert got[g]["n"] == len(values)
        for p in probs:
            assert got[g][quantile_name(p)] == pytest.approx(np.quantile(values, p), rel=1e-12, abs=1e-12)


def test_exact_percentiles_without_groups(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    row = exact_percentiles(df, [], "v", [0.5]).first()
    assert row["n"] == 4 and row[quantile_name(0.5)] == 2.5


def test_box_plot_example(spark):
    df = spark.createDataFrame(
        [("b", 1, None, float(v)) for v in [1, 2, 3, 4, 100]] + [("b", 1, None, None)],
        "nom_bacia string, cod_resplanejamento long, ena_data date, ena_bruta_res_mwmed double",
    )
    stats = distribution.box_stats(df).first()
    assert (stats.n, stats.q1, stats.mediana, stats.q3) == (5, 2.0, 3.0, 4.0)
    assert (stats.bigode_inferior, stats.bigode_superior) == (1.0, 4.0)
    out = distribution.box_outliers(df, distribution.box_stats(df)).collect()
    assert [(r.ena_bruta_res_mwmed, r.lado) for r in out] == [(100.0, "superior")]


def test_whiskers_never_inside_the_box(spark):
    # A gap between the box and the nearest values: whiskers clamp to the quartiles.
    values = [0.0, 10.0, 10.0, 10.0, 10.0, 20.0]
    df = spark.createDataFrame([("b", float(v)) for v in values], "nom_bacia string, ena_bruta_res_mwmed double")
    s = distribution.box_stats(df).first()
    assert s.q1 == s.q3 == 10.0
    assert s.bigode_inferior == 10.0 and s.bigode_superior == 10.0


def test_approx_quartiles_stay_within_rank_tolerance(spark):
    values = [float(v) for v in np.random.default_rng(5).normal(0, 1, 5000)]
    df = spark.createDataFrame([("b", v) for v in values], "g string, v double")
    row = approx_percentiles(df, ["g"], "v", [0.25, 0.5, 0.75]).first()
    ordered = sorted(values)
    n = len(values)
    for p in (0.25, 0.5, 0.75):
        q = row[quantile_name(p)]
        rank = ordered.index(q) + 1
        assert abs(rank - p * n) <= 0.01 * n + 1
