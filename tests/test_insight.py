"""Estimates, comparisons and descriptions of reservoirs: against plain SQL, and on rows made for the test."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from caudal.columns import CODE, GROSS, OBS_DATE, TRUSTED_SCHEMA
from caudal.operators import dependencies, gaps, levels, neighbours, summaries
from caudal.plans import insight
from caudal.sources import layout
from caudal.tables import new_run_dir
from tests.compare import assert_same

START = dt.date(2018, 1, 1)
SERIES = f"{CODE} long, {OBS_DATE} date, {GROSS} double, mlt_ena double, ena_bruta_res_percentualmlt double"


@pytest.mark.parametrize("job, sql", [
    (insight.storage_training_table, insight.STORAGE_TRAINING_TABLE_SQL),
    (insight.inflow_return_levels, insight.INFLOW_RETURN_LEVELS_SQL),
    (insight.recover_reservoir_codes, insight.RECOVER_RESERVOIR_CODES_SQL)], ids=lambda v: getattr(v, "__name__", ""))
def test_equals_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql, rel=1e-7)


def series(code, values, first=START):
    return [(code, first + dt.timedelta(days=i), v, 100.0, None) for i, v in enumerate(values)]


def basin(spark, *codes):
    return spark.createDataFrame([(code, "RIO") for code in codes], f"{CODE} long, nom_bacia string")


def test_gaps_follow_neighbours_and_ignore_hidden_days(spark):
    draw = np.random.default_rng(4)
    shared = np.exp(draw.normal(size=900).cumsum() * 0.05)
    rows = [r for code in (1, 2, 3) for r in series(code, (100 * code * shared * np.exp(draw.normal(size=900) * 0.02)).tolist())]
    rows[40] = (*rows[40][:2], None, 100.0, 250.0)
    table = spark.createDataFrame(rows, SERIES)
    found = gaps.fill_gaps(table, basin(spark, 1, 2, 3)).collect()
    assert [r.ena_estimada for r in found if not r.retido] == [250.0]
    hidden = [r for r in found if r.retido]
    assert len(hidden) == 135 and all(r.ena_estimada >= 0 for r in hidden)
    error = np.mean([abs(r.ena_estimada - r.ena_observada) / r.ena_observada for r in hidden])
    assert error < 0.1
    # Other values on the hidden days change no estimate.
    changed = table.withColumn(GROSS, F.when(gaps.hidden_days(), F.col(GROSS) * 50 + 7).otherwise(F.col(GROSS)))
    again = {(r[CODE], r[OBS_DATE]): r.ena_estimada for r in gaps.fill_gaps(changed, basin(spark, 1, 2, 3)).collect()}
    assert all(again[r[CODE], r[OBS_DATE]] == pytest.approx(r.ena_estimada) for r in found)


def cheapest_cut(values, shortest):
    """Cost and number of periods of the best cut, by trying all of them."""
    price = 3 * np.var(values, ddof=1) * math.log(len(values))

    def cost(cut):
        return sum(((p - p.mean()) ** 2).sum() for p in np.split(values, cut)) + price * (len(cut) + 1)

    cuts = [c for n in range(len(values) // shortest) for c in itertools.combinations(range(shortest, len(values)), n)
            if all(b - a >= shortest for a, b in itertools.pairwise((0, *c, len(values))))]
    return min((cost(c), len(c) + 1) for c in cuts)


def test_cut_is_the_cheapest_of_all():
    draw = np.random.default_rng(2)
    for shift in (0, 1, 3, 10):
        values = draw.normal(size=26) + np.repeat([0, shift], [11, 15])
        cut = levels.cut_series(values)
        price = 3 * np.var(values, ddof=1) * math.log(len(values))
        found = sum(((values[a:b + 1] - values[a:b + 1].mean()) ** 2).sum() + price for a, b in cut)
        assert (found, len(cut)) == pytest.approx(cheapest_cut(values, 6))
    assert levels.cut_series(np.full(30, 0.1)) == [(0, 29)]


def test_level_shift_is_found_where_it_was_planted(spark):
    months = 48 * 30
    rows = series(7, [80.0 + i % 3 if i < 730 else 160.0 + i % 3 for i in range(months)]) + series(8, [90.0 + i % 7 for i in range(months)])
    found = levels.level_shifts(spark.createDataFrame(rows, SERIES)).orderBy(CODE, "inicio").collect()
    assert [(r[CODE], r.inicio) for r in found] == [(7, START), (7, dt.date(2020, 1, 1)), (8, START)]
    assert [round(r.nivel_pct) for r in found] == [81, 161, 93]


def test_planted_lead_is_found(spark):
    draw = np.random.default_rng(8)
    wave = draw.normal(size=1000)
    leads = {1: wave[5:905], 2: wave[2:902], 3: wave[2:902]}
    rows = [r for code, z in leads.items() for r in series(code, np.exp(z + draw.normal(size=900) * 0.2).tolist())]
    found = {r[CODE]: r for r in neighbours.lead_in_basin(spark.createDataFrame(rows, SERIES), basin(spark, 1, 2, 3)).collect()}
    assert found[1].defasagem == 3 and found[1].claro and found[1].dias == 897
    lone = neighbours.lead_in_basin(spark.createDataFrame(series(1, [1.0] * 500), SERIES), basin(spark, 1))
    assert lone.count() == 0


def test_quartiles_come_from_summaries(spark):
    draw = random.Random(6)
    values = [(name, START + dt.timedelta(days=draw.choice([0, 31, 40, 800])), draw.lognormvariate(3, 1)) for name in "ab" for _ in range(4000)]
    table = spark.createDataFrame([*values, ("a", None, 1.0), (None, START, 1.0), ("a", START, float("nan"))], f"nom_bacia string, {OBS_DATE} date, {GROSS} double")
    found = summaries.rolling_quartiles(summaries.monthly_summaries(table)).collect()
    assert len(found) == 2 * (13 + 1)
    for row in found:
        first = row.mes.replace(year=row.mes.year - 1)
        inside = sorted(v for name, day, v in values if name == row.nom_bacia and first < day.replace(day=1) <= row.mes)
        assert row.n == len(inside)
        for name, p in summaries.QUARTILES.items():
            assert abs(inside.index(row[name]) + 1 - p * row.n) <= 0.02 * row.n + 1


def test_dependencies_equal_a_count_of_all_sets(spark):
    draw = random.Random(1)
    rows = [(i % 12, f"n{i % 12 // 3}" if draw.random() > 0.004 else "odd", i % 2 or None, "same") for i in range(2000)]
    names = ["code", "basin", "kind", "fixed"]
    found = dependencies.column_dependencies(spark.createDataFrame(rows, "code long, basin string, kind long, fixed string"), names)
    expected = {}
    for target, size in itertools.product(range(4), range(4)):
        for chosen in itertools.combinations([c for c in range(4) if c != target], size):
            if any(t == target and set(s) <= set(chosen) for t, s in expected):
                continue
            groups = {}
            for row in rows:
                groups.setdefault(tuple(row[c] for c in chosen), []).append(row[target])
            broken = sum(len(g) - max(map(g.count, set(g))) for g in groups.values())
            if broken <= 20:
                expected[target, chosen] = broken
    assert {(r.dependente, frozenset(r.determinantes)): r.excecoes for r in found.collect()} == {
        (names[t], frozenset(names[c] for c in s)): n for (t, s), n in expected.items()}


def test_files_hold_ranges_of_reservoirs_and_days(spark):
    table = spark.range(9_000).select(*[
        {CODE: F.when(F.col("id") % 3 > 0, F.col("id") % 40), OBS_DATE: F.date_add(F.lit(START), (F.col("id") % 900).cast("int"))}.get(
            f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in TRUSTED_SCHEMA])
    root = f"{new_run_dir(spark, 'test_layout')}/table"
    layout.write_grid(table, root, 100)
    files = layout.file_ranges(spark, root, TRUSTED_SCHEMA).collect()
    assert len(files) == 90 and all(f.linhas == 100 for f in files)
    written = spark.read.schema(TRUSTED_SCHEMA).parquet(root)
    assert written.exceptAll(table).isEmpty() and table.exceptAll(written).isEmpty()
    most = 2 * math.sqrt(len(files)) + 1
    codes, days = range(40), [START + dt.timedelta(days=d) for d in range(900)]
    assert np.mean([sum(f.cod_min is not None and f.cod_min <= c <= f.cod_max for f in files) for c in codes]) <= most
    assert np.mean([sum(f.data_min <= d <= f.data_max for f in files) for d in days]) <= most


def test_next_known_day_takes_one_pass_over_a_series(spark):
    days = spark.createDataFrame([(1, START, None, 0.0, "B"), (1, START + dt.timedelta(2), 5.0, 3.0, "B")],
                                 f"{CODE} long, {OBS_DATE} date, y double, normal double, nom_bacia string")
    signs = gaps.with_signs(days)
    assert {r[OBS_DATE]: (r.antes, r.depois) for r in signs.collect()} == {
        START: (0.0, 2.0), START + dt.timedelta(2): (0.0, 0.0)}
    # A frame that reaches to the end of a series is read again for each of its rows.
    assert "unboundedfollowing" not in signs._jdf.queryExecution().toString().lower()
