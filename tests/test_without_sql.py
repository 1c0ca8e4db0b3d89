"""Registered jobs whose results no SQL states exactly, checked against brute force."""

import io
import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from caudal.columns import MEASURES, RAW_COLUMNS
from caudal.plans import dashboards, ingest, landing, profiling, raw_quality
from caudal.tables import read_table


def _rank_ok(values, q, p):
    ordered = sorted(values)
    n = len(ordered)
    lo = math.floor(p * n - 0.01 * n)
    hi = math.ceil(p * n + 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == q]
    return any(lo <= r <= hi for r in ranks)


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_approximate_quartiles_within_rank_tolerance(spark, request, folder):
    tables = request.getfixturevalue(folder)
    base = read_table(spark, tables, "ena_trusted_base").toPandas()
    got = {r.nom_bacia: r for r in dashboards.approx_basin_quartiles(spark, tables).collect()}
    groups = base.dropna(subset=["nom_bacia", "ena_bruta_res_mwmed"]).groupby("nom_bacia")["ena_bruta_res_mwmed"]
    assert set(got) == set(groups.groups)
    for basin, values in groups:
        row = got[basin]
        assert row.n == len(values) and row.q1 <= row.mediana <= row.q3
        for p, q in ((0.25, row.q1), (0.5, row.mediana), (0.75, row.q3)):
            assert _rank_ok(list(values), q, p)


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_approximate_distinct_codes_within_five_percent(spark, request, folder):
    tables = request.getfixturevalue(folder)
    landed = read_table(spark, tables, "ena_landed").toPandas()
    exact = landed.dropna(subset=["cod_resplanejamento"]).groupby("dt")["cod_resplanejamento"].nunique()
    got = {(r.dt.isoformat() if r.dt else None): r.reservatorios
           for r in landing.approx_distinct_reservoirs_by_day(spark, tables).collect()}
    assert set(got) == set(exact.index) | {None}
    for day, n in exact.items():
        assert abs(got[day] - n) <= max(1, 0.05 * n)
    total = landed["cod_resplanejamento"].dropna().nunique()
    assert abs(got[None] - total) <= max(1, 0.05 * total)


def test_sample_is_a_repeatable_sub_multiset(spark, odd):
    landed = read_table(spark, odd, "ena_landed")
    first = raw_quality.quality_sample(spark, odd)
    again = raw_quality.quality_sample(spark, odd)
    assert first.count() == 50
    assert first.exceptAll(landed).count() == 0
    assert sorted(map(tuple, first.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
    other = raw_quality.quality_sample(spark, odd, seed=99)
    assert sorted(map(tuple, other.collect()), key=str) != sorted(map(tuple, first.collect()), key=str)


def test_sample_of_a_small_input_keeps_about_a_tenth(spark):
    df = spark.range(300).withColumn("v", F.col("id") % 3)
    from caudal.operators.raw_quality import sample_rows

    n = sample_rows(df, 0.1, 50, seed=3).count()
    assert 10 <= n <= 50


def test_approximate_median_fill_is_near_the_middle(spark, odd):
    base = read_table(spark, odd, "ena_trusted_base").toPandas()
    filled = profiling.approx_impute_median(spark, odd).toPandas()
    assert len(filled) == len(base)
    for c in MEASURES:
        present = base[c].dropna()
        if present.empty:
            continue
        gaps = base[c].isna()
        fills = set(filled.loc[gaps.values, c])
        assert len(fills) <= 1
        if fills:
            assert _rank_ok(list(present), fills.pop(), 0.5)
        assert np.allclose(filled.loc[~gaps.values, c].to_numpy(), present.to_numpy())


def _expected_text(table, c):
    col = table.column(c).to_pylist() if c in table.column_names else [None] * table.num_rows
    kind = table.schema.field(c).type if c in table.column_names else None
    out = []
    for v in col:
        if v is None or (isinstance(v, float) and math.isnan(v)):
            out.append(None)
        elif isinstance(v, float):
            out.append(repr(v))
        elif hasattr(v, "strftime"):
            out.append(v.strftime("%Y-%m-%d"))
        else:
            out.append(str(v))
    return kind, out


@pytest.mark.parametrize("folder", ["tiny", "small"])
def test_parquet_bodies_round_trip(spark, request, folder):
    tables = request.getfixturevalue(folder)
    downloads = read_table(spark, tables, "source_downloads").toPandas()
    got = {}
    for r in ingest.parse_parquet_downloads(spark, tables).collect():
        got.setdefault(r.download_id, {})[r.linha] = r
    expected_ids = set()
    for _, d in downloads.iterrows():
        body = d["body"]
        if d["http_status"] != 200 or body is None or str(d["format"]).upper() != "PARQUET":
            continue
        try:
            table = pq.read_table(io.BytesIO(bytes(body)))
        except Exception:
            continue
        expected_ids.add(d["download_id"])
        parsed = got[d["download_id"]]
        assert sorted(parsed) == list(range(1, table.num_rows + 1))
        for c in RAW_COLUMNS:
            _, texts = _expected_text(table, c)
            assert [getattr(parsed[i + 1], c) for i in range(table.num_rows)] == texts
    assert set(got) == expected_ids


def test_ingest_page_cuts_the_landed_records(spark, small):
    first = ingest.ingest_response_page(spark, small, page=1, size=50).orderBy("posicao").collect()
    second = ingest.ingest_response_page(spark, small, page=2, size=50).orderBy("posicao").collect()
    status = ingest.ingest_year_range(spark, small).collect()
    total = sum(r.rows_landed for r in status)
    assert all(r.total_registros == total and r.total_paginas == math.ceil(total / 50) for r in first + second)
    assert [r.posicao for r in first + second] == list(range(1, len(first) + len(second) + 1))
    keys = [(r.ano, r.linha) for r in first + second]
    assert keys == sorted(keys)
