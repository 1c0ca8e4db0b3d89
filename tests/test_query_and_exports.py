"""Pages, JSON rows, numbered sheets, retention and the dictionary checks."""

import datetime as dt
import json
import pathlib

import pytest
from pyspark.sql import functions as F

from caudal.columns import EAR_COLUMNS, TRUSTED_COLUMNS, TRUSTED_SCHEMA
from caudal.operators import dictionary, paging, retention
from caudal.plans import query_api
from caudal.tables import new_run_dir, read_table

T0 = dt.datetime(2023, 6, 1, 6, 0, tzinfo=dt.timezone.utc)


def rows_45(spark):
    rows = [("RES", i, "t", "B", None, 1, "S", float(i), 1.0, 2.0, 3.0, 4.0, 5.0,
             dt.date(2023, 1, 1) + dt.timedelta(days=i % 9), dt.date(2023, 6, 1), T0) for i in range(45)]
    return spark.createDataFrame(rows, TRUSTED_SCHEMA)


def test_pages_cover_every_row_once(spark):
    df = rows_45(spark)
    start, end = dt.date(2023, 1, 1), dt.date(2023, 12, 31)
    seen = []
    for page in (1, 2, 3, 4):
        got = paging.range_page(df, start, end, page, 20).collect()
        assert all(r.total_registros == 45 and r.total_paginas == 3 and r.pagina_atual == page for r in got)
        seen += [(r.posicao, r.ena_data, r.cod_resplanejamento) for r in got]
    assert [p for p, _, _ in seen] == list(range(1, 46))
    assert seen == sorted(seen, key=lambda x: (-x[1].toordinal(), x[2]))
    assert len(paging.range_page(df, start, end, 3, 20).collect()) == 5


def test_pages_over_tied_rows_return_each_record_once(spark):
    rows = [(f"R{i}", 1, "t", "B", None, 1, "S", 1.0, 1.0, 2.0, 3.0, 4.0, 5.0, dt.date(2023, 1, 1 + i // 20),
             dt.date(2023, 6, 1), T0) for i in range(40)]
    df = spark.createDataFrame(rows, TRUSTED_SCHEMA)
    names = []
    for page in range(1, 7):
        got = paging.range_page(df.repartition(page), dt.date(2023, 1, 1), dt.date(2023, 1, 31), page, 7).collect()
        names += [(r.posicao, r.nom_reservatorio) for r in got]
    assert [p for p, _ in names] == list(range(1, 41))
    assert sorted(n for _, n in names) == sorted(r[0] for r in rows)


def test_summary_answers_an_empty_range_too(spark):
    asked = [(dt.date(2023, 1, 1), dt.date(2023, 1, 2), 9, 4), (dt.date(1990, 1, 1), dt.date(1990, 1, 2), 1, 20)]
    full, empty = paging.page_summary(rows_45(spark), asked).orderBy(F.desc("data_inicio")).collect()
    assert tuple(full)[2:] == (10, 3, 9, 4, "Consulta retornou 10 registros com sucesso.")
    assert tuple(empty)[2:] == (0, 0, 1, 20, "Nenhum dado encontrado no BigQuery para o período especificado.")
    assert paging.page_summary(rows_45(spark).limit(0), asked).count() == 2


def test_page_arguments_are_checked_before_reading(spark, tiny):
    with pytest.raises(ValueError):
        query_api.range_query_page(spark, tiny, dt.date(2023, 2, 1), dt.date(2023, 1, 31))
    with pytest.raises(ValueError):
        query_api.range_query_page(spark, tiny, page=0)


def test_empty_range_has_zero_pages(spark):
    got = paging.range_page(rows_45(spark), dt.date(1990, 1, 1), dt.date(1990, 1, 2), 1, 20).collect()
    assert got == []


def test_json_rows_keep_nulls_and_formats(spark):
    row = json.loads(paging.rows_as_json(rows_45(spark).limit(1)).first().registro)
    assert list(row) == TRUSTED_COLUMNS
    assert row["nom_ree"] is None and row["ena_data"] == "2023-01-01"
    assert row["dt_carga"] == "2023-06-01T06:00:00.000000Z"


def test_retention_keeps_recent_rows(spark):
    df = spark.createDataFrame([("2024-01-01",), ("2024-01-02",), ("2024-01-31",), ("2024-03-01",)], "dt string")
    kept = [r.dt for r in retention.retained(df, "dt", "raw", dt.date(2024, 1, 31)).collect()]
    assert kept == ["2024-01-02", "2024-01-31", "2024-03-01"]
    assert retention.retained(df, "dt", "gold", dt.date(2024, 1, 31)).count() == 4
    with pytest.raises(ValueError):
        retention.retained(df, "dt", "tin", dt.date(2024, 1, 31))


def ear_row(**changes):
    base = {c: 1.0 for c in EAR_COLUMNS}
    base.update(ear_data=dt.date(2024, 1, 1), cod_resplanejamento=5, nom_reservatorio="R", nom_bacia="B",
                nom_subsistema="S", nom_ree="E", tip_reservatorio="T", file_source=None, ingestion_timestamp=None)
    base.update(changes)
    return tuple(base[c] for c in EAR_COLUMNS)


def test_dictionary_rules(spark, tiny):
    schema = read_table(spark, tiny, "ear_daily").schema
    rows = [ear_row(), ear_row(cod_resplanejamento=0, ear_total_mwmes=-1.0, val_contribearsin=0.0),
            ear_row(nom_bacia="X" * 16, nom_ree=None, ear_maxima_total_mwmes=None)]
    df = spark.createDataFrame(rows, schema)
    got = sorted(tuple(r.violacoes) for r in dictionary.rule_violations(df).collect())
    assert got == [("codigo_nao_positivo", "negativo:ear_total_mwmes"), ("longo:nom_bacia", "nulo:ear_maxima_total_mwmes")]
    checked = dictionary.check_required(df, [c for c in EAR_COLUMNS if c not in ("nom_ree", "file_source", "ingestion_timestamp")],
                                        "carregado", "colunas_nulas").collect()
    assert [r.carregado for r in checked] == [True, True, False]
    assert checked[2].colunas_nulas == ["ear_maxima_total_mwmes"]


def test_cross_year_flags_gaps_and_changes(spark, tiny):
    schema = read_table(spark, tiny, "ear_daily").schema
    rows = [ear_row(ear_data=dt.date(2021, 1, 1)), ear_row(ear_data=dt.date(2022, 1, 1)),
            ear_row(ear_data=dt.date(2024, 1, 1)), ear_row(ear_data=dt.date(2025, 1, 1), nom_bacia="NOVA")]
    out = sorted(dictionary.cross_year_changes(spark.createDataFrame(rows, schema)).collect())
    assert [(r.ano, r.ano_anterior, r.pula_ano, r.atributos_alterados) for r in out] == [
        (2024, 2022, True, []), (2025, 2024, False, ["nom_bacia"])]


def test_loaded_ear_table_holds_no_incomplete_rows(spark, tiny):
    from caudal.plans import stored_energy
    flagged = stored_energy.ear_load_checked(spark, tiny)
    assert flagged.count() == read_table(spark, tiny, "ear_daily").count()
    assert flagged.where(F.col("carregado") & (F.size("colunas_nulas") > 0)).count() == 0
    run = new_run_dir(spark, "test_ear_load")
    stored_energy.load_ear(read_table(spark, tiny, "ear_daily"), run, T0)
    table = spark.read.parquet(f"{run}/table")
    required = [c for c in EAR_COLUMNS if c not in ("nom_ree", "file_source", "ingestion_timestamp")]
    assert table.where(" or ".join(f"{c} is null" for c in required)).count() == 0
    assert table.count() + spark.read.parquet(f"{run}/quarantine").count() == flagged.count()
