"""Trends, profiles and landing jobs on a few rows whose results were worked out by hand."""

import datetime as dt

import pytest

from caudal.columns import LANDED_COLUMNS, LANDED_SCHEMA, TRUSTED_COLUMNS, TRUSTED_SCHEMA
from caudal.plans import dashboards, landing, profiling, raw_quality
from caudal.tables import new_run_dir

JAN_5, JAN_6, JAN_8 = (dt.date(2024, 1, d) for d in (5, 6, 8))
REPEATED = {"cod_resplanejamento": 1, "ena_data": dt.date(2023, 1, 5), "ena_bruta_res_mwmed": 10.0,
            "ena_armazenavel_res_mwmed": 4.0, "nom_bacia": "B", "nom_ree": "R1", "nom_subsistema": "S"}
TRUSTED = [
    REPEATED,
    REPEATED,
    {"cod_resplanejamento": 2, "ena_data": dt.date(2023, 1, 20), "ena_bruta_res_mwmed": 40.0,
     "nom_bacia": "B", "nom_ree": "R2", "nom_subsistema": "S"},
    {"cod_resplanejamento": 3, "ena_data": dt.date(2024, 1, 1), "ena_armazenavel_res_mwmed": 7.0,
     "nom_bacia": "b", "nom_ree": "R2", "nom_subsistema": "s"},
    {"cod_resplanejamento": 1, "ena_data": dt.date(2024, 2, 10), "ena_bruta_res_mwmed": 6.0,
     "ena_armazenavel_res_mwmed": -1.0, "nom_bacia": "B", "nom_subsistema": "S"},
    {"ena_bruta_res_mwmed": 100.0, "ena_armazenavel_res_mwmed": 10.0, "id_subsistema": 3,
     "nom_bacia": "B", "nom_subsistema": "S"},
    {"cod_resplanejamento": 4, "ena_data": dt.date(2024, 2, 11), "ena_bruta_res_mwmed": 8.0, "nom_ree": "R0"},
]
FROM_CSV = {"cod_resplanejamento": "6", "ena_data": "2024-1-5", "ena_bruta_res_mwmed": "1,5", "id_subsistema": "N",
            "ena_armazenavel_res_mwmed": "1.234,56", "dt": "2024-01-06", "source_file": "a/x_2024.csv"}
LATER = {"dt": "2024-01-08", "source_file": "a/y_2024.parquet"}
LANDED = [
    FROM_CSV,
    FROM_CSV,
    {"cod_resplanejamento": "6", "ena_data": "2024-01-05", "ena_bruta_res_mwmed": "1e3", **LATER},
    {"cod_resplanejamento": "1234.0", "ena_data": "2019-02-30", "ena_bruta_res_mwmed": "nan", **LATER},
    {"cod_resplanejamento": "7", "ena_data": "2024-01-08", "ena_bruta_res_mwmed": "", "nom_bacia": " B", **LATER},
    LATER,
]


@pytest.fixture(scope="module")
def tables(spark):
    folder = new_run_dir(spark, "test_worked_rows")
    audit = {"dt_processamento": dt.date(2024, 3, 1), "dt_carga": dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)}
    trusted = [tuple((row | audit).get(c) for c in TRUSTED_COLUMNS) for row in TRUSTED]
    landed = [tuple(row.get(c) for c in LANDED_COLUMNS) for row in LANDED]
    spark.createDataFrame(trusted, TRUSTED_SCHEMA).write.parquet(f"{folder}/ena_trusted_base.parquet")
    spark.createDataFrame(landed, LANDED_SCHEMA).write.parquet(f"{folder}/ena_landed.parquet")
    return folder


def rows(df, *columns):
    """Rows as tuples in a fixed order; doubles rounded to nine decimals."""
    found = [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(*columns or df.columns).collect()]
    return sorted(found, key=repr)


def listed(*expected):
    return sorted(expected, key=repr)


def test_monthly_trends_count_repeats_and_keep_months_without_values(spark, tables):
    january, first, february = dt.date(2023, 1, 1), dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert rows(dashboards.monthly_trend(spark, tables)) == listed(
        (january, "S", 20.0), (first, "s", None), (february, "S", 6.0))
    assert rows(dashboards.monthly_trend_by_basin(spark, tables)) == listed(
        (january, "B", 20.0), (first, "b", None), (february, "B", 6.0))


def test_seasons_pool_all_years(spark, tables):
    assert rows(dashboards.seasonality_gross(spark, tables)) == [(1, 20.0), (2, 7.0)]
    # Gaps take 4.8, the mean of 4, 4, 7, -1 and 10; the row without a day counts in this mean only.
    assert rows(dashboards.seasonality_storable_mean_filled(spark, tables)) == [(1, 4.95), (2, 1.9)]


def test_yearly_peaks_weigh_each_year_once(spark, tables):
    assert rows(dashboards.annual_max_by_basin(spark, tables)) == listed(
        ("B", 2023, 40.0, 4.0), ("B", 2024, 6.0, -1.0), ("b", 2024, None, 7.0))
    assert rows(dashboards.mean_annual_max_by_basin(spark, tables)) == listed(("B", 2, 23.0, 1.5), ("b", 1, None, 7.0))
    assert rows(dashboards.basin_peak_ranking(spark, tables, "bruta")) == [(1, "B", 23.0), (2, "b", None)]
    assert rows(dashboards.basin_peak_ranking(spark, tables, "armazenavel")) == [(1, "b", 7.0), (2, "B", 1.5)]
    with pytest.raises(ValueError):
        dashboards.basin_peak_ranking(spark, tables, "outra")


def test_daily_points_are_not_summed(spark, tables):
    days = [row["ena_data"] for row in TRUSTED[:5]]
    assert rows(dashboards.basin_daily_series(spark, tables)) == listed(
        *zip("BBBbB", days, [10.0, 10.0, 40.0, None, 6.0], strict=True))


def test_numeric_profile(spark, tables):
    found = {r[0]: r[1:] for r in rows(profiling.describe_numeric(spark, tables))}
    assert len(found) == 8
    assert found["ena_armazenavel_res_mwmed"] == (5, 4.8, round(16.7 ** 0.5, 9), -1.0, 4.0, 4.0, 7.0, 10.0)
    assert found["id_subsistema"] == (1, 3.0, None, 3.0, 3.0, 3.0, 3.0, 3.0)
    assert found["mlt_ena"] == (0, *[None] * 7)


def test_text_profile_breaks_ties_by_name(spark, tables):
    found = {r[0]: r[1:] for r in rows(profiling.describe_categorical(spark, tables))}
    assert found["nom_ree"] == (5, 3, "R1", 2)
    assert found["nom_bacia"] == (6, 2, "B", 5)
    assert found["nom_reservatorio"] == (0, 0, None, None)
    assert rows(profiling.ree_value_counts(spark, tables)) == [(1, "R1", 2), (2, "R2", 2), (3, "R0", 1)]


def test_date_profile_interpolates_between_days(spark, tables):
    found = profiling.describe_temporal(spark, tables).where("coluna = 'ena_data'")
    texts = [f"cast({c} as string)" for c in ("media", "minimo", "p25", "p50", "p75", "maximo")]
    assert tuple(found.selectExpr("contagem", *texts).first()) == (
        6, "2023-07-20 12:00:00", "2023-01-05 00:00:00", "2023-01-08 18:00:00", "2023-07-12 00:00:00",
        "2024-01-31 00:00:00", "2024-02-11 00:00:00")


def test_missing_values_and_repeated_keys(spark, tables):
    nulls = dict(rows(profiling.null_counts(spark, tables)))
    present = dict(rows(profiling.non_null_counts(spark, tables)))
    assert set(nulls) == set(TRUSTED_COLUMNS)
    assert all(nulls[c] + present[c] == 7 for c in TRUSTED_COLUMNS)
    some = {"cod_resplanejamento": 1, "id_subsistema": 6, "ena_bruta_res_mwmed": 1, "ena_armazenavel_res_mwmed": 2}
    none = {"ena_bruta_res_percentualmlt", "ena_armazenavel_res_percentualmlt", "ena_queda_bruta", "mlt_ena"}
    assert dict(rows(profiling.numeric_columns_with_nulls(spark, tables))) == some | dict.fromkeys(none, 7)
    assert rows(profiling.trusted_duplicate_keys(spark, tables)) == [(1, dt.date(2023, 1, 5), 2, 1)]


def test_landed_text_is_typed_strictly(spark, tables):
    columns = ("cod_resplanejamento", "id_subsistema", "ena_data", "ena_bruta_res_mwmed", "ena_armazenavel_res_mwmed",
               "nom_bacia", "dt")
    csv = (6, None, JAN_5, 1.5, None, None, JAN_6)
    assert rows(landing.type_landed_rows(spark, tables), *columns) == listed(
        csv, csv, (6, None, JAN_5, 1000.0, None, None, JAN_8), (7, None, JAN_8, None, None, " B", JAN_8),
        *[(None,) * 6 + (JAN_8,)] * 2)


def test_landed_files_keys_and_delays(spark, tables):
    assert rows(landing.landed_file_inventory(spark, tables)) == listed(
        ("a/x_2024.csv", JAN_6, 2024, "csv", 2, 1), ("a/y_2024.parquet", JAN_8, 2024, "parquet", 4, 0))
    assert rows(landing.landed_key_versions(spark, tables)) == [
        (6, JAN_5, 3, 2, JAN_6, JAN_8, 2, True), (7, JAN_8, 1, 1, JAN_8, JAN_8, 1, False)]
    assert rows(landing.landing_lag_profile(spark, tables)) == [(0, 1), (1, 1)]


def test_retention_ends_after_the_last_kept_day(spark, tables):
    assert landing.retention_survivors(spark, tables, "raw", dt.date(2024, 2, 6)).count() == 4
    assert landing.retention_survivors(spark, tables, "raw", dt.date(2024, 2, 7)).count() == 0
    assert landing.retention_survivors(spark, tables, "gold", dt.date(2034, 2, 7)).count() == 6
    with pytest.raises(ValueError):
        landing.retention_survivors(spark, tables, "lead", dt.date(2024, 2, 6))


def test_raw_quality_of_single_columns(spark, tables):
    numbers = {r[0]: r[1:] for r in rows(raw_quality.quality_numeric_format(spark, tables))}
    assert numbers["ena_bruta_res_mwmed"] == (2, 3)
    assert numbers["ena_armazenavel_res_mwmed"] == (0, 2)
    assert rows(raw_quality.quality_date_validity(spark, tables)) == [(1, 1, JAN_5, JAN_8)]
    blank = dict(rows(raw_quality.quality_blank_pct(spark, tables)))
    assert (blank["ena_bruta_res_mwmed"], blank["nom_bacia"], len(blank)) == (33.33, 83.33, 14)
    profile = rows(raw_quality.category_profile(spark, tables))
    assert [r[1:] for r in profile if r[0] == "nom_bacia"] == listed((" B", 1), (None, 5))
    assert [r[1:] for r in profile if r[0] == "id_subsistema"] == listed(("N", 2), (None, 4))
