"""Dry spells, gaps, periods, the monthly balance and the refresh log, on rows worked out by hand."""

import datetime as dt

from caudal.columns import EAR_COLUMNS, LANDED_SCHEMA, TRUSTED_COLUMNS, TRUSTED_SCHEMA
from caudal.operators import energy, spells
from caudal.operators.landed import type_rows
from caudal.plans.series import run_log

T0 = dt.datetime(2023, 6, 1, 6, 0, tzinfo=dt.timezone.utc)


def day(n):
    return dt.date(2023, 1, 1) + dt.timedelta(days=n - 1)


def trusted(spark, rows):
    """Trusted rows from (code, day, gross inflow, long-term mean, basin, subsystem)."""
    full = []
    for code, when, gross, mean, basin, subsystem in rows:
        known = {"cod_resplanejamento": code, "ena_data": when, "ena_bruta_res_mwmed": gross, "mlt_ena": mean,
                 "nom_bacia": basin, "nom_subsistema": subsystem, "dt_processamento": day(1), "dt_carga": T0}
        full.append(tuple(known.get(c) for c in TRUSTED_COLUMNS))
    return spark.createDataFrame(full, TRUSTED_SCHEMA)


def test_spells_end_at_wet_and_missing_days(spark):
    rows = [(1, day(1), 4.0, 10.0), (1, day(2), 5.0, 10.0), (1, day(2), 7.0, 10.0), (1, day(3), 10.0, 10.0),
            (1, day(4), 1.0, 2.0), (1, day(6), 1.0, 4.0), (1, day(7), float("nan"), 4.0), (2, day(1), -1.0, 0.0)]
    found = spells.low_inflow_spells(trusted(spark, [(*r, "B", "S") for r in rows])).orderBy("cod_resplanejamento", "inicio")
    assert [tuple(r) for r in found.collect()] == [
        (1, day(1), day(2), 2, 10.0, 40.0), (1, day(4), day(4), 1, 1.0, 50.0), (1, day(6), day(6), 1, 3.0, 25.0),
        (2, day(1), day(1), 1, 1.0, None)]


def test_gaps_reach_the_latest_day(spark):
    rows = [(1, day(1)), (1, day(2)), (1, day(2)), (1, day(5)), (2, day(3)), (3, day(7)), (None, day(9))]
    found = spells.missing_day_ranges(trusted(spark, [(*r, None, None, "B", "S") for r in rows]))
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, day(3), day(4), 2, False), (1, day(6), day(7), 2, True), (2, day(4), day(7), 4, True)]


def test_periods_change_with_the_names_only(spark):
    rows = [(1, day(1), "São ", "s"), (1, day(2), "São", "S"), (1, day(4), "RIO", "S"), (1, day(4), "ZEBRA", "S"),
            (1, day(9), "são", "S"), (1, day(10), None, "S")]
    found = spells.reservoir_periods(trusted(spark, [(c, d, 1.0, 1.0, b, s) for c, d, b, s in rows])).orderBy("valido_de")
    assert [tuple(r) for r in found.collect()] == [
        (1, day(1), day(3), "SÃO", "S"), (1, day(4), day(8), "RIO", "S"), (1, day(9), None, "SÃO", "S")]


def test_balance_takes_the_last_stored_day(spark):
    inflow = trusted(spark, [(1, day(1), 10.0, 20.0, "B", "S"), (2, day(1), 30.0, None, "B", "S"), (1, day(2), 20.0, 20.0, "B", "S")])
    known = [{"cod_resplanejamento": 1, "ear_data": d, "nom_subsistema": s, "ear_total_mwmes": e, "ear_maxima_total_mwmes": m}
             for d, s, e, m in [(day(3), "S", 5.0, 10.0), (day(9), "S", 4.0, 16.0), (day(20), "S", -1.0, 16.0), (day(40), "N", 1.0, 0.0)]]
    schema = ", ".join(f"{c} {'date' if c == 'ear_data' else 'long' if c == 'cod_resplanejamento' else 'string' if c == 'nom_subsistema' else 'double'}"
                       for c in EAR_COLUMNS)
    ear = spark.createDataFrame([tuple(k.get(c) for c in EAR_COLUMNS) for k in known], schema)
    found = {tuple(r)[:2]: tuple(r)[2:] for r in energy.monthly_balance(inflow, ear).collect()}
    assert found == {(day(1), "S"): (30.0, 75.0, 4.0, 25.0), (dt.date(2023, 2, 1), "N"): (None, None, 1.0, None)}


def test_a_reservoir_counts_once_a_day(spark):
    rows = trusted(spark, [(1, day(1), 10.0, 1.0, "B", "S"), (1, day(1), 12.0, 1.0, "B", "S"), (2, day(1), 5.0, 1.0, "B", "S")])
    row = energy.subsystem_daily_inflow(rows).first()
    assert (row["ena_bruta_total"], row["reservatorios"]) == (17.0, 2)


def test_log_of_two_days(spark):
    base = trusted(spark, [(1, day(1), 1.0, 1.0, "B", "S"), (1, day(1), 2.0, 1.0, "B", "S")])

    def landed(code, observed, gross, ingested):
        known = {"cod_resplanejamento": code, "ena_data": observed, "ena_bruta_res_mwmed": gross, "dt": ingested}
        return tuple(known.get(c) for c in LANDED_SCHEMA.fieldNames())

    rows = [landed("1", "2023-01-01", "3", "2024-01-02"), landed("2", "2023-01-01", "3", "2024-01-02"),
            landed("2", "2023-01-01", "3", "2024-01-02"), landed(None, "2023-01-01", "3", "2024-01-02"),
            landed("2", "2023-01-01", "4", "2024-01-03"), landed("3", "2023-01-01", "4", "2024-01-03"),
            landed("3", "2023-01-01", "5", "2024-01-03")]
    found = run_log(base, type_rows(spark.createDataFrame(rows, LANDED_SCHEMA))).orderBy("dt").collect()
    assert [tuple(r) for r in found] == [
        (dt.date(2024, 1, 2), 4, 1, 1, 1, 2, 3), (dt.date(2024, 1, 3), 3, 2, 0, 0, 1, 3)]
