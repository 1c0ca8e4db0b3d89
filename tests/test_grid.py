"""Grid-level jobs against plain SQL, on the smallest and the odd tables."""

import pytest

from caudal.plans import grid
from tests.compare import assert_same

CASES = [
    (grid.subsystem_daily_inflow, grid.SUBSYSTEM_DAILY_INFLOW_SQL),
    (grid.mlt_percent_mismatches, grid.MLT_PERCENT_MISMATCHES_SQL),
    (grid.history_latest_readings, grid.HISTORY_LATEST_READINGS_SQL),
    (grid.ear_subsystem_daily, grid.EAR_SUBSYSTEM_DAILY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), tables, sql)


def test_percent_check_flags_a_planted_mismatch(spark):
    import datetime as dt

    from caudal.columns import TRUSTED_SCHEMA
    from caudal.operators import energy

    t0 = dt.datetime(2023, 1, 1)
    good = ("R", 1, "t", "B", "E", 1, "S", 50.0, 50.0, 25.0, 25.0, 1.0, 100.0, dt.date(2023, 1, 1), dt.date(2023, 1, 1), t0)
    bad = ("R", 2, "t", "B", "E", 1, "S", 50.0, 51.0, 25.0, 25.0, 1.0, 100.0, dt.date(2023, 1, 1), dt.date(2023, 1, 1), t0)
    rounded = ("R", 3, "t", "B", "E", 1, "S", 1.0, 33.33, None, 1.0, 1.0, 3.0, dt.date(2023, 1, 1), dt.date(2023, 1, 1), t0)
    out = energy.mlt_percent_mismatches(spark.createDataFrame([good, bad, rounded], TRUSTED_SCHEMA)).collect()
    assert [(r.cod_resplanejamento, r.medidas) for r in out] == [(2, ["bruta"])]
