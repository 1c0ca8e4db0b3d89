"""Dashboard views against plain SQL over the same tables."""

import pytest

from caudal.plans import dashboards as d
from tests.compare import assert_same

CASES = [
    (d.monthly_trend, d.MONTHLY_TREND_SQL),
    (d.monthly_trend_by_basin, d.MONTHLY_TREND_BY_BASIN_SQL),
    (d.seasonality_gross, d.SEASONALITY_GROSS_SQL),
    (d.seasonality_storable_mean_filled, d.SEASONALITY_STORABLE_MEAN_FILLED_SQL),
    (d.annual_max_by_basin, d.ANNUAL_MAX_BY_BASIN_SQL),
    (d.mean_annual_max_by_basin, d.MEAN_ANNUAL_MAX_BY_BASIN_SQL),
    (d.basin_peak_ranking, d.BASIN_PEAK_RANKING_SQL),
    (d.box_stats_by_basin, d.BOX_STATS_BY_BASIN_SQL),
    (d.box_outliers_by_basin, d.BOX_OUTLIERS_BY_BASIN_SQL),
    (d.basin_daily_series, d.BASIN_DAILY_SERIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), tables, sql)
