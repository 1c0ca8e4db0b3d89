"""Dashboard views over the trusted inflow table.

The four dashboard panels are the monthly trend (per subsystem or basin), the
month-of-year seasonality, the annual peaks per basin and the daily
distribution per basin.  Each job reads ``ena_trusted_base`` from a folder of
tables; the ``*_SQL`` constants state the same results in plain SQL over the
table names and are used by the tests as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caudal.columns import GROSS, STORABLE
from caudal.operators import distribution, impute, trends
from caudal.tables import read_table

TRUSTED = "ena_trusted_base"


def trusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TRUSTED)


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily gross inflow per calendar month and subsystem (the flagship trend)."""
    return trends.monthly_mean(trusted(spark, tables_dir), "nom_subsistema")


MONTHLY_TREND_SQL = """
select date_trunc('month', ena_data)::date as mes_ano, nom_subsistema,
       avg(ena_bruta_res_mwmed) as ena_bruta_media
from ena_trusted_base
where ena_data is not null and nom_subsistema is not null
group by 1, 2
"""


def monthly_trend_by_basin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily gross inflow per calendar month and river basin."""
    return trends.monthly_mean(trusted(spark, tables_dir), "nom_bacia")


MONTHLY_TREND_BY_BASIN_SQL = """
select date_trunc('month', ena_data)::date as mes_ano, nom_bacia,
       avg(ena_bruta_res_mwmed) as ena_bruta_media
from ena_trusted_base
where ena_data is not null and nom_bacia is not null
group by 1, 2
"""


def seasonality_gross(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean gross inflow per month of the year, before any gap filling."""
    return trends.month_of_year_mean(trusted(spark, tables_dir), GROSS, "ena_bruta_media")


SEASONALITY_GROSS_SQL = """
select month(ena_data)::int as mes, avg(ena_bruta_res_mwmed) as ena_bruta_media
from ena_trusted_base where ena_data is not null group by 1
"""


def seasonality_storable_mean_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean storable inflow per month of the year after filling gaps with the table mean."""
    filled = impute.impute_mean(trusted(spark, tables_dir).select("ena_data", STORABLE), [STORABLE])
    return trends.month_of_year_mean(filled, STORABLE, "ena_armazenavel_media")


SEASONALITY_STORABLE_MEAN_FILLED_SQL = """
with m as (select avg(ena_armazenavel_res_mwmed) as fill from ena_trusted_base)
select month(ena_data)::int as mes,
       avg(coalesce(ena_armazenavel_res_mwmed, m.fill)) as ena_armazenavel_media
from ena_trusted_base, m where ena_data is not null group by 1
"""


def annual_max_by_basin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest daily gross and storable inflow per basin and year, independently."""
    return trends.annual_max(trusted(spark, tables_dir))


ANNUAL_MAX_BY_BASIN_SQL = """
select nom_bacia, year(ena_data)::int as ano,
       max(ena_bruta_res_mwmed) as max_ena_bruta,
       max(ena_armazenavel_res_mwmed) as max_ena_armazenavel
from ena_trusted_base
where nom_bacia is not null and ena_data is not null
group by 1, 2
"""


def mean_annual_max_by_basin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean over years of each basin's annual maxima, every year weighted equally."""
    return trends.mean_annual_max(trends.annual_max(trusted(spark, tables_dir)))


MEAN_ANNUAL_MAX_BY_BASIN_SQL = f"""
select nom_bacia, count(*)::bigint as anos,
       avg(max_ena_bruta) as media_max_ena_bruta,
       avg(max_ena_armazenavel) as media_max_ena_armazenavel
from ({ANNUAL_MAX_BY_BASIN_SQL}) a
group by 1
"""


def basin_peak_ranking(spark: SparkSession, tables_dir: str, medida: str = "bruta") -> DataFrame:
    """Basins ranked by mean annual maximum (gross by default), highest first."""
    means = trends.mean_annual_max(trends.annual_max(trusted(spark, tables_dir)))
    return trends.rank_groups(means, medida)


BASIN_PEAK_RANKING_SQL = f"""
select (row_number() over (order by media_max_ena_bruta desc nulls last, nom_bacia asc))::int as posicao,
       nom_bacia, media_max_ena_bruta as valor
from ({MEAN_ANNUAL_MAX_BY_BASIN_SQL}) m
"""


def box_stats_by_basin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles and 1.5-IQR whiskers of daily gross inflow per basin."""
    return distribution.box_stats(trusted(spark, tables_dir))


BOX_STATS_BY_BASIN_SQL = """
with v as (
  select nom_bacia, ena_bruta_res_mwmed as x from ena_trusted_base
  where nom_bacia is not null and ena_bruta_res_mwmed is not null
), q as (
  select nom_bacia, count(*)::bigint as n,
         quantile_cont(x, 0.25) as q1, quantile_cont(x, 0.5) as mediana, quantile_cont(x, 0.75) as q3
  from v group by 1
)
select q.nom_bacia, n, q1, mediana, q3, q3 - q1 as iqr,
       least(min(x) filter (where x >= q1 - 1.5 * (q3 - q1)), q1) as bigode_inferior,
       greatest(max(x) filter (where x <= q3 + 1.5 * (q3 - q1)), q3) as bigode_superior
from q join v using (nom_bacia)
group by q.nom_bacia, n, q1, mediana, q3
"""


def box_outliers_by_basin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily gross inflow values beyond their basin's whiskers."""
    df = trusted(spark, tables_dir)
    return distribution.box_outliers(df, distribution.box_stats(df))


BOX_OUTLIERS_BY_BASIN_SQL = f"""
with s as ({BOX_STATS_BY_BASIN_SQL})
select t.nom_bacia, t.cod_resplanejamento, t.ena_data, t.ena_bruta_res_mwmed,
       case when t.ena_bruta_res_mwmed < s.bigode_inferior then 'inferior' else 'superior' end as lado
from ena_trusted_base t join s using (nom_bacia)
where t.ena_bruta_res_mwmed < s.bigode_inferior or t.ena_bruta_res_mwmed > s.bigode_superior
"""


def basin_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily gross inflow points per basin, one per row, not aggregated."""
    return trends.series_by_group(trusted(spark, tables_dir))


BASIN_DAILY_SERIES_SQL = """
select nom_bacia, ena_data, ena_bruta_res_mwmed from ena_trusted_base
where nom_bacia is not null and ena_data is not null
"""


def approx_basin_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of daily gross inflow per basin from bounded sketches."""
    return distribution.quartiles(trusted(spark, tables_dir), "nom_bacia", GROSS, approximate=True)
