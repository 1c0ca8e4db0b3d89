"""Grid-level jobs: subsystem totals, percentage consistency, latest readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caudal.columns import EAR_COLUMNS, LOAD_TIME, TRUSTED_COLUMNS
from caudal.operators import energy
from caudal.tables import read_table


def subsystem_daily_inflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total gross and storable inflow per subsystem and day (the grid operator's daily ENA)."""
    return energy.subsystem_daily_inflow(read_table(spark, tables_dir, "ena_trusted_base"))


def mlt_percent_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted rows whose reported percent of the long-term mean contradicts their own values."""
    return energy.mlt_percent_mismatches(read_table(spark, tables_dir, "ena_trusted_base"))


def history_latest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest historical volume reading per reservoir and day, with its reload count."""
    return energy.history_latest(read_table(spark, tables_dir, "reservoir_history"))


def ear_subsystem_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored energy and its percent of maximum per subsystem and day."""
    return energy.ear_subsystem_daily(read_table(spark, tables_dir, "ear_daily"))


_INFLOW_ORDER = ", ".join(f"{c} desc nulls last" for c in [LOAD_TIME, *[c for c in TRUSTED_COLUMNS if c != LOAD_TIME]])

SUBSYSTEM_DAILY_INFLOW_SQL = f"""
select ena_data, nom_subsistema, sum(ena_bruta_res_mwmed) as ena_bruta_total,
       sum(ena_armazenavel_res_mwmed) as ena_armazenavel_total, count(*)::bigint as reservatorios
from (select *, row_number() over (partition by cod_resplanejamento, ena_data order by {_INFLOW_ORDER}) as rn
      from ena_trusted_base where ena_data is not null and cod_resplanejamento is not null)
where rn = 1 and nom_subsistema is not null group by 1, 2
"""

MLT_PERCENT_MISMATCHES_SQL = """
select * from (
  select cod_resplanejamento, ena_data, mlt_ena, ena_bruta_res_mwmed, ena_bruta_res_percentualmlt,
         ena_armazenavel_res_mwmed, ena_armazenavel_res_percentualmlt,
         list_filter([
           case when abs(ena_bruta_res_percentualmlt - ena_bruta_res_mwmed * 100 / nullif(mlt_ena, 0)) > 0.0051
                then 'bruta' end,
           case when abs(ena_armazenavel_res_percentualmlt - ena_armazenavel_res_mwmed * 100 / nullif(mlt_ena, 0)) > 0.0051
                then 'armazenavel' end], lambda x: x is not null) as medidas
  from ena_trusted_base) where len(medidas) > 0
"""

HISTORY_LATEST_READINGS_SQL = """
select date, reservoir_id, volume, percentage, created_at, versoes from (
  select *, row_number() over (partition by date, reservoir_id
                               order by created_at desc nulls last, volume desc nulls last,
                                        percentage desc nulls last) as rn,
         count(*) over (partition by date, reservoir_id) as versoes
  from reservoir_history where date is not null and reservoir_id is not null) where rn = 1
"""

_EAR_ORDER = ", ".join(
    ["ingestion_timestamp desc nulls last"]
    + [f"{c} desc nulls last" for c in EAR_COLUMNS if c not in ("cod_resplanejamento", "ear_data", "ingestion_timestamp")]
)

EAR_SUBSYSTEM_DAILY_SQL = f"""
with latest as (
  select * from (select *, row_number() over (partition by cod_resplanejamento, ear_data order by {_EAR_ORDER}) as rn
                 from ear_daily where cod_resplanejamento is not null and ear_data is not null) where rn = 1)
select ear_data, nom_subsistema, sum(ear_total_mwmes) as ear_total_mwmes,
       sum(ear_maxima_total_mwmes) as ear_maxima_total_mwmes, count(*)::bigint as reservatorios,
       case when sum(ear_maxima_total_mwmes) <> 0 then sum(ear_total_mwmes) * 100 / sum(ear_maxima_total_mwmes) end
         as ear_percentual
from latest where nom_subsistema is not null group by 1, 2
"""
