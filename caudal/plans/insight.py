"""Jobs that estimate, compare and describe reservoirs from the current trusted table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.columns import CODE, GROSS, TRUSTED_SCHEMA
from caudal.operators import dependencies, gaps, known_at, levels, merge, names, neighbours, spells, summaries
from caudal.operators.forecast import daily_series
from caudal.operators.landed import type_rows
from caudal.plans.forecast import current_history
from caudal.plans.refresh import BASE, LANDED, REBUILD_TRUSTED_HISTORY_SQL, accepted_sql
from caudal.sources import layout
from caudal.tables import ensure_checkpoint_dir, new_run_dir, read_landed, read_table

DESCRIPTIVE = ["nom_reservatorio", CODE, "tip_reservatorio", "nom_bacia", "nom_ree", "id_subsistema", "nom_subsistema"]


def fill_inflow_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimates of missing gross inflow, and of known values that were hidden to show the accuracy."""
    ensure_checkpoint_dir(spark)
    current = current_history(
        spark, tables_dir, GROSS, gaps.PERCENT, gaps.MEAN, "nom_bacia", "nom_subsistema").checkpoint()
    return gaps.fill_gaps(current, neighbours.latest_basins(spells.reservoir_periods(current)))


def storage_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored energy per reservoir and day, the inflow known at that time, and the energy 30 days later."""
    energy = F.col("ear_total_mwmes")
    valid = read_table(spark, tables_dir, "ear_daily").where((F.col(CODE) > 0) & (energy >= 0) & ~F.isnan(energy))
    accepted, _ = merge.prepare_days(type_rows(read_landed(spark, tables_dir, LANDED)))
    values = known_at.held_values(read_table(spark, tables_dir, BASE), accepted)
    return known_at.training_rows(daily_series(valid, CODE, "ear_data", "ear_total_mwmes"), values)


def inflow_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which a reservoir's inflow kept one level against its long-term mean."""
    return levels.level_shifts(current_history(spark, tables_dir, GROSS, "mlt_ena"))


def inflow_return_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flood and drought inflows that each reservoir meets once in 2, 10 and 50 years."""
    return levels.return_levels(current_history(spark, tables_dir, GROSS))


def inflow_lead_in_basin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days before or after the rest of its basin each reservoir's inflow moves."""
    ensure_checkpoint_dir(spark)
    current = current_history(spark, tables_dir, GROSS, "mlt_ena", "nom_bacia", "nom_subsistema").checkpoint()
    return neighbours.lead_in_basin(current, neighbours.latest_basins(spells.reservoir_periods(current)))


def rolling_year_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles of each basin's daily gross inflow over the last 12 months, month by month.

    The rows are read once, into a stored table of monthly summaries; the
    quartiles come from those.
    """
    run = new_run_dir(spark, "rolling_year_quartiles")
    stored = summaries.monthly_summaries(read_table(spark, tables_dir, BASE))
    stored.write.parquet(f"{run}/summaries")
    return summaries.rolling_quartiles(spark.read.schema(stored.schema).parquet(f"{run}/summaries"))


def recover_reservoir_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of landed rows that the refresh rejects for lack of one."""
    ensure_checkpoint_dir(spark)
    return names.recover_codes(read_landed(spark, tables_dir, LANDED), read_table(spark, tables_dir, BASE))


def column_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which descriptive columns of the trusted table determine which others."""
    ensure_checkpoint_dir(spark)
    return dependencies.column_dependencies(read_table(spark, tables_dir, BASE), DESCRIPTIVE)


def trusted_table_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files of the current trusted table, written so that a reservoir and a day each lie in few of them."""
    run = new_run_dir(spark, "trusted_table_layout")
    layout.write_grid(current_history(spark, tables_dir), f"{run}/trusted")
    return layout.file_ranges(spark, f"{run}/trusted", TRUSTED_SCHEMA)


_CURRENT_SQL = f"select * from ({REBUILD_TRUSTED_HISTORY_SQL}) where cod_resplanejamento is not null and ena_data is not null"

# What the table held two days after each stored-energy day, by joining days with the times of every value.
STORAGE_TRAINING_TABLE_SQL = f"""
with {accepted_sql()},
writes as (select cod_resplanejamento as code, ena_data, ena_bruta_res_mwmed as g, mlt_ena as m,
                  (dt::timestamp + interval 9 hour) at time zone 'UTC' as since from accepted),
firsts as (select code, ena_data, min(since) as first from writes group by all),
held as (
  select code, ena_data, g, m, since, lead(since) over (partition by code, ena_data order by since) as until from writes
  union all
  select cod_resplanejamento, b.ena_data, ena_bruta_res_mwmed, mlt_ena, dt_carga, first
  from ena_trusted_base b left join firsts f on f.code = cod_resplanejamento and f.ena_data = b.ena_data),
energy as (select cod_resplanejamento as code, ear_data, avg(ear_total_mwmes) as y from ear_daily
           where cod_resplanejamento > 0 and ear_total_mwmes >= 0 and not isnan(ear_total_mwmes) and ear_data is not null
           group by all),
days as (
  select e.code, e.ear_data, h.ena_data, avg(g) filter (not isnan(g)) as g, avg(m) filter (not isnan(m)) as m
  from energy e join held h on h.code = e.code and h.ena_data between e.ear_data - 29 and e.ear_data
    and (e.ear_data + 2)::timestamp at time zone 'UTC' >= since
    and ((e.ear_data + 2)::timestamp at time zone 'UTC' < until or until is null)
  group by all),
windows as (
  select code, ear_data, count(g) as n, avg(g) as mean,
         100 * sum(g) filter (m is not null) / nullif(sum(m) filter (g is not null), 0) as pct from days group by all)
select e.code as cod_resplanejamento, e.ear_data, e.y as ear_mwmes, coalesce(n, 0)::bigint as ena_dias_30, mean as ena_media_30,
       pct as ena_pct_mlt_30, later.y as ear_alvo_30
from energy e left join windows w using (code, ear_data)
left join energy later on later.code = e.code and later.ear_data = e.ear_data + 30
"""

INFLOW_RETURN_LEVELS_SQL = f"""
with days as (select cod_resplanejamento as code, ena_data, avg(ena_bruta_res_mwmed) as x from ({_CURRENT_SQL})
              where ena_bruta_res_mwmed is not null and not isnan(ena_bruta_res_mwmed) group by all),
signed as (select code, ena_data, 'cheia' as tipo, 1 as s, x from days union all select code, ena_data, 'seca', -1, -x from days),
limits as (select code, tipo, quantile_cont(x, 0.95) as u, count(*) as days from signed group by all),
above as (select *, coalesce(ena_data - lag(ena_data) over (partition by code, tipo order by ena_data) > 7, true)::int as new
          from signed join limits using (code, tipo) where x > u),
events as (select code, tipo, s, u, days, max(x) - u as e
           from (select *, sum(new) over (partition by code, tipo order by ena_data) as event from above) group by code, tipo, s, u, days, event),
fits as (select code, tipo, s, u, days, count(*) as n, avg(e) as m, list(e) as es from events group by all having count(*) >= 20),
spread as (select *, list_sum([list_sum([abs(a - b) for b in es]) for a in es]) / (n * (n - 1)) / 2 as g from fits),
shape as (select *, case when g > 0 then m / g - 2 end as k, 365.25 * n / days as r from spread),
levels as (select *, [u + case when k = 0 then m * ln(r * t) else m * (1 + k) / k * (1 - (r * t) ** -k) end for t in [2, 10, 50]] as l
           from shape)
select code as cod_resplanejamento, tipo, n as eventos, s * u as limiar,
       {', '.join(f"case when k is null then null when s = 1 then l[{i}] else greatest(-l[{i}], 0) end as nivel_{t}"
                  for i, t in enumerate(levels.RETURN_YEARS, 1))}
from levels
"""

RECOVER_RESERVOIR_CODES_SQL = f"""
with forms as (
  select *, trim(split_part(upper(nfc_normalize(nom_reservatorio)), ' - OBS:', 1)) as r,
         trim(split_part(upper(nfc_normalize(nom_bacia)), ' - OBS:', 1)) as b
  from (select distinct nom_reservatorio, nom_bacia from ena_landed
        union select distinct nom_reservatorio, nom_bacia from ena_trusted_base)),
typed as (select l.*, case when regexp_full_match(cod_resplanejamento, '-?[0-9]+') then try_cast(cod_resplanejamento as bigint) end as code
          from ena_landed l),
known as (select code, nom_reservatorio, nom_bacia from typed union all
          select cod_resplanejamento, nom_reservatorio, nom_bacia from ena_trusted_base),
codes as (select r, b, min(code) as code from known join forms using (nom_reservatorio, nom_bacia) where code is not null
          group by all having min(code) = max(code)),
lost as (select t.*, c.code as by_name,
                case when regexp_full_match(cod_resplanejamento, '[0-9]+\\.0')
                     then try_cast(split_part(cod_resplanejamento, '.', 1) as bigint) end as by_text
         from typed t left join forms f on f.nom_reservatorio = t.nom_reservatorio and f.nom_bacia = t.nom_bacia
         left join codes c on c.r = f.r and c.b = f.b where t.code is null)
select try_cast(dt as date) as dt, source_file, nom_reservatorio, nom_bacia,
       case when regexp_full_match(ena_data, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') then try_cast(ena_data as date) end as ena_data,
       cod_resplanejamento as cod_texto, coalesce(by_text, by_name) as cod_recuperado,
       case when by_text is not null then 'codigo' when by_name is not null then 'nome' end as via
from lost
"""
