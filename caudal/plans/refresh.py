"""Daily refresh of the trusted inflow table from landed raw rows.

``refresh_day`` is the scheduled job: it reads one ingest day of the raw
layer, types it, diverts rejected rows to a per-day rejects folder, and
upserts the rest into the trusted table.  Only the processing-date partitions
holding a matched key (plus the day's own partition, which receives inserts)
are read, merged and replaced, so untouched partitions are never rewritten.  A
run that finds a replacement half done completes it first.

``rebuild_history`` replays every landed day in one set-based pass (see
``operators.merge.replay_days``), giving the same table as applying the days
one after another in ascending order.
"""

from __future__ import annotations

import datetime as dt
import zoneinfo

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.columns import INGEST_DAY, KEY, OBS_DATE, PROCESSING_DATE, TRUSTED_DATA_COLUMNS, TRUSTED_SCHEMA
from caudal.operators import merge, trends
from caudal.operators.landed import type_rows
from caudal.sources.raw import scan_raw_days
from caudal.sources.sinks import read_trusted_table, write_partitioned, write_trusted_table
from caudal.sources.swap import finish_swap, replace_partitions
from caudal.tables import new_run_dir, path_exists, read_landed, read_table, spread_small_input

LANDED = "ena_landed"
BASE = "ena_trusted_base"


def today_in_sao_paulo() -> dt.date:
    return dt.datetime.now(zoneinfo.ZoneInfo("America/Sao_Paulo")).date()


def landed_day(landed: DataFrame, day: dt.date) -> DataFrame:
    """Rows of one ingest day; on a ``dt``-partitioned raw layer this prunes folders."""
    return landed.where(F.col(INGEST_DAY) == F.lit(day.isoformat()))


def write_day_rejects(rejected: DataFrame, rejects_root: str, day: dt.date) -> None:
    """Replace the rejects folder this job keeps for ``day`` (an empty day leaves it empty)."""
    rejected.drop(INGEST_DAY).write.mode("overwrite").parquet(f"{rejects_root}/dt={day.isoformat()}")


def refresh_day(
    spark: SparkSession,
    landed: DataFrame,
    table_root: str,
    rejects_root: str,
    day: dt.date | None = None,
    load_time: dt.datetime | None = None,
) -> None:
    """Merge one ingest day of ``landed`` into the trusted table at ``table_root``."""
    day = day or today_in_sao_paulo()
    load_time = load_time or dt.datetime.now(dt.timezone.utc)
    typed = type_rows(spread_small_input(landed_day(landed, day)))
    accepted, rejected = merge.prepare_days(typed)
    write_day_rejects(rejected, rejects_root, day)
    source = accepted.drop(INGEST_DAY).persist()
    try:
        if source.isEmpty():
            return
        finish_swap(spark, table_root)
        if path_exists(spark, table_root):
            target = read_trusted_table(spark, table_root)
        else:
            # First run: the table starts empty and every accepted row is an insert.
            target = spark.createDataFrame([], TRUSTED_SCHEMA)
        # A batch has few observation days; the table is sorted by them, so the scan skips the rest.
        observed = [r[0] for r in source.select(OBS_DATE).distinct().collect()]
        touched = (
            target.select(PROCESSING_DATE, *KEY)
            .where(F.col(OBS_DATE).isin(observed))
            .join(source.select(*KEY), KEY, "left_semi")
            .select(PROCESSING_DATE)
            .distinct()
        )
        # One value per processing-date partition: bounded by the number of days.
        parts = sorted({r[0] for r in touched.collect()} | {day})
        current = target.where(F.col(PROCESSING_DATE).isin(parts))
        replace_partitions(merge.merge_rows(current, source, day, load_time), table_root, parts)
    finally:
        source.unpersist()


def refresh_day_from_raw(spark: SparkSession, raw_root: str, table_root: str, rejects_root: str,
                         day: dt.date | None = None, load_time: dt.datetime | None = None) -> None:
    """The scheduled daily job over a ``dt=``-partitioned raw folder.

    Only the day's own folder is listed and read, however long the raw
    history grows.
    """
    day = day or today_in_sao_paulo()
    refresh_day(spark, scan_raw_days(spark, raw_root, [day]), table_root, rejects_root, day, load_time)


def copy_base(spark: SparkSession, tables_dir: str, table_root: str) -> None:
    write_trusted_table(read_table(spark, tables_dir, BASE), table_root)


def latest_ingest_day(landed: DataFrame) -> dt.date | None:
    """The most recent ingest day landed (one aggregated value)."""
    value = landed.agg(F.max(F.col(INGEST_DAY).try_cast("date"))).first()[0]
    return value


def refresh_trusted_day(spark: SparkSession, tables_dir: str, day: dt.date | None = None,
                        load_time: dt.datetime | None = None) -> DataFrame:
    """Copy the base trusted table to a run folder, merge one landed day, return the table.

    Without ``day`` the most recent landed ingest day is merged, with load time
    09:00 UTC of that day.
    """
    landed = read_table(spark, tables_dir, LANDED)
    day = day or latest_ingest_day(landed) or today_in_sao_paulo()
    load_time = load_time or merge.utc_instant(day)
    run = new_run_dir(spark, "refresh_trusted_day")
    copy_base(spark, tables_dir, f"{run}/trusted")
    refresh_day(spark, landed, f"{run}/trusted", f"{run}/rejects", day, load_time)
    return read_trusted_table(spark, f"{run}/trusted")


def replay(base: DataFrame, landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The table after replaying every landed day, and all rejected rows."""
    accepted, rejected = merge.prepare_days(type_rows(landed))
    return merge.replay_days(base, accepted), rejected


def rebuild_history(spark: SparkSession, base: DataFrame, landed: DataFrame, run: str) -> DataFrame:
    """Write the replayed trusted table and per-day rejects under ``run``; return the table.

    The typed landed rows feed both writes, so they are persisted (memory,
    spilling to disk) for the two writes instead of being parsed twice.
    """
    typed = type_rows(landed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted, rejected = merge.prepare_days(typed)
        write_trusted_table(merge.replay_days(base, accepted), f"{run}/trusted")
        write_partitioned(rejected, f"{run}/rejects", INGEST_DAY, ["cod_resplanejamento"])
    finally:
        typed.unpersist()
    return read_trusted_table(spark, f"{run}/trusted")


def rebuild_trusted_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the current trusted table from the base and every landed day."""
    run = new_run_dir(spark, "rebuild_trusted_history")
    base = read_table(spark, tables_dir, BASE)
    landed = read_landed(spark, tables_dir, LANDED)
    return rebuild_history(spark, base, landed, run)


def current_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly gross inflow trend per subsystem over the rebuilt trusted table.

    The rebuilt table is aggregated as a plan (the same replay the rebuild
    writes), so only the monthly means are materialised.
    """
    base = read_table(spark, tables_dir, BASE)
    landed = read_landed(spark, tables_dir, LANDED)
    table, _ = replay(base, landed)
    return trends.monthly_mean(table, "nom_subsistema")


def refresh_rejects_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows the daily refresh would divert, per ingest day and reason."""
    _, rejected = merge.prepare_days(type_rows(read_landed(spark, tables_dir, LANDED)))
    return merge.rejects_by_day(rejected)


def merge_upsert_plain(spark: SparkSession, tables_dir: str, day: dt.date | None = None,
                       load_time: dt.datetime | None = None) -> DataFrame:
    """The original upsert statement on one landed day (latest by default), no rejects.

    Fails, leaving the table unchanged, when a target row matches several
    source rows.
    """
    landed = read_table(spark, tables_dir, LANDED)
    day = day or latest_ingest_day(landed) or today_in_sao_paulo()
    load_time = load_time or merge.utc_instant(day)
    base = read_table(spark, tables_dir, BASE)
    merged = merge.plain_merge_rows(base, type_rows(spread_small_input(landed_day(landed, day))), day, load_time)
    run = new_run_dir(spark, "merge_upsert_plain")
    write_trusted_table(merged, f"{run}/trusted")
    return read_trusted_table(spark, f"{run}/trusted")



def _typed_sql() -> str:
    from caudal.plans.raw_quality import TYPED_LANDED_SQL

    return TYPED_LANDED_SQL


_ATTRS = [c for c in TRUSTED_DATA_COLUMNS if c not in ("cod_resplanejamento", "ena_data")]
_DATA = ", ".join(TRUSTED_DATA_COLUMNS)


def accepted_sql(day_filter: str = "") -> str:
    return f"""
typed as (select * from ({_typed_sql()}) {day_filter}),
keyed as (select * from typed where cod_resplanejamento is not null and ena_data is not null),
versions as (select distinct dt, {_DATA} from keyed),
accepted as (select * from (select *, count(*) over (partition by dt, cod_resplanejamento, ena_data) as c
                            from versions) where c = 1)"""


def _replay_sql(accepted_cte: str) -> str:
    attrs_struct = ", ".join(f"{c} := {c}" for c in _ATTRS)
    out = []
    for c in TRUSTED_DATA_COLUMNS:
        if c in ("cod_resplanejamento", "ena_data"):
            out.append(f"case when b.present then b.{c} else l.{c} end as {c}")
        else:
            out.append(f"case when l.present then l.r.{c} else b.{c} end as {c}")
    out.append("case when b.present then b.dt_processamento else l.first_dt end as dt_processamento")
    out.append("case when l.present then (l.last_dt::timestamp + interval 9 hour) at time zone 'UTC' "
               "else b.dt_carga end as dt_carga")
    return f"""
with {accepted_cte},
latest as (select cod_resplanejamento, ena_data, arg_max(struct_pack({attrs_struct}), dt) as r,
                  max(dt) as last_dt, min(dt) as first_dt, true as present
           from accepted group by 1, 2),
b as (select *, true as present from ena_trusted_base)
select {', '.join(out)}
from b full outer join latest l
  on b.cod_resplanejamento = l.cod_resplanejamento and b.ena_data = l.ena_data
"""


# The table after replaying every landed day onto the base, stated in SQL.
REBUILD_TRUSTED_HISTORY_SQL = _replay_sql(accepted_sql())

CURRENT_MONTHLY_TREND_SQL = f"""
select date_trunc('month', ena_data)::date as mes_ano, nom_subsistema, avg(ena_bruta_res_mwmed) as ena_bruta_media
from ({REBUILD_TRUSTED_HISTORY_SQL}) t
where ena_data is not null and nom_subsistema is not null group by 1, 2
"""

# One refresh of the most recent landed day onto the base.
REFRESH_TRUSTED_DAY_SQL = _replay_sql(
    accepted_sql("where dt = (select max(try_cast(dt as date)) from ena_landed)")
)

REFRESH_REJECTS_BY_DAY_SQL = f"""
with {accepted_sql()},
conflicting as (select dt, cod_resplanejamento, ena_data from versions group by all having count(*) > 1)
select dt, 'chave_nula' as motivo, count(*)::bigint as linhas, 0::bigint as chaves
from typed where cod_resplanejamento is null or ena_data is null group by dt
union all
select k.dt, 'chave_conflitante' as motivo, count(*)::bigint as linhas,
       count(distinct (k.cod_resplanejamento, k.ena_data))::bigint as chaves
from keyed k join conflicting c using (dt, cod_resplanejamento, ena_data) group by k.dt
"""

MERGE_UPSERT_PLAIN_SQL = f"""
with src as (select * from ({_typed_sql()}) where dt = (select max(try_cast(dt as date)) from ena_landed)),
keyed as (select *, true as present from src where cod_resplanejamento is not null and ena_data is not null),
b as (select *, true as present from ena_trusted_base),
merged as (
  select {', '.join(
      f"case when b.present then b.{c} else s.{c} end as {c}" if c in ("cod_resplanejamento", "ena_data")
      else f"case when s.present then s.{c} else b.{c} end as {c}" for c in TRUSTED_DATA_COLUMNS)},
    case when b.present then b.dt_processamento else s.dt end as dt_processamento,
    case when s.present then (s.dt::timestamp + interval 9 hour) at time zone 'UTC' else b.dt_carga end as dt_carga
  from b full outer join keyed s
    on b.cod_resplanejamento = s.cod_resplanejamento and b.ena_data = s.ena_data)
select * from merged
union all
select {_DATA}, dt as dt_processamento, (dt::timestamp + interval 9 hour) at time zone 'UTC' as dt_carga
from src where cod_resplanejamento is null or ena_data is null
"""
