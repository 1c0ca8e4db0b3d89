"""Jobs over the landed raw layer (``ena_landed``): typing, file inventory,
re-publication history, landing delays, retention and cheap monitoring."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.columns import CODE, INGEST_DAY, LANDED_COLUMNS, TRUSTED_DATA_COLUMNS
from caudal.operators import landed as landed_ops
from caudal.operators.retention import retained
from caudal.plans.raw_quality import TYPED_LANDED_SQL
from caudal.tables import read_landed

LANDED = "ena_landed"


def landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landed(spark, tables_dir, LANDED)


def type_landed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row typed; malformed values become NULL, nothing is dropped."""
    return landed_ops.type_rows(landed(spark, tables_dir))


def landed_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed file with its day, source year, format, rows and exact repeats."""
    return landed_ops.file_inventory(landed(spark, tables_dir))


def landed_key_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reservoir-day: landings, days, first/last day, versions and last-day change."""
    return landed_ops.key_versions(landed_ops.type_rows(landed(spark, tables_dir)))


def landing_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many reservoir-days first landed a given number of days after observation."""
    return landed_ops.landing_lag(landed_ops.type_rows(landed(spark, tables_dir)))


def retention_survivors(spark: SparkSession, tables_dir: str, layer: str = "raw",
                        as_of: dt.date | None = None) -> DataFrame:
    """Landed rows a layer's retention keeps as of a day (the latest ingest day by default)."""
    df = landed(spark, tables_dir)
    if as_of is None:
        as_of = df.agg(F.max(F.col(INGEST_DAY).try_cast("date"))).first()[0] or dt.date.today()
    return retained(df, INGEST_DAY, layer, as_of)


def approx_distinct_reservoirs_by_day(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct reservoir codes per ingest day and overall (dt NULL).

    HyperLogLog++ sketches of bounded size; the per-day and overall rows come
    from one ``rollup``, so the table is scanned once.
    """
    rows = landed(spark, tables_dir)
    count = F.approx_count_distinct(CODE, rsd).cast("bigint").alias("reservatorios")
    if rows.isEmpty():
        # A rollup of no rows has no total.
        return rows.agg(count).select(F.lit(None).cast("date").alias("dt"), "reservatorios")
    return rows.withColumn("_day", F.col(INGEST_DAY).try_cast("date")).rollup("_day").agg(count).select(
        F.col("_day").alias("dt"), "reservatorios")


TYPE_LANDED_ROWS_SQL = TYPED_LANDED_SQL

LANDED_FILE_INVENTORY_SQL = f"""
select source_file, min(try_cast(dt as date)) as dt,
  try_cast(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '([0-9]{{4}})\\.[A-Za-z]+$', 1) as int) as ano_origem,
  lower(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '\\.([A-Za-z]+)$', 1)) as formato,
  sum(n)::bigint as linhas, (sum(n) - count(*))::bigint as linhas_repetidas
from (select {', '.join(LANDED_COLUMNS)}, count(*) as n from ena_landed group by all)
group by source_file
"""

LANDING_LAG_PROFILE_SQL = f"""
select date_diff('day', ena_data, min_dt)::int as atraso, count(*)::bigint as chaves
from (select cod_resplanejamento, ena_data, min(dt) as min_dt from ({TYPED_LANDED_SQL})
      where cod_resplanejamento is not null and ena_data is not null group by 1, 2)
group by 1
"""

_OTHERS = [c for c in TRUSTED_DATA_COLUMNS if c not in ("cod_resplanejamento", "ena_data")]
_VERSION = "cast(struct_pack(" + ", ".join(f"{c} := {c}" for c in _OTHERS) + ") as varchar)"

LANDED_KEY_VERSIONS_SQL = f"""
with t as (select * from ({TYPED_LANDED_SQL}) where cod_resplanejamento is not null and ena_data is not null),
per_day as (select cod_resplanejamento, ena_data, dt, count(distinct {_VERSION}) as nver,
                   min({_VERSION}) as ver
            from t group by 1, 2, 3),
ranked as (select *, row_number() over (partition by cod_resplanejamento, ena_data order by dt desc) as rn from per_day),
last2 as (select cod_resplanejamento, ena_data,
                 max(nver) filter (where rn = 1) as lv, max(nver) filter (where rn = 2) as pv,
                 max(ver) filter (where rn = 1) as lver, max(ver) filter (where rn = 2) as pver
          from ranked group by 1, 2)
select cod_resplanejamento, ena_data, count(*)::bigint as landings, count(distinct dt)::bigint as dias,
       min(dt) as primeiro_dt, max(dt) as ultimo_dt, count(distinct {_VERSION})::bigint as versoes,
       coalesce(any_value(l.lv) = 1 and any_value(l.pv) = 1 and any_value(l.lver) <> any_value(l.pver), false)
         as alterado_no_ultimo
from t join last2 l using (cod_resplanejamento, ena_data)
group by 1, 2
"""

RETENTION_SURVIVORS_SQL = """
select * from ena_landed
where try_cast(dt as date) > (select max(try_cast(dt as date)) from ena_landed) - interval 30 day
"""
