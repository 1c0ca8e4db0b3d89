"""Stored-energy (EAR) and historical volume tables: checked loads and dictionary checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.columns import (
    CODE, EAR_COLUMNS, EAR_DESCRIPTIVE, EAR_DOUBLE_COLUMNS, EAR_REQUIRED, EAR_TEXT_LIMITS, HISTORY_COLUMNS,
    HISTORY_REQUIRED,
)
from caudal.operators import dictionary, profile
from caudal.sources.sinks import write_clustered_table, write_partitioned
from caudal.tables import new_run_dir, read_table

EAR = "ear_daily"
HISTORY = "reservoir_history"


def _default_load_time(df: DataFrame, column: str) -> dt.datetime:
    """The staged batch's own latest timestamp, so reruns are reproducible."""
    value = df.agg(F.max(column)).first()[0]
    return value or dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def load_ear(ear: DataFrame, root: str, load_time: dt.datetime) -> DataFrame:
    """Split staged EAR rows into loaded and quarantined, write both, return all with flags.

    Loaded rows go to ``<root>/table`` partitioned by day and sorted by
    reservoir and subsystem; rows with a NULL required column go to
    ``<root>/quarantine``.
    """
    checked = dictionary.check_required(
        dictionary.ear_with_lineage(ear.select(*EAR_COLUMNS), load_time), EAR_REQUIRED, "carregado", "colunas_nulas"
    )
    staged = f"{root}/checked"
    checked.write.parquet(staged)
    flagged = ear.sparkSession.read.parquet(staged)
    loaded = flagged.where("carregado").select(*EAR_COLUMNS)
    write_clustered_table(loaded, f"{root}/table", "ear_data", [CODE, "nom_subsistema"])
    flagged.where(~F.col("carregado")).write.parquet(f"{root}/quarantine")
    return flagged


def ear_load_checked(spark: SparkSession, tables_dir: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Load staged stored-energy rows into the daily EAR table, quarantining incomplete rows."""
    ear = read_table(spark, tables_dir, EAR)
    load_time = load_time or _default_load_time(ear, "ingestion_timestamp")
    return load_ear(ear, new_run_dir(spark, "ear_load_checked"), load_time)


def load_history(history: DataFrame, root: str) -> DataFrame:
    """Split readings into loaded (partitioned by date) and quarantined; return all with flags."""
    checked = dictionary.check_required(history.select(*HISTORY_COLUMNS), HISTORY_REQUIRED)
    staged = f"{root}/checked"
    checked.write.parquet(staged)
    flagged = history.sparkSession.read.parquet(staged)
    loaded = flagged.where("carregado").select(*HISTORY_COLUMNS)
    write_partitioned(loaded, f"{root}/table", "date")
    flagged.where(~F.col("carregado")).write.parquet(f"{root}/quarantine")
    return flagged


def history_load_checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load historical volume readings, quarantining rows missing a required column."""
    return load_history(read_table(spark, tables_dir, HISTORY), new_run_dir(spark, "history_load_checked"))


def ear_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored-energy rows with the data-dictionary rules each breaks."""
    return dictionary.rule_violations(read_table(spark, tables_dir, EAR))


def ear_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill rate of every stored-energy column."""
    return profile.fill_rates(read_table(spark, tables_dir, EAR), EAR_COLUMNS)


def ear_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored-energy (code, day) keys held by two or more rows, with distinct versions."""
    dup = profile.duplicate_keys(read_table(spark, tables_dir, EAR), [CODE, "ear_data"], EAR_COLUMNS)
    return dup.select(CODE, "ear_data", "ocorrencias", "versoes")


def reservoir_time_coverage(spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2000, 1, 1),
                            end: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Per reservoir: first/last day, rows, rows without a day and rows outside the period."""
    return dictionary.time_coverage(read_table(spark, tables_dir, EAR), start, end)


def cross_year_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reservoir-years after a skipped year or with changed descriptive attributes."""
    return dictionary.cross_year_changes(read_table(spark, tables_dir, EAR))


EAR_COMPLETENESS_SQL = "\nunion all\n".join(
    f"select '{c}' as coluna, count({c})::bigint as preenchidos, "
    f"case when count(*) > 0 then count({c})::double / count(*) end as taxa from ear_daily"
    for c in EAR_COLUMNS
)

EAR_DUPLICATE_KEYS_SQL = f"""
select cod_resplanejamento, ear_data, sum(n)::bigint as ocorrencias, count(*)::bigint as versoes
from (select {', '.join(EAR_COLUMNS)}, count(*) as n from ear_daily
      where cod_resplanejamento is not null and ear_data is not null group by all)
group by cod_resplanejamento, ear_data having sum(n) > 1
"""

RESERVOIR_TIME_COVERAGE_SQL = """
select cod_resplanejamento, min(ear_data) as primeira_data, max(ear_data) as ultima_data,
  count(*)::bigint as linhas, count(*) filter (where ear_data is null)::bigint as sem_data,
  count(*) filter (where ear_data < date '2000-01-01' or ear_data > date '2025-12-31')::bigint as fora_periodo
from ear_daily where cod_resplanejamento is not null group by 1
"""

HISTORY_LOAD_CHECKED_SQL = """
select date, reservoir_id, volume, percentage, created_at,
  (date is not null and reservoir_id is not null and created_at is not null) as carregado
from reservoir_history
"""


def _violations_sql() -> str:
    rules = [f"case when {c} is null then 'nulo:{c}' end" for c in EAR_REQUIRED]
    rules.append("case when cod_resplanejamento <= 0 then 'codigo_nao_positivo' end")
    rules += [f"case when {c} < 0 then 'negativo:{c}' end" for c in EAR_DOUBLE_COLUMNS]
    rules += [f"case when length({c}) > {n} then 'longo:{c}' end" for c, n in EAR_TEXT_LIMITS.items()]
    return "list_sort(list_filter([" + ", ".join(rules) + "], lambda x: x is not null))"


EAR_RULE_VIOLATIONS_SQL = f"""
select ear_data, cod_resplanejamento, nom_reservatorio, v as violacoes
from (select *, {_violations_sql()} as v from ear_daily) where len(v) > 0
"""

_NULL_REQUIRED = "list_filter([" + ", ".join(
    f"case when {c} is null then '{c}' end" for c in sorted(EAR_REQUIRED)) + "], lambda x: x is not null)"

EAR_LOAD_CHECKED_SQL = "select " + ", ".join(
    "coalesce(file_source, 'ear_daily') as file_source" if c == "file_source"
    else "coalesce(ingestion_timestamp, (select max(ingestion_timestamp) from ear_daily)) as ingestion_timestamp"
    if c == "ingestion_timestamp" else c
    for c in EAR_COLUMNS
) + f", len({_NULL_REQUIRED}) = 0 as carregado, {_NULL_REQUIRED} as colunas_nulas from ear_daily"

_ATTR_SETS = ", ".join(
    f"list_sort(list_distinct(list({a}) filter (where {a} is not null))) as {a}" for a in sorted(EAR_DESCRIPTIVE)
)
_CHANGED = "list_filter([" + ", ".join(
    f"case when {a} <> prev_{a} then '{a}' end" for a in sorted(EAR_DESCRIPTIVE)) + "], lambda x: x is not null)"

CROSS_YEAR_CONSISTENCY_SQL = f"""
with y as (select cod_resplanejamento, year(ear_data)::int as ano, {_ATTR_SETS}
           from ear_daily where cod_resplanejamento is not null and ear_data is not null group by 1, 2),
p as (select *, lag(ano) over w as ano_anterior,
             {', '.join(f'lag({a}) over w as prev_{a}' for a in sorted(EAR_DESCRIPTIVE))}
      from y window w as (partition by cod_resplanejamento order by ano))
select cod_resplanejamento, ano, ano_anterior, ano_anterior < ano - 1 as pula_ano, {_CHANGED} as atributos_alterados
from p where ano_anterior is not null and (ano_anterior < ano - 1 or len({_CHANGED}) > 0)
"""
