"""Quality checks of the landed raw layer (``ena_landed``).

The ``*_SQL`` constants restate each result in plain SQL over the table
names; ``TYPED_LANDED_SQL`` restates the parsing rules and is shared by the
checks that depend on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caudal.columns import LANDED_COLUMNS, MEASURES
from caudal.operators import raw_quality
from caudal.tables import read_landed

LANDED = "ena_landed"


def landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landed(spark, tables_dir, LANDED)


def raw_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, distinct reservoirs, missing gross inflow, valid dates and invalid codes."""
    return raw_quality.quality_summary(landed(spark, tables_dir))


def quality_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw quality summary per ingest day."""
    return raw_quality.quality_by_day(landed(spark, tables_dir))


def quality_blank_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent of NULL or empty values per raw data column."""
    return raw_quality.blank_percent(landed(spark, tables_dir))


def quality_numeric_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw measure values that do and do not look like plain decimal numbers."""
    return raw_quality.numeric_format(landed(spark, tables_dir))


def quality_date_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and unparseable observation dates and the valid range."""
    return raw_quality.date_validity(landed(spark, tables_dir))


def category_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stacked value counts of the categorical raw columns, NULL as a value."""
    return raw_quality.category_profile(landed(spark, tables_dir))


def quality_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.1, n: int = 50,
                   seed: int = 7) -> DataFrame:
    """About a tenth of the landed rows, at most ``n``, for manual inspection."""
    return raw_quality.sample_rows(landed(spark, tables_dir), fraction, n, seed)


# Parsing rules of the landed rows, stated in SQL, one expression per raw column.
_MEASURE_RE = "'[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?'"


def typed_sql_expr(c: str) -> str:
    """SQL expression typing raw column ``c`` by the landed-row parsing rules."""
    if c in ("cod_resplanejamento", "id_subsistema"):
        return f"case when regexp_full_match({c}, '-?[0-9]+') then try_cast({c} as bigint) end"
    if c == "ena_data":
        return (f"case when regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
                f"then try_strptime({c}, '%Y-%m-%d')::date end")
    if c in MEASURES:
        r = f"replace({c}, ',', '.')"
        return f"case when regexp_full_match({r}, {_MEASURE_RE}) then try_cast({r} as double) end"
    if c == "dt":
        return "try_cast(dt as date)"
    return c


TYPED_LANDED_SQL = (
    "select "
    + ", ".join(f"{typed_sql_expr(c)} as {c}" for c in LANDED_COLUMNS)
    + " from ena_landed"
)

_PCT = "case when count(*) > 0 then floor(({n} * 20000 + count(*)) / (2 * count(*))) / 100.0 end"


def _summary_sql(group: str) -> str:
    blank = "count(*) filter (where ena_bruta_res_mwmed is null or ena_bruta_res_mwmed = '')"
    valid = f"count(*) filter (where ({typed_sql_expr('ena_data')}) is not null)"
    bad = f"count(*) filter (where ({typed_sql_expr('cod_resplanejamento')}) is null)"
    return f"""
select {group}count(*)::bigint as total_registros,
  count(distinct cod_resplanejamento)::bigint as reservatorios_unicos,
  ({_PCT.format(n=blank)})::double as pct_ena_bruta_ausente,
  ({_PCT.format(n=valid)})::double as pct_datas_validas,
  ({_PCT.format(n=bad)})::double as pct_codigos_invalidos
from ena_landed
"""


RAW_QUALITY_SUMMARY_SQL = _summary_sql("")
QUALITY_BY_PARTITION_SQL = _summary_sql("try_cast(dt as date) as dt, ") + " group by 1"

QUALITY_BLANK_PCT_SQL = " union all ".join(
    f"select '{c}' as coluna, ({_PCT.format(n=f'count(*) filter (where {c} is null or {c} = {chr(39)}{chr(39)})')})::double as pct_branco from ena_landed"
    for c in [
        "nom_reservatorio", "cod_resplanejamento", "tip_reservatorio", "nom_bacia", "nom_ree",
        "id_subsistema", "nom_subsistema", "ena_data", "ena_bruta_res_mwmed",
        "ena_bruta_res_percentualmlt", "ena_armazenavel_res_mwmed",
        "ena_armazenavel_res_percentualmlt", "ena_queda_bruta", "mlt_ena",
    ]
)

QUALITY_NUMERIC_FORMAT_SQL = " union all ".join(
    f"select '{c}' as coluna, count(*) filter (where regexp_full_match({c}, '-?[0-9]+([,.][0-9]+)?'))::bigint as validos, "
    f"count(*) filter (where {c} is not null and not regexp_full_match({c}, '-?[0-9]+([,.][0-9]+)?'))::bigint as invalidos from ena_landed"
    for c in [
        "ena_bruta_res_mwmed", "ena_bruta_res_percentualmlt", "ena_armazenavel_res_mwmed",
        "ena_armazenavel_res_percentualmlt", "ena_queda_bruta", "mlt_ena",
    ]
)

QUALITY_DATE_VALIDITY_SQL = f"""
select count(*) filter (where ena_data is null)::bigint as datas_nulas,
  count(*) filter (where ena_data is not null and ({typed_sql_expr('ena_data')}) is null)::bigint as datas_invalidas,
  min({typed_sql_expr('ena_data')}) as data_minima, max({typed_sql_expr('ena_data')}) as data_maxima
from ena_landed
"""

CATEGORY_PROFILE_SQL = " union all ".join(
    f"select '{c}' as coluna, {c} as valor, count(*)::bigint as contagem from ena_landed group by {c}"
    for c in ["tip_reservatorio", "nom_bacia", "nom_ree", "id_subsistema", "nom_subsistema"]
)
