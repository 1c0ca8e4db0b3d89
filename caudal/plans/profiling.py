"""Profiles and gap filling of the trusted inflow table (``ena_trusted_base``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caudal.columns import (
    KEY, LOAD_TIME, MEASURES, NUMERIC_COLUMNS, OBS_DATE, PROCESSING_DATE, TEXT_COLUMNS,
    TRUSTED_COLUMNS, TRUSTED_DATA_COLUMNS,
)
from caudal.operators import impute, profile
from caudal.tables import read_table

TRUSTED = "ena_trusted_base"
TEMPORAL_COLUMNS = [OBS_DATE, PROCESSING_DATE, LOAD_TIME]


def trusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TRUSTED)


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per numeric column."""
    return profile.describe_numeric(trusted(spark, tables_dir), NUMERIC_COLUMNS)


def describe_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Present, distinct and most frequent values per text column."""
    return profile.describe_categorical(trusted(spark, tables_dir), TEXT_COLUMNS)


def describe_temporal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, min, exact quartiles and max of the date and timestamp columns."""
    return profile.describe_temporal(trusted(spark, tables_dir), TEMPORAL_COLUMNS)


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column."""
    return profile.null_counts(trusted(spark, tables_dir), TRUSTED_COLUMNS)


def non_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Present values per column."""
    return profile.non_null_counts(trusted(spark, tables_dir), TRUSTED_COLUMNS)


def ree_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of each equivalent-energy-reservoir name, most frequent first."""
    return profile.value_counts(trusted(spark, tables_dir), "nom_ree")


def numeric_columns_with_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric columns with at least one missing value: the imputation targets."""
    return profile.columns_with_nulls(trusted(spark, tables_dir), NUMERIC_COLUMNS)


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric gaps filled with each column's exact median."""
    return impute.impute_median(trusted(spark, tables_dir), NUMERIC_COLUMNS)


def impute_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric gaps filled with each column's mean."""
    return impute.impute_mean(trusted(spark, tables_dir), NUMERIC_COLUMNS)


def impute_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing ``nom_ree`` filled with the most frequent name."""
    return impute.impute_mode(trusted(spark, tables_dir), ["nom_ree"])


def approx_impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure gaps filled with an approximate median from bounded sketches."""
    return impute.impute_median_approx(trusted(spark, tables_dir), MEASURES)


def trusted_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted keys held by two or more rows, with their distinct versions."""
    return profile.duplicate_keys(trusted(spark, tables_dir), KEY, TRUSTED_DATA_COLUMNS)


def _union(parts):
    return "\nunion all\n".join(parts)


DESCRIBE_NUMERIC_SQL = _union(
    f"""select '{c}' as coluna, count({c})::bigint as contagem, avg({c}::double) as media,
  stddev_samp({c}::double) as desvio, min({c})::double as minimo,
  quantile_cont({c}::double, 0.25) as p25, quantile_cont({c}::double, 0.5) as p50,
  quantile_cont({c}::double, 0.75) as p75, max({c})::double as maximo from ena_trusted_base"""
    for c in NUMERIC_COLUMNS
)

DESCRIBE_CATEGORICAL_SQL = _union(
    f"""select '{c}' as coluna,
  (select count({c}) from ena_trusted_base)::bigint as contagem,
  (select count(distinct {c}) from ena_trusted_base)::bigint as distintos,
  (select {c} from ena_trusted_base where {c} is not null group by {c} order by count(*) desc, {c} limit 1) as topo,
  (select count(*) from ena_trusted_base where {c} is not null group by {c} order by count(*) desc limit 1)::bigint as frequencia"""
    for c in TEXT_COLUMNS
)


def _micros(c: str) -> str:
    if c == LOAD_TIME:
        return f"epoch_us({c})"
    return f"(date_diff('day', date '1970-01-01', {c})::bigint * 86400000000)"


def _ts(expr: str) -> str:
    return f"make_timestamp(round({expr})::bigint)"


DESCRIBE_TEMPORAL_SQL = _union(
    f"""select '{c}' as coluna, count({_micros(c)})::bigint as contagem,
  make_timestamp((sign(sum({_micros(c)}::hugeint)) * ((abs(sum({_micros(c)}::hugeint)) * 2 + count({_micros(c)})) // (2 * count({_micros(c)}))))::bigint) as media, {_ts(f'min({_micros(c)})')} as minimo,
  {_ts(f'quantile_cont({_micros(c)}::double, 0.25)')} as p25,
  {_ts(f'quantile_cont({_micros(c)}::double, 0.5)')} as p50,
  {_ts(f'quantile_cont({_micros(c)}::double, 0.75)')} as p75, {_ts(f'max({_micros(c)})')} as maximo
from ena_trusted_base"""
    for c in TEMPORAL_COLUMNS
)

NULL_COUNTS_SQL = _union(
    f"select '{c}' as coluna, count(*) filter (where {c} is null)::bigint as nulos from ena_trusted_base"
    for c in TRUSTED_COLUMNS
)
NON_NULL_COUNTS_SQL = _union(
    f"select '{c}' as coluna, count({c})::bigint as preenchidos from ena_trusted_base" for c in TRUSTED_COLUMNS
)
REE_VALUE_COUNTS_SQL = """
select (row_number() over (order by count(*) desc, nom_ree))::int as posicao, nom_ree, count(*)::bigint as contagem
from ena_trusted_base where nom_ree is not null group by nom_ree
"""
NUMERIC_COLUMNS_WITH_NULLS_SQL = f"select * from ({_union(f'select {chr(39)}{c}{chr(39)} as coluna, count(*) filter (where {c} is null)::bigint as nulos from ena_trusted_base' for c in NUMERIC_COLUMNS)}) where nulos > 0"


def _filled(fill: str, as_double: bool, columns) -> str:
    out = []
    for c in TRUSTED_COLUMNS:
        if c in columns:
            v = f"{c}::double" if as_double else c
            out.append(f"coalesce({v}, (select {fill}({c}) from ena_trusted_base)) as {c}")
        else:
            out.append(c)
    return "select " + ", ".join(out) + " from ena_trusted_base"


IMPUTE_MEDIAN_SQL = _filled("median", True, NUMERIC_COLUMNS)
IMPUTE_MEAN_SQL = _filled("avg", True, NUMERIC_COLUMNS)
IMPUTE_MODE_SQL = "select " + ", ".join(
    "coalesce(nom_ree, (select nom_ree from ena_trusted_base where nom_ree is not null group by nom_ree "
    "order by count(*) desc, nom_ree limit 1)) as nom_ree" if c == "nom_ree" else c
    for c in TRUSTED_COLUMNS
) + " from ena_trusted_base"

TRUSTED_DUPLICATE_KEYS_SQL = f"""
select cod_resplanejamento, ena_data, sum(n)::bigint as ocorrencias, count(*)::bigint as versoes
from (select {', '.join(TRUSTED_DATA_COLUMNS)}, count(*) as n from ena_trusted_base
      where cod_resplanejamento is not null and ena_data is not null
      group by all)
group by cod_resplanejamento, ena_data having sum(n) > 1
"""
