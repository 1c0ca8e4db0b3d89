"""Quality checks over the all-text raw layer.

The summary metrics are conditional counts computed in one aggregation, so a
whole-layer check is one scan with map-side partial aggregation, and the
per-ingest-day variant is the same aggregation grouped by ``dt``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.columns import CODE, GROSS, INGEST_DAY, MEASURES, OBS_DATE, RAW_COLUMNS
from caudal.functions.numbers import percent_half_up
from caudal.functions.parse import parse_date_strict, parse_integer

# A plain decimal number: optional '-', digits, optional ',' or '.' and digits.
PLAIN_NUMBER_PATTERN = r"^-?[0-9]+([,.][0-9]+)?\z"

CATEGORY_COLUMNS = ["tip_reservatorio", "nom_bacia", "nom_ree", "id_subsistema", "nom_subsistema"]


def _is_blank(c: str):
    return F.col(c).isNull() | (F.col(c) == "")


def summary_aggregates():
    """Aggregates of the raw quality summary (volume, reservoirs, gaps, dates, codes)."""
    rows = F.count("*")
    return [
        rows.cast("bigint").alias("total_registros"),
        F.count_distinct(CODE).cast("bigint").alias("reservatorios_unicos"),
        percent_half_up(F.count_if(_is_blank(GROSS)), rows).alias("pct_ena_bruta_ausente"),
        percent_half_up(F.count_if(parse_date_strict(OBS_DATE).isNotNull()), rows).alias("pct_datas_validas"),
        percent_half_up(F.count_if(parse_integer(CODE).isNull()), rows).alias("pct_codigos_invalidos"),
    ]


def quality_summary(raw: DataFrame) -> DataFrame:
    """One row over the whole raw layer."""
    return raw.agg(*summary_aggregates())


def quality_by_day(raw: DataFrame) -> DataFrame:
    """The quality summary per ingest day."""
    return raw.groupBy(F.col(INGEST_DAY).try_cast("date").alias("dt")).agg(*summary_aggregates())


def blank_percent(raw: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Percent of NULL or empty (untrimmed) values per column."""
    columns = list(columns)
    rows = F.count("*")
    wide = raw.agg(*[percent_half_up(F.count_if(_is_blank(c)), rows).alias(c) for c in columns])
    return wide.unpivot([], columns, "coluna", "pct_branco")


def numeric_format(raw: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Non-NULL values that do and do not look like plain decimal numbers."""
    columns = list(columns)
    aggs = []
    for c in columns:
        ok = F.col(c).rlike(PLAIN_NUMBER_PATTERN)
        aggs += [F.count_if(ok).alias(f"{c}__v"), F.count_if(F.col(c).isNotNull() & ~ok).alias(f"{c}__i")]
    wide = raw.agg(*aggs)
    return wide.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("coluna"), F.col(f"{c}__v").alias("validos"),
                               F.col(f"{c}__i").alias("invalidos")) for c in columns])
        ).alias("s")
    ).select("s.*")


def date_validity(raw: DataFrame) -> DataFrame:
    """Missing and unparseable observation dates, and the valid date range."""
    parsed = parse_date_strict(OBS_DATE)
    return raw.agg(
        F.count_if(F.col(OBS_DATE).isNull()).cast("bigint").alias("datas_nulas"),
        F.count_if(F.col(OBS_DATE).isNotNull() & parsed.isNull()).cast("bigint").alias("datas_invalidas"),
        F.min(parsed).alias("data_minima"),
        F.max(parsed).alias("data_maxima"),
    )


def category_profile(raw: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Value counts of several categorical columns stacked, NULL counted as a value."""
    columns = list(columns)
    return (
        raw.select(*[F.col(c).cast("string") for c in columns])
        .unpivot([], columns, "coluna", "valor")
        .groupBy("coluna", "valor")
        .agg(F.count("*").cast("bigint").alias("contagem"))
    )


def sample_rows(raw: DataFrame, fraction: float = 0.1, n: int = 50, seed: int = 0) -> DataFrame:
    """A Bernoulli sample at ``fraction``, keeping at most ``n`` rows.

    Each row's draw is a hash of the seed and its values, so the sample depends
    on nothing but the rows and the seed; identical rows share a draw.  The
    ``n`` smallest draws are kept, a per-task top-n that never gathers the
    whole sample.
    """
    if not 0 < fraction <= 1 or n < 0:
        raise ValueError("fraction must be in (0, 1] and n >= 0")
    cols = raw.columns
    # The marks keep a NULL apart from a value in the next column.
    values = [v for c in cols for v in (F.col(c).isNull(), F.col(c))]
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *values), 11) / float(1 << 53)
    drawn = raw.withColumn("_u", draw)
    return drawn.where(F.col("_u") < fraction).orderBy("_u", *cols).limit(n).select(*cols)
