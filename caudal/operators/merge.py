"""Upserting landed days into the trusted inflow table.

The trusted table is keyed by reservoir code and observation day
(``cod_resplanejamento``, ``ena_data``), a key that is used for matching but
never enforced.  A merge overwrites the attributes of every matching target
row (NULLs included) and its load time, keeps its first processing date,
inserts unmatched source rows and never deletes.

``prepare_days`` applies the refresh's admission rules per ingest day: rows
with a NULL key are rejected, exact repeats count once, and a key that still
has two different rows on one day is rejected entirely.  ``merge_rows`` is the
set-based upsert itself, and ``replay_days`` computes in one pass the table
that applying many days in ascending order produces: the latest accepted day
wins a key, a key absent from the base is inserted on its first accepted day.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.columns import (
    INGEST_DAY, KEY, LOAD_TIME, MERGE_ATTRIBUTES, PROCESSING_DATE, TRUSTED_COLUMNS,
    TRUSTED_DATA_COLUMNS,
)

NULL_KEY = "chave_nula"
CONFLICTING_KEY = "chave_conflitante"


def load_time_of_day(day: Column, hour: int = 9) -> Column:
    """UTC instant at ``hour`` o'clock of a date column (the replay's load time)."""
    return F.make_timestamp(F.year(day), F.month(day), F.dayofmonth(day), F.lit(hour), F.lit(0),
                            F.lit(0).cast("decimal(8,6)"), F.lit("UTC"))


def utc_instant(day: _dt.date, hour: int = 9) -> _dt.datetime:
    return _dt.datetime(day.year, day.month, day.day, hour, tzinfo=_dt.timezone.utc)


def _key_present() -> Column:
    return F.col(KEY[0]).isNotNull() & F.col(KEY[1]).isNotNull()


def prepare_days(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split typed landed rows into accepted rows and rejected rows, per ingest day.

    Returns ``(accepted, rejected)``.  ``accepted`` has ``dt`` and the 14 trusted
    data columns, at most one row per (dt, key).  ``rejected`` keeps every
    rejected landed row (repeats included) with its ``motivo``.
    """
    cols = [INGEST_DAY, *TRUSTED_DATA_COLUMNS]
    # One shuffle by key serves the de-duplication, the per-day window, the
    # per-key replay and the join with the target: hash partitioning on the
    # key satisfies every clustering that includes it.  The key holds the
    # observation day, so even the busiest reservoir spreads over all tasks.
    keyed = typed.where(_key_present()).repartition(*KEY)
    distinct = keyed.select(*cols).distinct()
    per_key = Window.partitionBy(INGEST_DAY, *KEY)
    counted = distinct.withColumn("_versions", F.count("*").over(per_key))
    accepted = counted.where(F.col("_versions") == 1).drop("_versions")
    conflicting = counted.where(F.col("_versions") > 1).select(INGEST_DAY, *KEY).distinct()
    rejected_null = typed.where(~_key_present()).withColumn("motivo", F.lit(NULL_KEY))
    rejected_conflict = keyed.join(conflicting, [INGEST_DAY, *KEY], "left_semi").withColumn(
        "motivo", F.lit(CONFLICTING_KEY)
    )
    return accepted, rejected_null.unionByName(rejected_conflict)


def rejects_by_day(rejected: DataFrame) -> DataFrame:
    """Rejected rows and distinct keys per ingest day and reason (0 keys for NULL keys)."""
    return rejected.groupBy(INGEST_DAY, "motivo").agg(
        F.count("*").cast("bigint").alias("linhas"),
        F.when(
            F.col("motivo") == NULL_KEY, F.lit(0)
        ).otherwise(F.count_distinct(F.struct(*KEY))).cast("bigint").alias("chaves"),
    )


def merge_rows(target: DataFrame, source: DataFrame, day, load_time) -> DataFrame:
    """Upsert ``source`` (14 data columns, unique non-NULL keys) into ``target``.

    Matched target rows take the source attributes and ``load_time``; unmatched
    source rows are inserted with ``dt_processamento = day``.  Target rows with
    a NULL key never match.
    """
    t = target.select(*TRUSTED_COLUMNS, F.lit(True).alias("_t"))
    s = source.select(
        *[F.col(c).alias(f"_s_{c}") for c in TRUSTED_DATA_COLUMNS], F.lit(True).alias("_s")
    )
    cond = (F.col(KEY[0]) == F.col(f"_s_{KEY[0]}")) & (F.col(KEY[1]) == F.col(f"_s_{KEY[1]}"))
    joined = t.join(s, cond, "full_outer")
    matched = F.col("_s").isNotNull()
    in_target = F.col("_t").isNotNull()
    out = []
    for c in TRUSTED_DATA_COLUMNS:
        if c in KEY:
            out.append(F.when(in_target, F.col(c)).otherwise(F.col(f"_s_{c}")).alias(c))
        else:
            out.append(F.when(matched, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c))
    out.append(F.when(in_target, F.col(PROCESSING_DATE)).otherwise(F.lit(day).cast("date")).alias(PROCESSING_DATE))
    out.append(F.when(matched, F.lit(load_time).cast("timestamp")).otherwise(F.col(LOAD_TIME)).alias(LOAD_TIME))
    return joined.select(*out)


def plain_merge_rows(target: DataFrame, typed_day: DataFrame, day, load_time) -> DataFrame:
    """The original statement's upsert: no rejects and no de-duplication.

    Raises ``ValueError`` when a target row matches two or more source rows;
    NULL-key source rows never match and are inserted every time.
    """
    src = typed_day.select(*TRUSTED_DATA_COLUMNS)
    keyed = src.where(_key_present())
    multi = keyed.groupBy(*KEY).count().where(F.col("count") > 1)
    clash = target.select(*KEY).join(multi.select(*KEY), KEY, "left_semi").limit(1).count()
    if clash:
        raise ValueError("a target row matches two or more source rows; the table is unchanged")
    merged = merge_rows(target, keyed, day, load_time)
    loose = src.where(~_key_present()).select(
        *TRUSTED_DATA_COLUMNS,
        F.lit(day).cast("date").alias(PROCESSING_DATE),
        F.lit(load_time).cast("timestamp").alias(LOAD_TIME),
    )
    return merged.unionByName(loose)


def replay_days(base: DataFrame, accepted: DataFrame, hour: int = 9,
                attributes: Sequence[str] = MERGE_ATTRIBUTES) -> DataFrame:
    """The table after applying every accepted day in ascending order to ``base``.

    Per key, the accepted row of the latest day supplies the attributes and
    the load time (that day at ``hour`` UTC); a key absent from ``base`` is
    inserted with its first accepted day as processing date.  Base rows whose
    key never arrives keep every value.  A reader that needs few ``attributes``
    names them, so that the others stay out of the shuffle and the join.
    """
    data = [c for c in TRUSTED_DATA_COLUMNS if c in KEY or c in attributes]
    latest = accepted.groupBy(*KEY).agg(
        F.max_by(F.struct(F.lit(True).alias("_any"), *attributes), F.col(INGEST_DAY)).alias("_row"),
        F.max(INGEST_DAY).alias("_last"),
        F.min(INGEST_DAY).alias("_first"),
    )
    t = base.select(*data, PROCESSING_DATE, LOAD_TIME, F.lit(True).alias("_t"))
    s = latest.select(
        F.col(KEY[0]).alias("_s_k0"), F.col(KEY[1]).alias("_s_k1"), "_row", "_last", "_first",
        F.lit(True).alias("_s"),
    )
    cond = (F.col(KEY[0]) == F.col("_s_k0")) & (F.col(KEY[1]) == F.col("_s_k1"))
    joined = t.join(s, cond, "full_outer")
    matched = F.col("_s").isNotNull()
    in_target = F.col("_t").isNotNull()
    out = []
    for c in data:
        if c == KEY[0]:
            out.append(F.when(in_target, F.col(c)).otherwise(F.col("_s_k0")).alias(c))
        elif c == KEY[1]:
            out.append(F.when(in_target, F.col(c)).otherwise(F.col("_s_k1")).alias(c))
        else:
            out.append(F.when(matched, F.col(f"_row.{c}")).otherwise(F.col(c)).alias(c))
    out.append(F.when(in_target, F.col(PROCESSING_DATE)).otherwise(F.col("_first")).alias(PROCESSING_DATE))
    out.append(F.when(matched, load_time_of_day(F.col("_last"), hour)).otherwise(F.col(LOAD_TIME)).alias(LOAD_TIME))
    return joined.select(*out)


def complete_rows(table: DataFrame, source: DataFrame, day, load_time) -> DataFrame:
    """Fill what ``table`` lacks from ``source`` (unique non-NULL keys), overwriting nothing.

    Missing attributes, NULL or NaN, take the source's values; rows that gain
    one get ``load_time``.  Keys that the table doesn't have are inserted.
    """
    held = table.select(*TRUSTED_COLUMNS, F.lit(True).alias("_t"))
    other = source.select(*[F.col(c).alias(f"_s_{c}") for c in TRUSTED_DATA_COLUMNS])
    joined = held.join(other, [F.col(k) == F.col(f"_s_{k}") for k in KEY], "full")
    doubles = {name for name, kind in table.dtypes if kind == "double"}

    def present(name: str) -> Column:
        return F.nanvl(name, F.lit(None).cast("double")) if name in doubles else F.col(name)

    gains = F.lit(False)
    for name in MERGE_ATTRIBUTES:
        gains = gains | (present(name).isNull() & F.col(f"_s_{name}").isNotNull())
    new = F.col("_t").isNull()
    return joined.select(
        *[F.coalesce(present(c), f"_s_{c}", c).alias(c) for c in TRUSTED_DATA_COLUMNS],
        F.when(new, F.lit(day)).otherwise(F.col(PROCESSING_DATE)).alias(PROCESSING_DATE),
        F.when(new | gains, F.lit(load_time)).otherwise(F.col(LOAD_TIME)).alias(LOAD_TIME))
