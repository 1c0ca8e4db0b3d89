"""Reservoir codes recovered from badly written codes and from names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.columns import CODE, INGEST_DAY, OBS_DATE, SOURCE_FILE
from caudal.operators.landed import typed_column
from caudal.operators.spells import composed_upper
from caudal.tables import broadcast_if_small

NAMES = ["nom_reservatorio", "nom_bacia"]
REMARK = " - OBS:"
FLOAT_CODE = r"^[0-9]+\.0\z"


def plain_names(rows: DataFrame) -> DataFrame:
    """The form in which names compare, for each distinct pair of reservoir and basin name in ``rows``."""
    normal = F.arrow_udf(composed_upper, "string")
    pairs = rows.select(*NAMES).distinct()
    return pairs.select(*NAMES, *[
        F.btrim(F.substring_index(normal(name), REMARK, 1)).alias(f"{name}_simples") for name in NAMES])


def recover_codes(landed: DataFrame, trusted: DataFrame) -> DataFrame:
    """Landed rows without a usable reservoir code, with the code that their text or their names give.

    A code written as ``1002.0`` is read as a number.  Otherwise names decide
    if all known rows with the same reservoir and basin have one code; with
    several or none the code stays null, so it is never guessed.
    """
    typed = landed.withColumn("codigo", typed_column(CODE))
    simple = [f"{name}_simples" for name in NAMES]
    known = typed.select(F.col("codigo"), *NAMES).unionByName(trusted.select(F.col(CODE).alias("codigo"), *NAMES)).where(
        "codigo is not null and nom_reservatorio is not null and nom_bacia is not null").distinct().checkpoint()
    codes = known.join(broadcast_if_small(plain_names(known)), NAMES).groupBy(*simple).agg(
        F.min("codigo").alias("menor"), F.max("codigo").alias("maior")).where("menor = maior")
    lost = typed.where("codigo is null")
    # Few distinct names: each lost row looks its pair up, the codes are found once per pair.
    pairs = plain_names(lost).join(codes, simple).select(*[F.col(n).alias(f"{n}_escrito") for n in NAMES], F.col("menor").alias("por_nome"))
    same = [lost[n] == pairs[f"{n}_escrito"] for n in NAMES]
    by_text = F.when(F.col(CODE).rlike(FLOAT_CODE), F.expr(f"try_cast(substring_index({CODE}, '.', 1) as bigint)"))
    return lost.join(broadcast_if_small(pairs), same, "left").withColumn("por_texto", by_text).select(
        typed_column(INGEST_DAY), SOURCE_FILE, *NAMES, typed_column(OBS_DATE), F.col(CODE).alias("cod_texto"),
        F.coalesce("por_texto", "por_nome").alias("cod_recuperado"),
        F.when(F.col("por_texto").isNotNull(), "codigo").when(F.col("por_nome").isNotNull(), "nome").alias("via"))
