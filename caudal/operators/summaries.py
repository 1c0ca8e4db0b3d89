"""Monthly summaries of limited size that answer questions about any range of months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.columns import GROSS, OBS_DATE

# Size of a summary; its ranks are off by about 0.3 % of the values at most.
SKETCH_SIZE = 1000
QUARTILES = {"q1": 0.25, "mediana": 0.5, "q3": 0.75}


def monthly_summaries(table: DataFrame) -> DataFrame:
    """One summary of the gross inflow of each basin and month."""
    present = table.where(
        F.col("nom_bacia").isNotNull() & F.col(OBS_DATE).isNotNull() & F.col(GROSS).isNotNull()).where(~F.isnan(GROSS))
    return present.groupBy("nom_bacia", F.trunc(OBS_DATE, "month").alias("mes")).agg(
        F.kll_sketch_agg_double(GROSS, F.lit(SKETCH_SIZE)).alias("resumo"), F.count("*").alias("n"))


def rolling_quartiles(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Quartiles of the ``months`` months up to each month, from the summaries alone.

    Rows run from a basin's first month with values to its last, without months
    whose whole range has none.
    """
    last = summaries.groupBy("nom_bacia").agg(F.max("mes").alias("ultimo"))
    # A month's summary takes part in this month and the ones after it.
    until = F.least(F.col("ultimo"), F.add_months("mes", months - 1))
    spread = summaries.join(last, "nom_bacia").select(
        "nom_bacia", F.explode(F.sequence("mes", until, F.expr("interval 1 month"))).alias("mes"), "resumo", "n")
    merged = spread.groupBy("nom_bacia", "mes").agg(
        F.kll_merge_agg_double("resumo", F.lit(SKETCH_SIZE)).alias("resumo"), F.sum("n").alias("n"))
    return merged.select("nom_bacia", "mes", "n", *[
        F.kll_sketch_get_quantile_double("resumo", F.lit(p)).alias(name) for name, p in QUARTILES.items()])
