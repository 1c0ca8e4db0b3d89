"""Which columns determine which others, but for a few exceptions."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALLOWED = 0.01
SCHEMA = "dependente string, determinantes array<string>, excecoes long"


def column_dependencies(table: DataFrame, columns: Sequence[str], allowed: float = ALLOWED) -> DataFrame:
    """Smallest sets of columns that determine another one, with the rows that break the rule.

    Equal combinations of all columns are counted once, and everything after
    that reads their counts.  Sets are tried by size; one that holds a set found
    before isn't tried.  Null equals null.
    """
    spark = table.sparkSession
    combos = table.groupBy(*columns).agg(F.count("*").alias("n")).checkpoint()
    total = combos.agg(F.sum("n")).first()[0] or 0
    found: list[tuple[str, list[str], int]] = []
    for size in range(len(columns) if total else 0):
        tried = [
            (target, sorted(chosen)) for target in columns
            for chosen in combinations([c for c in columns if c != target], size)
            if not any(t == target and set(smaller) <= set(chosen) for t, smaller, _ in found)]
        if not tried:
            break
        cases = F.array(*[F.struct(
            F.lit(case).alias("caso"), F.array(*[F.col(c).cast("string") for c in chosen]).cast("array<string>").alias("grupo"),
            F.col(target).cast("string").alias("valor")) for case, (target, chosen) in enumerate(tried)])
        values = combos.select("n", F.explode(cases).alias("c")).groupBy("c.caso", "c.grupo", "c.valor").agg(F.sum("n").alias("n"))
        broken = values.groupBy("caso", "grupo").agg((F.sum("n") - F.max("n")).alias("n")).groupBy("caso").agg(F.sum("n").alias("n"))
        # One number for each case: bounded by the number of column sets.
        found += [(*tried[row["caso"]], row["n"]) for row in broken.where(F.col("n") <= allowed * total).collect()]
    return spark.createDataFrame(found, SCHEMA)
