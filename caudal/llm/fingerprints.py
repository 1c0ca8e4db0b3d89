"""SimHash fingerprints of texts, and a search for those within a Hamming radius.

Everything is an expression or a join, without Python in the tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.llm.blocks import block_keys

BLANKS = r"[\x20\x09-\x0D]+"
LONGEST_WEIGHT = 32
RADIUS = 3
# Two counters of 32 bits share a long: bits j and j + 32 of a hash.
PAIR = (1 << 32) | 1


def simhash(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and the ``fingerprint`` (a long) of each text.

    Terms are pairs of neighbouring words, weighted by their length, as long
    words say more about a text.  Each term's hash votes with its weight for
    its set bits and against the others; a bit of the fingerprint is set where
    the votes for it win.  Null texts and texts without words have fingerprint
    0.  Rows with equal keys count as one text, so repeated rows give one result.
    """
    words = F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r")), BLANKS)
    pairs = (
        texts.select(*keys, words.alias("words"))
        .select(*keys, F.inline(F.arrays_zip(
            F.col("words").alias("word"), F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(1))).alias("after")))))
    weight = F.least(F.length("word") + F.coalesce(F.length("after"), F.lit(0)), F.lit(LONGEST_WEIGHT)).cast("long")
    votes = pairs.select(*keys, weight.alias("weight"), F.xxhash64("word", "after").alias("hash"))
    counts = votes.groupBy(*keys).agg(F.sum("weight").alias("all"), *[
        F.sum(F.shiftrightunsigned("hash", j).bitwiseAND(F.lit(PAIR)) * F.col("weight")).alias(f"votes_{j}")
        for j in range(32)])

    def bit(j: int) -> Column:
        lane = F.col(f"votes_{j % 32}")
        won = F.shiftrightunsigned(lane, 32) if j >= 32 else lane.bitwiseAND(F.lit((1 << 32) - 1))
        return F.when(won * 2 > F.col("all"), F.lit(1 << j if j < 63 else -(1 << 63))).otherwise(F.lit(0))

    return counts.select(*keys, reduce(Column.bitwiseOR, map(bit, range(64))).alias("fingerprint"))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal bits, 0 to 1."""
    return 1 - F.bit_count(one.bitwiseXOR(other)) / 64


def near_counts(queries: DataFrame, fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``fingerprint`` of each query and ``n_near``, the rows of ``fingerprints`` within ``radius`` bits of it.

    The fingerprints are stored in tables that put different blocks of their
    bits in front; two of them within the radius share the front of at least
    one table.  Equal fingerprints are counted first and compared once.
    """
    stored = fingerprints.groupBy("fingerprint").agg(F.count("*").alias("rows")).select(
        F.col("fingerprint").alias("other"), "rows", F.explode(block_keys(F.col("fingerprint"), radius)).alias("key"))
    asked = queries.select("fingerprint").distinct().select(
        "fingerprint", F.explode(block_keys(F.col("fingerprint"), radius)).alias("key"))
    near = asked.join(stored, "key").where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= radius)
    return near.select("fingerprint", "other", "rows").distinct().groupBy("fingerprint").agg(
        F.sum("rows").alias("n_near"))
