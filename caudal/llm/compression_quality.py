"""Score text quality by how well good and bad examples help to compress it.

Two zstandard dictionaries are built from labelled good and bad texts.  A text
that resembles the good ones becomes smaller with their dictionary; the
difference of the two compressed sizes for each byte of text, calibrated to a
probability, is its score.  The calibration also takes the size itself into
account, since a text that repeats a few words becomes tiny with either.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.llm.labelled import Calibration, calibrate, labelled_sample

# Labelled documents of each class that a fit reads at most.
ROWS_PER_CLASS = 4_000
DICTIONARY_BYTES = 112 * 1024
LEVEL = 3
# Added to every length, so that the few bytes around compressed data don't decide on short texts.
FRAME_BYTES = 50


def build_dictionary(texts: list[bytes]) -> bytes:
    """A dictionary of what the texts share; empty where there is too little to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


@lru_cache(maxsize=4)
def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """A compressor that starts from a dictionary."""
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    if shared:
        shared.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=shared, write_content_size=False, write_dict_id=False)


def measure(text: bytes, good: bytes, bad: bytes) -> tuple[float, float]:
    """Bytes that the good dictionary saves over the bad one, for each byte of text, and the log of the rest."""
    size, other = len(compressor(good).compress(text)), len(compressor(bad).compress(text))
    length = len(text) + FRAME_BYTES
    return (other - size) / length, math.log(min(1.0, (size + FRAME_BYTES) / length))


class QualityModel:
    """Two dictionaries and the calibration of their difference."""

    def __init__(self, good: bytes, bad: bytes, calibration: Calibration):
        self.good, self.bad, self.calibration = good, bad, calibration

    def score(self, texts: list[str]) -> np.ndarray:
        return self.calibration(np.array([measure(t.encode(), self.good, self.bad) for t in texts]).reshape(-1, 2))


def fit(documents: DataFrame, labels: DataFrame, usable: Column, rows_per_class: int = ROWS_PER_CLASS) -> QualityModel:
    """Learn from labelled documents where ``usable`` holds (1 good, 0 bad).

    Half of the sample builds the dictionaries and the other half, unseen by
    them, calibrates the score.  Without labels of both classes every text gets
    the share of good ones (one half without any).
    """
    sample, sizes = labelled_sample(documents, labels, "quality", usable, rows_per_class)
    sample = sample.checkpoint()
    part = F.pmod(F.xxhash64("text"), F.lit(2)) == 0

    def half(rows: DataFrame, value: int) -> list[bytes]:
        return [row["text"].encode() for row in rows.where(F.col("label") == value).toLocalIterator()]

    good, bad = (build_dictionary(half(sample.where(part), value)) for value in (1, 0))

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([measure(t.as_py().encode(), good, bad) for t in texts], pa.list_(pa.float64()))

    seen = sample.where(~part).select(measured("text").alias("raw"), "label").collect()
    raw = np.array([row["raw"] for row in seen], float).reshape(-1, 2)
    return QualityModel(good, bad, calibrate(raw, np.array([row["label"] for row in seen]), sizes))


def quality_score(spark: SparkSession, text: Column, model: QualityModel) -> Column:
    """0 to 1 for each text, higher for good ones; null and empty texts get the score of an empty text."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts.to_pylist()), pa.float64())

    return score(F.coalesce(text, F.lit("")))
