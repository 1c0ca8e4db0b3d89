"""Labelled documents for fitting classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(folds: int, fold: int, column: str = "doc_id") -> Column:
    """Whether a document belongs to the fold that no classifier learns from."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, usable: Column, rows_per_class: int
) -> tuple[DataFrame, dict[int, int]]:
    """Texts of at most ``rows_per_class`` documents of each class, and the size of each class.

    Rows are drawn in the order of a hash of their id, so the same tables give
    the same sample on any cluster.  An id with conflicting labels counts with
    the smaller one; null ids and labels are left out.  Of near copies only one
    stays, or the words of a copied text would seem to mark its class.
    """
    classes = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & usable)
        .groupBy("doc_id").agg(F.min(label).cast("int").alias("label")))
    sizes = {row["label"]: row["count"] for row in classes.groupBy("label").count().collect()}
    drawn = None
    for value in (0, 1):
        part = classes.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class)
        drawn = part if drawn is None else drawn.unionByName(part)
    texts = documents.select("doc_id", "text").where(F.col("text").isNotNull())
    family = F.arrow_udf(families, "struct<one:long,two:long>")("text")
    rows = texts.join(F.broadcast(drawn), "doc_id").select("text", "label", family.alias("family"))
    for part in ("one", "two"):
        rows = rows.groupBy("label", f"family.{part}").agg(F.min(F.struct("text", "family")).alias("row")).select(
            "row.text", "label", "row.family")
    return rows.select("text", "label"), sizes


def families(texts: pa.Array) -> pa.Array:
    """Two smallest hashes of the five-word shingles of each text; copies with small edits mostly share one."""
    out = []
    for text in texts:
        words = text.as_py().split()
        shingles = [" ".join(words[i:i + 5]) for i in range(max(1, len(words) - 4))]
        out.append({"one": min(xxhash.xxh64_intdigest(s, 1) for s in shingles) >> 1,
                    "two": min(xxhash.xxh64_intdigest(s, 2) for s in shingles) >> 1})
    return pa.array(out, pa.struct([("one", pa.int64()), ("two", pa.int64())]))


class Calibration:
    """Logistic map from raw measures to a probability."""

    def __init__(self, slopes: list[float], offset: float):
        self.slopes, self.offset = slopes, offset

    def __call__(self, raw: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(raw @ np.array(self.slopes) + self.offset, -30, 30)))


def calibrate(raw: np.ndarray, label: np.ndarray, sizes: dict[int, int], steps: int = 60) -> Calibration:
    """Fit the map on rows of raw measures.

    Classes count by their true sizes, not by those of the sample.  With one
    class only, every text gets the share of label 1, moved slightly inwards.
    """
    label = label.astype(float)
    if not len(raw) or label.min() == label.max():
        share = float(label.mean()) if len(raw) else 0.5
        return Calibration([0.0] * raw.shape[1], float(np.log((share + 0.01) / (1.01 - share))))
    weight = np.where(label == 1, sizes[1] / label.sum(), sizes[0] / (1 - label).sum())
    weight *= len(raw) / weight.sum()
    centre, scale = raw.mean(axis=0), raw.std(axis=0)
    scale[scale == 0] = 1
    design = np.column_stack([(raw - centre) / scale, np.ones(len(raw))])

    def loss(w: np.ndarray) -> float:
        z = design @ w
        return float((weight * (np.logaddexp(0, z) - label * z)).sum() + 0.005 * w @ w)

    at = np.zeros(design.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ at, -30, 30)))
        gradient = design.T @ (weight * (p - label)) + 0.01 * at
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(len(at))
        step, size, now = np.linalg.solve(curve, gradient), 1.0, loss(at)
        while size > 1e-4 and loss(at - size * step) > now:
            size /= 2
        at = at - size * step
        if np.abs(size * step).max() < 1e-6:
            break
    slopes = at[:-1] / scale
    return Calibration(slopes.tolist(), float(at[-1] - slopes @ centre))
