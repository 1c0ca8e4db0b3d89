"""Group documents whose SimHash fingerprints differ in a few bits.

Fingerprints are compared once each, however many documents share them.  An
index over all distinct ones in Gray order finds those that lie close together,
and only as many links as join its groups leave a part of the index.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.llm.components import connected_components
from caudal.llm.gray_index import near_links
from caudal.llm.texts import known_id, original_id, whole_text

# For every byte value, which of its bits are set, lowest first.
BYTE_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def fingerprint(text: str, shingle: int) -> int:
    """Majority of the bits of all shingles' hashes; 0 for a text without words."""
    words = text.encode().lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]).tolist()
    size = min(shingle, len(words))
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b - 1], 42) for a, b in zip(starts, ends[size - 1:], strict=False)], dtype="<u8")
    columns = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    votes = np.bincount(columns.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS
    return int.from_bytes(np.packbits(votes.ravel() * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(text: Column, shingle: int) -> Column:
    """Fingerprints of a text column as signed longs; null counts as empty."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(t.as_py(), shingle) for t in texts], dtype=np.uint64)
        return pa.array(found.view(np.int64))

    return simhash(F.coalesce(text, F.lit("")))


def rooted_codes(coded: DataFrame, name: Column, distance: int) -> DataFrame:
    """Each distinct ``code`` with ``first``, the smallest name of its rows, and the ``root`` that its group shares."""
    classes = coded.groupBy("code").agg(F.min(name).alias("first"))
    groups = connected_components(near_links(classes.select("code"), distance))
    return classes.join(groups, classes["code"] == groups["node"], "left").select(
        "code", "first", F.coalesce("root", "code").alias("root"))


def near_duplicate_groups(documents: DataFrame, shingle: int, distance: int) -> DataFrame:
    """``doc_id``, ``code`` and ``component_id`` of every document.

    ``component_id`` is the smallest id that links of at most ``distance`` bits
    reach.  Null and empty texts have the code 0.  Rows that repeat an id are
    grouped by their own texts.  A null id counts as the largest one.  A code
    that very many documents share is joined by adaptive skew handling, which
    splits its rows over tasks.
    """
    coded = documents.select(known_id().alias("doc_id"), fingerprints(F.col("text"), shingle).alias("code"))
    coded = coded.checkpoint()
    rooted = rooted_codes(coded, F.col("doc_id"), distance)
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select("code", "component_id")
    return coded.join(named, "code").select(
        original_id().alias("doc_id"), "code", original_id("component_id").alias("component_id"))


def one_of_each_group(documents: DataFrame, shingle: int, distance: int) -> DataFrame:
    """The documents without near duplicates: the smallest id of each group stays, in one row.

    Rows are told apart by id and text, so different texts that share an id, or
    have none, stand for themselves.  All columns are kept.
    """
    name = [known_id().alias("row_id"), F.xxhash64(whole_text()).alias("row_key")]
    coded = documents.select(*name, fingerprints(F.col("text"), shingle).alias("code")).checkpoint()
    rooted = rooted_codes(coded, F.struct("row_id", "row_key"), distance)
    kept = rooted.groupBy("root").agg(F.min("first").alias("first")).select("first.*")
    rows = documents.select(*name, F.struct("*").alias("row")).join(kept, ["row_id", "row_key"], "left_semi")
    return rows.groupBy("row_id", "row_key").agg(F.first("row").alias("row")).select("row.*")
