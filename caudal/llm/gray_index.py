"""Search for codes within a few bits of each other, by an index over codes in Gray order.

Neighbours in Gray order differ in few bits, so groups of neighbours share most
of them.  Upper nodes hold those shared bits, and a search leaves out a whole
group once the differences added up on the way down pass the radius.  The lower
part of the index is spread over ranges of codes, one built by each task; its
top, one node for each range, tells which ranges a code has to visit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAN_OUT = 16
QUERY_BLOCK = 1024
CODES_PER_RANGE = 65_536


def gray_rank(code: Column) -> Column:
    """Place of each code in the reflected Gray sequence, where neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


class GrayIndex:
    """Leaves in Gray order under nodes that hold the bits shared by all codes below.

    A leaf is a group of codes, given by the bits set in every one and in some
    of them; for a single code both are the code.  A node keeps only the shared
    bits that its parent doesn't hold.
    """

    def __init__(self, every: np.ndarray, some: np.ndarray):
        levels = [(every, some)]
        while len(every) > FAN_OUT:
            cuts = np.arange(0, len(every), FAN_OUT)
            every, some = np.bitwise_and.reduceat(every, cuts), np.bitwise_or.reduceat(some, cuts)
            levels.append((every, some))
        self.nodes = []
        above = np.zeros(1, np.uint64)
        for every, some in reversed(levels):
            shared = ~(every ^ some)
            self.nodes.append((every, shared & ~above[np.arange(len(every)) // FAN_OUT]))
            above = shared

    def within(self, codes: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of codes and of leaves whose shared bits differ from them in at most ``radius``, in blocks."""
        top = len(self.nodes[0][0])
        for start in range(0, len(codes), QUERY_BLOCK):
            size = min(QUERY_BLOCK, len(codes) - start)
            query, node = np.repeat(np.arange(start, start + size), top), np.tile(np.arange(top), size)
            apart = np.zeros(len(query), np.uint8)
            for depth, (pattern, mask) in enumerate(self.nodes):
                if depth:
                    query, apart = np.repeat(query, FAN_OUT), np.repeat(apart, FAN_OUT)
                    node = (node[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                    real = node < len(pattern)
                    query, node, apart = query[real], node[real], apart[real]
                apart = apart + np.bitwise_count((codes[query] ^ pattern[node]) & mask[node])
                near = apart <= radius
                query, node, apart = query[near], node[near], apart[near]
            yield query, node


def joined(index: GrayIndex, codes: np.ndarray, radius: int) -> np.ndarray:
    """For each of the indexed codes, the place of the first one that links reach."""
    root = np.arange(len(codes))
    for a, b in index.within(codes, radius):
        while True:
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            apart = low != high
            if not apart.any():
                break
            np.minimum.at(root, high[apart], low[apart])
            while (root != root[root]).any():
                root = root[root]
    return root


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, np.ndarray]]:
    """Runs of rows with equal ``target`` and ``visits``, with their codes."""
    for batch in batches:
        target, visits, code = (batch.column(i).to_numpy() for i in range(3))
        edges = np.flatnonzero((np.diff(target) != 0) | (np.diff(visits) != 0)) + 1
        for start, stop in zip([0, *edges], [*edges, len(code)], strict=True):
            if stop > start:
                yield int(target[start]), int(visits[start]), code[start:stop].view(np.uint64)


def range_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links of each range: its own codes come first and are indexed, then visiting codes stream by.

    Each group of codes is linked through its first member only, so a dense
    group gives few links.
    """
    def links(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    for _, runs in groupby(pieces(batches), lambda piece: piece[0]):
        own, index = [], None
        for _, visits, codes in runs:
            if not visits:
                own.append(codes)
                continue
            if index is None:
                held = np.concatenate(own)
                index = GrayIndex(held, held)
                root = joined(index, held, radius)
                yield links(held, held[root])
            for query, leaf in index.within(codes, radius):
                met = np.unique(np.stack([query, root[leaf]]), axis=1)
                yield links(codes[met[0]], held[met[1]])
        if index is None:
            held = np.concatenate(own)
            yield links(held, held[joined(GrayIndex(held, held), held, radius)])


def near_links(codes: DataFrame, radius: int, codes_per_range: int = CODES_PER_RANGE) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct ``code`` values within ``radius`` bits, directly or by steps.

    Codes are sorted into ranges by Gray rank.  The driver holds the shared bits
    of each range, two numbers for up to ``codes_per_range`` codes.  Of two
    ranges that may hold near codes, one sends its codes to the other.
    """
    spark = codes.sparkSession
    ranges = max(spark.sparkContext.defaultParallelism, -(-codes.count() // codes_per_range))
    dealt = codes.repartitionByRange(ranges, gray_rank(F.col("code"))).select(
        "code", F.spark_partition_id().alias("own")).checkpoint()
    tops = dealt.groupBy("own").agg(F.bit_and("code").alias("every"), F.bit_or("code").alias("some")).orderBy("own").collect()
    every, some = (np.array([row[name] for row in tops], np.int64).view(np.uint64) for name in ("every", "some"))
    top = spark.sparkContext.broadcast((np.array([row["own"] for row in tops], np.int32), GrayIndex(every, some)))

    @F.arrow_udf("array<int>")
    def visited(batch: pa.Array) -> pa.Array:
        names, index = top.value
        found = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for query, leaf in index.within(batch.to_numpy(zero_copy_only=False).view(np.uint64), radius):
            order = np.argsort(query, kind="stable")
            found[0].append(query[order])
            found[1].append(leaf[order])
        query, leaf = (np.concatenate(part) for part in found)
        offsets = np.searchsorted(query, np.arange(len(batch) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(names[leaf]))

    target, own = F.col("target"), F.col("own")
    upwards = (own + target) % 2 == 0
    sent = dealt.select("code", "own", F.explode(visited("code")).alias("target")).where(
        (own == target) | F.when(upwards, target > own).otherwise(target < own))
    return (
        sent.select("target", (own != target).cast("int").alias("visits"), "code")
        .repartition(ranges, "target").sortWithinPartitions("target", "visits", gray_rank(F.col("code")))
        .mapInArrow(lambda batches: range_links(batches, radius), "a long, b long").where("a <> b"))
