"""Bucket keys that bring fingerprints within a few bits of each other together."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHARED_BLOCKS = 3


def block_keys(code: Column, distance: int) -> Column:
    """One key for each choice of three blocks of the code, the other bits cleared.

    Codes of 64 bits that differ in at most ``distance`` bits agree on at least
    three of ``distance + 3`` blocks, so they share a key.
    """
    blocks = distance + SHARED_BLOCKS
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
    keys = []
    for choice, chosen in enumerate(combinations(masks, SHARED_BLOCKS)):
        mask = sum(chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(choice).alias("choice"), code.bitwiseAND(F.lit(signed)).alias("bits")))
    return F.array(*keys)
