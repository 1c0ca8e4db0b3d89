"""A Merkle tree over the records of a dataset, with a proof for each of them.

Records are leaves; the leaves of each part of the dataset form a tree of their
own, and the roots of the parts form the tree of the dataset.  Whoever keeps
the root can later check any single record with the siblings on its way up.

A level is built by spreading the children of each parent over slot columns.
Concatenating all slots and hashing them gives the parent; leaving out a child's
own slot gives its siblings.  Blocks of consecutive nodes go through several
levels in one task, so a shuffle serves all of these levels.  Everything is an
expression, without Python in the tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.operators.ordering import with_position
from caudal.tables import broadcast_if_small

FANOUT = 2
# Levels built in one task; a block then has FANOUT ** LEVELS nodes at most.
LEVELS = 8
STEP = "struct<before:string,after:string>"


def record_digest(values: Sequence[Column]) -> Column:
    """Digest of a record: each value with its length in UTF-8 bytes, a dash for a null."""
    written = [F.concat(F.octet_length(v.cast("string")), F.lit(":"), v.cast("string")) for v in values]
    return F.sha2(F.concat(*[F.coalesce(text, F.lit("-")) for text in written]), 256)


def no_steps() -> Column:
    """A path that has not left its leaf."""
    return F.array().cast(f"array<{STEP}>")


def climb(members: Column, steps: Column) -> Column:
    """Leaves below a slot with longer paths; none for an empty slot."""
    longer = F.transform(members, lambda m: F.struct(m["item"].alias("item"), F.concat(m["path"], steps).alias("path")))
    return F.coalesce(longer, F.array())


def next_level(nodes: DataFrame) -> DataFrame:
    """Parents of ``nodes``, which have ``run``, ``block``, ``place``, ``left``, ``digest`` and ``members``.

    ``left`` is the number of nodes in the run; a run with one node is done and
    stays as it is.  ``members`` are the leaves below a node, with their siblings.
    """
    slots = [f"slot_{j}" for j in range(FANOUT)]
    slot = F.col("place") % FANOUT
    parents = nodes.groupBy("run", "block", "left", F.floor(F.col("place") / FANOUT).alias("place")).agg(*[
        F.first(F.when(slot == j, F.struct("digest", "members")), ignorenulls=True).alias(name)
        for j, name in enumerate(slots)])
    merged = F.col("left") > 1
    digests = [F.coalesce(f"{name}.digest", F.lit("")) for name in slots]
    members = []
    for j, name in enumerate(slots):
        siblings = F.struct(F.concat(F.lit(""), *digests[:j]).alias("before"), F.concat(F.lit(""), *digests[j + 1:]).alias("after"))
        members.append(climb(F.col(f"{name}.members"), F.when(merged, F.array(siblings)).otherwise(no_steps())))
    built = parents.select(
        "run", "block", "place", "left",
        F.when(merged, F.sha2(F.concat(*digests), 256)).otherwise(digests[0]).alias("digest"),
        F.concat(*members).alias("members"))
    # In a step of its own: beside them, the expressions above would take the new value for the old.
    return built.withColumn("left", F.ceil(F.col("left") / FANOUT))


def grow(leaves: DataFrame) -> DataFrame:
    """``item``, ``top`` and ``path`` of each leaf, from ``run``, ``place``, ``left``, ``digest`` and ``item``.

    ``place`` counts from 0 within the run and ``left`` is the run's size.
    ``top`` is the digest that remains of the run; ``path`` lists the siblings of
    each level, those before and those after the node, from the leaf upwards.
    """
    members = F.array(F.struct("item", no_steps().alias("path")))
    block = F.floor(F.col("place") / FANOUT ** LEVELS).alias("block")
    nodes = leaves.select("run", block, "place", "left", "digest", members.alias("members")).repartition("run", "block")
    for _ in range(LEVELS):
        nodes = next_level(nodes)
    nodes = nodes.checkpoint()
    below = nodes.select("run", "place", "digest", F.explode("members").alias("member")).select(
        "run", "place", "digest", "member.*")
    if nodes.where("left > 1").isEmpty():
        return below.select("item", F.col("digest").alias("top"), "path")
    above = grow(nodes.select("run", "place", "left", "digest", F.struct("run", "place").alias("item")))
    above = above.select("item.*", "top", F.col("path").alias("rest"))
    return below.join(above, ["run", "place"]).select("item", "top", F.concat("path", "rest").alias("path"))


def build_manifest(records: DataFrame, digest: Column, part: str, key: str) -> DataFrame:
    """``record``, its ``leaf``, the ``subroot`` of its part, the ``root`` and the ``path`` to it.

    ``record`` holds the row's columns, so keep texts out of ``records`` by
    making ``digest`` and what else is needed first.  Records are ordered by
    ``key`` within their part and parts by name, nulls first; repeated keys by
    their digest.  An empty table has no rows and no root.
    """
    leaves = with_position(
        records.select(F.struct("*").alias("record"), digest.alias("digest")),
        [F.col(f"record.{part}").asc_nulls_first(), F.col(f"record.{key}").asc_nulls_first(), F.col("digest").asc()])
    runs = leaves.groupBy(F.col(f"record.{part}").alias("part")).agg(
        F.min("posicao").alias("run"), F.count("*").alias("left"))
    placed = leaves.join(broadcast_if_small(runs), F.col(f"record.{part}").eqNullSafe(F.col("part"))).select(
        "run", (F.col("posicao") - F.col("run")).alias("place"), "left", "digest",
        F.struct("record", "run", F.col("digest").alias("leaf")).alias("item"))
    below = grow(placed).select("item.*", F.col("top").alias("subroot"), "path")
    subroots = below.groupBy("run").agg(F.first("subroot").alias("digest")).checkpoint()
    parts = with_position(subroots, [F.col("run").asc()])
    above = grow(parts.select(
        F.lit(0).cast("long").alias("run"), (F.col("posicao") - 1).alias("place"), F.lit(parts.count()).alias("left"),
        "digest", F.struct("run").alias("item")))
    above = above.select("item.run", F.col("top").alias("root"), F.col("path").alias("rest"))
    return below.join(broadcast_if_small(above), "run").select(
        "record", "leaf", "subroot", "root", F.concat("path", "rest").alias("path"))


def siblings_digest(path: Column) -> Column:
    """Digest of all siblings on the way to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))
