"""The Merkle tree against one built node by node."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from caudal.llm.manifest import build_manifest, fold, record_digest, siblings_digest

SCHEMA = "key long, part string, text string, path string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]])


def tree(nodes):
    """Top of a run of digests, and the siblings of each leaf from below."""
    siblings, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        pairs = [(nodes[i:i + 2], below[i:i + 2]) for i in range(0, len(nodes), 2)]
        for pair, leaves in pairs:
            for own, other in ((0, 1), (1, 0))[:2 if len(pair) == 2 else 0]:
                for leaf in leaves[own]:
                    siblings[leaf].append(pair[other])
        nodes, below = [digest(*pair) for pair, _ in pairs], [sum(leaves, []) for _, leaves in pairs]
    return nodes[0], siblings


def manifest(table):
    rows = table.withColumn("digest", record_digest([F.col(c) for c in ("key", "part", "text")])).drop("text")
    return build_manifest(rows, F.col("digest"), "part", "key")


def test_tree_of_parts_of_all_sizes(spark):
    sizes = {None: 1, "a": 2, "é": 3, "b": 600, "Z": 257}
    rows = [(key, part, f"Text {key}" if key % 5 else None, "extra") for part, n in sizes.items() for key in range(n)]
    found = {(r.part, r.key): r for r in manifest(spark.createDataFrame(rows, SCHEMA)).select(
        "record.*", "leaf", "subroot", "root", siblings_digest(F.col("path")).alias("proof"),
        fold(F.col("leaf"), F.col("path")).alias("folded")).collect()}
    parts = defaultdict(list)
    for row in rows:
        parts[row[1]].append(leaf_of(row))
    names = sorted(parts, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: tree(parts[name]) for name in names}
    root, above = tree([trees[name][0] for name in names])
    assert len(found) == len(rows)
    for name, rest in zip(names, above, strict=True):
        for key, siblings in enumerate(trees[name][1]):
            row = found[name, key]
            assert (row.leaf, row.subroot, row.root) == (parts[name][key], trees[name][0], root)
            assert row.proof == digest(*siblings, *rest) and row.folded == root


def test_changed_record_fails_and_repeated_rows_stay(spark):
    table = spark.createDataFrame([(1, "a", "x", ""), (1, "a", "x", ""), (2, "a", "long " * 50_000, ""), (None, None, None, "")], SCHEMA)
    rows = manifest(table).select("record.key", "leaf", "root", "path").withColumns({
        "same": fold(F.col("leaf"), F.col("path")) == F.col("root"),
        "changed": fold(F.sha2(F.lit("other"), 256), F.col("path")) == F.col("root")}).collect()
    assert len(rows) == 4 and all(row.same for row in rows) and not any(row.changed for row in rows)


def test_empty_table(spark):
    assert manifest(spark.createDataFrame([], SCHEMA)).count() == 0
