"""Remove byte strings that occur more than once in a corpus.

A byte goes when a string of ``length`` bytes that covers it starts anywhere
else too.  As in prefix doubling, Spark sorts positions by the rank of a short
string first, drops those that are unique, and ranks the rest by longer strings
until they are unique or have reached the threshold.  Ranks are hashes.

Not every byte takes part in the first round.  Every string of ``length`` bytes
has an anchor, its ``GRAM`` bytes with the smallest hash, which depend on
nothing but the string, so that equal strings have equal anchors.  Neighbouring
strings mostly share one.  A stretch of them whose anchor is unique cannot
repeat; one whose whole context repeats is repeated as a whole; only at the
edges of repeats are single strings compared, among those with equal anchors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.llm.texts import original_id, text_rows

LENGTH = 200
GRAM = 48
CHUNK_BYTES = 1 << 20
PLACE_BITS = 24
# Contexts with one anchor that are compared in one group; more are dealt over several by their strings' hashes.
GROUP_CONTEXTS = 1_000
SPREAD = 0x9E3779B97F4A7C15  # odd, near 2**64 / golden ratio: spreads consecutive ids over all partitions
# Stands for the share of strings that need no comparing.
SETTLED = -1
CANDIDATES = (
    "anchor long, context long, context_more long, copies int, doc_id long, text_key long, first int, width short")
SINGLES = "anchor long, share int, doc_id long, text_key long, first int, offsets binary, hashes binary"


@lru_cache(maxsize=1)
def byte_values() -> np.ndarray:
    """A fixed random number for each byte value."""
    return np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)


@lru_cache(maxsize=2)
def powers(base: int, count: int) -> np.ndarray:
    """The first powers of an odd base modulo 2**64."""
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
MIX = np.uint64(0xD6E8FEB86659FD93)


class Stretches(NamedTuple):
    """Neighbouring string starts ``first..last`` with one anchor, in bytes of a chunk."""

    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray


def stretches(data: np.ndarray, ends: np.ndarray, length: int, gram: int) -> Stretches:
    """Stretches of all strings of ``length`` bytes that lie inside one text of a chunk; texts stop at ``ends``."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return Stretches(none, none, none)
    size = 1 << max(20, int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte_values()[data] * powers(BASE, size)[:len(data)], out=sums[1:])
    hashes = (sums[gram:] - sums[:-gram]) * powers(INVERSE, size)[:len(data) - gram + 1]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * MIX
    keys = (hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | np.arange(len(hashes), dtype=np.uint64)
    wide = length - gram + 1
    padded = np.full(-(-len(keys) // wide) * wide, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(keys)] = keys
    rows = padded.reshape(-1, wide)
    before = np.minimum.accumulate(rows, axis=1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = len(data) - length + 1
    anchors = (np.minimum(after[:starts], before[wide - 1:wide - 1 + starts]) & np.uint64((1 << PLACE_BITS) - 1))
    begins = np.concatenate([[0], ends[:-1]])
    whole = np.zeros(len(data) + 1, np.int64)
    fits = ends - begins >= length
    np.add.at(whole, begins[fits], 1)
    np.add.at(whole, ends[fits] - length + 1, -1)
    inside = np.cumsum(whole)[:starts] > 0
    marks = np.where(inside, anchors.astype(np.int64), -1)
    cuts = np.flatnonzero(np.concatenate([[True], marks[1:] != marks[:-1]]))
    lasts = np.concatenate([cuts[1:], [starts]]) - 1
    real = marks[cuts] >= 0
    return Stretches(cuts[real], lasts[real], marks[cuts[real]])


def chunks(keys: list, texts: pa.Array, length: int) -> Iterator[tuple[list, bytes, np.ndarray]]:
    """Texts in UTF-8 joined to at most ``CHUNK_BYTES``, with the key and offset of each, and their ends.

    A longer text is cut into pieces that overlap by ``length - 1`` bytes, so
    that every string of ``length`` bytes lies in exactly one of them.
    """
    held, parts, size = [], [], 0
    for key, text in zip(keys, texts, strict=True):
        body = text.as_py().encode()
        for offset in range(0, max(1, len(body) - length + 1), CHUNK_BYTES - length + 1):
            piece = body[offset:offset + CHUNK_BYTES]
            if parts and size + len(piece) > CHUNK_BYTES:
                yield held, b"".join(parts), np.cumsum([len(p) for p in parts])
                held, parts, size = [], [], 0
            held.append((*key, offset))
            parts.append(piece)
            size += len(piece)
    if parts:
        yield held, b"".join(parts), np.cumsum([len(p) for p in parts])


def find_candidates(documents: DataFrame, length: int, gram: int) -> DataFrame:
    """A row for each stretch of string starts, with hashes of its anchor and of its whole context.

    A batch sends each context once, with the number of copies it has met; the
    other copies are repeats for certain and pass with 0 copies under a key of
    their own, so that a text with very many copies doesn't fill one task.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        short, wide = xxhash.xxh3_64_digest, xxhash.xxh3_128_digest
        for batch in batches:
            seen: dict[bytes, int] = {}
            digests, copies, columns = [], [], []
            keys = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
            for held, body, ends in chunks(keys, batch.column(2), length):
                found = stretches(np.frombuffer(body, np.uint8), ends, length, gram)
                text = np.searchsorted(ends, found.first, "right")
                begins = np.concatenate([[0], ends[:-1]])
                own = np.array(held, np.int64)[text]
                columns.append((own[:, 0], own[:, 1], found.first - begins[text] + own[:, 2], found.last - found.first + 1))
                aside = (own[:, 0].astype(np.uint64) * np.uint64(SPREAD)).astype("<u8").tobytes()
                for at, (first, last, anchor) in enumerate(
                        zip(found.first.tolist(), found.last.tolist(), found.anchor.tolist(), strict=True)):
                    context = wide(body[first:last + length])
                    before = seen.setdefault(context, len(copies))
                    if before == len(copies):
                        digests.append(short(body[anchor:anchor + gram]) + context)
                        copies.append(1)
                    else:
                        copies[before] = 2
                        digests.append(aside[8 * at:8 * at + 8] + bytes(16))
                        copies.append(0)
            if copies:
                ranks = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 3)
                doc, key, first, width = (np.concatenate(c) for c in zip(*columns, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(ranks[:, i].copy()) for i in range(3)), pa.array(copies, pa.int32()), pa.array(doc),
                     pa.array(key), pa.array(first.astype(np.int32)), pa.array(width.astype(np.int16))],
                    ["anchor", "context", "context_more", "copies", "doc_id", "text_key", "first", "width"])

    return text_rows(documents).mapInArrow(hashed, CANDIDATES)


def judge_stretches(candidates: DataFrame) -> DataFrame:
    """For each text its repeated stretches, and its open ones, whose single strings need comparing.

    Of a repeated context one copy stays open where another context has the
    same anchor, because the strings of that one may occur in it.
    """
    anchor = Window.partitionBy("anchor")
    context = Window.partitionBy("anchor", "context", "context_more")
    ranked = (
        candidates.repartition("anchor")
        .withColumn("nth", F.row_number().over(context.orderBy("doc_id", "text_key", "first")))
        .withColumn("repeated", (F.sum("copies").over(context) > 1) | (F.col("copies") == 0))
        .withColumn("contexts", F.sum(F.when(F.col("nth") == 1, 1)).over(anchor))
        .withColumn("unsettled", F.max(~F.col("repeated")).over(anchor))
        .withColumn("open", (F.col("nth") == 1) & (F.col("contexts") > 1) & F.col("unsettled") & (F.col("copies") > 0)))
    return (
        ranked.where("repeated or open").groupBy("doc_id", "text_key").agg(
            F.collect_set(F.when(F.col("repeated"), packed(F.col("first"), F.col("width")))).alias("repeated"),
            F.collect_set(F.when(F.col("open"), F.struct(
                "anchor", packed(F.col("first"), F.col("width")).alias("place"),
                F.ceil(F.col("contexts") / GROUP_CONTEXTS).cast("int").alias("shares")))).alias("open")))


def packed(first: Column, width: Column) -> Column:
    """Start and number of neighbouring strings in one long."""
    return F.shiftleft(first.cast("long"), 16).bitwiseOR(width.cast("long"))


def hash_singles(met: DataFrame, length: int) -> DataFrame:
    """Hashes of every single string in the open stretches, grouped by anchor.

    A batch sends each string once, and twice if it has met a copy.  The other
    copies are repeats for certain and pass without hashes under a key of their
    own, so that a string with very many copies doesn't fill one task.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_digest
        for batch in batches:
            opened, parts = [], []
            for doc, key, text, stretches_open in zip(*batch.columns, strict=True):
                body = text.as_py().encode()
                for stretch in stretches_open.as_py():
                    first, width = divmod(stretch["place"], 1 << 16)
                    opened.append((stretch["anchor"], stretch["shares"], doc.as_py(), key.as_py(), first, width))
                    parts.append(b"".join([digest(body[i:i + length]) for i in range(first, first + width)]))
            if not opened:
                continue
            every = np.frombuffer(b"".join(parts), "<u8")
            _, earliest, inverse, count = np.unique(every, return_index=True, return_inverse=True, return_counts=True)
            copies = np.where(earliest[inverse] == np.arange(len(every)), np.minimum(count[inverse], 2), 0)
            rows, begin = [], 0
            for anchor, shares, doc, key, first, width in opened:
                hashes, times = every[begin:begin + width], copies[begin:begin + width]
                begin += width
                offsets = np.arange(width, dtype="<u2")
                if not times.all():
                    aside = (doc * SPREAD + 2**63) % 2**64 - 2**63
                    rows.append((aside, SETTLED, doc, key, first, offsets[times == 0].tobytes(), b""))
                sent = np.repeat(np.arange(width), times)
                share = hashes[sent] % np.uint64(shares)
                for part in np.unique(share).tolist():
                    own = sent[share == part]
                    rows.append((anchor, part, doc, key, first, offsets[own].tobytes(), hashes[own].tobytes()))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                [field.split()[0] for field in SINGLES.split(", ")])

    return met.select("doc_id", "text_key", "text", "open").mapInArrow(hashed, SINGLES)


def runs_of(first: int, offsets: np.ndarray) -> np.ndarray:
    """Neighbouring string starts as one long each, start and number packed."""
    places = first + np.unique(offsets).astype(np.int64)
    cuts = np.flatnonzero(np.r_[True, np.diff(places) != 1])
    return (places[cuts] << 16) | np.diff(np.r_[cuts, len(places)])


def repeated_singles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by anchor and share, the single strings whose hash occurs twice in their group.

    Returns one row at most for each row that comes in.
    """

    def settle(group: list[tuple]) -> list[tuple]:
        hashes = np.frombuffer(b"".join(row[6] for row in group), "<u8")
        _, inverse, count = np.unique(hashes, return_inverse=True, return_counts=True)
        twice, begin, found = count[inverse] > 1, 0, []
        for row in group:
            offsets = np.frombuffer(row[5], "<u2")
            own = offsets[twice[begin:begin + len(offsets)]]
            begin += len(offsets)
            if len(own):
                found.append((row[2], row[3], runs_of(row[4], own)))
        return found

    def packed_rows(found: list[tuple]) -> Iterator[pa.RecordBatch]:
        if found:
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)], ["doc_id", "text_key", "repeated"])

    group: list[tuple] = []
    for batch in batches:
        found = []
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if row[1] == SETTLED:
                found.append((row[2], row[3], runs_of(row[4], np.frombuffer(row[5], "<u2"))))
                continue
            if group and group[0][:2] != row[:2]:
                found += settle(group)
                group = []
            group.append(row)
        yield from packed_rows(found)
    yield from packed_rows(settle(group) if group else [])


def remove_repeats(documents: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes of every document.

    Each text is taken as UTF-8; strings never cross documents and are judged
    on the input.  ``n_spans`` counts the maximal removed runs.  Null and empty
    texts have no bytes.  Rows that repeat a text repeat each other's strings.
    """
    if not 0 < gram <= length < 1 << 16:
        raise ValueError("gram must be positive and no longer than length, which must be below 65536")
    texts = text_rows(documents)
    judged = judge_stretches(find_candidates(documents, length, gram)).checkpoint()
    edges = texts.join(judged.where(F.size("open") > 0).hint("shuffle_hash"), ["doc_id", "text_key"])
    singles = (
        hash_singles(edges, length).repartition("anchor", "share").sortWithinPartitions("anchor", "share")
        .mapInArrow(repeated_singles, "doc_id long, text_key long, repeated array<long>"))
    spans = (
        judged.select("doc_id", "text_key", "repeated").unionByName(singles)
        .groupBy("doc_id", "text_key").agg(F.flatten(F.collect_list("repeated")).alias("repeated")))

    @F.arrow_udf("struct<n_bytes:long,n_removed:long,n_spans:long,kept:binary>")
    def cut(bodies: pa.Array, places: pa.Array) -> pa.Array:
        out = []
        for text, place in zip(bodies, places, strict=True):
            body = text.as_py().encode()
            starts, widths = np.divmod(np.array(place.values if place.is_valid else [], np.int64), 1 << 16)
            change = np.zeros(len(body) + 1, np.int64)
            np.add.at(change, starts, 1)
            np.add.at(change, starts + widths + length - 1, -1)
            gone = np.cumsum(change[:-1]) > 0
            kept = np.frombuffer(body, np.uint8)[~gone].tobytes()
            out.append((len(body), len(body) - len(kept), int((np.diff(np.r_[False, gone].astype(np.int8)) > 0).sum()),
                        kept))
        fields = [("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]
        columns = zip(*out, strict=True) if out else [[]] * len(fields)
        return pa.StructArray.from_arrays(
            [pa.array(c, k) for c, (_, k) in zip(columns, fields, strict=True)], [name for name, _ in fields])

    return (
        texts.join(spans.hint("shuffle_hash"), ["doc_id", "text_key"], "left")
        .select(original_id().alias("doc_id"), cut("text", "repeated").alias("cut")).select("doc_id", "cut.*"))
