"""Drop lines that an earlier document holds already.

Only hashes of lines are shuffled.  They are dealt into ranges, sorted by
document inside each range, and streamed: the first document of a line keeps
it.  What comes back is one compressed bitmap of kept lines for each document.
A line that very many documents share doesn't fill one task, since each batch
of documents sends it once and settles its other occurrences itself.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.llm.texts import known_id, text_rows, whole_text

MIN_KEY = 10
BLANK = " \t\n\x0b\x0c\r"
SPREAD = 0x9E3779B97F4A7C15  # odd, near 2**64 / golden ratio: spreads consecutive ids over all ranges
LINE_FIELDS = "place long, key long, doc_id long, text_key long, n_lines int, lines array<int>, settled boolean"
DROP_FIELDS = "doc_id long, text_key long, n_lines int, lines array<int>"


def line_keys(text: str, min_key: int) -> tuple[int, dict[bytes, list[int]]]:
    """Number of lines, and the places of each line that is long enough to compare, by the hash of its key."""
    places: dict[bytes, list[int]] = {}
    lines = text.split("\n")
    for at, line in enumerate(lines):
        key = line.strip(BLANK)
        if len(key) >= min_key:
            places.setdefault(xxhash.xxh3_128_digest(key.encode().lower()), []).append(at)
    return len(lines), places


def hash_lines(documents: DataFrame, min_key: int) -> DataFrame:
    """A row for each line key and document, and one without lines for each document.

    ``settled`` rows need no comparison: another document of the same batch has
    the line and a smaller id.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, rows, first = [], [], {}
            for doc, text_key, text in sorted(zip(*(c.to_pylist() for c in batch.columns), strict=True)):
                n_lines, places = line_keys(text, min_key)
                aside = (doc * SPREAD % 2**64).to_bytes(8, "little") + bytes(8)
                digests.append(aside)
                rows.append((doc, text_key, n_lines, [], True))
                for digest, lines in places.items():
                    lost = first.setdefault(digest, doc) != doc
                    digests.append(aside if lost else digest)
                    rows.append((doc, text_key, n_lines, lines, lost))
            if rows:
                halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int32()), pa.bool_())
                rest = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy()), *rest],
                    ["place", "key", "doc_id", "text_key", "n_lines", "lines", "settled"])

    return text_rows(documents).mapInArrow(hashed, LINE_FIELDS)


def later_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key and document, those whose line an earlier document holds."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        place, key, doc = (batch.column(i).to_numpy() for i in range(3))
        settled = batch.column(6).to_numpy(zero_copy_only=False)
        starts = np.ones(len(place), bool)
        starts[1:] = (place[1:] != place[:-1]) | (key[1:] != key[:-1])
        group = np.maximum.accumulate(np.where(starts, np.arange(len(place)), 0))
        first = doc[group]
        if last and last[:2] == (place[0], key[0]):
            first[group == 0] = last[2]
        last = place[-1], key[-1], first[-1]
        out = batch.filter(pa.array(settled | (doc != first)))
        yield out.select(["doc_id", "text_key", "n_lines", "lines"])


def keep_bitmap(n_lines: pa.Array, dropped: pa.Array) -> pa.Array:
    """Compressed bits, one for each line, set where the line stays."""
    bitmaps = []
    for n, lines in zip(n_lines.to_pylist(), dropped, strict=True):
        keep = np.ones(n, bool)
        keep[np.array(lines.values, dtype=np.int64)] = False
        bitmaps.append(zlib.compress(np.packbits(keep).tobytes(), 1))
    return pa.array(bitmaps, pa.binary())


def line_bitmaps(documents: DataFrame, min_key: int = MIN_KEY) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_lines``, ``n_dropped`` and ``keep`` for each distinct row.

    A line's key is the line without outer ASCII white space and with A-Z in
    lower case.  A key of ``min_key`` code points or more stays only in the
    smallest id that holds it, there in every place.  Null and empty texts have
    one empty line.  A null id counts as the largest; rows that share an id
    count as one document.
    """
    ranges = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashed = hash_lines(documents, min_key)
    span = F.shiftright((F.shiftright("place", 32) + (1 << 31)) * ranges, 32).cast("int")
    later = (
        hashed.repartitionById(ranges, span).sortWithinPartitions("place", "key", "doc_id")
        .mapInArrow(later_occurrences, DROP_FIELDS))
    by_row = later.groupBy("doc_id", "text_key").agg(
        F.max("n_lines").alias("n_lines"), F.array_distinct(F.flatten(F.collect_set("lines"))).alias("dropped"))
    return by_row.select(
        "doc_id", "text_key", "n_lines", F.size("dropped").alias("n_dropped"),
        F.arrow_udf(keep_bitmap, "binary")("n_lines", "dropped").alias("keep"))


def kept_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    """The lines of each text whose bit is set, joined again."""
    kept = []
    for text, bitmap in zip(texts, bitmaps, strict=True):
        lines = text.as_py().split("\n")
        bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap.as_py()), np.uint8), count=len(lines))
        kept.append(text.as_py() if bits.all() else "\n".join(x for x, bit in zip(lines, bits, strict=True) if bit))
    return pa.array(kept, pa.string())


def drop_repeated_lines(documents: DataFrame, min_key: int = MIN_KEY) -> DataFrame:
    """``row`` (all columns as they were), ``n_lines``, ``n_dropped`` and ``kept``, the text that is left."""
    bitmaps = line_bitmaps(documents, min_key).withColumnsRenamed({"doc_id": "own_id", "text_key": "own_key"})
    rows = documents.select(
        known_id().alias("id"), F.xxhash64(whole_text()).alias("key"), F.struct("*").alias("row"))
    met = rows.join(bitmaps.hint("shuffle_hash"), (F.col("id") == F.col("own_id")) & (F.col("key") == F.col("own_key")))
    kept = F.arrow_udf(kept_lines, "string")(F.coalesce("row.text", F.lit("")), "keep")
    return met.select("row", "n_lines", "n_dropped", kept.alias("kept"))
