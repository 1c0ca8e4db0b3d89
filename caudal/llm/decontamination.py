"""Find passages of benchmark items in documents.

Each task indexes its documents in shards of a bounded number of words and
searches every window of the benchmark backwards in the index.  Words that no
item contains cannot be part of a match; they only separate the runs that are
indexed.  Documents are never shuffled for the search.  A benchmark too large
to send to every task at once is searched in blocks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.llm.fm_index import FMIndex
from caudal.llm.texts import NO_ID, known_id, whole_text

WINDOW = 10
SHARD_WORDS = 300_000
BLOCK_CHARS = 4_000_000
# Letters a-z, digits and everything beyond ASCII belong to words; A-Z count as a-z.
WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
RUNS = "array<struct<first:int,last:int,start:int,end:int>>"
FOUND = f"struct<n_words:long,runs:{RUNS},items:array<long>,kept:string>"


def words_of(text: str) -> list[bytes]:
    """Lower-case words in UTF-8."""
    return text.encode().translate(WORD_BYTES).split()


class Windows(NamedTuple):
    """Distinct windows of one length and the items that each belongs to."""

    phrases: np.ndarray
    owners: np.ndarray
    owner_ends: np.ndarray


class Phrases:
    """All windows of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]], window: int):
        self.numbers: dict[bytes, int] = {}
        owners: dict[int, dict[tuple[int, ...], list[int]]] = {}
        self.items = np.array([item for item, _ in items], np.int64)
        for at, (_, text) in enumerate(items):
            words = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text))
            size = min(window, len(words))
            for phrase in {words[i:i + size] for i in range(len(words) - size + 1)} if size else ():
                owners.setdefault(size, {}).setdefault(phrase, []).append(at)
        self.windows = [
            Windows(np.array(list(found), np.int64), np.concatenate([np.array(o) for o in found.values()]),
                    np.cumsum([len(o) for o in found.values()]))
            for found in owners.values()]
        self.shortest = min(owners, default=0)


def search_shard(documents: list[list[bytes]], phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether each word is hit, with a gap after each document, and pairs of document and item."""
    known, none = phrases.numbers, np.zeros(0, np.int64)
    ends = np.cumsum([len(words) + 1 for words in documents])
    symbols = np.fromiter(
        chain.from_iterable(chain(map(known.get, words, repeat(0)), (0,)) for words in documents), np.int64, int(ends[-1]))
    change = np.zeros(len(symbols) + 1, np.int64)
    edges = np.flatnonzero(np.diff(np.r_[0, symbols > 0, 0]))
    first, last = edges[::2], edges[1::2]
    long_runs = last - first >= phrases.shortest
    if not phrases.windows or not long_runs.any():
        return change[:-1] > 0, none, none
    inside = np.zeros(len(symbols) + 1, np.int64)
    inside[first[long_runs]] += 1
    inside[last[long_runs] + 1] -= 1  # each run keeps the gap behind it
    places = np.flatnonzero(np.cumsum(inside))
    index = FMIndex(symbols[places], len(known) + 1)
    pairs = []
    for windows in phrases.windows:
        phrase, start = index.find(windows.phrases)
        start = places[start]
        np.add.at(change, start, 1)
        np.add.at(change, start + windows.phrases.shape[1], -1)
        met = np.unique(np.searchsorted(ends, start, "right") * len(windows.phrases) + phrase)
        document, phrase = np.divmod(met, len(windows.phrases))
        begin = np.r_[0, windows.owner_ends][phrase]
        count = windows.owner_ends[phrase] - begin
        owner = np.repeat(begin - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
        pairs.append(np.repeat(document, count) * len(phrases.items) + windows.owners[owner])
    document, item = np.divmod(np.unique(np.concatenate(pairs)), len(phrases.items))
    return np.cumsum(change[:-1]) > 0, document, phrases.items[item]


def shards(texts: pa.Array) -> Iterator[tuple[list[str], list[list[bytes]]]]:
    """Texts with their words, a bounded number of words at a time; a longer text is a shard of its own."""
    kept, words, size = [], [], 0
    for text in texts:
        text = text.as_py()
        own = words_of(text)
        if kept and size + len(own) > SHARD_WORDS:
            yield kept, words
            kept, words, size = [], [], 0
        kept.append(text)
        words.append(own)
        size += len(own)
    if kept:
        yield kept, words


def search_texts(texts: pa.Array, phrases: Phrases) -> list[dict]:
    """For each text its number of words, the merged runs of hit words, the items met and the rest of the text."""
    out = []
    for kept, words in shards(texts):
        hit, document, item = search_shard(words, phrases)
        cuts = np.searchsorted(document, np.arange(len(kept) + 1))
        begin = 0
        for at, text in enumerate(kept):
            end, runs = begin + len(words[at]), []
            if cuts[at] < cuts[at + 1]:
                spans = [m.span() for m in WORD.finditer(text)]
                edges = np.flatnonzero(np.diff(np.r_[0, hit[begin:end], 0])).tolist()
                runs = [{"first": a, "last": b, "start": spans[a][0], "end": spans[b - 1][1]}
                        for a, b in zip(edges[::2], edges[1::2], strict=True)]
            out.append({"n_words": end - begin, "runs": runs, "items": [i for i in dict.fromkeys(item[cuts[at]:cuts[at + 1]].tolist()) if i != NO_ID],
                        "kept": without_runs(text, runs)})
            begin = end + 1
    return out


def phrase_blocks(benchmark: DataFrame, block_chars: int) -> list[DataFrame]:
    """All items in blocks of about ``block_chars`` characters.

    Items without an id have ``NO_ID``; items without words have no window.
    """
    items = benchmark.where(F.col("text").isNotNull()).select(known_id("item_id").alias("item_id"), "text")
    blocks = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars))
    return [items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block) for block in range(blocks)]


def without_runs(text: str, runs: list[dict]) -> str | None:
    """The text without its runs; None where there are none."""
    edges = [0, *(x for run in runs for x in (run["start"], run["end"])), len(text)]
    return "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)) if runs else None


def merge_runs(texts: pa.Array, lists: pa.Array) -> pa.Array:
    """Overlapping and touching runs of words joined into one, and each text without them."""
    out = []
    for text, runs in zip(texts, lists, strict=True):
        joined: list[dict] = []
        for run in sorted(runs.as_py(), key=lambda r: (r["first"], r["last"])):
            if not joined or run["first"] > joined[-1]["last"]:
                joined.append(run)
            elif run["last"] > joined[-1]["last"]:
                joined[-1] |= {"last": run["last"], "end": run["end"]}
        out.append({"runs": joined, "kept": without_runs(text.as_py(), joined)})
    return pa.array(out, pa.struct([("runs", lists.type), ("kept", pa.string())]))


def find_benchmark(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """``row`` (all columns as they were) with ``n_words``, ``runs``, ``items`` and ``kept`` for each document.

    ``runs`` are the maximal stretches of words inside any occurrence of a
    window (``first`` to ``last`` in words, ``start`` to ``end`` in code points,
    ends exclusive), ``items`` the ids of the items with such a window, ``kept``
    the text without the runs, null where it has none.  Items without an id are
    searched too, but not listed.  An item
    shorter than ``window`` words is one window.  Null and empty texts have no
    words; repeated rows are searched alike.
    """
    context = documents.sparkSession.sparkContext

    def searched(rows: DataFrame, text: Column, items: DataFrame) -> DataFrame:
        shared = context.broadcast(Phrases([tuple(row) for row in items.collect()], window))

        @F.arrow_udf(FOUND)
        def search(texts: pa.Array) -> pa.Array:
            run = pa.struct([(name, pa.int32()) for name in ("first", "last", "start", "end")])
            kind = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(run)), ("items", pa.list_(pa.int64())),
                              ("kept", pa.string())])
            return pa.array(search_texts(texts, shared.value), kind)

        return rows.withColumn("found", search(text))

    blocks = phrase_blocks(benchmark, block_chars)
    if len(blocks) == 1:
        found = searched(documents.select(F.struct("*").alias("row")), F.coalesce("row.text", F.lit("")), blocks[0])
        return found.select("row", "found.*")
    keys = documents.select(known_id().alias("id"), F.xxhash64(whole_text()).alias("key"), whole_text().alias("body"))
    parts = None
    for items in blocks:
        part = searched(keys, F.col("body"), items).select("id", "key", "found.*")
        parts = part if parts is None else parts.unionByName(part)
    joined = parts.groupBy("id", "key").agg(
        F.max("n_words").alias("n_words"), F.flatten(F.collect_set("runs")).alias("runs"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    rows = documents.select(
        known_id().alias("id"), F.xxhash64(whole_text()).alias("key"), F.struct("*").alias("row"))
    merged = F.arrow_udf(merge_runs, f"struct<runs:{RUNS},kept:string>")(F.coalesce("row.text", F.lit("")), "runs")
    return rows.join(joined, ["id", "key"]).select("row", "n_words", merged.alias("merged"), "items").select(
        "row", "n_words", "merged.runs", "items", "merged.kept")
