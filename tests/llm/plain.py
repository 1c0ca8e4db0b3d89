"""Slow and obvious versions of the corpus operators, to compare results with."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import xxhash

BLANK = " \t\n\x0b\x0c\r"
UPPER = {ord("A") + i: ord("a") + i for i in range(26)}


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def dedup_lines(documents: dict[int, str], least: int = 10) -> dict[int, tuple]:
    """Lines, dropped lines and the text that is left of each document."""
    keys = {d: [line.strip(BLANK).translate(UPPER) for line in t.split("\n")] for d, t in documents.items()}
    first: dict[str, int] = {}
    for doc in sorted(keys):
        for key in keys[doc]:
            first.setdefault(key, doc)
    out = {}
    for doc, text in documents.items():
        kept = [line for line, key in zip(text.split("\n"), keys[doc], strict=True) if len(key) < least or first[key] == doc]
        out[doc] = (len(keys[doc]), len(keys[doc]) - len(kept), "\n".join(kept))
    return out


def base_secrets(text: str) -> list[tuple[str, int, int]]:
    """Spans of the fixed patterns."""
    assign = r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]"""
    assign += r"""|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(("assign", "access", "hex")[rank], start, end) for start, rank, end in sorted(found)]


def simhash(text: str, shingle: int) -> int:
    """Majority of the bits of the shingles' hashes."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(UPPER))
    size = min(shingle, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + size]).encode(), 42)
              for i in range(len(words) - size + 1)] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(codes: dict[int, int], distance: int) -> dict[int, int]:
    """Smallest id that links between codes reach."""
    root = {doc: doc for doc in codes}

    def find(doc: int) -> int:
        while root[doc] != doc:
            doc = root[doc]
        return doc

    docs = sorted(codes)
    for i, a in enumerate(docs):
        for b in docs[i + 1:]:
            if (codes[a] ^ codes[b]).bit_count() <= distance:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {doc: find(doc) for doc in docs}


def contamination(documents: dict[int, str], items: dict[int, str], window: int = 10) -> dict[int, tuple]:
    """Words, hit words and items of each document."""
    def words_of(text: str) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(UPPER))

    owners = defaultdict(set)
    for item, text in items.items():
        words = words_of(text)
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            owners[tuple(words[i:i + size])].add(item)
    sizes = {len(phrase) for phrase in owners}
    out = {}
    for doc, text in documents.items():
        words, hit, met = words_of(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if found := owners.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    met |= found
        out[doc] = (len(words), len(hit), met)
    return out


def cut_repeats(documents: dict[int, str], length: int) -> dict[int, tuple]:
    """Bytes, removed bytes, maximal removed runs and what is left of each document."""
    bodies = {doc: text.encode() for doc, text in documents.items()}
    seen = Counter(b[i:i + length] for b in bodies.values() for i in range(len(b) - length + 1))
    out = {}
    for doc, body in bodies.items():
        gone = bytearray(len(body))
        for i in range(len(body) - length + 1):
            if seen[body[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(body, gone, strict=True) if not g)
        out[doc] = (len(body), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept)
    return out
