"""Find credentials in texts by patterns and by following assignments.

Fixed patterns find literals beside a telling name, cloud access keys and long
hexadecimal runs.  A lexer for assignments in source code and configuration
files adds literals that reach a sensitive name in a roundabout way: it reads
``name = literal`` pairs, follows names that are assigned to other names, and
scores each literal by the names that receive it.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.llm.texts import whole_text

KINDS = ("assign", "access", "hex", "flow")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
MIN_ASSIGNED, MIN_ACCESS = 12, 18

# A type as in "name: str | None = value".  It has no digits outside brackets, so it can't be a credential itself.
TYPE = r"""[&*]?(?:'[a-z]+\x20)?[A-Za-z_.]+(?:\[[^=\n]{0,80}\]|<[^=\n]{0,80}>)?[?!]?"""
# What comes before an assigned value: a plain or quoted name, perhaps its type, and an operator.
HEAD = re.compile(
    r"""(?<![\w.-])(?<!\$\{)["']?(?P<name>[A-Za-z_][\w.-]*+)"""
    rf"""(?:[\x20\t]*:[\x20\t]*{TYPE}(?:[\x20\t]*\|[\x20\t]*{TYPE})*[\x20\t]*(?==[\x20\t]*["'\w]))?"""
    r"""["']?[\x20\t]*+(?::=|=>|[:=](?!=))[\x20\t]*+""", re.A)
# A quoted literal, in which a backslash keeps the next character from ending it.
LITERAL = (r"""(?:\"{3}(?P<long>(?s:.*?))\"{3}|'{3}(?P<raw>(?s:.*?))'{3}"""
           r"""|"(?P<double>(?:[^"\\\n]|\\.)*+)"|'(?P<single>(?:[^'\\\n]|\\.)*+)')""")
QUOTED = re.compile(LITERAL)
BARE = re.compile(r"""[^\s"',;(){}\[\]]+""")
NEXT_LINE = re.compile(r"\r?\n[\x20\t]*+(?=[\"']|[^\s:=]++[\x20\t]*(?:\r?\n|\Z))")
JOINT = re.compile(r"\s*+(?:\+\s*+(?:\\\r?\n)?|\\\r?\n)\s*+(?=[\"'])")
# Values that are passed on without an operator: to a setter, as a default, in a shell expansion, between tags.
SETTER = re.compile(r"(?P<name>(?i:set|with|use|add)_?[A-Za-z]\w*+)\(\s*+(?=[\"'])", re.A)
DEFAULT = re.compile(r"""\w\(\s*+["'](?P<name>[A-Za-z_][\w.-]*+)["']\s*+,\s*+(?=["'])""", re.A)
EXPANSION = re.compile(r"\$\{(?P<name>\w++):?[-=](?P<value>[^}\n]++)\}", re.A)
TAGGED = re.compile(r"<(?P<name>[A-Za-z][\w.-]*+)>(?P<value>[^<>\s]++)</", re.A)
NAME = re.compile(r"[A-Za-z_][\w.-]*", re.A)
NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", re.A)
# How strongly each part of a name suggests a credential.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 1.0, "credential": 1.0,
    "credentials": 1.0, "apikey": 1.0, "auth": 0.7, "private": 0.6, "access": 0.5, "key": 0.5, "signing": 0.5,
}
# Keys that are credentials, unlike a sort key or a cache key.
SECRET_KEY = re.compile(
    r"(?:^|_)(?:api|app|encryption|encrypt|decryption|decrypt|cipher|aes|rsa|hmac|ssh|master|account|storage|session"
    r"|shared|subscription|license|deploy|private|access|signing|auth)_?keys?(?:_|$)")
# Texts without any of these hold no sensitive name.
HINT = re.compile("|".join(sorted({"key", *SENSITIVE})), re.I | re.A)
MIN_LITERAL = 12
MIN_SCORE = 3.0


class Span(NamedTuple):
    """A found secret in code points, end exclusive."""

    start: int
    rank: int
    end: int


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find, in order."""
    found = [Span(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= MIN_ASSIGNED]
    found += [Span(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= MIN_ACCESS]
    found += [Span(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def sensitivity(name: str) -> float:
    """0 to 1: how much a target name suggests that it holds a credential."""
    parts = [part.lower() for part in NAME_PART.findall(name)]
    if SECRET_KEY.search("_".join(parts)):
        return 1.0
    return min(1.0, sum(SENSITIVE.get(part, 0.0) for part in parts))


def randomness(literal: str) -> float:
    """Bits per character of a literal; 0 unless it mixes letters and digits."""
    if len(literal) < MIN_LITERAL or " " in literal or literal.isalpha() or literal.isdigit():
        return 0.0
    return -sum(n / len(literal) * math.log2(n / len(literal)) for n in Counter(literal).values())


class Value(NamedTuple):
    """An assigned value: its place, its characters and whether it may be a name."""

    start: int
    end: int
    text: str
    quoted: bool


def read_value(text: str, at: int) -> Value | None:
    """The value that starts at a place, or on the line below it; joined literals count as one."""
    if below := NEXT_LINE.match(text, at):
        at = below.end()
    found = QUOTED.match(text, at)
    if not found:
        bare = BARE.match(text, at)
        return Value(bare.start(), bare.end(), bare[0], False) if bare else None
    start, parts = found.start(found.lastgroup), [found[found.lastgroup]]
    while (joint := JOINT.match(text, found.end())) and (more := QUOTED.match(text, joint.end())):
        found = more
        parts.append(found[found.lastgroup])
    return Value(start, found.end(found.lastgroup), "".join(parts), True)


def assignments(text: str) -> list[tuple[str, Value]]:
    """Names and the values that they receive, in order."""
    out, line = [], 0
    while line < len(text):
        end = text.find("\n", line)
        end = len(text) if end < 0 else end
        at = line
        # Lines without an operator are passed over, and a value is not searched for names.
        if text.find("=", line, end) >= 0 or text.find(":", line, end) >= 0:
            while head := HEAD.search(text, at, end):
                value = read_value(text, head.end())
                at = max(head.end(), value.end if value else 0)
                if value:
                    out.append((head["name"], value))
        line = max(end, at) + 1
    for call in (SETTER, DEFAULT):
        out += [(m["name"], value) for m in call.finditer(text) if (value := read_value(text, m.end()))]
    for form in (EXPANSION, TAGGED):
        out += [(m["name"], Value(*m.span("value"), m["value"], True)) for m in form.finditer(text)]
    return out


def flow_spans(text: str) -> list[Span]:
    """Literals that reach a sensitive name directly or through other names, wherever these are defined."""
    if not HINT.search(text):
        return []
    pairs = assignments(text)
    latest = dict(pairs)
    known: dict[str, Value] = {}
    found = set()
    for name, value in pairs:
        passed: set[str] = set()
        while not value.quoted and value.text not in passed and NAME.fullmatch(value.text):
            passed.add(value.text)
            value = known.get(value.text) or latest.get(value.text) or value
        known[name] = value
        weight = sensitivity(name)
        if weight and weight * randomness(value.text) >= MIN_SCORE:
            found.add(Span(value.start, 3, value.end))
    return sorted(found)


def secret_spans(text: str) -> list[Span]:
    """All spans by start, then kind; a literal inside a pattern's span is not repeated."""
    base = pattern_spans(text)
    starts, furthest = [b.start for b in base], list(accumulate((b.end for b in base), max))
    added = []
    for span in flow_spans(text):
        before = bisect_right(starts, span.start)
        if not before or furthest[before - 1] < span.end:
            added.append(span)
    return sorted(base + added)


def find_secrets(texts: pa.Array) -> pa.Array:
    """Spans of a text column."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    return pa.array(
        ([{"kind": KINDS[s.rank], "start": s.start, "end": s.end} for s in secret_spans(t.as_py())] for t in texts),
        kind)


def scan_documents(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets`` (kind, start, end) of every document.

    Null and empty texts have no secrets; repeated rows are scanned alike;
    other columns are not read.
    """
    spans = F.arrow_udf(find_secrets, "array<struct<kind:string,start:int,end:int>>")
    return documents.select("doc_id", spans(whole_text()).alias("secrets"))
