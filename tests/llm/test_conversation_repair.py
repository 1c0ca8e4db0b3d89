"""Repaired conversations against every possible series of edits.  All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from caudal.llm.conversation_repair import repair_conversations, repair_report

ORDER = re.compile(r"s?(ua)*u?")
WHOLE = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string"


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        words = text.strip(" \t\n\x0b\x0c\r")
        kind = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else ""
        seen.add((role, text))
        out.append(kind)
    return out


def cheapest(rows):
    """Try every series of edits whose roles can still become a legal conversation."""
    kinds, best = faults(rows), None

    def go(at, cost, audit, turns, added):
        nonlocal best
        initials = "".join(role[:1] for role, _ in turns)
        if not ORDER.fullmatch(initials) or best and cost > best[0]:
            return
        if at == len(rows) and WHOLE.fullmatch(initials):
            best = min(best or (cost, audit, turns), (cost, audit, turns))
        if added < 2:
            for role in ("user", "assistant"):
                go(at, cost + 3, audit + "I", [*turns, (role, "")], added + 1)
        if at < len(rows):
            (role, text), kind = rows[at], kinds[at]
            go(at + 1, cost + 4, audit + "D", turns, 0)
            if kind not in ("blank", "duplicate"):
                more = 3 * (kind == "truncated")
                if role[:1] and role[:1] in "sua":
                    go(at + 1, cost + more, audit + "K", [*turns, (role, text)], 0)
                for new in ("user", "assistant"):
                    go(at + 1, cost + more + 3, audit + "R", [*turns, (new, text)], 0)

    go(0, 0, "", [], 0)
    return best


def test_cheapest_repair_among_all(spark):
    draw = random.Random(5)
    made = {conversation: [
        (draw.choice(["user", "assistant", "user", "assistant", "system", "tool"]), draw.choice(["Yes.", "No!", "Why", " \t", "Hm?", "a."]))
        for _ in range(draw.randint(1, 5))] for conversation in range(150)}
    rows = [(c, turn, role, text) for c, turns in made.items() for turn, (role, text) in enumerate(turns)]
    found = repair_report(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(made)
    for row in found:
        turns = made[row.conv_id]
        cost, audit, repaired = cheapest(turns)
        text = "\n".join(f"{role}:{text}" for role, text in repaired)
        assert (row.cost, row.audit, row.repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest()), turns
        kinds = faults(turns)
        assert [row.blank, row.duplicate, row.truncated] == [kinds.count(k) for k in ("blank", "duplicate", "truncated")]
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:], strict=False)]
        assert row.illegal == sum(pair not in ("su", "ua", "au") for pair in pairs)


def test_gaps_missing_ids_and_empty_table(spark):
    rows = [(1, 3, "user", "Hi."), (1, 7, "assistant", "Yes."), (1, None, "system", "Be kind."), (None, 2, None, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(1,), (None,), (8,)], "conv_id long")
    found = {row.conv_id: row for row in repair_report(table, ids).collect()}
    assert (found[1].gaps, found[1].audit, found[1].cost) == (3, "KKK", 0)
    assert (found[None].gaps, found[None].audit, found[None].blank) == (0, "D", 1)
    assert found[8].audit == "" and found[8].cost == 0 and found[8].repaired_sha256 == hashlib.sha256().hexdigest()
    assert repair_report(table.limit(0), ids.limit(0)).count() == 0


def test_giant_conversation_spans_batches(spark):
    many = spark.range(30_001).selectExpr(
        "7L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('Line ', id, '.') as text",
        "id as place", "'x' as edit")
    edits = repair_conversations(many).groupBy("edit").count().collect()
    assert {row.edit: row["count"] for row in edits} == {"K": 30_001, "I": 1}
