"""Write conversations as one text for each, with a mask of what a model learns from.

A turn is a text between the marks of its role.  A text that contains marks
would be read back wrongly, so each turn is parsed again after it is written,
and one that doesn't come back as it was is escaped.  Everything is an
expression, without Python in the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Opening and closing mark of each role; other roles are written by name between <| and |>.
MARKS = {"user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>"), "system": ("<<SYS>>", "<</SYS>>")}
OTHER_END = "<|end|>"
TURN = r"(?s)(\[INST\]|<s>|<<SYS>>|<\|[^|]*\|>)(.*?)(\[/INST\]|</s>|<</SYS>>|<\|end\|>)"
# The backslash comes first when escaping and last when reading, so that no pair is read twice.
ESCAPES = (("\\", "\\e"), ("<", "\\l"), ("[", "\\b"), ("|", "\\p"))
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """A text without any character that begins a mark."""
    for plain, escaped in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    for plain, escaped in reversed(ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def opening(role: Column) -> Column:
    """Mark in front of a turn."""
    mark = F.concat(F.lit("<|"), escape(role), F.lit("|>"))
    for name, (start, _) in MARKS.items():
        mark = F.when(role == name, F.lit(start)).otherwise(mark)
    return mark


def closing(role: Column) -> Column:
    """Mark behind a turn."""
    mark = F.lit(OTHER_END)
    for name, (_, end) in MARKS.items():
        mark = F.when(role == name, F.lit(end)).otherwise(mark)
    return mark


def role_of(mark: Column) -> Column:
    """Role of an opening mark."""
    role = unescape(F.substring(mark, F.lit(3), F.length(mark) - 4))
    for name, (start, _) in MARKS.items():
        role = F.when(mark == start, F.lit(name)).otherwise(role)
    return role


def parse(formatted: Column) -> Column:
    """Turns (role, text) of a formatted conversation."""
    marks = F.regexp_extract_all(formatted, F.lit(TURN), F.lit(1))
    bodies = F.regexp_extract_all(formatted, F.lit(TURN), F.lit(2))
    return F.transform(
        F.arrays_zip(marks.alias("mark"), bodies.alias("body")),
        lambda turn: F.struct(role_of(turn["mark"]).alias("role"), unescape(turn["body"]).alias("text")))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted`` text and ``learned`` spans of every conversation.

    ``learned`` holds start and length in UTF-8 bytes of each assistant text,
    in order.  Turns are ordered by turn, then role and text, nulls first; null
    roles and texts count as empty, null ids as one conversation.  Repeated rows
    are turns of their own.
    """
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    marked = turns.withColumns({"opening": opening(F.col("role")), "closing": closing(F.col("role"))})
    plain = parse(F.concat("opening", "text", "closing"))
    read_back = (F.size(plain) == 1) & (plain[0]["text"] == F.col("text"))
    written = marked.withColumn("body", F.when(read_back, F.col("text")).otherwise(escape(F.col("text"))))
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    length = F.octet_length("opening") + F.octet_length("body") + F.octet_length("closing")
    placed = written.withColumns({
        "nth": F.row_number().over(before),
        "end": F.sum(length.cast("long")).over(before.rowsBetween(Window.unboundedPreceding, 0))})
    size = F.octet_length("body").cast("long")
    span = F.when(F.col("role") == LEARNED_ROLE, F.struct(
        (F.col("end") - F.octet_length("closing") - size).alias("start"), size.alias("length")))
    pieces = F.struct("nth", F.concat("opening", "body", "closing").alias("piece"), span.alias("span"))
    joined = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(pieces)).alias("pieces"))
    return joined.select(
        "conv_id", F.array_join("pieces.piece", "").alias("formatted"),
        F.filter("pieces.span", lambda s: s.isNotNull()).alias("learned"))


def learned_text(formatted: Column, learned: Column) -> Column:
    """All text under the mask, unescaped, in order."""
    body = formatted.cast("binary")
    return F.array_join(F.transform(
        learned, lambda s: unescape(F.substring(body, s["start"].cast("int") + 1, s["length"].cast("int")).cast("string"))), "")
