"""Reading the identifying columns of a documents table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Stands for a missing document id, so that it sorts after every real one.
NO_ID = 2**63 - 1


def known_id(column: str = "doc_id") -> Column:
    """The id as a long, with ``NO_ID`` for a null."""
    return F.coalesce(F.col(column).cast("long"), F.lit(NO_ID))


def original_id(column: str = "doc_id") -> Column:
    """Undo :func:`known_id`."""
    return F.nullif(F.col(column), F.lit(NO_ID))


def whole_text(column: str = "text") -> Column:
    """The text, empty for a null."""
    return F.coalesce(F.col(column), F.lit(""))


def text_rows(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` and ``text`` of every row, without nulls.

    ``(doc_id, text_key)`` names a row: rows that share both are exact repeats.
    """
    return documents.select(
        known_id().alias("doc_id"), F.xxhash64(whole_text()).alias("text_key"), whole_text().alias("text"))


def hex_digest(text: Column) -> Column:
    """Lower-case SHA-256 of a text in UTF-8."""
    return F.sha2(text.cast("binary"), 256)
