"""Text-to-type parsing rules for landed rows.

Every parser returns NULL on failure instead of raising, and each guards the
cast with a whole-text pattern, because Spark's casts accept inputs that the
data contract rejects (``'12.0'`` as an integer, ``'2023'`` or a time part as a
date, ``'nan'`` as a double).  ``\\z`` anchors at the true end of the text, so a
trailing line break never passes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional minus sign and ASCII digits only.
INTEGER_PATTERN = r"^-?[0-9]+\z"
# Optional sign, digits, optional fraction, optional exponent (after ',' -> '.').
MEASURE_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Four-digit year, one- or two-digit month and day.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_integer(c) -> Column:
    """64-bit integer when the whole text is an optional '-' and digits, else NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def parse_measure(c) -> Column:
    """Double from text with a decimal comma or point; NULL when malformed.

    Every ',' becomes '.', so a thousands separator ('1.234,56') fails, while an
    exponent ('1e3') passes.
    """
    c = F.regexp_replace(_col(c), ",", ".")
    return F.when(c.rlike(MEASURE_PATTERN), c.try_cast("double"))


def parse_date_strict(c) -> Column:
    """Date from 'YYYY-M-D' text naming a real day; anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def parse_date_lenient(c, formats=("yyyy-MM-dd", "dd/MM/yyyy", "yyyy-MM-dd HH:mm:ss")) -> Column:
    """Date from the first of ``formats`` that parses the text; NULL when none does."""
    c = _col(c)
    return F.coalesce(*[F.try_to_date(c, f) for f in formats])


def nan_to_null(c) -> Column:
    """Turn floating-point NaN into NULL, the only missing marker downstream."""
    c = _col(c)
    return F.when(~F.isnan(c), c)
