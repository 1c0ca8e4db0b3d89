"""Column expressions used across the jobs."""

from caudal.functions.parse import (
    parse_date_lenient,
    parse_date_strict,
    parse_integer,
    parse_measure,
    nan_to_null,
)
from caudal.functions.numbers import percent_half_up, round_half_up
from caudal.functions.calendar import month_start

__all__ = [
    "parse_date_lenient",
    "parse_date_strict",
    "parse_integer",
    "parse_measure",
    "nan_to_null",
    "percent_half_up",
    "round_half_up",
    "month_start",
]
