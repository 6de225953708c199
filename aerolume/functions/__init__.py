"""Column expressions shared by every job; all are built-in Spark expressions."""

from aerolume.functions.parsing import parse_decimal, parse_integer, value_class
from aerolume.functions.text import blank_to_null, strip_whitespace
from aerolume.functions.numeric import (
    finite_or_null,
    nan_to_null,
    safe_ratio,
    sum_or_zero,
    zero_if_null,
)
from aerolume.functions.geo import haversine_km
from aerolume.functions.timefmt import iso_utc

__all__ = [
    "parse_decimal",
    "parse_integer",
    "value_class",
    "blank_to_null",
    "strip_whitespace",
    "finite_or_null",
    "nan_to_null",
    "safe_ratio",
    "sum_or_zero",
    "zero_if_null",
    "haversine_km",
    "iso_utc",
]
