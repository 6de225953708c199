"""Lenient text-to-number parsing.

A value that does not parse becomes NULL and its row survives.  The accepted
forms are fixed by patterns rather than by Spark's cast rules, because the
cast alone accepts more than the statistics allow (``1d`` as a double,
surrounding spaces, ``1.5`` rejected but ``1e3`` accepted differently by
other engines).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerolume.functions.text import strip_whitespace

# Whole numbers: an optional sign and decimal digits, nothing else.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Decimal numbers with '.' as the decimal point and an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Non-finite spellings that are kept as NaN or infinity.
NON_FINITE_PATTERN = r"^(?i)(nan|[+-]?inf(inity)?)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_integer(c: Column | str) -> Column:
    """Text to bigint; anything but sign-and-digits, or an overflow, is NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def parse_decimal(c: Column | str) -> Column:
    """Text to double; decimal commas, 'n/d', blanks and other text are NULL.

    NaN and infinity spellings parse to the non-finite doubles; they are kept
    so that sums propagate them as the warehouse would, and are cleaned only
    where a result says so.
    """
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN) | c.rlike(NON_FINITE_PATTERN), c.try_cast("double"))


def value_class(c: Column | str, decimal: bool) -> Column:
    """Classify a raw measure value for data-quality profiles.

    Returns 'vazio' (NULL or blank after stripping whitespace), 'invalido'
    (present but not a number under the parse rule), 'nao_finito' (NaN or
    infinity, decimal columns only) or 'valido'.
    """
    c = _col(c)
    parsed = parse_decimal(c) if decimal else parse_integer(c)
    blank = c.isNull() | (strip_whitespace(c) == F.lit(""))
    non_finite = F.isnan(parsed) | (F.abs(parsed) == F.lit(float("inf")))
    out = (
        F.when(blank, F.lit("vazio"))
        .when(parsed.isNull(), F.lit("invalido"))
    )
    if decimal:
        out = out.when(non_finite, F.lit("nao_finito"))
    return out.otherwise(F.lit("valido"))
