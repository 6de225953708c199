"""Null- and NaN-aware arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; every other value, infinity included, is kept."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def finite_or_null(c: Column | str) -> Column:
    """NaN and both infinities become NULL."""
    c = _col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(_INF)), c)


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double, NULL when den is 0 or either side is NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def zero_if_null(c: Column | str) -> Column:
    """A missing count reported as the integer 0."""
    return F.coalesce(_col(c), F.lit(0)).cast("bigint")


def sum_or_zero(c: Column | str, skip_nan: bool = False, integral: bool = False) -> Column:
    """Aggregate: sum skipping NULL (and NaN when asked), 0 when nothing remains.

    This is the roll-up rule of the dashboard exports, unlike the marts' plain
    SQL sum, which is NULL for an all-NULL group and NaN when any input is NaN.
    """
    c = _col(c)
    if skip_nan:
        c = nan_to_null(c)
    zero = F.lit(0).cast("bigint") if integral else F.lit(0.0)
    return F.coalesce(F.sum(c), zero)
